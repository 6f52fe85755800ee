"""Resolve links: arguments that reference the ID generated for an earlier request.

A caller who submits a guest and their rental in one batch doesn't know the guest's ID yet, so the rental request uses a
link: `guest_num_from` holds the number of the request that creates the guest. A link overrides its argument, even if a
value is supplied, and is ignored by kinds that don't take that argument. Two reject reasons take precedence over a
kind's own:

* `bad_link`: the link references no earlier request, or one whose kind doesn't generate that type of ID.
* `rejected_link`: the link references a rejected request. Rejections therefore cascade, and consume no IDs.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.desk.checks import set_reject_reason, missing
from roomledger.desk.posting import Rule
from roomledger.operators.salting import Salting
from roomledger.sources.schemas import LINK_COLUMNS

# Array of a request's links, as structs of `argument`, `named_request` (the referenced request) and resolved `number`.
RESOLVED_LINKS_COLUMN = "links"


def link_of(argument: str) -> str:
    return f"{argument}_from"


def explode_links() -> Column:
    """Explode a request into one row per non-null link, holding the referenced request number."""
    return F.explode(F.array_compact(F.array(*map(link_of, LINK_COLUMNS))))


def nullify_ignored_links(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set a link to null when the request's kind doesn't take the corresponding argument."""

    def takes_argument(argument: str) -> Column:
        return F.col("kind").isin(
            [kind for rule in rules for kind in rule.kinds_taking(argument)]
        )

    return requests.withColumns(
        {
            link_of(argument): F.when(
                takes_argument(argument), F.col(link_of(argument))
            )
            for argument in LINK_COLUMNS
        }
    )


def get_generated_ids(
    decisions: DataFrame, kinds_by_serial: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the link targets: one row per request and `serial` its kind generates, with any assigned `number`."""

    def build_id_struct(serial: str) -> Column:
        number = F.struct(F.when(missing("reject"), F.col(serial)).alias("number"))
        return F.when(
            F.col("kind").isin(kinds_by_serial[serial]),
            F.struct(F.lit(serial).alias("serial"), number.alias("made")),
        )

    link_targets = decisions.filter(
        F.col("kind").isin(
            [kind for kinds in kinds_by_serial.values() for kind in kinds]
        )
    )
    exploded_ids = F.inline(
        F.array_compact(F.array(*map(build_id_struct, kinds_by_serial)))
    )
    return link_targets.select(
        F.col("request_number").alias("named_request"), exploded_ids
    )


def resolve_links(
    requests: DataFrame,
    arguments: Sequence[str],
    generated_ids: DataFrame,
    salting: Salting,
) -> DataFrame:
    """Resolve the links of the given arguments to IDs from `get_generated_ids`, and add `links` and `reject`.

    All links are resolved in a single join on narrow rows. `salting`, built from `explode_links`, mitigates skew from
    heavily referenced requests. `generated_ids` may contain a request twice, from before and after its decision.
    """
    link_cols = {argument: F.col(link_of(argument)) for argument in arguments}
    match_cols = {argument: F.col(f"_{argument}") for argument in arguments}

    def build_link_array(field_name: str, values: Mapping[str, Column]) -> Column:
        def build_link_struct(argument: str) -> Column:
            fields = F.lit(argument).alias("argument"), link_cols[argument].alias(
                "named_request"
            )
            return F.when(
                link_cols[argument].isNotNull(),
                F.struct(*fields, values[argument].alias(field_name)),
            )

        return F.array_compact(F.array(*map(build_link_struct, arguments)))

    def has_unresolved_link(values: Mapping[str, Column]) -> Column:
        return reduce(
            or_,
            (
                link_cols[argument].isNotNull() & values[argument].isNull()
                for argument in arguments
            ),
        )

    link_array = build_link_array(
        "serial", {name: F.lit(LINK_COLUMNS[name]) for name in arguments}
    )
    link_rows = requests.select("request_number", F.inline(link_array)).filter(
        "named_request < request_number"
    )
    matches = (
        salting.join(
            link_rows,
            generated_ids,
            ["named_request", "serial"],
            spread_by="request_number",
        )
        .groupBy("request_number")
        .agg(
            *(
                F.max(F.when(F.col("argument") == name, F.col("made"))).alias(
                    f"_{name}"
                )
                for name in arguments
            )
        )
    )
    id_cols = {
        argument: match_col["number"] for argument, match_col in match_cols.items()
    }
    resolved_cols = {
        name: F.when(link_cols[name].isNull(), F.col(name)).otherwise(id_cols[name])
        for name in arguments
    }
    resolved = requests.join(matches, "request_number", "left").withColumns(
        resolved_cols
    )
    return set_reject_reason(
        resolved.withColumn(RESOLVED_LINKS_COLUMN, build_link_array("number", id_cols)),
        bad_link=has_unresolved_link(match_cols),
        rejected_link=has_unresolved_link(id_cols),
    )
