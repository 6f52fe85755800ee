"""Point-in-time lookups of the bill, rental or employee for a request, as of when the request was made."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.desk.checks import AFTER_LOG, BEFORE_LOG, join_lookup
from roomledger.desk.posting import Posting
from roomledger.functions.labels import has_role
from roomledger.functions.times import as_date
from roomledger.operators.frames import build_lookup_table, union_by_name
from roomledger.operators.history import assign_eras
from roomledger.operators.intervals import earliest_covering, highest_covering
from roomledger.operators.running import (
    AggregateFunction,
    as_of,
    order_by_number,
    running,
)
from roomledger.sources.views import max_line_number, explode_stays

# Takes (probes, records, join keys) and adds a `match` column to the probes from records with the same keys.
SearchFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def _restrict_to_visible_records(
    posting: Posting, search: SearchFunction, pick: AggregateFunction
) -> SearchFunction:
    """Restrict a search to the records that existed before each request; `pick` aggregates to the best match."""

    def search_visible_records(
        probes: DataFrame, records: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        is_stored = F.col("since") == BEFORE_LOG
        era_probes, era_records = assign_eras(
            # Drop probes with null keys: they match nothing and would form a single hot key.
            probes.select(*keys, "point", "request_number").dropna(subset=list(keys)),
            records.filter(~is_stored).withColumnRenamed("since", "request_number"),
            keys,
            "request_number",
            posting.scratch.write,
        )
        matches = search(
            era_probes,
            union_by_name(
                [records.filter(is_stored).withColumn("era", F.lit(0)), era_records]
            ),
            [*keys, "era"],
        )
        best_matches = (
            matches.dropna(subset="match")
            .groupBy("request_number")
            .agg(pick("match").alias("match"))
        )
        return probes.join(best_matches, "request_number", "left")

    return search_visible_records


def with_charge_time(requests: DataFrame, time_col: str) -> DataFrame:
    """Add `_charged_at`, the lookup time for `with_open_bill`, falling back to `requested_at` when null."""
    return requests.withColumn("_charged_at", F.coalesce(time_col, "requested_at"))


def with_open_bill(posting: Posting, requests: DataFrame) -> DataFrame:
    """Add `bill_number` and `last_line` from the bill for `rental_number` whose period contains the charge time.

    If several bills match, choose the earliest period, then the lowest bill number.
    """
    periods = posting.records("bills").select(
        "rental_number",
        "since",
        F.col("period_start").alias("low"),
        F.col("period_end").alias("high"),
        F.struct("bill_number", max_line_number().alias("last_line")).alias("bill"),
    )
    search = partial(earliest_covering, value="bill")
    if posting.has_added("bills"):
        search = _restrict_to_visible_records(posting, search, F.min)
    probes = posting.scratch.write(requests).withColumn("point", F.col("_charged_at"))
    charged_rentals = build_lookup_table(
        probes, ["rental_number"], F.count("*").alias("charges")
    )
    periods = posting.scratch.write(
        periods.join(charged_rentals, "rental_number", "left_semi")
    )
    return search(probes, periods, ["rental_number"]).select(
        *requests.columns, "match.bill.*"
    )


def with_current_rental(
    posting: Posting, requests: DataFrame, timestamp: Column
) -> DataFrame:
    """Add `rental_number`: the highest-numbered rental for `guest_num` whose dates include the timestamp's date."""
    date_bounds = [
        as_date("start_time").alias("low"),
        as_date("end_time").alias("high"),
    ]
    rentals = explode_stays(posting.records("rentals")).select(
        "guest_num", "since", *date_bounds, "rental_number"
    )
    search = partial(highest_covering, value="rental_number")
    if posting.has_added("rentals"):
        search = _restrict_to_visible_records(posting, search, F.max)
    probes = requests.withColumn(
        "point", F.coalesce(timestamp, "requested_at").cast("date")
    )
    guest_keys = build_lookup_table(
        probes, ["guest_num"], F.count("*").alias("requests")
    )
    matches = search(
        probes, rentals.join(guest_keys, "guest_num", "left_semi"), ["guest_num"]
    )
    return matches.select(*requests.columns, F.col("match").alias("rental_number"))


def _get_branch_assignments(posting: Posting, employees: DataFrame) -> DataFrame:
    """Return each employee's branch history: the initial assignment and all later transfers."""
    initial_assignments = employees.select("employee_num", "branch_number", "since")
    updates = posting.accepted("set_employee")
    if updates is None:
        return initial_assignments
    transfers = updates.dropna(subset="branch_number").join(
        initial_assignments, "employee_num", "left_semi"
    )
    return initial_assignments.union(
        transfers.select("employee_num", "branch_number", "request_number")
    )


def with_employee(posting: Posting, requests: DataFrame, column: str) -> DataFrame:
    """Add `_employee`, a struct with the `branch_number` of the employee in `column`; null if unknown."""
    employees = posting.records("employees")
    if posting.accepted("set_employee") is None:
        return join_lookup(
            requests,
            "_employee",
            employees,
            {"employee_num": column},
            ["branch_number"],
        )
    assignments = _get_branch_assignments(posting, employees).select(
        F.col("employee_num").alias(column),
        F.col("since").alias("request_number"),
        F.struct("since", "branch_number").alias("_employee"),
    )
    return as_of(
        posting.scratch.write(requests),
        assignments,
        [column],
        order_by_number("request_number"),
        "_employee",
    )


def with_employee_by_role(
    posting: Posting, requests: DataFrame, role: str, output_col: str
) -> DataFrame:
    """Add `output_col`: the lowest-numbered employee with the given role in the request's `branch_number`."""
    branch_key = ["branch_number"]
    employees = posting.records("employees").filter(has_role(role))
    if posting.accepted("set_employee") is None and not posting.has_added("employees"):
        return requests.join(
            build_lookup_table(
                employees, branch_key, F.min("employee_num").alias(output_col)
            ),
            branch_key,
            "left",
        )

    # Assignments change during the run: take the lowest employee number whose tenure spans the request.
    latest_first = order_by_number("since", descending=True)
    tenure_end_agg = {"point": (F.min, F.col("since"))}
    tenures = (
        running(
            _get_branch_assignments(posting, employees),
            ["employee_num"],
            latest_first,
            tenure_end_agg,
        )
        .fillna({"point": AFTER_LOG})
        .withColumnRenamed("employee_num", "match")
    )
    find_lowest_active = partial(
        as_of,
        order=order_by_number("point", descending=True),
        value="match",
        pick=F.min,
    )
    probes = posting.scratch.write(requests).withColumn(
        "point", F.col("request_number")
    )
    matches = _restrict_to_visible_records(posting, find_lowest_active, F.min)(
        probes, posting.scratch.write(tenures), branch_key
    )
    return matches.select(*requests.columns, F.col("match").alias(output_col))
