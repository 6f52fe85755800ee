"""Trace cascading rejections to their root causes, and resubmit the affected requests once those are corrected.

A request rejected as `rejected_link` has no known error of its own: it references a rejected request, which may in turn
reference another. Its root causes are the requests at the ends of these chains. Links only point to request kinds from
an earlier replay phase, so chains are short and each request has few causes, though one cause may block many requests.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger import tariffs
from roomledger.desk.checks import missing
from roomledger.desk.links import link_of, explode_links
from roomledger.operators.frames import union_by_name
from roomledger.operators.salting import Salting
from roomledger.plans.replay import linked_request_replay, merge_logs
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.files import Scratch, new_scratch_path
from roomledger.sources.release import Release
from roomledger.sources.schemas import JOURNAL_TABLE, LINK_COLUMNS, LOG_SCHEMAS

CAUSES = "rejection_causes"
BLOCKERS = "blocking_requests"
MAX_REPORTED_REQUESTS = 20


def _find_failed_links(db: Database) -> DataFrame:
    """Pair each `rejected_link` request with every rejected request it depends on (`waits_for`)."""
    link_rejections = db[JOURNAL_TABLE].filter(F.col("reject") == "rejected_link")
    links = (
        db["request_links"]
        .filter(missing("number"))
        .join(link_rejections, "request_number", "left_semi")
    )
    return links.select(
        "request_number", F.col("named_request").alias("waits_for")
    ).distinct()


def _find_root_causes(links: DataFrame, scratch: Scratch) -> tuple[DataFrame, Salting]:
    """Return each request's root causes (`cause_request`) with the minimum `steps`, and the salting for that key."""
    links = scratch.write(links)
    next_hops = links.toDF("cause_request", "waits_for")
    frontier = links.toDF("request_number", "cause_request")
    resolved = []
    while not resolved or not frontier.isEmpty():
        salting = Salting.sampled(frontier, "cause_request")
        expanded = scratch.write(
            salting.join(
                frontier,
                next_hops,
                ["cause_request"],
                "left",
                spread_by="request_number",
            )
        )
        resolved.append(
            expanded.filter(missing("waits_for")).withColumn(
                "steps", F.lit(len(resolved) + 1)
            )
        )
        frontier = expanded.dropna().select(
            "request_number", F.col("waits_for").alias("cause_request")
        )
    roots = scratch.write(
        union_by_name(resolved)
        .groupBy("request_number", "cause_request")
        .agg(F.min("steps").alias("steps"))
    )
    return roots, Salting.sampled(roots, "cause_request")


def trace_rejections(db: Database, scratch: Scratch) -> DataFrame:
    """Return one row per journalled `rejected_link` request and root cause, across all runs.

    `steps` is the length of the shortest chain between the two, and `sole_cause` is true if the request has no other
    cause. The result reads from `scratch`.
    """
    roots, salting = _find_root_causes(_find_failed_links(db), scratch)
    rejected = (
        db[JOURNAL_TABLE]
        .filter(~missing("reject"))
        .select("request_number", "kind", "reject")
    )
    causes = rejected.toDF("cause_request", "cause_kind", "cause_reject")
    with_causes = salting.join(
        roots, causes, ["cause_request"], spread_by="request_number"
    )
    is_sole_cause = F.count("*").over(Window.partitionBy("request_number")) == 1
    return with_causes.join(rejected, "request_number").select(
        "request_number",
        "kind",
        *causes.columns,
        "steps",
        is_sole_cause.alias("sole_cause"),
    )


def blocking_requests(causes: DataFrame) -> DataFrame:
    """Aggregate `trace_rejections` by root cause.

    `held_up` counts the requests it blocks, `freed` those it alone blocks, and `most_steps` is its longest chain.
    """
    return causes.groupBy("cause_request", "cause_kind", "cause_reject").agg(
        F.count("*").alias("held_up"),
        F.count_if("sole_cause").alias("freed"),
        F.max("steps").alias("most_steps"),
    )


def rejection_causes(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    first_period_months: int = tariffs.FIRST_PERIOD_MONTHS,
) -> DataFrame:
    """Replay the pending requests in both logs, and trace every cascading rejection to its root causes.

    Returns the output of `trace_rejections`. It is published after the replay as `rejection_causes`, together with
    `blocking_requests`, which shows the front desk what to correct first. Each run overwrites both tables.
    """
    target = target or new_scratch_path(spark, "release")
    linked_request_replay(
        spark, source, target, first_period_months=first_period_months
    )
    db = Database.open(spark, target)
    # Use the replay's job name so that a rerun from the same source can replace both releases.
    release = Release(spark, target, db, linked_request_replay.__name__)
    with Scratch(spark) as scratch:
        causes = release.replace(CAUSES, trace_rejections(db, scratch))
    release.replace(BLOCKERS, blocking_requests(causes))
    release.publish()
    return causes


def retry_requests(
    db: Database, corrected: DataFrame, target: DirPath | None = None
) -> DataFrame:
    """Resubmit corrected requests, and those rejected only because of them, for the next replay to process.

    `corrected` holds complete requests keyed by the numbers of the rejected ones they replace; missing columns become
    null and identical rows are deduplicated. All retries are appended to `followup_requests` in their original order,
    with numbers above all existing ones and the links between them renumbered. A request that also depends on an
    uncorrected one is skipped until that is corrected too, and then links to both retries. `request_retries` maps each
    `request_number` to its `retry_number`.

    Returns the new rows of that table. Each request is resubmitted at most once, so the call is idempotent; if a retry
    is also rejected, correct the retry. Raises `ValueError` if a request wasn't rejected or has conflicting versions.
    """
    release = Release(db.spark, target, db, "retry_requests")
    prior_retries = db["request_retries"]
    with Scratch(db.spark) as scratch:
        corrected = scratch.write(
            corrected.to(db["followup_requests"].schema).distinct()
        )
        _require_rejected(db, corrected)
        resolved = (
            union_by_name([corrected, prior_retries])
            .select("request_number")
            .distinct()
        )
        roots, salting = _find_root_causes(
            _find_failed_links(db).join(resolved, "request_number", "left_anti"),
            scratch,
        )
        anti_join_args = resolved.toDF("cause_request"), ["cause_request"], "left_anti"
        unblocked = roots.join(
            salting.join(roots, *anti_join_args, spread_by="request_number"),
            "request_number",
            "left_anti",
        )
        dependents = merge_logs(
            db,
            LOG_SCHEMAS,
            lambda log: log.join(unblocked, "request_number", "left_semi"),
        )
        to_retry = scratch.write(
            union_by_name(
                [
                    corrected.join(prior_retries, "request_number", "left_anti"),
                    dependents,
                ]
            )
        )

        numbers = union_by_name(
            db[name].select("request_number") for name in (*LOG_SCHEMAS, JOURNAL_TABLE)
        )
        max_existing = numbers.agg(F.max("request_number")).first()[0]
        min_retried = to_retry.agg(F.min("request_number")).first()[0]
        retry_number = (
            F.col("request_number") - F.lit(min_retried) + F.lit(max_existing) + 1
        )
        new_retries = release.write(
            "request_retries",
            to_retry.select("request_number", retry_number.alias("retry_number")),
        )
        release.attach("request_retries", new_retries)
        relinked = _relink_to_retries(
            to_retry, release.tables["request_retries"].read(db.spark)
        )
        release.append(
            "followup_requests", relinked.withColumn("request_number", retry_number)
        )
    release.publish()
    return new_retries.read(db.spark)


def _require_rejected(db: Database, corrected: DataFrame) -> None:
    version_counts = (
        corrected.groupBy("request_number")
        .count()
        .join(db[JOURNAL_TABLE], "request_number", "left")
    )
    invalid = version_counts.filter(missing("reject") | (F.col("count") > 1)).select(
        "request_number"
    )
    if numbers := [
        number
        for (number,) in invalid.orderBy("request_number").take(MAX_REPORTED_REQUESTS)
    ]:
        raise ValueError(
            f"these requests were not rejected, or are mended in more than one way: {numbers}"
        )
    if not corrected.filter(missing("kind") | missing("requested_at")).isEmpty():
        raise ValueError("every mended request needs its kind and requested_at")


def _relink_to_retries(requests: DataFrame, retries: DataFrame) -> DataFrame:
    """Rewrite each link to a retried request so that it points to the retry."""
    links = requests.select("request_number", explode_links().alias("named"))
    salting = Salting.sampled(links, "named")
    retries = retries.toDF("named", "retry")
    grouped_links = salting.join(
        links, retries, ["named"], spread_by="request_number"
    ).groupBy("request_number")
    retry_maps = grouped_links.agg(
        F.map_from_entries(F.collect_set(F.struct("named", "retry"))).alias("_moves")
    )

    def remap_link(link: Column) -> Column:
        return F.coalesce(F.try_element_at("_moves", link), link)

    columns = {link: remap_link(F.col(link)) for link in map(link_of, LINK_COLUMNS)}
    return (
        requests.join(retry_maps, "request_number", "left")
        .withColumns(columns)
        .drop("_moves")
    )
