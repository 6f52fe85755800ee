"""Batch replay of request logs, with the same result as processing the requests sequentially.

Requests are never processed individually. Request kinds form a dependency DAG, through the records they look up (a
room needs a branch, a charge needs a bill) and through the IDs their links reference (see `desk.links`). Each kind is
applied as a batch in topological order, so a request chain of any length takes the same seven phases. Each new record
is tagged with the number of the request that created it, and a request sees only records with a lower request number.
Kinds that allocate IDs from the same sequence are applied together.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import tariffs
from roomledger.desk import utilities
from roomledger.desk.branches import BRANCH_RULE, ROOM_RULE
from roomledger.desk.checks import accepted, set_reject_reason, missing
from roomledger.desk.corrections import (
    GUEST_CORRECTION,
    RECORD_CORRECTIONS,
    EMPLOYEE_CORRECTION,
)
from roomledger.desk.guests import GUEST_RULE, TRAVEL_DOCUMENT_RULE, RESERVATION_RULE
from roomledger.desk.inventory import RECEIPT_RULE, WITHDRAWAL_RULE
from roomledger.desk.links import (
    RESOLVED_LINKS_COLUMN,
    link_of,
    explode_links,
    get_generated_ids,
    resolve_links,
    nullify_ignored_links,
)
from roomledger.desk.numbering import SERIAL_SOURCES
from roomledger.desk.posting import (
    HEADER_COLUMNS,
    Posting,
    Rule,
    select_submitted_arguments,
    group_kinds_by,
)
from roomledger.desk.rentals import build_rental_and_period_rules
from roomledger.desk.services import ACTION_RULE, ROUTINE_SERVICE_RULE
from roomledger.desk.staff import EMPLOYEE_RULE, SHIFT_RULE
from roomledger.desk.upkeep import INSPECTION_RULE, TASK_RULE
from roomledger.functions import lists
from roomledger.operators.frames import (
    ROW_ID,
    build_lookup_table,
    union_by_name,
    top_n_per_group,
    with_row_id,
)
from roomledger.operators.salting import Salting
from roomledger.plans.billing import CHARGE_RULES
from roomledger.plans.resume import ReleaseCheckpoint
from roomledger.session import run_concurrently
from roomledger.sources.database import Database, DirPath, Source, StoredTable
from roomledger.sources.files import Scratch
from roomledger.sources.release import Release
from roomledger.sources.schemas import (
    JOB_SCHEMAS,
    JOURNAL_TABLE,
    LINK_COLUMNS,
    LOG_SCHEMAS,
)

SUMMARY_SCHEMA = "request_number bigint, kind string, reject string, record_number bigint, bill_number bigint, line_number int"
LINKED_SUMMARY_SCHEMA = """
    request_number bigint, kind string, reject string, new_number bigint, maintenance_number bigint,
    bill_number bigint, line_number int, amount decimal(19,4), signer_num bigint, resolved string"""

# IDs excluded from `new_number`: two have their own columns, and a meter reading is identified by its bill line.
SECONDARY_ID_COLUMNS = {"bill_number", "maintenance_number", "record_number"}

RuleGroup = Sequence[Rule]
# Maps a rule to the summary columns populated for its accepted requests.
ResultColumnsFunction = Callable[[Rule], dict[str, Column]]


class _AllKindsExcept(Rule):
    def applies(self) -> Column:
        return ~super().applies()

    def kinds_taking(self, argument: str) -> list[str]:
        return []


def _unknown_kind_rule(db: Database, known_rules: Sequence[Rule]) -> Rule:
    """Return a catch-all rule that rejects requests of unknown kinds, so that none is silently skipped."""
    return _AllKindsExcept(
        kinds=[kind for rule in known_rules for kind in rule.kinds],
        arguments=[
            name for name in db["desk_requests"].columns if name not in HEADER_COLUMNS
        ],
        check=lambda _, requests_df: set_reject_reason(
            requests_df, unknown_kind=F.lit(True)
        ),
        record=lambda *_: None,
    )


def build_phases(
    posting: Posting, first_period_months: int, linked: bool
) -> list[list[RuleGroup]]:
    """Return phases of rule groups in dependency order. Groups within a phase can run concurrently.

    Rentals depend on reservations, and inventory entries on services or tasks, only when `linked` is true.
    """
    reservation_groups = [[RESERVATION_RULE]]
    inventory_groups = [[WITHDRAWAL_RULE, RECEIPT_RULE]]
    phases = [
        [[BRANCH_RULE], [GUEST_RULE]],
        [[ROOM_RULE], [EMPLOYEE_RULE], [GUEST_CORRECTION]],
        [[EMPLOYEE_CORRECTION], *(reservation_groups if linked else [])],
        [
            build_rental_and_period_rules(posting, first_period_months),
            [SHIFT_RULE],
            [TRAVEL_DOCUMENT_RULE],
            *([] if linked else reservation_groups),
        ],
        [[INSPECTION_RULE]],
        [
            [*CHARGE_RULES, ROUTINE_SERVICE_RULE, TASK_RULE],
            *([] if linked else inventory_groups),
        ],
        [[ACTION_RULE], RECORD_CORRECTIONS, *(inventory_groups if linked else [])],
    ]
    phases[0].append([_unknown_kind_rule(posting.db, _flatten_rules(phases))])
    return phases


def _flatten_rules(phases: list[list[RuleGroup]]) -> list[Rule]:
    return [rule for groups in phases for rules in groups for rule in rules]


def _linkable_arguments(rules: RuleGroup) -> list[str]:
    return [
        argument
        for argument in LINK_COLUMNS
        if any(rule.kinds_taking(argument) for rule in rules)
    ]


def _union_logs(db: Database, logs: Iterable[str]) -> DataFrame:
    return union_by_name(
        db[name].withColumn("_log", F.lit(log_index))
        for log_index, name in enumerate(logs)
    )


def merge_logs(
    db: Database, logs: Iterable[str], filter_requests: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union the logs, apply `filter_requests` and deduplicate by request number, preferring the log listed first."""
    log_df = _union_logs(db, logs)
    return top_n_per_group(
        filter_requests(log_df), ["request_number"], [F.col("_log")], 1
    ).drop("_log", "ranking")


def _locate_duplicate_requests(staged_df: DataFrame, log_count: int) -> DataFrame:
    """Return the partition and row ID of duplicates to drop. Each request keeps one row, from the first log with it."""
    min_row_ids = (
        F.min(F.when(F.col("_log") == log_index, F.col(ROW_ID)))
        for log_index in range(log_count)
    )
    counts_df = build_lookup_table(
        staged_df,
        ["request_number"],
        F.coalesce(*min_row_ids).alias("_first"),
        F.count("*").alias("_rows"),
    )
    duplicate_keys_df = counts_df.filter(F.col("_rows") > 1).withColumnRenamed(
        "request_number", "_repeated"
    )
    duplicates_df = staged_df.join(
        duplicate_keys_df, F.col("request_number").eqNullSafe(F.col("_repeated"))
    )
    return duplicates_df.filter(F.col(ROW_ID) != F.col("_first")).select(
        "rule_number", ROW_ID
    )


class Replay(Posting):
    """A posting of all request kinds. The logs are read once and staged as Parquet, partitioned by rule.

    Log rows are wide, with argument columns for every kind, so full rows are never shuffled. Duplicates are detected
    from the staged request numbers alone, and removed with an anti join whenever a partition is read.
    """

    logs: Sequence[str] = ("desk_requests",)

    def __init__(
        self, db: Database, release: Release, scratch: Scratch, first_period_months: int
    ):
        super().__init__(db, release, scratch)
        self._progress = ReleaseCheckpoint(
            release, db, logs=self.logs, first_period_months=first_period_months
        )
        self._phases = build_phases(
            self, first_period_months, linked="followup_requests" in self.logs
        )
        self._rules = _flatten_rules(self._phases)
        self._log = self._file(self._pending_log())
        self._busy = {
            self._rules[rule_number]
            for (rule_number,) in self._log.select("rule_number").distinct().collect()
        }
        # Meter readings from the stream may also be pending.
        self._busy |= (
            {utilities.METER_READING_RULE} if utilities.CHARGES_TABLE in db else set()
        )

    def run(self, schema: str, get_result_columns: ResultColumnsFunction) -> DataFrame:
        """Apply all rules with pending requests and publish; return one summary row per request, using `schema`."""

        def apply_rules(rules: RuleGroup) -> DataFrame:
            decisions = self._progress.once(
                f"rules-{self._number_of(rules[0])}", lambda: self.decide(*rules)
            )
            return _summarize_decisions(
                self.record(decisions, *rules), rules, get_result_columns
            )

        summaries = [StoredTable(schema).read(self.db.spark)]
        for groups in self._phases:
            groups = [
                [rule for rule in rules if rule in self._busy] for rules in groups
            ]
            summaries += run_concurrently(
                self.db.spark, apply_rules, filter(None, groups)
            )
        self.publish()
        return union_by_name(summaries)

    def pending(self, rules: RuleGroup) -> list[DataFrame]:
        return [
            self._filed([rule]).select(*HEADER_COLUMNS, *rule.arguments)
            for rule in rules
        ]

    def _file(self, log_df: DataFrame) -> DataFrame:
        staging_path = str(self.scratch / "log")
        tagged_df = with_row_id(log_df).withColumn("rule_number", self._rule_number())
        tagged_df.write.partitionBy("rule_number").parquet(staging_path)
        staged_df = self.db.spark.read.schema(tagged_df.schema).parquet(staging_path)
        duplicates_df = self.scratch.write(
            _locate_duplicate_requests(staged_df, len(self.logs))
        )
        return staged_df.join(duplicates_df, duplicates_df.columns, "left_anti").drop(
            "_log", ROW_ID
        )

    def _filed(self, rules: RuleGroup) -> DataFrame:
        return self._log.filter(
            F.col("rule_number").isin(list(map(self._number_of, rules)))
        )

    def _number_of(self, rule: Rule) -> int:
        return [candidate.kinds for candidate in self._rules].index(rule.kinds)

    def _rule_number(self) -> Column:
        return F.coalesce(
            *(
                F.when(rule.applies(), rule_number)
                for rule_number, rule in enumerate(self._rules)
            )
        )

    def _pending_log(self) -> DataFrame:
        log_df = _union_logs(self.db, self.logs)
        return (
            log_df.join(self.db[JOURNAL_TABLE], "request_number", "left_anti")
            if JOURNAL_TABLE in self.db
            else log_df
        )


class LinkedReplay(Replay):
    """A replay of both logs that resolves each rule group's links against the journal before applying its rules."""

    logs = tuple(LOG_SCHEMAS)

    def __init__(
        self, db: Database, release: Release, scratch: Scratch, first_period_months: int
    ):
        super().__init__(db, release, scratch, first_period_months)
        self._resolved: dict[int, DataFrame] = {}
        self._salting = Salting.sampled(self._log, explode_links())

    def pending(self, rules: RuleGroup) -> list[DataFrame]:
        self._resolve(rules)

        def get_valid_requests(rule: Rule, unresolved_df: DataFrame) -> DataFrame:
            return (
                accepted(self._own(rule)).select(
                    *unresolved_df.columns, RESOLVED_LINKS_COLUMN
                )
                if _linkable_arguments([rule])
                else unresolved_df
            )

        return list(map(get_valid_requests, rules, super().pending(rules)))

    def decide(self, *rules: Rule) -> StoredTable:
        checked_df = self.preview(*rules)
        resolved_dfs = (
            select_submitted_arguments(self._own(rule), [rule], RESOLVED_LINKS_COLUMN)
            for rule in rules
            if _linkable_arguments([rule])
        )
        return self.release.write(
            JOURNAL_TABLE,
            union_by_name(
                [checked_df, *(df.filter(~missing("reject")) for df in resolved_dfs)]
            ),
        )

    def record(self, decisions: StoredTable, *rules: Rule) -> DataFrame:
        decisions_df = super().record(decisions, *rules)
        if _linkable_arguments(rules):
            self.add(
                "request_links",
                decisions_df.select("request_number", F.inline(RESOLVED_LINKS_COLUMN)),
            )
        return decisions_df

    def _pending_log(self) -> DataFrame:
        return nullify_ignored_links(super()._pending_log(), self._rules)

    def _own(self, rule: Rule) -> DataFrame:
        return self._resolved[self._number_of(rule)].filter(rule.applies())

    def _resolve(self, rules: RuleGroup) -> None:
        # Computing a preview resolves its own rule's links as a side effect.
        preview_dfs = [rule.foresight() for rule in rules if rule.foresight]
        rules = [
            rule
            for rule in rules
            if _linkable_arguments([rule])
            and self._number_of(rule) not in self._resolved
        ]
        if arguments := _linkable_arguments(rules):
            columns = (
                *HEADER_COLUMNS,
                *group_kinds_by(lambda rule: rule.arguments, rules),
                *map(link_of, arguments),
            )
            requests_df = self._filed(rules).select(*columns)
            generated_ids_df = self._made(arguments, preview_dfs)
            resolved_df = resolve_links(
                requests_df, arguments, generated_ids_df, self._salting
            )
            self._resolved |= dict.fromkeys(
                map(self._number_of, rules), self.scratch.write(resolved_df)
            )

    def _made(
        self, arguments: Sequence[str], preview_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        """Return the IDs that these arguments' links can reference, from earlier runs, earlier phases and previews."""
        kinds_by_id_column = group_kinds_by(
            lambda rule: set(map(LINK_COLUMNS.get, arguments)) & set(rule.draws),
            self._rules,
        )
        schema = ", ".join(
            [
                JOB_SCHEMAS[JOURNAL_TABLE],
                *(f"{id_column} bigint" for id_column in kinds_by_id_column),
            ]
        )
        journal_paths = (
            self.release.tables[JOURNAL_TABLE].paths
            if JOURNAL_TABLE in self.release.tables
            else []
        )
        # Previews omit requests that were rejected because of their own links, so include the log's headers too.
        header_dfs = [self._log.select(*HEADER_COLUMNS)] if preview_dfs else []
        return get_generated_ids(
            union_by_name(
                [
                    StoredTable(schema, journal_paths).read(self.db.spark),
                    *preview_dfs,
                    *header_dfs,
                ]
            ),
            kinds_by_id_column,
        )


def _summarize_decisions(
    decisions_df: DataFrame, rules: RuleGroup, get_result_columns: ResultColumnsFunction
) -> DataFrame:
    cases_by_column = {}
    for rule in rules:
        for name, value in get_result_columns(rule).items():
            cases_by_column.setdefault(name, []).append(
                F.when(rule.applies() & missing("reject"), value)
            )
    columns = (
        F.coalesce(*cases).alias(name) for name, cases in cases_by_column.items()
    )
    return decisions_df.select("request_number", "kind", "reject", *columns)


def _id_columns(rule: Rule) -> dict[str, Column]:
    columns = {
        "record_number": F.col(id_column)
        for id_column in rule.draws[:1]
        if id_column in SERIAL_SOURCES
    }
    if "bill_number" in rule.draws or "line_number" in rule.draws:
        columns["bill_number"] = F.col("bill_number")
    if "line_number" in rule.draws:
        columns["line_number"] = F.col("line_number")
    return columns


def _id_and_link_columns(rule: Rule) -> dict[str, Column]:
    columns = {
        "new_number": F.col(id_column)
        for id_column in rule.draws
        if id_column in SERIAL_SOURCES.keys() - SECONDARY_ID_COLUMNS
    }
    exprs_by_id_column = {
        "maintenance_number": {"maintenance_number": "maintenance_number"},
        "bill_number": {
            "bill_number": "bill_number",
            "line_number": "1",
            "amount": "fee",
            "signer_num": "manager_num",
        },
        "line_number": {
            "bill_number": "bill_number",
            "line_number": "line_number",
            "amount": "line.amount",
        },
        "entry_number": {"signer_num": "accountant_num"},
    }
    columns |= {
        name: F.expr(sql)
        for id_column in rule.draws
        for name, sql in exprs_by_id_column.get(id_column, {}).items()
    }
    if _linkable_arguments([rule]):
        formatted_links = F.transform(
            RESOLVED_LINKS_COLUMN,
            lambda link: F.concat_ws("=", link.argument, link.number),
        )
        columns["resolved"] = F.when(
            lists.length(RESOLVED_LINKS_COLUMN) > 0, F.array_join(formatted_links, ";")
        )
    return columns


def desk_request_replay(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    first_period_months: int = tariffs.FIRST_PERIOD_MONTHS,
) -> DataFrame:
    """Apply all pending requests in order, each seeing the records created by earlier ones, and publish all tables.

    Returns one row per request: its kind, its `reject` reason, the `record_number` of the branch, guest, rental or
    other numbered record it created, and the bill and line it created or charged.

    Kinds with no pending requests are skipped. A restarted run reuses the checkpointed decisions of completed phases,
    provided that neither the tables nor the log have changed.
    """
    db = Database.open(spark, source)
    with Scratch(spark) as scratch:
        replay = Replay(
            db,
            Release(spark, target, db, "desk_request_replay"),
            scratch,
            first_period_months,
        )
        return replay.run(SUMMARY_SCHEMA, _id_columns)


def linked_request_replay(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    first_period_months: int = tariffs.FIRST_PERIOD_MONTHS,
) -> DataFrame:
    """Replay `desk_requests` and `followup_requests` as one log, where requests can use IDs generated by earlier ones.

    Extends `desk_request_replay` with links, which may also reference requests applied by an earlier run or job. If a
    request number is in both logs, `desk_requests` takes precedence. `request_links` stores each link's resolved ID.

    Returns one row per request, with its kind and `reject` reason. An accepted request also has the `new_number` of the
    branch, employee, guest, reservation, rental, service, entry, inspection or damage it created; the task it opened;
    the bill line it added, with its `amount`; `signer_num`, the manager of its new bill or the accountant of its
    entry; and its `resolved` links, such as "guest_num=7;reservation_number=12".

    Reject reasons checked before the kind-specific ones: `bad_link`, `rejected_link`.
    """
    db = Database.open(spark, source)
    with Scratch(spark) as scratch:
        replay = LinkedReplay(
            db,
            Release(spark, target, db, "linked_request_replay"),
            scratch,
            first_period_months,
        )
        return replay.run(LINKED_SUMMARY_SCHEMA, _id_and_link_columns)
