"""Request processing shared by all desk jobs.

* Requests are deduplicated and applied in `request_number` order.
* New records get gapless sequential IDs, continuing from the largest stored ID.
* Every decision is appended to `request_journal`, and rejected requests to `rejected_requests`.
* All tables that a job changes are published atomically.
* The target becomes the source plus the job's changes, so reruns from the same source are idempotent.
  To chain jobs or update in place, use the previous target as the source: journalled requests are skipped.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomledger.desk.checks import BEFORE_LOG, accepted, missing
from roomledger.desk.numbering import SERIAL_SOURCES, materialize_and_assign_ids
from roomledger.operators.frames import union_by_name
from roomledger.operators.merge import append_children
from roomledger.session import run_concurrently
from roomledger.sources.database import Database, DirPath, StoredTable
from roomledger.sources.files import Scratch
from roomledger.sources.release import Release
from roomledger.sources.schemas import (
    CHILD_LIST_PARENTS,
    JOB_SCHEMAS,
    JOURNAL_TABLE,
    PRIMARY_KEYS,
    UPSERT_TABLES,
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
StepFunction = Callable[["Posting", DataFrame], DataFrame]

HEADER_COLUMNS = ("request_number", "requested_at", "kind")


@dataclass(frozen=True, eq=False)
class Rule:
    """Validation and write logic for one or more request kinds.

    `check` receives the requests with their `arguments`, leaves those columns unchanged, and adds `reject` and
    any lookup columns. Each accepted request is then assigned the IDs listed in `draws` (see `numbering`), and
    `record` stages the table changes for the accepted requests.

    `search` is an expensive lookup shared by several rules. It runs once on the union of their `check` outputs,
    and each rule's `settle` then makes the final accept or reject decision.

    `ignores` maps a kind to the arguments that only the rule's other kinds take. If a rule's requests may depend on
    those of another rule in the same `apply` call, its `foresight` returns a preview of that rule's decisions.
    """

    kinds: Sequence[str]
    arguments: Sequence[str]
    check: StepFunction
    record: Callable[["Posting", DataFrame], None]
    draws: Sequence[str] = ()
    search: StepFunction | None = None
    settle: StepFunction | None = None
    ignores: Mapping[str, Sequence[str]] | None = None
    foresight: Callable[[], DataFrame] | None = None

    def applies(self) -> Column:
        return F.col("kind").isin(*self.kinds)

    def kinds_taking(self, argument: str) -> list[str]:
        ignored = self.ignores or {}
        return [
            kind
            for kind in self.kinds
            if argument in self.arguments and argument not in ignored.get(kind, ())
        ]


class Posting:
    """Stages one run's changes to a database until they are published."""

    def __init__(self, db: Database, release: Release, scratch: Scratch):
        self.db = db
        self.release = release
        self.scratch = scratch
        self.published: Database | None = None
        self._accepted: dict[str, DataFrame] = {}
        self._added: dict[str, list[DataFrame]] = defaultdict(list)
        self._edits: dict[str, list[tuple[DataFrame, MergeFunction]]] = defaultdict(
            list
        )

    def apply(self, *rules: Rule) -> DataFrame:
        """Validate and record the rules' pending requests, and return the journalled decisions.

        Rules that generate the same ID must be applied in one call so that they share one sequence.
        """
        return self.record(self.decide(*rules), *rules)

    def decide(self, *rules: Rule) -> StoredTable:
        """Run all validation and write the decisions for the journal. This is the first phase of `apply`."""
        return self.release.write(JOURNAL_TABLE, self.preview(*rules))

    def record(self, decision_table: StoredTable, *rules: Rule) -> DataFrame:
        """Journal the decisions and stage the resulting changes. This is the second phase of `apply`."""
        decisions = decision_table.read(self.db.spark)
        kinds_by_id = group_kinds_by(
            lambda rule: SERIAL_SOURCES.keys() & rule.draws, rules
        )
        max_ids = (
            F.max(F.when(F.col("kind").isin(kinds), F.col(id_col)))
            for id_col, kinds in kinds_by_id.items()
        )
        count, *max_ids = decisions.agg(F.count("*"), *max_ids).first()
        if not count and JOURNAL_TABLE in self.db:
            return decisions
        self.release.serials.update(
            {
                id_col: value
                for id_col, value in zip(kinds_by_id, max_ids)
                if value is not None
            }
        )
        self.release.attach(
            JOURNAL_TABLE, StoredTable(JOB_SCHEMAS[JOURNAL_TABLE], decision_table.paths)
        )
        self.add(
            "rejected_requests",
            select_submitted_arguments(decisions.filter(~missing("reject")), rules),
        )
        for rule in rules:
            accepted_requests = accepted(decisions).filter(rule.applies())
            self._accepted.update(dict.fromkeys(rule.kinds, accepted_requests))
            rule.record(self, accepted_requests)
        return decisions

    def preview(self, *rules: Rule) -> DataFrame:
        """Validate the rules' pending requests and assign IDs, without recording anything."""
        validated = union_by_name(self._check(rules))
        kinds_by_id = group_kinds_by(lambda rule: rule.draws, rules)
        return (
            materialize_and_assign_ids(
                self.db, validated, kinds_by_id, self.scratch.write
            )
            if kinds_by_id
            else validated
        )

    def pending(self, rules: Sequence[Rule]) -> list[DataFrame]:
        """Return each rule's pending requests with their arguments, materialized so that they are cheap to reread."""
        requests = self.scratch.write(get_pending_requests(self.db, *rules))
        return [
            requests.filter(rule.applies()).select(*HEADER_COLUMNS, *rule.arguments)
            for rule in rules
        ]

    def accepted(self, kind: str) -> DataFrame | None:
        """Return the requests accepted in this run by the rule for `kind`, or None if that rule wasn't applied."""
        return self._accepted.get(kind)

    def records(self, name: str) -> DataFrame:
        """Return the union of the stored and staged rows of a table or child list, with a `since` column."""
        return union_by_name(
            [
                self._stored(name).withColumn("since", F.lit(BEFORE_LOG)),
                *self._added.get(name, []),
            ]
        )

    def has_added(self, name: str) -> bool:
        return name in self._added

    def add(self, name: str, requests: DataFrame, **values: Column | str) -> None:
        """Stage one new row per request for a table or child list.

        Each field comes from `values`, falling back to the request's column of the same name, then to null.
        """
        overrides = {
            field: F.col(value) if isinstance(value, str) else value
            for field, value in values.items()
        }
        rows = requests.withColumns(overrides | {"since": F.col("request_number")})
        rows = rows.to(StructType(list(self._stored(name).schema)).add("since", "long"))
        self._added[name].append(rows)

    def warn(self, requests: DataFrame, warning: str) -> None:
        """Record in `posting_warnings` that these requests were accepted but not stored exactly as submitted."""
        self.add("posting_warnings", requests, warning=F.lit(warning))

    def edit(self, table: str, changes: DataFrame, merge: MergeFunction) -> None:
        """Stage `merge(rows, changes)` to run after all new rows and children have been added to the table.

        `changes` must include the table's primary key. Only partitions that contain one of its keys are rewritten.
        """
        self._edits[table].append((changes, merge))

    def publish(self) -> None:
        changed_tables = {CHILD_LIST_PARENTS.get(name, name) for name in self._added}
        run_concurrently(
            self.db.spark, self._write, sorted(changed_tables | self._edits.keys())
        )
        self.published = self.release.publish()

    def _stored(self, name: str) -> DataFrame:
        return self.db.children(name) if name in CHILD_LIST_PARENTS else self.db[name]

    def _nesting(self, name: str) -> tuple[DataFrame, MergeFunction]:
        children = union_by_name(self._added[name])
        key, *fields, since = children.columns
        return children, partial(
            append_children,
            key=key,
            column=name,
            element=F.struct(*fields),
            order=since,
        )

    def _check(self, rules: Sequence[Rule]) -> Iterable[DataFrame]:
        def validate(rule: Rule) -> DataFrame:
            return rule.check(self, pending[rule])

        pending = dict(zip(rules, self.pending(rules)))
        validated = dict(zip(rules, run_concurrently(self.db.spark, validate, rules)))
        for search in {rule.search for rule in rules} - {None}:
            search_rules = [rule for rule in rules if rule.search is search]
            search_input = union_by_name(validated[rule] for rule in search_rules)
            search_results = self.scratch.write(search(self, search_input))
            for rule in search_rules:
                other_rule_cols = set(search_input.columns) - set(
                    validated[rule].columns
                )
                validated[rule] = rule.settle(
                    self, search_results.filter(rule.applies()).drop(*other_rule_cols)
                )
        return validated.values()

    def _write(self, table: str) -> None:
        child_lists = [
            name for name in self._added if CHILD_LIST_PARENTS.get(name) == table
        ]
        edits = [*map(self._nesting, child_lists), *self._edits.get(table, [])]
        inserts = [rows.drop("since") for rows in self._added.get(table, [])]

        def apply_changes(*stored: DataFrame) -> DataFrame:
            rows = union_by_name([*stored, *inserts])
            for changes, merge in edits:
                rows = merge(rows, changes)
            return rows

        if edits and table in self.db:
            self.release.rewrite(
                table,
                union_by_name(
                    changes.select(PRIMARY_KEYS[table]) for changes, _ in edits
                ),
                apply_changes,
            )
        elif table in UPSERT_TABLES:
            self.release.upsert(table, apply_changes())
        elif inserts:
            self.release.append(table, apply_changes())


def get_pending_requests(db: Database, *rules: Rule) -> DataFrame:
    """Return the rules' deduplicated requests that aren't journalled yet, with the arguments of all the rules."""
    kind_filter = reduce(or_, (rule.applies() for rule in rules))
    requests = (
        db["desk_requests"]
        .filter(kind_filter)
        .select(*HEADER_COLUMNS, *group_kinds_by(lambda rule: rule.arguments, rules))
    )
    if JOURNAL_TABLE in db:
        requests = requests.join(
            db[JOURNAL_TABLE].filter(kind_filter), "request_number", "left_anti"
        )
    return requests.distinct()


def group_kinds_by(
    get_names: Callable[[Rule], Iterable[str]], rules: Sequence[Rule]
) -> dict[str, list[str]]:
    kinds_by_name = defaultdict(list)
    for rule in rules:
        for name in get_names(rule):
            kinds_by_name[name] += rule.kinds
    return kinds_by_name


def select_submitted_arguments(
    decisions: DataFrame, rules: Sequence[Rule], *extra_cols: str
) -> DataFrame:
    """Select each request's header, reject reason and own rule's arguments.

    Other arguments are set to null, because one rule's argument column can be another rule's result column.
    """
    if len(rules) == 1:
        return decisions.select(
            *HEADER_COLUMNS, "reject", *rules[0].arguments, *extra_cols
        )
    kinds_by_argument = group_kinds_by(lambda rule: rule.arguments, rules)
    argument_cols = [
        F.when(F.col("kind").isin(kinds), F.col(argument)).alias(argument)
        for argument, kinds in kinds_by_argument.items()
    ]
    return decisions.select(*HEADER_COLUMNS, "reject", *argument_cols, *extra_cols)


def read_journal(db: Database, schema: str) -> DataFrame:
    """Read the journal with a wider schema; its files also contain each request's arguments and results."""
    return StoredTable(
        schema, db.stored[JOURNAL_TABLE].paths if JOURNAL_TABLE in db.stored else []
    ).read(db.spark)


@contextmanager
def open_posting(db: Database, release: Release) -> Iterator[Posting]:
    """Yield a `Posting` for the database, and publish it if the block exits without an error."""
    with Scratch(db.spark) as scratch:
        posting = Posting(db, release, scratch)
        yield posting
        posting.publish()


def post_and_open(
    db: Database, target: DirPath | None, *rules: Rule
) -> tuple[DataFrame, Database]:
    """Apply rules to a database's pending requests; return the decisions and the published database."""
    kinds = ", ".join(kind for rule in rules for kind in rule.kinds)
    with open_posting(
        db, Release(db.spark, target, db, f"requests of kind {kinds}")
    ) as posting:
        decisions = posting.apply(*rules)
    return decisions, posting.published


def post_requests(db: Database, target: DirPath | None, *rules: Rule) -> DataFrame:
    """Apply rules to a database's pending requests, publish the result and return the decisions."""
    return post_and_open(db, target, *rules)[0]
