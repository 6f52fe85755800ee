"""Merge corrections into stored records by key.

For each record and field, the non-null value with the highest request number wins, so the merge is idempotent
and independent of arrival order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.desk.checks import accepted, set_reject_reason, join_lookup, missing
from roomledger.desk.inventory import RETURNING_SUPPLY
from roomledger.desk.posting import Posting, Rule, read_journal, post_and_open
from roomledger.operators.frames import union_by_name
from roomledger.operators.merge import latest, update_children, update_rows
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.schemas import (
    CHILD_LIST_PARENTS,
    JOB_SCHEMAS,
    JOURNAL_TABLE,
    PRIMARY_KEYS,
)


def _get_accepted_requests(
    db: Database, kinds: Sequence[str], extra_columns_ddl: str
) -> DataFrame:
    """Read the accepted requests of the given kinds from the journal, across all runs."""
    return accepted(
        read_journal(db, f"{JOB_SCHEMAS[JOURNAL_TABLE]}, {extra_columns_ddl}")
    ).filter(F.col("kind").isin(*kinds))


@dataclass(frozen=True)
class Correction:
    """Specification for one kind of correction.

    `records` names the table or child list, and `only` is an SQL predicate selecting the records that may be updated.
    `key` maps the record's key columns to request columns; `fields` maps each updated field to its source column.
    """

    kind: str
    records: str
    key: Mapping[str, str]
    fields: Mapping[str, str]
    only: str = "true"

    # Columns of `candidates` that identify where a record is stored.
    address: ClassVar[tuple[str, ...]] = ("row_key",)

    def rule(self) -> Rule:
        arguments = {
            column.split(".")[0]
            for column in (*self.key.values(), *self.fields.values())
        }
        return Rule([self.kind], sorted(arguments), self._check, self._record)

    def candidates(self, posting: Posting) -> DataFrame:
        """Return the updatable records, with `row_key` set to the primary key of the table row containing each."""
        table = CHILD_LIST_PARENTS.get(self.records, self.records)
        return (
            posting.records(self.records)
            .filter(self.only)
            .withColumn("row_key", F.col(PRIMARY_KEYS[table]))
        )

    def merge(self, posting: Posting, updates_df: DataFrame) -> None:
        *_, key_column = self.key
        if self.records in CHILD_LIST_PARENTS:
            self._merge_into_list(posting, updates_df, self.records, key_column)
        else:
            update_fn = partial(
                update_rows,
                key=key_column,
                fields=list(self.fields),
                order="request_number",
            )
            posting.edit(self.records, updates_df, update_fn)

    def _merge_into_list(
        self, posting: Posting, updates_df: DataFrame, path: str, child_key: str
    ) -> None:
        table = CHILD_LIST_PARENTS[path.split(".")[0]]
        parent_key = PRIMARY_KEYS[table]
        fields = list(self.fields)
        update_fn = partial(
            update_children,
            keys=[parent_key, child_key],
            path=path,
            fields=fields,
            order="request_number",
        )
        posting.edit(
            table,
            updates_df.withColumn(parent_key, F.col("row_key")).dropna(
                subset=parent_key
            ),
            update_fn,
        )

    def _new_values(self, records_df: DataFrame) -> dict[str, Column]:
        column_types = dict(records_df.dtypes)
        return {
            field: F.col(column).cast(column_types[field])
            for field, column in self.fields.items()
        }

    def _merges_so_far(self, db: Database) -> int:
        if JOURNAL_TABLE not in db:
            return 0
        return (
            _get_accepted_requests(db, [self.kind], "merge_number int")
            .agg(F.zeroifnull(F.max("merge_number")))
            .first()[0]
        )

    def _check(self, posting: Posting, requests: DataFrame) -> DataFrame:
        records_df = self.candidates(posting)
        changes = [
            F.struct(
                F.lit(field).alias("field"),
                F.col(f"_record.{field}").cast("string").alias("old_value"),
                value.cast("string").alias("new_value"),
            )
            for field, value in self._new_values(records_df).items()
        ]
        record_key = F.concat_ws(
            "/", *(F.col(column).cast("string") for column in self.key.values())
        )
        joined_df = join_lookup(
            requests, "_record", records_df, self.key, [*self.address, *self.fields]
        ).select(
            "*",
            *(f"_record.{column}" for column in self.address),
            record_key.alias("record_key"),
            F.array(*changes).alias("changes"),
            F.lit(self._merges_so_far(posting.db) + 1).alias("merge_number"),
        )
        return set_reject_reason(joined_df, unknown_record=missing("_record"))

    def _record(self, posting: Posting, requests: DataFrame) -> None:
        if JOURNAL_TABLE in posting.db:
            # Replay earlier runs' corrections to the same records, so a late-arriving one can't overwrite a newer one.
            previous_df = accepted(
                read_journal(posting.db, requests.schema.toDDL())
            ).filter(F.col("kind") == self.kind)
            requests = requests.unionByName(
                previous_df.join(requests, "record_key", "left_semi")
            )
        keys = {field: F.col(column) for field, column in self.key.items()}
        self.merge(
            posting,
            requests.withColumns(keys | self._new_values(self.candidates(posting))),
        )


class TaskCorrection(Correction):
    """Correction for maintenance tasks, which are stored either nested in the originating damage or standalone."""

    address = ("row_key", "damage_number")

    def candidates(self, posting: Posting) -> DataFrame:
        row_key = F.col("inspection_number").alias("row_key")
        nested_tasks_df = posting.records("damages").select(
            row_key, "damage_number", "since", "maintenance.*"
        )
        return union_by_name([nested_tasks_df, posting.records(self.records)])

    def merge(self, posting: Posting, updates_df: DataFrame) -> None:
        super().merge(posting, updates_df)
        self._merge_into_list(
            posting, updates_df, "damages.maintenance", "damage_number"
        )


GUEST_CORRECTION = Correction(
    kind="set_guest",
    records="guests",
    key={"guest_num": "guest_num"},
    fields={"profession": "person.profession", "email": "person.email"},
).rule()

EMPLOYEE_CORRECTION = Correction(
    kind="set_employee",
    records="employees",
    key={"employee_num": "employee_num"},
    fields={"branch_number": "branch_number"},
).rule()

# Unlike employee transfers, these corrections don't affect the result of any other request.
RECORD_CORRECTIONS = (
    Correction(
        kind="set_wage",
        records="money_transactions",
        key={"transaction_number": "transaction_number"},
        fields={"amount": "amount"},
        only="kind = 'wage'",
    ).rule(),
    Correction(
        kind="set_check_in",
        records="reservations",
        key={"reservation_number": "reservation_number"},
        fields={"check_in": "event_time"},
    ).rule(),
    TaskCorrection(
        kind="set_maintenance",
        records="maintenance_tasks",
        key={"maintenance_number": "child_number"},
        fields={"status": "status"},
    ).rule(),
    Correction(
        kind="set_feedback",
        records="feedback",
        key={"feedback_number": "child_number"},
        fields={
            "status": "status",
            "description": "description",
            "satisfaction": "quantity",
        },
    ).rule(),
    Correction(
        kind="set_room",
        records="rooms",
        key={"branch_number": "branch_number", "room_number": "room_number"},
        fields={"room_size": "type_code"},
    ).rule(),
    Correction(
        kind="set_supply",
        records="catalog_entries",
        key={"catalog_number": "catalog_number"},
        fields={"return_minutes": "quantity"},
        only=f"supply_type = '{RETURNING_SUPPLY}'",
    ).rule(),
)


def guest_update_merge(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Merge profession and email updates into the `guests` table.

    Returns every guest after the merge, with their count of accepted requests. Reject reasons: `unknown_record`.
    """
    _, published_db = post_and_open(
        Database.open(spark, source), target, GUEST_CORRECTION
    )
    requests = _get_accepted_requests(
        published_db, GUEST_CORRECTION.kinds, "guest_num bigint"
    )
    return (
        published_db["guests"]
        .join(requests.groupBy("guest_num").count(), "guest_num", "left")
        .select(
            "guest_num",
            "profession",
            "email",
            F.zeroifnull("count").alias("request_count"),
        )
    )


def record_update_merge(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Merge corrections into wages, reservations, tasks, feedback, rooms, supplies and employees.

    Returns one row per field updated by this or an earlier run, with its original and current values as strings.

    Reject reasons: `unknown_record`.
    """
    rules = EMPLOYEE_CORRECTION, *RECORD_CORRECTIONS
    _, published_db = post_and_open(Database.open(spark, source), target, *rules)
    changes_ddl = (
        "changes array<struct<field: string, old_value: string, new_value: string>>"
    )
    return (
        _get_accepted_requests(
            published_db,
            [rule.kinds[0] for rule in rules],
            f"merge_number int, record_key string, {changes_ddl}",
        )
        .select(
            "kind", "record_key", "request_number", "merge_number", F.inline("changes")
        )
        .filter(~missing("new_value"))
        .groupBy("kind", "record_key", "field")
        .agg(
            F.min_by("old_value", "merge_number").alias("old_value"),
            latest("new_value", "request_number"),
        )
    )
