"""Incremental validation of a release's constraints.

Row-level violations are counted by the write tasks, so they need no extra scan. Unique and foreign key constraints are
checked by reading back the written columns. Data already validated by the previous release isn't checked again.
"""

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roomledger.operators.frames import union_by_name
from roomledger.sources.constraints import Constraint, References, RowRule, Unique
from roomledger.sources.database import Database, StoredTable, is_subpath


class ConstraintValidator:
    """Validates the constraints of one release, starting with those inherited from `base`."""

    def __init__(self, base: Database):
        self.constraints = dict(base.constraints)
        self._base = base
        self._observed: dict[tuple[Constraint, str], int] = {}

    def watch(
        self,
        table: str,
        path: str,
        df: DataFrame,
        write_fn: Callable[[DataFrame], None],
    ) -> None:
        """Call `write_fn` on the rows destined for `path`, counting row-level violations as observed metrics."""
        rules = [
            rule
            for rule in self.constraints.values()
            if rule.table == table and isinstance(rule, RowRule)
        ]
        if not rules:
            return write_fn(df)
        observation = Observation()
        metrics = (F.zeroifnull(F.sum(rule.faults(df))) for rule in rules)
        write_fn(
            df.observe(
                observation,
                *(
                    metric.alias(f"rule_{index}")
                    for index, metric in enumerate(metrics)
                ),
            )
        )
        self._observed |= {
            (rule, path): count for rule, count in zip(rules, observation.get.values())
        }

    def violations(self, tables: Mapping[str, StoredTable]) -> dict[str, int]:
        """Return the number of invalid records in `tables` for each violated constraint."""
        candidate_db = Database(self._base.spark, dict(tables))
        counts = Counter()
        count_dfs = []
        for rule in (
            rule for rule in self.constraints.values() if rule.table in tables
        ):
            unvalidated_paths = self._unproved(rule, tables)
            counts[rule.name] = sum(
                self._observed.get((rule, path), 0) for path in unvalidated_paths
            )
            if paths_to_scan := [
                path for path in unvalidated_paths if (rule, path) not in self._observed
            ]:
                count_df = rule.tallies(
                    self._rows_to_check(rule, tables[rule.table], paths_to_scan),
                    candidate_db,
                )
                count_dfs.append(
                    count_df.toDF("faults").withColumn("rule", F.lit(rule.name))
                )
        if count_dfs:
            counts.update(
                dict(union_by_name(count_dfs).groupBy("rule").sum("faults").collect())
            )
        # Advance the baseline so the next call only checks changed data and constraints that failed.
        candidate_db.constraints = {
            name: rule for name, rule in self.constraints.items() if not counts[name]
        }
        self._base = candidate_db
        return dict(+counts)

    def _unproved(
        self, rule: Constraint, tables: Mapping[str, StoredTable]
    ) -> list[str]:
        """Return the paths to validate: new ones, or all if the constraint is new or its parent may have lost rows."""
        base_tables = self._base.stored
        is_validated = (
            self._base.constraints.get(rule.name) == rule and rule.table in base_tables
        )
        if is_validated and isinstance(rule, References):
            is_validated = rule.parent in base_tables and not _paths_not_in(
                base_tables[rule.parent], tables[rule.parent]
            )
        return (
            _paths_not_in(tables[rule.table], base_tables[rule.table])
            if is_validated
            else tables[rule.table].paths
        )

    def _rows_to_check(
        self, rule: Constraint, table: StoredTable, paths: list[str]
    ) -> DataFrame:
        """Read the rows in `paths`. For a unique constraint, also include rows in other paths with matching keys."""
        df = table.only(paths).read(self._base.spark)
        other_paths = [path for path in table.paths if path not in paths]
        if not isinstance(rule, Unique) or not other_paths:
            return df
        other_df = (
            table.only(other_paths)
            .read(self._base.spark)
            .withColumn("_key", rule.key())
        )
        return union_by_name(
            [
                df,
                other_df.join(df.select(rule.key().alias("_key")), "_key", "left_semi"),
            ]
        )


def _paths_not_in(table: StoredTable, other: StoredTable) -> list[str]:
    return [
        path
        for path in table.paths
        if not any(is_subpath(path, other_path) for other_path in other.paths)
    ]
