"""Run parameterized SQL statements and scripts."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roomledger.analyst.catalog import (
    to_sql_parameters,
    parse_named_statements,
    read_packaged_script,
    query,
    register_views_and_functions,
)
from roomledger.defaults import AS_OF
from roomledger.plans.resume import ReleaseCheckpoint
from roomledger.quality.profile import row_counts
from roomledger.session import run_concurrently
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.release import Release
from roomledger.sources.schemas import INPUT_SCHEMAS, JOB_SCHEMAS, LOG_SCHEMAS

# Default parameter values for the `daily_questions` script.
DAILY_PARAMETERS = {
    "branch": 1,
    "nearby_branches": [1, 2, 3],
    "room": 101,
    "first_year": 2017,
    "year": 2019,
    "month": 1,
    "week": 15,
    "chosen_rentals": [1, 2, 100],
    "reservation": 34,
    "guest": 25,
}


def run_script(
    db: Database,
    target: DirPath | None,
    script: str,
    parameters: Mapping[str, object],
    as_of: datetime = AS_OF,
) -> dict[str, DataFrame]:
    """Run the named statements against one database snapshot and atomically publish each result as a table.

    All statements are analyzed before any of them runs. Resuming an interrupted run reuses the completed results.
    """
    statements = parse_named_statements(script)
    values = {**parameters, "as_of": as_of}
    if conflicting_names := statements.keys() & (
        INPUT_SCHEMAS.keys() | JOB_SCHEMAS.keys()
    ):
        raise ValueError(
            f"a result can't be named like a table of the database: {', '.join(sorted(conflicting_names))}"
        )
    register_views_and_functions(db, as_of=as_of, only_for=script)
    sql_parameters = to_sql_parameters(values)
    results = {
        name: db.spark.sql(text, sql_parameters) for name, text in statements.items()
    }
    release = Release(db.spark, target, db, "SQL script")
    checkpoint = ReleaseCheckpoint(
        release, db, logs=list(LOG_SCHEMAS), script=script, values=values
    )
    written_dfs = run_concurrently(
        db.spark, lambda name: checkpoint.table(name, lambda: results[name]), results
    )
    release.publish()
    return dict(zip(results, written_dfs))


def sql_retrieval_run(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    script: str | None = None,
    parameters: Sequence[str] = (),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run an SQL script over the tables, reports and functions, and publish each statement's result as a table.

    `script` is a local file in which each statement follows a header like "-- name: my_result". It defaults to the
    packaged daily queries for a branch. `parameters` like `branch=2` or `chosen_rentals=[4,5]` are bound to named
    parameters like `:branch`. Returns the row count of each statement's result.
    """
    text = (
        Path(script).read_text(encoding="utf-8")
        if script
        else read_packaged_script("daily_questions")
    )
    values = ({} if script else DAILY_PARAMETERS) | _values(parameters)
    return row_counts(
        run_script(Database.open(spark, source), target, text, values, as_of),
        "statement",
    )


def sql_query(
    spark: SparkSession,
    source: Source,
    *,
    text: str,
    parameters: Sequence[str] = (),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run one SQL statement over the tables, reports and functions, with `parameters` like `branch=2`."""
    return query(Database.open(spark, source), text, as_of=as_of, **_values(parameters))


def _values(assignments: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` pairs. Numbers, lists and quoted strings are parsed as JSON; invalid JSON stays a string."""

    def parse_value(text: str) -> object:
        try:
            return json.loads(text, parse_float=Decimal)
        except json.JSONDecodeError:
            return text

    if malformed := [assignment for assignment in assignments if "=" not in assignment]:
        raise ValueError(f"write parameters as name=value, not {malformed[0]!r}")
    return {
        name: parse_value(text)
        for name, text in (assignment.split("=", 1) for assignment in assignments)
    }
