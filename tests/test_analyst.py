"""Tests that SQL queries over the views and SQL functions match the DataFrame API."""

import re
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from roomledger import Database
from roomledger.analyst.calls import (
    apply_lateral_lookups,
    service_call_lookups,
    withdrawal_call_lookups,
)
from roomledger.analyst.catalog import (
    parse_named_statements,
    read_packaged_script,
    query,
)
from roomledger.analyst.scripts import run_script, sql_query, sql_retrieval_run
from roomledger.cli import main
from roomledger.functions.labels import full_name, room_code
from roomledger.functions.times import age, week_number
from roomledger.reports.guests import (
    guest_profile,
    guest_rental_history,
    rental_guest_list,
)
from roomledger.reports.payments import rental_bill_payments, top_monthly_transactions
from roomledger.reports.payroll import employee_payroll, top_wage_by_branch
from roomledger.reports.rooms import room_status
from roomledger.reports.services import rental_service_actions
from tests.support import read_database, rows

SLOW_PLAN_NODE_PATTERN = "NestedLoop|Cartesian|Python|Pandas"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def db(spark, odd):
    return Database.open(spark, odd)


def test_sql_functions_return_expected_values(db):
    sql = """
        SELECT age(DATE '2000-02-29', DATE '2023-02-28') a, age(DATE '2000-02-29', DATE '2023-03-01') b,
               full_name('Kai', NULL, 'Ola') c, full_name('Kai', '', 'Ola') d, full_name('Kai', 'M', NULL) e,
               room_code(11, 101) f, week_number(DATE '2019-01-05') g, week_number(DATE '2019-01-06') h,
               same_label('Türk  ', 'TÜRK') i, same_label(' Türk', 'Türk') j"""
    assert rows(query(db, sql)) == [
        (22, 23, "Kai Ola", "Kai  Ola", None, "11101", 1, 2, True, False)
    ]


def test_sql_functions_match_column_expressions(db):
    sql = """
        SELECT full_name(first_name, middle_name, last_name) a, age(birth_date, :day) b,
               room_code(branch_number, room_number) c, week_number(date(start_time)) d
        FROM rentals JOIN guests USING (guest_num)"""
    day = date(2019, 11, 15)
    stays_df = db["rentals"].join(db["guests"], "guest_num")
    expected_df = stays_df.select(
        full_name(), age(day), room_code(), week_number("start_time")
    )
    assert rows(query(db, sql, day=day)) == rows(expected_df) != []


def test_parameters_bind_as_literals_and_timestamps_ignore_time_zone(spark, db):
    dst_gap_time = datetime(2019, 3, 10, 2, 30)
    sql_injection = "x' OR '1' = '1"
    params = [f"a={sql_injection}", "b=[1,2]", "c=007"]
    result_df = sql_query(
        spark,
        db,
        text="SELECT :a a, :b b, :c c, :as_of d",
        parameters=params,
        as_of=dst_gap_time,
    )
    assert rows(result_df) == [(sql_injection, [1, 2], "007", dst_gap_time)]


def test_weekly_wages_match_payroll_report_without_python_udfs(spark, sample, plan_of):
    payroll_df = employee_payroll(spark, sample, branch=1)
    year, week = rows(payroll_df.dropna(), "year", "week")[-1]
    sql = parse_named_statements(read_packaged_script("daily_questions"))[
        "wages_of_week"
    ]
    wages_df = query(Database.open(spark, sample), sql, branch=1, year=year, week=week)
    assert (
        rows(wages_df)
        == rows(payroll_df.where(f"year = {year} AND week = {week}"), *wages_df.columns)
        != []
    )
    assert not re.search(SLOW_PLAN_NODE_PATTERN, plan_of(wages_df))


def test_published_daily_queries_match_reports(spark, sample, tmp_path):
    counts = dict(
        rows(
            sql_retrieval_run(
                spark, sample, tmp_path, parameters=["branch=2", "year=2018"]
            )
        )
    )
    published_db = Database.open(spark, tmp_path)
    reports = {
        "guests_last_seen_here": guest_profile(spark, sample, last_branches=[2]),
        "rooms_to_give_out": room_status(
            spark, sample, branch=2, occupancy="Free", reservation="Not Reserved"
        ),
        "largest_payments": top_monthly_transactions(
            spark, sample, branch=2, year=2018, month=1
        ),
    }
    assert len(counts) == 20 and sum(map(bool, counts.values())) >= 15
    for name, report_df in reports.items():
        assert (
            rows(published_db[name]) == (expected := rows(report_df))
            and counts[name] == len(expected) > 0
        )


def test_custom_script_publishes_atomically(spark, db, odd, tmp_path):
    script = "-- name: few\nSELECT guest_num FROM guests WHERE guest_num <= :most;\n"
    with pytest.raises(AnalysisException):
        run_script(
            db,
            tmp_path / "out",
            f"{script}-- name: broken\nSELECT no_such_column FROM guests",
            {"most": 2},
        )
    for invalid_script in ("SELECT 1", script * 2, script.replace("few", "guests")):
        with pytest.raises(ValueError, match="name"):
            run_script(db, tmp_path / "out", invalid_script, {"most": 2})
    assert not (tmp_path / "out").exists()
    (tmp_path / "own.sql").write_text(script)
    main(
        [
            "sql_retrieval_run",
            odd,
            f"{tmp_path}/out",
            "--script",
            f"{tmp_path}/own.sql",
            "--parameters",
            "most=2",
        ]
    )
    assert rows(Database.open(spark, tmp_path / "out")["few"]) == [(1,), (2,)]


@pytest.mark.parametrize(
    "lookup",
    [
        "current_rental({}, DATE '2019-01-01')",
        "open_bill({}, TIMESTAMP_NTZ '2019-01-01')",
        "first_phones({})",
    ],
)
def test_lateral_lookup_matches_individual_calls(spark, db, plan_of, lookup):
    keys = [2, 2, 7, 999]
    result_df = apply_lateral_lookups(
        db, spark.sql(f"SELECT explode(array{tuple(keys)}) AS n"), [lookup.format("n")]
    )
    expected = {
        n: rows(spark.sql(f"SELECT * FROM {lookup.format(n)}")) or [(None,)]
        for n in set(keys)
    }
    assert rows(result_df) == [
        (n, *row)
        for n in sorted(expected)
        for row in expected[n]
        for _ in range(keys.count(n))
    ]
    assert any(matches != [(None,)] for matches in expected.values()) and not re.search(
        SLOW_PLAN_NODE_PATTERN, plan_of(result_df)
    )


@pytest.mark.parametrize(
    ("lookup", "key", "report"),
    [
        ("guests_of_rental", "rental_number", rental_guest_list),
        ("rentals_of_guest", "guest_num", guest_rental_history),
        ("services_of_rental", "rental_number", rental_service_actions),
        ("payments_of_rental", "rental_number", rental_bill_payments),
        ("top_wage_of_branch", "branch_number", top_wage_by_branch),
    ],
)
def test_lateral_lookup_over_all_keys_matches_report(
    spark, db, plan_of, lookup, key, report
):
    expected_df = report(spark, db).dropna(subset=key)
    result_df = apply_lateral_lookups(
        db, spark.range(200).toDF(key), [f"{lookup}({key})"]
    ).dropna(thresh=2)
    assert rows(result_df, *expected_df.columns) == rows(expected_df) != []
    assert not re.search(SLOW_PLAN_NODE_PATTERN, plan_of(result_df))


def test_province_lookup_ignores_case_and_trailing_spaces(db, odd):
    branches = [
        branch for branch in read_database(odd)["branches"] if branch["province"]
    ]
    sql = "SELECT branch_number FROM branches_in_province(:area)"
    area = f"{branches[0]['province'].swapcase()}  "
    assert (branches[0]["branch_number"],) in rows(query(db, sql, area=area))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("lookups", [service_call_lookups, withdrawal_call_lookups])
def test_chained_lookups_are_planned_as_equi_joins(spark, odd, plan_of, lookups):
    plan = plan_of(lookups(spark, odd))
    assert plan.count("SortMergeJoin") == 3 and not re.search(
        SLOW_PLAN_NODE_PATTERN, plan
    )
