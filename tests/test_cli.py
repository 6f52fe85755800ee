from datetime import datetime

import pytest

from roomledger import Database
from roomledger.cli import main
from roomledger.reports.guests import guest_profile
from tests.support import request, rows, write_database, write_rows


def test_help_lists_reports_jobs_and_streams(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"free_rooms", "billing_run", "load_dump", "stock_balance_stream"} <= set(
        capsys.readouterr().out.split()
    )


def test_report_parses_typed_options_and_saves_output(spark, sample, tmp_path):
    main(
        [
            "guest_profile",
            sample,
            "--as-of",
            "2018-01-01",
            "--last-branches",
            "1",
            "2",
            "--save",
            str(tmp_path),
        ]
    )
    expected_df = guest_profile(
        spark, sample, as_of=datetime(2018, 1, 1), last_branches=[1, 2]
    )
    assert (
        rows(Database.open(spark, tmp_path)["guest_profile"]) == rows(expected_df) != []
    )


def test_job_publishes_to_target(spark, tmp_path):
    source = write_database(
        tmp_path / "in", {"desk_requests": [request(5, "guest", phone="01")]}
    )
    main(["guest_intake", source, str(tmp_path / "out")])
    assert rows(
        Database.open(spark, tmp_path / "out")["guests"], "guest_num", "phones"
    ) == [(1, ["01"])]


def test_stream_processes_inbox_files(spark, tmp_path):
    entry = {
        "entry_number": 1,
        "entry_time": datetime(2019, 1, 1),
        "entry_type": "W",
        "quantity": 3,
    }
    write_rows(
        tmp_path / "in/0.parquet",
        "inventory_entries",
        [entry | {"branch_number": 1, "supply_number": 2}],
    )
    main(["stock_balance_stream", str(tmp_path / "in"), str(tmp_path / "out")])
    assert rows(
        Database.open(spark, tmp_path / "out")["stock_balances"], "on_hand"
    ) == [(-3,)]
