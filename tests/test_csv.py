"""CSV round-trip tests. All names, phone numbers and malformed records are synthetic."""

from datetime import date, datetime

import pytest

from roomledger import Database
from roomledger.plans.load import load_dump, load_export
from roomledger.reports.staff import branch_contacts, employee_details
from roomledger.sources.csv_dump import get_dump_schemas, write_dump
from tests.support import (
    assert_same_records,
    read_database,
    records,
    rows,
    write_database,
)

EDGE_CASE_STRINGS = [
    *(
        "007",
        " padded ",
        "NULL",
        "null",
        "#no comment",
        "\t",
        "\x00",
        "\ufeffmarked",
        "😀",
        "long " * 5000,
    ),
    *(
        '"',
        '""',
        '"quoted"',
        'a,"b',
        "\\",
        '\\"',
        "a\\",
        "\n",
        "\r",
        "a\r\nb",
        '"\n"',
        "end\r",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(2019, 3, 10, 2, 30, 0, 1),
    datetime.max,
]


def test_dump_round_trip_preserves_values_except_empty_strings(spark, odd, tmp_path):
    tables = read_database(odd)
    tables["employees"] += [
        {"employee_num": -n, "email": text, "phones": [text]}
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    tables["reservations"] += [
        {
            "reservation_number": -n,
            "branch_number": 1,
            "created_time": timestamp,
            "check_in": timestamp.date(),
        }
        for n, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    tables = read_database(write_database(tmp_path / "db", tables))
    tables["employee_phones"] = [
        e | {"phone": phone} for e in tables["employees"] for phone in e["phones"] or []
    ]
    tables["reserved_rooms"] = [
        r | {"room_number": n}
        for r in tables["reservations"]
        for n in r["room_numbers"] or []
    ]

    write_dump(spark, tmp_path / "db", tmp_path / "dump")
    column_stats = {
        row[:2]: row[2:]
        for row in rows(load_dump(spark, tmp_path / "dump", tmp_path / "out"))
    }

    loaded_db = Database.open(spark, tmp_path / "out")
    assert rows(loaded_db["misfit_records"]) == []
    for name, schema in get_dump_schemas().items():
        expected = [
            {key: None if row[key] == "" else row[key] for key in schema.names}
            for row in tables[name]
        ]
        assert loaded_db[name].schema == schema
        assert_same_records(records(loaded_db[name]), expected)
        for column, dtype in loaded_db[name].dtypes:
            values = [row[column] for row in expected if row[column] is not None]
            char_count = sum(map(len, values)) if dtype == "string" else None
            null_count = len(expected) - len(values)
            assert column_stats.pop((name, column)) == (
                len(expected),
                null_count,
                len(set(values)),
                char_count,
            )
    assert not column_stats


def test_load_quarantines_malformed_records_and_rerun_overwrites(
    spark, empty, tmp_path
):
    dump_dir = tmp_path / "dump"
    target = tmp_path / "out"
    write_dump(spark, empty, dump_dir)
    malformed = ["x,02", "3", "4,04,extra", "99999999999999999999,05"]
    (dump_dir / "employee_phones" / "more.csv").write_text(
        "\n".join(["employee_num,phone", "1,01", *malformed, "6,"])
    )
    for _ in range(2):
        stats_df = load_dump(spark, dump_dir, target)
    loaded_db = Database.open(spark, target)
    assert rows(loaded_db["employee_phones"]) == [(1, "01"), (6, None)]
    assert rows(loaded_db["misfit_records"]) == sorted(
        ("employee_phones", line, "malformed") for line in malformed
    )
    assert ("rentals", "rental_type", 0, 0, 0, 0) in rows(stats_df)


def test_dump_with_header_mismatch_is_not_published(spark, empty, tmp_path):
    write_dump(spark, empty, tmp_path / "dump")
    (tmp_path / "dump/employee_phones/swapped.csv").write_text(
        "phone,employee_num\n01,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_dump(spark, tmp_path / "dump", tmp_path / "out")
    assert Database.open(spark, tmp_path / "out").stored == {}


def test_staff_reports_run_on_loaded_export(spark, tmp_path):
    files = {
        "Branch": "1,North,12,Elm,Upper,Hill,Lakes,00120,north@example.org",
        "BranchTelephone": "0299,1\r\n0211,1",
        "Employee": "7,Ann,,Lee,An,1990-11-16,F,1,Elm,Upper,Hill,Lakes,00120,300,0042,Rur,ann@example.org,1",
        "EmployeeWorkingShift": "MO,8,0,8,7\r\nTU,8,0,9,7",
        "Manager": "7",
        "RoomServiceAction": '1,Mop,"First, wet.\nThen ""dry""."',
        "Vendor": "1,Mart,D,3,Elm,Upper,Hill,Lakes,00120,,7,2011-12-03 18:09:14.760",
    }
    for table, text in files.items():
        (tmp_path / f"chain_main_{table}.csv").write_bytes(
            f"header\r\n{text}\r\n".encode()
        )
    load_export(spark, tmp_path, tmp_path / "out")
    db = Database.open(spark, tmp_path / "out")
    assert rows(employee_details(spark, db)) == [
        (7, "0042", "Ann Lee", "F", 28, 1, "North", "Manager", 300, 8)
    ]
    assert rows(branch_contacts(spark, db), "postal_code", "phone") == [
        ("00120", "0211")
    ]
    assert rows(db["RoomServiceAction"], "description") == [
        ('First, wet.\nThen "dry".',)
    ]
    assert rows(db["Vendor"], "email", "created_time") == [
        (None, datetime(2011, 12, 3, 18, 9, 14, 760000))
    ]
    assert rows(db["Employee"], "birth_date") == [(date(1990, 11, 16),)]


def test_load_export_builds_catalog_and_quarantines_invalid_records(spark, tmp_path):
    files = {
        "Branch": "1,North,,,,,,,\n,Nameless,,,,,,,",
        "Room": "1,101,STD,1\n2,201,STD,2\n1,x,STD,1",
        "Supply": "1,Mop,R,30,Tools\n2,Soap,N,5,",
        "ReturningSupply": "90,1\n15,3",
        "RoomServiceAction": "1,Dusting,",
        "RoomObjectModel": "1,0042,Chair,Oak,Brown",
        "ExternalOperative": "1,Bo,,Ek",
    }
    for table, text in files.items():
        (tmp_path / f"{table}.csv").write_text(f"header\n{text}\n")
    assert rows(
        load_export(spark, tmp_path, tmp_path / "out").drop("phones", "roles")
    ) == [
        ("action", 1, 12, "Dusting", None, None, None),
        ("branch", 1, None, "North", 1, None, None),
        ("object_model", 1, 13, "Chair", None, None, None),
        ("operative", 1, 14, "Bo Ek", None, None, None),
        ("supply", 1, 11, "Mop", None, 30, 90),
        ("supply", 2, 21, "Soap", None, 5, None),
    ]
    assert rows(Database.open(spark, tmp_path / "out")["misfit_records"]) == [
        ("Branch", ",Nameless,,,,,,,", "no_key"),
        ("ReturningSupply", "15,3", "no_parent"),
        ("Room", "1,x,STD,1", "malformed"),
        ("Room", "2,201,STD,2", "no_parent"),
    ]


def test_load_export_raises_when_no_files_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_export(spark, tmp_path, tmp_path / "out")
