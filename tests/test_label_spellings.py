"""Tests for label spelling normalization, using synthetic rows and hand-computed expected values."""

import pytest

from roomledger import Database
from roomledger.functions.labels import collate_label
from roomledger.quality.spellings import label_spelling_repair, with_canonical_label
from roomledger.reports.guests import visitors_by_nationality
from tests.support import (
    assert_same_records,
    read_database,
    records,
    rows,
    write_database,
)

NATIONALITIES = [
    "rur ",
    "rur ",
    "Rur",
    "RUR  ",
    " Rur",
    "Rur\t",
    "Rúr",
    "RÚR",
    "Жук",
    "жук",
    "",
    "  ",
    None,
]
EXPECTED_LABELS = [
    "rur",
    "rur",
    "rur",
    "rur",
    " Rur",
    "Rur\t",
    "RÚR",
    "RÚR",
    "Жук",
    "Жук",
    "",
    "",
    None,
]


def database(db_path, nationalities, statuses, categories):
    feedback = [
        {"feedback_number": n, "status": status, "description": "h "}
        for n, status in enumerate(statuses)
    ]
    guests = [
        {"guest_num": n, "nationality": value, "profession": "RUR"}
        for n, value in enumerate(nationalities)
    ]
    guests[0]["feedback"], guests[1]["feedback"] = feedback, []
    tasks = [
        {"maintenance_number": n, "category": category}
        for n, category in enumerate(categories)
    ]
    damages = [
        {"damage_number": n, "maintenance": task}
        for n, task in enumerate([*tasks, None])
    ]
    tables = {
        "guests": guests,
        "inspections": [
            {"inspection_number": 1, "damages": damages},
            {"inspection_number": 2},
        ],
    }
    return write_database(
        db_path, tables | {"branches": [{"branch_number": 1, "province": "RUR"}]}
    )


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    db_path = database(
        tmp_path_factory.mktemp("db"),
        NATIONALITIES,
        ["h", "H", None, "H "],
        ["Tap", "tap ", "tap "],
    )
    return (
        Database.open(spark, db_path),
        label_spelling_repair(spark, db_path, db_path),
        Database.open(spark, db_path),
    )


def test_selects_most_frequent_spelling_and_breaks_ties_by_code_point(repaired):
    assert rows(
        repaired[1].filter("field != 'nationality' or lower(trim(spelling)) = 'rur'")
    ) == [
        ("feedback_status", "H", "H", 1, 3),
        ("feedback_status", "H ", "H", 1, 3),
        ("feedback_status", "h", "H", 1, 3),
        ("nationality", " Rur", " Rur", 1, 1),
        ("nationality", "RUR  ", "rur", 1, 4),
        ("nationality", "Rur", "rur", 1, 4),
        ("nationality", "rur ", "rur", 2, 4),
        ("province", "RUR", "RUR", 1, 1),
        ("task_category", "Tap", "tap", 1, 3),
        ("task_category", "tap ", "tap", 2, 3),
    ]


def test_repair_changes_only_labels_and_is_idempotent(spark, repaired, tmp_path):
    expected = read_database(
        database(
            tmp_path / "right", EXPECTED_LABELS, ["H", "H", None, "H"], ["tap"] * 3
        )
    )
    label_spelling_repair(spark, repaired[2], tmp_path / "again")
    for db in (repaired[2], Database.open(spark, tmp_path / "again")):
        for table in ("guests", "branches", "inspections"):
            assert_same_records(records(db[table]), expected[table])


def test_spellings_group_by_collation_before_repair_and_by_value_after(spark, repaired):
    before, _, after = repaired
    assert rows(
        before["guests"].groupBy(collate_label("nationality")).count(), "count"
    ) == [(1,)] * 3 + [(2,)] * 3 + [(4,)]
    assert {
        label for (label,) in rows(visitors_by_nationality(spark, after), "nationality")
    } == set(EXPECTED_LABELS)


@pytest.mark.parametrize("broadcast", [True, False])
def test_unseen_spelling_resolves_to_canonical_label(
    spark, repaired, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    input_df = spark.sql(
        "SELECT posexplode(array('rUr   ', 'ЖУК ', 'rùr', ' ', NULL)) AS (place, typed)"
    )
    actual = rows(
        with_canonical_label(input_df, "typed", repaired[2], "nationality"),
        "place",
        "label",
    )
    assert [label for _, label in actual] == ["rur", "Жук", None, "", None]
