"""Test root cause tracing and retries for cascading rejections. All requests and phone numbers are synthetic."""

import random
from collections import Counter
from datetime import datetime

import pytest

from roomledger import Database
from roomledger.plans.replay import linked_request_replay
from roomledger.plans.retries import (
    blocking_requests,
    rejection_causes,
    retry_requests,
    trace_rejections,
)
from roomledger.sources.files import Scratch
from roomledger.sources.schemas import JOB_SCHEMAS, JOURNAL_TABLE
from tests.support import request, rows, write_database, write_rows

STAY = {
    "branch_number": 1,
    "room_number": 101,
    "type_code": "M",
    "event_time": datetime(2020, 3, 1),
}
GUEST_REQUESTS = [
    request(1, "guest"),
    request(2, "guest"),
    request(3, "guest", phone="03"),
]
FOLLOWUP_REQUESTS = [
    request(4, "rental", guest_num_from=1, guest2_num_from=3, **STAY),
    request(5, "rental", guest_num_from=1, guest2_num_from=2, **STAY),
    request(6, "bill_line", bill_number_from=4, item_name="Towel"),
    request(7, "bill_line", bill_number_from=5, item_name="Key"),
    request(8, "bill_line", bill_number_from=1),
]


@pytest.mark.usefixtures("as_if_large")
def test_root_causes_match_reference_traversal_with_skewed_dependencies(spark):
    rng = random.Random(0)
    journal = []
    links = []
    causes = {}
    for number in range(500):
        candidates = range(number // 100 * 100)
        parents = [
            rng.choice([0, *rng.sample(candidates, 2)])
            for _ in range(rng.randint(0, 3) if candidates else 0)
        ]
        rejected_parents = [n for n in parents if n in causes]
        direct_reject = rng.choice([None, None, "no_phone"]) if number else "no_phone"
        reject = (
            "bad_link"
            if parents and rng.random() < 0.1
            else "rejected_link" if rejected_parents else direct_reject
        )
        if reject == "rejected_link":
            paths = [
                (cause, steps + 1)
                for n in rejected_parents
                for cause, steps in causes[n].items()
            ]
            causes[number] = dict(sorted(paths, reverse=True))
        elif reject:
            causes[number] = {number: 0}
        journal.append((number, None, f"kind {number // 100}", reject))
        links += [
            (number, f"argument {i}", n, None if n in rejected_parents else 1)
            for i, n in enumerate(parents)
        ]
    expected = sorted(
        (
            number,
            journal[number][2],
            cause,
            *journal[cause][2:],
            steps,
            len(steps_by_cause) == 1,
        )
        for number, steps_by_cause in causes.items()
        for cause, steps in steps_by_cause.items()
        if steps
    )
    tables = {JOURNAL_TABLE: journal, "request_links": links}
    db = Database.open(
        spark,
        {
            name: spark.createDataFrame(table, JOB_SCHEMAS[name])
            for name, table in tables.items()
        },
    )
    with Scratch(spark) as scratch:
        causes_df = trace_rejections(db, scratch)
        assert rows(causes_df) == expected
        blocked_counts = dict(
            rows(blocking_requests(causes_df), "cause_request", "held_up")
        )
    assert (
        blocked_counts == Counter(row[2] for row in expected)
        and blocked_counts[0] > 133
    )
    assert max(row[5] for row in expected) >= 3


def test_empty_logs_have_no_rejection_causes(spark, empty):
    assert rows(rejection_causes(spark, empty)) == []


def test_dependent_requests_are_retried_once_all_root_causes_are_corrected(
    spark, tmp_path
):
    def retry(*corrections):
        write_rows(
            path := tmp_path / f"mended/{random.getrandbits(64)}.parquet",
            "desk_requests",
            list(corrections),
        )
        return rows(
            retry_requests(
                Database.open(spark, target), spark.read.parquet(str(path)), target
            )
        )

    tables = {
        "branches": [{"branch_number": 1, "rooms": [STAY]}],
        "desk_requests": GUEST_REQUESTS,
    }
    source = write_database(
        tmp_path / "in", tables | {"followup_requests": FOLLOWUP_REQUESTS * 2}
    )
    target = tmp_path / "out"
    assert rows(
        rejection_causes(spark, source, target),
        "request_number",
        "cause_request",
        "steps",
        "sole_cause",
    ) == [
        (4, 1, 1, True),
        (5, 1, 1, False),
        (5, 2, 1, False),
        (6, 1, 2, True),
        (7, 1, 2, False),
        (7, 2, 2, False),
    ]
    blockers_df = Database.open(spark, target)["blocking_requests"].drop("cause_reject")
    assert rows(blockers_df) == [(1, "guest", 4, 2, 2), (2, "guest", 2, 0, 2)]

    first_correction = GUEST_REQUESTS[0] | {"phone": "01"}
    second_correction = GUEST_REQUESTS[1] | {"phone": "02"}
    with pytest.raises(ValueError, match=r"\[1, 3, 99\]"):
        retry(
            first_correction,
            GUEST_REQUESTS[0],
            second_correction,
            GUEST_REQUESTS[2],
            request(99, "guest"),
        )
    assert retry(first_correction, first_correction) == [(1, 9), (4, 12), (6, 14)]
    assert retry(first_correction) == []
    assert retry(second_correction) == [(2, 15), (5, 18), (7, 20)]

    assert rows(
        linked_request_replay(spark, target, target),
        "request_number",
        "reject",
        "resolved",
    ) == [
        (9, None, None),
        (12, None, "guest_num=2;guest2_num=1"),
        (14, None, "bill_number=1"),
        (15, None, None),
        (18, None, "guest_num=2;guest2_num=3"),
        (20, None, "bill_number=2"),
    ]


def test_every_cascading_rejection_in_sample_logs_has_a_root_cause(
    spark, sample, tmp_path
):
    causes = rows(
        rejection_causes(spark, sample, tmp_path),
        "request_number",
        "cause_request",
        "cause_reject",
    )
    reject_reasons = dict(
        rows(Database.open(spark, tmp_path)[JOURNAL_TABLE], "request_number", "reject")
    )
    cascaded = {
        number for number, reject in reject_reasons.items() if reject == "rejected_link"
    }
    assert {number for number, _, _ in causes} == cascaded != set()
    assert all(
        cause < number and cause not in cascaded and reject_reasons[cause] == reason
        for number, cause, reason in causes
    )
