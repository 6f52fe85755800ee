"""Tests for requests that reference IDs generated by earlier requests. All names and phone numbers are synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from roomledger import Database
from roomledger.desk.guests import guest_intake
from roomledger.plans.replay import LinkedReplay, linked_request_replay, build_phases
from roomledger.sources.schemas import LINK_COLUMNS
from tests.desk_model import DeskModel, require
from tests.odd_database import REQUEST_FIELDS_BY_KIND, EdgeCaseDataGenerator
from tests.support import (
    Stop,
    assert_same_records,
    read_database,
    records,
    request,
    rows,
    rows_scanned,
    stopping_at,
    write_database,
)
from tests.test_desk import assert_published_matches_model

PRODUCER_KINDS_BY_COLUMN = {
    "branch_number": ["branch"],
    "guest_num": ["guest"],
    "guest2_num": ["guest"],
    "employee_num": ["employee"],
    "cleaner_num": ["employee"],
    "reservation_number": ["reservation"],
    "rental_number": ["rental"],
    "bill_number": ["rental", "next_period"],
    "service_number": ["service_request", "routine_service"],
    "inspection_number": ["inspection"],
    "child_number": ["damage", "maintenance"],
}
RESULT_COLUMN_OVERRIDES = {
    "bill_number": "bill_number",
    "child_number": "maintenance_number",
}
RESULT_COLUMNS = [
    "new_number",
    "maintenance_number",
    "bill_number",
    "line_number",
    "amount",
    "signer_num",
    "resolved",
]


class LinkedDeskModel(DeskModel):
    """Sequential reference model that resolves each link against previously processed requests."""

    def __init__(self, tables):
        self.handled, self.made = {}, {}
        super().__init__(
            tables
            | {"desk_requests": tables["followup_requests"] + tables["desk_requests"]}
        )

    def _handle(self, request):
        request_number = request["request_number"]
        kind = request["kind"]
        link_validity = {}
        for argument in PRODUCER_KINDS_BY_COLUMN:
            if (
                argument in REQUEST_FIELDS_BY_KIND[kind].split()
                and (ref_number := request.get(f"{argument}_from")) is not None
            ):
                column = RESULT_COLUMN_OVERRIDES.get(argument, "new_number")
                link_validity[argument] = (
                    self.handled.get(ref_number) in PRODUCER_KINDS_BY_COLUMN[argument]
                )
                request[argument] = (
                    self.made.get(ref_number, {}).get(column)
                    if link_validity[argument]
                    else None
                )
                link = {
                    "argument": argument,
                    "named_request": ref_number,
                    "number": request[argument],
                }
                self.side_tables["request_links"].append(
                    link | {"request_number": request_number}
                )
        self.handled[request_number] = kind
        require(all(link_validity.values()), "bad_link")
        require(
            all(request[argument] is not None for argument in link_validity),
            "rejected_link",
        )

        result = dict(super()._handle(request))
        result["resolved"] = (
            ";".join(f"{argument}={request[argument]}" for argument in link_validity)
            or None
        )
        if kind not in ("next_period", "maintenance", "meter_reading"):
            result["new_number"] = result.get("record_number")
        if kind in PRODUCER_KINDS_BY_COLUMN["child_number"]:
            result["maintenance_number"] = max(self._tasks())
        if kind in PRODUCER_KINDS_BY_COLUMN["bill_number"]:
            result |= {
                "line_number": 1,
                "signer_num": self._get("bills", result["bill_number"])["manager_num"],
            }
        if kind in ("withdrawal", "purchase_receipt"):
            result["signer_num"] = self._get("inventory_entries", result["new_number"])[
                "accountant_num"
            ]
        self.made[request_number] = result
        return result

    def summary(self):
        def get_line_amount(outcome):
            lines = (
                self._get("bills", outcome["bill_number"])["bill_lines"]
                if outcome["line_number"]
                else []
            )
            return next(
                (
                    line["amount"]
                    for line in lines
                    if line["line_number"] == outcome["line_number"]
                ),
                None,
            )

        enriched = (
            outcome | {"amount": get_line_amount(outcome)} for outcome in self.outcomes
        )
        return [
            {
                name: row.get(name)
                for name in ["request_number", "kind", "reject", *RESULT_COLUMNS]
            }
            for row in enriched
        ]


def make_edge_case_tables_with_links():
    """Generate edge-case tables with follow-up requests interleaved with the request log.

    Links cover backward, forward, dangling, wrong-kind and self references.
    """
    generator = EdgeCaseDataGenerator(seed=3)
    tables = generator.tables()
    numbers = {
        *generator.sample(range(1_000_000), 2000),
        *(row["request_number"] for row in tables["desk_requests"][:20]),
    }
    followups = [generator.request(number) for number in sorted(numbers)]
    kinds = {
        row["request_number"]: row["kind"]
        for row in followups + tables["desk_requests"]
    }
    producers = {
        argument: sorted(n for n in kinds if kinds[n] in producer_kinds)
        for argument, producer_kinds in PRODUCER_KINDS_BY_COLUMN.items()
    }
    for row in followups:
        for argument in generator.sample(list(PRODUCER_KINDS_BY_COLUMN), 6):
            request_number = row["request_number"]
            valid_refs = [
                number for number in producers[argument] if number < request_number
            ]
            edge_case_refs = [
                request_number,
                request_number - 1,
                generator.choice(producers[argument]),
                generator.choice(producers["guest_num"]),
            ]
            row[f"{argument}_from"] = generator.choice(
                valid_refs
                if valid_refs and generator.random() < 0.85
                else edge_case_refs
            )
    return tables | {
        "followup_requests": generator.sample(
            followups + followups[:200], len(followups) + 200
        )
    }


def assert_linked_replay_matches_model(spark, source, target):
    model = LinkedDeskModel(read_database(source))
    with rows_scanned(spark) as scan_counts:
        summary_df = linked_request_replay(spark, source, target)
    assert_same_records(records(summary_df), model.summary())
    assert_published_matches_model(spark, source, target, model)
    for log in ("desk_requests", "followup_requests"):
        assert scan_counts[f"{log}.parquet"] == len(read_database(source)[log])
    return model


def test_linked_replay_scans_each_log_once_and_matches_sequential_model(
    spark, tmp_path
):
    model = assert_linked_replay_matches_model(
        spark,
        write_database(tmp_path / "in", make_edge_case_tables_with_links()),
        tmp_path / "out",
    )
    rejects = Counter(
        (outcome["kind"], outcome["reject"]) for outcome in model.outcomes
    )
    assert all(
        rejects[kind, "bad_link"] and rejects[kind, "rejected_link"]
        for kind in ("next_period", "withdrawal")
    )
    resolved_links = ";".join(
        result["resolved"] or "" for result in model.made.values()
    )
    assert all(
        f"{argument}=" in resolved_links for argument in PRODUCER_KINDS_BY_COLUMN
    )


def test_linked_replay_resolves_links_to_earlier_job_and_resumes_after_interruption(
    spark, tmp_path
):
    stay = {
        "branch_number": 1,
        "room_number": 101,
        "type_code": "M",
        "event_time": datetime(2020, 3, 1),
    }
    followups = [
        request(3, "rental", guest_num=99, guest_num_from=1, **stay),
        request(4, "rental", guest_num_from=1, guest2_num_from=2, **stay),
        request(
            5, "next_period", rental_number_from=4, event_time=datetime(2020, 4, 1)
        ),
        request(6, "bill_line", bill_number_from=5),
        request(
            7, "bill_line", bill_number_from=3, guest_num_from=99, amount=Decimal(25)
        ),
        request(8, "bill_line", bill_number_from=4, employee_num_from=1),
    ]
    tables = {
        "branches": [{"branch_number": 1, "rooms": [stay]}],
        "guests": [{"guest_num": 40}],
    }
    logs = {
        "desk_requests": [request(1, "guest", phone="01"), request(2, "guest")],
        "followup_requests": followups,
    }
    db_path = write_database(tmp_path, tables | logs)
    guest_intake(spark, db_path, db_path)
    with stopping_at(
        LinkedReplay, "decide", lambda _, *rules: "bill_line" in rules[0].kinds
    ), pytest.raises(Stop):
        linked_request_replay(spark, db_path, db_path)
    assert rows(Database.open(spark, db_path)["rentals"]) == []

    null_results = (None,) * len(RESULT_COLUMNS)
    assert rows(linked_request_replay(spark, db_path, db_path)) == [
        (3, "rental", None, 1, None, 1, 1, 6000, None, "guest_num=41"),
        (4, "rental", "rejected_link", *null_results),
        (5, "next_period", "rejected_link", *null_results),
        (6, "bill_line", "rejected_link", *null_results),
        (7, "bill_line", None, None, None, 1, 2, 25, None, "bill_number=1"),
        (8, "bill_line", "bad_link", *null_results),
    ]
    assert rows(linked_request_replay(spark, db_path, db_path)) == []
    assert rows(
        Database.open(spark, db_path)["rentals"], "rental_number", "guest_num"
    ) == [(1, 41)]


def test_linked_ids_are_generated_in_earlier_phase_or_resolved_by_lookahead(
    spark, empty
):
    phases = build_phases(
        SimpleNamespace(db=Database.open(spark, empty)),
        first_period_months=1,
        linked=True,
    )
    phase_by_rule = {
        rule: phase
        for phase, groups in enumerate(phases)
        for rules in groups
        for rule in rules
    }
    for argument, sequence in LINK_COLUMNS.items():
        producers = [rule for rule in phase_by_rule if sequence in rule.draws]
        assert sorted(kind for rule in producers for kind in rule.kinds) == sorted(
            PRODUCER_KINDS_BY_COLUMN[argument]
        )
        for consumer in (rule for rule in phase_by_rule if rule.kinds_taking(argument)):
            assert max(map(phase_by_rule.get, producers)) < phase_by_rule[
                consumer
            ] + bool(consumer.foresight), (consumer.kinds, argument)
