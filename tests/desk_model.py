"""Reference implementation of the desk rules that applies requests sequentially to in-memory tables."""

from collections import defaultdict
from collections.abc import Callable, Collection
from datetime import datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

import pandas as pd


class RequestRejected(Exception):
    pass


def require(condition: object, reason: str) -> None:
    if not condition:
        raise RequestRejected(reason)


def items(record: dict | None, name: str) -> list:
    return (record or {}).get(name) or []


def push(record: dict, name: str, element: object) -> None:
    record[name] = [*items(record, name), element]


def fields(struct: dict | None) -> dict:
    return defaultdict(lambda: None, struct or {})


class DeskModel:
    """Dispatch each request to the method named after its kind, which returns any keys that it generated."""

    def __init__(
        self, tables: dict[str, list[dict]], kinds: Collection[str] | None = None
    ):
        requests_by_number = {
            request["request_number"]: request
            for request in tables.pop("desk_requests")
        }
        tables.pop("followup_requests", None)
        self.keyed = {
            name: {next(iter(row.values())): row for row in rows}
            for name, rows in tables.items()
        }
        self.side_tables = defaultdict(list)
        self.readings = defaultdict(list)
        self.outcomes = []
        for number, request in sorted(requests_by_number.items()):
            if kinds is not None and request["kind"] not in kinds:
                continue
            outcome = {"request_number": number, "kind": request["kind"]}
            outcome |= dict.fromkeys(
                ["reject", "record_number", "bill_number", "line_number"]
            )
            try:
                outcome |= self._handle(request)
            except RequestRejected as reason:
                outcome["reject"] = str(reason)
                self.side_tables["rejected_requests"].append(
                    request | {"reject": str(reason)}
                )
            self.side_tables["request_journal"].append(
                request | {"reject": outcome["reject"]}
            )
            self.outcomes.append(outcome)

    def tables(self) -> dict[str, list[dict]]:
        """Return the rows of each table. Rows may include fields outside the schema and omit null fields."""
        latest = {
            "latest_readings": [readings[-1][0] for readings in self.readings.values()]
        }
        return (
            {name: list(rows.values()) for name, rows in self.keyed.items()}
            | self.side_tables
            | latest
        )

    def _handle(self, request: dict) -> dict:
        require(hasattr(self, request["kind"]), "unknown_kind")
        return getattr(self, request["kind"])(SimpleNamespace(**request)) or {}

    def _get(self, table: str, key: int | None) -> dict | None:
        return self.keyed[table].get(key)

    def _where(self, table: str, predicate: Callable[[dict], object]) -> list[dict]:
        return [row for row in self.keyed[table].values() if predicate(row)]

    def _children(self, table: str, column: str) -> list[dict]:
        return [
            child for row in self.keyed[table].values() for child in items(row, column)
        ]

    def _insert(self, table: str, key: str, row: dict) -> dict:
        number = max(self.keyed[table], default=0) + 1
        self.keyed[table][number] = fields(row | {key: number})
        return {"record_number": number}

    def _room(self, q) -> dict | None:
        rooms = items(self._get("branches", q.branch_number), "rooms")
        return next(
            (room for room in rooms if room["room_number"] == q.room_number), None
        )

    def _holder(self, role: str, branch: int | None) -> int | None:
        staff = self._where(
            "employees",
            lambda e: e["branch_number"] == branch and role in items(e, "job_roles"),
        )
        return (
            None
            if branch is None
            else min((e["employee_num"] for e in staff), default=None)
        )

    def _passport(self, number: str | None) -> dict | None:
        return next(
            (
                p
                for p in self._children("guests", "passports")
                if p["passport_number"] == number
            ),
            None,
        )

    def _tasks(self) -> dict[int, dict]:
        nested_tasks = [
            damage["maintenance"] for damage in self._children("inspections", "damages")
        ]
        return {
            task["maintenance_number"]: task
            for task in nested_tasks + self.side_tables["maintenance_tasks"]
            if task
        }

    def _open_bill(self, rental_number: int | None, time: datetime) -> dict:
        period_bills = self._where(
            "bills", lambda b: b["rental_number"] == rental_number and b["period_start"]
        )
        open_bills = [
            b
            for b in period_bills
            if b["period_end"] and b["period_start"] <= time <= b["period_end"]
        ]
        require(open_bills, "no_bill")
        return min(open_bills, key=lambda b: (b["period_start"], b["bill_number"]))

    def _charge(
        self,
        q,
        bill: dict,
        item_name: str | None,
        amount: Decimal | None,
        status: str | None,
    ) -> dict:
        number = (
            max((line["line_number"] for line in items(bill, "bill_lines")), default=0)
            + 1
        )
        line = {
            "line_number": number,
            "item_name": item_name and item_name[:40],
            "amount": amount,
            "status": status,
        }
        push(
            bill,
            "bill_lines",
            line | {"discount": q.discount, "line_time": q.requested_at},
        )
        line_key = {"bill_number": bill["bill_number"], "line_number": number}
        self.side_tables["bill_line_employees"].append(vars(q) | line_key)
        return line_key

    def _rent_bill(
        self,
        q,
        rental: dict,
        period_type: str,
        start: datetime,
        end: datetime | None,
        fee,
    ) -> int:
        line = {
            "line_number": 1,
            "item_name": "Rental Fee",
            "amount": fee,
            "discount": 0,
            "status": "Pending",
        }
        bill = {
            "period_start": start,
            "period_end": end,
            "period_type": period_type,
            "period_fee": fee,
        }
        bill |= {
            "description": "Rental Fee",
            "created_time": start,
            "bill_lines": [line | {"line_time": start}],
        }
        bill |= {"manager_num": self._holder("Manager", rental["branch_number"])}
        number = self._insert("bills", "bill_number", rental | bill)["record_number"]
        link = {
            "bill_number": number,
            "line_number": 1,
            "employee_num": bill["manager_num"],
        }
        self.side_tables["bill_line_employees"].append(vars(q) | link)
        return number

    def _service(self, q, **overrides: object) -> dict:
        times = {
            "start_time": q.event_time,
            "end_time": q.event_time and q.event_time + timedelta(hours=1),
        }
        return self._insert(
            "room_services",
            "service_number",
            vars(q) | times | {"service_type": q.type_code} | overrides,
        )

    def _new_task(self, q, object_numbers: list) -> dict:
        number = max(self._tasks(), default=0) + 1
        links = [
            {"maintenance_number": number, "object_number": obj}
            for obj in set(object_numbers) - {None}
        ]
        self.side_tables["maintenance_objects"] += links
        initial_fields = {
            "status": "Not Started",
            "created_time": q.requested_at,
            "requestor_num": q.employee_num,
        }
        return initial_fields | {
            "maintenance_number": number,
            "category": q.category,
            "description": q.description,
        }

    def _log_action(self, q, origin: str, action_number: int | None) -> None:
        require(
            fields(self._get("catalog_entries", action_number))["kind"] == "action",
            "unknown_action",
        )
        service = self._get("room_services", q.service_number)
        require(service and service["origin"] == origin, "unknown_service")
        require(action_number not in items(service, "action_numbers"), "already_logged")
        push(service, "action_numbers", action_number)

    def _set(self, record: dict | None, **values: object) -> None:
        require(record, "unknown_record")
        record.update(
            {name: value for name, value in values.items() if value is not None}
        )

    def _price(self, readings: list[tuple[dict, dict]]) -> None:
        """Recalculate the charges for a room's readings in event-time order, even if they arrived out of order."""
        readings.sort(key=lambda pair: pair[0]["event_time"])
        previous = None
        for reading, line in readings:
            reading |= {
                "previous": previous,
                "previous_request": fields(previous)["request_number"],
            }
            for utility in ("electricity", "water"):
                units = reading[f"{utility}_units"]
                previous_units = fields(previous)[f"{utility}_units"]
                rate = reading[f"{utility}_rate"]
                reading[f"{utility}_fee"] = (
                    None
                    if None in (units, previous_units, rate)
                    else (units - previous_units) * rate
                )
            fees = [reading["electricity_fee"], reading["water_fee"]]
            line["amount"] = reading["amount"] = None if None in fees else sum(fees)
            previous = reading

    def branch(self, q):
        name = fields(q.place)["branch_name"]
        require(None not in (name, q.phone), "incomplete")
        require(
            not self._where("branches", lambda branch: branch["branch_name"] == name),
            "name_taken",
        )
        return self._insert(
            "branches", "branch_number", q.place | {"phones": [q.phone]}
        )

    def room(self, q):
        require(branch := self._get("branches", q.branch_number), "unknown_branch")
        require(q.room_number is not None and q.room_number >= 0, "bad_room")
        require(not self._room(q), "room_exists")
        floor = int(str(q.room_number)[0])
        push(
            branch,
            "rooms",
            {
                "room_number": q.room_number,
                "room_size": q.type_code,
                "room_floor": floor,
            },
        )

    def employee(self, q):
        require(self._get("branches", q.branch_number), "unknown_branch")
        require(q.phone is not None, "no_phone")
        roles = [
            role
            for role in ("Manager", "Accountant", "CleaningPersonnel")
            if role == q.type_code
        ]
        job = {
            "branch_number": q.branch_number,
            "daily_wage": q.quantity,
            "job_roles": roles,
        }
        return self._insert(
            "employees", "employee_num", fields(q.person) | job | {"phones": [q.phone]}
        )

    def shift(self, q):
        require(employee := self._get("employees", q.employee_num), "unknown_employee")
        require(fields(q.shift)["working_day"] is not None, "no_shift")
        require(q.shift not in items(employee, "shifts"), "shift_exists")
        push(employee, "shifts", q.shift)

    def guest(self, q):
        require(q.phone is not None, "no_phone")
        return self._insert(
            "guests", "guest_num", fields(q.person) | {"phones": [q.phone]}
        )

    def passport(self, q):
        require(guest := self._get("guests", q.guest_num), "unknown_guest")
        require(fields(q.paper)["passport_number"] is not None, "no_number")
        require(not self._passport(q.paper["passport_number"]), "exists")
        push(guest, "passports", dict(q.paper))

    def visa(self, q):
        require(
            passport := self._passport(fields(q.paper)["passport_number"]),
            "unknown_passport",
        )
        require(q.paper["visa_number"] is not None, "no_number")
        require(
            q.paper["visa_number"]
            not in [visa["visa_number"] for visa in items(passport, "visas")],
            "exists",
        )
        push(passport, "visas", q.paper)

    def reservation(self, q):
        require(self._room(q), "unknown_room")
        require(
            q.guest_num is None or self._get("guests", q.guest_num), "unknown_guest"
        )
        booking = {
            "created_time": q.requested_at,
            "contact": q.phone,
            "check_in": q.event_time and q.event_time.date(),
            "check_out": q.end_time and q.end_time.date(),
            "rental_type": q.type_code,
            "proposed_price": None if q.amount is None else int(q.amount),
            "proposed_deposit": q.quantity,
            "manager_num": q.employee_num,
            "room_numbers": [q.room_number],
        }
        if booking["proposed_price"] != q.amount:
            self.side_tables["posting_warnings"].append(
                vars(q) | {"warning": "price_altered"}
            )
        return self._insert(
            "reservations", "reservation_number", vars(q) | fields(q.person) | booking
        )

    def rental(self, q):
        require(self._get("guests", q.guest_num), "unknown_guest")
        require(
            q.guest2_num is None or self._get("guests", q.guest2_num), "unknown_guest"
        )
        require(self._room(q), "unknown_room")
        require(q.event_time and q.type_code in ("D", "M"), "bad_terms")
        terms = {
            "rental_type": q.type_code,
            "deposit": q.quantity,
            "start_time": q.event_time,
        }
        inserted = self._insert("rentals", "rental_number", vars(q) | terms)
        if q.type_code == "M":
            end = (q.event_time + pd.DateOffset(months=30)).to_pydatetime()
            fee = 6000
        else:
            end = q.end_time
            fee = q.end_time and 500 * (q.end_time.date() - q.event_time.date()).days
        rental = self._get("rentals", inserted["record_number"])
        return inserted | {
            "bill_number": self._rent_bill(
                q, rental, q.type_code, q.event_time, end, fee
            )
        }

    def next_period(self, q):
        require(rental := self._get("rentals", q.rental_number), "unknown_rental")
        require(q.event_time, "no_start")
        number = self._rent_bill(
            q, rental, "M", q.event_time, q.event_time + timedelta(days=30), q.amount
        )
        return {"record_number": number, "bill_number": number}

    def bill_line(self, q):
        require(bill := self._get("bills", q.bill_number), "unknown_bill")
        return self._charge(q, bill, q.item_name, q.amount, q.status)

    def meter_reading(self, q):
        require(
            None not in (q.branch_number, q.room_number, q.event_time), "incomplete"
        )
        charge_time = fields(q.meter)["cost_time"] or q.requested_at
        bill = self._open_bill(q.rental_number, charge_time)
        number = len(self.side_tables["meter_records"]) + 1
        line_key = self._charge(
            q, bill, f"Utility Cost for Room {q.room_number}", None, "Pending"
        )
        reading = (
            vars(q)
            | fields(q.meter)
            | line_key
            | {"record_number": number, "cost_number": number}
        )
        reading |= {
            "recorded_time": q.event_time,
            "recorded_day": q.event_time.date(),
            "cost_time": charge_time,
        }
        for table in (
            "meter_records",
            "utility_costs",
            "utility_cost_records",
            "utility_charges",
        ):
            self.side_tables[table].append(reading)
        self.readings[q.branch_number, q.room_number].append(
            (reading, bill["bill_lines"][-1])
        )
        self._price(self.readings[q.branch_number, q.room_number])
        return line_key | {"record_number": number}

    def service_request(self, q):
        time = q.event_time or q.requested_at
        guest_rentals = self._where(
            "rentals",
            lambda r: q.guest_num in {r["guest_num"], r["guest2_num"]} - {None},
        )
        active = [
            r
            for r in guest_rentals
            if r["end_time"]
            and r["start_time"].date() <= time.date() <= r["end_time"].date()
        ]
        require(active, "no_rental")
        rental_number = max(r["rental_number"] for r in active)
        line_key = self._charge(
            q, self._open_bill(rental_number, time), q.item_name, q.amount, q.status
        )
        inserted = self._service(
            q, origin="requested", rental_number=rental_number, **line_key
        )
        self.side_tables["guest_service_requests"].append(
            vars(q) | line_key | {"service_number": inserted["record_number"]}
        )
        return inserted | line_key

    def routine_service(self, q):
        require(self._get("rentals", q.rental_number), "unknown_rental")
        require(
            "CleaningPersonnel"
            in items(self._get("employees", q.cleaner_num), "job_roles"),
            "not_cleaner",
        )
        return self._service(q, origin="routine")

    def requested_action(self, q):
        def matches_name(entry: dict) -> bool:
            names = [entry["entry_name"], q.item_name]
            return (
                None not in names
                and len({name.rstrip(" ").lower() for name in names}) == 1
            )

        matches = self._where(
            "catalog_entries",
            lambda entry: entry["kind"] == "action" and matches_name(entry),
        )
        matched_number = min(
            (entry["catalog_number"] for entry in matches), default=None
        )
        self._log_action(
            q,
            "requested",
            matched_number if q.catalog_number is None else q.catalog_number,
        )

    def routine_action(self, q):
        self._log_action(q, "routine", q.catalog_number)

    def withdrawal(self, q):
        require(employee := self._get("employees", q.employee_num), "unknown_employee")
        require(
            accountant := self._holder("Accountant", employee["branch_number"]),
            "no_accountant",
        )
        require(
            fields(self._get("catalog_entries", q.catalog_number))["supply_type"]
            == "R",
            "unknown_supply",
        )
        recorders = [
            num
            for num in dict.fromkeys([q.employee_num, *(q.helper_nums or [])])
            if num is not None
        ]
        entry = {
            "entry_time": q.requested_at,
            "entry_type": "W",
            "returning_supply_number": q.catalog_number,
        }
        entry |= {
            "branch_number": employee["branch_number"],
            "accountant_num": accountant,
        }
        return self._insert(
            "inventory_entries",
            "entry_number",
            vars(q) | entry | {"recorder_nums": recorders},
        )

    def purchase_receipt(self, q):
        purchase = fields(self._get("money_transactions", q.transaction_number))
        lines = [
            line
            for line in items(purchase, "purchase_lines")
            if line["line_number"] == q.child_number
        ]
        require(lines and purchase["kind"] == "purchase", "unknown_line")
        require(purchase["purchase_type"] == "R", "not_resupply")
        entry = {
            "entry_time": q.requested_at,
            "entry_type": "P",
            "accountant_num": q.employee_num,
        }
        entry["branch_number"] = fields(
            self._get("employees", purchase["employee_num"])
        )["branch_number"]
        entry["recorder_nums"] = purchase["buyer_nums"] and sorted(
            purchase["buyer_nums"]
        )
        return self._insert(
            "inventory_entries", "entry_number", vars(q) | lines[0] | entry
        )

    def inspection(self, q):
        require(q.rental_number is not None, "no_rental")
        require(q.employee_num is not None, "no_employee")
        require(q.description is not None, "no_description")
        require(rental := self._get("rentals", q.rental_number), "unknown_rental")
        room_key = {name: rental[name] for name in ("branch_number", "room_number")}
        inspection = vars(q) | room_key | {"inspection_time": q.requested_at}
        return self._insert("inspections", "inspection_number", inspection)

    def maintenance(self, q):
        require(q.object_numbers and q.object_numbers[0] is not None, "no_object")
        task = self._new_task(q, q.object_numbers)
        self.side_tables["maintenance_tasks"].append(task)
        return {"record_number": task["maintenance_number"]}

    def damage(self, q):
        require(
            inspection := self._get("inspections", q.inspection_number),
            "unknown_inspection",
        )
        require(q.object_numbers and q.object_numbers[0] is not None, "no_object")
        object_number = q.object_numbers[0]
        time = q.event_time or q.requested_at
        line_key = {}
        if q.amount is not None and q.amount > 0:
            model = fields(self._get("catalog_entries", q.catalog_number))
            is_known_model = (
                model["kind"] == "object_model" and model["category"] is not None
            )
            item_name = (
                f"Property Damage Fee for {model['category']} objId: {object_number}"
                if is_known_model
                else None
            )
            line_key = self._charge(
                q,
                self._open_bill(inspection["rental_number"], time),
                item_name,
                q.amount,
                "Pending",
            )
        number = (
            max(
                (d["damage_number"] for d in self._children("inspections", "damages")),
                default=0,
            )
            + 1
        )
        task = self._new_task(q, [object_number])
        damage = {
            "damage_number": number,
            "severity": q.type_code,
            "object_number": object_number,
            "maintenance": task,
        }
        push(inspection, "damages", damage)
        self.side_tables["damage_approvals"].append(
            vars(q) | task | damage | line_key | {"approved_time": time}
        )
        return line_key | {"record_number": number}

    def set_guest(self, q):
        person = fields(q.person)
        self._set(
            self._get("guests", q.guest_num),
            profession=person["profession"],
            email=person["email"],
        )

    def set_wage(self, q):
        payment = self._get("money_transactions", q.transaction_number)
        self._set(fields(payment)["kind"] == "wage" and payment, amount=q.amount)

    def set_check_in(self, q):
        self._set(
            self._get("reservations", q.reservation_number),
            check_in=q.event_time and q.event_time.date(),
        )

    def set_maintenance(self, q):
        self._set(self._tasks().get(q.child_number), status=q.status)

    def set_feedback(self, q):
        feedback_by_number = {
            feedback["feedback_number"]: feedback
            for feedback in self._children("guests", "feedback")
        }
        self._set(
            feedback_by_number.get(q.child_number),
            status=q.status,
            description=q.description,
            satisfaction=q.quantity,
        )

    def set_room(self, q):
        self._set(self._room(q), room_size=q.type_code)

    def set_supply(self, q):
        supply = self._get("catalog_entries", q.catalog_number)
        self._set(
            fields(supply)["supply_type"] == "R" and supply, return_minutes=q.quantity
        )

    def set_employee(self, q):
        self._set(self._get("employees", q.employee_num), branch_number=q.branch_number)
