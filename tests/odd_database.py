"""Generate a small database of edge cases. All names, phone numbers and texts are synthetic.

Values are drawn from small pools, so ties, duplicates, nulls, dangling foreign keys, reversed time ranges and
timestamps on report window boundaries are common. Only primary key and NOT NULL constraints are respected.
Requests also reference IDs just above the existing ones, which are created by earlier requests in the log.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

BOUNDARY_TIMESTAMPS = [
    datetime(2016, 11, 11),
    datetime(2017, 1, 1),
    datetime(2017, 2, 11),
    datetime(2017, 7, 27, 11, 3, 4, 137000),
    datetime(2017, 7, 30, 11, 3, 4, 137000),
    datetime(2017, 8, 31, 10, 59, 59),
    datetime(2019, 1, 1),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 5, 15, 11, 38, 58, 380000),
    datetime(2019, 11, 3, 1, 30),
    datetime(2019, 11, 12, 11, 38, 58, 380000),
    datetime(2019, 11, 15),
    datetime(2019, 11, 15, 11, 38, 58, 380000),
    datetime(2020, 1, 1),
]
TIMESTAMP_OFFSETS = [timedelta(microseconds=offset) for offset in (0, 0, 0, 1, -1)] + [
    timedelta(1),
    timedelta(-30),
]
DATES = [
    date(2000, 2, 29),
    date(1990, 11, 15),
    date(1990, 11, 16),
    date(1969, 12, 31),
    date(2021, 1, 1),
]
NAMES = ["Kai", "kai ", "KARL", " Kai", "Káta", "Жуков", "", "Ola"]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    'a "b", c',
    "back\\slash\\",
    "two\r\nlines\n",
    "ห้อง 😀" * 9,
]
PHONES = ["0100", "02", "10", "9", "", "+66 1", "０１"]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "-12.5", "0.0001", "99.9999", "5000", "5000", "10000")
]
ITEM_NAMES = [
    "Rental Fee",
    "rental fee",
    "Utility Cost for Room 1",
    "Property Damage Fee for bed",
    *EDGE_CASE_STRINGS,
]
ROLES = ["Manager", "Accountant", "CleaningPersonnel", "manager"]
ACTIONS = ["Café tray", "CAFÉ TRAY  ", 'Rug, "deep"', " café tray", "Mop"]
CATEGORIES = ["Seafood", "seafood", "Grain", "Shell fish", "Repairing", ""]
ROOM_NUMBERS = [1, 11, 101, 1101, 0, -5]

TABLE_SIZES = {
    "branch": 6,
    "employee": 20,
    "guest": 60,
    "reservation": 30,
    "rental": 90,
    "bill": 150,
}
TABLE_SIZES |= {"transaction": 200, "service": 120, "inspection": 40, "catalog": 24}

REQUEST_FIELDS_BY_KIND = {
    "branch": "place phone",
    "room": "branch_number room_number type_code",
    "employee": "branch_number person phone type_code quantity",
    "shift": "employee_num shift",
    "guest": "person phone",
    "passport": "guest_num paper",
    "visa": "paper",
    "reservation": "branch_number room_number guest_num employee_num event_time end_time type_code amount "
    "quantity person phone",
    "rental": "branch_number room_number guest_num guest2_num reservation_number event_time end_time "
    "type_code quantity",
    "next_period": "rental_number event_time amount",
    "bill_line": "bill_number item_name amount discount status employee_num",
    "meter_reading": "branch_number room_number rental_number event_time meter discount employee_num",
    "service_request": "guest_num event_time type_code description cleaner_num employee_num item_name amount "
    "discount status",
    "routine_service": "rental_number event_time type_code description cleaner_num",
    "requested_action": "service_number catalog_number item_name",
    "routine_action": "service_number catalog_number item_name",
    "withdrawal": "catalog_number quantity service_number description employee_num helper_nums",
    "purchase_receipt": "transaction_number child_number employee_num description",
    "inspection": "rental_number employee_num description",
    "maintenance": "employee_num category description object_numbers",
    "damage": "inspection_number event_time object_numbers catalog_number type_code category description "
    "employee_num amount discount",
    "set_guest": "guest_num person",
    "set_wage": "transaction_number amount",
    "set_check_in": "reservation_number event_time",
    "set_maintenance": "child_number status",
    "set_feedback": "child_number status quantity description",
    "set_room": "branch_number room_number type_code",
    "set_supply": "catalog_number quantity",
    "set_employee": "employee_num branch_number",
    "sing_a_song": "description",
}


class EdgeCaseDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.feedback_numbers = count(1)
        self.damage_numbers = count(5)
        self.task_numbers = count(1)
        self.passport_numbers = count(1)

    def pick(self, *pool: object) -> object:
        return None if self.random() < 0.1 else self.choice(pool)

    def number(self, entity: str) -> int:
        """Return a random ID for the entity. A third are the same hot key; some exceed the existing IDs."""
        size = TABLE_SIZES[entity]
        return self.choice(
            [2, self.randint(1, size), self.randint(1, size + min(size // 2, 25))]
        )

    def link(self, entity: str) -> int | None:
        return self.pick(self.number(entity))

    def moment(self) -> datetime:
        return self.choice(BOUNDARY_TIMESTAMPS) + self.choice(TIMESTAMP_OFFSETS)

    def span(self) -> tuple[datetime, datetime]:
        start = self.moment()
        end = self.choice(
            [self.moment(), start + timedelta(hours=self.choice([0, 1, 72, 700]))]
        )
        return tuple(sorted([start, end], reverse=self.random() < 0.1))

    def some(self, pool: object, max_size: int = 3) -> list | None:
        return self.pick(self.sample(pool, self.randint(0, max_size)))

    def each(self, pool: object, factory: Callable, max_size: int = 3) -> list | None:
        sampled = self.some(pool, max_size)
        return sampled and [factory(item) for item in sampled]

    def quantity(self) -> int | None:
        return self.pick(0, -3, 1, 2, 7, 40)

    def person(self) -> dict:
        names = {
            f"{prefix}name": self.pick(*NAMES)
            for prefix in ("first_", "middle_", "last_", "nick")
        }
        return names | {
            "birth_date": self.pick(*DATES),
            "gender": self.pick("M", "F", "m"),
            "citizen_id": self.pick("007", "7"),
            "email": self.pick(*EDGE_CASE_STRINGS),
            "nationality": self.pick(
                "Ruritan", "Ruritan", "ruritan", "Ruritan ", self.choice(NAMES)
            ),
            "profession": self.pick(*EDGE_CASE_STRINGS),
        }

    def place(self) -> dict:
        address = {
            field: self.pick(*EDGE_CASE_STRINGS[:4])
            for field in ("street", "district", "province", "email")
        }
        return address | {
            "branch_name": self.pick(*NAMES, *EDGE_CASE_STRINGS),
            "postal_code": self.pick("00100", "100"),
        }

    def shift(self, day: str | None) -> dict:
        hours = {
            "start_hour": self.pick(8),
            "start_minute": self.pick(0),
            "length_hours": self.pick(-7, 4, 9),
        }
        return {"working_day": day} | hours

    def visa(self, number: str | None) -> dict:
        dates = {
            "arrival_date": self.pick(*DATES[:3]),
            "departure_date": self.pick(*DATES),
        }
        return {"visa_number": number, "visa_class": self.pick("TR")} | dates

    def passport(self, _: object) -> dict:
        return {
            "passport_number": f"P{next(self.passport_numbers)}",
            "expiration_date": self.pick(*DATES[:2]),
            "visas": self.each(["V9", "V10", "v1"], self.visa),
        }

    def feedback(self, _: object) -> dict:
        return {
            "feedback_number": next(self.feedback_numbers),
            "created_time": self.pick(self.moment()),
            "status": self.pick("I", "H", "L", "R", "r", ""),
            "satisfaction": self.quantity(),
            "description": self.pick(*EDGE_CASE_STRINGS),
            "employee_num": self.link("employee"),
        }

    def line(self, number: int) -> dict:
        amounts = {
            "amount": self.pick(*AMOUNTS, None),
            "discount": self.pick(*AMOUNTS, None),
        }
        text_fields = {
            "item_name": self.pick(*ITEM_NAMES),
            "status": self.pick("Paid", "Void"),
        }
        return (
            {
                "line_number": number,
                "line_time": self.pick(self.moment(), BOUNDARY_TIMESTAMPS[6]),
            }
            | amounts
            | text_fields
        )

    def purchase_line(self, number: int) -> dict:
        return {
            "line_number": number,
            "supply_number": self.link("catalog"),
            "quantity": self.quantity(),
        }

    def damage(self, _: object) -> dict:
        start, finish = self.span()
        task = {
            "maintenance_number": next(self.task_numbers),
            "status": self.pick("Finished", "In Progress", "Failed", "finished"),
            "category": self.pick(*CATEGORIES),
            "description": self.pick(*EDGE_CASE_STRINGS),
            "start_time": self.pick(start),
            "finish_time": self.pick(finish, finish, None),
            "employee_nums": self.some(range(1, 25)),
            "operative_nums": self.some(range(18, 28)),
        }
        damage_fields = {
            "damage_number": next(self.damage_numbers),
            "severity": self.pick("L", "H"),
        }
        return damage_fields | {
            "object_number": self.pick(1, 2),
            "maintenance": self.pick(task),
        }

    def catalog_entry(self, number: int) -> dict:
        kind = (
            ["supply"] * 10 + ["action"] * 6 + ["object_model"] * 4 + ["operative"] * 4
        )[number - 1]
        return {
            "catalog_number": number,
            "kind": kind,
            "entry_name": self.pick(*ACTIONS, None),
            "category": self.pick("bed", "a rather long category"),
            "description": self.pick(*EDGE_CASE_STRINGS),
            "supply_type": self.pick("R", "R", "N"),
            "unit_price": self.pick(0, 15, 2_000_000_000),
            "return_minutes": self.pick(45),
        }

    def branch(self, number: int) -> dict:
        def make_room(room_number: int) -> dict:
            return {
                "room_number": room_number,
                "room_size": self.pick("STD", "SUP"),
                "room_floor": self.pick(1),
            }

        rooms = (
            [make_room(room_number) for room_number in ROOM_NUMBERS[:4]]
            if number == 2
            else self.each(ROOM_NUMBERS, make_room, 6)
        )
        return self.place() | {
            "branch_number": number,
            "phones": self.some(PHONES),
            "rooms": rooms,
        }

    def employee(self, number: int) -> dict:
        return self.person() | {
            "employee_num": number,
            "branch_number": self.link("branch"),
            "daily_wage": self.pick(300, 301, -1),
            "job_roles": self.some(ROLES, 4),
            "phones": self.some(PHONES, 6),
            "shifts": self.each(["MO", "TU", None], self.shift),
        }

    def guest(self, number: int) -> dict:
        array_fields = {
            "passports": self.each(range(3), self.passport),
            "feedback": self.each(range(3), self.feedback),
        }
        return (
            self.person()
            | {"guest_num": number, "phones": self.some(PHONES, 6)}
            | array_fields
        )

    def reservation(self, number: int) -> dict:
        check_in, check_out = self.span()
        return self.person() | {
            "reservation_number": number,
            "created_time": self.pick(self.moment()),
            "contact": self.pick(*PHONES),
            "check_in": self.pick(check_in.date()),
            "check_out": self.pick(check_out.date()),
            "rental_type": self.pick("D", "M"),
            "proposed_price": self.quantity(),
            "proposed_deposit": self.quantity(),
            "branch_number": self.number("branch"),
            "guest_num": self.link("guest"),
            "manager_num": self.link("employee"),
            "room_numbers": self.some(ROOM_NUMBERS),
        }

    def rental(self, number: int) -> dict:
        start, end = self.span()
        return {
            "rental_number": number,
            "rental_type": self.pick("D", "M", "m"),
            "deposit": self.quantity(),
            "start_time": start,
            "end_time": datetime(9999, 12, 31) if number == 7 else self.pick(end),
            "branch_number": self.number("branch"),
            "room_number": self.choice(ROOM_NUMBERS),
            "guest_num": self.number("guest"),
            "guest2_num": self.pick(self.number("guest"), None),
            "reservation_number": self.link("reservation"),
        }

    def bill(self, number: int) -> dict:
        start, end = self.span()
        return {
            "bill_number": number,
            "description": self.pick(*EDGE_CASE_STRINGS),
            "created_time": self.moment(),
            "rental_number": self.number("rental"),
            "guest_num": self.link("guest"),
            "manager_num": self.link("employee"),
            "transaction_number": self.link("transaction"),
            "period_start": self.pick(start),
            "period_end": self.pick(end),
            "period_type": self.pick("D", "M"),
            "period_fee": self.pick(*AMOUNTS),
            "bill_lines": self.each(range(-1, 9), self.line, 5),
        }

    def transaction(self, number: int) -> dict:
        timestamps = {
            f"{event}_time": self.pick(self.moment())
            for event in ("transaction", "created", "modified")
        }
        return timestamps | {
            "transaction_number": number,
            "kind": self.choice(
                ["bill", "wage", "wage", "purchase", "purchase", "tip"]
            ),
            "amount": self.pick(*AMOUNTS),
            "employee_num": self.link("employee"),
            "manager_num": self.link("employee"),
            "purchase_type": self.pick("R", "R", "E"),
            "purchase_status": self.pick("open", "Open", "received"),
            "buyer_nums": self.some(range(1, 25)),
            "purchase_lines": self.each(range(1, 4), self.purchase_line),
        }

    def service(self, number: int) -> dict:
        start, end = self.span()
        return {
            "service_number": number,
            "service_type": self.pick("R", "C", "r"),
            "description": self.pick(*EDGE_CASE_STRINGS),
            "start_time": self.pick(start),
            "end_time": self.pick(end),
            "rental_number": self.link("rental"),
            "cleaner_num": self.link("employee"),
            "origin": self.pick(
                "requested", "routine", "requested", "routine", "Routine"
            ),
            "bill_number": self.link("bill"),
            "line_number": self.pick(1, 2, 3),
            "action_numbers": self.some(range(9, 18)),
        }

    def entry(self, number: int) -> dict:
        return {
            "entry_number": number,
            "entry_time": self.moment(),
            "entry_type": self.choice("PRWWWw"),
            "branch_number": self.link("branch"),
            "supply_number": self.pick(self.number("catalog"), None),
            "returning_supply_number": self.pick(self.number("catalog"), None),
            "quantity": self.quantity(),
            "service_number": self.link("service"),
            "accountant_num": self.link("employee"),
            "recorder_nums": self.some(range(1, 25)),
            "description": self.pick(*EDGE_CASE_STRINGS),
        }

    def inspection(self, number: int) -> dict:
        return {
            "inspection_number": number,
            "inspection_time": self.moment(),
            "description": self.choice(EDGE_CASE_STRINGS),
            "employee_num": self.number("employee"),
            "rental_number": self.number("rental"),
            "branch_number": self.link("branch"),
            "room_number": self.pick(*ROOM_NUMBERS),
            "damages": self.each(range(3), self.damage),
        }

    def request(self, number: int) -> dict:
        kind = self.choice(
            [
                *REQUEST_FIELDS_BY_KIND,
                *["rental", "meter_reading", "service_request", "damage"] * 2,
            ]
        )
        start, end = self.span()
        rates = {
            "electricity_rate": self.pick(*AMOUNTS),
            "water_rate": self.pick(*AMOUNTS),
        }
        units = {
            "electricity_units": self.pick(*range(90)),
            "water_units": self.pick(*range(90)),
        }
        passport_number = self.pick(f"P{self.randint(1, 9)}", f"N{self.randint(1, 20)}")
        fields = {
            **{f"{entity}_number": self.link(entity) for entity in TABLE_SIZES},
            **{
                f"{role}_num": self.link("employee") for role in ("employee", "cleaner")
            },
            **{name: self.pick(*AMOUNTS) for name in ("amount", "discount")},
            "room_number": self.pick(*ROOM_NUMBERS),
            "guest_num": self.link("guest"),
            "guest2_num": self.pick(self.number("guest"), None),
            "child_number": self.pick(
                self.randint(1, 4 if kind == "purchase_receipt" else 120)
            ),
            "event_time": self.pick(start),
            "end_time": self.pick(end),
            "type_code": self.pick(*(ROLES if kind == "employee" else "DDMMm")),
            "status": self.pick("Paid", "Failed", "R", ""),
            "item_name": self.pick(*ITEM_NAMES),
            "category": self.pick(*CATEGORIES),
            "description": self.pick(*EDGE_CASE_STRINGS),
            "quantity": self.quantity(),
            "helper_nums": self.each(range(4), lambda _: self.link("employee"), 4),
            "object_numbers": self.each(
                range(4), lambda _: self.pick(9, 10, 123456), 4
            ),
            "phone": self.pick(*PHONES),
            "person": self.pick(self.person()),
            "place": self.pick(self.place()),
            "paper": self.pick(
                {
                    "passport_number": passport_number,
                    "expiration_date": self.pick(*DATES),
                }
                | self.visa(self.pick("V9", "v9"))
            ),
            "shift": self.pick(self.shift(self.pick("MO", "TU"))),
            "meter": self.pick(units | rates | {"cost_time": self.pick(self.moment())}),
        }
        if kind.endswith("_action"):
            fields |= {
                "catalog_number": self.pick(*range(10, 17), None),
                "item_name": self.pick(*ACTIONS),
            }
        header = {"request_number": number, "requested_at": self.moment(), "kind": kind}
        return header | {
            name: fields[name] for name in REQUEST_FIELDS_BY_KIND[kind].split()
        }

    def tables(self) -> dict[str, list[dict]]:
        def make_table(factory: Callable[[int], dict], size: int) -> list[dict]:
            return [factory(number) for number in self.sample(range(1, size + 1), size)]

        # Spread request numbers over a wide range so that they span many blocks of a running aggregate.
        requests = [
            self.request(number)
            for number in self.sample(range(-200_000, 1_000_000), 2500)
        ]
        # Add a dependency chain too long to occur at random: damage fees on a bill created by an earlier request.
        common_fields = {"requested_at": datetime(2030, 1, 2), "amount": Decimal(80)}
        period = {
            "kind": "next_period",
            "rental_number": 2,
            "event_time": datetime(2030, 1, 1),
        }
        requests.append(common_fields | period | {"request_number": 1_000_020})
        for number in range(1, TABLE_SIZES["inspection"] + 1):
            damage = {
                "kind": "damage",
                "inspection_number": number,
                "object_numbers": [9],
            }
            requests.append(
                common_fields | damage | {"request_number": 999_999 + 2 * number}
            )
        return {
            "catalog_entries": make_table(self.catalog_entry, TABLE_SIZES["catalog"]),
            "branches": make_table(self.branch, TABLE_SIZES["branch"]),
            "employees": make_table(self.employee, TABLE_SIZES["employee"]),
            "guests": make_table(self.guest, TABLE_SIZES["guest"]),
            "reservations": make_table(self.reservation, TABLE_SIZES["reservation"]),
            "rentals": make_table(self.rental, TABLE_SIZES["rental"]),
            "bills": make_table(self.bill, TABLE_SIZES["bill"]),
            "money_transactions": make_table(
                self.transaction, TABLE_SIZES["transaction"]
            ),
            "room_services": make_table(self.service, TABLE_SIZES["service"]),
            "inventory_entries": make_table(self.entry, 900),
            "inspections": make_table(self.inspection, TABLE_SIZES["inspection"]),
            "desk_requests": requests + self.choices(requests, k=300),
        }
