"""Explicit table schemas. Types are never inferred, so phone numbers and postal codes keep their leading zeros."""

STORED_SCHEMAS = {
    "catalog_entries": """
        catalog_number bigint, kind string, entry_name string, category string, description string,
        supply_type string, unit_price int, return_minutes int""",
    "branches": """
        branch_number bigint, branch_name string, street string, district string, province string,
        postal_code string, email string, phones array<string>,
        rooms array<struct<room_number: int, room_size: string, room_floor: int>>""",
    "employees": """
        employee_num bigint, branch_number bigint, first_name string, middle_name string, last_name string,
        nickname string, birth_date date, gender string, citizen_id string, email string, daily_wage int,
        job_roles array<string>, phones array<string>,
        shifts array<struct<working_day: string, start_hour: int, start_minute: int, length_hours: int>>""",
    "guests": """
        guest_num bigint, first_name string, middle_name string, last_name string, nickname string,
        birth_date date, gender string, citizen_id string, email string, nationality string,
        profession string, phones array<string>,
        passports array<struct<
            passport_number: string, expiration_date: date,
            visas: array<struct<
                visa_number: string, visa_class: string, arrival_date: date, departure_date: date>>>>,
        feedback array<struct<
            feedback_number: bigint, created_time: timestamp_ntz, status: string, satisfaction: int,
            description: string, employee_num: bigint>>""",
    "reservations": """
        reservation_number bigint, created_time timestamp_ntz, first_name string, middle_name string,
        last_name string, contact string, check_in date, check_out date, rental_type string,
        proposed_price int, proposed_deposit int, branch_number bigint, guest_num bigint,
        manager_num bigint, room_numbers array<int>""",
    "rentals": """
        rental_number bigint, rental_type string, deposit int, start_time timestamp_ntz,
        end_time timestamp_ntz, branch_number bigint, room_number int, guest_num bigint, guest2_num bigint,
        reservation_number bigint""",
    "bills": """
        bill_number bigint, description string, created_time timestamp_ntz, rental_number bigint,
        guest_num bigint, manager_num bigint, transaction_number bigint, period_start timestamp_ntz,
        period_end timestamp_ntz, period_type string, period_fee decimal(19,4),
        bill_lines array<struct<
            line_number: int, item_name: string, amount: decimal(19,4), discount: decimal(19,4),
            status: string, line_time: timestamp_ntz>>""",
    "money_transactions": """
        transaction_number bigint, kind string, amount decimal(19,4), transaction_time timestamp_ntz,
        created_time timestamp_ntz, modified_time timestamp_ntz, employee_num bigint, manager_num bigint,
        purchase_type string, purchase_status string, buyer_nums array<bigint>,
        purchase_lines array<struct<line_number: int, supply_number: bigint, quantity: int>>""",
    "room_services": """
        service_number bigint, service_type string, description string, start_time timestamp_ntz,
        end_time timestamp_ntz, rental_number bigint, cleaner_num bigint, origin string, bill_number bigint,
        line_number int, action_numbers array<bigint>""",
    "inventory_entries": """
        entry_number bigint, entry_time timestamp_ntz, entry_type string, branch_number bigint,
        supply_number bigint, returning_supply_number bigint, quantity int, service_number bigint,
        accountant_num bigint, recorder_nums array<bigint>, description string""",
    "inspections": """
        inspection_number bigint, inspection_time timestamp_ntz, description string, employee_num bigint,
        rental_number bigint, branch_number bigint, room_number int,
        damages array<struct<
            damage_number: bigint, severity: string, object_number: bigint,
            maintenance: struct<
                maintenance_number: bigint, status: string, category: string, description: string,
                start_time: timestamp_ntz, finish_time: timestamp_ntz, employee_nums: array<bigint>,
                operative_nums: array<bigint>>>>""",
}

# Non-nullable columns, in addition to each table's primary key (its first column).
REQUIRED_COLUMNS = {
    "catalog_entries": ["kind"],
    "reservations": ["branch_number"],
    "rentals": ["start_time", "branch_number", "room_number", "guest_num"],
    "bills": ["created_time", "rental_number"],
    "money_transactions": ["kind"],
    "inventory_entries": ["entry_time", "entry_type"],
    "inspections": ["inspection_time", "description", "employee_num", "rental_number"],
}

DESK_REQUESTS_SCHEMA = """
    request_number bigint, requested_at timestamp_ntz, kind string, branch_number bigint, room_number int,
    guest_num bigint, guest2_num bigint, employee_num bigint, cleaner_num bigint, reservation_number bigint,
    rental_number bigint, bill_number bigint, transaction_number bigint, service_number bigint,
    inspection_number bigint, catalog_number bigint, child_number bigint, event_time timestamp_ntz,
    end_time timestamp_ntz, type_code string, status string, item_name string, category string,
    description string, quantity int, amount decimal(19,4), discount decimal(19,4), helper_nums array<bigint>,
    object_numbers array<bigint>, phone string,
    person struct<
        first_name: string, middle_name: string, last_name: string, nickname: string, birth_date: date,
        gender: string, citizen_id: string, email: string, nationality: string, profession: string>,
    place struct<
        branch_name: string, street: string, district: string, province: string, postal_code: string,
        email: string>,
    paper struct<
        passport_number: string, expiration_date: date, visa_number: string, visa_class: string,
        arrival_date: date, departure_date: date>,
    shift struct<working_day: string, start_hour: int, start_minute: int, length_hours: int>,
    meter struct<
        electricity_units: int, water_units: int, electricity_rate: decimal(19,4),
        water_rate: decimal(19,4), cost_time: timestamp_ntz>"""

# Arguments that a follow-up request can resolve from an earlier request, mapped to the generated key each references.
LINK_COLUMNS = {
    "branch_number": "branch_number",
    "guest_num": "guest_num",
    "guest2_num": "guest_num",
    "employee_num": "employee_num",
    "cleaner_num": "employee_num",
    "reservation_number": "reservation_number",
    "rental_number": "rental_number",
    "bill_number": "bill_number",
    "service_number": "service_number",
    "inspection_number": "inspection_number",
    "child_number": "maintenance_number",
}

LOG_SCHEMAS = {
    "desk_requests": DESK_REQUESTS_SCHEMA,
    "followup_requests": ", ".join(
        [
            DESK_REQUESTS_SCHEMA,
            *(f"{argument}_from bigint" for argument in LINK_COLUMNS),
        ]
    ),
}
INPUT_SCHEMAS = STORED_SCHEMAS | LOG_SCHEMAS

JOURNAL_TABLE = "request_journal"
METER_READING_SCHEMA = "recorded_time timestamp_ntz, request_number bigint, electricity_units int, water_units int"

# Job output tables. They are read as empty until a job first writes to them.
JOB_SCHEMAS = {
    JOURNAL_TABLE: "request_number bigint, requested_at timestamp_ntz, kind string, reject string",
    "rejected_requests": f"reject string, {DESK_REQUESTS_SCHEMA}",
    "request_links": "request_number bigint, argument string, named_request bigint, number bigint",
    "request_retries": "request_number bigint, retry_number bigint",
    "meter_records": """
        record_number bigint, request_number bigint, branch_number bigint, room_number int,
        recorded_time timestamp_ntz, electricity_units int, water_units int, employee_num bigint""",
    "utility_costs": """
        cost_number bigint, rental_number bigint, cost_time timestamp_ntz, bill_number bigint,
        line_number int, electricity_rate decimal(19,4), water_rate decimal(19,4),
        electricity_fee decimal(19,4), water_fee decimal(19,4)""",
    "utility_cost_records": "cost_number bigint, record_number bigint",
    "utility_charges": f"""
        {METER_READING_SCHEMA}, record_number bigint, bill_number bigint, line_number int, branch_number bigint, room_number int,
        recorded_day date, electricity_rate decimal(19,4), water_rate decimal(19,4), previous struct<{METER_READING_SCHEMA}>,
        previous_request bigint, amount decimal(19,4), discount decimal(19,4)""",
    "latest_readings": f"branch_number bigint, room_number int, {METER_READING_SCHEMA}",
    "bill_line_employees": """
        bill_number bigint, line_number int, employee_num bigint, request_number bigint, kind string,
        requested_at timestamp_ntz""",
    "posting_warnings": "request_number bigint, warning string",
    "repair_report": "section string, examined bigint, affected bigint, last_key bigint",
    "stock_balances": """
        branch_number bigint, supply_number bigint, entry_count bigint, on_hand bigint,
        last_entry_time timestamp_ntz""",
    "guest_service_requests": """
        guest_num bigint, service_number bigint, bill_number bigint, line_number int,
        requested_at timestamp_ntz""",
    "maintenance_tasks": """
        maintenance_number bigint, created_time timestamp_ntz, status string, category string,
        description string, requestor_num bigint""",
    "maintenance_objects": "maintenance_number bigint, object_number bigint",
    "damage_approvals": """
        damage_number bigint, inspection_number bigint, maintenance_number bigint, description string,
        approved_time timestamp_ntz, employee_num bigint, bill_number bigint, line_number int""",
}

# The primary key of each updatable table, which is always its first column.
PRIMARY_KEYS = {name: schema.split()[0] for name, schema in STORED_SCHEMAS.items()}
PRIMARY_KEYS |= {
    "maintenance_tasks": "maintenance_number",
    "utility_costs": "cost_number",
}

MONTH_COLUMN = "year_month"
BRANCHES_PER_PARTITION = 256
BRANCH_PARTITIONING = {"branch_range": f"branch_number div {BRANCHES_PER_PARTITION}"}


def month_partitioning(column: str) -> dict[str, str]:
    return {MONTH_COLUMN: f"year({column}) * 100 + month({column})"}


# Tables upserted by streaming jobs, as (key columns, ordering columns that select the latest row per key, partitioning).
# The partitioning is derived from the key. Ties are resolved by last write wins.
UPSERT_TABLES = {
    "stock_balances": (["branch_number", "supply_number"], [], BRANCH_PARTITIONING),
    "utility_charges": (
        ["recorded_day", "request_number"],
        [],
        month_partitioning("recorded_day"),
    ),
    "latest_readings": (
        ["branch_number", "room_number"],
        ["recorded_time", "request_number"],
        BRANCH_PARTITIONING,
    ),
}

# Array columns that hold nested child records, mapped to their parent table.
CHILD_LIST_PARENTS = {
    "rooms": "branches",
    "shifts": "employees",
    "passports": "guests",
    "feedback": "guests",
    "bill_lines": "bills",
    "purchase_lines": "money_transactions",
    "damages": "inspections",
}
