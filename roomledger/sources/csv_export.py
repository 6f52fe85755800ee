"""The operational database's native export: one CSV file or directory, `[prefix_]Table.csv`, per normalised table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomledger.functions.labels import POSITIONS
from roomledger.operators.frames import union_by_name
from roomledger.sources.database import Database
from roomledger.sources.schemas import STORED_SCHEMAS

NAME_FIELDS = "first_name string, middle_name string, last_name string"
ADDRESS_FIELDS = "building string, street string, subdistrict string, district string, province string, postal_code string"

# Schemas of the exported tables, with columns in file order.
EXPORT_SCHEMAS = {
    "Branch": f"branch_number bigint, branch_name string, {ADDRESS_FIELDS}, email string",
    "BranchTelephone": "phone string, branch_number bigint",
    "Room": "branch_number bigint, room_number int, room_size string, room_floor int",
    "Employee": f"""
        employee_num bigint, {NAME_FIELDS}, nickname string, birth_date date, gender string, {ADDRESS_FIELDS},
        daily_wage int, citizen_id string, nationality string, email string, branch_number bigint""",
    "EmployeeTelephone": "phone string, employee_num bigint",
    "EmployeeWorkingShift": """
        working_day string, start_hour int, start_minute int, length_hours int, employee_num bigint""",
    "Manager": "employee_num bigint",
    "Accountant": "employee_num bigint",
    "CleaningPersonnel": "employee_num bigint",
    "RoomObjectModel": "model_number bigint, barcode string, category string, material string, colour string",
    "RoomServiceAction": "action_number bigint, action_name string, description string",
    "Cleaning": "cleaning_type string, action_number bigint",
    "AddingSupply": "action_number bigint",
    "AddingSupplyServiceSupply": "supply_number bigint, action_number bigint",
    "CleaningServiceReturningSupply": "supply_number bigint, action_number bigint",
    "Supply": "supply_number bigint, supply_name string, supply_type string, unit_price int, category string",
    "ReturningSupply": "return_minutes int, supply_number bigint",
    "ExternalOperative": f"operative_num bigint, {NAME_FIELDS}",
    "ExternalOperativePhone": "phone string, operative_num bigint",
    "MaintenanceEmployee": "employee_num bigint, maintenance_number bigint",
    "MaintenanceExternalOperative": "operative_num bigint, maintenance_number bigint",
    "MaintenanceRoomObject": "object_number bigint, maintenance_number bigint",
    "RentalCustomer": "rental_number bigint, guest_num bigint",
    "ReservedRoom": "reservation_number bigint, branch_number bigint, room_number int",
    "Vendor": f"""
        vendor_number bigint, vendor_name string, vendor_type string, {ADDRESS_FIELDS}, email string,
        employee_num bigint, created_time timestamp_ntz""",
    "VendorTelephone": "phone string, vendor_number bigint",
}

# Child tables by parent table. The join key is the parent's first column.
CHILD_TABLES = {
    "Branch": ["BranchTelephone", "Room"],
    "Employee": [
        "EmployeeTelephone",
        "EmployeeWorkingShift",
        "MaintenanceEmployee",
        *POSITIONS,
    ],
    "RoomServiceAction": [
        "Cleaning",
        "AddingSupply",
        "AddingSupplyServiceSupply",
        "CleaningServiceReturningSupply",
    ],
    "RoomObjectModel": [],
    "Supply": ["ReturningSupply"],
    "ExternalOperative": ["ExternalOperativePhone", "MaintenanceExternalOperative"],
    "Vendor": ["VendorTelephone"],
}


def catalog_entries(export_db: Database) -> DataFrame:
    """Union the four lookup tables into one catalog, keeping each entry's original key as `source_number`.

    The catalog number is the source number followed by a digit for the kind, so it is stable across exports.
    """

    def concat_or_null(separator: str, *columns: str) -> Column:
        return F.nullif(F.concat_ws(separator, *columns), F.lit(""))

    limits_df = (
        export_db["ReturningSupply"]
        .groupBy("supply_number")
        .agg(F.min("return_minutes").alias("return_minutes"))
    )
    dfs_by_kind = {
        "supply": export_db["Supply"]
        .join(limits_df, "supply_number", "left")
        .withColumn(
            "return_minutes",
            F.when(F.col("supply_type") == "R", F.col("return_minutes")),
        )
        .withColumnRenamed("supply_name", "entry_name"),
        "action": export_db["RoomServiceAction"].withColumnRenamed(
            "action_name", "entry_name"
        ),
        "object_model": export_db["RoomObjectModel"].withColumns(
            {
                "entry_name": F.col("barcode"),
                "description": concat_or_null(", ", "material", "colour"),
            }
        ),
        "operative": export_db["ExternalOperative"].withColumn(
            "entry_name", concat_or_null(" ", "first_name", "middle_name", "last_name")
        ),
    }
    return union_by_name(
        df.withColumns(
            {
                "kind": F.lit(kind),
                "source_number": df[0],
                "catalog_number": df[0] * 10 + kind_digit,
            }
        )
        for kind_digit, (kind, df) in enumerate(dfs_by_kind.items(), 1)
    )


def build_stored_tables(export_db: Database) -> dict[str, DataFrame]:
    """Build `branches`, `employees` and `catalog_entries` for the reports, plus the `catalog_sources` key mapping."""

    def nest_children(
        table: str, parent_df: DataFrame, **array_specs: tuple[DataFrame, Column | str]
    ) -> DataFrame:
        join_key = parent_df.columns[0]
        for name, (child_df, element) in array_specs.items():
            aggregated_df = child_df.groupBy(join_key).agg(
                F.sort_array(F.collect_set(element)).alias(name)
            )
            parent_df = parent_df.join(aggregated_df, join_key, "left")
        return parent_df.to(StructType.fromDDL(STORED_SCHEMAS[table]))

    roles_df = union_by_name(
        export_db[role].withColumn("role", F.lit(role)) for role in POSITIONS
    )
    shift_struct = F.struct("working_day", "start_hour", "start_minute", "length_hours")
    catalog_df = catalog_entries(export_db)
    return {
        "catalog_entries": catalog_df.to(
            StructType.fromDDL(STORED_SCHEMAS["catalog_entries"])
        ),
        "catalog_sources": catalog_df.select("kind", "source_number", "catalog_number"),
        "branches": nest_children(
            "branches",
            export_db["Branch"],
            phones=(export_db["BranchTelephone"], "phone"),
            rooms=(
                export_db["Room"],
                F.struct("room_number", "room_size", "room_floor"),
            ),
        ),
        "employees": nest_children(
            "employees",
            export_db["Employee"],
            job_roles=(roles_df, "role"),
            phones=(export_db["EmployeeTelephone"], "phone"),
            shifts=(export_db["EmployeeWorkingShift"], shift_struct),
        ),
    }
