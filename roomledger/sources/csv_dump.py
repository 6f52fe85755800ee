"""Read and write CSV database dumps: UTF-8, header row, comma-delimited, quotes doubled, nulls as empty fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from roomledger.session import run_concurrently
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.schemas import STORED_SCHEMAS

CORRUPT_RECORD_COLUMN = "misfit_record"

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

# Quoted line breaks make a file unsplittable, so cap the file size to limit the input of each read task.
RECORDS_PER_FILE = 1_000_000

FLAT_TABLES = [
    "employees",
    "guests",
    "rentals",
    "reservations",
    "inspections",
    "catalog_entries",
]

# Array columns exploded into separate tables, as (source table, array column, output schema).
LIST_TABLES = {
    "employee_phones": ("employees", "phones", "employee_num bigint, phone string"),
    "reserved_rooms": (
        "reservations",
        "room_numbers",
        "reservation_number bigint, branch_number bigint, room_number int",
    ),
}


def get_dump_schemas() -> dict[str, StructType]:
    """Return the schema of each table in a dump, keyed by table name."""
    schemas = {}
    for name in FLAT_TABLES:
        stored_schema = StructType.fromDDL(STORED_SCHEMAS[name])
        schemas[name] = StructType(
            [
                field
                for field in stored_schema
                if not isinstance(field.dataType, ArrayType)
            ]
        )
    return schemas | {
        name: StructType.fromDDL(ddl) for name, (_, _, ddl) in LIST_TABLES.items()
    }


def write_csv(df: DataFrame, path: str) -> None:
    writer = df.write.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.options(emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, paths: list[str], schema: StructType, check_header: bool
) -> DataFrame:
    """Read CSV files, mapping columns by position. The raw text of malformed records goes in `misfit_record`.

    With `check_header`, the read fails if a file's header doesn't match the schema. Strings may contain line
    breaks, so files are only split across tasks when the schema has no string columns.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]"
    )
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    reader = reader.options(
        multiLine=has_strings,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        enforceSchema=not check_header,
    )
    return reader.csv(
        paths, StructType(list(schema)).add(CORRUPT_RECORD_COLUMN, "string")
    )


def write_dump(spark: SparkSession, source: Source, target: DirPath) -> None:
    """Dump the database to CSV, creating one directory per table in `get_dump_schemas`."""
    db = Database.open(spark, source)
    schemas = get_dump_schemas()

    def dump_table(name: str) -> None:
        columns = schemas[name].names
        if name in LIST_TABLES:
            source_table, array_column, _ = LIST_TABLES[name]
            df = db[source_table].withColumn(columns[-1], F.explode(array_column))
        else:
            df = db[name]
        write_csv(df.select(columns), f"{target}/{name}")

    run_concurrently(spark, dump_table, schemas)
