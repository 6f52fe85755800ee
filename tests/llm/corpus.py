"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ri sto ven ul brek dor fi gna hus".split(),
    "south": "la mi ño ra sé tu ble co di é".split(),
    "east": "ша ко ли ве ну да ри мо ту ж".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key start end spans marks label count value rank score fingerprint n_words leaks a.b".split()


def generate_text(
    random_state: random.Random, n_words: int, language: str = "north"
) -> str:
    def generate_word() -> str:
        syllables = random_state.choices(
            SYLLABLES[language], k=random_state.randint(1, 4)
        )
        return "".join(syllables) + random_state.choice([""] * 9 + ["."])

    return " ".join(generate_word() for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    extra_schema: str = "",
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text, ...)` rows, adding columns that test for name collisions."""
    df = spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).coalesce(partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
