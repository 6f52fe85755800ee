"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the full output of the
previous stage. All stages except the last preserve their input columns, and empty input produces empty output. Texts
are never truncated, regardless of length.
"""

import warnings
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.contamination import drop_contaminated
from roomledger.llm.frames import temp_column_name, stage
from roomledger.llm.language import (
    drop_texts_without_letters,
    drop_rejected,
    fit_language_model,
)
from roomledger.llm.packing import pack_documents
from roomledger.llm.queries import read_table
from roomledger.llm.secrets import redact_secrets
from roomledger.llm.simhash import drop_near_duplicates
from roomledger.llm.tokenizing import Vocabulary
from roomledger.sources.files import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the `lang` labels and drop the texts it rejects, including null and empty ones.

    Rows with a null id or `lang` are classified like any other. If no row has a `lang`, as in a raw crawl, there are
    no labels to train on: a warning is issued and every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if model.languages:
        return drop_rejected(docs, model)
    warnings.warn(
        "no document has a lang to learn from, so none is dropped for its language",
        stacklevel=2,
    )
    return drop_texts_without_letters(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of near or exact duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus's `benchmark` table. Null and empty texts are kept.

    Raises an error identifying any benchmark item so short and common that it would drop over 1% of the documents.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows, and update `n_chars` where the text length changes."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_length_col = temp_column_name()
    redacted_df = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    n_chars = F.when(
        F.length("text") != F.col(original_length_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, one row per segment. A null text yields only the end token."""
    return pack_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's `documents` table.

    Each stage's output is written as Parquet to a new directory under `spark.checkpoint.dir` and deleted once the next
    stage completes or fails. At most two copies of the corpus exist there at a time, and only the final output is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, sf_dir), scratch_dir := Scratch(spark))
            cleanup_stack.close()
            cleanup_stack.push(scratch_dir)
        cleanup_stack.pop_all()
    return docs
