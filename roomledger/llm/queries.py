"""Queries that run each operator on a corpus folder with standard parameters and summarize the output for comparison.

The folder contains the `documents`, `labels`, `benchmark` and `pages` tables as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.contamination import mark_leaks
from roomledger.llm.frames import stage
from roomledger.llm.html_text import extract_text
from roomledger.llm.language import fit_language_model, identify_languages
from roomledger.llm.packing import pack_documents
from roomledger.llm.quality import apply_rules, learn_rules, add_text_statistics
from roomledger.llm.resampling import (
    sample_by_weight,
    fit_importance,
    add_importance_weights,
)
from roomledger.llm.secrets import find_secrets
from roomledger.llm.simhash import find_near_duplicate_groups
from roomledger.llm.substrings import remove_repeated_passages
from roomledger.llm.tokenizing import Vocabulary
from roomledger.llm.toxicity import fit_toxicity, score_toxicity

BASE_SECRET_KINDS = ["assign", "access", "hex"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans as "kind:start:end", with counts and a digest of the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span.linked))
        .cast("long")
        .alias("n_linked"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents and return each document's word counts and remaining-text digest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base statistics and the result of applying rules learned from `labels.quality`."""
    stats_df = stage(
        add_text_statistics(
            read_table(spark, folder, "documents").select("doc_id", "text")
        ).drop("text")
    )
    rules = learn_rules(
        stats_df.join(
            read_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id"
        )
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_rules(stats_df, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained on `labels.toxic`, with one fifth held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _in_fold(0, 5)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "worst_word"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained on `documents.lang`, with one third held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, number of leaked passages and matching item ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_passages"),
        F.array_join(
            F.array_distinct("leaks.item_id").cast("array<string>"), ","
        ).alias("items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each page."""
    pages_df = extract_text(read_table(spark, folder, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces_df = pack_documents(
        read_table(spark, folder, "documents"), Vocabulary.load()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 10% sample."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weighted_df = add_importance_weights(
        docs, fit_importance(docs, read_table(spark, folder, "benchmark"))
    )
    return sample_by_weight(weighted_df).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
