"""Shared DataFrame helpers for the text operators."""

import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.settings import freeing_shuffles
from roomledger.sources.files import Scratch

MAX_CLASSES = 500
SNIPPETS_PER_LABEL = 10


def stage(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage, release its upstream shuffle files, and read it back.

    If no `scratch` is given to manage cleanup, the files are retained because the caller's lazy result depends on them.
    """
    with freeing_shuffles(df.sparkSession):
        return (scratch or Scratch(df.sparkSession)).write(df)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a composite key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable so Spark does not re-evaluate it for each element of an inner loop."""
    return F.transform(F.array(value), func)[0]


def temp_column_name() -> str:
    """Return a unique column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, fields)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int,
    max_chars: int,
    *,
    snippets: bool = False,
) -> list[tuple[str, object]]:
    """Collect a stratified sample of distinct `(text, label)` pairs, capped at `max_texts` and `max_chars` in total.

    `labels` must have `doc_id` and `label` columns. Both limits are split evenly across labels. Texts that exceed the
    remaining quota are skipped, as are rows with a null id, label or text. Sampling is hash-based and independent of
    partitioning. Texts are returned in full unless `snippets` is set, in which case those longer than a tenth of the
    per-label character quota are center-cropped. Use it only when a text's label also applies to its excerpts.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    if not label_counts:
        return []
    texts_per_label = max_texts // len(label_counts)
    chars_per_label = max_chars // len(label_counts)
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, count in label_counts
            for value in (label, texts_per_label / count)
        )
    )
    priority = (
        F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52 / fractions[F.col("label")]
    )
    sampled_labels_df = (
        labels.withColumn("lot", priority)
        .filter("lot < 1")
        .distinct()
        .orderBy("lot", "label")
        .limit(max_texts)
    )
    with Scratch(docs.sparkSession) as scratch:
        candidates_df = (
            docs.select("doc_id", "text")
            .dropna()
            .join(F.broadcast(sampled_labels_df), "doc_id")
        )
        if snippets:
            length = F.lit(max(chars_per_label // SNIPPETS_PER_LABEL, 1))
            offset = F.greatest(F.shiftright(F.length("text") - length, 1), F.lit(0))
            candidates_df = candidates_df.withColumn(
                "text", F.substr("text", offset + 1, length)
            )
        candidates_df = scratch.write(
            candidates_df.select(
                "text", "label", F.xxhash64("text", "label").alias("key")
            )
        )
        text_lengths = (
            candidates_df.select("key", "label", F.length("text"))
            .distinct()
            .orderBy("key")
            .take(max_texts)
        )
        chars_used, selected_keys = Counter(), []
        for key, label, length in text_lengths:
            if chars_used[label] + length <= chars_per_label:
                chars_used[label] += length
                selected_keys.append(str(key))
        sample = (
            candidates_df.filter(f"key in ({', '.join(selected_keys) or 'null'})")
            .distinct()
            .collect()
        )
    return [(text, label) for text, label, _ in sorted(sample, key=lambda row: row.key)]
