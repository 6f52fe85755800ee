"""Detect credentials, including those whose parts look harmless in isolation, using only built-in Spark functions.

Each pattern matches one of three roles: identifier, secret or endpoint. Strong matches are always reported. A weak
match, such as a username, host or short password, is reported only if there is a complementary match in the same
scope (a paragraph or config file section): either a strong match anywhere in the scope, or a nearby weak match found
by an interval join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.frames import once, row_key, temp_column_name, stage, text_or_empty

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
CHUNK_CHARS = 512
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string, role: string, linked: boolean>>"


@dataclass(frozen=True)
class SecretKind:
    """A detection rule: the leftmost non-overlapping matches of `pattern` that also match the `accept` regex.

    If `hints` is set, every match must contain one of those substrings. They are a cheap prefilter for the pattern.
    """

    name: str
    role: str | None
    pattern: str
    hints: tuple[str, ...] = ()
    accept: str = ""
    strong: bool = False

    def occurs(self) -> Column:
        has_hint = (
            reduce(or_, map(text_or_empty().contains, self.hints))
            if self.hints
            else F.lit(True)
        )
        return F.when(has_hint, text_or_empty().rlike(self.pattern)).otherwise(False)


_IS = r"""["']?\x20*[:=]\x20*["']?"""
_SIGNS = (":", "=")
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_SECRET_ASSIGNMENT = f"(?i)(?:{_SECRET_NAMES}){_IS}"
_VALUE = "[A-Za-z0-9+/_.=-]"
_BASE64 = "[A-Za-z0-9+/_-]"
# Match a value up to its closing quote, or else to whitespace; then check that it has characters outside `_VALUE`.
_ANY_VALUE_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+(?:"[^"\n]{3,}+(?=")|'[^'\n]{3,}+(?=')|["']?[^\s"']\S{2,}+)"""
_PUNCTUATED_VALUE = f"(?s)^(?>[A-Za-z_]+{_IS}{_VALUE}*)."

SECRET_KINDS = (
    SecretKind(
        "assign",
        SECRET,
        f"{_SECRET_ASSIGNMENT}{_VALUE}+",
        _SIGNS,
        accept=f"^{_SECRET_ASSIGNMENT}{_VALUE}{{8}}",
        strong=True,
    ),
    SecretKind("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", ("AKIA",), strong=True),
    SecretKind("hex", SECRET, "[0-9a-f]{32,}", strong=True),
    SecretKind(
        "url_login", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", ("://",), strong=True
    ),
    SecretKind(
        "long_phrase",
        SECRET,
        f"(?i)(?:{_SECRET_NAMES})(?={_IS}{_VALUE}{{8}}){_ANY_VALUE_ASSIGNMENT}",
        _SIGNS,
        accept=_PUNCTUATED_VALUE,
        strong=True,
    ),
    SecretKind(
        "phrase",
        SECRET,
        f"(?i)(?:{_SECRET_NAMES}|pwd|pass){_ANY_VALUE_ASSIGNMENT}",
        _SIGNS,
        accept=_PUNCTUATED_VALUE,
    ),
    SecretKind(
        "short",
        SECRET,
        f"{_SECRET_ASSIGNMENT}{_VALUE}{{3,7}}(?!{_VALUE})|p(?:wd|ass){_IS}{_VALUE}{{3,}}",
        _SIGNS,
    ),
    SecretKind(
        "opaque",
        SECRET,
        f"(?<!{_BASE64}){_BASE64}{{20,}}={{0,2}}",
        accept="^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
    ),
    SecretKind(
        "user",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|account|client_?id){_IS}[a-z0-9._@+-]{{2,}}",
        _SIGNS,
    ),
    SecretKind(
        "url", ENDPOINT, r"""(?<![a-z0-9+])[a-z0-9+]++://[^\s"'<>]+""", ("://",)
    ),
    SecretKind(
        "host",
        ENDPOINT,
        f"(?i)(?:host(?:name)?|server|endpoint){_IS}[a-z0-9.:-]{{3,}}",
        _SIGNS,
    ),
    SecretKind(
        "address", ENDPOINT, r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}", (":",)
    ),
)

# A scope ends at the newline before a blank line, a "---" separator or a "[section]" header.
SCOPE_END = SecretKind("scope", None, r"\n(?=[ \t]*+(?:---|\[[^\]\n]++\])?[ \t\r]*+\n)")


def find_secrets(
    docs: DataFrame, *, kinds: Sequence[SecretKind] = SECRET_KINDS, reach: int = 200
) -> DataFrame:
    """Return each row's `doc_id` and detected `spans`, sorted by start offset and then by position in `kinds`.

    Each span has a `start` and exclusive `end` (zero-based code point offsets), a `kind`, a `role` and a `linked`
    flag. A secret and an identifier or endpoint are linked to each other if they share a scope and don't overlap. If
    both are weak matches, they must also be at most `reach` characters apart.

    Null and empty texts have no spans, and texts are never truncated. Each row's result depends only on its own text,
    even if its id is null or duplicated. Other columns are ignored.
    """
    joined = docs.select("doc_id", row_key().alias("row")).join(
        _find_spans(docs, kinds, reach), "row", "left"
    )
    return joined.select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    *,
    kinds: Sequence[SecretKind] = SECRET_KINDS,
    reach: int = 200,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans reported by `find_secrets` with `mask`, merging overlapping or adjacent spans.

    All rows and other columns are preserved, and null texts stay null. Only texts with a candidate match are shuffled.
    """
    key_col = temp_column_name()
    gaps_col = temp_column_name()
    has_candidate = _has_candidate(kinds)
    gaps_df = _compute_gaps(_find_spans(docs, kinds, reach)).toDF(key_col, gaps_col)
    joined = (
        docs.filter(has_candidate)
        .withColumn(key_col, row_key())
        .join(gaps_df, key_col, "left")
    )
    masked = joined.withColumn(
        "text", F.coalesce(F.array_join(_extract_gap_texts(gaps_col), mask), "text")
    )
    return masked.drop(key_col, gaps_col).union(docs.filter(~has_candidate))


def _compute_gaps(spans_df: DataFrame) -> DataFrame:
    """Return the start and end offsets of the gaps before, between and after each row's spans."""
    # A sentinel span past the end of any text turns the text after the last real span into a regular gap.
    sentinel = F.struct(*(F.lit(2**31 - 1).alias(field) for field in ("start", "end")))
    intervals = F.arrays_zip(
        *(
            F.col("spans")[field].cast("array<int>").alias(field)
            for field in ("start", "end")
        )
    )
    spans = spans_df.select("row", F.inline(F.concat(intervals, F.array(sentinel))))
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.withColumn("after", F.max("end").over(preceding_window)).filter(
        "after is null or after < start"
    )
    gap = F.struct(F.zeroifnull("after").alias("start"), F.col("start").alias("end"))
    return gaps.groupBy("row").agg(F.sort_array(F.collect_list(gap)))


def _extract_gap_texts(gaps_col: str) -> Column:
    """Return the text of each gap. The text is chunked first because `substr` scans from the start on every call."""

    def extract_gap(chunks: Column, gap: Column) -> Column:
        first_chunk, last_chunk = (
            (offset / CHUNK_CHARS).cast("int") for offset in (gap.start, gap.end)
        )
        enclosing_text = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substr(
            enclosing_text, gap.start % CHUNK_CHARS + 1, gap.end - gap.start
        )

    chunked = F.regexp_extract_all(
        text_or_empty(), F.lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0
    )
    return once(
        chunked,
        lambda chunks: F.transform(gaps_col, lambda gap: extract_gap(chunks, gap)),
    )


def _has_candidate(kinds: Sequence[SecretKind]) -> Column:
    """Return a prefilter that is false for texts with neither a strong match nor a complementary pair of weak ones."""

    def matches_any(predicate: Callable[[SecretKind], bool]) -> Column:
        return reduce(
            or_, (kind.occurs() for kind in filter(predicate, kinds)), F.lit(False)
        )

    has_weak_secret = matches_any(lambda kind: not kind.strong and kind.role == SECRET)
    has_weak_non_secret = matches_any(
        lambda kind: not kind.strong and kind.role != SECRET
    )
    return matches_any(lambda kind: kind.strong) | has_weak_non_secret & has_weak_secret


def _parts(docs: DataFrame, kinds: Sequence[SecretKind]) -> DataFrame:
    """Return one row per accepted match, with its offsets and scope. The text itself is not shuffled."""

    def extract_matches(rank: int, kind: SecretKind) -> Column:
        # Spark doesn't return match offsets, so derive them from a running sum of match and gap lengths.
        matched_texts = F.regexp_extract_all("text", F.lit(kind.pattern), 0).alias(
            "found"
        )
        return F.transform(
            F.arrays_zip(matched_texts, F.split("text", kind.pattern).alias("gap")),
            lambda pair, ordinal: F.struct(
                F.lit(rank).alias("rank"),
                ordinal.alias("ordinal"),
                F.length(pair.gap).alias("gap"),
                F.length(pair.found).alias("length"),
                pair.found.rlike(kind.accept).alias("accepted"),
            ),
        )

    def lookup_attr(name: str) -> Column:
        return F.lit([getattr(kind, name) for kind in kinds])[F.col("rank")]

    texts = docs.filter(_has_candidate(kinds)).select(
        row_key().alias("row"), text_or_empty().alias("text")
    )
    all_matches = F.concat(
        *(extract_matches(rank, kind) for rank, kind in enumerate([*kinds, SCOPE_END]))
    )
    exploded = (
        texts.select("row", F.inline_outer(all_matches))
        .filter("length is not null")
        .repartition("row")
        .distinct()
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "rank").orderBy("ordinal")
    )
    with_offsets = (
        exploded.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("accepted")
    )
    scope = F.count_if(F.col("rank") == len(kinds)).over(
        Window.partitionBy("row").orderBy("start")
    )
    matches = with_offsets.select(
        "row", scope.alias("scope"), "start", "end", "rank"
    ).filter(F.col("rank") < len(kinds))
    return matches.withColumns(
        {
            "kind": lookup_attr("name"),
            "role": lookup_attr("role"),
            "strong": lookup_attr("strong"),
        }
    )


def _is_linked_in_scope() -> Column:
    """Check whether a match has a non-overlapping complementary match in its scope, with at least one being strong."""
    scope_window = Window.partitionBy("row", "scope")
    is_secret = F.col("role") == SECRET
    is_strong = F.col("strong")

    def has_disjoint_match(condition: Column) -> Column:
        min_end = F.min(F.when(condition, F.col("end"))).over(scope_window)
        max_start = F.max(F.when(condition, F.col("start"))).over(scope_window)
        return (min_end <= F.col("start")) | (max_start >= F.col("end"))

    def is_linked_to(is_complement: Column) -> Column:
        return F.when(is_strong, has_disjoint_match(is_complement)).otherwise(
            has_disjoint_match(is_complement & is_strong)
        )

    return F.when(is_secret, is_linked_to(~is_secret)).otherwise(
        is_linked_to(is_secret)
    )


def _find_spans(docs: DataFrame, kinds: Sequence[SecretKind], reach: int) -> DataFrame:
    """Return the strong or linked spans of each row, omitting rows that have none."""
    if reach < 1:
        raise ValueError("reach must be positive")

    def explode_bins(*offsets: Column) -> Column:
        return F.explode(
            F.array_distinct(F.array(*(F.floor(offset / reach) for offset in offsets)))
        )

    matches = stage(_parts(docs, kinds).withColumn("across", _is_linked_in_scope()))
    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == SECRET
    # Binned interval join: a search interval is as wide as a bin, so if it contains any start or end in a bin, it
    # contains that bin's min or max. Each match therefore joins at most four bin aggregates, not all its neighbours.
    bins = matches.withColumn("cell", explode_bins(start, end))
    bin_offsets = {
        name: F.when(F.floor(F.col(name) / reach) == F.col("cell"), F.col(name))
        for name in ("start", "end")
    }
    bins = bins.groupBy("row", "scope", "cell", (~is_secret).alias("for_secret")).agg(
        *(
            F.array(F.min(offset), F.max(offset)).alias(f"{name}s")
            for name, offset in bin_offsets.items()
        )
    )
    probes = matches.withColumn(
        "cell", explode_bins(start - reach, start, end, end + reach)
    ).withColumn("for_secret", is_secret)
    has_match_after = F.exists(
        "starts", lambda offset: offset.between(end, end + reach)
    )
    has_match_before = F.exists(
        "ends", lambda offset: offset.between(start - reach, start)
    )
    flagged = probes.join(bins, ["row", "scope", "cell", "for_secret"], "left").groupBy(
        *matches.columns
    )
    flagged = flagged.agg(
        F.coalesce(
            F.bool_or(F.col("across") | has_match_after | has_match_before),
            F.lit(False),
        ).alias("linked")
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rank", "end", "kind", "role", "linked"))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    return flagged.filter("strong or linked").groupBy("row").agg(spans.alias("spans"))
