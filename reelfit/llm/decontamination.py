"""Detect benchmark contamination in documents with a prefix-filtered set join in pure Spark SQL.

Each item is split into sliding windows, and a window is a set of word shingles with positions. A
document can contain a window only if it has all of its shingles, so with shingles ordered by corpus
frequency, the required prefix is the single rarest one (Chaudhuri, Ganti and Kaushik, ICDE 2006).
Only that shingle is used as the join key. Length and position filters narrow down the candidate
spans, which are then verified by exact comparison.

A bounded-size filter first drops corpus shingles that occur in no window, at scan time. Storage and
shuffle volume therefore scale with the overlap rather than with the corpus.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.llm.corpus import unique_column_name
from reelfit.llm.key_filter import KeyFilter, join_with_key_filter
from reelfit.llm.workspace import Workspace
from reelfit.operators.lookup import Lookup
from reelfit.operators.sums import collect_aggregates
from reelfit.sources.scratch import checkpoint

# ASCII letters, digits and all non-ASCII characters. Java matches explicit lists faster than ranges.
WORD_PATTERN = rf"[{string.ascii_letters}{string.digits}\x{{80}}-\x{{10FFFF}}]+"

# Rows with the same id are distinguished by a hash of their text.
_ROW_KEYS = ("doc_id", "version")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Annotate `docs` (doc_id, text) with their overlap with `benchmark` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. These columns
    are added, overwriting any of the same name: `n_words`; `n_hit`, the number of words covered by
    a matching window; `items`, the matching item ids as sorted strings; and `contaminated`.

    Every row is checked on its full text, even if its id is null or duplicated, and keeps its other
    columns. Null or empty text in either table has no words. Duplicate items count once, and an
    item with a null id produces hits but is not listed. An empty benchmark flags no rows.
    """
    if min(window_words, shingle_words) < 1:
        raise ValueError("Windows and shingles need at least one word.")
    version_col = unique_column_name(docs, "version")
    hit_col = unique_column_name(docs, "hit")
    docs = docs.withColumn(version_col, F.xxhash64(_text()))
    texts = docs.select("doc_id", F.col(version_col).alias("version"), "text")
    windows = checkpoint(_build_benchmark_windows(benchmark, window_words))
    with Workspace(docs.sparkSession) as workspace:
        candidate_spans = _find_candidate_spans(
            workspace, texts, windows, shingle_words
        )
    hits = Lookup.build(_verify_candidates(texts, candidate_spans, windows), *_ROW_KEYS)
    result_columns = {
        "n_words": F.size(_words()).cast("long"),
        "n_hit": F.coalesce(f"{hit_col}.n_hit", F.lit(0)),
        "items": F.coalesce(f"{hit_col}.items", F.array().cast("array<string>")),
        "contaminated": F.col(hit_col).isNotNull(),
    }
    joined = join_with_key_filter(hits.rename(version=version_col, hit=hit_col), docs)
    return joined.withColumns(result_columns).drop(version_col, hit_col)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _words() -> Column:
    return F.regexp_extract_all(_text(), F.lit(WORD_PATTERN), 0)


def _slice_phrase(start: Column, length: Column | int) -> Column:
    """Join a slice of `words` from the zero-based `start` into a phrase, lowercasing A to Z."""
    joined = F.array_join(F.slice("words", start + 1, length), " ")
    return F.translate(joined, string.ascii_uppercase, string.ascii_lowercase).alias(
        "phrase"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (`item`, `phrase`) pairs, where a phrase is a window's space-joined words."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), _words().alias("words")
    )
    last_start = F.greatest(F.size("words") - window_words, F.lit(0))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    windows = starts.select("item", _slice_phrase(F.col("start"), window_words))
    return windows.filter("phrase != ''").distinct()


def _explode_shingles(df: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Explode `words` into a `shingle` hash per `position` and width, adding `n_words`.

    The hash ignores all case, which is faster than folding just A to Z and can only add candidates.
    """
    hashed = df.withColumn(
        "words", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )
    # The outer explode stops the optimizer from inferring a filter that tokenizes each text again.
    exploded = hashed.select("*", F.posexplode_outer("words").alias("position", "word"))
    next_word_exprs = (
        f"if(width > {n}, get(words, position + {n}), 0)" for n in range(1, max_width)
    )
    shingle = F.xxhash64("word", *map(F.expr, next_word_exprs))
    return (
        exploded.withColumn("width", F.explode_outer(widths))
        .withColumns({"shingle": shingle, "n_words": F.size("words")})
        .filter("position + width <= n_words")
        .drop("words", "word", "width")
    )


def _find_candidate_spans(
    workspace: Workspace, texts: DataFrame, windows: DataFrame, shingle_words: int
) -> Lookup:
    """Find each document's `places`: spans (start, length) matching a window's rarest shingle."""
    phrases = (
        windows.select("phrase").distinct().withColumn("words", F.split("phrase", " "))
    )
    width_expr = f"least(size(words), {shingle_words})"
    window_shingles = workspace.stage(
        _explode_shingles(phrases, F.array(F.expr(width_expr)), shingle_words)
    )
    distinct_widths_expr = f"collect_set(least(n_words, {shingle_words}))"
    widths, n_shingles = collect_aggregates(
        window_shingles, distinct_widths_expr, "approx_count_distinct(shingle)"
    )
    tokenized = texts.select(*_ROW_KEYS, _words().alias("words"))
    doc_shingles = _explode_shingles(
        tokenized, F.lit(widths or [shingle_words]), shingle_words
    )
    doc_shingles = workspace.stage(
        KeyFilter.of(window_shingles.select("shingle"), n_shingles).passed(doc_shingles)
    )

    matches = _select_rarest_shingles(window_shingles, doc_shingles).join(
        doc_shingles, "inner"
    )
    in_bounds = matches.withColumn("start", F.expr("position - offset")).filter(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )
    spans = F.collect_set(F.struct("start", "length")).alias("places")
    return Lookup.build(in_bounds.groupBy(*_ROW_KEYS).agg(spans), *_ROW_KEYS)


def _select_rarest_shingles(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> Lookup:
    """Select each window's rarest `shingle`, with its `offset` and the window's `length`."""
    with_counts = window_shingles.join(
        doc_shingles.groupBy("shingle").count(), "shingle", "left"
    )
    rarest = F.min(F.struct("count", "shingle", "position", "n_words")).alias("rarest")
    # A window cannot match if one of its shingles is in no document; that null count sorts first.
    prefixes = (
        with_counts.groupBy("phrase").agg(rarest).select("rarest.*").filter("count > 0")
    )
    rarest_shingles = prefixes.selectExpr(
        "shingle", "position AS offset", "n_words AS length"
    )
    return Lookup.build(rarest_shingles.distinct(), "shingle")


def _verify_candidates(
    texts: DataFrame, candidate_spans: Lookup, windows: DataFrame
) -> DataFrame:
    """Return a `hit` (covered word count and item ids) per document with an exact window match."""
    candidate_docs = join_with_key_filter(candidate_spans, texts, "inner").withColumn(
        "words", _words()
    )
    phrases = candidate_docs.select(*_ROW_KEYS, "words", F.inline("places")).select(
        *_ROW_KEYS, "start", "length", _slice_phrase(F.col("start"), F.col("length"))
    )
    # Deduplicate so that each phrase joins to its items once per document, however often it occurs.
    distinct_phrases = phrases.groupBy(*_ROW_KEYS, "phrase").agg(
        F.expr("flatten(collect_set(sequence(start, start + length - 1))) AS covered")
    )
    matches = Lookup.of(windows, "phrase").join(checkpoint(distinct_phrases), "inner")
    n_hit = F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).cast("long")
    hit = F.struct(
        n_hit.alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")
    )
    return matches.groupBy(*_ROW_KEYS).agg(hit.alias("hit"))
