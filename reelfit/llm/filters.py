"""Common document quality filters for corpus cleaning.

Each filter identifies the documents that *fail* it. Null text is treated as empty. Words are
delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_few_words(min_words: int) -> Column:
    """Flag texts with fewer than `min_words` words."""
    return F.size(_words()) < min_words


def is_repetitive(min_distinct_percent: int) -> Column:
    """Flag texts where under `min_distinct_percent`% of words are distinct (case-sensitive)."""
    n_distinct, n_words = (
        F.size(x).cast("long") for x in (F.array_distinct(_words()), _words())
    )
    return 100 * n_distinct < min_distinct_percent * n_words


def has_many_capitals(max_percent: int) -> Column:
    """Flag texts where over `max_percent`% of code points are uppercase A-Z."""
    n_capitals = F.regexp_count(_text(), F.lit("[A-Z]")).cast("long")
    return 100 * n_capitals > max_percent * F.length(_text()).cast("long")


def contains_any_char(characters: str) -> Column:
    """Flag texts that contain any of the given characters."""
    return F.array_contains(
        F.array(*(_text().contains(char) for char in characters)), True
    )


def later_copies(docs: DataFrame) -> DataFrame:
    """Return the doc_ids of exact duplicates by SHA-256, excluding the lowest doc_id per text.

    Map-side aggregation keeps a large duplicate group from being shuffled to a single task.
    """
    by_text_hash = docs.groupBy(F.unhex(F.sha2(_text(), 256)))
    first_ids_df = by_text_hash.agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return docs.select("doc_id").join(first_ids_df.hint("merge"), "doc_id", "left_anti")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _words() -> Column:
    return F.regexp_extract_all(_text(), F.lit(r"\S+"), 0)
