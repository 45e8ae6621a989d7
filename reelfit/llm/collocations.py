"""Mine collocations: phrases of strongly associated words, such as names and fixed expressions.

A phrase's score is the minimum over its two-way splits. If the phrase occurs `a` times and its two
sides occur `l` and `r` times, the split scores the Dice coefficient 2a / (l + r) in integer
millionths. The counts come from `suffix_trees`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.llm.corpus import to_part_key
from reelfit.llm.shards import get_records_per_shard
from reelfit.llm.suffix_trees import count_phrases
from reelfit.llm.workspace import Workspace
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.ranking import top_per_group
from reelfit.session import get_shuffle_partitions, temporary_settings

_PHRASE_KEYS = ["part", "phrase"]

# Spark pushes a per-group limit below the shuffle only if the limit does not exceed this setting.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def mine_collocations(
    docs: DataFrame,
    part: Column | str | None = None,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int = 2000,
    budget: int | None = None,
) -> DataFrame:
    """Return the `top` collocations for each `part` of `docs` (text).

    The output columns are part, rank, phrase, a, l, r, n and score, where `n` is the part's word
    count. Candidates are phrases of 2 to `max_words` words that occur at least `min_count` times in
    the part, as counted by `count_phrases`. If splits tie for the lowest score, the first is used.
    A candidate is dropped if a longer one containing it accounts for at least `nested_percent`
    percent of its occurrences. The rest are ranked from 1 by descending score, descending `a`, then
    UTF-8 byte order. `budget` caps the number of suffixes a task holds in memory, and defaults to
    three slices of rows.

    Part keys are strings, with null mapped to the empty string. Texts are not truncated and rows
    are not deduplicated. Null or empty texts contribute nothing, and invalid UTF-8 is replaced with
    U+FFFD. Other columns are ignored. A part without candidates yields no rows, nor does an empty
    input.
    """
    if max_words < 2 or min(min_count, top, budget or 1) < 1:
        raise ValueError(
            "A collocation has at least two words, and sizes must be positive."
        )
    spark = docs.sparkSession
    texts = docs.select(
        to_part_key(part), F.expr("make_valid_utf8(string(text)) AS text")
    )
    with Workspace(spark) as workspace, temporary_settings(
        spark, {_WINDOW_GROUP_LIMIT_CONF: str(top)}
    ):
        budget = budget or get_records_per_shard(spark)
        counts = workspace.stage(count_phrases(texts, max_words, min_count, budget))
        scored = _score_weakest_splits(
            workspace.stage(_drop_nested_phrases(counts, nested_percent)),
            counts,
            max_words,
        )
        top_phrases = _top_k_per_part(scored, top)
        part_sizes = Lookup.of(
            counts.filter("phrase = ''").selectExpr("part", "count AS n"), "part"
        )
        columns = (
            "part",
            "bigint(place) AS rank",
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        )
        return workspace.keep(
            part_sizes.join(top_phrases, probe=part_sizes.table).selectExpr(*columns)
        )


def _drop_nested_phrases(counts: DataFrame, nested_percent: int) -> DataFrame:
    """Return the candidates (part, phrase, a) that are not subsumed by a longer phrase.

    Extending a phrase never increases its count, so only one-word extensions need to be checked.
    """
    phrases = counts.withColumn("n_words", F.size(F.split("phrase", " ")))
    subphrase_exprs = (
        f"substring_index(phrase, ' ', {n})" for n in ("n_words - 1", "1 - n_words")
    )
    subphrases = phrases.filter("n_words > 2").select(
        "part",
        F.explode(F.array(*map(F.expr, subphrase_exprs))).alias("phrase"),
        "count",
    )
    extension_counts = (
        subphrases.groupBy(_PHRASE_KEYS)
        .agg(F.max("count").alias("longer"))
        .hint("merge")
    )
    joined = phrases.filter("n_words > 1").join(extension_counts, _PHRASE_KEYS, "left")
    not_nested = f"longer IS NULL OR 100 * {_cast_to_decimal('longer')} < {nested_percent} * {_cast_to_decimal('count')}"
    return joined.filter(not_nested).selectExpr(*_PHRASE_KEYS, "n_words", "count AS a")


def _score_weakest_splits(
    candidates: DataFrame, counts: DataFrame, max_words: int
) -> DataFrame:
    """Return each candidate with the `score`, `l` and `r` of its lowest-scoring split."""
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - n_words) AS rest",
    )
    # Subphrases are at least as frequent as their candidate, so they are all present in `counts`.
    count_lookup = Lookup.of(
        counts.filter(F.size(F.split("phrase", " ")) < max_words), *_PHRASE_KEYS
    )
    side_lookups = count_lookup.rename(phrase="head", count="l"), count_lookup.rename(
        phrase="rest", count="r"
    )
    score = F.expr(
        f"2000000 * {_cast_to_decimal('a')} DIV ({_cast_to_decimal('l')} + r)"
    ).alias("score")
    weakest = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    return (
        attach(splits, *side_lookups)
        .groupBy(*_PHRASE_KEYS, "a")
        .agg(weakest)
        .select(*_PHRASE_KEYS, "a", "cut.*")
    )


def _top_k_per_part(scored: DataFrame, top: int) -> DataFrame:
    """Select the `top` phrases per part in two stages, salting so no task receives them all."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salt = F.spark_partition_id() % math.isqrt(
        get_shuffle_partitions(scored.sparkSession)
    )
    partial_top = top_per_group(
        scored.withColumn("heat", salt), ["part", "heat"], order, top
    )
    return top_per_group(partial_top.select(scored.columns), ["part"], order, top)


def _cast_to_decimal(column_name: str) -> str:
    """Return SQL that casts a count to decimal, so that products stay exact beyond 64 bits."""
    return f"CAST({column_name} AS decimal(19))"
