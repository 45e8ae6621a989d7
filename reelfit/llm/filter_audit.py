"""Measure what each filter in a cleaning job removes under every possible filter order.

Each filter is evaluated once, and its failing IDs are materialized as a separate table. Everything
else is computed by joining ID tables. A step's *prefix* is the set of filters that run before it:

    survivors = all IDs          left-anti   the failing IDs of each filter in the prefix
    removed   = survivors        left-semi   the failing IDs of the step's filter
    redundant = its failing IDs  left-anti   survivors
    lost      = removed          left-semi   the labelled IDs

The survivors of a prefix do not depend on the order within it, so n filters require joining only
2**n prefixes rather than n! orders. All ID tables are bucketed identically, so none of these joins
requires a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfit.llm.corpus import deduplicate_by_key, to_part_key
from reelfit.llm.workspace import Workspace
from reelfit.operators.sums import stack
from reelfit.session import run_concurrently, get_rows_per_slice, temporary_settings

# A predicate that is true for failing rows, or a function from all documents to the failing IDs.
Filter = Column | Callable[[DataFrame], DataFrame]

# The report has n * n! rows per part, which is 35,280 at this limit.
MAX_FILTERS = 7

# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
_SLICES_PER_BUCKET = 4

# Allow joins on (doc_id, prefix) to use tables bucketed by doc_id alone.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Filter],
    part: Column | str | None = None,
    labelled: Mapping[str, DataFrame] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per `part` of `docs` (doc_id, text), permutation of `filters`, and step.

    Steps are numbered from 1. `filter_order` is the filter names joined by `separator`, and
    `filter` is the name of the step's filter. Each row has these document counts, including zeros:

    - `kept` and `removed`: documents remaining after the step, and documents removed by it;
    - `redundant`: documents that fail the step's filter but were already removed;
    - `unique_fails`: documents that fail only the step's filter;
    - `<name>_lost`: documents removed by the step whose doc_id is in `labelled[name]`;
    - `shapley`: the filter's removals summed over all orders, i.e. n! times its Shapley value.

    Each filter is evaluated on all documents across all parts, including those already removed. A
    null predicate result counts as a pass. Part keys are strings, with null mapped to the empty
    string. Rows are deduplicated by ID, keeping the maximum text, and null IDs are dropped.
    Duplicate IDs from a filter or label table count once, and unknown IDs are ignored. Texts are
    not truncated. Additional columns may have any name and are used only by the filters. Empty
    input has no parts and therefore returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"There must be between 1 and {MAX_FILTERS} filters.")
    spark, docs, labelled = docs.sparkSession, deduplicate_by_key(docs), labelled or {}
    with Workspace(spark) as workspace, temporary_settings(spark, _BUCKETED_JOIN_CONF):
        evaluated_df = workspace.stage(
            _evaluate_conditions(docs, list(filters.values()), part)
        )
        failing_dfs = [
            (
                evaluated_df.filter(f"fails_{i}")
                if isinstance(rule, Column)
                else rule(docs)
            )
            for i, rule in enumerate(filters.values())
        ]
        n_pairs = evaluated_df.count() << len(filters)
        n_buckets = min(
            n_pairs // (_SLICES_PER_BUCKET * get_rows_per_slice(spark)) + 1,
            _MAX_BUCKETS,
        )
        doc_id = F.col("doc_id").cast(evaluated_df.schema["doc_id"].dataType)

        def write_bucketed(df: DataFrame, *extra_cols: str) -> DataFrame:
            partitioned_df = df.select(doc_id, *extra_cols).repartition(
                n_buckets, "doc_id"
            )
            return workspace.stage_in_buckets(partitioned_df, "doc_id", n_buckets).hint(
                "merge"
            )

        write_tasks = (
            partial(write_bucketed, ids_df)
            for ids_df in (*failing_dfs, *labelled.values())
        )
        all_ids_df, *bucketed_dfs = run_concurrently(
            spark, partial(write_bucketed, evaluated_df, "part"), *write_tasks
        )
        failing_dfs, labelled_dfs = (
            bucketed_dfs[: len(filters)],
            bucketed_dfs[len(filters) :],
        )
        survivors_df = workspace.stage_in_buckets(
            _find_survivors(all_ids_df, failing_dfs), "doc_id", n_buckets
        )
        counts_df = _count_outcomes(
            all_ids_df, survivors_df.hint("merge"), failing_dfs, labelled_dfs
        )
        return _build_report(
            workspace.keep(counts_df), list(filters), list(labelled), separator
        )


def _evaluate_conditions(
    docs: DataFrame, filters: Sequence[Filter], part: Column | str | None
) -> DataFrame:
    """Compute each document's part key and all column predicates in a single scan."""
    fail_flags = (
        rule.alias(f"fails_{i}")
        for i, rule in enumerate(filters)
        if isinstance(rule, Column)
    )
    return docs.select("doc_id", to_part_key(part), *fail_flags)


def _explode_prefixes(df: DataFrame, n_filters: int) -> DataFrame:
    """Repeat each row for every `prefix`, a bitmask in which bit i represents filter i."""
    return df.withColumn("prefix", F.explode(F.lit(list(range(1 << n_filters)))))


def _prefix_has_filter(filter_index: int) -> Column:
    return F.bit_get("prefix", F.lit(filter_index)) == 1


def _find_survivors(
    all_ids_df: DataFrame, failing_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return (doc_id, part, prefix) for every prefix whose filters a document passes."""
    survivors_df = _explode_prefixes(all_ids_df, len(failing_dfs))
    for i, ids_df in enumerate(failing_dfs):
        is_removed = (F.col("doc_id") == F.col("failing_id")) & _prefix_has_filter(i)
        survivors_df = survivors_df.join(
            ids_df.toDF("failing_id"), is_removed, "left_anti"
        )
    return survivors_df


def _count_outcomes(
    all_ids_df: DataFrame,
    survivors_df: DataFrame,
    failing_dfs: Sequence[DataFrame],
    labelled_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Count each outcome by part, prefix and index (`number`) of the next filter."""

    def find_next_filter_failures(df: DataFrame) -> DataFrame:
        per_filter_dfs = (
            df.filter(~_prefix_has_filter(i))
            .join(ids_df, "doc_id", "left_semi")
            .withColumn("number", F.lit(i))
            for i, ids_df in enumerate(failing_dfs)
        )
        return stack(*per_filter_dfs)

    def count_by_step(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part", "prefix", "number").agg(F.count("*").alias(name))

    removed_df = find_next_filter_failures(survivors_df)
    flagged_df = find_next_filter_failures(
        _explode_prefixes(all_ids_df, len(failing_dfs))
    )
    redundant_df = flagged_df.join(survivors_df, ["doc_id", "prefix"], "left_anti")
    lost_dfs = (
        removed_df.join(ids_df, "doc_id", "left_semi") for ids_df in labelled_dfs
    )
    outcomes_df = stack(
        _count_kept(survivors_df, len(failing_dfs)),
        count_by_step(removed_df, "removed"),
        count_by_step(redundant_df, "redundant"),
        *(count_by_step(lost_df, f"lost_{i}") for i, lost_df in enumerate(lost_dfs)),
    )
    totals = (
        F.ifnull(F.sum(name), F.lit(0)).alias(name) for name in outcomes_df.columns[3:]
    )
    return outcomes_df.groupBy("part", "prefix", "number").agg(*totals)


def _count_kept(survivors_df: DataFrame, n_filters: int) -> DataFrame:
    """Compute `kept` for every part and step, including steps that leave the part empty."""
    counts = survivors_df.groupBy("part", "prefix").count().groupBy("part")
    counts = counts.agg(
        F.expr("map_from_entries(collect_list((prefix, count))) AS sizes")
    )
    steps_df = _explode_prefixes(counts, n_filters).withColumn(
        "number", F.explode(F.lit(list(range(n_filters))))
    )
    return steps_df.filter("bit_get(prefix, number) = 0").selectExpr(
        "part",
        "prefix",
        "number",
        "try_element_at(sizes, prefix + shiftleft(1, number)) AS kept",
    )


def _build_steps_table(
    spark: SparkSession, names: Sequence[str], separator: str
) -> DataFrame:
    steps = [
        (
            separator.join(names[i] for i in order),
            pos + 1,
            names[filter_index],
            filter_index,
            _to_bitmask(order[:pos]),
        )
        for order in permutations(range(len(names)))
        for pos, filter_index in enumerate(order)
    ]
    columns = ["filter_order", "step", "filter", "number", "prefix"]
    steps_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*steps, strict=True))), columns)
    )
    return steps_df.withColumn("step", F.col("step").cast("int"))


def _to_bitmask(indices: Sequence[int]) -> int:
    return sum(1 << i for i in indices)


def _build_report(
    counts_df: DataFrame, names: Sequence[str], labels: Sequence[str], separator: str
) -> DataFrame:
    steps_df = F.broadcast(_build_steps_table(counts_df.sparkSession, names, separator))
    step_counts_df = counts_df.join(steps_df, ["prefix", "number"])
    filter_window = Window.partitionBy("part", "number")
    removed_at_last_step = F.when(F.col("step") == len(names), F.col("removed"))
    return step_counts_df.select(
        *("part", "filter_order", "step", "kept", "removed", "redundant"),
        F.max(removed_at_last_step).over(filter_window).alias("unique_fails"),
        *(F.col(f"lost_{i}").alias(f"{label}_lost") for i, label in enumerate(labels)),
        F.sum("removed").over(filter_window).alias("shapley"),
        "filter",
    )
