"""Exact Jaccard similarity join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose gives all pairwise intersection
sizes. Only the parts of the product that can affect the connected components are computed:

1. Identical sets are deduplicated into one row. Columns with a single entry contribute to no
   intersection and are pruned, as are rows left with too few entries to reach the threshold.
2. Rows that are likely to be similar are assigned to the same blocks, and each block is multiplied
   by itself. This connects nearly every near-duplicate cluster, however large, in linear work.
3. Any edge still missing connects two components, and its rows share one of their rarest columns
   (prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008). Each row is multiplied only by the blocks
   in which such a column has a row from another component with a compatible size.

Each tile of the product returns a spanning forest of its edges rather than all matching pairs.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    to_list_array,
    find,
    numbers,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from reelfit.llm.corpus import HEAVY_KEY_FRACTION, deduplicate_by_key, assign_blocks
from reelfit.llm.key_filter import join_with_key_filter
from reelfit.llm.overlaps import find_tile_edges
from reelfit.llm.shards import (
    CHUNKS_SCHEMA,
    MAX_HOT_KEYS,
    Shards,
    records,
    get_records_per_shard,
)
from reelfit.llm.words import (
    LARGE_BATCH_BYTES,
    Words,
    per_text,
    phrase_fingerprints,
    split_batches,
)
from reelfit.llm.workspace import Workspace
from reelfit.operators.graph import component_roots
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.sums import add_up, collect_aggregates
from reelfit.sources.scratch import checkpoint

# Each row counts as at least this many entries of block capacity, which bounds the rows per tile.
_MIN_ROW_WEIGHT = 256
_ROW_WEIGHT_EXPR = f"greatest(n_shared, {_MIN_ROW_WEIGHT})"

_HOT_SHARD_FRACTION = 0.125
_SAMPLES_PER_HOT_COLUMN = 16
_HOT_COLUMN_FREQUENCY = 1 << 40


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_rows: int = 1024,
    count_links: bool = False,
) -> DataFrame:
    """Return doc_id, `n_shingles` and `component_id` for each document in `docs` (doc_id, text).

    A document's shingle set is its distinct n-grams of `shingle_words` words, with A-Z lowercased.
    A shorter document has a single shingle of all its words. Two documents are linked when their
    Jaccard similarity is at least `threshold`, compared using integer arithmetic. `component_id` is
    the minimum doc_id in the connected component. `block_rows` controls the tile size and does not
    affect the result.

    `count_links` adds `n_links`, the number of other documents each document is linked to. This
    compares all pairs within a near-duplicate cluster, so its cost is quadratic in cluster size.

    Texts are not truncated. A null text or one without words has an empty set and no links. Rows
    are deduplicated by ID, keeping the maximum text, and null IDs are dropped. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or min(shingle_words, block_rows) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and sizes must be positive."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_key(docs.selectExpr("bigint(doc_id)", "string(text)"))
    set_summary = per_text(
        partial(_compute_set_digests, width=shingle_words), "size long, digest binary"
    )
    with Workspace(docs.sparkSession) as workspace:
        sets_df = workspace.stage(
            texts.select("doc_id", set_summary.alias("set")).select("doc_id", "set.*")
        )
        members_df = checkpoint(_with_representatives(sets_df))
        matrix_df = _build_matrix_rows(
            workspace, texts, members_df, min_similarity, shingle_words
        )
        capacity = block_rows * _MIN_ROW_WEIGHT
        # Rows connected by the diagonal pass are not compared again, so skip it when counting links.
        diagonal_tiles_df = _build_diagonal_tiles(
            matrix_df.limit(0) if count_links else matrix_df, capacity
        )
        diagonal_edges_df = workspace.stage(
            _compute_tile_edges(diagonal_tiles_df, min_similarity)
        )
        remaining_tiles_df = _build_remaining_tiles(
            workspace,
            matrix_df,
            _label_components(diagonal_edges_df),
            min_similarity,
            capacity,
        )
        remaining_edges_df = workspace.stage(
            _compute_tile_edges(remaining_tiles_df, min_similarity)
        )
        result_df = _label_components(diagonal_edges_df.union(remaining_edges_df)).join(
            members_df
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, node) AS component_id",
        ]
        if count_links:
            result_df = Lookup.build(
                add_up(remaining_edges_df.drop("other"), ["node"]), "node"
            ).join(result_df)
            columns.append("n_copies - 1 + coalesce(n_links, 0) AS n_links")
    return result_df.selectExpr(*columns)


def drop_near_duplicates(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Keep the row with the lowest doc_id per `jaccard_components` cluster, with all columns."""
    duplicate_ids_df = (
        jaccard_components(docs, **kwargs)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_with_key_filter(
        Lookup.build(duplicate_ids_df, "doc_id"), deduplicate_by_key(docs), "left_anti"
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints, concatenated, and the set sizes."""
    words = Words(texts)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    widths = np.repeat(np.minimum(words.counts, width), counts)
    shingles = phrase_fingerprints(
        words.fingerprints(), concat_ranges(words.first, counts), widths
    )
    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct_indices, _ = find_runs(np.repeat(offsets[:-1], counts), shingles)
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, offsets)
    )


def _compute_set_digests(texts: pa.Array, width: int) -> pa.StructArray:
    shingles, sizes = _build_shingle_sets(texts, width)
    shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
    digests = pa.array(
        [hashlib.sha256(shingle_set).digest()[:16] for shingle_set in shingle_sets],
        pa.binary(),
    )
    return pa.StructArray.from_arrays([pa.array(sizes), digests], ["size", "digest"])


def _with_representatives(sets_df: DataFrame) -> DataFrame:
    """Return doc_id, size, `n_copies` (documents with the same set) and `node` (their lowest ID)."""
    aggregations = (F.min("doc_id").alias("node"), F.count("*").alias("n"))
    duplicate_sets_df = (
        sets_df.filter("size > 0").groupBy("digest").agg(*aggregations).filter("n > 1")
    )
    joined_df = Lookup.build(duplicate_sets_df, "digest").join(sets_df)
    return joined_df.selectExpr(
        "doc_id", "size", "nvl(node, doc_id) AS node", "nvl(n, 1) AS n_copies"
    )


def _build_matrix_rows(
    workspace: Workspace,
    texts: DataFrame,
    members_df: DataFrame,
    min_similarity: Fraction,
    width: int,
) -> DataFrame:
    """Return candidate rows with node, size and their `n_shared` shared `columns`, rarest first."""
    nodes_df = members_df.filter("doc_id = node").select("node", "size", "n_copies")
    duplicate_lookup = Lookup.of(
        members_df.filter("doc_id != node").select("doc_id"), "doc_id"
    )
    texts = join_with_key_filter(duplicate_lookup, texts, "left_anti")
    shards = Shards.holding(
        texts.sparkSession, *collect_aggregates(nodes_df, "coalesce(sum(size), 0)")
    )
    hot_columns = _find_hot_columns(texts, width)

    def shard_by_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=LARGE_BATCH_BYTES):
            columns, sizes = _build_shingle_sets(batch["text"], width)
            order = stable_argsort(columns)
            columns = columns[order]
            node_ids = np.repeat(numbers(batch["doc_id"]), sizes)[order]
            shard_ids = shards.by_range(columns)
            is_hot = find(columns, hot_columns) >= 0
            shard_ids[is_hot] = shards.by_hash(node_ids[is_hot])
            yield shards.deal(shard_ids, columns, node_ids)

    def reshard_shared_by_row(chunks: pa.Table) -> pa.Table:
        columns, node_ids = records(chunks)
        order = stable_argsort(columns)
        starts, lengths = find_runs(columns[order])
        is_hot = find(columns[order[starts]], hot_columns) >= 0
        frequency = np.repeat(np.where(is_hot, _HOT_COLUMN_FREQUENCY, lengths), lengths)
        order = order[frequency > 1]
        frequency = frequency[frequency > 1]
        columns = columns[order]
        node_ids = node_ids[order]
        return pa.table(
            shards.deal(shards.by_hash(node_ids), columns, node_ids, frequency)
        )

    column_shards = shards.gather(texts.mapInArrow(shard_by_column, CHUNKS_SCHEMA))
    shared_df = workspace.stage(
        column_shards.applyInArrow(reshard_shared_by_row, CHUNKS_SCHEMA)
    )
    matrix_df = shards.gather(shared_df).applyInArrow(
        _sort_columns_by_frequency, "node long, columns array<long>"
    )
    sized_df = matrix_df.join(nodes_df, "node").withColumn(
        "n_shared", F.size("columns").cast("long")
    )
    return workspace.stage(
        sized_df.filter(
            f"n_shared * {min_similarity.denominator} >= size * {min_similarity.numerator}"
        )
    )


def _find_hot_columns(texts: DataFrame, width: int) -> np.ndarray:
    """Return up to `MAX_HOT_KEYS` shingles that are frequent enough to skew a shard.

    Hot shingles are sharded by row and assumed to be shared without being counted. Sampling is
    sufficient because the result does not depend on which shingles are selected.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"shingle": _build_shingle_sets(batch["text"], width)[0]}
            )

    hot_threshold = _HOT_SHARD_FRACTION * get_records_per_shard(texts.sparkSession)
    sample_rate = min(1.0, _SAMPLES_PER_HOT_COLUMN / hot_threshold)
    sampled_df = texts.sample(sample_rate, seed=0).mapInArrow(
        extract_shingles, "shingle long"
    )
    hot_df = (
        sampled_df.groupBy("shingle")
        .count()
        .filter(F.col("count") > sample_rate * hot_threshold)
    )
    return numbers(
        hot_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).toArrow()["shingle"]
    )


def _sort_columns_by_frequency(chunks: pa.Table) -> pa.Table:
    columns, node_ids, frequency = records(chunks)
    unique_nodes, row_indices, lengths = np.unique(
        node_ids, return_inverse=True, return_counts=True
    )
    sorted_columns = columns[stable_argsort(row_indices, frequency, columns)]
    return pa.table(
        {"node": unique_nodes, "columns": to_list_array(sorted_columns, lengths)}
    )


def _build_diagonal_tiles(matrix_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row to blocks using two blocking keys: its minimum and most frequent columns."""
    blocking_keys = F.explode(
        F.expr("array_distinct(array(array_min(columns), element_at(columns, -1)))")
    )
    assigned_df = assign_blocks(
        matrix_df.withColumn("key", blocking_keys),
        "key",
        _ROW_WEIGHT_EXPR,
        capacity,
        F.xxhash64("node"),
    )
    # When a block family is split, replicate its most representative row to connect all slices.
    anchor_row = F.expr(
        "min_by(struct(*), struct((size - n_shared) / size, node)) AS typical"
    )
    anchors_df = (
        assigned_df.filter("n_slices > 1")
        .groupBy("family")
        .agg(anchor_row)
        .select("typical.*")
    )
    replicas_df = anchors_df.withColumn(
        "slice", F.expr("explode(sequence(0L, n_slices - 1))")
    )
    block_id = F.xxhash64("family", "slice")
    return assigned_df.unionByName(replicas_df).withColumns(
        {"block": block_id, "other_block": block_id}
    )


def _build_remaining_tiles(
    workspace: Workspace,
    matrix_df: DataFrame,
    components: Lookup,
    min_similarity: Fraction,
    capacity: int,
) -> DataFrame:
    """Replicate each row for every block that may contain a match from another component."""
    large_component_size = HEAVY_KEY_FRACTION * capacity / _MIN_ROW_WEIGHT
    num = min_similarity.numerator
    den = min_similarity.denominator
    prefix_expr = (
        f"slice(columns, 1, int(n_shared - (size * {num} + {den - 1}) DIV {den} + 1))"
    )
    entries_df = components.join(matrix_df).selectExpr(
        "*",
        f"if(n_members > {large_component_size}, component, array_min(columns)) AS key",
    )
    entries_df = entries_df.selectExpr(
        "node",
        "size",
        "n_shared",
        "key",
        "coalesce(component, node) AS component",
        f"posexplode({prefix_expr}) AS (position, shingle)",
    )
    # Positional filter: the entries left from the first shared column bound the size of a match.
    max_match_size = F.expr(f"((n_shared - position) * {num + den}) DIV {num} - size")
    entries_df = workspace.stage(
        entries_df.withColumn("reach", max_match_size).drop("position")
    )
    bound_aggs = [
        F.expr("min(component) AS low"),
        F.expr("max(component) AS high"),
        F.expr("min(size) AS least_size"),
        F.expr("max(reach) AS most_reach"),
    ]
    is_candidate = "(component != low OR component != high) AND least_size <= reach AND size <= most_reach"

    cross_component_df = (
        entries_df.groupBy("shingle").agg(*bound_aggs).filter("low != high")
    )
    joined_df = Lookup.build(cross_component_df, "shingle").join(entries_df, "inner")
    entries_df = workspace.stage(
        joined_df.filter(is_candidate).select(*entries_df.columns)
    )
    candidate_rows_df = entries_df.select("node", "n_shared", "key").distinct()
    assigned_df = assign_blocks(
        candidate_rows_df, "key", _ROW_WEIGHT_EXPR, capacity, F.xxhash64("node")
    )
    block_lookup = Lookup.build(
        assigned_df.select("node", "family", "slice", "n_slices"), "node"
    )
    family_bounds_df = (
        block_lookup.join(entries_df)
        .groupBy("shingle", "family", "n_slices")
        .agg(*bound_aggs)
    )
    candidate_families_df = (
        Lookup.build(family_bounds_df, "shingle")
        .join(entries_df, "inner")
        .filter(is_candidate)
    )
    probe_blocks_df = (
        candidate_families_df.select("node", "family", "n_slices")
        .distinct()
        .withColumn("slice", F.expr("explode(sequence(0L, n_slices - 1))"))
        .select("node", F.xxhash64("family", "slice").alias("other_block"))
    )
    block_id_lookup = block_lookup.select("xxhash64(family, slice) AS block")
    return block_id_lookup.join(matrix_df, "inner").join(probe_blocks_df, "node")


def _compute_tile_edges(tiles_df: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return edges (node, other) of a spanning forest for each (`block`, `other_block`) tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return find_tile_edges(tile, min_similarity)

    tile_rows_df = tiles_df.selectExpr(
        "node",
        "size",
        "n_copies",
        "columns",
        "least(block, other_block) AS low",
        "greatest(block, other_block) AS high",
        "block <= other_block AS is_left",
        "block >= other_block AS is_right",
    )
    return tile_rows_df.groupBy("low", "high").applyInArrow(
        find_edges, "node long, other long, n_links long"
    )


def _label_components(edges_df: DataFrame) -> Lookup:
    """Map each linked node to its `component` (minimum node ID) and its size, `n_members`."""
    roots_df = component_roots(edges_df).table
    aggregations = (F.min("node").alias("component"), F.count("*").alias("n_members"))
    component_lookup = Lookup.build(roots_df.groupBy("root").agg(*aggregations), "root")
    return Lookup.build(attach(roots_df, component_lookup).drop("root"), "node")
