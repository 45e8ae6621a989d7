"""Partition passages into equal-sized shards, colocating passages on the same topic.

A passage's *topic* is a pair of its terms, sampled by a weighted MinHash that favors rare terms.
Topics are ordered by a 1-D embedding that places co-occurring terms close together, then range
partitioned into shards. A hot first term is therefore split by the second term, and only a hot term
pair is split randomly.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    to_list_array,
    count_pairs,
    fingerprint,
    flatten,
    segment_ids,
    concat_ranges,
    find_runs,
)
from reelfit.operators.lookup import Lookup
from reelfit.operators.ranking import with_position
from reelfit.sources.scratch import checkpoint

_SKETCH_TERMS = 16
_PASSAGES_PER_BATCH = 128

# A term's sampling weight is its inverse document frequency raised to this power.
_SAMPLING_BIAS = 4

# Approximate sample size for learning the term order, which only affects shard assignment.
_SAMPLED_SKETCHES = 20_000
_DIMENSIONS = 16
_SMOOTHING_STEPS = 3
_MAX_UNORDERED_TERMS = 8


class TermPermutation:
    """A fixed pseudorandom permutation of `n_terms` terms; `places[term]` is a term's rank."""

    def __init__(self, n_terms: int) -> None:
        self.places = np.argsort(fingerprint(np.arange(n_terms))).astype(np.int32)

    def sketches(self, terms: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return a bottom-k sketch of term ranks for each passage. Passages must be non-empty."""
        split_points = np.arange(_PASSAGES_PER_BATCH, len(lengths), _PASSAGES_PER_BATCH)
        batches = np.split(terms, np.cumsum(lengths)[split_points - 1]), np.split(
            lengths, split_points
        )
        return pa.concat_arrays(list(map(self._sketch, *batches)))

    def _sketch(self, terms: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        passage_idx, ranks, _ = count_pairs(segment_ids(lengths), self.places[terms])
        starts, counts = find_runs(passage_idx)
        sketch_sizes = np.minimum(counts, _SKETCH_TERMS)
        return to_list_array(
            ranks[concat_ranges(starts, sketch_sizes)].astype(np.int32), sketch_sizes
        )


def assign_shards(
    passages: DataFrame,
    idf: np.ndarray,
    weight_col: str,
    capacity: int,
    row_hash: Column,
) -> DataFrame:
    """Replace `sketch` with a zero-based `shard`, limiting `weight_col` sums to about `capacity`.

    `row_hash` is a hash that distinguishes passages. The result is independent of partitioning.
    """
    permuted_idf = np.empty(len(idf))
    permuted_idf[TermPermutation(len(idf)).places] = idf
    sampled_passages = passages.filter(
        row_hash % (passages.count() // _SAMPLED_SKETCHES + 1) == 0
    )
    sample = (
        sampled_passages.select(row_hash.alias("scatter"), "sketch")
        .toArrow()
        .sort_by("scatter")
    )
    term_positions = _embed_terms_1d(*flatten(sample["sketch"]), permuted_idf)
    minhash_ranks = np.argsort(
        np.argsort(
            (np.arange(len(idf)) + 1) / permuted_idf**_SAMPLING_BIAS, kind="stable"
        )
    )
    # Each key packs a term's MinHash rank and 1-D position, so sorting puts sampled terms first.
    sort_keys = F.from_json(
        F.lit(json.dumps((minhash_ranks * len(idf) + term_positions).tolist())),
        "array<long>",
    )
    sorted_sketch = F.sort_array(F.transform("sketch", lambda rank: sort_keys[rank]))
    first_term, second_term = (
        f"ifnull(get(sketch, {i}) % {len(idf)}, -1)" for i in range(2)
    )
    with_topic = passages.withColumn("sketch", sorted_sketch)
    with_topic = with_topic.withColumn(
        "topic", F.expr(f"{first_term} * {len(idf) + 1} + {second_term}")
    ).drop("sketch")

    topic_weights = checkpoint(
        with_topic.groupBy("topic").agg(F.expr(f"sum({weight_col}) AS extent"))
    )
    topic_offsets = Lookup.build(
        with_position(topic_weights, [], ["topic"], "extent"), "topic"
    )
    shard_weight = F.expr(f"group_size DIV ((group_size - 1) DIV {capacity} + 1) + 1")
    shard = F.floor((F.col("position") + F.pmod(row_hash, "extent")) / shard_weight)
    return (
        topic_offsets.join(with_topic, "inner")
        .withColumn("shard", shard)
        .drop(*topic_offsets.table.columns)
    )


def _embed_terms_1d(
    terms: np.ndarray, lengths: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return a 1-D position for every term, placing terms that co-occur in sketches close together.

    Term vectors are initialized randomly, then repeatedly averaged over co-occurring terms.
    """
    unique_terms, term_idx = np.unique(terms, return_inverse=True)
    passage_idx = segment_ids(lengths)
    weights = idf[terms]
    vectors = np.random.default_rng(0).normal(size=(_DIMENSIONS, len(unique_terms)))
    for _ in range(_SMOOTHING_STEPS if len(unique_terms) else 0):
        centroids = _normalize_columns(
            np.stack(
                [np.bincount(passage_idx, row[term_idx] * weights) for row in vectors]
            )
        )
        centroids -= centroids[:, passage_idx].mean(axis=1, keepdims=True)
        vectors = _normalize_columns(
            np.stack([np.bincount(term_idx, row[passage_idx]) for row in centroids])
        )
    order = [np.setdiff1d(np.arange(len(idf)), unique_terms)]
    pending = [np.arange(len(unique_terms))]
    while pending:
        cluster = pending.pop()
        if len(cluster) > _MAX_UNORDERED_TERMS:
            centered = vectors[:, cluster] - vectors[:, cluster].mean(
                axis=1, keepdims=True
            )
            split_mask = np.linalg.eigh(centered @ centered.T)[1][:, -1] @ centered > 0
            if 0 < split_mask.sum() < len(cluster):
                pending += cluster[split_mask], cluster[~split_mask]
                continue
        order.append(unique_terms[cluster])
    return np.argsort(np.concatenate(order))


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=0), np.finfo(float).tiny)
