"""Count all frequent phrases exactly, using a word suffix tree built in independent partitions.

The tree is partitioned vertically as in ERA (Mansour, Allam, Skiadopoulos and Kalnis, VLDB 2011). A
prefix with more suffixes than fit in memory is extended one word at a time until they fit, and the
prefixes are then bin-packed into groups of that size. Each group builds its own subtrees to a fixed
depth, and a phrase's count is the sum over the leaves below its node. The prefixes that had to be
extended form the *trunk*: their leaves span several groups, so Spark sums their partial counts.

Each suffix starts with its corpus part, such as its language, and is padded with periods past the
end of its text segment. Words are compared by value. Hashing and sampling only determine which
group builds a subtree and never affect the counts.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    to_list_array,
    fingerprint,
    flatten,
    numbers,
    find_runs,
    stable_argsort,
    sum_by_unique_key,
)
from reelfit.llm.words import Words, split_batches
from reelfit.llm.workspace import Workspace
from reelfit.operators.sums import collect_aggregates
from reelfit.session import get_shuffle_partitions

# Segment delimiters. Phrases never span these characters.
BREAKS = ".,;:!?\n\v\f\r"

_END = b"."
_FOLDING = bytes.maketrans(
    f"{string.ascii_uppercase}\t{BREAKS}".encode(),
    f"{string.ascii_lowercase} ".encode() + _END * len(BREAKS),
)

_LEAVES = "group long, leaves binary, counts array<int>"
_NODES = "path binary, count long"

# The suffixes of a batch take about fifty times as much memory as its text.
_BATCH_BYTES = 2 << 20

# Prefixes above this fraction of the budget are assigned explicitly; the rest are hash-partitioned.
_LISTED_SHARE = 1 / 16
_SAMPLED_PER_BUDGET = 1024

# The prefix list is sent to every task, so it is limited to this many of the largest prefixes.
_MOST_LISTED = 1 << 22
_MOST_TASKS = 1 << 17


@dataclass(frozen=True)
class Leaves:
    """Fixed-depth suffixes, dictionary-encoded as rows of `codes` into `symbols`, with counts."""

    symbols: pa.BinaryArray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_pieces(cls, parts: pa.Array, segments: pa.Array, n_words: int) -> "Leaves":
        """Build the suffix starting at each word of `segments`, truncated to `n_words`."""
        tokens = pc.split_pattern(segments, " ")
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        segment_ids = numbers(pc.list_parent_indices(tokens).filter(is_word))
        symbol_arrays = [pa.array([_END]), parts, tokens.flatten().filter(is_word)]
        encoded = pc.dictionary_encode(pa.concat_arrays(symbol_arrays))
        _, part_codes, word_codes = np.split(
            np.asarray(encoded.indices), [1, 1 + len(parts)]
        )
        codes = np.zeros((len(word_codes), 1 + n_words), np.int32)
        codes[:, 0] = part_codes[segment_ids]
        for offset in range(min(n_words, len(word_codes))):
            row_slice = slice(len(word_codes) - offset)
            codes[row_slice, 1 + offset] = word_codes[offset:] * (
                segment_ids[offset:] == segment_ids[row_slice]
            )
        return cls(encoded.dictionary, codes, np.ones(len(codes), np.int64))

    @classmethod
    def read(cls, rows: pa.Table) -> "Leaves":
        """Deserialize leaves from rows produced by `write`."""
        encoded = pc.list_flatten(
            pc.split_pattern(rows["leaves"], " ")
        ).dictionary_encode()
        encoded = encoded.combine_chunks()
        counts = numbers(flatten(rows["counts"])[0])
        pa.default_memory_pool().release_unused()
        return cls(
            encoded.dictionary,
            np.asarray(encoded.indices).reshape(len(counts), -1),
            counts,
        )

    def write(self, groups: np.ndarray) -> pa.RecordBatch:
        """Serialize the leaves to one row per group, with their symbols joined by spaces."""
        order = stable_argsort(groups)
        starts, lengths = find_runs(groups[order])
        leaves = self._spell(
            self.codes.take(order, axis=0), lengths * self.codes.shape[1]
        )
        columns = [
            groups[order[starts]],
            leaves,
            to_list_array(self.counts[order], lengths),
        ]
        return pa.record_batch(columns, ["group", "leaves", "counts"])

    def sorted(self) -> "Leaves":
        """Deduplicate the leaves, summing their counts, and sort them in tree traversal order."""
        unique_indices, counts = sum_by_unique_key(
            list(self.codes.T.astype(np.int64, order="C")), self.counts
        )
        return Leaves(self.symbols, self.codes.take(unique_indices, axis=0), counts)

    def prefixes(
        self, indices: np.ndarray | slice = slice(None)
    ) -> Iterator[np.ndarray]:
        """Yield the prefix hashes of the leaves at `indices`, one array per prefix length."""
        symbol_hashes = Words(self.symbols, fold_case=False).fingerprints()
        hashes = np.zeros(len(self.counts[indices]), np.int64)
        for codes in self.codes[indices].T:
            yield (hashes := fingerprint(3 * hashes + symbol_hashes[codes]))

    def nodes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth of a sorted tree, yield every node's first leaf index and total count."""
        is_node_start = np.arange(len(self.codes)) == 0
        is_word = np.asarray(pc.not_equal(self.symbols, _END))
        for codes in self.codes.T:
            is_node_start[1:] |= codes[1:] != codes[:-1]
            starts = np.flatnonzero(is_node_start)
            is_phrase = is_word[codes[starts]]
            yield starts[is_phrase], np.add.reduceat(self.counts, starts)[is_phrase]

    def paths(self, indices: np.ndarray, depth: int) -> pa.BinaryArray:
        """Return the first `depth` symbols of the leaves at `indices`, joined by spaces."""
        return self._spell(self.codes[indices, :depth], np.full(len(indices), depth))

    def _spell(self, codes: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        return pc.binary_join(
            to_list_array(self.symbols.take(codes.ravel()), lengths), b" "
        )


@dataclass(frozen=True)
class PrefixGroups:
    """An assignment of each prefix to the group that builds its subtree.

    `listed` holds the sorted hashes of the larger prefixes and `groups` holds their group IDs, or
    -1 for the trunk. All other prefixes that branch off the trunk are hash-partitioned across
    `n_shared` groups.
    """

    listed: np.ndarray
    groups: np.ndarray
    n_shared: int

    @classmethod
    def pack(
        cls, prefixes: pa.Table, n_suffixes: int, budget: int, min_groups: int
    ) -> "PrefixGroups":
        """Bin-pack `prefixes` (prefix, parent, is_leaf, size), largest first, into `min_groups` or more groups."""
        hashes, parents, sizes = (
            numbers(prefixes[name]) for name in ("prefix", "parent", "size")
        )
        # A leaf cannot be extended and does not need to be: each batch of texts emits it only once.
        in_trunk = (sizes > budget) & ~np.asarray(prefixes["is_leaf"], bool)
        is_root = ~in_trunk & np.isin(parents, np.append(hashes[in_trunk], 0))
        n_shared = max(
            (n_suffixes - int(sizes[is_root].sum())) // budget + 1, min_groups
        )
        groups = np.full(len(hashes), -1)
        group = n_shared - 1
        capacity = 0
        for idx in np.flatnonzero(is_root).tolist():
            if sizes[idx] > capacity:
                group, capacity = group + 1, budget
            groups[idx], capacity = group, capacity - sizes[idx]
        order = np.flatnonzero(in_trunk | is_root)[
            np.argsort(hashes[in_trunk | is_root])
        ]
        return cls(hashes[order], groups[order], n_shared)

    def __len__(self) -> int:
        return max(self.n_shared, int(self.groups.max(initial=0)) + 1)

    def of_prefixes(self, hashes: np.ndarray) -> np.ndarray:
        """Return each prefix's group, assuming its parent is in the trunk, or -1 for trunk prefixes."""
        groups = hashes % self.n_shared
        if len(self.listed):
            indices = np.searchsorted(self.listed[:-1], hashes)
            groups = np.where(
                self.listed[indices] == hashes, self.groups[indices], groups
            )
        return groups

    def of_leaves(self, leaves: Leaves) -> np.ndarray:
        """Return each leaf's group, which is the group of its shortest non-trunk prefix."""
        groups = np.full(len(leaves.counts), -1)
        for hashes in leaves.prefixes():
            if not len(unassigned := np.flatnonzero(groups < 0)):
                break
            groups[unassigned] = self.of_prefixes(hashes[unassigned])
        return groups


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, budget: int
) -> DataFrame:
    """Per `part` of `texts` (part, text), return each `phrase` with a `count` of at least `min_count`.

    ASCII letters are lowercased. Texts are split into segments at `BREAKS`, and segments into words
    at spaces and tabs. A phrase is up to `max_words` consecutive words of a segment, joined by
    spaces, and overlapping occurrences are all counted. The count of the empty phrase is the part's
    total word count. `budget` is the approximate number of suffixes a task holds in memory and does
    not affect the result. `part` must not be null; a null text is treated as empty.
    """
    # Hex-encode and prefix the part, since a symbol cannot contain spaces or be empty.
    encoded_df = texts.selectExpr(
        "binary('x' || hex(part)) AS part", "binary(text) AS text"
    )
    plan = plan_prefix_groups(encoded_df, max_words, budget)

    def partition_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves in map(Leaves.sorted, _iter_suffixes(batches, max_words)):
            rows = leaves.write(plan.of_leaves(leaves))
            yield rows.set_column(
                2, "counts", rows["counts"].cast(pa.list_(pa.int32()))
            )

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _iter_frequent_nodes(_merge_leaves(batches, budget), plan, min_count)

    leaves_df = encoded_df.mapInArrow(partition_leaves, _LEAVES).repartition(
        min(len(plan), _MOST_TASKS), "group"
    )
    nodes_df = leaves_df.groupBy("group").applyInArrow(build_subtrees, _NODES)
    totals_df = nodes_df.groupBy("path").agg(F.sum("count").alias("count"))
    part_expr, phrase_expr = (
        f"get(split(string(path), ' ', 2), {idx})" for idx in range(2)
    )
    return totals_df.filter(F.col("count") >= min_count).selectExpr(
        f"string(unhex(substr({part_expr}, 2))) AS part",
        f"ifnull({phrase_expr}, '') AS phrase",
        "count",
    )


def plan_prefix_groups(
    encoded_df: DataFrame, max_words: int, budget: int
) -> PrefixGroups:
    """Estimate prefix sizes from a random sample of all suffixes and assign prefixes to groups."""
    step = max(budget // _SAMPLED_PER_BUDGET, 1)
    sample_fn = partial(_sample_prefixes, max_words=max_words, step=step)
    sample_df = encoded_df.mapInArrow(
        sample_fn, "prefix long, parent long, is_leaf boolean"
    )
    with Workspace(encoded_df.sparkSession) as workspace:
        sizes_df = workspace.stage(
            sample_df.groupBy(sample_df.columns).agg(
                (step * F.count("*")).alias("size")
            )
        )
        (n_suffixes,) = collect_aggregates(
            sizes_df.filter("is_leaf"), "coalesce(sum(size), 0)"
        )
        large_prefixes_df = sizes_df.filter(F.col("size") > _LISTED_SHARE * budget)
        top_prefixes = (
            large_prefixes_df.orderBy(F.desc("size"), "prefix")
            .limit(_MOST_LISTED)
            .toArrow()
        )
    spark = encoded_df.sparkSession
    n_cores = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return PrefixGroups.pack(top_prefixes, n_suffixes, budget, n_cores)


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], max_words: int
) -> Iterator[Leaves]:
    """Yield the suffixes of all texts, processing long texts in batches of segments or words."""
    for batch in split_batches(batches, limit=_BATCH_BYTES):
        normalized = [
            (text or b"").translate(_FOLDING) for text in batch["text"].to_pylist()
        ]
        segment_lists = pc.split_pattern(pa.array(normalized, pa.binary()), _END)
        parts = batch["part"].take(pc.list_parent_indices(segment_lists))
        segments = pa.record_batch({"part": parts, "text": segment_lists.flatten()})
        for sub_batch in split_batches([segments], limit=2 * _BATCH_BYTES):
            is_long = pc.greater(pc.binary_length(sub_batch["text"]), _BATCH_BYTES)
            short = (
                sub_batch.filter(pc.invert(is_long))
                if is_long.true_count
                else sub_batch
            )
            if len(
                (
                    leaves := Leaves.of_pieces(short["part"], short["text"], max_words)
                ).counts
            ):
                yield leaves
            for segment in sub_batch.filter(is_long).to_pylist():
                yield from _iter_long_segment_suffixes(
                    segment["part"], segment["text"], max_words
                )


def _iter_long_segment_suffixes(
    part: bytes, segment: bytes, max_words: int
) -> Iterator[Leaves]:
    """Yield a long segment's suffixes in windows that overlap so no suffix is cut short."""
    overlap_pattern = re.compile(rb"[^ ]*((?: ++[^ ]+){0,%d})" % (max_words - 1))
    start = 0
    while start < len(segment):
        overlap = overlap_pattern.match(segment, start + _BATCH_BYTES)
        window = pa.array([segment[start : overlap.end()]])
        leaves = Leaves.of_pieces(pa.array([part]), window, max_words)
        if n_suffixes := len(leaves.counts) - len(overlap[1].split()):
            yield Leaves(
                leaves.symbols, leaves.codes[:n_suffixes], leaves.counts[:n_suffixes]
            )
        start = overlap.start(1)


def _sample_prefixes(
    batches: Iterator[pa.RecordBatch], max_words: int, step: int
) -> Iterator[pa.RecordBatch]:
    for leaves in _iter_suffixes(batches, max_words):
        random_ints = np.random.default_rng(len(leaves.counts)).integers(
            step, size=len(leaves.counts)
        )
        sample_indices = np.flatnonzero(random_ints == 0)
        parents = np.zeros(len(sample_indices), np.int64)
        for n_words, hashes in enumerate(leaves.prefixes(sample_indices)):
            is_leaf = np.full(len(sample_indices), n_words == max_words)
            yield pa.record_batch(
                {"prefix": hashes, "parent": parents, "is_leaf": is_leaf}
            )
            parents = hashes


def _merge_leaves(batches: Iterable[pa.RecordBatch], budget: int) -> Leaves:
    """Merge a group's leaves into a sorted tree, combining duplicates early if over budget."""
    pending, capacity = [], 2 * budget
    for batch in batches:
        if capacity < 0:
            tree = Leaves.read(
                pa.concat_tables(pending, promote_options="permissive")
            ).sorted()
            pending = [pa.table(tree.write(0 * tree.counts))]
            capacity = max(budget, len(tree.counts))
        pending.append(pa.table(batch))
        capacity -= len(batch["counts"].flatten())
    return Leaves.read(pa.concat_tables(pending, promote_options="permissive")).sorted()


def _iter_frequent_nodes(
    tree: Leaves, plan: PrefixGroups, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the frequent nodes of a group's tree and its partial counts for the trunk nodes."""
    levels = zip(tree.nodes(), tree.prefixes(), strict=True)
    for depth, ((starts, totals), hashes) in enumerate(levels, start=1):
        should_emit = (totals >= min_count) | (plan.of_prefixes(hashes[starts]) < 0)
        yield pa.record_batch(
            {
                "path": tree.paths(starts[should_emit], depth),
                "count": totals[should_emit],
            }
        )
