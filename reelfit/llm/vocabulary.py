"""Encode texts as word ids using a sharded vocabulary of any size, which is never collected.

Ids are assigned by descending frequency. Frequent words therefore get small ids, which pack well,
and an id's count can be looked up in the short list of distinct counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    factorize,
    find,
    flatten,
    numbers,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    sum_by_unique_key,
)
from reelfit.llm.shards import (
    CHUNKS_SCHEMA,
    Shards,
    group_for_cogroup,
    pack,
    iter_chunk_batches,
    records,
    unpack,
)
from reelfit.llm.words import LARGE_BATCH_BYTES, Words, split_batches
from reelfit.llm.workspace import Workspace
from reelfit.operators.sums import collect_aggregates

# End-of-text token, also used as padding before the start of a text.
BOUNDARY_ID = 0
UNKNOWN_ID = 1

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, n_distinct long, "
    "words binary, codes binary"
)


@dataclass(frozen=True)
class FrequencyClasses:
    """Ids grouped by training count: the boundary token, the unknown token, then the words.

    N tokens have fewer than sqrt(2 N) distinct counts, so this is small enough to ship to every task.
    """

    counts: np.ndarray
    n_ids: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The total number of training tokens, including boundaries."""
        return int(self.counts @ self.n_ids)

    @property
    def n_distinct(self) -> int:
        """The number of distinct training tokens, including the boundary token."""
        return int(self.n_ids[self.counts > 0].sum())

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id."""
        ends = np.cumsum(self.n_ids)
        # Most tokens have low ids, for which a lookup table is faster than binary search.
        low_ids = np.arange(min(len(ids) // 8 + 1, ends[-1]))
        lookup = self.counts[np.searchsorted(ends, low_ids, side="right")]
        counts = lookup.take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= len(lookup))
        counts[rare_idx] = self.counts[
            np.searchsorted(ends, ids[rare_idx], side="right")
        ]
        return counts

    def first_id(self, counts: np.ndarray) -> np.ndarray:
        """Return the smallest word id for each of the given counts."""
        return lengths_to_offsets(self.n_ids)[
            2 + np.searchsorted(-self.counts[2:], -counts)
        ]


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from training word fingerprints to ids, with one packed `table` row per shard."""

    table: DataFrame
    shards: Shards
    frequencies: FrequencyClasses

    @classmethod
    def learn(cls, workspace: Workspace, blocks: DataFrame) -> "Vocabulary":
        """Count the words in the training texts from `split_into_blocks` and assign them ids."""
        n_texts = "coalesce(sum(size(array_remove(trains, false))), 0)"
        n_texts, n_entries = collect_aggregates(
            blocks, n_texts, "coalesce(sum(n_distinct), 0)"
        )
        shards = Shards.holding(blocks.sparkSession, n_entries)

        def partition_by_word(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for words, counts in map(unpack, batch["words"]):
                    words = words[counts > 0]
                    counts = counts[counts > 0]
                    yield shards.deal(shards.by_range(words), words, counts)

        words_by_shard = shards.gather(
            blocks.select("words").mapInArrow(partition_by_word, CHUNKS_SCHEMA)
        )
        schema = f"{CHUNKS_SCHEMA}, counts array<long>, n_ids array<long>"
        word_counts_df = workspace.stage(
            words_by_shard.applyInArrow(_count_words, schema)
        )
        classes_df = word_counts_df.select(
            "shard", F.inline(F.arrays_zip("counts", "n_ids"))
        )
        totals = classes_df.groupBy("counts").sum("n_ids").toArrow()
        counts, n_ids = map(numbers, totals.sort_by([("counts", "descending")]).columns)
        frequencies = FrequencyClasses(
            np.append([n_texts, 0], counts), np.append([1, 1], n_ids)
        )

        def assign_ids(shard: pa.Table, offsets: pa.Table) -> pa.Table:
            words, counts = unpack(shard["data"][0])
            offsets = offsets.sort_by("counts")
            first_ids = frequencies.first_id(numbers(offsets["counts"])) + numbers(
                offsets["earlier"]
            )
            ids = np.empty_like(words)
            ids[stable_argsort(counts)] = concat_ranges(
                first_ids, numbers(offsets["n_ids"])
            )
            return pa.table({"shard": shard["shard"], "data": [pack(words, ids)]})

        running_total = F.sum("n_ids").over(
            Window.partitionBy("counts").orderBy("shard")
        )
        offsets = group_for_cogroup(
            classes_df.withColumn("earlier", running_total - F.col("n_ids")), "shard"
        )
        cogrouped = group_for_cogroup(
            word_counts_df.select("shard", "data"), "shard"
        ).cogroup(offsets)
        table = workspace.keep(cogrouped.applyInArrow(assign_ids, CHUNKS_SCHEMA))
        workspace.discard(word_counts_df)
        return cls(table, shards, frequencies)

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Return blocks with packed token `ids` and `n_known`, each text's in-vocabulary count.

        Each distinct word is looked up once per block.
        """
        shards = self.shards
        frequencies = self.frequencies
        block_shards = Shards(blocks.count() + 1)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, packed_words in zip(
                    numbers(batch["block"]), batch["words"], strict=True
                ):
                    words, _ = unpack(packed_words)
                    request_keys = (
                        np.full(len(words), block_id),
                        np.arange(len(words)),
                    )
                    yield shards.deal(shards.by_range(words), words, *request_keys)

        def look_up_ids(requests: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(requests) or not len(shard):
                return requests.slice(0, 0)
            vocab_words, ids = unpack(shard["data"][0])
            responses = []
            for words, block_ids, codes in map(records, iter_chunk_batches(requests)):
                idx = find(words, vocab_words)
                block_ids = block_ids[idx >= 0]
                codes = codes[idx >= 0]
                idx = idx[idx >= 0]
                responses.append(
                    block_shards.deal(
                        block_shards.by_hash(block_ids), block_ids, codes, ids[idx]
                    )
                )
            return pa.Table.from_batches(responses)

        def map_to_ids(shard_blocks: pa.Table, responses: pa.Table) -> pa.Table:
            return _map_codes_to_ids(shard_blocks, responses, frequencies)

        requests = shards.gather(
            blocks.select("block", "words").mapInArrow(build_requests, CHUNKS_SCHEMA)
        )
        responses = requests.cogroup(
            group_for_cogroup(self.table, "shard")
        ).applyInArrow(look_up_ids, CHUNKS_SCHEMA)
        shard_col = F.arrow_udf(
            lambda block_ids: pa.array(block_shards.by_hash(numbers(block_ids))), "long"
        )("block")
        blocks_by_shard = group_for_cogroup(
            blocks.drop("words").withColumn("shard", shard_col), "shard"
        )
        schema = (
            "block long, doc_ids array<long>, trains array<boolean>, lengths array<long>, "
            "n_known array<long>, ids binary"
        )
        return blocks_by_shard.cogroup(block_shards.gather(responses)).applyInArrow(
            map_to_ids, schema
        )


def split_into_blocks(
    workspace: Workspace, docs: DataFrame, is_training: Column
) -> DataFrame:
    """Dictionary-encode texts into blocks of a few megabytes, one row per block.

    A block holds its distinct `words` and one code per token. `doc_ids`, `trains` and `lengths`
    have one entry per text; each length includes the trailing boundary token.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(is_training, F.lit(False)).alias("trains"),
    )
    # Materialize the block ids so that task retries cannot change them.
    return workspace.stage(
        texts.mapInArrow(_encode_blocks, _BLOCKS_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=LARGE_BATCH_BYTES):
        words = Words(batch["text"])
        codes, distinct = factorize(words.fingerprints())
        order = np.argsort(distinct)
        is_training = np.repeat(np.asarray(batch["trains"]), words.counts)
        counts = np.bincount(codes[is_training], minlength=len(distinct))
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": pa.ListArray.from_arrays([0, len(batch)], batch["trains"]),
                "lengths": [words.counts + 1],
                "n_distinct": [len(distinct)],
                "words": [pack(distinct[order], counts[order])],
                "codes": [pack(np.argsort(order)[codes])],
            }
        )


def _count_words(chunks: pa.Table) -> pa.Table:
    words, counts = records(chunks)
    unique_idx, counts = sum_by_unique_key([words], counts)
    distinct_counts, n_ids = np.unique(counts, return_counts=True)
    columns = {
        "data": [pack(words[unique_idx], counts)],
        "counts": [distinct_counts],
        "n_ids": [n_ids],
    }
    return pa.table({"shard": chunks["shard"][:1], **columns})


def _map_codes_to_ids(
    blocks: pa.Table, responses: pa.Table, frequencies: FrequencyClasses
) -> pa.Table:
    block_ids, matched_codes, matched_ids = (
        records(responses) if len(responses) else np.zeros((3, 0), np.int64)
    )
    packed_ids, n_known = [], []
    for row in range(len(blocks)):
        in_block = block_ids == blocks["block"][row].as_py()
        code_to_id = np.full(blocks["n_distinct"][row].as_py(), UNKNOWN_ID)
        code_to_id[matched_codes[in_block]] = matched_ids[in_block]
        lengths, _ = flatten(blocks["lengths"].slice(row, 1))
        (codes,) = unpack(blocks["codes"][row])
        ids = np.insert(code_to_id[codes], np.cumsum(lengths - 1), BOUNDARY_ID)
        is_known = (ids != UNKNOWN_ID) & (frequencies.n_tokens > 0)
        packed_ids.append(pack(ids))
        n_known.append(
            np.add.reduceat(is_known, lengths_to_offsets(lengths)[:-1], dtype=np.int64)
        )
    metadata = blocks.select(["block", "doc_ids", "trains", "lengths"])
    return metadata.append_column("n_known", [n_known]).append_column(
        "ids", [packed_ids]
    )
