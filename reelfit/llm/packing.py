"""Retrieval-based packing of documents into topically coherent training sequences.

Documents are tokenized and sharded by topic (see `topics`). Each shard builds a BM25 inverted index
using corpus-wide document frequencies. Each window starts with a seed passage and is filled with
the top-scoring unused passages from the same shard. The passage that overflows the window is split
and its remainder seeds the next window, so only the last sequence of a shard needs padding.

Retrieval is shard-local, so it finds a seed's best corpus-wide matches only to the extent that each
topic fits in one shard. Larger shards improve recall, but the cost per seed grows with shard size.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    to_binary_array,
    count_pairs,
    from_binary_array,
    numbers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    stable_argsort,
)
from reelfit.llm.corpus import deduplicate_by_key
from reelfit.llm.tokenizing import TextEncoder
from reelfit.llm.topics import TermPermutation, assign_shards
from reelfit.llm.words import LARGE_BATCH_BYTES, split_batches
from reelfit.llm.workspace import Workspace
from reelfit.operators.sums import collect_aggregates

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PASSAGES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sketch array<int>, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# Minimum token count charged per passage when sizing shards. This also caps the rows per shard.
_MIN_PASSAGE_WEIGHT = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 term weighting (Robertson and Zaragoza, 2009) over the token ids of a corpus."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def weights(
        self, terms: np.ndarray, term_freqs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each term's BM25 weight given its term frequency and the passage length."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return self.idf[terms] * term_freqs * (self.k1 + 1) / (term_freqs + length_norm)


class InvertedIndex:
    """BM25-weighted posting lists for passages whose tokens are concatenated in `ids`."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, weighting: Bm25) -> None:
        passages, self._terms, term_freqs = count_pairs(segment_ids(lengths), ids)
        self._weights = weighting.weights(self._terms, term_freqs, lengths[passages])
        self._by_passage = lengths_to_offsets(
            np.bincount(passages, minlength=len(lengths))
        )
        self._by_term = lengths_to_offsets(np.bincount(self._terms))
        order = stable_argsort(self._terms)
        self._posted_passages, self._posted_weights = (
            passages[order],
            self._weights[order],
        )

    def scores(self, seed: int, query_terms: int) -> np.ndarray:
        """Score every passage against a query of the top-weighted terms in passage `seed`."""
        span = slice(self._by_passage[seed], self._by_passage[seed + 1])
        terms = self._terms[span][
            np.argsort(-self._weights[span], kind="stable")[:query_terms]
        ]
        starts = self._by_term[terms]
        postings = concat_ranges(starts, self._by_term[terms + 1] - starts)
        passages = self._posted_passages[postings]
        weights = self._posted_weights[postings]
        return np.bincount(passages, weights, len(self._by_passage) - 1)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 4096,
    end_id: int = 2,
    query_terms: int = 32,
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `window` tokens, one row per piece.

    Each document is encoded as its token ids followed by `end_id`, and every token belongs to
    exactly one piece. The output columns are `doc_id`, `start` (token offset in the document),
    `length`, `doc_tokens`, `sequence_id`, `offset` (token offset in the sequence) and `ids`
    (little-endian uint32). The result is independent of input row order and partitioning.

    A null or empty text encodes to just `end_id`. A long text is first split into full windows of
    its own. Score ties are broken by lowest doc_id. Rows are deduplicated by doc_id, keeping the
    lexicographically greatest text, and rows with a null doc_id are dropped. Other columns are
    ignored, and empty input produces empty output. The tokenizer file is read on the driver, by
    default from the directory in the TOKENIZER_DIR environment variable.
    """
    if min(window, query_terms, shard_tokens) < 1 or end_id < 0:
        raise ValueError("Sizes must be positive, and the end id may not be negative.")
    spark = docs.sparkSession
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    vocab_size = max(TextEncoder(tokenizer_json).n_ids, end_id + 1)
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
    tokenizer_bc = spark.sparkContext.broadcast({"definition": tokenizer_json})
    split_fn = partial(
        _split_into_passages,
        tokenizer=tokenizer_bc,
        window=window,
        end_id=end_id,
        id_type=id_type,
    )
    unique_docs = deduplicate_by_key(docs.selectExpr("bigint(doc_id)", "string(text)"))
    passages = Workspace(spark).keep(unique_docs.mapInArrow(split_fn, _PASSAGES_SCHEMA))
    tokenizer_bc.unpersist()

    weighting = _fit_bm25(passages, vocab_size, id_type)
    weight_expr = f"greatest(length, {min(_MIN_PASSAGE_WEIGHT, window)})"
    passage_hash = F.xxhash64("doc_id", "start")
    sharded = assign_shards(
        passages, weighting.idf, weight_expr, shard_tokens, passage_hash
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, weighting, window, query_terms, id_type)

    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group `pack_by_retrieval` output into sequences: unpadded `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _split_into_passages(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    window: int,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into full windows plus a remainder."""
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    encoder = tokenizer.value["encoder"]
    permutation = TermPermutation(max(encoder.n_ids, end_id + 1))
    for batch in split_batches(batches, limit=LARGE_BATCH_BYTES):
        ids, counts = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(id_type), np.cumsum(counts), end_id)
        counts = counts + 1
        n_passages = -(-counts // window)
        doc_idx = segment_ids(n_passages)
        start = concat_ranges(0, n_passages) * window
        lengths = np.minimum(counts[doc_idx] - start, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": lengths,
                "doc_tokens": counts[doc_idx],
                "sketch": permutation.sketches(ids, lengths),
                "ids": to_binary_array(ids, lengths),
            }
        )


def _fit_bm25(passages: DataFrame, vocab_size: int, id_type: str) -> Bm25:
    """Fit BM25 on all passages. Collects at most one row per token id, whatever the corpus size."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            ids, lengths = from_binary_array(batch["ids"], id_type)
            counts += np.bincount(
                count_pairs(segment_ids(lengths), ids)[1], minlength=vocab_size
            )
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts_df = (
        passages.select("ids")
        .mapInArrow(count_doc_freqs, "term long, n long")
        .groupBy("term")
        .sum("n")
    )
    terms, counts = map(numbers, counts_df.toArrow().columns)
    doc_freqs = np.bincount(terms, counts, vocab_size)
    n_passages, mean_length = collect_aggregates(
        passages, "count(*)", "coalesce(avg(length), 1)"
    )
    return Bm25(
        np.log1p((n_passages - doc_freqs + 0.5) / (doc_freqs + 0.5)), mean_length
    )


def _pack_shard(
    shard: pa.Table, weighting: Bm25, window: int, query_terms: int, id_type: str
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    ids, lengths = from_binary_array(shard["ids"], id_type)
    order = _greedy_order(
        InvertedIndex(ids, lengths, weighting), lengths, window, query_terms
    )
    # Treat the ordered passages as one token stream and split at each passage or window boundary.
    offsets = lengths_to_offsets(lengths[order])
    bounds = np.union1d(offsets, np.arange(0, offsets[-1], window))
    passage_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    pieces = shard.select(["doc_id", "start", "doc_tokens"]).take(order[passage_idx])
    token_stream = from_binary_array(shard["ids"].take(order), id_type)[0].astype("<u4")
    return pa.table(
        {
            "doc_id": pieces["doc_id"],
            "start": numbers(pieces["start"]) + bounds[:-1] - offsets[passage_idx],
            "length": np.diff(bounds),
            "doc_tokens": pieces["doc_tokens"],
            "sequence_id": (shard["shard"][0].as_py() << 32) + bounds[:-1] // window,
            "offset": bounds[:-1] % window,
            "ids": to_binary_array(token_stream, np.diff(bounds)),
        }
    )


def _greedy_order(
    index: InvertedIndex, lengths: np.ndarray, window: int, query_terms: int
) -> np.ndarray:
    """Return the packing order: full-window passages, then each seed and its top matches."""
    used = lengths == window
    order = np.flatnonzero(used).tolist()
    window_offset = 0
    scores = None
    while len(order) < len(lengths):
        passage = int(scores.argmax() if window_offset else used.argmin())
        order.append(passage)
        used[passage] = True
        is_seed = window_offset == 0 or window_offset + lengths[passage] > window
        if is_seed:
            scores = np.where(used, -np.inf, index.scores(passage, query_terms))
        scores[passage] = -np.inf
        window_offset = (window_offset + lengths[passage]) % window
    return np.array(order)
