"""Tests that sequence packing is lossless, needs little padding and groups similar documents."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelfit.llm.packing import (
    DEFAULT_TOKENIZER,
    Bm25,
    InvertedIndex,
    assemble_sequences,
    pack_by_retrieval,
)
from reelfit.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

TOPICS = (
    "apple pear plum cherry lemon melon grape peach",
    "iron copper silver gold zinc nickel steel brass",
    "horse sheep goat rabbit tiger lion wolf mouse",
)


def get_tokenizer_path(tokenizer_name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], tokenizer_name)


def decode_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def assert_lossless_packing(pieces, texts, window, tokenizer_name=DEFAULT_TOKENIZER):
    """Assert that packing is lossless and fits the window, and return the sequence lengths."""
    restored = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(restored[piece.doc_id]),
            len(decode_token_ids(piece.ids)),
        )
        restored[piece.doc_id] += decode_token_ids(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(restored[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    expected = (
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    )
    assert restored == dict(enumerate(expected))
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


def test_packing_is_lossless_with_little_padding(spark, at_any_size):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(80)) for _ in range(100)] + EDGE_CASE_TEXTS
    texts += [prose(rng, 3000), *[texts[1]] * 60]
    pieces = pack_by_retrieval(
        documents(spark, texts), window=64, shard_tokens=4000
    ).collect()
    assert np.mean(assert_lossless_packing(pieces, texts, 64)) >= 0.98 * 64


def test_packing_is_lossless_with_whitespace_preserving_tokenizer(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    pieces = pack_by_retrieval(
        documents(spark, EDGE_CASE_TEXTS), str(path), window=100
    ).collect()
    assert_lossless_packing(pieces, EDGE_CASE_TEXTS, 100, path.name)


def test_each_sequence_has_one_topic_regardless_of_partitioning(spark):
    rng = random.Random(2)
    docs = documents(
        spark, [" ".join(rng.choices(t.split(), k=15)) for t in TOPICS * 20]
    )
    pieces = pack_by_retrieval(docs, window=64)
    sequences = assemble_sequences(pieces).collect()
    assert len(sequences) == 15
    for sequence in sequences:
        assert len({doc_id % len(TOPICS) for doc_id in sequence.doc_ids}) == 1
        assert (sequence.offsets, decode_token_ids(sequence.ids)[15::16]) == (
            [0, 16, 32, 48],
            [2] * 4,
        )
    assert to_multiset(
        pack_by_retrieval(docs.repartition(5), window=64)
    ) == to_multiset(pieces)


def test_most_top_bm25_matches_are_in_same_shard_as_seed(spark):
    vocabulary = Tokenizer.from_file(str(get_tokenizer_path())).get_vocab()
    words = sorted(
        x[:-4] for x in vocabulary if x.endswith("</w>") and x[:-4].encode().isalpha()
    )
    rng = random.Random(3)
    common_words, *topics = (rng.sample(words, 60) for _ in range(61))
    texts = [
        rng.choices(topic, k=30) + rng.choices(common_words, k=40)
        for topic in topics * 25
    ]
    pieces = pack_by_retrieval(
        documents(spark, map(" ".join, texts)), shard_tokens=14_000
    )
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces.collect()}
    shard_sizes = Counter(shard_by_doc.values()).values()
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.1 * min(shard_sizes)

    terms = sorted({word for text in texts for word in text})
    term_freq = np.array(
        [[counts[term] for term in terms] for counts in map(Counter, texts)]
    )
    doc_freq = (term_freq > 0).sum(axis=0)
    idf = np.log1p((len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
    scores = (term_freq > 0) @ (idf * term_freq * 2.2 / (term_freq + 1.2)).T
    np.fill_diagonal(scores, -1)
    shards = np.array([shard_by_doc[doc_id] for doc_id in range(len(texts))])
    assert (shards[np.argsort(-scores)[:, :10]] == shards[:, None]).mean() >= 0.9


def test_heavily_duplicated_text_does_not_skew_shards(spark):
    rng = random.Random(4)
    texts = [prose(rng, 30) for _ in range(400)] + [prose(rng, 30)] * 200
    pieces = pack_by_retrieval(documents(spark, texts), shard_tokens=6000).toPandas()
    assert pieces.groupby(pieces.sequence_id // 2**32).length.sum().max() < 1.4 * 6000


def test_handles_duplicate_ids_nulls_and_conflicting_columns(spark):
    rows = [(1, "apple"), (1, "apple"), (1, "pear pear"), (None, "plum"), (2, None)]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "start length ids shard topic"
    )
    assert to_multiset(pack_by_retrieval(docs), "doc_id", "length") == {
        (1, 3): 1,
        (2, 1): 1,
    }


def test_empty_input_returns_no_pieces(spark):
    assert pack_by_retrieval(documents(spark, [])).isEmpty()


def test_index_scores_match_bm25_formula():
    passages = [[0, 1, 1], [1, 2], [3], [0, 0, 0, 1]]
    idf = np.array([1.0, 0.5, 2.0, 3.0])
    lengths = np.array([len(passage) for passage in passages])
    index = InvertedIndex(np.concatenate(passages), lengths, Bm25(idf, mean_length=2.5))

    def bm25_weight(term, passage):
        term_freq = passage.count(term)
        return (
            idf[term]
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(passage) / 2.5))
        )

    expected = [
        bm25_weight(0, passage) + bm25_weight(1, passage) for passage in passages
    ]
    assert index.scores(seed=0, query_terms=8) == pytest.approx(expected)


def test_word_cache_does_not_change_token_ids():
    encoder = TextEncoder(get_tokenizer_path().read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    edge_cases = [" ", "\n", "~", "'s", "é", "́", "Σ", " ", "<|endoftext|>", "12"]
    texts = st.lists(
        st.sampled_from(edge_cases) | st.text(max_size=3), max_size=12
    ).map("".join)

    @settings(deadline=None, database=None, derandomize=True)
    @given(st.lists(texts, min_size=1, max_size=5))
    def assert_matches_reference_tokenizer(batch):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        ids, counts = encoder.encode(pa.array(batch))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert encoder.is_wordwise
    assert_matches_reference_tokenizer()
