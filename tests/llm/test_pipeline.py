"""Tests for the pipeline on a synthetic corpus containing a known case for every stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelfit.sources import scratch
from tests.llm.corpora import EDGE_CASE_TEXTS, junk, prose, with_conflicting_columns
from tests.support import make_arrow_table, to_multiset, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN, JUNK = range(120), range(120, 160)
COPY, NEAR_COPY, QUOTING, ONLY_QUOTES, LEAKING = range(160, 165)


def write_corpus(data_dir, documents=(), labels=(), benchmark=()):
    tables = {
        "documents": make_arrow_table(documents, DOCUMENTS_SCHEMA),
        "labels": make_arrow_table(labels, "doc_id bigint, quality int"),
        "benchmark": make_arrow_table(benchmark, "item_id bigint, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(100, 300)) for _ in CLEAN] + [
        junk(rng, 150) for _ in JUNK
    ]
    question = prose(rng, 20)
    prefixes = [" ".join(text.split(" ")[:60]) for text in texts]
    texts += [texts[0], texts[1] + " Extra.", f"{prefixes[2]} {prose(rng, 90)}"]
    texts += [f"{prefixes[3]} {prefixes[4]}", f"{prose(rng, 150)} {question}"]
    documents = [
        (doc_id, text, "xx", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents, labels, [(1, question)]
    )


def test_each_stage_drops_expected_documents(spark, planted):
    docs = original_docs = spark.read.parquet(f"{planted}/documents.parquet")
    expected = [set(JUNK), {COPY, NEAR_COPY}, {ONLY_QUOTES}, {LEAKING}]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], expected, strict=True
    ):
        previous_docs, docs = docs, spark.createDataFrame(
            stage(spark, docs, planted).toArrow()
        )
        assert docs.dtypes == original_docs.dtypes
        assert {
            doc_id
            for (doc_id,) in to_multiset(previous_docs, "doc_id")
            - to_multiset(docs, "doc_id")
        } == dropped_ids
    ((doc_id, text, _, _, n_chars),) = to_multiset(docs) - to_multiset(original_docs)
    assert (doc_id, len(text.split()), n_chars) == (QUOTING, 90, len(text))


def test_run_packs_retained_documents(spark, planted):
    pieces = corpus_pipeline.run(spark, planted).toPandas()
    assert set(pieces.doc_id) == {*CLEAN, QUOTING}
    assert pieces.length.sum() == pieces.drop_duplicates("doc_id").doc_tokens.sum()
    assert set(pieces.groupby("sequence_id").length.sum().iloc[:-1]) == {4096}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    column_names = "rest score removed n_removed contaminated items component_id ids hit version sketch"
    docs = with_conflicting_columns(
        make_df(spark, [*rows, rows[0], (None,) * 5], DOCUMENTS_SCHEMA), column_names
    )
    result = stage(spark, docs, write_corpus(tmp_path, benchmark=[(None, None)]))
    duplicate_ids = (
        {EDGE_CASE_TEXTS.index("ONE")}
        if stage is corpus_pipeline.keep_one_of_near_copies
        else set()
    )
    assert {row.doc_id for row in result.collect()} - {None} == set(
        range(len(rows))
    ) - duplicate_ids
    if stage is not corpus_pipeline.pack_sequences:
        assert result.dtypes == docs.dtypes


def test_pipeline_with_labels_handles_long_texts_duplicates_and_nulls(spark, planted):
    rng = random.Random(2)
    base_docs = spark.read.parquet(f"{planted}/documents.parquet")
    question = spark.read.parquet(f"{planted}/benchmark.parquet").first().text
    long_text, other_text, contaminated_prefix = (prose(rng, 30_000) for _ in range(3))
    suffix = " ".join(long_text.split(" ")[-60:])
    texts = [
        long_text,
        long_text,
        f"{other_text} {suffix}",
        f"{contaminated_prefix} {question}",
        junk(rng, 30_000),
        None,
        "",
    ]
    rows = [*enumerate(texts, start=1000), (1000, long_text), (None, other_text)]
    docs = base_docs.select("doc_id", "text").union(
        make_df(spark, rows, "doc_id bigint, text string")
    )
    docs = original_docs = with_conflicting_columns(
        docs, "n_chars score rest removed hit"
    )
    retained_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.stage(stage(spark, docs, planted))
        assert docs.dtypes == original_docs.dtypes
        retained_ids.append(to_multiset(docs.where("length(text) > 9999"), "doc_id"))
    assert retained_ids[0] == {
        (1000,): 2,
        (1001,): 1,
        (1002,): 1,
        (1003,): 1,
        (None,): 1,
    }
    assert retained_ids[1] == retained_ids[2] == {(1000,): 1, (1002,): 1, (1003,): 1}
    assert dict(
        docs.where("length(text) > 9999").select("doc_id", "text").collect()
    ) == {1000: long_text, 1002: other_text}
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs, planted)
        .where("doc_id = 1000")
        .toPandas()
    )
    assert pieces.length.sum() == pieces.doc_tokens[0] > 30_000


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
