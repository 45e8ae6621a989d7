"""Tests for the built-in queries on the provided datasets."""

import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from reelfit.llm import queries, queries_sql
from reelfit.llm.site_templates import extract_main_text
from tests.llm.corpora import words_of
from tests.support import assert_same_rows


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assign_folds(ids, n_folds):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.filter_interactions, queries_sql.FILTER_INTERACTIONS),
        (queries.top_collocations, queries_sql.TOP_COLLOCATIONS),
    ],
    ids=[
        "near_duplicate_groups",
        "benchmark_overlap",
        "filter_interactions",
        "top_collocations",
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "labels"):
            conn.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        assert_same_rows(query(spark, medium_dir), conn.sql(statement).to_arrow_table())


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, column
):
    scores = query(spark, medium_dir)
    labels = table(medium_dir, "labels")
    predictions = scores.toPandas().merge(labels, validate="1:1")
    assert (predictions.held_out == (assign_folds(predictions.doc_id, 5) == 0)).all()
    assert (predictions.predicted == predictions[column])[
        predictions.held_out
    ].mean() >= 0.93

    labels.loc[assign_folds(labels.doc_id, 5) == 0, column] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    text_only_docs = table(medium_dir, "documents").assign(lang="", source="")
    text_only_docs.to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), scores)


def test_toxicity_classifier_has_high_recall_and_precision(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).where("held_out").toPandas()
    predictions = scores.merge(table(large_dir, "labels"))
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.9
    assert predictions.toxic[predictions.predicted == 1].mean() >= 0.97


def test_predicts_languages_of_held_out_documents_without_leakage(
    spark, medium_dir, tmp_path
):
    docs = table(medium_dir, "documents")
    held_out = assign_folds(docs.doc_id, 4) == 2
    docs.assign(lang=docs.lang.mask(held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    predictions = docs.merge(
        queries.predicted_languages(spark, str(tmp_path)).toPandas(), how="left"
    )
    assert (predictions.held_out == held_out).all() and predictions.score.between(
        0, 1
    ).all()
    assert set(predictions.lang_pred) <= {*docs.lang, "und"}
    assert (predictions.lang_pred == predictions.lang)[held_out].mean() >= 0.95


def test_nearest_vectors_meets_recall_target(spark, medium_dir):
    embeddings = table(medium_dir, "embeddings").set_index("vec_id").embedding
    vectors = pd.DataFrame(np.stack(embeddings).astype(float), embeddings.index)
    neighbours = queries.nearest_vectors(spark, medium_dir).toPandas()
    neighbours = neighbours.groupby("query_id").vec_id.agg(set)
    assert set(neighbours.index) == {
        vec_id for vec_id in vectors.index if vec_id % 20 == 0
    }
    recalls = [
        len(
            retrieved_ids
            & set((vectors @ vectors.loc[query_id]).drop(query_id).nlargest(20).index)
        )
        / 20
        for query_id, retrieved_ids in neighbours.items()
    ]
    assert np.mean(recalls) >= 0.9


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, medium_dir):
    scores = queries.language_model_scores(spark, medium_dir).toPandas()
    scores = table(medium_dir, "documents").merge(scores, how="left", validate="1:1")
    assert (scores.held_out == (assign_folds(scores.doc_id, 7) == 2)).all()
    assert (scores.n_tokens == scores.text.map(words_of).map(len) + 1).all()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_packed_pieces_leave_little_padding(spark, medium_dir):
    pieces = queries.packed_pieces(spark, medium_dir).toPandas()
    assert set(pieces.doc_id) == set(table(medium_dir, "documents").doc_id)
    assert pieces.length.sum() >= 0.99 * 4096 * pieces.sequence_id.nunique()


def load_expected_articles(data_dir):
    """Return article text by page ID, assuming one <article> per page with only b, p, h1 and br tags."""

    def extract_article(page_html):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        blocks = (
            html.unescape(block).split()
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(map(" ".join, filter(None, blocks)))

    return (
        table(data_dir, "pages")
        .set_index("page_id")
        .html.map(extract_article)
        .to_dict()
    )


def test_extracts_every_article_including_single_page_hosts(spark, medium_dir):
    texts = queries.main_texts(spark, medium_dir).toPandas()
    assert texts.page_id.is_unique
    assert texts.set_index("page_id").text.to_dict() == load_expected_articles(
        medium_dir
    )
    assert (texts.n_chars == texts.text.map(len)).all()
    assert texts.template_chars.sum() > 5 * texts.markup_chars.sum() > 0


def test_extracts_articles_without_markup_rules_when_hosts_have_enough_pages(
    spark, large_dir
):
    pages = spark.read.parquet(f"{large_dir}/pages.parquet")
    texts = extract_main_text(pages, markup_rules=False).select("page_id", "text")
    assert dict(texts.collect()) == load_expected_articles(large_dir)
    unfiltered_texts = extract_main_text(
        pages, min_pages=pages.count() + 1, markup_rules=False
    )
    assert unfiltered_texts.where("text NOT LIKE '%©%'").isEmpty()


def test_repeat_removal_leaves_most_texts_unchanged(spark, medium_dir):
    cleaned = queries.texts_without_repeats(spark, medium_dir).toPandas()
    joined = table(medium_dir, "documents").merge(
        cleaned, on="doc_id", how="left", validate="1:1"
    )
    assert ((joined.text_x == joined.text_y) == (joined.n_removed == 0)).all()
    assert 0 < (joined.n_removed > 0).mean() < 0.5
