"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm import filters
from reelfit.llm.collocations import mine_collocations
from reelfit.llm.corpus import in_fold, read_corpus_table
from reelfit.llm.decontamination import find_contamination
from reelfit.llm.filter_audit import audit_filters
from reelfit.llm.jaccard import jaccard_components
from reelfit.llm.katz import train_and_score
from reelfit.llm.languages import UNDETERMINED, fit_language_model
from reelfit.llm.neighbours import build_index
from reelfit.llm.packing import pack_by_retrieval
from reelfit.llm.quality import fit_quality_model
from reelfit.llm.site_templates import extract_main_text
from reelfit.llm.suffixes import remove_repeated_passages
from reelfit.llm.toxicity import fit_toxicity_model

# Minimum scores (inclusive) for classifying a document as high quality or toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences; return each piece's position and token CRC-32."""
    pieces = pack_by_retrieval(_read_documents(spark, data_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one fifth of the labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, training_labels(spark, data_dir))
    return _apply_threshold(model.score(docs), TOXICITY_THRESHOLD)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product, using every 20th embedding as a query."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 20 = 0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model fit on 6/7."""
    model, scores = train_and_score(
        _read_documents(spark, data_dir), trains=~in_fold(2, 7)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.frequencies.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out one fifth of the labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    return _apply_threshold(model.score(docs), QUALITY_THRESHOLD)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the characters removed by template and by markup."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", n_chars, "template_chars", "markup_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_components(_read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_removed", "removed", "text")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals and labelled losses per language and step for all orderings of 5 filters."""
    labels = read_corpus_table(spark, data_dir, "labels")
    rules = {
        "A": filters.has_few_words(100),
        "B": filters.is_repetitive(80),
        "C": filters.has_many_capitals(10),
        "D": filters.contains_any_char("#$%&*|"),
        "E": filters.later_copies,
    }
    labelled = {
        "good": labels.filter("quality = 1"),
        "toxic": labels.filter("toxic = 1"),
    }
    return audit_filters(
        read_corpus_table(spark, data_dir, "documents"), rules, "lang", labelled
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out a quarter from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 highest-scoring collocations of two to four words for each language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    language = F.ifnull("lang", F.lit(UNDETERMINED))
    return mine_collocations(docs, language).withColumnRenamed("part", "lang")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0, 5))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(0, 5).alias("held_out"), "score", predicted)
