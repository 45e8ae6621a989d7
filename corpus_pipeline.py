"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, even if an operator uses the same column names. Every stage
processes texts of any length without truncation and accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.corpus import quoted_columns, read_corpus_table
from reelfit.llm.decontamination import find_contamination
from reelfit.llm.jaccard import drop_near_duplicates
from reelfit.llm.packing import assemble_sequences, pack_by_retrieval
from reelfit.llm.quality import fit_quality_model
from reelfit.llm.queries import QUALITY_THRESHOLD, training_labels
from reelfit.llm.suffixes import remove_repeated_passages
from reelfit.llm.workspace import Workspace
from reelfit.session import RECOMMENDED_SETTINGS


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, nothing is dropped.

    Each row is scored on its full text, treating null as empty, so duplicate rows and identical
    texts get the same result regardless of id. The threshold is inclusive. Other columns are
    preserved regardless of name or nulls, and empty input produces empty output.
    """
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    return _unnest_columns(
        model.score(_nest_columns(docs)).filter(F.col("score") >= QUALITY_THRESHOLD),
        docs,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each cluster of near-duplicates.

    Full texts are compared, and a similarity of at least 0.8 is a match. Null texts and texts with
    no words are all kept. Duplicate ids resolve to the row with the maximum text value, and rows
    with a null id are dropped. Other columns are preserved regardless of name or nulls, and empty
    input produces empty output.
    """
    return drop_near_duplicates(docs).select(*quoted_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents emptied as a result.

    Passages match at any position in a text of any length. Among identical texts, the lowest doc_id
    is kept. Null and empty texts are unchanged. Duplicate ids resolve to the row with the maximum
    text value, and rows with a null id are dropped. Other columns are preserved regardless of name
    or nulls, except that an integer `n_chars` is recomputed for modified texts. Empty input
    produces empty output.
    """
    cleaned = remove_repeated_passages(_nest_columns(docs)).filter(
        "n_removed = 0 OR text != ''"
    )
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("rest.n_chars")
        )
        cleaned = cleaned.withColumn(
            "rest", F.col("rest").withField("n_chars", n_chars)
        )
    return _unnest_columns(cleaned, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item.

    Each row is checked on its full text, so duplicate rows and identical texts get the same result
    regardless of id. Null and empty texts are kept. Other columns are preserved regardless of name
    or nulls, and empty input produces empty output.
    """
    flagged = find_contamination(
        _nest_columns(docs), read_corpus_table(spark, data_dir, "benchmark")
    )
    return _unnest_columns(flagged.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return segments with token ids and their CRC-32.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Ties
    between matches go to the lower doc_id. Duplicate ids resolve to the row with the maximum text
    value, and rows with a null id are dropped. Other columns are ignored regardless of name, and
    empty input produces no segments.
    """
    return pack_by_retrieval(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for index, (_, stage) in enumerate(STAGES):
            write = workspace.keep if index == len(STAGES) - 1 else workspace.stage
            previous_docs, docs = docs, write(stage(spark, docs, sf_dir))
            if index:
                workspace.discard(previous_docs)
    return docs


def main() -> None:
    """Turn a data folder's documents into a Parquet table of training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder to write to")
    options = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        map=RECOMMENDED_SETTINGS
    )
    assemble_sequences(run(builder.getOrCreate(), options.input)).write.parquet(
        options.output
    )


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct so that operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct(*quoted_columns(docs.drop("text"))).alias("rest")
    )


def _unnest_columns(nested_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return nested_df.select("text", "rest.*").select(*quoted_columns(original_df))


if __name__ == "__main__":
    main()
