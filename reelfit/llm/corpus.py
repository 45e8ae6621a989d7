"""Corpus table readers and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup
from reelfit.operators.sums import collect_aggregates
from reelfit.sources.scratch import checkpoint

# A key whose weight exceeds this fraction of a block's capacity gets dedicated blocks.
HEAVY_KEY_FRACTION = 0.25


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string is `fold` modulo `n_folds`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def to_part_key(part: Column | str | None) -> Column:
    """Cast a column to the string key `part`, using the empty string for nulls or no column."""
    value = (
        F.lit("") if part is None else F.col(part) if isinstance(part, str) else part
    )
    return F.ifnull(value.cast("string"), F.lit("")).alias("part")


def build_label_lookup(labels: DataFrame, column: str) -> Lookup:
    """Build a lookup of the mean 0/1 value of `column` per `doc_id` as `label`, ignoring nulls."""
    valid_labels = labels.select(
        "doc_id", F.col(column).cast("double").alias("label")
    ).dropna()
    return Lookup.build(
        valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label")), "doc_id"
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Keep one row per `key`, choosing the greatest `value`. Rows with a null key are dropped.

    Only the keys and the rows with duplicate keys are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = Lookup.build(
        df.groupBy(key).count().filter("count > 1").select(key), key
    )
    if not duplicate_keys.n_rows:
        return df
    # Break ties on the row's JSON, which unlike the row is orderable regardless of column types.
    max_row = F.max_by(F.struct("*"), F.struct(value, F.to_json(F.struct("*"))))
    resolved = (
        duplicate_keys.join(df, "left_semi").groupBy(key).agg(max_row.alias("_row"))
    )
    deduplicated = resolved.select("_row.*").unionByName(
        duplicate_keys.join(df, "left_anti")
    )
    return deduplicated.select(*quoted_columns(df))


def quoted_columns(df: DataFrame) -> list[str]:
    """Return the column names, backtick-quoted so that any name is safe to select."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with those in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def assign_blocks(
    df: DataFrame, key: str, weight: str, capacity: int, salt: Column
) -> DataFrame:
    """Assign rows to blocks with a total `weight` of about `capacity`, co-locating rows by key.

    Adds `family`, `slice` and `n_slices`; a block is identified by its family and slice. Light keys
    are hashed into shared single-slice families. Each heavy key gets its own family, and its rows
    are spread over as many slices as needed by the hash `salt`. The result does not depend on how
    `df` is partitioned.
    """
    key_weights = checkpoint(df.groupBy(key).agg(F.expr(f"sum({weight}) AS _weight")))
    is_heavy = f"_weight > {HEAVY_KEY_FRACTION * capacity}"
    (light_weight,) = collect_aggregates(
        key_weights, f"coalesce(sum(_weight) FILTER (WHERE NOT {is_heavy}), 0)"
    )
    heavy_keys = key_weights.filter(is_heavy).selectExpr(
        key, f"ceil(_weight / {capacity}) AS n_slices"
    )
    shared_family = F.pmod(F.xxhash64(key), F.lit(light_weight // capacity + 1))
    n_slices = F.coalesce("n_slices", F.lit(1))
    block_columns = {
        "family": F.when(F.isnull("n_slices"), shared_family).otherwise(
            F.xxhash64(key)
        ),
        "slice": F.pmod(salt, n_slices),
        "n_slices": n_slices,
    }
    return Lookup.of(heavy_keys, key).join(df).withColumns(block_columns)
