"""Forward as-of join that matches each row to the next event with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup


def with_next_event(
    df: DataFrame, events: DataFrame, keys: Sequence[str], within: int, name: str
) -> DataFrame:
    """Add a struct column `name` with the key's first event 0 to `within` seconds after `ts`.

    The struct holds the event's `ts` and its other columns, which also break ties, and is null if
    no event matches. A range join would pair every row of a hot key with all its events. Instead,
    both sides are deduplicated per key and second and merged in time bins of `within` seconds, so a
    window partition covers at most two bins regardless of skew. `df` is read twice.
    """
    payload_cols = [column for column in events.columns if column not in (*keys, "ts")]
    time_bin = F.floor(F.col("ts") / max(within, 1))
    # An event can also match rows in the preceding time bin.
    binned_events = events.select(
        *keys,
        "ts",
        F.explode(F.array(time_bin, time_bin - 1)).alias("_span"),
        F.struct("ts", *payload_cols).alias(name),
    )
    binned_rows = df.select(
        *keys, "ts", time_bin.alias("_span"), F.lit(True).alias("_asked")
    )
    timeline = (
        binned_events.unionByName(
            binned_rows.dropna(subset=keys), allowMissingColumns=True
        )
        .groupBy(*keys, "_span", "ts")
        .agg(F.min(name).alias(name), F.max("_asked").alias("_asked"))
    )
    desc_window = Window.partitionBy(*keys, "_span").orderBy(F.desc("ts"))
    matched = timeline.withColumn(name, F.min(name).over(desc_window))
    matched = matched.filter(f"_asked AND {name}.ts - ts <= {within}").select(
        *keys, "ts", name
    )
    return Lookup.build(matched, *keys, "ts").join(df).select(*df.columns, name)
