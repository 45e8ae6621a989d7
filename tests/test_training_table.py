"""Tests for point-in-time correctness: each training row uses only earlier data."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from reelfit.operators.running import Timeline
from tests.support import make_df


def at(seconds):
    return datetime.fromtimestamp(seconds, UTC)


INVALID_RATINGS = [(1, 1, None, 5), (1, 1, 1.0, None)]
TABLES = {
    "ratings": [(1, 1, 4.0, 10), (2, 1, 2.0, 20), (1, 2, 5.0, 20), *INVALID_RATINGS],
    "rating_events": [(7, 1, 1, "rate", 3.0, 0, at(30))] * 2
    + [(8, 1, 1, "skip", 1.0, 0, at(1))],
    "movies": [(1, "One", "Drama"), (2, "Two", "Comedy")],
    "movie_changes": [
        (3, 1, "upsert", "One", "Western", at(10)),
        (2, 1, "upsert", "One", "Outvoted", at(10)),
        (1, 1, "delete", None, None, at(20)),
        (4, 2, "review", "Two", "Ignored", at(0)),
    ],
}

# The first rating has no history, so its residual is 0. The user's second is 1 above the mean.
EXPECTED = [
    (10, 1, 1, None, "Drama", None, 0, 0, 0, 0),
    (20, 1, 2, None, "Comedy", 4, 0, 0, 1, 0),
    (20, 2, 1, None, "Western", 4, 1, 0, 0, 0),
    (
        30,
        1,
        1,
        7,
        None,
        pytest.approx(11 / 3),
        2,
        pytest.approx((6 - 22 / 3) / 5),
        2,
        1 / 5,
    ),
]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_skewed_key_and_timestamp_are_distributed_with_exact_results(
    spark, as_if_large, keys
):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice([0, 0, 0, None, rng.randrange(50)]),
            rng.choice([77, rng.randrange(200)]),
        )
        for row_id in range(900)
    ]
    df = make_df(spark, rows, "row bigint, key bigint, time bigint").repartition(
        12, "row"
    )
    timeline = Timeline.of(df, "time")
    cumulative_df = timeline.with_past(df, keys, {"total": "row"}, {"latest": "row"})
    pdf = (
        cumulative_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("row")
    )
    for (_, key, ts), total, latest in zip(
        rows, pdf.total, pdf.latest.fillna(-1), strict=True
    ):
        prior_ids = [
            row_id
            for row_id, row_key, row_ts in rows
            if row_ts < ts and (row_key == key or not keys)
        ]
        assert (total, latest) == (sum(prior_ids), max(prior_ids, default=-1))
    assert pdf.task.value_counts().max() < len(rows) / 2


def test_skewed_timestamp_in_one_partition_is_distributed_with_exact_counts(
    spark, as_if_large
):
    df = spark.range(0, 2000, 1, 1).selectExpr(
        "id", "if(id < 10, id, 50) + id DIV 1999 AS time"
    )
    cumulative_df = Timeline.of(df, "time").with_past(df, [], {"n": "1"})
    pdf = (
        cumulative_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("id")
    )
    assert list(pdf.n) == [*range(10), *[10] * 1989, 1999]
    assert pdf.task.value_counts().max() < 300
