"""Content-based models fitted on movie metadata with MLlib."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import double
from reelfit.functions.texts import genre_names, release_year
from reelfit.models.effects import DEFAULT_LAM
from reelfit.operators.buckets import UserBuckets
from reelfit.operators.lookup import Lookup
from reelfit.operators.ranking import with_position
from reelfit.operators.sums import collect_aggregates
from reelfit.sources.scratch import checkpoint

_MAX_VOCAB_SIZE = 2**31 - 1
_IS_RATED = "effect IS NOT NULL"

# K-means converges once no centroid moves by more than this fraction of the profiles' stddev.
_CONVERGENCE_TOLERANCE = 0.01


def prior_item_effects(
    effects: DataFrame, movies: DataFrame, penalty: float = DEFAULT_LAM
) -> DataFrame:
    """Return item_id, n, effect and a `prior_effect` predicted from each movie's genres and decade.

    The prior is a ridge regression on the fitted `effects`, with an unpenalised intercept.
    """
    # Genre names cannot contain '|', so the prefix stops decade tags from colliding with them.
    decade = F.concat(
        F.lit("|"), F.floor(release_year(F.col("title")) / 10).cast("string")
    )
    genres = F.coalesce(genre_names(F.col("genres")), F.array())
    tags = F.array_compact(F.array_append(genres, decade)).alias("tags")
    tagged = checkpoint(movies.select("item_id", tags).join(effects, "item_id", "left"))
    rated = tagged.filter(_IS_RATED)
    n_rated, mean, stddev, n_tags = collect_aggregates(
        rated, "count(*)", "avg(effect)", "stddev_pop(effect)", "sum(size(tags))"
    )
    if not stddev or not n_tags:
        predicted = tagged.withColumn("prediction", double(mean or 0))
    else:
        encoder = CountVectorizer(
            inputCol="tags", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
        )
        encoded = encoder.fit(rated).transform(tagged)
        # MLlib averages the squared errors and divides its penalty by the label's stddev.
        regression = LinearRegression(
            labelCol="effect",
            regParam=penalty * stddev / n_rated,
            standardization=False,
            maxIter=1000,
            tol=1e-12,
        )
        predicted = regression.fit(encoded.filter(_IS_RATED)).transform(encoded)
    return predicted.selectExpr(
        "item_id", "coalesce(n, 0) AS n", "effect", "prediction AS prior_effect"
    )


def genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's `n_items` (rated movies with a genre) and `profile` of genre shares."""
    item_genres = movies.select(
        "item_id", F.explode(genre_names(F.col("genres"))).alias("genre")
    )
    genres = checkpoint(item_genres.select("genre").distinct())
    slots = Lookup.build(with_position(genres, [], ["genre"]), "genre").select(
        "position AS slot"
    )
    # Add sentinel slot -1 to every movie, so that its count is the number of movies.
    item_slots = F.array_prepend(F.collect_list("slot"), -1).alias("slots")
    items = Lookup.build(
        slots.join(item_genres).groupBy("item_id").agg(item_slots), "item_id"
    )
    # Each task aggregates one user bucket, so its memory does not grow with the input size.
    buckets = UserBuckets.of(ratings)
    pairs = buckets.join(items, buckets.pairs(ratings), "inner")
    user_counts = (
        buckets.sum_by_user(
            pairs.withColumn("slot", F.explode("slots")), {"count": "1"}, ["slot"]
        )
        .groupBy("user_id")
        .agg(F.expr("map_from_entries(collect_list((slot, count))) AS n"))
    )
    shares = f"transform(sequence(0L, {slots.n_rows - 1}), slot -> coalesce(n[slot], 0) / n[-1])"
    return user_counts.selectExpr("user_id", "n[-1] AS n_items", f"{shares} AS profile")


def segment_profiles(
    profiles: DataFrame, k: int = 8, seed: int = 1, nearest_share: float = 0.97
) -> DataFrame:
    """Replace `profile` with a k-means `segment` and the squared `distance` to its centroid.

    MLlib fits the initial clusters. Rows are then reassigned to their nearest centroid until at
    least `nearest_share` of them have no closer one.
    """
    other_cols = [name for name in profiles.columns if name != "profile"]
    points = checkpoint(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if points.isEmpty():
        return points.selectExpr(*other_cols, "0 AS segment", "0D AS distance")
    ((variances,),) = points.agg(Summarizer.variance(F.col("features"))).collect()
    tolerance = _CONVERGENCE_TOLERANCE * float(variances.toArray().sum()) ** 0.5
    kmeans = KMeans(k=k, seed=seed, tol=tolerance, predictionCol="segment")
    assigned = kmeans.fit(points).transform(points)
    while True:
        means = (
            assigned.groupBy("segment")
            .agg(Summarizer.mean(F.col("features")))
            .collect()
        )
        segments = F.lit([segment for segment, _ in means])
        distances = F.array(
            *(_squared_distance(mean.toArray().tolist()) for _, mean in means)
        )
        distance = F.expr("distances")[
            F.array_position(segments, F.col("segment")).cast("int") - 1
        ]
        scored = assigned.withColumn("distances", distances).withColumn(
            "distance", distance
        )
        (share,) = collect_aggregates(
            scored, "avg(int(distance <= array_min(distances) + 1e-12))"
        )
        if share >= nearest_share:
            return scored.select(*other_cols, "segment", "distance")
        nearest = F.array_min(F.arrays_zip(distances, segments.alias("segment")))[
            "segment"
        ]
        assigned = points.withColumn("segment", nearest)


def _squared_distance(centroid: list[float]) -> Column:
    diffs = F.zip_with("profile", F.lit(centroid), lambda x, y: x - y)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
