"""Segment people by their like and comment counts on each page."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.models.fitting import prepare_training_data, with_features
from leadloom.operators.rollup import count_columns
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize

_COUNT_COLUMNS = count_columns()
_COORDINATES = [f"log1p({name})" for name in _COUNT_COLUMNS]


def _with_distance(points: DataFrame) -> DataFrame:
    """Add each point's Euclidean distance to its segment's ``people``-weighted centroid."""
    centroid = ", ".join(
        f"sum({value} * people) / sum(people)" for value in _COORDINATES
    )
    centroids = points.groupBy("segment").agg(F.expr(f"array({centroid}) AS centre"))
    squared_distance = " + ".join(
        f"pow({value} - centre[{i}], 2)" for i, value in enumerate(_COORDINATES)
    )
    return points.join(F.broadcast(centroids), "segment").selectExpr(
        *points.columns, f"sqrt({squared_distance}) AS distance"
    )


def fill_empty_segments(points: DataFrame, segments: int) -> DataFrame:
    """Fill each segment that k-means left empty with the point farthest from its own centroid."""
    while True:
        sizes = dict(points.groupBy("segment").count().collect())
        splittable = [segment for segment, size in sizes.items() if size > 1]
        if len(sizes) == segments or not splittable:
            return points
        candidates = _with_distance(points).filter(F.col("segment").isin(splittable))
        farthest = candidates.agg(
            F.max_by(F.struct(*_COUNT_COLUMNS), "distance")
        ).scalar()
        empty_segment = min(set(range(segments)) - set(sizes))
        new_segment = F.when(
            F.struct(*_COUNT_COLUMNS) == farthest, empty_segment
        ).otherwise(F.col("segment"))
        points = materialize(points.withColumn("segment", new_segment))


def segment_people(rollup: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Run k-means on log counts and return each person's ``segment`` and centroid ``distance``.

    Most people share a few low counts, so only distinct points are clustered, weighted by their
    number of people. This gives the same segments at a fraction of the cost.
    """
    people = materialize(rollup.select("profile_key", *_COUNT_COLUMNS))
    points = materialize(
        people.groupBy(*_COUNT_COLUMNS).agg(F.expr("count(*) AS people"))
    )
    if points.isEmpty():
        return people.selectExpr("*", "0 AS segment", "0D AS distance")
    vectors = with_features(points, _COORDINATES)
    kmeans = KMeans(
        k=segments, seed=seed, weightCol="people", predictionCol="segment", maxIter=100
    )
    model = kmeans.fit(prepare_training_data(vectors, "people", "features"))
    clustered = model.transform(vectors).drop("features")
    assignments = _with_distance(fill_empty_segments(clustered, segments)).drop(
        "people"
    )
    return lookup_join(people, assignments, _COUNT_COLUMNS, "inner")
