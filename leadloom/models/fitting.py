"""Shared feature assembly and training helpers for the ML jobs."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_features(df: DataFrame, expressions: list[str]) -> DataFrame:
    """Assemble numeric SQL expressions into a ``features`` vector column."""
    feature_cols = [f"_feature{index}" for index in range(len(expressions))]
    features_df = df.selectExpr(
        "*", *[f"double({e}) AS {n}" for e, n in zip(expressions, feature_cols)]
    )
    return (
        VectorAssembler(inputCols=feature_cols, outputCol="features")
        .transform(features_df)
        .drop(*feature_cols)
    )


def prepare_training_data(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, then rebalance and sort the partitions for iterative training.

    Every iteration scans every partition, so a few evenly sized partitions work best. Sorting
    within partitions prevents the input row order from affecting the model.
    """
    return (
        df.select(*columns).hint("rebalance").sortWithinPartitions(F.xxhash64(*columns))
    )


def with_class_probabilities(
    train_df: DataFrame,
    df: DataFrame,
    num_classes: int,
    *,
    penalty: float,
    standardize: bool = True,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add a ``probabilities`` array to ``df``.

    Both need ``features``, and ``train_df`` also needs a ``target`` from 0 to ``num_classes`` - 1.
    If it has fewer than two classes, training is skipped and all rows get smoothed class priors.
    """
    class_counts = dict(train_df.groupBy("target").count().collect())
    if len(class_counts) < 2:
        total = sum(class_counts.values()) + num_classes
        priors = [
            (class_counts.get(target, 0) + 1) / total for target in range(num_classes)
        ]
        return df.withColumn("probabilities", F.lit(priors))
    regression = LogisticRegression(
        labelCol="target",
        predictionCol="",
        rawPredictionCol="",
        probabilityCol="probabilities",
        regParam=penalty,
        standardization=standardize,
        maxIter=50,
        tol=1e-3,
    )
    model = regression.fit(prepare_training_data(train_df, "target", "features"))
    return model.transform(df).withColumn(
        "probabilities", vector_to_array("probabilities")
    )
