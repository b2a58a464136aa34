"""A fraud scorecard: logistic regression on binned features.

The model is a table of points per feature value, which sum to the log odds of fraud. Scoring takes
only a few joins, in batch or streaming, and every score can be broken down by feature. Every value
seen in training is assigned points, regardless of the feature's cardinality.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, map_from_arrays

from cardsift.functions.measures import is_fraud, total
from cardsift.operators.joins import lookup_join
from cardsift.operators.running import with_exclusive_prefix_sum
from cardsift.operators.shapes import create_local_df
from cardsift.sources import datasets
from cardsift.sources.workspace import checkpoint, materialize

# L2 strength (precision of the prior on points). Shrinks rare values more than frequent ones.
SHRINKAGE = 1.0

_BASELINE = "(baseline)"
_POINTS_SCHEMA = "feature string, value string, points double"


@dataclass(frozen=True)
class Scorecard:
    """Baseline log odds of an average row, plus the `points` for each `feature` and `value`."""

    baseline: float
    points: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the fraud probability, and a `points` struct with one field per feature.

        Values not seen in training contribute zero points.
        """
        points = col("points")
        scored_df = _lookup_feature_values(df, self.points, "points")
        terms = {name: coalesce(points[name], lit(0.0)) for name in _feature_names(df)}
        return scored_df.withColumns(
            {
                "score": 1 / (1 + exp(-sum(terms.values(), lit(self.baseline)))),
                "points": F.struct(*(term.alias(name) for name, term in terms.items())),
            }
        )

    def save(self, path: str) -> None:
        baseline_df = create_local_df(
            self.points.sparkSession, [(_BASELINE, "", self.baseline)], _POINTS_SCHEMA
        )
        datasets.write_dataset(
            baseline_df.unionByName(self.points).hint("rebalance"), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        model_df = datasets.read_dataset(spark, path)
        is_baseline = col("feature") == _BASELINE
        return cls(
            model_df.filter(is_baseline).first().points, model_df.filter(~is_baseline)
        )


def train(labelled_df: DataFrame) -> Scorecard:
    """Train a scorecard on rows with an `is_fraud` label and a `features` struct of strings.

    The input is scanned once to count each combination of feature values and label. Fitting with
    those counts as sample weights gives the same model as fitting on the individual rows.
    """
    spark = labelled_df.sparkSession
    feature_names = _feature_names(labelled_df)
    label = is_fraud().cast("double").alias("label")
    count = col("count")
    counts_df = checkpoint(labelled_df.groupBy("features", label).count())
    row_count, fraud_count = counts_df.agg(
        total(count), total(count, where=col("label") == 1)
    ).first()
    if fraud_count in (0, row_count):
        odds = (fraud_count + 0.5) / (row_count - fraud_count + 0.5)
        return Scorecard(math.log(odds), create_local_df(spark, [], _POINTS_SCHEMA))
    terms_df = _index_terms(counts_df)
    indexed_df = _lookup_feature_values(counts_df, terms_df, "term").select(
        "term.*", "label", "count"
    )
    intercept, weights_df = _fit(
        checkpoint(indexed_df), feature_names, SHRINKAGE / row_count
    )

    # Centre each feature's points on zero, so that they are relative to the average row.
    weighted_df = terms_df.join(weights_df, ["feature", "term"])
    mean_weight = F.sum(col("weight") * col("rows") / row_count)
    feature_means = dict(weighted_df.groupBy("feature").agg(mean_weight).collect())
    offsets = map_from_arrays(
        lit(list(feature_means)), lit(list(feature_means.values()))
    )
    centred_weight = col("weight") - offsets[col("feature")]
    points_df = weighted_df.select("feature", "value", centred_weight.alias("points"))
    return Scorecard(intercept + sum(feature_means.values()), materialize(points_df))


def _feature_names(df: DataFrame) -> list[str]:
    return df.schema["features"].dataType.names


def _index_terms(counts_df: DataFrame) -> DataFrame:
    """Return each `feature` and `value` pair with its index (`term`) and row count (`rows`)."""
    values_df = counts_df.select("features.*", "count").unpivot(
        ["count"], None, "feature", "value"
    )
    value_counts_df = values_df.groupBy("feature", "value").agg(
        F.sum("count").alias("rows")
    )
    return materialize(
        with_exclusive_prefix_sum(value_counts_df, ["feature", "value"], lit(1), "term")
    )


def _lookup_feature_values(
    df: DataFrame, lookup_df: DataFrame, col_name: str
) -> DataFrame:
    """Look up `col_name` for each feature's value and add the results as a struct of that name."""
    joined_df = df
    for feature in _feature_names(df):
        feature_df = lookup_df.filter(col("feature") == feature).select(
            "value", col(col_name).alias(f"_{feature}")
        )
        keyed_df = joined_df.withColumn("value", col("features")[feature])
        if df.isStreaming:
            joined_df = keyed_df.join(feature_df, "value", "left")
        else:
            joined_df = lookup_join(keyed_df, feature_df, ["value"])
    struct = F.struct(
        *(col(f"_{feature}").alias(feature) for feature in _feature_names(df))
    )
    return joined_df.select(*df.columns, struct.alias(col_name))


def _fit(
    counts_df: DataFrame, feature_names: list[str], reg_param: float
) -> tuple[float, DataFrame]:
    """Fit the regression and return the intercept and the `weight` per `feature` and `term`."""
    encoded_cols = [f"{name}_vector" for name in feature_names]
    encoder = OneHotEncoder(
        inputCols=feature_names,
        outputCols=encoded_cols,
        dropLast=False,
        handleInvalid="keep",
    )
    encoder = encoder.fit(counts_df)
    vectors_df = VectorAssembler(inputCols=encoded_cols, outputCol="vector").transform(
        encoder.transform(counts_df)
    )
    model = LogisticRegression(
        featuresCol="vector",
        weightCol="count",
        regParam=reg_param,
        standardization=False,
    ).fit(vectors_df)
    # The encoder adds one extra category per feature for unseen terms.
    vector_sizes = [size + 1 for size in encoder.categorySizes]
    weights = {
        "feature": np.repeat(feature_names, vector_sizes),
        "term": np.concatenate([np.arange(size) for size in vector_sizes]),
        "weight": model.coefficients.toArray(),
    }
    return model.intercept, counts_df.sparkSession.createDataFrame(pa.table(weights))
