"""Gradient-boosted trees with isotonic calibration, on Spark's own learners."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class CalibratedTrees:
    """Boosted trees over feature columns, and the map from their output to probabilities."""

    features: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Replace the feature columns, and any column ``name``, by the probability of label 1."""
        rows = rows.drop(name)
        if self.trees is None:
            return rows.drop(*self.features).withColumn(name, F.lit(self.share))
        raw = _raw(self.trees, rows, self.features).drop(*self.features)
        calibrated = self.calibration.transform(raw).withColumnRenamed("__calibrated", name)
        return calibrated.drop("__raw")


def _raw(trees: GBTClassificationModel, rows: DataFrame, features: list[str]) -> DataFrame:
    """Add the trees' uncalibrated probability as ``__raw``."""
    vectors = VectorAssembler(inputCols=features, outputCol="__features").transform(rows)
    return trees.transform(vectors).withColumn("__raw", vector_to_array("__probability")[1]).drop(
        "__features", "__probability", "__margin", "__class")


def fit_trees(rows: DataFrame, features: list[str], trees: int = 20, depth: int = 4) -> CalibratedTrees:
    """Learn from rows with feature columns, a ``label`` (0 or 1) and a ``part`` (0 to 4).

    Parts 1 to 4 grow the trees and part 0 calibrates them. Where either half
    lacks one of the labels, every score is the share of label 1 instead.
    """
    rows = rows.select(*features, F.col("label").cast("double").alias("label"), "part").persist()
    seen = {(r.growing, r.label): r["count"] for r in
            rows.groupBy((F.col("part") > 0).alias("growing"), "label").count().collect()}
    if len(seen) < 4:
        share = sum(n for (_, label), n in seen.items() if label) / max(sum(seen.values()), 1)
        rows.unpersist()
        return CalibratedTrees(features, None, None, float(share))
    growing = VectorAssembler(inputCols=features, outputCol="__features").transform(rows.where("part > 0"))
    learner = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__class",
                            maxIter=trees, maxDepth=depth, stepSize=0.3, seed=11)
    grown = learner.setProbabilityCol("__probability").setRawPredictionCol("__margin").fit(growing)
    held = _raw(grown, rows.where("part = 0"), features)
    calibration = IsotonicRegression(featuresCol="__raw", labelCol="label", predictionCol="__calibrated").fit(held)
    rows.unpersist()
    return CalibratedTrees(features, grown, calibration, 0.5)
