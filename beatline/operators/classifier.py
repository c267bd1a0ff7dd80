"""A model that tells a beat's label from its features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.operators.joins import sized_broadcast
from beatline.schemas import FEATURE_COLUMNS

MISSING = -1e6  # below every real feature, so that a tree can set missing values apart


def _inputs(rows: DataFrame) -> DataFrame:
    """``rows`` with null and non-finite features marked as missing, in columns of their own."""
    return rows.select("*", *[F.when(F.abs(F.col(c)) < float("inf"), F.col(c)).otherwise(MISSING).alias(f"_{c}")
                              for c in FEATURE_COLUMNS])


def train(rows: DataFrame, trees: int = 60, depth: int = 12) -> PipelineModel:
    """A random forest fitted to all labelled ``rows`` (label, feature_0..53); rows without a label are left out.

    Labels are exact text. Rare labels weigh more than their number, by its
    square root, so that common ones don't drown them. A task holds at most
    32 MB of split statistics, whatever the number of rows. Raises a ValueError
    if no row has a label.
    """
    labelled = rows.where(F.col("label").isNotNull())
    counts = labelled.groupBy("label").agg((1 / F.sqrt(F.count(F.lit(1)))).alias("_weight"))
    if counts.isEmpty():
        raise ValueError("no labelled rows to learn from")
    weighted = _inputs(labelled.join(sized_broadcast(counts), "label"))
    return Pipeline(stages=[
        index := StringIndexer(inputCol="label", outputCol="_index", handleInvalid="keep").fit(weighted),
        VectorAssembler(inputCols=[f"_{c}" for c in FEATURE_COLUMNS], outputCol="_features"),
        RandomForestClassifier(labelCol="_index", featuresCol="_features", weightCol="_weight", predictionCol="_predicted",
                               numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", maxMemoryInMB=32, seed=7),
        IndexToString(inputCol="_predicted", outputCol="predicted", labels=index.labels),
    ]).fit(weighted)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the label that the model finds for each in ``predicted``."""
    return model.transform(_inputs(rows)).select(*rows.columns, "predicted")
