"""The multiclass variant: the product is the class, and a random forest gives each one a probability."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ModelConfig


def with_class_metadata(df: DataFrame, label_col: str, n_classes: int) -> DataFrame:
    """Declare the label as nominal with ``n_classes`` values, so every fold model has all classes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": label_col}}
    return df.withColumn(label_col, F.col(label_col).cast("double").alias(label_col, metadata=meta))


def fit_multiclass(train: DataFrame, n_classes: int, params: ModelConfig) -> RandomForestClassificationModel:
    """Product-as-class model: a random forest over user features (Spark's GBT is binary only).

    Every task sends the class counts of all open nodes, however few rows it has. So there are no more tasks than
    run at once, and what a task receives doesn't grow with the table.
    """
    data = with_class_metadata(train.select("features", "label"), "label", n_classes)
    data = data.coalesce(train.sparkSession.sparkContext.defaultParallelism)
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", seed=params.seed,
                                numTrees=max(params.max_iter, 20), maxDepth=params.max_depth + 3,
                                subsamplingRate=params.subsampling_rate, maxBins=params.max_bins)
    return rf.fit(data)


def class_probabilities(models: list, df: DataFrame, out_col: str = "probs") -> DataFrame:
    """Element-wise mean of the models' class-probability vectors, as an array column."""
    scored = df
    for i, m in enumerate(models):
        scored = (m.copy().setProbabilityCol(f"__p{i}").setRawPredictionCol(f"__r{i}")
                  .setPredictionCol(f"__y{i}").transform(scored)
                  .withColumn(f"__a{i}", vector_to_array(F.col(f"__p{i}")))
                  .drop(f"__p{i}", f"__r{i}", f"__y{i}"))
    total: Column = F.col("__a0")
    for i in range(1, len(models)):
        total = F.zip_with(total, F.col(f"__a{i}"), lambda a, b: a + b)
    n = float(len(models))
    return (scored.withColumn(out_col, F.transform(total, lambda x: x / F.lit(n)))
            .drop(*[f"__a{i}" for i in range(len(models))]))
