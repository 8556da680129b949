"""Fit, apply, save and load the supervised models."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    struct,
)

from payment_insights.sources.locations import Location
from payment_insights.sources.scratch import scratch_scope, stage_and_aggregate

# Maps feature names to numeric or boolean expressions. Nulls are imputed as 0.
Features = Mapping[str, Column]

_EXAMPLES_PER_TASK = 100_000
_LATEST_POINTER_FILE = "newest.json"
_MODEL_TYPES = {
    cls.__name__: cls
    for cls in (
        LogisticRegressionModel,
        RandomForestClassificationModel,
        LinearRegressionModel,
    )
}


def log1p_clipped(value: Column | str) -> Column:
    """Return ln(1 + x), treating negatives and nulls as 0, to compress wide-ranging amounts."""
    return log1p(greatest(value, lit(0)))


def feature_vector(features: Features) -> Column:
    values = (coalesce(value.cast("double"), lit(0.0)) for value in features.values())
    return array_to_vector(array(*values))


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by `keys` so the result is independent of the storage layout."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(math.ceil(row_count / _EXAMPLES_PER_TASK), max_partitions)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


@dataclass(frozen=True)
class Predictor:
    """A fitted model that falls back to `mean_label` if all training labels were identical."""

    feature_names: tuple[str, ...]
    mean_label: float
    model: Model | None

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        keys: Sequence[str],
        features: Features,
        label: Column,
    ) -> "Predictor":
        """Fit the estimator on rows with a non-null label.

        An estimator's random sampling depends on row order, so rows are first partitioned and
        sorted by `keys` to make training reproducible.
        """
        labelled = train_df.filter(label.isNotNull()).select(
            *keys,
            feature_vector(features).alias("features"),
            label.cast("double").alias("label"),
        )
        label_stats = struct(
            count("label"), avg("label"), F.min("label") < F.max("label")
        )
        labelled, (row_count, mean, has_variance) = stage_and_aggregate(
            labelled, label_stats
        )
        model = (
            estimator.fit(repartition_deterministically(labelled, keys, row_count))
            if has_variance
            else None
        )
        return cls(tuple(features), mean or 0.0, model)

    def predict(self, df: DataFrame, features: Features, output_col: str) -> DataFrame:
        """Add predictions as `output_col`. Classifiers output the positive-class probability."""
        if tuple(features) != self.feature_names:
            raise ValueError(
                f"the model was fitted on other features: {self.feature_names}"
            )
        if self.model is None:
            return df.withColumn(output_col, lit(self.mean_label))
        scored = self.model.transform(
            df.withColumn("features", feature_vector(features))
        )
        is_classifier = "probability" in scored.columns
        value = (
            vector_to_array(col("probability"))[1]
            if is_classifier
            else col("prediction")
        )
        return scored.select(*df.columns, value.alias(output_col))

    def save(self, location: Location) -> None:
        """Save this predictor as the latest version at `location`, retaining earlier versions."""
        metadata = {"features": self.feature_names, "mean_label": self.mean_label}
        if self.model is not None:
            metadata |= {
                "type": type(self.model).__name__,
                "folder": f"model-{uuid4().hex}",
            }
            self.model.save(str(location / metadata["folder"]))
        (location / _LATEST_POINTER_FILE).write_text(json.dumps(metadata))

    @classmethod
    def load(cls, location: Location) -> "Predictor":
        """Load the latest version saved at `location`."""
        if not (location / _LATEST_POINTER_FILE).exists():
            raise FileNotFoundError(f"no model has been saved to {location}")
        metadata = json.loads((location / _LATEST_POINTER_FILE).read_text())
        model = None
        if "type" in metadata:
            model = _MODEL_TYPES[metadata["type"]].load(
                str(location / metadata["folder"])
            )
        return cls(tuple(metadata["features"]), metadata["mean_label"], model)
