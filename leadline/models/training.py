"""Feature extraction, model persistence and metric reporting shared by the ML jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    upper,
)
from pyspark.sql.types import ArrayType

from leadline.sources.folder import Folder
from leadline.sources.targets import Location, resolve_output_folder, publish_table
from leadline.sources.workspace import cached

log = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 2**16
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def with_features(issues: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a binary `features` vector from all case-folded summary words and the `feature_cols` values.

    Feature hashing needs no vocabulary, so there is nothing to fit or collect, and null or unseen
    values need no special handling.
    """
    normalised_summary = lower(upper(coalesce("summary", lit(""))))
    tokens = [regexp_extract_all(normalised_summary, lit(_WORD_PATTERN), 0)]
    for name in feature_cols:
        is_array = isinstance(issues.schema[name].dataType, ArrayType)
        values = f"coalesce({name}, array())" if is_array else f"array({name})"
        tokens.append(
            expr(f"transform({values}, v -> concat_ws('=', '{name}', string(v)))")
        )
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    hashed = hasher.transform(issues.withColumn("tokens", concat(*tokens)))
    return hashed.drop("tokens")


class ModelRun:
    """Manages the output folder of one ML job: its model, predictions and evaluation metrics."""

    def __init__(self, spark: SparkSession, target: Location, name: str) -> None:
        self._spark = spark
        self._name = name
        self._folder = Folder(resolve_output_folder(spark, target, name))

    def fit(self, estimator: Estimator, examples: DataFrame) -> Model:
        """Fit and save a model, then return it reloaded from storage, as a later run would load it."""
        path = f"{self._folder.root}/{self._name}_model"
        with cached(examples):
            model = estimator.fit(examples)
        model.write().overwrite().save(path)
        return type(model).load(path)

    def store(self, df: DataFrame, suffix: str = "predictions") -> DataFrame:
        """Write one of the job's output tables and return the stored table."""
        return publish_table(df, f"{self._name}_{suffix}", self._folder)

    def report(self, **metrics: float | None) -> None:
        """Log the evaluation metrics and write them to a table. Undefined metrics are stored as null."""
        log.info(
            "%s: %s", self._name, ", ".join(f"{k}={v}" for k, v in metrics.items())
        )
        values = pa.array(metrics.values(), pa.float64())
        metrics_df = self._spark.createDataFrame(
            pa.table({"metric": list(metrics), "value": values})
        )
        self._folder.replace(metrics_df, f"{self._name}_quality")
