"""Broadcast an object to the executors once and cache it on each worker."""

from __future__ import annotations

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class CachedBroadcast(Generic[T]):
    """A broadcast variable serialized with cloudpickle to include its code, and cached per worker across tasks."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        """This worker's copy of the object, deserialized on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["pickled"])
        return cache["value"]
