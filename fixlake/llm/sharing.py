"""Broadcast a model of bounded size to all executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its code, so executors can load it without installing the package."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
