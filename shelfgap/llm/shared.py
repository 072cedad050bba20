"""Broadcast helper for instances of classes defined in this subpackage."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size value with its class definition. Each worker loads it only once."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Unpickles to the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
