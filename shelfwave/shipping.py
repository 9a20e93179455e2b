"""Broadcast objects to Python workers, subject to a size limit."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def ship(value: object, max_bytes: int) -> Broadcast:
    """Broadcast ``value`` so that each worker deserializes it once.

    Raises ``ValueError`` if its serialized size exceeds ``max_bytes``.
    """
    pickled = cloudpickle.dumps(value)
    if len(pickled) > max_bytes:
        type_name = type(value).__name__
        raise ValueError(
            f"A {type_name} of {len(pickled)} bytes is too large to send to every task"
        )
    return SparkSession.active().sparkContext.broadcast(_CloudpickleWrapper(pickled))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    """Wrapper that unpickles to the wrapped object. A plain broadcast does not support classes
    that workers cannot import, such as those defined in a script or notebook."""

    pickled: bytes

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
