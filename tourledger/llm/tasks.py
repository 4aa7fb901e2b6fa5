"""Helpers for processing text in Python inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the text, so Arrow batches are processed in slices of this size.
SLICE_BYTES = 1024**2

_MAX_CACHED_TEXT_LENGTH = 64


class WorkerLocal:
    """A broadcast model of bounded size, deserialized once per Python worker so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, model):
        self._slot = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    @property
    def value(self):
        """This worker's copy of the model."""
        state = self._slot.value
        if "model" not in state:
            state["model"] = pickle.loads(state.pop("packed"))
        return state["model"]


class BoundedCache(dict):
    """Memoizes a function for at most `capacity` keys. Long string keys are not cached.

    When the cache is full, the newest entries are evicted, because common words tend to be seen first.
    """

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= self._capacity:
            # Rebuild the dict, because deleting entries would leave tombstones that make it grow.
            oldest = dict(islice(self.items(), self._capacity * 3 // 4))
            self.clear()
            self.update(oldest)
        if not isinstance(key, str) or len(key) <= _MAX_CACHED_TEXT_LENGTH:
            self[key] = value
        return value


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive chunks with the given sizes, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about `SLICE_BYTES`. A fixed per-row overhead accounts for empty texts."""
    starts = offsets(pc.binary_length(texts).to_numpy() + 256)[:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(texts)])
    )


def apply_text_udf(
    text: Column, schema: str, compute: Callable[[pa.Array], Sequence]
) -> Column:
    """Apply `compute` to a text column as an Arrow UDF, returning a struct with the given DDL `schema`.

    `compute` takes a slice of texts and returns one sequence per field.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                columns = zip(compute(texts[batch_slice]), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(process_batches, result_type)(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )
