"""Arrow UDF helpers for running NumPy code on size-bounded batches of text."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import wraps
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

Columns = Mapping[str, Sequence]

# Spark's Arrow batches are tens of megabytes, and intermediate arrays are many times the text size.
SLICE_BYTES = 512 * 1024

# Per-worker cache for ``while_in_use``, and the keys accessed during the current batch.
_worker_cache: dict[tuple, object] = {}
_used_cache_keys: set[tuple] = set()


def while_in_use(build: Callable) -> Callable:
    """Cache a function's results per worker, evicting each after a batch that does not use it.

    Workers are reused across operators, so a cache without eviction would grow with every stage.
    """

    @wraps(build)
    def wrapper(*args: object) -> object:
        key = (build, *args)
        if key not in _worker_cache:
            _worker_cache[key] = build(*args)
        _used_cache_keys.add(key)
        return _worker_cache[key]

    return wrapper


def _release_batch_memory() -> None:
    """Evict cache entries the batch did not use and release unused Arrow pool memory."""
    for key in _worker_cache.keys() - _used_cache_keys:
        del _worker_cache[key]
    _used_cache_keys.clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _configure_local_worker_path() -> None:
    """Add this package to the workers' PYTHONPATH in local mode. Clusters use ``--py-files``."""
    sc = SparkSession.active().sparkContext
    root = str(Path(__file__).parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def _iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield row slices and their texts, each exceeding ``slice_bytes`` by at most one text."""
    encoded = texts.cast(pa.large_binary())
    offsets = np.frombuffer(encoded.buffers()[1], np.int64)[encoded.offset :][
        : len(encoded)
    ]
    boundaries = np.flatnonzero(np.diff(offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(encoded)]):
        chunk = encoded[start:stop].to_pylist()
        yield slice(start, stop), [
            (text or b"").decode(errors="replace") for text in chunk
        ]


def make_arrow_udf(
    func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to one value per row."""
    _configure_local_worker_path()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        values = pa.array(func(*columns), arrow_type)
        _release_batch_memory()
        return values

    return F.arrow_udf(apply, spark_type)


def make_text_udf(
    func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps a list of texts to one value per text.

    Null texts are passed as empty strings. Additional columns are passed as Arrow arrays.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_slices(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = (
            func(chunk, *(col[rows] for col in columns))
            for rows, chunk in _iter_text_slices(texts)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return make_arrow_udf(process_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must yield mappings of column names to values."""
    _configure_local_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            _release_batch_memory()

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[str], pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func(texts, rows)`` to each slice of a DataFrame with a ``text`` column."""

    def process_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            func(texts, batch[rows])
            for rows, texts in _iter_text_slices(batch["text"], slice_bytes)
        )

    return map_batches(df, process_slices, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _configure_local_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_pydict(func(group), arrow_schema)
        _release_batch_memory()
        return result

    return df.groupBy(key).applyInArrow(process_group, schema)
