"""Utilities for processing Arrow batches with NumPy inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import storeline
from storeline.session import resolve_output_dir
from storeline.sources.filesystem import FileSystem

Batches = Iterator[pa.RecordBatch]

# Bytes of text per batch, sized so that the working set fits in the CPU cache.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 256
_BLOCK_CELLS = 1 << 15

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, shipping this library so that executors don't need it installed."""

    def run_with_cleanup(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks, so release memory that other stages may need.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    _distribute_library(df.sparkSession)
    return df.mapInArrow(run_with_cleanup, schema)


def split_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split a sequence into slices that exceed ``target_weight`` by at most their last item."""
    chunk_ids = (np.cumsum(weights) - weights) // target_weight
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Yield batches with about ``target_bytes`` of ``text`` each, without splitting any row."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        for span in split_by_weight(lengths + _ROW_BYTES, target_bytes):
            yield batch[span]


def rebatch_by_group(
    batches: Batches, key_col: str, target_bytes: int = 0, max_bytes: float = np.inf
) -> Batches:
    """Rebatch rows sorted by an integer key so that each batch contains complete groups.

    Each batch holds one group or, if ``target_bytes`` is set, enough groups to reach that size.
    Only groups larger than ``max_bytes`` may be split across batches.
    """
    buffer: list[pa.RecordBatch] = []
    buffer_bytes, last_key = 0, None
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        bounds = np.append(starts, len(keys))
        for span in split_by_weight(
            np.diff(bounds) * (batch.nbytes // len(batch) + 1), max(target_bytes, 1)
        ):
            if buffer and buffer_bytes >= (
                max_bytes if keys[bounds[span.start]] == last_key else target_bytes
            ):
                output_batch = pa.concat_batches(buffer)
                buffer = []
                buffer_bytes = 0
                yield output_batch
            buffer.append(batch[bounds[span.start] : bounds[span.stop]])
            buffer_bytes += buffer[-1].nbytes
            last_key = keys[bounds[span.stop] - 1]
    if buffer:
        yield pa.concat_batches(buffer)


def aggregate_counts(
    df: DataFrame, count_func: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape integer arrays that ``count_func`` computes for each partition.

    Executors reduce the arrays block by block, so the driver collects one array, not one per task.
    """

    def serialize_blocks(blocks: Iterable[tuple[int, np.ndarray]]) -> Batches:
        for block_id, counts in blocks:
            if counts.any():
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "counts": [compress_ints(counts.astype(np.int64))],
                    }
                )

    def count_partition(batches: Batches) -> Batches:
        counts = count_func(batches).ravel()
        return serialize_blocks(
            enumerate(np.split(counts, range(_BLOCK_CELLS, len(counts), _BLOCK_CELLS)))
        )

    def sum_blocks(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, counts in zip(*batch.to_pydict().values(), strict=True):
                totals[block_id] = totals.get(block_id, 0) + decompress_ints(
                    counts, np.int64
                )
        return serialize_blocks(totals.items())

    schema = "block long, counts binary"
    partial_counts = map_batches(df, count_partition, schema).repartition("block")
    total = np.zeros(shape, np.int64)
    for block_id, counts in map_batches(partial_counts, sum_blocks, schema).collect():
        total.ravel()[block_id * _BLOCK_CELLS : (block_id + 1) * _BLOCK_CELLS] = (
            decompress_ints(counts, np.int64)
        )
    return total


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling first to group the mostly zero high bytes."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_ints(compressed: bytes, dtype: type[np.integer]) -> np.ndarray:
    """Decompress the output of ``compress_ints`` into a flat array."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return (
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()
    )


def _distribute_library(spark: SparkSession) -> None:
    if spark.sparkContext in _contexts_with_library:
        return
    root = Path(storeline.__file__).parent
    # If the package isn't a directory, it came from an archive Spark already ships to executors.
    if root.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in root.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(root.parent).as_posix(), source.read_bytes()
                )
        path = f"{resolve_output_dir(spark, None)}.zip"
        FileSystem(spark, path).create(path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
