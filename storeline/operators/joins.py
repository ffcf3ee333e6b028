"""Skew-tolerant joins that broadcast only inputs whose size has been measured."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a 64-bit key in a hash table, and the key count that caps every broadcast at 64 MB.
BYTES_PER_KEY = 32
MAX_BROADCAST_KEYS = 2_000_000

_MAX_RANGES = 256
# A key gap smaller than a Parquet page's row count would not let a scan skip any data.
_MIN_GAP = 16_384


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Build an inner or left equi-join whose skewed partitions adaptive execution can split.

    Spark splits a skewed partition only if both sides come straight from a shuffle. A side that
    was just grouped by the key needs no shuffle, which silently disables splitting. Also joining on
    the key's hash makes Spark reshuffle that side, which lets it measure the side and broadcast it
    if it turns out to be small. ``also`` is an additional SQL join condition.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    predicates = [f"{key} = {right_key}" for key, right_key in right_keys.items()]
    predicates.append(
        f"hash({', '.join(right_keys)}) = hash({', '.join(right_keys.values())})"
    )
    condition = F.expr(" AND ".join([*predicates, f"({also})"]))
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup(facts: DataFrame, dimension: DataFrame, *keys: str) -> DataFrame:
    """Left join facts to a dimension that has one row per key. Unmatched rows get nulls."""
    return skew_join(facts, dimension, keys, "left")


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` in bytes is within the broadcast limit."""
    return F.broadcast(rows) if size <= MAX_BROADCAST_KEYS * BYTES_PER_KEY else rows


class KeySet:
    """A set of integer keys, computed once and used to filter large tables.

    The keys are packed into 64-bit bitmaps, which are broadcast. If there are too many bitmaps,
    each bit represents a sufficiently large bucket of consecutive keys instead. The keys are also
    summarised as a few ``ranges``. These are pushed down to the scan, which skips the files and
    pages between them, so one very old key adds one range rather than a scan of all later keys.
    Nulls are ignored.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys.toDF("key").dropna()
        self._run_bits = 0
        bitmaps = self._packed().limit(MAX_BROADCAST_KEYS + 1).toArrow()
        if len(bitmaps) > MAX_BROADCAST_KEYS:
            min_key, max_key = self._keys.agg(F.min("key"), F.max("key")).first()
            self._run_bits = (
                (max_key - min_key) // 64 // (MAX_BROADCAST_KEYS + 1)
            ).bit_length() + 1
            bitmaps = self._packed().toArrow()
        self._bitmaps = F.broadcast(keys.sparkSession.createDataFrame(bitmaps))
        self.ranges = _bitmaps_to_ranges(
            np.sort(bitmaps["_word"].to_numpy()), 64 << self._run_bits
        )

    def narrow(self, rows: DataFrame, key: str) -> DataFrame:
        """Filter rows by key without a shuffle. False-positive keys keep all of their rows."""
        word, bit = self._place(key)
        is_set = F.expr(f"{word} = _word AND bit_get(_bits, {bit}) = 1")
        return rows.filter(_within(key, self.ranges)).join(
            self._bitmaps, is_set, "left_semi"
        )

    def restrict(self, rows: DataFrame, key: str) -> DataFrame:
        """Return exactly the rows whose key is in the set."""
        if not self._run_bits:
            return self.narrow(rows, key)
        rows = rows.filter(_within(key, self.ranges))
        return skew_join(rows, self._keys.toDF(key).distinct(), [key], "left_semi")

    def _place(self, key: str) -> tuple[str, str]:
        bucket = f"shiftright(bigint({key}), {self._run_bits})"
        return f"shiftright({bucket}, 6)", f"int({bucket} & 63)"

    def _packed(self) -> DataFrame:
        word, bit = self._place("key")
        words = self._keys.groupBy(F.expr(f"{word} AS _word"))
        return words.agg(F.expr(f"bit_or(shiftleft(1L, {bit})) AS _bits"))


def _bitmaps_to_ranges(words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Convert ascending bitmap word indexes to key ranges, splitting only at the widest gaps."""
    gaps = np.diff(words)
    widest_idx = np.argsort(gaps, kind="stable")[-_MAX_RANGES:]
    runs = np.split(
        words, np.sort(widest_idx[gaps[widest_idx] > _MIN_GAP // width]) + 1
    )
    return [
        (int(run[0]) * width, (int(run[-1]) + 1) * width - 1)
        for run in runs
        if len(run)
    ]


def _within(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    if mid := len(ranges) // 2:
        return f"({_within(key, ranges[:mid])} OR {_within(key, ranges[mid:])})"
    return (
        f"({key} >= {ranges[0][0]} AND {key} <= {ranges[0][1]})" if ranges else "false"
    )
