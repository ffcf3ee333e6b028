"""Skew-tolerant window operations that spread a hot key across multiple tasks.

A plain window sorts all of a key's rows in a single task. With ``hot`` set, these operators first
range-partition the rows into *spans* of roughly equal size, regardless of how they are distributed
over time. They process all spans in parallel, then combine them with a second window over one
summary row per span. This costs a checkpoint and extra shuffles, so ``split_hot_keys`` applies it
only to the keys that need it.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.operators.joins import BYTES_PER_KEY, broadcast_if_small, skew_join
from storeline.session import materialize

# Row count at which a key is hot. Below it, sorting in one task is faster than splitting the key.
HOT_KEY_ROWS = 200_000
# Target number of rows per task when sorting and grouping non-hot keys.
TASK_ROWS = 500_000

# SQL that merges a span's running aggregate with the aggregate of all preceding spans.
_CARRY_MERGE_SQL = {
    "max": "greatest(_within, _carried)",
    "sum": "_within + coalesce(_carried, 0)",
}
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def split_hot_keys(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply a per-key ``transform(rows, hot)`` separately to hot and non-hot integer keys.

    Detecting hot keys reads one column. The other keys are shuffled once, and every step in
    ``transform`` that groups by the key reuses that shuffle. Both paths give the same result.
    """
    hot_counts = (
        rows.groupBy(key)
        .count()
        .filter(f"count >= {HOT_KEY_ROWS} AND {key} IS NOT NULL")
    )
    hot_keys = materialize(hot_counts.select(key))
    total = rows.count()
    if hot_keys.isEmpty():
        return transform(_repartition_by_key(rows, key, total), False)
    hot_keys = broadcast_if_small(hot_keys, hot_keys.count() * BYTES_PER_KEY)
    non_hot_result = transform(
        _repartition_by_key(skew_join(rows, hot_keys, [key], "left_anti"), key, total),
        False,
    )
    return non_hot_result.unionByName(
        transform(skew_join(rows, hot_keys, [key], "left_semi"), True)
    )


def with_neighbours(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    hot: bool,
    columns: Sequence[str],
    number_as: str | None = None,
) -> DataFrame:
    """Add the structs ``previous`` and ``next``, holding the lag and lead of ``columns`` per key.

    They are null at the ends of the sequence. ``number_as`` names an optional column with each
    key's 1-based row number. The order must be unique within a key, and the key must not be null.
    """
    values, sort_key = (f"struct({', '.join(names)})" for names in (columns, order))
    window = _over_clause([key, "_span"] if hot else [key], order)
    window_exprs = [
        f"lag({values}) {window} AS previous",
        f"lead({values}) {window} AS next",
    ]
    window_exprs += [f"row_number() {window} AS {number_as}"] if number_as else []
    if not hot:
        return rows.selectExpr("*", *window_exprs)
    summary_exprs = [
        f"lag(max_by({values}, {sort_key})) {_over_clause([key], ['_span'])} AS _last_before",
        f"lead(min_by({values}, {sort_key})) {_over_clause([key], ['_span'])} AS _first_after",
        f"sum(count(*)) {_over_clause([key], ['_span'], _PRECEDING_FRAME)} AS _before",
    ]
    merge_exprs = [
        "coalesce(previous, _last_before) previous",
        "coalesce(next, _first_after) next",
    ]
    merge_exprs += (
        [f"int({number_as} + coalesce(_before, 0)) AS {number_as}"] if number_as else []
    )
    return _with_range_partitioned_windows(
        rows, [key], order, window_exprs, summary_exprs
    ).selectExpr(*rows.columns, *merge_exprs)


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: bool,
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of ``value`` per key, up to and including the current row.

    If the value is a struct that starts with the order columns, this is an as-of lookup. Keys
    must not be null.
    """
    return _with_running_aggregate(rows, keys, order, hot, "max", value, name)


def compute_floored_balance(
    movements: DataFrame, key: str, millis_col: str, hot: bool, amount: str
) -> DataFrame:
    """Return each key's final ``balance``, applying signed amounts in time order with a floor of 0.

    ``shortfall`` is the total clipped by the floor. It equals the largest deficit of the unfloored
    running sum, so no row-by-row loop is needed. Amounts in the same millisecond are netted, as if
    the positive ones came first. ``added`` and ``taken`` sum the positive and the negative amounts.
    """
    totals_by_time = movements.groupBy(key, millis_col).agg(
        F.expr(f"sum(greatest({amount}, 0)) AS added"),
        F.expr(f"-sum(least({amount}, 0)) AS taken"),
    )
    return (
        _with_running_aggregate(
            totals_by_time, [key], [millis_col], hot, "sum", "added - taken", "_level"
        )
        .groupBy(key)
        .agg(
            F.expr("sum(added) AS added"),
            F.expr("sum(taken) AS taken"),
            F.expr("greatest(-min(_level), 0) AS shortfall"),
        )
        .withColumn("balance", F.expr("added - taken + shortfall"))
    )


def _repartition_by_key(rows: DataFrame, key: str, total: int) -> DataFrame:
    """Repartition up to ``total`` rows by key, scaling the partition count with the row count.

    Adaptive execution sizes partitions by compressed bytes, and would give one task many millions
    of narrow rows.
    """
    if total <= TASK_ROWS:
        return rows.repartition(key)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(total / TASK_ROWS), cores), key)


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: bool,
    agg_func: str,
    value: str,
    name: str,
) -> DataFrame:
    aggregate = f"{agg_func}({value})"
    if not hot:
        return rows.selectExpr(
            "*", f"{aggregate} {_over_clause(keys, order, _CUMULATIVE_FRAME)} AS {name}"
        )
    summary_expr = f"{agg_func}({aggregate}) {_over_clause(keys, ['_span'], _PRECEDING_FRAME)} AS _carried"
    window_expr = f"{aggregate} {_over_clause([*keys, '_span'], order, _CUMULATIVE_FRAME)} AS _within"
    windowed = _with_range_partitioned_windows(
        rows, keys, order, [window_expr], [summary_expr]
    )
    return windowed.selectExpr(*rows.columns, f"{_CARRY_MERGE_SQL[agg_func]} AS {name}")


def _with_range_partitioned_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_exprs: Sequence[str],
    summary_exprs: Sequence[str],
) -> DataFrame:
    """Add ``window_exprs`` within each ``_span`` and ``summary_exprs`` across per-span aggregates.

    Range boundaries are sampled, so the checkpoint is needed for both to see the same spans. The
    partition count is explicit so that adaptive execution doesn't coalesce the spans.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.repartitionByRange(num_partitions, *keys, *order)
    checkpointed = materialize(partitioned.withColumn("_span", F.spark_partition_id()))
    span_keys = [*keys, "_span"]
    summaries = checkpointed.groupBy(span_keys).agg(*map(F.expr, summary_exprs))
    return (
        checkpointed.repartition(num_partitions, *span_keys)
        .selectExpr("*", *window_exprs)
        .join(summaries, span_keys)
    )


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"
