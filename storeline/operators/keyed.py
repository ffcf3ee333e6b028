"""Deduplication by key, insert-if-absent, running totals and snapshot diffs."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the entire first row according to the SQL ``order`` expressions.

    Spark runs ``row_number() = 1`` as a group limit on both sides of the shuffle: each task emits
    one row per key, so a hot key is reduced before it is shuffled. Unlike ``max_by`` over a struct,
    this form lets unused columns be pruned from the scan.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def last_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the ``order`` columns."""
    return first_per_key(df, keys, *[f"{column} DESC" for column in order])


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``. Incoming keys must be unique."""
    existing_keys = existing.select(*keys).distinct()
    return incoming.join(existing_keys, list(keys), "left_anti").select(
        incoming.columns
    )


def compute_net_totals(amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed amounts (all non-key columns) per key, dropping keys whose sums are all zero."""
    measures = [field for field in amounts.schema if field.name not in keys]
    sums = [
        F.sum(measure.name).cast(measure.dataType).alias(measure.name)
        for measure in measures
    ]
    any_nonzero = reduce(or_, [F.col(measure.name) != 0 for measure in measures])
    return amounts.groupBy(*keys).agg(*sums).filter(any_nonzero)


def compute_net_change(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the delta per key: the totals of ``after`` minus the totals of ``before``."""
    negated = [F.col(name) if name in keys else -F.col(name) for name in after.columns]
    return compute_net_totals(after.union(before.select(negated)), keys)


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the change (CDC) records between two snapshots of a keyed table.

    ``op`` is ``c``, ``u`` or ``d``. Records hold the new values, or the old ones for a delete, and
    ``changed_columns`` lists the columns that an update changed.
    """
    value_cols = [name for name in after.columns if name != key]
    paired = before.select(key, F.struct(*value_cols).alias("before")).join(
        after.select(key, F.struct(*value_cols).alias("after")), key, "full"
    )
    return diff_pairs(paired, key)


def diff_pairs(paired: DataFrame, key: str) -> DataFrame:
    """Like ``diff_snapshots``, for rows already paired as ``before`` and ``after`` structs."""
    value_cols = paired.schema["after"].dataType.names
    before, after = F.col("before"), F.col("after")
    op = F.when(before.isNull(), "c").when(after.isNull(), "d").otherwise("u")
    changed = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(value_cols)
    ]
    row_image = F.coalesce(after, before)
    return paired.filter(~before.eqNullSafe(after)).select(
        key,
        op.alias("op"),
        *[row_image[name].alias(name) for name in value_cols],
        F.when(op == "u", F.array_compact(F.array(*changed)))
        .otherwise(F.array())
        .alias("changed_columns"),
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
