"""Time series of order metrics that stay exact under updates and deletes.

A windowed streaming aggregation can't retract values. Instead, each micro-batch retracts its orders'
previous contributions and adds their current ones, so only the affected buckets change.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.functions.money import MONEY_SUM_TYPE
from storeline.functions.times import bucket_start, sliding_window_ends
from storeline.operators.keyed import compute_net_change, compute_net_totals
from storeline.plans.store import (
    live,
    get_latest_typed_versions,
    get_state_table,
    compute_state_transition,
)
from storeline.sources.schemas import ORDERS
from storeline.sources.table import Table
from storeline.streaming.runner import TriggerConfig, start_foreach_batch


@dataclass(frozen=True)
class Series:
    """A persisted sum over non-deleted orders. ``amounts`` maps each order to its keys and measures."""

    name: str
    schema: str
    keys: tuple[str, ...]
    amounts: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, output_dir: str) -> Table:
        merge_deltas = partial(compute_net_totals, keys=self.keys)
        return Table(
            spark,
            f"{output_dir}/{self.name}/totals",
            schema=self.schema,
            fold=merge_deltas,
        )


def revenue_per_bucket(seconds: int) -> Series:
    """Define order count and revenue per tumbling window. ``priced`` counts non-null order totals."""

    def compute_measures(orders: DataFrame) -> DataFrame:
        return orders.withColumn(
            "bucket_at", bucket_start("created_at", seconds)
        ).selectExpr(
            "bucket_at",
            "1L AS orders",
            "bigint(total IS NOT NULL) AS priced",
            f"CAST(coalesce(total, 0) AS {MONEY_SUM_TYPE}) AS revenue",
        )

    schema = (
        f"bucket_at timestamp, orders bigint, priced bigint, revenue {MONEY_SUM_TYPE}"
    )
    return Series(f"revenue_per_{seconds}s", schema, ("bucket_at",), compute_measures)


def sliding_region_counts(minutes: int) -> Series:
    """Define order counts per region over a window of ``minutes`` that slides every minute."""

    def compute_measures(orders: DataFrame) -> DataFrame:
        window_ends = sliding_window_ends("created_at", minutes * 60, 60)
        return orders.select(
            F.explode(window_ends).alias("window_end"), "region", F.expr("1L AS orders")
        )

    schema = "window_end timestamp, region string, orders bigint"
    return Series(
        f"regions_last_{minutes}m", schema, ("window_end", "region"), compute_measures
    )


def maintain_series(
    order_changes: DataFrame, series: Series, output_dir: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Incrementally update a series and its order state under ``output_dir``."""
    spark = order_changes.sparkSession
    state = get_state_table(spark, f"{output_dir}/{series.name}", ORDERS)
    totals = series.table(spark, output_dir)

    def compute_measures(versions: DataFrame) -> DataFrame:
        return series.amounts(live(versions).filter("created_at IS NOT NULL"))

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        if state.holds(batch_id):
            return
        # Commit the state last so that a replay of this batch still reads the previous values.
        with state.appending(
            get_latest_typed_versions(batch, ORDERS), batch_id
        ) as updates:
            before, after = compute_state_transition(state, updates)
            totals.append(
                compute_net_change(
                    compute_measures(before), compute_measures(after), series.keys
                ),
                batch_id,
            )

    return start_foreach_batch(
        order_changes, process_batch, f"{output_dir}/checkpoints/{series.name}", trigger
    )
