"""Export a dashboard refresh as JSON documents for the browser."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField

from storeline.operators.keyed import union_all
from storeline.operators.ranking import SortKey, sort_rows
from storeline.plans import dashboard
from storeline.plans.store import Store
from storeline.session import run_concurrently, materialize
from storeline.sources.table import Table

# Inclusive (min, max) bounds for each numeric request parameter.
PARAMETER_RANGES = {
    "days": (1, 365),
    "limit": (1, 100),
    "hours": (1, 720),
    "bucket_seconds": (10, 3600),
    "feed_limit": (1, 200),
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True)
class Refresh:
    """Refresh parameters. ``region`` filters the rankings, ``series_region`` the time series."""

    as_of: datetime
    region: str = "EMEA"
    series_region: str = ""
    days: int = 30
    limit: int = 10
    hours: int = 24
    bucket_seconds: int = 60
    feed_limit: int = 25

    @classmethod
    def from_request(cls, as_of: datetime, request: Mapping[str, object]) -> "Refresh":
        """Parse untrusted parameters, using defaults for invalid values and clamping numbers."""
        params = {
            name: request[name]
            for name in ("region", "series_region")
            if isinstance(request.get(name), str)
        }
        for name, (min_value, max_value) in PARAMETER_RANGES.items():
            try:
                params[name] = min(
                    max(int(float(request.get(name))), min_value), max_value
                )
            except (TypeError, ValueError, OverflowError):
                continue
        return cls(as_of, **params)


def build_panel_documents(store: Store, refresh: Refresh) -> DataFrame:
    """Return one row per ``panel``, with its parameters and sorted rows as JSON in ``value``."""
    as_of = refresh.as_of
    since = as_of - timedelta(hours=refresh.hours)

    def load_product_sales() -> DataFrame:
        start = as_of - timedelta(days=refresh.days)
        return materialize(dashboard.product_sales(store, start, refresh.region))

    sales_df, totals_df, recent_df, feed_df = run_concurrently(
        store.spark,
        load_product_sales,
        lambda: materialize(dashboard.table_totals(store)),
        partial(dashboard.recent_orders, store, since),
        partial(dashboard.live_orders, store, refresh.feed_limit),
    )
    series_df = recent_df.filter(
        F.coalesce("region", F.lit("")).startswith(refresh.series_region)
    )
    ranking_params = {
        "region": refresh.region,
        "days": refresh.days,
        "limit": refresh.limit,
    }

    def build_panel(
        panel: str, df: DataFrame, sort_keys: Sequence[SortKey], **params
    ) -> DataFrame:
        metadata = {"panel": panel, "as_of": as_of.isoformat(), "parameters": params}
        return df.agg(
            F.lit(panel).alias("panel"),
            _collect_as_json(df, sort_keys, metadata).alias("value"),
        )

    def build_top_products_panel(panel: str, sort_keys: Sequence[SortKey]) -> DataFrame:
        return build_panel(
            panel,
            sort_rows(sales_df, sort_keys, refresh.limit),
            sort_keys,
            **ranking_params,
        )

    return union_all(
        [
            build_panel("table_totals", totals_df, ()),
            build_top_products_panel("top_products_by_units", dashboard.BY_UNITS),
            build_top_products_panel("top_products_by_revenue", dashboard.BY_REVENUE),
            build_panel(
                "orders_timeseries",
                dashboard.orders_timeseries(series_df, refresh.bucket_seconds),
                dashboard.BY_BUCKET,
                hours=refresh.hours,
                bucket_seconds=refresh.bucket_seconds,
                region=refresh.series_region,
            ),
            build_panel(
                "regions_summary",
                dashboard.regions_summary(recent_df),
                dashboard.BY_REGION_ORDER_COUNT,
                hours=refresh.hours,
            ),
            build_panel(
                "live_orders",
                feed_df,
                dashboard.NEWEST_ORDER_FIRST,
                limit=refresh.feed_limit,
            ),
        ]
    )


def export_panels(store: Store, refresh: Refresh, path: str) -> DataFrame:
    """Atomically overwrite all six panel documents and return the stored result."""
    documents_df = build_panel_documents(store, refresh)
    return Table(store.spark, path, file_format="text").replace(
        documents_df, partition_by=["panel"]
    )


def flatten_documents(documents_df: DataFrame) -> DataFrame:
    """Flatten exported documents to one row per panel, row ``position`` and ``field``."""
    rows_col = F.from_json("value", "rows array<map<string, string>>")["rows"]
    return documents_df.select("panel", F.posexplode(rows_col)).selectExpr(
        "panel", "pos + 1 AS position", "explode(col) AS (field, value)"
    )


def _collect_as_json(
    df: DataFrame, sort_keys: Sequence[SortKey], metadata: Mapping[str, object]
) -> Column:
    """Aggregate ``metadata`` and a panel's pre-aggregated rows into a single JSON object."""
    fields_sql = ", ".join(_to_json_safe_sql(field) for field in df.schema)
    options_sql = ", ".join(
        f"'{name}', '{value}'" for name, value in _JSON_OPTIONS.items()
    )
    order_sql = (
        f"WITHIN GROUP (ORDER BY {', '.join(key.sql for key in sort_keys)})"
        if sort_keys
        else ""
    )
    rows_json = F.expr(
        f"listagg(to_json(struct({fields_sql}), map({options_sql})), ',') {order_sql}"
    )
    json_prefix = json.dumps(metadata).removesuffix("}") + ', "rows": ['
    return F.concat_ws("", F.lit(json_prefix), rows_json, F.lit("]}"))


def _to_json_safe_sql(field: StructField) -> str:
    """Cast longs and decimals to strings, as browsers lose precision parsing them as doubles."""
    needs_cast = isinstance(field.dataType, LongType | DecimalType)
    return f"string({field.name}) AS {field.name}" if needs_cast else field.name
