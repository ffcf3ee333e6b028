"""Metrics layer that runs chart queries against a single metric registry.

An *explore* is a warehouse view whose columns are its dimensions. Date and timestamp columns also
support day, week, month, quarter and year grains (``order_created_date_month``). Field ids have
the form ``<explore>_<field>``. A query reads only the tables required by the fields it uses.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from storeline.functions.times import parse_instant, utc_date
from storeline.operators.keyed import first_per_key
from storeline.operators.ranking import SortKey, sort_rows
from storeline.plans import sales
from storeline.plans.campaigns import CAMPAIGN_COLUMNS
from storeline.plans.marts import VIEWS
from storeline.plans.store import Store

DEFAULT_LIMIT = 500
TIME_GRAINS = ("day", "week", "month", "quarter", "year")


class Metric(NamedTuple):
    """A metric defined by a SQL aggregate expression.

    Order line metrics use the measures from ``sales.aggregate_lines`` and list any other required
    columns in ``needs``. In their SQL, ``{orders}`` is a placeholder for the distinct order count
    and ``{budget}`` for the total budget of the group's campaigns.
    """

    sql: str
    needs: tuple[str, ...] = ()


_ATTRIBUTED_REVENUE_SQL = "coalesce(sum(_revenue) FILTER (WHERE in_campaign), 0)"
_ORGANIC_REVENUE_SQL = "coalesce(sum(_revenue) FILTER (WHERE NOT in_campaign), 0)"
_LINE_METRICS = {
    "order_count": Metric("{orders}", ("order_id",)),
    "unique_customers": Metric("count(DISTINCT customer_id)", ("customer_id",)),
    "line_count": Metric("coalesce(sum(_lines), 0)"),
    "units_sold": Metric("sum(_units)"),
    "total_revenue": Metric("sum(_revenue)"),
    "average_order_value": Metric(
        "try_divide(double(sum(_revenue)), {orders})", ("order_id",)
    ),
}
METRICS = {
    "orders_enriched": _LINE_METRICS,
    "customers_clean": {
        "customer_count": Metric("count(*)"),
        "buying_customers": Metric("count_if(has_ordered = 1)"),
        "total_lifetime_revenue": Metric("sum(lifetime_revenue_eur)"),
    },
    "products_catalog": {
        "product_count": Metric("count(*)"),
        "total_inventory_units": Metric("sum(inventory_units)"),
        "total_gross_revenue": Metric("sum(gross_revenue_eur)"),
    },
    "orders_with_campaign": {
        **_LINE_METRICS,
        "attributed_revenue_eur": Metric(_ATTRIBUTED_REVENUE_SQL, ("in_campaign",)),
        "organic_revenue_eur": Metric(_ORGANIC_REVENUE_SQL, ("in_campaign",)),
        "campaign_roi": Metric(
            f"try_divide(double({_ATTRIBUTED_REVENUE_SQL}), {{budget}})",
            ("in_campaign",),
        ),
    },
}
# Columns available in each explore built on order lines.
_LINE_EXPLORES = {
    "orders_enriched": {*sales.ENRICHED_COLUMNS},
    "orders_with_campaign": {*sales.ENRICHED_COLUMNS, *CAMPAIGN_COLUMNS},
}
# A budget repeats on every line of its campaign but must be counted once. Groups that span
# campaigns deduplicate budgets with collect_set; single-campaign groups can skip that step.
_SINGLE_CAMPAIGN_BUDGET_SQL = "max(campaign_budget_eur)"
_MULTI_CAMPAIGN_BUDGET_SQL = """aggregate(
    collect_set(struct(campaign_id, campaign_budget_eur)) FILTER (WHERE in_campaign),
    0D, (total, campaign) -> total + campaign.campaign_budget_eur)"""


def _match_any(predicate: Callable[[Column, object], Column]) -> Callable[..., Column]:
    return lambda field, *values: reduce(
        or_, [predicate(field, v) for v in values], F.lit(False)
    )


OPERATORS: dict[str, Callable[..., Column]] = {
    "equals": lambda field, *values: field.isin(*values),
    "notEquals": lambda field, *values: field.isNull() | ~field.isin(*values),
    "isNull": lambda field: field.isNull(),
    "notNull": lambda field: field.isNotNull(),
    "startsWith": _match_any(lambda field, text: field.startswith(text)),
    "endsWith": _match_any(lambda field, text: field.endswith(text)),
    "include": _match_any(lambda field, text: field.contains(text)),
    "lessThan": lambda field, bound: field < bound,
    "lessThanOrEqual": lambda field, bound: field <= bound,
    "greaterThan": lambda field, bound: field > bound,
    "greaterThanOrEqual": lambda field, bound: field >= bound,
    "inBetween": lambda field, low, high: field.between(low, high),
}


@dataclass(frozen=True)
class Filter:
    """A condition on a dimension (applied to rows) or on a metric (applied to groups)."""

    field: str
    operator: str
    values: Sequence[object] = ()

    def test(self, column: Column, is_timestamp: bool = False) -> Column:
        """Build the filter predicate. Timestamp operands are ISO strings and default to UTC."""
        if self.operator not in OPERATORS:
            raise ValueError(f"unknown filter operator {self.operator!r}")
        operands = map(parse_instant, self.values) if is_timestamp else self.values
        return OPERATORS[self.operator](column, *operands)


@dataclass(frozen=True)
class MetricQuery:
    """A chart query whose field names omit the explore prefix.

    Without dimensions the result is one row; without metrics it is the distinct dimension rows.
    Dimensions break sort ties, so limits are deterministic. ``total`` appends a grand total row
    that ignores the limit. ``pivot`` names a dimension to pivot into series.
    """

    explore: str
    dimensions: Sequence[str] = ()
    metrics: Sequence[str] = ()
    filters: Sequence[Filter] = ()
    sorts: Sequence[SortKey] = ()
    limit: int | None = None
    total: bool = False
    pivot: str | None = None

    def __post_init__(self) -> None:
        if self.explore not in METRICS:
            raise ValueError(f"unknown explore {self.explore!r}")
        selected = [*self.dimensions, *self.metrics]
        if not selected or len(set(selected)) < len(selected):
            raise ValueError("a query selects at least one field, and each only once")
        for metric in self.metrics:
            if metric not in METRICS[self.explore]:
                raise ValueError(f"unknown metric {self.field_id(metric)!r}")
        for key in self.sorts:
            if key.field not in selected:
                raise ValueError(
                    f"can't sort by {self.field_id(key.field)!r}: it isn't selected"
                )
        if self.pivot is not None and self.pivot not in self.dimensions:
            raise ValueError(
                f"can't pivot on {self.field_id(self.pivot)!r}: it isn't selected"
            )
        if (self.total or self.pivot) and not self.metrics:
            raise ValueError("a total row or a pivot needs metrics")

    @classmethod
    def from_spec(cls, spec: Mapping) -> "MetricQuery":
        """Parse a saved chart specification that uses field ids. See the README for the format."""
        explore = spec.get("exploreName")
        if explore not in METRICS:
            raise ValueError(f"unknown explore {explore!r}")

        def strip_prefix(field_id: str) -> str:
            if not field_id.startswith(f"{explore}_"):
                raise ValueError(f"unknown field {field_id!r} in explore {explore!r}")
            return field_id.removeprefix(f"{explore}_")

        return cls(
            explore,
            [strip_prefix(field_id) for field_id in spec.get("dimensions") or ()],
            [strip_prefix(field_id) for field_id in spec.get("metrics") or ()],
            [
                Filter(
                    strip_prefix(rule["fieldId"]),
                    rule["operator"],
                    rule.get("values", ()),
                )
                for rule in spec.get("filters") or ()
            ],
            [
                SortKey(strip_prefix(key["fieldId"]), key.get("descending", False))
                for key in spec.get("sorts") or ()
            ],
            spec.get("limit", DEFAULT_LIMIT),
            bool(spec.get("total")),
            strip_prefix(spec["pivot"]) if spec.get("pivot") else None,
        )

    def field_id(self, name: str) -> str:
        """Return the explore-prefixed field id used in chart specifications."""
        return f"{self.explore}_{name}"

    @property
    def row_filters(self) -> list[Filter]:
        """Dimension filters, applied to rows before grouping."""
        return [
            rule for rule in self.filters if rule.field not in METRICS[self.explore]
        ]

    @property
    def group_filters(self) -> list[Filter]:
        """Metric filters, applied after aggregation."""
        return [rule for rule in self.filters if rule.field in METRICS[self.explore]]

    @property
    def used_metrics(self) -> dict[str, Metric]:
        """Metrics that are selected or referenced by a filter."""
        names = [*self.metrics, *[rule.field for rule in self.group_filters]]
        return {name: METRICS[self.explore][name] for name in names}

    @property
    def used_columns(self) -> set[str]:
        """Explore columns required by the dimensions, filters and metrics."""
        fields = [*self.dimensions, *[rule.field for rule in self.row_filters]]
        required = {
            column for metric in self.used_metrics.values() for column in metric.needs
        }
        return required | {_parse_dimension(name)[0] for name in fields}


def run_query(store: Store, query: MetricQuery) -> DataFrame:
    """Compute the query's dimensions and metrics, keeping monetary values exact.

    The total row is flagged by ``is_total``. A pivot returns one row per combination of the other
    dimensions, with a ``series`` array of the observed pivot values and their metrics.
    """
    if not query.total:
        result = _sort_and_limit(_aggregate_groups(store, query), query)
    elif not query.dimensions:
        result = _aggregate_groups(store, query).selectExpr("true AS is_total", "*")
    else:
        result = _aggregate_with_total(store, query)
        if query.limit is not None:
            result = _sort_and_limit(result.filter("NOT is_total"), query).union(
                result.filter("is_total")
            )
        if query.sorts:
            result = sort_rows(
                result,
                [SortKey("is_total"), *query.sorts, *map(SortKey, query.dimensions)],
            )
    if query.pivot is None:
        return result
    series_columns = [query.pivot, *query.metrics]
    series = F.sort_array(F.collect_list(F.struct(*series_columns))).alias("series")
    pivoted = result.groupBy(result.drop(*series_columns).columns).agg(series)
    return sort_rows(
        pivoted, [key for key in query.sorts if key.field not in series_columns]
    )


def _aggregate_groups(store: Store, query: MetricQuery) -> DataFrame:
    df = _load_filtered_rows(store, query)
    metrics = _build_metric_columns(query, query.dimensions)
    if metrics:
        groups = _filter_groups(df.groupBy(*query.dimensions).agg(*metrics), query)
    else:
        groups = df.select(*query.dimensions).distinct()
    return groups.select(*query.dimensions, *query.metrics)


def _aggregate_with_total(store: Store, query: MetricQuery) -> DataFrame:
    """Aggregate by the query's dimensions and add a grand total row.

    The total is computed from the input rows in the same pass rather than by summing groups, so
    distinct counts and ratios stay correct. It is returned even when the input is empty.
    """
    df = _load_filtered_rows(store, query)
    metrics = _build_metric_columns(query, ())
    dimensions = list(query.dimensions)
    groups = df.groupingSets([dimensions, []], *dimensions).agg(
        (F.grouping_id() != 0).alias("is_total"), *metrics, F.lit(0).alias("_fallback")
    )
    fallback_total = df.limit(0).agg(
        F.lit(True).alias("is_total"), *metrics, F.lit(1).alias("_fallback")
    )
    combined = groups.unionByName(fallback_total, allowMissingColumns=True)
    result = _filter_groups(
        first_per_key(combined, ["is_total", *dimensions], "_fallback"), query
    )
    return result.select("is_total", *dimensions, *query.metrics)


def with_share(df: DataFrame, metric: str) -> DataFrame:
    """Add ``share_pct``, each row's percentage of the metric's sum over all rows."""
    total = df.agg(F.sum(metric)).scalar()
    return df.withColumn("share_pct", F.try_divide(F.col(metric) * 100.0, total))


def pivot(
    df: DataFrame,
    index: str,
    dimension: str,
    metric: str,
    series: Mapping[str, str],
    other_column: str,
) -> DataFrame:
    """Pivot an additive metric into one column per dimension value listed in ``series``.

    All remaining values are summed into ``other_column``, and empty cells are 0.
    """
    column = F.col(dimension)
    conditions = {name: column == value for value, name in series.items()}
    conditions[other_column] = column.isNull() | ~column.isin(*series)
    aggregates = [
        F.sum(F.when(condition, F.col(metric)).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(index).agg(*aggregates)


def _parse_dimension(dimension: str) -> tuple[str, str | None]:
    column, _, grain = dimension.rpartition("_")
    return (column, grain) if grain in TIME_GRAINS else (dimension, None)


def _load_filtered_rows(store: Store, query: MetricQuery) -> DataFrame:
    if query.explore in _LINE_EXPLORES:
        df = sales.aggregate_lines(
            store, query.used_columns & _LINE_EXPLORES[query.explore]
        )
    else:
        df = VIEWS[query.explore](store)
    types = {field.name: field.dataType for field in df.schema if field.name[0] != "_"}

    def resolve_dimension(name: str) -> Column:
        if name in types:
            return F.col(name)
        column, grain = _parse_dimension(name)
        if not isinstance(types.get(column), DateType | TimestampType):
            raise ValueError(f"unknown dimension {query.field_id(name)!r}")
        day = F.col(column) if isinstance(types[column], DateType) else utc_date(column)
        return day if grain == "day" else F.trunc(day, grain)

    for rule in query.row_filters:
        is_timestamp = isinstance(types.get(rule.field), TimestampType)
        df = df.filter(rule.test(resolve_dimension(rule.field), is_timestamp))
    derived = [name for name in query.dimensions if name not in types]
    return df.withColumns({name: resolve_dimension(name) for name in derived})


def _build_metric_columns(
    query: MetricQuery, always_grouped_by: Sequence[str]
) -> list[Column]:
    """Build the cheapest exact expression for each used metric, given the grain and grouping."""
    per_campaign = {"campaign_id", "campaign_name"} & set(always_grouped_by)
    per_order = sales.is_order_grain(query.used_columns)
    placeholders = {
        "budget": (
            _SINGLE_CAMPAIGN_BUDGET_SQL if per_campaign else _MULTI_CAMPAIGN_BUDGET_SQL
        ),
        "orders": "count(order_id)" if per_order else "count(DISTINCT order_id)",
    }
    metrics = query.used_metrics.items()
    return [
        F.expr(f"{metric.sql.format(**placeholders)} AS {name}")
        for name, metric in metrics
    ]


def _filter_groups(groups: DataFrame, query: MetricQuery) -> DataFrame:
    for rule in query.group_filters:
        groups = groups.filter(rule.test(F.col(rule.field)))
    return groups


def _sort_and_limit(df: DataFrame, query: MetricQuery) -> DataFrame:
    if not query.sorts and query.limit is None:
        return df
    return sort_rows(df, [*query.sorts, *map(SortKey, query.dimensions)], query.limit)
