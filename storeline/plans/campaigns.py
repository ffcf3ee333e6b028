"""Marketing campaign attribution for orders.

A campaign covers orders placed in its market between its start and end dates, inclusive. An order's
market is its region up to the first dash. If several campaigns cover an order, it is attributed to
the one that started last, with ties broken by the smallest id.

Campaigns overlap, so a direct join would fan out the orders. Overlaps are resolved on the campaign
side instead: each market's calendar is split into disjoint date *intervals* during which the same
campaigns are active, so an order matches at most one interval.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.joins import broadcast_if_small

# The markets that a campaign with the region GLOBAL runs in.
GLOBAL_MARKETS = ("EMEA", "AMER", "APAC", "LATAM")

CAMPAIGN_FIELDS = (
    "id",
    "name",
    "channel",
    "region",
    "country",
    "discount_pct",
    "budget_eur",
    "target_revenue_eur",
    "status",
    "start_date",
    "end_date",
    "description",
)
_DETAIL_COLUMNS = [f"campaign_{name}" for name in CAMPAIGN_FIELDS]
CAMPAIGN_COLUMNS = (*_DETAIL_COLUMNS, "in_campaign")

_INTERVAL_COLUMNS = ("_market", "_period", "_from", "_until")
_DAYS_TO_HORIZON = (date(2100, 1, 1) - date(1970, 1, 1)).days


def region_to_market(region: Column | str) -> Column:
    """Return the market of a sales region, e.g. ``EMEA`` for ``EMEA-WEST``."""
    return F.substring_index(region, "-", 1)


def regions_sql(
    campaigns_table: str, field_names: Sequence[str] = CAMPAIGN_FIELDS[1:]
) -> str:
    """Build SQL that explodes campaigns into one row per campaign and ``match_region``."""
    fields = ", ".join(f"{name} AS campaign_{name}" for name in field_names)
    markets = f"explode(IF(region = 'GLOBAL', array{GLOBAL_MARKETS}, array(region)))"
    return f"SELECT id AS campaign_id, {markets} AS match_region, {fields} FROM {campaigns_table}"


def attribution_sql(
    source_table: str, regions_table: str, region_col: str, date_col: str
) -> str:
    """Build the SQL form of ``with_campaign``. ``regions_table`` holds ``regions_sql`` output."""
    return f"""SELECT line.*, {", ".join(_DETAIL_COLUMNS)}, campaign_id IS NOT NULL AS in_campaign
        FROM {source_table} AS line LEFT JOIN ({_intervals_sql(regions_table)}) ON {_interval_join_condition(region_col, date_col)}"""


def with_campaign(
    df: DataFrame, campaigns: DataFrame, region_col: str, date_col: str
) -> DataFrame:
    """Add the ``CAMPAIGN_COLUMNS`` of the campaign that each row is attributed to, if any."""
    attributed = _join_campaign_intervals(
        df, campaigns, _DETAIL_COLUMNS, region_col, date_col
    )
    return attributed.withColumn("in_campaign", F.isnotnull("campaign_id"))


def with_covering_campaigns(
    df: DataFrame, campaigns: DataFrame, region_col: str, date_col: str
) -> DataFrame:
    """Add ``covering``: the ids of all campaigns that cover each row, in ascending order."""
    joined = _join_campaign_intervals(df, campaigns, ["covering"], region_col, date_col)
    return joined.withColumn(
        "covering", F.expr("coalesce(sort_array(covering), array())")
    )


def _join_campaign_intervals(
    df: DataFrame,
    campaigns: DataFrame,
    columns: list[str],
    region_col: str,
    date_col: str,
) -> DataFrame:
    """Left join campaign intervals, broadcast if small because the join key has low cardinality."""
    field_names = [
        n
        for n in CAMPAIGN_FIELDS[1:]
        if f"campaign_{n}" in columns or n.endswith("_date")
    ]
    query = _intervals_sql(f"({regions_sql('{campaigns}', field_names)})")
    intervals = campaigns.sparkSession.sql(query, campaigns=campaigns).select(
        *_INTERVAL_COLUMNS, *columns
    )
    size_bytes = intervals.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    joined = df.join(
        broadcast_if_small(intervals, size_bytes),
        F.expr(_interval_join_condition(region_col, date_col)),
        "left",
    )
    return joined.drop(*_INTERVAL_COLUMNS)


def _interval_join_condition(region_col: str, date_col: str) -> str:
    """Build the range join condition. Market and period keys limit each row to a few intervals."""
    return f"""substring_index({region_col}, '-', 1) = _market AND {_period_sql(date_col)} = _period
        AND unix_date({date_col}) >= _from AND unix_date({date_col}) < _until"""


def _period_sql(date_col: str) -> str:
    """Build SQL that buckets a date into a 32-day period.

    Out-of-range dates are clamped to the first or last period, so even an open-ended campaign
    spans fewer than 1,500 periods.
    """
    return (
        f"shiftright(least(greatest(unix_date({date_col}), 0), {_DAYS_TO_HORIZON}), 5)"
    )


def _intervals_sql(regions_table: str) -> str:
    """Build SQL for the campaign intervals ``[_from, _until)``, in epoch days.

    Each interval includes the ids of its active campaigns and the attributed campaign's columns.
    """
    start = "campaign_start_date"
    end = "campaign_end_date"
    return f"""FROM {regions_table}
        |> WHERE {start} <= {end}
        |> SELECT match_region AS _market,
            explode(sequence({_period_sql(start)}, {_period_sql(end)})) AS _period,
            struct(-unix_date({start}) AS age, campaign_id AS id,
                unix_date({start}) AS begins, unix_date({end}) + 1 AS ends) AS run
        |> AGGREGATE sort_array(collect_list(run)) AS runs GROUP BY _market, _period
        |> EXTEND sort_array(array_union(runs.begins, runs.ends)) AS borders
        |> SELECT *, posexplode(borders) AS (place, _from)
        |> SELECT _market, _period, _from, get(borders, place + 1) AS _until,
            filter(runs, run -> run.begins <= _from AND _from < run.ends).id AS covering
        |> JOIN {regions_table} ON campaign_id = get(covering, 0) AND match_region = _market"""
