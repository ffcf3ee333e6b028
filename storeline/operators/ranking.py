"""Sorting and ranking for reports. Nulls always sort last, regardless of direction."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class SortKey(NamedTuple):
    """A sort column and its direction."""

    field: str
    descending: bool = False

    @property
    def column(self) -> Column:
        return (
            F.desc_nulls_last(self.field)
            if self.descending
            else F.asc_nulls_last(self.field)
        )

    @property
    def sql(self) -> str:
        return f"`{self.field}` {'DESC' if self.descending else 'ASC'} NULLS LAST"


def sort_rows(
    df: DataFrame, order: Sequence[SortKey], limit: int | None = None
) -> DataFrame:
    """Sort rows. With a limit, each task keeps only its local top N, avoiding a full shuffle."""
    df = df.orderBy([key.column for key in order]) if order else df
    return df if limit is None else df.limit(limit)


def rank_top_n(df: DataFrame, order: Sequence[SortKey], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``, assigned after the limit."""
    position = F.row_number().over(Window.orderBy([key.column for key in order]))
    return sort_rows(df, order, limit).select(position.alias("position"), "*")
