"""Build the store's current state from flattened change data capture (CDC) records.

Each change is a *version* of a source row. Versions of an id are ordered by commit time, then by
log offset. Deletes are versions too, so they are filtered out only after the latest version is
selected. Filtering them first would restore deleted rows.
"""

from collections.abc import Callable
from copy import copy
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.money import parse_money
from storeline.functions.times import parse_timestamp
from storeline.operators.joins import KeySet
from storeline.operators.keyed import last_per_key
from storeline.settings import STATE_DIR_KEY, setting
from storeline.sources.federated import read_campaigns
from storeline.sources.files import read_input
from storeline.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, StoreTable
from storeline.sources.table import Table

VERSION_ORDER = ("version_ms", "log_offset")


def to_versions(changes: DataFrame) -> DataFrame:
    """Replace the CDC metadata columns with ``op``, ``version_ms`` and a boolean ``deleted``."""
    return changes.selectExpr(
        "* EXCEPT (__op, __source_ts_ms, __deleted)",
        "__op AS op",
        "__source_ts_ms AS version_ms",
        "NOT __deleted <=> 'false' AS deleted",
    )


def parse_columns(table: StoreTable, prefix: str = "") -> dict[str, Column]:
    """Build a parse expression per money and timestamp column. Unparseable values become null.

    ``prefix`` is the path to the columns when they are nested in a struct.
    """
    return {
        name: (
            parse_timestamp(prefix + name)
            if dtype == "timestamp"
            else parse_money(prefix + name, dtype)
        )
        for name, dtype in table.text_coded.items()
    }


def cast_columns(df: DataFrame, table: StoreTable) -> DataFrame:
    """Cast string-encoded money and timestamp columns to their declared types."""
    return df.withColumns(parse_columns(table))


def cast_with_error_count(df: DataFrame, table: StoreTable) -> DataFrame:
    """Apply ``cast_columns`` and count each row's unparseable non-null values in ``bad_values``."""
    non_null_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name in table.text_coded
    )
    parsed = cast_columns(
        df.withColumn("bad_values", F.expr(non_null_count_sql)), table
    )
    return parsed.withColumn(
        "bad_values", F.expr(f"bad_values - ({non_null_count_sql})")
    )


def has_unparseable_value(table: StoreTable) -> Column:
    """Build a predicate matching raw changes with an unparseable money or timestamp value."""
    failures = [
        F.isnotnull(name) & value.isNull()
        for name, value in parse_columns(table).items()
    ]
    return reduce(or_, failures)


def newest(versions: DataFrame) -> DataFrame:
    """Return the latest version of each id, which may be a delete."""
    return last_per_key(versions, ["id"], *VERSION_ORDER)


def get_latest_typed_versions(changes: DataFrame, table: StoreTable) -> DataFrame:
    """Return the latest typed version of each id. Superseded changes are never parsed."""
    return cast_columns(newest(to_versions(changes)), table)


def live(versions: DataFrame) -> DataFrame:
    """Filter out versions that are deletes."""
    return versions.filter("NOT deleted")


def deduplicate_versions(changes: DataFrame) -> DataFrame:
    """Deduplicate redelivered changes into one version each, keeping the highest log offset."""
    dedup_keys = [name for name in changes.columns if name != "log_offset"]
    return to_versions(
        changes.groupBy(dedup_keys).agg(F.max("log_offset").alias("log_offset"))
    )


def get_state_table(spark: SparkSession, state_dir: str, table: StoreTable) -> Table:
    """Return the latest-version table. It keeps tombstones so late changes can't restore a row."""
    path = f"{state_dir}/{table.name}"
    return Table(
        spark,
        path,
        schema=table.version_schema,
        fold=newest,
        sort_by="id",
        bucketed=True,
    )


def upsert_versions(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``versions``, keeping the latest version of each id."""
    return newest(versions.unionByName(updates))


def compute_state_transition(
    state: Table, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the before and after versions of the ids in a batch with one version per id."""
    before = state.lookup(updates.select("id"))
    return before, (upsert_versions(before, updates) if state.exists() else updates)


class Store:
    """A snapshot of the store in which each table is opened once, on first use.

    Reads the state tables if the session configures them, otherwise the change logs. ``newest``
    returns a table's latest typed version per id, and ``campaigns`` rereads campaigns on each call.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._state_folder = setting(spark, STATE_DIR_KEY)
        self._stored = cache(self._open)
        self.newest: Callable[[StoreTable], DataFrame] = cache(self._folded)
        self.campaigns: Callable[[], DataFrame] = partial(
            read_campaigns, spark, data_dir
        )

    def live(self, table: StoreTable) -> DataFrame:
        """Return the source table's current rows, excluding deletes."""
        return live(self.newest(table))

    def live_count(self, table: StoreTable) -> DataFrame:
        """Return signed partial counts ``n`` that sum to the number of live rows.

        Distinct ids are counted with bitmaps, 64 ids per shuffled row. The latest version is
        resolved only for ids that were ever deleted, and the id is subtracted if it is a delete.
        """
        versions, is_compacted = self._stored(table)
        if is_compacted:
            return live(versions).selectExpr("1 AS n")
        id_buckets = versions.groupBy(F.shiftright("id", 6))
        id_counts = id_buckets.agg(
            F.expr("bit_count(bit_or(shiftleft(1L, int(id & 63)))) AS n")
        )
        candidates = KeySet(versions.filter("deleted").select("id")).narrow(
            versions, "id"
        )
        return id_counts.select("n").union(
            newest(candidates).filter("deleted").selectExpr("-1")
        )

    def versions(self, table: StoreTable) -> DataFrame:
        """Return typed versions, including at least the latest per id, without a shuffle."""
        return self._typed(self._stored(table)[0], table)

    def around_orders(self, order_ids: DataFrame) -> "Store":
        """Return a store containing at least the given orders with their lines and customers.

        Tables are filtered to ids with *any* matching version before the latest is selected. This
        avoids shuffling the full history and is correct even for lines that moved between orders.
        """
        order_keys = KeySet(order_ids)

        def get_filtered_versions(table: StoreTable) -> DataFrame:
            if table is ORDER_ITEMS:
                ids = KeySet(
                    order_keys.narrow(self.versions(table), "order_id").select("id")
                )
            elif table is CUSTOMERS:
                ids = KeySet(
                    order_keys.narrow(self.versions(ORDERS), "id").select("customer_id")
                )
            elif table is ORDERS:
                ids = order_keys
            else:
                return self.newest(table)
            return self._typed(newest(ids.narrow(self._stored(table)[0], "id")), table)

        filtered_store = copy(self)
        filtered_store.newest = cache(get_filtered_versions)
        return filtered_store

    def through(self, transform: Callable[[DataFrame, str], DataFrame]) -> "Store":
        """Return a store that applies ``transform(df, name)`` once to each table and campaigns."""
        transformed_store = copy(self)
        transformed_store.newest = cache(
            lambda table: transform(self.newest(table), table.name)
        )
        transformed_store.campaigns = cache(
            lambda: transform(self.campaigns(), "campaigns")
        )
        return transformed_store

    def _open(self, table: StoreTable) -> tuple[DataFrame, bool]:
        """Return a table's stored versions and whether they are already compacted to one per id."""
        if self._state_folder is None:
            return to_versions(read_input(self.spark, self.data_dir, table.feed)), False
        state = get_state_table(self.spark, self._state_folder, table)
        if not (parts := state.parts()):
            raise FileNotFoundError(f"no table at {state.path}")
        return state.read_parts(parts), len(parts) == 1

    def _folded(self, table: StoreTable) -> DataFrame:
        versions, is_compacted = self._stored(table)
        return self._typed(versions if is_compacted else newest(versions), table)

    def _typed(self, versions: DataFrame, table: StoreTable) -> DataFrame:
        return versions if self._state_folder else cast_columns(versions, table)
