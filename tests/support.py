"""Helpers for building small inputs and comparing results."""

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from storeline.equivalent_sql import equivalent_sql
from storeline.sources.schemas import SCHEMAS


def get_dataset_dir(name: str) -> str:
    """Return the directory of a fixture dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


class Inputs:
    """A directory of initially empty input tables. Each ``add`` appends one Parquet file."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._files = 0
        self._schemas = {
            name: to_arrow_schema(StructType.fromDDL(schema))
            for name, schema in SCHEMAS.items()
        }
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, table_name: str, rows: Iterable[Mapping] | pa.Table) -> "Inputs":
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(list(rows), self._schemas[table_name])
        self._files += 1
        path = f"{self.folder}/{table_name}.parquet/{self._files:05d}.parquet"
        # Streaming file sources need files to appear atomically and order them by modification time.
        temp_path = f"{self.folder}/draft"
        mtime = 1_750_000_000 + self._files
        pq.write_table(rows, temp_path)
        os.utime(temp_path, (mtime, mtime))
        os.rename(temp_path, path)
        return self


def read_fixture_table(table_name: str, dataset: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{get_dataset_dir(dataset)}/{table_name}.parquet")


def normalize_value(value):
    """Convert a value to a hashable form that compares equal across query engines."""
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, float):
        return float(f"{value:.12g}") if math.isfinite(value) else str(value)
    if isinstance(value, list | tuple):
        return tuple(map(normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(normalize_value, value.values()))
    return value


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result's rows as tuples of normalized values, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return list(
        zip(
            *[map(normalize_value, column.to_pylist()) for column in table.columns],
            strict=True,
        )
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], *columns: str
) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_counts = Counter(collect_tuples(result, *columns))
    expected_counts = Counter(map(normalize_value, expected))
    missing = list((expected_counts - actual_counts).elements())
    unexpected = list((actual_counts - expected_counts).elements())
    assert not missing and not unexpected, (
        f"{len(missing)} missing, such as {missing[:3]}; "
        f"{len(unexpected)} surplus, such as {unexpected[:3]}"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the named equivalent SQL query."""
    expected = run_sql(equivalent_sql(query_name), data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_tuples(expected))


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long-running session, skipped stages are quickly evicted from the status store.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
