"""File-based output tables with atomic commits.

Every write goes to a new directory under ``parts/`` and becomes visible when a commit file under
``commits/`` references it. A job that fails mid-write therefore leaves the previous version
readable, and recording the streaming batch ID in the commit makes batch replays idempotent. A table
supports one writer at a time and any number of readers.
"""

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storeline.operators.joins import KeySet
from storeline.sources.files import create_empty_df
from storeline.sources.filesystem import FileSystem

# This many parts at one compaction level are merged into one part at the next, so that a stream
# neither accumulates small files nor rewrites the whole table on every batch.
PARTS_PER_MERGE = 8
# How long a running job retains the files it has superseded, so in-flight reads can finish.
RETENTION_SECONDS = 3600
COMMITS_PER_BATCH = 1000
# A bucket is a partition directory holding ranges of 2^18 consecutive keys. Ranges map to buckets
# round-robin, which bounds the bucket count even when keys are sparse.
BUCKET_BITS, BUCKETS = 18, 512


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the schema, and the active parts with their compaction levels."""

    number: int = 0
    schema: str | None = None
    parts: dict[str, int] = field(default_factory=dict)
    appended: str | None = None
    batch: str | None = None


class Table:
    """A file-based table stored at ``path``.

    Args:
        schema: the schema of the empty DataFrame returned before the first commit.
        fold: merges rows from multiple parts, e.g. by keeping the latest record per key. It must
            be order-independent, and is expected to have been applied to rows being written.
        sort_by: a column to sort files by, so that lookups on it can skip most files.
        bucketed: also partition by ranges of the integer ``sort_by`` column, so that ``lookup``
            can prune other buckets without listing their files.
        file_format: ``parquet``, or ``text`` for JSON lines.
        keep_history: retain superseded parts because another job consumes this table's commit log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: str | None = None,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        sort_by: str | None = None,
        bucketed: bool = False,
        file_format: str = "parquet",
        keep_history: bool = False,
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._fold = fold
        self._sort_by = sort_by
        self._bucketed = bucketed
        self._format = file_format
        self._keep_history = keep_history
        self._files = FileSystem(spark, path)
        self._own_in_use: set[str] = set()
        self._own_superseded: dict[str, float] = {}
        self._last_seen = Commit(), -math.inf

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._head().number > 0

    def parts(self) -> list[str]:
        """Return the names of the parts in the current snapshot."""
        return list(self._head().parts)

    def holds(self, batch: str) -> bool:
        """Return whether ``batch`` is the last committed batch, the only one a stream can replay."""
        return self._head().batch == batch

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        head = self._head()
        if not head.parts:
            return self._unwritten()
        rows = self._load(head, list(head.parts))
        return self._fold(rows) if len(head.parts) > 1 else rows

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose ``sort_by`` value is in the single-column DataFrame ``keys``."""
        head = self._head()
        if not head.parts:
            return self._unwritten()
        key_set, parts = KeySet(keys), list(head.parts)
        candidates = (
            self._buckets(head, key_set) if self._bucketed else self._load(head, parts)
        )
        rows = key_set.restrict(candidates, self._sort_by)
        return self._fold(rows) if len(parts) > 1 else rows

    def read_parts(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given parts (all by default) as stored, without applying ``fold``."""
        head = self._head()
        return (
            self._load(head, parts or list(head.parts))
            if head.parts
            else self._unwritten()
        )

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows``, which may derive from it, and return the result."""
        part = self._write(rows, partition_by)
        head = self._head()
        commit = Commit(
            head.number + 1, rows.schema.json(), {part: 0}, batch=head.batch
        )
        self._commit(commit)
        return self._load(commit, [part])

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows unless ``batch`` is already committed. New columns are null in older rows."""
        if not (batch and self.holds(batch)):
            self._add(self._write(rows), rows.schema, batch)

    @contextmanager
    def appending(self, rows: DataFrame, batch: str) -> Iterator[DataFrame]:
        """Stage a new batch, yield the staged rows, and commit them on successful exit.

        Inside the ``with`` block, reads of the table still return the previous snapshot.
        """
        part = self._write(rows)
        yield self._load(Commit(schema=rows.schema.json()), [part])
        self._add(part, rows.schema, batch)

    def compact(self) -> None:
        """Compact the table into a single part, applying ``fold``."""
        head = self._head()
        if head.parts:
            self._merge(head, list(head.parts))

    def unused_parts(self) -> list[str]:
        """Return the paths of unreferenced parts, for a retention policy to delete."""
        active_parts = self._head().parts
        stored_parts = self._files.names(self._part_path("*"))
        return [
            self._part_path(part) for part in stored_parts if part not in active_parts
        ]

    def _head(self) -> Commit:
        """Return the latest commit, listing the commit log only if the cached one may be stale.

        Within the retention period, the next commit cannot have been both created and deleted, so
        checking whether it exists is enough.
        """
        (head, cached_at), now = self._last_seen, time.monotonic()
        next_commit_path = self._commit_path(head.number + 1)
        if now - cached_at >= RETENTION_SECONDS or self._files.exists(next_commit_path):
            head = self._last_listed()
        self._last_seen = head, now
        return head

    def _last_listed(self) -> Commit:
        file_name = self._files.last_name(f"{self.path}/commits/*.json")
        if file_name is None:
            return Commit()
        return Commit(
            **json.loads(self._files.read_text(f"{self.path}/commits/{file_name}"))
        )

    def _unwritten(self) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return create_empty_df(self._spark, self._schema)

    def _part_path(self, part: str) -> str:
        return f"{self.path}/parts/{part}"

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:012d}.json"

    def _load(self, head: Commit, parts: Sequence[str]) -> DataFrame:
        return self._open(head, [self._part_path(part) for part in parts])

    def _buckets(self, head: Commit, keys: KeySet) -> DataFrame:
        spans = [
            range(low >> BUCKET_BITS, (high >> BUCKET_BITS) + 1)
            for low, high in keys.ranges
        ]
        bucket_dirs = {
            f"_bucket={index % BUCKETS}" for span in spans for index in span[:BUCKETS]
        }
        # An unbucketed part has its files at the top level, and all of them must be read.
        pattern = f"{{{','.join(head.parts)}}}/{{{','.join([*bucket_dirs, 'part-*'])}}}"
        return self._open(head, self._files.paths(self._part_path(pattern)))

    def _open(self, head: Commit, paths: list[str]) -> DataFrame:
        reader = self._spark.read.option(
            "recursiveFileLookup", self._sort_by is not None
        )
        return reader.load(paths, self._format, _parse_schema(head.schema))

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        part = uuid.uuid4().hex
        if self._bucketed:
            bucket_expr = f"pmod(shiftright({self._sort_by}, {BUCKET_BITS}), {BUCKETS}) AS _bucket"
            rows = rows.selectExpr("*", bucket_expr).hint("rebalance", "_bucket")
            partition_by = ["_bucket"]
        if self._sort_by:
            rows = rows.sortWithinPartitions(*partition_by, self._sort_by)
        rows.write.save(
            self._part_path(part), self._format, partitionBy=list(partition_by) or None
        )
        self._own_in_use.add(self._part_path(part))
        return part

    def _add(self, part: str, part_schema: StructType, batch: str | None) -> None:
        head = self._head()
        schema = _merge_schemas(head.schema, part_schema)
        parts = {**head.parts, part: 0}
        commit = Commit(
            head.number + 1, schema, parts, appended=part, batch=batch or head.batch
        )
        self._commit(commit)
        self._merge_small_parts(commit)

    def _merge_small_parts(self, head: Commit) -> None:
        for current_level in range(max(head.parts.values()) + 1):
            level_parts = [
                part for part, level in head.parts.items() if level == current_level
            ]
            if len(level_parts) >= PARTS_PER_MERGE:
                head = self._merge(head, level_parts)

    def _merge(self, head: Commit, parts: Sequence[str]) -> Commit:
        merged_part = self._write(self._fold(self._load(head, parts)))
        active_parts = {
            part: level for part, level in head.parts.items() if part not in parts
        }
        active_parts[merged_part] = max(head.parts[part] for part in parts) + 1
        commit = Commit(head.number + 1, head.schema, active_parts, batch=head.batch)
        self._commit(commit)
        return commit

    def _commit(self, commit: Commit) -> None:
        path = self._commit_path(commit.number)
        self._files.create_text(path, json.dumps(asdict(commit)))
        self._last_seen = commit, time.monotonic()
        self._own_in_use.add(path)
        if not self._keep_history:
            self._retire_all_but({path, *map(self._part_path, commit.parts)})

    def _retire_all_but(self, active_paths: set[str]) -> None:
        """Delete superseded files after the retention period, only if this instance wrote them."""
        now = time.monotonic()
        self._own_superseded.update(dict.fromkeys(self._own_in_use - active_paths, now))
        self._own_in_use &= active_paths
        for path, superseded_at in list(self._own_superseded.items()):
            if now - superseded_at >= RETENTION_SECONDS:
                self._files.remove(path)
                del self._own_superseded[path]


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored data."""
    return Table(rows.sparkSession, path).replace(rows)


def stream_appended_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream one ``(table, part)`` row per append to any table directly under ``base_dir``.

    A micro-batch has at most ``COMMITS_PER_BATCH`` rows. The tables must enable ``keep_history``.
    """
    commits = spark.readStream.option("maxFilesPerTrigger", COMMITS_PER_BATCH).json(
        f"{base_dir}/*/commits/*.json", "appended string"
    )
    return commits.filter("appended IS NOT NULL").selectExpr(
        "split_part(_metadata.file_path, '/', -3) AS table", "appended AS part"
    )


def _parse_schema(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))


def _merge_schemas(existing_json: str | None, incoming_schema: StructType) -> str:
    existing_schema = _parse_schema(existing_json) if existing_json else StructType()
    new_columns = [
        column for column in incoming_schema if column.name not in existing_schema.names
    ]
    return StructType([*existing_schema, *new_columns]).json()
