"""Pack related documents together into training sequences.

Each sequence is seeded with the unused document with the lowest ID, then filled with its top unused
BM25 neighbours from the whole corpus. A document that overflows the window is split and its
remainder stays unused, so only the final sequence needs padding.

A distributed search over all unused texts runs for a batch of seeds at a time. Because each seed
depends on the previous ones, a single task then packs the batch sequentially, using only IDs and
lengths. If earlier seeds have consumed a seed's hits, the next search resumes from that seed, so
the result matches searching one seed at a time. The driver collects only the seeds and the packing
progress. Every seed is scored against every unused text, so the cost is quadratic in corpus size.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing
from dataclasses import asdict, dataclass, field, fields, replace
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from storeline.llm.bm25 import (
    TERM_BITS,
    CorpusStatistics,
    Neighbours,
    Rankings,
    encode_postings,
    decode_posting_terms,
)
from storeline.llm.frames import measured
from storeline.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    split_by_weight,
    aggregate_counts,
    rebatch_by_text_size,
)
from storeline.llm.tokens import get_worker_encoder
from storeline.llm.words import split_words, count_terms
from storeline.operators.joins import skew_join
from storeline.session import resolve_output_dir, get_shared_dir, staged, stored

_NUM_TERMS = 1 << TERM_BITS
# Per-document overhead added to the shard size, so that shards of tiny documents stay small.
_DOCUMENT_BYTES = 1000
# Per-search limits on seeds, seed terms and hits, followed by the run and search counts that
# trigger a rewrite of the unused texts. These settings do not affect the result.
_SEEDS = 8192
_SEED_TERMS = 1 << 21
_HITS = 1 << 22
_HELD_RUNS, _HELD_SEARCHES = 200_000, 32
# Estimated hits consumed per seed copy, and the seed count below which search depth stops growing.
_COPY_HITS, _FEW_SEEDS = 4, 64
# Most windows are filled from a seed's top few hits, so the rest are ranked lazily.
_INITIAL_TOP_K = 64
_RUN_BYTES, _BATCH_RUNS = 128, 10_000
_RUN_FIELDS = ("copy", "start", "length", "sequence_id", "offset", "remaining")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``tokenizer`` is the path of a ``tokenizers`` file on the driver. ``end_id`` is appended to each
    document. Consecutive sequences are grouped into shards of about ``shard_bytes`` of text, with
    the shard number in the upper 32 bits of the sequence ID. Sharding does not affect sequence
    contents.
    """

    tokenizer: str = field(default_factory=get_default_tokenizer_path)
    window: int = 2048
    end_id: int = 1
    shard_bytes: int = 5 << 20


@dataclass(frozen=True)
class _TokenizerContext:
    """Tokenizer state broadcast to every task. A few megabytes, regardless of corpus size."""

    definition: str
    id_type: np.dtype
    job: str


@dataclass
class _PackingProgress:
    """The next token's position, plus the seeds completed and runs emitted in the latest search."""

    sequence: int = 0
    offset: int = 0
    shard_bytes: int = 0
    served: int = 0
    runs: int = 0


# Output schema for packing a batch of seeds: one row per run, followed by one progress row.
_PACKED_BATCH_SCHEMA = pa.schema(
    {
        "run": pa.struct(
            {"content": pa.binary(), **dict.fromkeys(_RUN_FIELDS, pa.int64())}
        ),
        "progress": pa.struct({f.name: pa.int64() for f in fields(_PackingProgress)}),
    }
)


def pack_documents(docs: DataFrame, packing: PackingConfig) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences and return one row per document piece.

    A piece covers ``length`` tokens from ``start`` in a document of ``doc_tokens`` tokens, and is
    placed at ``offset`` in ``sequence_id``. ``ids`` holds its token IDs as little-endian uint32.
    Every token belongs to exactly one piece.

    A null or empty text yields only the end token. Duplicate rows are all packed, but identical
    texts don't share a sequence while other texts remain. Ties are broken by lowest ID, nulls last.
    Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    schema = f"{_PIECE_SCHEMA}, ids binary"
    tokenizer_json = Path(packing.tokenizer).read_text(encoding="utf-8")
    id_type = np.min_scalar_type(
        max(_get_max_token_id(spark, tokenizer_json), packing.end_id)
    )
    broadcast = spark.sparkContext.broadcast(
        _TokenizerContext(tokenizer_json, id_type, uuid.uuid4().hex)
    )

    content_hash = "unhex(left(sha2(coalesce(text, ''), 256), 32)) AS content"
    hashed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", content_hash, "text")
    distinct_texts = hashed_docs.groupBy("content").agg(
        F.expr("min(doc_id) AS doc_id"),
        F.expr("count(*) AS copies"),
        F.expr("first(text) AS text"),
    )
    tokenized = map_batches(
        distinct_texts,
        partial(_tokenize, packing, broadcast),
        "content binary, doc_id long, copies long, tokens long, weight long, ids binary, "
        "words long, terms int, postings binary",
    )
    texts = stored(tokenized)
    _release_encoders(spark)
    corpus_stats = _compute_corpus_statistics(texts)
    if corpus_stats is None:
        return spark.createDataFrame([], schema)
    runs = _compute_layout(
        texts.drop("ids", "words"), spark.sparkContext.broadcast(corpus_stats), packing
    )

    # Copies are indexed in reverse placement order, so the last one placed has index 0.
    copy_window = Window.partitionBy("content").orderBy(F.desc_nulls_first("doc_id"))
    copy_index = F.row_number().over(copy_window).cast("long") - 1
    copies = hashed_docs.select("doc_id", "content", copy_index.alias("copy"))
    runs = measured(stored(skew_join(runs, copies, ["content", "copy"])), _RUN_BYTES)
    runs_with_tokens = skew_join(
        texts.select("content", "ids"), runs, ["content"]
    ).drop("content", "copy")
    pieces = map_batches(
        runs_with_tokens, partial(_split_runs, packing.window, id_type), schema
    )
    return pieces.sortWithinPartitions("sequence_id", "offset")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that pieces can be compared without their token IDs."""
    key_cols = ("doc_id", "start", "length")
    return pieces.select(
        *key_cols, F.crc32("ids").alias("ids_crc32"), *pieces.drop(*key_cols).columns
    )


def assemble_sequences(pieces: DataFrame, window_size: int = 2048) -> DataFrame:
    """Concatenate pieces into one row per sequence: sequence_id, n_tokens, doc_ids, offsets, ids.

    ``ids`` is zero-padded to ``window_size`` tokens, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    concatenated_ids = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    padded_length = f"if(bit_count(n_tokens) = 1, n_tokens, {window_size})"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"rpad({concatenated_ids}, int(4 * {padded_length}), X'00') AS ids",
    )


def _get_max_token_id(spark: SparkSession, tokenizer_json: str) -> int:
    """Return the largest token ID in the vocabulary.

    Runs on an executor because a process never reclaims the memory used to load a tokenizer.
    """

    def find_max_id(batches: Batches) -> Batches:
        for _ in batches:
            ids = Tokenizer.from_str(tokenizer_json).get_vocab().values()
            yield pa.record_batch({"id": [max(ids)]})

    return (
        map_batches(spark.range(1, numPartitions=1), find_max_id, "id long")
        .collect()[0]
        .id
    )


def _compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics | None:
    """Compute BM25 statistics from postings weighted by copy count. Return None for empty input."""
    # Limit the task count, as each task returns a full count array however few texts it has.
    num_tasks = texts.sparkSession.sparkContext.defaultParallelism
    postings = texts.select("copies", "words", "terms", "postings").coalesce(num_tasks)
    counts = aggregate_counts(postings, _count_corpus, (_NUM_TERMS + 2,))
    num_docs, num_words = counts[_NUM_TERMS:].tolist()
    return (
        CorpusStatistics.of(counts[:_NUM_TERMS], num_docs, num_words)
        if num_docs
        else None
    )


def _count_corpus(batches: Batches) -> np.ndarray:
    """Return per-term document frequencies, followed by the total document and word counts."""
    counts = np.zeros(_NUM_TERMS + 2, np.int64)
    for batch in batches:
        copies, num_words, num_terms = (
            batch[name].to_numpy() for name in ("copies", "words", "terms")
        )
        for span in split_by_weight(
            pc.binary_length(batch["postings"]).to_numpy(), SLICE_BYTES
        ):
            terms = decode_posting_terms(batch["postings"][span].to_pylist())
            np.add.at(counts, terms, copies[span].repeat(num_terms[span]))
        counts[-2:] += copies.sum(), copies @ num_words
    return counts


def _tokenize(
    packing: PackingConfig, broadcast: Broadcast, batches: Batches
) -> Batches:
    # Each task has one core, so tokenizer threads would only add contention.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for batch in rebatch_by_text_size(batches):
        context: _TokenizerContext = broadcast.value
        words = split_words(batch["text"], lower=True)
        doc_indices, terms, term_freqs = count_terms(words, TERM_BITS)
        num_terms = np.bincount(doc_indices, minlength=len(batch))
        cumulative_bytes = np.concatenate(
            [[0], np.cumsum(words.ends - words.starts + 1)]
        )
        token_ids = get_worker_encoder(context.definition, context.job).encode(
            batch["text"]
        )
        end_token = np.array(packing.end_id, context.id_type).tobytes()
        columns = {
            **{name: batch[name] for name in ("content", "doc_id", "copies")},
            "tokens": [len(ids) + 1 for ids in token_ids],
            "weight": np.diff(cumulative_bytes[words.bounds]) + _DOCUMENT_BYTES,
            "ids": [
                ids.astype(context.id_type).tobytes() + end_token for ids in token_ids
            ],
            "words": words.counts,
            "terms": num_terms.astype(np.int32),
            "postings": encode_postings(num_terms, terms, term_freqs),
        }
        yield pa.record_batch(columns)


def _release_encoders(spark: SparkSession) -> None:
    """Clear the workers' encoder caches to free memory for the search."""

    def clear_cache(batches: Batches) -> Batches:
        get_worker_encoder.cache_clear()
        return batches

    num_tasks = 2 * spark.sparkContext.defaultParallelism
    map_batches(
        spark.range(num_tasks, numPartitions=num_tasks), clear_cache, "id long"
    ).collect()


def _compute_layout(
    texts: DataFrame, corpus_stats: Broadcast, packing: PackingConfig
) -> DataFrame:
    """Return one row per run: contiguous tokens of one text copy, spanning one or more windows."""
    num_tasks = min(
        texts.rdd.getNumPartitions(), texts.sparkSession.sparkContext.defaultParallelism
    )
    seed_limit = _SEEDS
    with closing(_Layout(texts, packing)) as layout:
        while True:
            unused = layout.unused().coalesce(num_tasks)
            ordered = unused.drop("postings").orderBy(
                F.asc_nulls_last("doc_id"), "content"
            )
            seeds = ordered.limit(seed_limit).toArrow()
            if not len(seeds):
                return layout.runs()
            seeds = seeds[: _batch_size(seeds)]
            top_k = _HITS // (max(len(seeds), _FEW_SEEDS) * num_tasks)
            # A single-seed batch gets enough hits to fill a window, however short the texts are.
            top_k = max(top_k, packing.window // len(seeds) + 1)
            num_packed = layout.serve(
                seeds, Neighbours(unused, layout.postings(seeds), corpus_stats, top_k)
            )
            # One heavily duplicated seed can end a batch early, so ramp the size back up quickly.
            seed_limit = min(
                (
                    8 * num_packed
                    if num_packed == len(seeds)
                    else num_packed + num_packed // 2 + 1
                ),
                _SEEDS,
            )


def _batch_size(seeds: pa.Table) -> int:
    """Return the seed batch size, which is smaller for long or heavily duplicated seeds.

    Seeds that don't fit are deferred to a later batch, never truncated.
    """
    limit_by_terms = np.cumsum(seeds["terms"].to_numpy()).searchsorted(_SEED_TERMS) + 1
    max_copies = np.maximum.accumulate(
        seeds["remaining"].to_numpy() // seeds["tokens"].to_numpy()
    )
    estimated_hits = _COPY_HITS * max_copies * np.arange(1, len(seeds) + 1)
    return min(
        limit_by_terms, max(estimated_hits.searchsorted(_HITS, "right"), _FEW_SEEDS)
    )


class _Layout:
    """Track the sequences packed so far, stored as one table of runs per search.

    For a text, ``remaining`` is the unused token count across all its copies. For a run, it is
    that count after the run has been placed.
    """

    def __init__(self, texts: DataFrame, packing: PackingConfig):
        self._spark = texts.sparkSession
        self._packing = packing
        self._texts = texts.withColumn("remaining", F.expr("copies * tokens")).drop(
            "copies"
        )
        self._folder = resolve_output_dir(self._spark, None)
        self._schema = from_arrow_schema(_PACKED_BATCH_SCHEMA).toDDL()
        self._staging = ExitStack()
        self._progress = _PackingProgress()
        # Paths of the run tables not yet merged into the texts.
        self._held: list[str] = []
        self._held_runs = 0

    def unused(self) -> DataFrame:
        """Return the texts with tokens remaining. Invalidates DataFrames from earlier calls."""
        if not self._held:
            return self._texts
        runs = self._read("run", *self._held).coalesce(1)
        updates = runs.groupBy("content").agg(F.min("remaining").alias("now"))
        texts = self._texts.join(F.broadcast(updates), "content", "left")
        texts = texts.withColumn("remaining", F.coalesce("now", "remaining"))
        texts = texts.drop("now").where("remaining > 0")
        if self._held_runs < _HELD_RUNS and len(self._held) < _HELD_SEARCHES:
            return texts
        with self._staging.pop_all():
            self._texts = self._staging.enter_context(
                staged(texts, get_shared_dir(self._spark))
            )
        self._held, self._held_runs = [], 0
        return self._texts

    def postings(self, seeds: pa.Table) -> list[bytes]:
        """Return each seed's postings, fetched separately so seed selection won't shuffle them."""
        seed_keys = F.broadcast(self._spark.createDataFrame(seeds.select(["content"])))
        matched = (
            self._texts.join(seed_keys, "content")
            .select("content", "postings")
            .toArrow()
        )
        return (
            matched["postings"]
            .take(pc.index_in(seeds["content"], matched["content"]))
            .to_pylist()
        )

    def serve(self, seeds: pa.Table, neighbours: Neighbours) -> int:
        """Pack seeds in order until one needs a new search, and return the number completed."""
        output_path = f"{self._folder}/{uuid.uuid4().hex}"
        with neighbours.hits() as hits:
            pack_batch = partial(
                _pack_seed_batch,
                self._packing,
                self._progress,
                seeds,
                neighbours.complete,
            )
            map_batches(hits.coalesce(1), pack_batch, self._schema).write.parquet(
                output_path
            )
        (progress,) = self._read("progress", output_path).collect()
        self._progress = _PackingProgress(*progress)
        self._held.append(output_path)
        self._held_runs += progress.runs
        return progress.served

    def runs(self) -> DataFrame:
        """Return all runs placed so far."""
        return self._read("run", self._folder).drop("remaining")

    def close(self) -> None:
        """Delete the last staged copy of the unused texts."""
        self._staging.close()

    def _read(self, struct_col: str, *paths: str) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.where(F.col(struct_col).isNotNull()).select(f"{struct_col}.*")


def _pack_seed_batch(
    packing: PackingConfig,
    before: _PackingProgress,
    seeds: pa.Table,
    complete: bool,
    hits: Batches,
) -> Batches:
    """Pack one batch of seeds, yielding its runs followed by a progress row.

    ``complete`` indicates that the hits cover every unused text.
    """
    progress = replace(before, served=0, runs=0)
    rankings = Rankings(pa.Table.from_batches(hits), len(seeds))
    runs = _fill_windows(packing, progress, seeds, rankings, complete)
    while chunk := list(islice(runs, _BATCH_RUNS)):
        yield pa.record_batch([chunk, [None] * len(chunk)], schema=_PACKED_BATCH_SCHEMA)
    yield pa.record_batch([[None], [asdict(progress)]], schema=_PACKED_BATCH_SCHEMA)


def _fill_windows(
    packing: PackingConfig,
    progress: _PackingProgress,
    seeds: pa.Table,
    rankings: Rankings,
    complete: bool,
) -> Iterator[dict]:
    """Yield runs for each seed in order, until one needs a new search to fill its window."""
    # Seeds that no query returned as a hit also need a row.
    missing_seeds = seeds.filter(
        pc.invert(pc.is_in(seeds["content"], rankings.found["content"]))
    )
    texts = pa.concat_tables(
        [rankings.found, missing_seeds], promote_options="permissive"
    )
    content_hashes = texts["content"]
    num_tokens = texts["tokens"].to_numpy()
    weights = texts["weight"].to_numpy()
    remaining = texts["remaining"].to_numpy().copy()

    def place_text(row: int, truncate: bool) -> dict:
        text_stats = int(num_tokens[row]), int(weights[row]), int(remaining[row])
        run = dict(
            zip(
                _RUN_FIELDS,
                _place_run(packing, progress, *text_stats, truncate),
                strict=True,
            )
        )
        remaining[row] = run["remaining"]
        return {"content": content_hashes[row].as_py(), **run}

    def filter_unused(rows: np.ndarray, seed: int) -> np.ndarray:
        return rows[(remaining[rows] > 0) & (rows != seed)]

    def can_fill_window(rows: np.ndarray, seed: int) -> bool:
        free_slots = (
            -(
                progress.offset
                + _remaining_copy_tokens(remaining[seed], num_tokens[seed])
            )
            % packing.window
        )
        return (
            _remaining_copy_tokens(remaining[rows], num_tokens[rows]).sum()
            >= free_slots
        )

    for query_index, seed in enumerate(
        pc.index_in(seeds["content"], content_hashes).to_pylist()
    ):
        ranking = rankings.of(query_index, _INITIAL_TOP_K)
        all_ranked = False
        while remaining[seed]:
            ranking = filter_unused(ranking, seed)
            if not can_fill_window(ranking, seed):
                if not all_ranked:
                    ranking = rankings.of(query_index)
                    all_ranked = True
                    continue
                if not complete:
                    return
            yield place_text(seed, truncate=progress.offset > 0)
            # Round-robin: place another copy of a text only after every neighbour has been used.
            while progress.offset and len(ranking):
                for row in ranking:
                    yield place_text(row, truncate=True)
                    if not progress.offset:
                        break
                ranking = filter_unused(ranking, seed)
        progress.served += 1


def _place_run(
    packing: PackingConfig,
    progress: _PackingProgress,
    num_tokens: int,
    weight: int,
    remaining: int,
    truncate: bool,
) -> tuple[int, ...]:
    """Place the rest of the current copy, update ``progress`` in place, and return the run.

    With ``truncate``, the run stops at the last window boundary it reaches, if any.
    """
    if not progress.offset and progress.shard_bytes >= packing.shard_bytes:
        progress.sequence, progress.shard_bytes = (
            (progress.sequence >> 32) + 1
        ) << 32, 0
    copy_remaining = _remaining_copy_tokens(remaining, num_tokens)
    full_windows, overflow = divmod(progress.offset + copy_remaining, packing.window)
    deferred = overflow if truncate and full_windows else 0
    copy_index = (remaining - 1) // num_tokens
    length = copy_remaining - deferred
    run = (
        copy_index,
        num_tokens - copy_remaining,
        length,
        progress.sequence,
        progress.offset,
        remaining - length,
    )
    progress.sequence, progress.offset = (
        progress.sequence + full_windows,
        overflow - deferred,
    )
    progress.shard_bytes += weight * length // num_tokens
    progress.runs += 1
    return run


def _remaining_copy_tokens(
    remaining: int | np.ndarray, num_tokens: int | np.ndarray
) -> int | np.ndarray:
    """Return the number of unused tokens in the current copy."""
    return (remaining - 1) % num_tokens + 1


def _split_runs(window_size: int, id_type: np.dtype, batches: Batches) -> Batches:
    # Tokenization has finished, so the worker's encoder cache can be freed.
    get_worker_encoder.cache_clear()
    int_cols = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    schema = pa.schema(
        [*[(name, pa.int64()) for name in int_cols], ("ids", pa.binary())]
    )
    for batch in filter(len, batches):
        pieces = []
        for run in batch.to_pylist():
            ids = np.frombuffer(run["ids"], id_type)
            run_start = run["start"]
            run_end = run_start + run["length"]
            offset = run["offset"]
            bounds = [
                run_start,
                *range(run_start + window_size - offset, run_end, window_size),
                run_end,
            ]
            for sequence_id, (start, end) in enumerate(
                pairwise(bounds), run["sequence_id"]
            ):
                token_bytes = ids[start:end].astype("<u4").tobytes()
                pieces.append(
                    (
                        run["doc_id"],
                        start,
                        end - start,
                        len(ids),
                        sequence_id,
                        offset,
                        token_bytes,
                    )
                )
                offset = 0
        yield pa.record_batch([*map(list, zip(*pieces, strict=True))], schema=schema)
