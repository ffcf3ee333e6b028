"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A *target* model is trained on the in-domain documents and a *background* model on the whole corpus.
They use the same vocabulary, order and smoothing, so the difference between a token's two losses
measures only how much more typical it is of the target. N-gram counts are exact and cover every
document, and a document's own counts are subtracted when it is scored (leave-one-out).

The count tables grow with the corpus, so they are never collected on one node. Documents are
encoded in *chunks*. Each chunk sends its distinct n-grams and their counts to the shards that own
them, and receives the global counts in the same order, so a frequent n-gram is shuffled only once
per chunk. The vocabulary also grows, so only its most frequent words are broadcast and the rest are
resolved by sharded lookups.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.frames import measured
from storeline.llm.tasks import (
    Batches,
    map_batches,
    compress_ints,
    rebatch_by_text_size,
    decompress_ints,
    rebatch_by_group,
)
from storeline.llm.words import HASH_MULTIPLIER, mix64, split_words
from storeline.operators.joins import BYTES_PER_KEY, lookup
from storeline.session import stored

_ID_BITS = 21
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
# A word without an id, or an n-gram containing one, is keyed by its hash with this bit set.
_HASHED_FLAG = np.int64(-(1 << 63))
_CHUNK_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, tokens binary, totals array<long>"
)
_WORDS_SCHEMA = "chunk long, shard long, words binary"
_COUNT_REQUEST_SCHEMA = "chunk long, shard long, grams binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "chunk long, shard long, counts binary"


@dataclass(frozen=True)
class NgramConfig:
    """Settings shared by the target and background models.

    The vocabulary contains every word that occurs at least twice in the target; other words map to
    a single unknown token. Each order is smoothed towards the next lower one with ``prior_tokens``
    pseudo-counts. ``shared_words`` (how many of the most frequent words to broadcast),
    ``chunk_bytes`` (text per chunk) and ``shard_grams`` (n-grams per shard) control how the work is
    distributed and do not affect scores.
    """

    order: int = 2
    prior_tokens: float = 1000.0
    shared_words: int = 2_000_000
    chunk_bytes: int = 6 << 20
    shard_grams: int = 4_000_000

    def __post_init__(self):
        if (
            not 1 <= self.order * _ID_BITS < 64
            or self.shared_words + _FIRST_WORD > 1 << _ID_BITS
        ):
            raise ValueError(
                "an n-gram must fit 63 bits: order 1 to 3, two million shared words"
            )


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, models: NgramConfig = NgramConfig()
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) against the target set in ``target_ids`` (doc_id).

    Returns doc_id, in_target, n_tokens, target_loss and background_loss in bits per token, and
    their difference ``score`` (lower is closer to the target). Tokens are the ASCII-lowercased
    words plus an end-of-document token, which is the only token of a null or empty text. Identical
    texts with the same in_target value get the same score, and duplicate rows are counted
    separately. A null id is never in the target. An empty target gives a uniform model. Extra
    columns are ignored, and empty input gives empty output.
    """
    ids_df = stored(
        target_ids.selectExpr(
            "bigint(doc_id) AS doc_id", "true AS in_target"
        ).distinct()
    )
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    texts_df = lookup(texts_df, measured(ids_df, BYTES_PER_KEY), "doc_id").fillna(
        {"in_target": False}
    )
    vocab_df = _build_vocabulary(texts_df.where("in_target").select("text"), models)
    vocab_size = vocab_df.count()
    chunks_df = _build_chunks(texts_df, vocab_df, vocab_size, models)
    sums = chunks_df.agg(
        *[F.expr(f"coalesce(sum(totals[{i}]), 0)") for i in range(4)]
    ).first()
    totals = np.array(sums).reshape(2, 2)
    n_shards = int(totals[0, 1]) * models.order // models.shard_grams + 1

    requests_df = map_batches(
        chunks_df,
        partial(_request_ngram_counts, models, n_shards),
        _COUNT_REQUEST_SCHEMA,
    )
    responses_df = map_batches(
        _repartition_and_sort(requests_df, "shard"),
        _aggregate_ngram_counts,
        _COUNT_RESPONSE_SCHEMA,
    )
    # A chunk's data row has a null shard, so it sorts before its responses.
    combined_df = chunks_df.unionByName(responses_df, allowMissingColumns=True)
    losses_df = map_batches(
        _repartition_and_sort(combined_df, "chunk"),
        partial(_score_chunks, models, n_shards, totals, vocab_size + 2),
        "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double",
    )
    return losses_df.withColumn("score", F.expr("target_loss - background_loss"))


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(
        key, "shard" if key == "chunk" else "chunk"
    )


def _build_vocabulary(target_df: DataFrame, models: NgramConfig) -> DataFrame:
    """Return the hash and count of each word that occurs at least twice in the target."""
    counts_df = map_batches(
        target_df, partial(_count_words, models), "word long, n long"
    )
    return stored(counts_df.groupBy("word").agg(F.expr("sum(n) AS n")).where("n >= 2"))


def _build_chunks(
    texts_df: DataFrame, vocab_df: DataFrame, vocab_size: int, models: NgramConfig
) -> DataFrame:
    """Build and store chunks, encoding each word as its id, its hash or the unknown token."""
    top_words = vocab_df
    has_tail = vocab_size > models.shared_words
    if has_tail:
        top_words = vocab_df.orderBy(F.desc("n"), "word").limit(models.shared_words)
    top_words = (
        top_words.toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])["word"]
        .to_numpy()
    )
    encode = partial(
        _encode_chunks,
        models,
        texts_df.sparkSession.sparkContext.broadcast(top_words),
        has_tail,
    )
    encoded_df = map_batches(texts_df, encode, f"{_CHUNK_SCHEMA}, words binary")
    chunks_df = stored(encoded_df.withColumn("chunk", F.monotonically_increasing_id()))
    if not has_tail:
        return chunks_df

    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(vocab_size // models.shard_grams + 1, parallelism)
    sharded_vocab_df = map_batches(
        vocab_df.select("word"), partial(_shard_vocabulary, n_shards), _WORDS_SCHEMA
    )
    requests_df = map_batches(
        chunks_df.select("chunk", "words"),
        partial(_request_word_lookups, n_shards),
        _WORDS_SCHEMA,
    )
    responses_df = map_batches(
        _repartition_and_sort(sharded_vocab_df.union(requests_df), "shard"),
        _lookup_words,
        _WORDS_SCHEMA,
    )
    combined_df = chunks_df.unionByName(responses_df, allowMissingColumns=True)
    return stored(
        map_batches(
            _repartition_and_sort(combined_df, "chunk"),
            _resolve_word_lookups,
            f"{_CHUNK_SCHEMA}, chunk long",
        )
    )


def _count_words(models: NgramConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, models.chunk_bytes):
        words, counts = np.unique(
            split_words(batch["text"], lower=True).hashes, return_counts=True
        )
        yield pa.record_batch({"word": words.view(np.int64), "n": counts})


def _encode_chunks(
    models: NgramConfig, top_words: Broadcast, has_tail: bool, batches: Batches
) -> Batches:
    """Encode documents as token ids, yielding one row per chunk.

    ``totals`` holds four counts: target tokens, all tokens, target documents and all documents.
    If only part of the vocabulary is broadcast, words outside ``top_words`` get the placeholder
    ``~i``, where ``i`` is their index in the ``words`` column.
    """
    vocab_index = pd.Index(top_words.value)
    for batch in rebatch_by_text_size(batches, models.chunk_bytes):
        token_arrays, unmatched_hashes = [], []
        for sub_batch in rebatch_by_text_size([batch]):
            words = split_words(sub_batch["text"], lower=True)
            indices = vocab_index.get_indexer(words.hashes.view(np.int64))
            ids = np.where(indices < 0, _UNKNOWN, indices + _FIRST_WORD).astype(
                np.int64
            )
            token_arrays.append(np.insert(ids, words.bounds[1:], _BOUNDARY))
            unmatched_hashes.append(
                words.hashes[(indices < 0) & has_tail].view(np.int64)
            )
        tokens = np.concatenate(token_arrays)
        in_target = np.array(batch["in_target"])
        codes, unresolved = pd.factorize(np.concatenate(unmatched_hashes))
        tokens[(tokens == _UNKNOWN) & has_tail] = ~codes
        lengths = np.diff(np.flatnonzero(tokens == _BOUNDARY), prepend=-1)
        columns = {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "in_target": [in_target],
            "tokens": [compress_ints(tokens)],
            "totals": [
                [lengths[in_target].sum(), len(tokens), in_target.sum(), len(batch)]
            ],
            "words": [unresolved.tobytes()],
        }
        yield pa.record_batch(columns)


def _shard_vocabulary(n_shards: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        yield _to_shards(None, batch["word"].to_numpy(), n_shards)


def _request_word_lookups(n_shards: int, batches: Batches) -> Batches:
    for row in rebatch_by_group(batches, "chunk"):
        if words := row["words"][0].as_py():
            yield _to_shards(
                row["chunk"][0].as_py(), np.frombuffer(words, np.int64), n_shards
            )


def _to_shards(
    chunk_id: int | None, words: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    sort_indices, shard_ids = _order_by_shard(words, n_shards)
    unique_shards, offsets = np.unique(shard_ids, return_index=True)
    columns = {
        "chunk": pa.array([chunk_id] * len(unique_shards), pa.int64()),
        "shard": unique_shards,
        "words": [
            part.tobytes() for part in np.split(words[sort_indices], offsets[1:])
        ],
    }
    return pa.record_batch(columns)


def _lookup_words(batches: Batches) -> Batches:
    """Filter each lookup request to the words in its shard's vocabulary.

    Vocabulary rows have a null chunk, so they sort before the requests.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, shard_rows in groupby(rows, itemgetter("shard")):
        vocab_buffers, vocab_index = [], None
        for row in shard_rows:
            if row["chunk"] is None:
                vocab_buffers.append(row["words"])
                continue
            if vocab_index is None:
                vocab_index = pd.Index(np.frombuffer(b"".join(vocab_buffers), np.int64))
            words = np.frombuffer(row["words"], np.int64)
            known_words = words[vocab_index.get_indexer(words) >= 0]
            yield pa.RecordBatch.from_pylist([row | {"words": known_words.tobytes()}])


def _resolve_word_lookups(batches: Batches) -> Batches:
    for rows in rebatch_by_group(batches, "chunk"):
        request, *responses = rows["words"].to_pylist()
        words = np.frombuffer(request, np.int64)
        known_words = np.frombuffer(b"".join(responses), np.int64)
        ids = np.where(np.isin(words, known_words), words | _HASHED_FLAG, _UNKNOWN)
        tokens = decompress_ints(rows["tokens"][0].as_py(), np.int64)
        tokens[tokens < 0] = ids[~tokens[tokens < 0]]
        chunk = rows[:1].drop_columns(["words", "shard"])
        yield chunk.set_column(
            chunk.schema.get_field_index("tokens"), "tokens", [compress_ints(tokens)]
        )


class _Chunk:
    """The concatenated tokens of a batch of documents, each terminated by a boundary token."""

    def __init__(self, row: pa.RecordBatch):
        self.tokens = decompress_ints(row["tokens"][0].as_py(), np.int64)
        self.lengths = np.diff(np.flatnonzero(self.tokens == _BOUNDARY), prepend=-1)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.in_target = np.repeat(np.array(row["in_target"][0].values), self.lengths)

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each token, as one array per order.

        Keys are disjoint across orders.
        """
        ngrams, lagged = [self.tokens], self.tokens
        for lag in range(1, order):
            lagged = np.roll(lagged, 1)
            lagged[self.starts] = _BOUNDARY
            keys = ngrams[-1] | lagged << lag * _ID_BITS
            is_hashed = (ngrams[-1] | lagged) < 0
            suffixes = ngrams[-1][is_hashed].view(np.uint64)
            first_tokens = lagged[is_hashed].view(np.uint64)
            keys[is_hashed] = (
                mix64(mix64(suffixes) + first_tokens * HASH_MULTIPLIER).view(np.int64)
                | _HASHED_FLAG
            )
            ngrams.append(keys)
        return ngrams


def _order_by_shard(ngrams: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort n-grams by shard, and the sorted shard ids.

    For ascending n-grams, this is the order used by both requests and responses.
    """
    shard_ids = (mix64(ngrams.view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    sort_indices = np.argsort(shard_ids, kind="stable")
    return sort_indices, shard_ids[sort_indices].astype(np.int64)


def _request_ngram_counts(
    models: NgramConfig, n_shards: int, batches: Batches
) -> Batches:
    for row in rebatch_by_group(batches, "chunk"):
        chunk = _Chunk(row)
        ngrams_by_order = chunk.grams(models.order)
        ngrams, background_counts = np.unique(
            np.concatenate(ngrams_by_order), return_counts=True
        )
        target_ngrams, target_counts = np.unique(
            [keys[chunk.in_target] for keys in ngrams_by_order], return_counts=True
        )
        counts = np.stack([np.zeros_like(background_counts), background_counts]).astype(
            np.int32
        )
        counts[0, np.searchsorted(ngrams, target_ngrams)] = target_counts
        sort_indices, shard_ids = _order_by_shard(ngrams, n_shards)
        unique_shards, offsets = np.unique(shard_ids, return_index=True)
        parts = np.split(sort_indices, offsets[1:])
        columns = {
            "chunk": pa.repeat(row["chunk"][0], len(unique_shards)),
            "shard": unique_shards,
            "grams": [
                compress_ints(np.diff(ngrams[part], prepend=0)) for part in parts
            ],
            "counts": [compress_ints(counts[:, part]) for part in parts],
        }
        yield pa.record_batch(columns)


def _aggregate_ngram_counts(batches: Batches) -> Batches:
    for shard in rebatch_by_group(batches, "shard"):
        ngrams = [
            decompress_ints(blob, np.int64).cumsum()
            for blob in shard["grams"].to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, ngrams)])
        codes = pd.factorize(np.concatenate(ngrams))[0]
        counts = _unpack_counts(shard["counts"], np.int32)
        totals = np.stack(
            [
                np.bincount(codes, model_counts).astype(np.int64)
                for model_counts in counts
            ]
        )
        responses = [
            compress_ints(totals.take(codes[start:end], axis=1))
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {"chunk": shard["chunk"], "shard": shard["shard"], "counts": responses}
        )


def _unpack_counts(packed: pa.Array, dtype: type[np.integer]) -> np.ndarray:
    """Decompress counts into an array with the target in row 0 and the background in row 1."""
    return np.hstack(
        [decompress_ints(blob, dtype).reshape(2, -1) for blob in packed.to_pylist()]
    )


def _score_chunks(
    models: NgramConfig,
    n_shards: int,
    totals: np.ndarray,
    n_symbols: int,
    batches: Batches,
) -> Batches:
    for rows in rebatch_by_group(batches, "chunk"):
        chunk = _Chunk(rows)
        ngrams, ngram_indices, in_doc_counts = _distinct_ngrams(chunk, models.order)
        counts = np.empty((2, len(ngrams)), np.int64)
        sort_indices = np.argsort(ngrams, kind="stable")
        response_order = sort_indices[
            _order_by_shard(ngrams[sort_indices], n_shards)[0]
        ]
        counts[:, response_order] = _unpack_counts(rows["counts"][1:], np.int64)
        columns = {
            "doc_id": rows["doc_ids"][0].values,
            "in_target": rows["in_target"][0].values,
            "n_tokens": chunk.lengths,
        }
        training_masks = {
            "target_loss": chunk.in_target,
            "background_loss": np.ones_like(chunk.in_target),
        }
        for model_index, (loss_col, in_training) in enumerate(training_masks.items()):
            n_tokens, n_docs = totals[:, model_index]
            ngram_counts = (
                counts[model_index][ngram_indices[0]] - in_training * in_doc_counts[0]
            )
            n_other_tokens = n_tokens - in_training * np.repeat(
                chunk.lengths, chunk.lengths
            )
            probs = (ngram_counts + 1) / (n_other_tokens + n_symbols)
            for indices, own_counts in zip(
                ngram_indices[1:], in_doc_counts[1:], strict=True
            ):
                # The context count is that of the lower-order n-gram ending at the previous token.
                context_counts = np.roll(ngram_counts, 1)
                context_counts[chunk.starts] = n_docs - in_training[chunk.starts]
                ngram_counts = counts[model_index][indices] - in_training * own_counts
                probs = (ngram_counts + models.prior_tokens * probs) / (
                    context_counts + models.prior_tokens
                )
            columns[loss_col] = (
                np.add.reduceat(-np.log2(probs), chunk.starts) / chunk.lengths
            )
        yield pa.record_batch(columns)


def _distinct_ngrams(chunk: _Chunk, order: int) -> tuple[np.ndarray, list, list]:
    """Return the distinct n-grams, inverse indices into them, and within-document counts.

    The indices and counts each have one array per order, with one entry per token.
    """
    doc_indices = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
    ngrams, ngram_indices, in_doc_counts = [], [], []
    for keys in chunk.grams(order):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        pair_codes = pd.factorize(doc_indices << 32 | inverse)[0]
        ngram_indices.append((inverse + sum(map(len, ngrams))).astype(np.int32))
        in_doc_counts.append(np.bincount(pair_codes).astype(np.int32)[pair_codes])
        ngrams.append(unique_keys)
    return np.concatenate(ngrams), ngram_indices, in_doc_counts
