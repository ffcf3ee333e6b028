"""Exact BM25 retrieval over a whole corpus, for a batch of queries at a time.

Each task scores its partition and returns the top-k hits per query. The merged lists match the
global ranking until the first truncated list is exhausted, so only that prefix is returned.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.tasks import Batches, map_batches, split_by_weight
from storeline.llm.words import ranges
from storeline.session import get_shared_dir, staged

TERM_BITS = 22
# A posting packs a term and its count into 32 bits. BM25 saturates well before the count is capped.
_COUNT_BITS = 32 - TERM_BITS
_MAX_COUNT = (1 << _COUNT_BITS) - 1
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
# Weights are quantised to this unit so that scores don't depend on summation order.
_SCORE_UNIT = 2.0**-16
# float32 is exact for quantised sums below this limit, and for any dense-term sum of coarse units.
_SINGLE_LIMIT = 2**24 * _SCORE_UNIT
_COARSE_UNIT = 2.0**-6
# A term shared by more than 1 in _DENSE query-document pairs is matched with a dense matrix row.
_DENSE, _MAX_ROWS = 120, 1024
# A hit packs the score (high bits) and inverted document position (low bits), so larger is better.
_POSITION_BITS = 18
_MAX_POSITION = (1 << _POSITION_BITS) - 1
# Scoring blocks are limited by document count and postings size. Documents are never split.
_BLOCK_TEXTS, _BLOCK_BYTES = 128, 1 << 19
# Each term's query ids are stored in fixed-size chunks (strips), which are copied whole.
_STRIP_SIZE = 8


@dataclass(frozen=True)
class CorpusStatistics:
    """The inverse document frequency of each hashed term, and the mean words per document."""

    idf: np.ndarray
    mean_words: float

    @classmethod
    def of(
        cls, doc_frequencies: np.ndarray, documents: int, words: int
    ) -> "CorpusStatistics":
        """Build statistics from document frequencies and the total document and word counts."""
        idf = np.log((documents + 1) / (doc_frequencies.astype(np.float32) + 0.5))
        return cls(idf.astype(np.float16), max(words, 1) / max(documents, 1))


def encode_postings(
    sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray
) -> list[bytes]:
    """Encode each text's postings as bytes. ``sizes`` is the number of distinct terms per text."""
    postings = (terms << _COUNT_BITS | np.minimum(counts, _MAX_COUNT)).astype("u4")
    return [
        doc_postings.tobytes()
        for doc_postings in np.split(postings, np.cumsum(sizes)[:-1])
    ]


def decode_posting_terms(encoded_postings: list[bytes]) -> np.ndarray:
    """Decode the term ids of all postings into one flat array, in input order."""
    return np.frombuffer(b"".join(encoded_postings), np.uint32) >> _COUNT_BITS


class QueryIndex:
    """An inverted index over a batch of queries, used to score a stream of documents."""

    def __init__(self, queries: list[bytes], corpus: CorpusStatistics):
        self.size, self._corpus = len(queries), corpus
        unique_terms, query_counts, query_ids = _build_inverted_index(queries)
        self._idf = corpus.idf[unique_terms].astype(np.float32)
        self._lists = np.full(len(corpus.idf), -1, np.int32)
        self._lists[unique_terms] = np.arange(len(unique_terms))

        # Pad each term's last strip with a sentinel query id.
        self._lengths = -(-query_counts // _STRIP_SIZE)
        self._starts = np.cumsum(self._lengths, dtype=np.int32) - self._lengths
        strip_sizes = np.full(self._lengths.sum(), _STRIP_SIZE, np.uint8)
        strip_sizes[self._starts + self._lengths - 1] = (
            query_counts - 1
        ) % _STRIP_SIZE + 1
        self._strips = np.full(
            (len(strip_sizes), _STRIP_SIZE), self.size, query_ids.dtype
        )
        self._strips[np.arange(_STRIP_SIZE) < strip_sizes[:, None]] = query_ids

        dense_terms = _select_dense_terms(query_counts / self.size * np.exp(-self._idf))
        self._row_of = np.full(len(unique_terms), -1, np.int16)
        self._row_of[dense_terms] = np.arange(len(dense_terms))
        self._rows = np.zeros((len(dense_terms), self.size + 1), np.float32)
        for row, term in zip(self._rows, dense_terms, strict=True):
            row[self._strips[self._starts[term] :][: self._lengths[term]]] = 1

    def scores(self, docs: list[bytes]) -> np.ndarray:
        """Return the BM25 score matrix, with one row per query and one column per document."""
        doc_idx, terms, counts = _decode_postings(docs)
        relative_lengths = (
            np.bincount(doc_idx, counts, len(docs)) / self._corpus.mean_words
        )
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_lengths
        )
        term_idx = self._lists.take(terms).astype(np.int64)
        matched = np.flatnonzero(term_idx >= 0)
        doc_idx = doc_idx[matched]
        counts = counts[matched]
        term_idx = term_idx[matched]
        weights = self._idf[term_idx] * (counts * (_SATURATION + 1))
        weights = (
            np.rint(weights / (counts + length_norm[doc_idx]) / _SCORE_UNIT)
            * _SCORE_UNIT
        )

        row_idx = self._row_of[term_idx]
        dense = np.flatnonzero(row_idx >= 0)
        sparse = np.flatnonzero(row_idx < 0)
        dense_weights = np.zeros((len(docs), len(self._rows)))
        dense_weights[doc_idx[dense], row_idx[dense]] = weights[dense]
        scores = self._row_sums(dense_weights)
        self._add_matches(scores, doc_idx[sparse], term_idx[sparse], weights[sparse])
        return scores[:, :-1].T

    def _row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Multiply weights by the dense term matrix, splitting large sums in two to stay exact."""
        over_limit = np.flatnonzero(weights.sum(axis=1) >= _SINGLE_LIMIT)
        coarse_weights = np.floor(weights[over_limit] / _COARSE_UNIT) * _COARSE_UNIT
        split_weights = np.concatenate([weights, coarse_weights], dtype=np.float32)
        split_weights[over_limit] -= coarse_weights
        sums, coarse_sums = np.split(split_weights @ self._rows, [len(weights)])
        sums = sums.astype(np.float64)
        for doc_idx, coarse_sum in zip(over_limit, coarse_sums, strict=True):
            sums[doc_idx] += coarse_sum
        return sums

    def _add_matches(
        self,
        scores: np.ndarray,
        owners: np.ndarray,
        term_idx: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add sparse-term scores one document at a time, since each can match the entire index."""
        starts = self._starts[term_idx]
        lengths = self._lengths[term_idx].astype(np.int64)
        bounds = owners.searchsorted(np.arange(len(scores) + 1)).tolist()
        for doc_scores, span in zip(
            scores, starmap(slice, pairwise(bounds)), strict=True
        ):
            query_ids = self._strips.take(ranges(starts[span], lengths[span]), axis=0)
            np.add.at(
                doc_scores,
                query_ids.ravel(),
                weights[span].repeat(lengths[span] * _STRIP_SIZE),
            )


class _TopKHits:
    """A running buffer of the top ``depth`` hits per query. Ties go to the earlier document.

    A hit is buffered only if it exceeds the query's threshold, a score ``depth`` hits have reached.
    """

    def __init__(self, num_queries: int, depth: int):
        self.seen, self._depth = 0, depth
        self._hits = np.full((num_queries, 2 * depth + _BLOCK_TEXTS), -1, np.int64)
        self._filled = np.zeros(num_queries, np.int64)
        self._floors = np.full(num_queries, -np.inf)

    def add(self, scores: np.ndarray) -> None:
        """Add the scores of the next block, given as one column per document."""
        for doc_scores in scores.T:
            query_ids = np.flatnonzero(doc_scores > self._floors)
            hits = (doc_scores[query_ids] * (2**_POSITION_BITS / _SCORE_UNIT)).astype(
                np.int64
            )
            self._hits[query_ids, self._filled[query_ids]] = (
                hits | _MAX_POSITION - self.seen
            )
            self._filled[query_ids] += 1
            self.seen += 1
        if self._filled.max() > 2 * self._depth:
            self._floors = (self.best()[:, 0] >> _POSITION_BITS) * _SCORE_UNIT

    def best(self) -> np.ndarray:
        """Return one row of top-k hits per query, with the lowest first, and discard the rest."""
        candidates = self._hits[:, : self._filled.max()]
        cutoff = max(candidates.shape[1] - self._depth, 0)
        candidates.partition(cutoff, axis=1)
        top_hits = candidates[:, cutoff:].copy()
        self._filled[:] = num_hits = top_hits.shape[1]
        candidates[:, :num_hits], candidates[:, num_hits:] = top_hits, -1
        return top_hits


class Neighbours:
    """A distributed top-k search of ``docs`` (doc_id, content, postings). Inputs must be non-empty.

    Each task contributes ``depth`` hits per query, so a ranking is at least that long or covers all
    documents. After the search, ``complete`` indicates whether it covers all documents.
    """

    def __init__(
        self, docs: DataFrame, queries: list[bytes], corpus: Broadcast, depth: int
    ):
        self._texts = docs
        self._queries = queries
        self._corpus = corpus
        self._depth = depth

    @contextmanager
    def hits(self) -> Iterator[DataFrame]:
        """Run the search and yield the hits for ``Rankings``, staged on the cluster until exit."""
        spark = self._texts.sparkSession
        doc_schema = self._texts.drop("postings").schema.simpleString()
        broadcast_queries = spark.sparkContext.broadcast(self._queries)
        hits_df = map_batches(
            self._texts.sortWithinPartitions(F.asc_nulls_last("doc_id"), "content"),
            partial(_search_partition, broadcast_queries, self._corpus, self._depth),
            f"found array<{doc_schema}>, hits binary, complete boolean",
        )
        with staged(hits_df, get_shared_dir(spark)) as staged_df:
            broadcast_queries.destroy()
            self.complete = all(
                row.complete for row in staged_df.select("complete").collect()
            )
            yield staged_df


class Rankings:
    """Per-query rankings merged from partial search results. Ties go to the lowest id, nulls last.

    ``found`` holds the rows of the retrieved documents, without their postings.
    """

    def __init__(self, results: pa.Table, num_queries: int):
        docs = pa.Table.from_struct_array(pc.list_flatten(results["found"]))
        order = pc.sort_indices(
            docs, [("doc_id", "ascending"), ("content", "ascending")]
        )
        self.found = docs.take(order)
        self._rows = np.argsort(order.to_numpy())
        # Use zero-copy views of the Arrow buffers so each hit is held in memory only once.
        hits = [
            np.frombuffer(encoded.as_buffer(), np.int64) for encoded in results["hits"]
        ]
        self._hits = [chunk_hits.reshape(num_queries, -1) for chunk_hits in hits]
        hit_counts = np.array([chunk_hits.shape[1] for chunk_hits in self._hits])
        doc_counts = pc.list_value_length(results["found"]).to_numpy()
        self._firsts = np.repeat(np.cumsum(doc_counts) - doc_counts, hit_counts)
        self._is_end = np.zeros(hit_counts.sum(), bool)
        self._is_end[np.cumsum(hit_counts) - hit_counts] = ~results[
            "complete"
        ].to_numpy()

    def of(self, query: int, top_k: int | None = None) -> np.ndarray:
        """Return row indices into ``found``, best first. No omitted document outranks any of them.

        If ``top_k`` is set, rank only that many hits, plus any that tie with the last.
        """
        hits = np.concatenate([chunk_hits[query] for chunk_hits in self._hits])
        scores = hits >> _POSITION_BITS
        min_score = (
            np.partition(scores, -top_k)[-top_k]
            if top_k and top_k < len(hits)
            else scores.min()
        )
        selected = np.flatnonzero(scores >= min_score)
        row_idx = self._rows[self._firsts[selected] + (hits[selected] & _MAX_POSITION)]
        order = np.lexsort((row_idx, -scores[selected]))
        cutoffs = np.flatnonzero(self._is_end[selected[order]])
        return row_idx[order[: cutoffs[0] + 1] if len(cutoffs) else order]


def _decode_postings(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, term id and count of each posting."""
    postings = np.frombuffer(b"".join(docs), np.uint32).astype(np.int64)
    doc_idx = np.repeat(np.arange(len(docs)), [len(doc) // 4 for doc in docs])
    return doc_idx, postings >> _COUNT_BITS, postings & _MAX_COUNT


def _build_inverted_index(
    queries: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, the query count per term, and the query ids grouped by term."""
    terms = decode_posting_terms(queries)
    query_ids = np.arange(len(queries), dtype=np.min_scalar_type(len(queries)))
    query_ids_by_term = query_ids.repeat([len(query) // 4 for query in queries])[
        terms.argsort()
    ]
    unique_terms, query_counts = np.unique(terms, return_counts=True)
    return unique_terms, query_counts.astype(np.int32), query_ids_by_term


def _select_dense_terms(match_rates: np.ndarray) -> np.ndarray:
    """Select the terms to store as dense rows, by the fraction of query-document pairs matched."""
    terms = np.flatnonzero(match_rates * _DENSE > 1)
    return terms[np.argsort(-match_rates[terms])[:_MAX_ROWS]]


def _search_partition(
    queries: Broadcast, corpus: Broadcast, depth: int, batches: Batches
) -> Batches:
    """Yield one row per document chunk. Hits index into ``found``, each query's lowest first."""
    for docs, hits in _search_chunks(
        QueryIndex(queries.value, corpus.value), depth, batches
    ):
        positions = ~hits & _MAX_POSITION
        is_hit = np.bincount(positions.ravel(), minlength=len(docs)) > 0
        hits = hits & ~_MAX_POSITION | (np.cumsum(is_hit) - 1)[positions]
        hit_docs = pa.ListArray.from_arrays(
            [0, is_hit.sum()], docs.filter(is_hit).to_struct_array()
        )
        is_complete = hits.shape[1] == len(docs)
        yield pa.record_batch(
            {"found": hit_docs, "hits": [hits.tobytes()], "complete": [is_complete]}
        )


def _search_chunks(
    index: QueryIndex, depth: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield document chunks that fit the hit position range, with their top-k hits per query."""
    doc_blocks = []
    hits = _TopKHits(index.size, depth)
    for batch in batches:
        sizes = pc.binary_length(batch["postings"]).to_numpy()
        for span in split_by_weight(
            np.maximum(sizes, _BLOCK_BYTES // _BLOCK_TEXTS), _BLOCK_BYTES
        ):
            block = batch[span]
            hits.add(index.scores(block["postings"].to_pylist()))
            # Copy the rows, since a slice would keep the batch's postings in memory.
            doc_blocks.append(
                block.drop_columns("postings").take(np.arange(len(block)))
            )
            if hits.seen + _BLOCK_TEXTS > _MAX_POSITION:
                yield pa.concat_batches(doc_blocks), hits.best()
                doc_blocks = []
                hits = _TopKHits(index.size, depth)
    if doc_blocks:
        yield pa.concat_batches(doc_blocks), hits.best()
