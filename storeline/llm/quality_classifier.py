"""Score document quality using random-indexing word vectors.

Each word has a sparse random *index vector* derived from its hash. Its *context vector* is the sum
of the index vectors of adjacent words across the corpus (Kanerva et al., 2000). Context vectors
are stored in a fixed-size table indexed by hash, so the model doesn't grow with the vocabulary.
They are pooled per document, and a small neural network maps the result to a probability.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.network import Network, train_network
from storeline.llm.tasks import (
    Batches,
    map_batches,
    aggregate_counts,
    rebatch_by_text_size,
)
from storeline.llm.words import split_words, count_terms
from storeline.session import stored

_WORD_BITS = 16
_DIMENSIONS = 64
_NONZEROS = 2
_FEATURES = _DIMENSIONS + 6


@dataclass(frozen=True)
class QualityModel:
    """L2-normalized context vectors indexed by word hash, and the classifier trained on them."""

    vectors: np.ndarray
    network: Network


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    hidden_size: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all ``docs`` (doc_id, text) and the classifier on ``labels``.

    ``labels`` has columns doc_id and quality. The classifier is trained on at most ``max_examples``
    labelled documents, sampled by hash. Labels other than 0 and 1, including null, are ignored. If
    an id has several labels, the minimum is used. With no labels, every score is 0.5.
    """
    vectors = train_word_vectors(docs)
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    # Downsample first so that each task doesn't send its top ``max_examples`` rows to one task.
    candidates = valid_labels.filter(
        F.pmod(sample_hash, F.lit(valid_labels.count() + 1)) < 2 * max_examples
    )
    sampled_labels = candidates.groupBy("doc_id").agg(
        F.expr("int(min(quality)) AS label")
    )
    sampled_labels = stored(sampled_labels.orderBy(sample_hash).limit(max_examples))
    training_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    schema = f"{training_docs.drop('text').schema.toDDL()}, features array<float>"
    features_df = map_batches(
        training_docs, partial(_with_features, broadcast_vectors), schema
    )
    examples = features_df.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    table = examples.toArrow().sort_by("doc_id")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    )
    network = train_network(
        features.astype(float), table["label"].to_numpy(), hidden_size, seed
    )
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and ``score``, the probability of label 1, for each row of ``docs``.

    The score depends only on the full ``text``, so identical texts get the same score. Null text
    is scored as an empty string, using zero vectors. Null and duplicate ids are passed through.
    Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"{docs.select('doc_id').schema.toDDL()}, score double"
    return map_batches(
        docs.select("doc_id", "text"), partial(_score_batches, broadcast_model), schema
    )


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return an L2-normalized context vector per word hash, with the common component removed."""
    shape = (1 << _WORD_BITS, _DIMENSIONS)
    contexts = aggregate_counts(docs.select("text"), _count_contexts, shape).astype(
        np.float32
    )
    mean_direction = _l2_normalize(contexts.sum(axis=0))
    contexts -= np.outer(contexts @ mean_direction, mean_direction)
    return _l2_normalize(contexts)


def compute_pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return the mean-pooled word vector and six summary features for each text.

    Mean pooling can't distinguish a text from the same text repeated. The extra features capture
    the norms of the mean and the sum, the word count, and the ratios of distinct words and of
    words that occur only once.
    """
    text_indices, terms, counts = count_terms(split_words(texts), 40)
    vector_indices = terms >> (40 - _WORD_BITS)
    features = np.zeros((len(texts), _FEATURES), np.float32)
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    for row, (start, end) in zip(features, pairwise(bounds), strict=True):
        if start < end:
            term_counts = counts[start:end]
            num_words = term_counts.sum()
            distinct_ratio = len(term_counts) / term_counts.sum()
            mean = (term_counts / num_words).astype(np.float32) @ vectors.take(
                vector_indices[start:end], axis=0
            )
            squared_norm = mean @ mean
            norms = np.sqrt(squared_norm), np.log(squared_norm * num_words + 1e-3)
            diversity = (
                distinct_ratio,
                np.log(distinct_ratio),
                (term_counts == 1).mean(),
            )
            row[:_DIMENSIONS], row[_DIMENSIONS:] = mean, (
                *norms,
                np.log1p(num_words),
                *diversity,
            )
    return features


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-3)


def _count_contexts(batches: Batches) -> np.ndarray:
    """Add each word's index vector to its neighbours' contexts, rotated by 1 for the next word."""
    contexts = np.zeros(_DIMENSIONS << _WORD_BITS, np.int32)
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        same_text = (np.diff(words.owners) == 0).astype(np.int32)
        offsets = (words.hashes >> (64 - _WORD_BITS)).astype(np.int64) * _DIMENSIONS
        for hash_byte in words.hashes.view(np.uint8).reshape(-1, 8).T[:_NONZEROS]:
            signs = 1 - 2 * (hash_byte >> 7).astype(np.int32)
            np.add.at(
                contexts,
                offsets[:-1] + hash_byte[1:] % _DIMENSIONS,
                signs[1:] * same_text,
            )
            np.add.at(
                contexts,
                offsets[1:] + (hash_byte[:-1] + 1) % _DIMENSIONS,
                signs[:-1] * same_text,
            )
    return contexts


def _with_features(vectors: Broadcast, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        features = pa.array(list(compute_pooled_features(batch["text"], vectors.value)))
        yield batch.drop_columns("text").append_column("features", features)


def _score_batches(model: Broadcast, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        features = compute_pooled_features(batch["text"], model.value.vectors)
        scores = model.value.network.probabilities(features).round(9)
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
