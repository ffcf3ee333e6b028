"""Tests for lossless sequence packing and for retrieval against a reference BM25 formula."""

import math
import os
import tracemalloc
import weakref
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storeline.llm import bm25, jobs, tokens
from storeline.llm.bm25 import CorpusStatistics, Neighbours, QueryIndex, encode_postings
from storeline.llm.packing import PackingConfig, pack_documents, assemble_sequences
from storeline.session import get_shared_dir
from storeline.sources.filesystem import FileSystem
from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_dataset_dir, read_fixture_table, collect_tuples


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(rows: list[tuple]) -> dict[int | None, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text, *_ in rows
    }


def sequence_lengths(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_every_token_is_packed_exactly_once(spark):
    rows = [*[(n, generate_text(n, 5 + n)) for n in range(200)], *make_edge_case_rows()]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    pieces = pack_documents(
        docs, PackingConfig(tokenizer_path(), 256, shard_bytes=100_000)
    ).collect()
    expected = token_ids(rows)
    row_counts = Counter(row[0] for row in rows)
    coverage = {doc_id: np.zeros(len(ids), int) for doc_id, ids in expected.items()}
    for piece in pieces:
        span = slice(piece.start, piece.start + piece.length)
        assert np.frombuffer(piece.ids, "<u4").tolist() == expected[piece.doc_id][span]
        assert piece.doc_tokens == len(expected[piece.doc_id])
        coverage[piece.doc_id][span] += 1
    assert all((coverage[doc_id] == row_counts[doc_id]).all() for doc_id in row_counts)
    assert max(sequence_lengths(pieces)) == 256


def test_fixture_documents_are_packed_with_little_padding(spark):
    expected = token_ids(
        collect_tuples(read_fixture_table("documents", "sf0.01"), "doc_id", "text")
    )
    pieces = jobs.sequence_pieces(spark, get_dataset_dir("sf0.01")).collect()
    for piece in pieces:
        ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, expected.values())) > 0.995 * 2048 * len(lengths)
    )


def test_sequences_group_documents_by_topic_without_duplicates(spark):
    def generate_topic_text(n: int) -> str:
        return (
            " ".join(generate_text(f"topic {n % 10}", 30).split()[n % 3 :: 2])
            + " "
            + generate_text(n, 6)
        )

    rows = [(n, generate_topic_text(n)) for n in range(400)] + [
        (0, generate_topic_text(0))
    ] * 2
    docs = create_documents_df(spark, rows)
    config = PackingConfig(tokenizer_path(), 200)
    pieces = collect_tuples(
        pack_documents(docs, config), "sequence_id", "doc_id", "start"
    )
    docs_by_sequence = defaultdict(list)
    for sequence_id, doc_id, _ in pieces:
        docs_by_sequence[sequence_id].append(doc_id)
    assert (
        np.mean(
            [
                len({doc_id % 10 for doc_id in doc_ids}) == 1
                for doc_ids in docs_by_sequence.values()
            ]
        )
        > 0.7
    )
    assert all(
        len(doc_ids) == len(set(doc_ids)) for doc_ids in docs_by_sequence.values()
    )
    repacked = pack_documents(docs.repartition(5), config)
    assert sorted(collect_tuples(repacked, "sequence_id", "doc_id", "start")) == sorted(
        pieces
    )


def test_seeds_get_their_best_unused_neighbours_from_all_shards(spark):
    rows = [(n, generate_text(n, 15 + n % 30)) for n in range(300)]
    term_freqs = [Counter(split_lowercase_words(text)) for _, text in rows]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    idf = {word: math.log(301 / (n + 0.5)) for word, n in doc_freqs.items()}
    mean_words = np.mean([tf.total() for tf in term_freqs])

    def compute_bm25(query: Counter, tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_words)
        return sum(
            idf[word] * tf[word] * 2.2 / (tf[word] + length_norm) for word in query
        )

    config = PackingConfig(tokenizer_path(), 400, shard_bytes=20_000)
    pieces = (
        pack_documents(create_documents_df(spark, rows), config)
        .sort("sequence_id", "offset")
        .collect()
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 10
    unused_ids, is_best = set(range(300)), []
    for piece in pieces:
        if piece.offset == 0:
            seed_query = term_freqs[piece.doc_id]
        else:
            best_score = max(
                compute_bm25(seed_query, term_freqs[doc_id]) for doc_id in unused_ids
            )
            is_best.append(
                compute_bm25(seed_query, term_freqs[piece.doc_id])
                == pytest.approx(best_score, 1e-3)
            )
        if piece.start + piece.length == piece.doc_tokens:
            unused_ids.remove(piece.doc_id)
    assert not unused_ids and np.mean(is_best) > 0.99


def test_packing_is_independent_of_search_depth_and_partitioning(spark, monkeypatch):
    rows = [(n, generate_text(n % 50, 5 + n % 50)) for n in range(70)] + [
        (None, ""),
        (70, None),
    ]
    docs = create_documents_df(spark, rows)
    config = PackingConfig(tokenizer_path(), 500)
    expected = Counter(map(str, pack_documents(docs, config).collect()))
    for name, value in {"_SEEDS": 8, "_HITS": 1, "_HELD_RUNS": 30}.items():
        monkeypatch.setattr(f"storeline.llm.packing.{name}", value)
    searches = []

    def shallow_search(texts, queries, corpus, depth):
        depth = depth if len(queries) == 1 else 5
        searches.append(Neighbours(texts.repartition(3), queries, corpus, depth))
        return searches[-1]

    monkeypatch.setattr("storeline.llm.packing.Neighbours", shallow_search)
    assert Counter(map(str, pack_documents(docs, config).collect())) == expected
    assert sum(not search.complete for search in searches) > 2


def test_previous_searches_and_staged_tables_are_released(spark, monkeypatch):
    shared_dir = get_shared_dir(spark)
    search_refs = []
    staged_snapshots = []

    def list_staged_tables() -> list[str]:
        return FileSystem(spark, shared_dir).names(f"{shared_dir}/staged-*")

    def search_spy(*args):
        assert not any(ref() for ref in search_refs)
        search_refs.append(weakref.ref(search := Neighbours(*args)))
        staged_snapshots.append(list_staged_tables())
        return search

    for name, value in {"_SEEDS": 3, "_HELD_RUNS": 4, "Neighbours": search_spy}.items():
        monkeypatch.setattr(f"storeline.llm.packing.{name}", value)
    rows = [(n, generate_text(n, 20)) for n in range(30)]
    pieces = pack_documents(
        create_documents_df(spark, rows), PackingConfig(tokenizer_path(), 150)
    ).collect()
    assert sum(sequence_lengths(pieces)) == sum(map(len, token_ids(rows).values()))
    assert max(map(len, staged_snapshots)) == 1 < len(set(sum(staged_snapshots, [])))
    assert not list_staged_tables()


def test_hits_and_runs_do_not_pass_through_the_driver(spark, monkeypatch):
    rows = [(n, generate_text(n, 3)) for n in range(1500)]
    docs = create_documents_df(spark, rows)
    transfer_sizes = []
    to_arrow = type(docs).toArrow
    create_df = type(spark).createDataFrame

    def record_size(table: pa.Table) -> pa.Table:
        transfer_sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(docs), "toArrow", lambda df: record_size(to_arrow(df)))
    monkeypatch.setattr(
        type(spark),
        "createDataFrame",
        lambda session, table: create_df(session, record_size(table)),
    )
    monkeypatch.setattr("storeline.llm.packing._SEEDS", 4)
    pieces = pack_documents(docs, PackingConfig(tokenizer_path())).collect()
    assert sum(sequence_lengths(pieces)) == sum(map(len, token_ids(rows).values()))
    assert 0 < max(transfer_sizes) < 1000


def test_seed_term_limit_shrinks_batches_without_changing_output(spark, monkeypatch):
    rows = [(n, generate_text(n, 900 if n == 0 else 100)) for n in range(20)]
    docs = create_documents_df(spark, rows)
    config = PackingConfig(tokenizer_path(), 400)
    batches = []
    expected = Counter(map(str, pack_documents(docs, config).collect()))

    def search_spy(texts, queries, corpus, depth):
        batches.append([len(query) // 4 for query in queries])
        return Neighbours(texts, queries, corpus, depth)

    monkeypatch.setattr("storeline.llm.packing._SEED_TERMS", 400, raising=False)
    monkeypatch.setattr("storeline.llm.packing.Neighbours", search_spy)
    assert Counter(map(str, pack_documents(docs, config).collect())) == expected
    assert (
        all(sum(term_counts[:-1]) < 400 for term_counts in batches)
        and max(map(len, batches)) > 1
    )
    assert batches[0] == [len(set(split_lowercase_words(rows[0][1])))]


def test_heavily_duplicated_seed_causes_no_redundant_searches(spark, monkeypatch):
    rows = [(0, generate_text(0, 20))] * 100 + [
        (n, generate_text(n, 20)) for n in range(1, 200)
    ]
    docs = create_documents_df(spark, rows)
    config = PackingConfig(tokenizer_path(), 80)
    batches = []
    expected = Counter(map(str, pack_documents(docs, config).collect()))

    def search_spy(texts, queries, corpus, depth):
        batches.append(queries)
        return Neighbours(texts, queries, corpus, depth)

    monkeypatch.setattr("storeline.llm.packing._HITS", 12_800)
    monkeypatch.setattr("storeline.llm.packing.Neighbours", search_spy)
    assert Counter(map(str, pack_documents(docs, config).collect())) == expected
    assert sum(batches[0][0] in queries for queries in batches) == 1


def test_corpus_statistics_cover_all_rows_without_an_extra_scan(spark, monkeypatch):
    rows = [(n, generate_text(n % 7, 30)) for n in range(20)] + [
        (20, None),
        (21, ""),
        (22, "Cat " * 1500),
    ]
    rows_read = spark.sparkContext.accumulator(0)
    statistics = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def search_spy(texts, queries, corpus, depth):
        statistics.append(corpus.value)
        return Neighbours(texts, queries, corpus, depth)

    monkeypatch.setattr("storeline.llm.packing.Neighbours", search_spy)
    docs = create_documents_df(spark, rows)
    pack_documents(
        docs.mapInArrow(count_rows, docs.schema), PackingConfig(tokenizer_path())
    ).collect()
    term_freqs = [Counter(split_lowercase_words(text or "")) for _, text in rows]
    doc_freqs = np.array(
        [0, *Counter(word for tf in term_freqs for word in tf).values()]
    )
    expected = CorpusStatistics.of(
        doc_freqs, len(rows), sum(tf.total() for tf in term_freqs)
    )
    assert np.array_equal(
        np.sort(statistics[0].idf)[: len(doc_freqs)], np.sort(expected.idf)
    )
    assert statistics[0].mean_words == expected.mean_words
    # One scan finds the distinct texts, and a second numbers their duplicates.
    assert rows_read.value == 2 * len(rows)


@pytest.mark.parametrize(("texts", "terms"), [(300, 250), (128, 20_000)])
def test_searching_a_full_seed_batch_uses_bounded_memory(texts, terms):
    rng = np.random.default_rng(5)
    vocab_size = 200_000

    def make_postings(num_docs: int, terms_per_doc: int) -> list[bytes]:
        term_ids = np.concatenate(
            [rng.choice(vocab_size, terms_per_doc, False) for _ in range(num_docs)]
        )
        return encode_postings(
            np.full(num_docs, terms_per_doc), term_ids, np.ones_like(term_ids)
        )

    queries = SimpleNamespace(value=make_postings(8192, 256))
    corpus = SimpleNamespace(
        value=CorpusStatistics.of(np.full(vocab_size, 10), 8192, 1 << 21)
    )
    batch = pa.record_batch(
        {"doc_id": range(texts), "postings": make_postings(texts, terms)}
    )
    tracemalloc.start()
    try:
        (result,) = bm25._search_partition(queries, corpus, 85, iter([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result["hits"][0].as_py()) == 8192 * 85 * 8
    assert peak_bytes < 80 << 20


def test_top_k_ranking_is_a_prefix_of_the_full_ranking(spark):
    rng = np.random.default_rng(4)
    term_freqs = [
        Counter(rng.integers(0, 12, rng.integers(0, 4)).tolist()) for _ in range(300)
    ]
    terms, counts = np.array([entry for tf in term_freqs for entry in tf.items()]).T
    corpus = CorpusStatistics.of(np.bincount(terms), len(term_freqs), counts.sum())
    postings = encode_postings(np.array([len(tf) for tf in term_freqs]), terms, counts)
    table = pa.table(
        {"doc_id": range(300), "content": [b""] * 300, "postings": postings}
    )
    texts = spark.createDataFrame(table).repartition(3)
    queries = postings[:20]
    with Neighbours(
        texts, queries, spark.sparkContext.broadcast(corpus), 30
    ).hits() as hits:
        rankings = bm25.Rankings(hits.toArrow(), len(queries))
    doc_ids = rankings.found["doc_id"].to_numpy()
    for query_index, scores in enumerate(QueryIndex(queries, corpus).scores(postings)):
        expected = np.argsort(-scores, kind="stable").tolist()
        for top_k, min_hits in ((1, 1), (10, 10), (80, 30), (500, 30), (None, 30)):
            ranked = doc_ids[rankings.of(query_index, top_k)].tolist()
            assert len(ranked) >= min_hits and ranked == expected[: len(ranked)]


def test_heavily_duplicated_text_is_distributed_across_shards(spark):
    docs = create_documents_df(spark, [(7, generate_text(7, 50))] * 2000, partitions=1)
    pieces = pack_documents(
        docs, PackingConfig(tokenizer_path(), shard_bytes=250_000)
    ).filter("start = 0")
    docs_per_shard = Counter(
        sequence_id >> 32 for (sequence_id,) in collect_tuples(pieces, "sequence_id")
    )
    assert docs_per_shard.total() == 2000 and max(docs_per_shard.values()) < 300


@pytest.mark.parametrize(
    ("words", "padded"), [(15, [16]), (17, [16, 2]), (18, [16, 16])]
)
def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, words, padded):
    rows = [(1, "cat " * words)]
    pieces = pack_documents(
        create_documents_df(spark, rows), PackingConfig(tokenizer_path(), 16)
    )
    sequences = assemble_sequences(pieces, 16).orderBy("sequence_id").collect()
    ids = [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences]
    assert list(map(len, ids)) == padded
    assert sum(ids, []) == token_ids(rows)[1] + [0] * (sum(padded) - words - 1)


def test_handles_empty_input_and_null_or_empty_text(spark):
    config = PackingConfig(tokenizer_path())
    assert pack_documents(create_documents_df(spark, []), config).isEmpty()
    pieces = pack_documents(create_documents_df(spark, [(2, None), (1, "")]), config)
    assert collect_tuples(pieces, "doc_id", "offset", "length") == [
        (1, 0, 1),
        (2, 1, 1),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_with_a_small_word_cache(monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 6)
    monkeypatch.setattr(tokens, "_POOL_IDS", 2000)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = tokens.Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    assert encoder._by_word == name.startswith("word")
    rng = np.random.default_rng(0)
    alphabet = [
        *"aaBJ's1..,\u030cΣİé \n\t\x0b\x1c\u0301\u00a0\u2028😀",
        "<|endoftext|>",
    ]
    for seed in range(30):
        texts = [
            "",
            generate_text(seed),
            *["".join(rng.choice(alphabet, 40)) for _ in range(10)],
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_index_scores_match_the_bm25_formula():
    rng = np.random.default_rng(2)
    term_freqs = [
        Counter((rng.zipf(1.3, rng.integers(0, 60)) % 500).tolist()) for _ in range(200)
    ]
    terms, counts = np.array([entry for tf in term_freqs for entry in tf.items()]).T
    doc_freqs = np.bincount(terms)
    total_words = counts.sum()
    corpus = CorpusStatistics.of(doc_freqs, len(term_freqs), total_words)
    postings = encode_postings(np.array([len(tf) for tf in term_freqs]), terms, counts)
    scores = QueryIndex(postings, corpus).scores(postings)

    def compute_bm25(query: Counter, tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() * 200 / total_words)
        idf = {
            t: math.log(1 + (200 - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5))
            for t in query
        }
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm) for term in query
        )

    for query_index in range(0, 200, 10):
        expected = [
            compute_bm25(term_freqs[query_index], tf)
            for tf in term_freqs
            if tf is not term_freqs[query_index]
        ]
        assert np.delete(scores[query_index], query_index) == pytest.approx(
            expected, 1e-3
        )


def test_high_scores_on_common_terms_are_bit_exact(monkeypatch):
    rng = np.random.default_rng(6)
    sizes = rng.integers(0, 1000, 100)
    terms = np.concatenate([rng.choice(1000, size, False) for size in sizes])
    counts = rng.integers(1, 20, len(terms))
    corpus = CorpusStatistics.of(np.bincount(terms), 1000, 10 * counts.sum())
    postings = encode_postings(sizes, terms, counts)
    scores = QueryIndex(postings, corpus).scores(postings)
    assert (scores != scores.astype(np.float32)).any()
    monkeypatch.setattr(bm25, "_MAX_ROWS", 0)
    assert np.array_equal(scores, QueryIndex(postings, corpus).scores(postings))


@pytest.mark.parametrize("depth", [1, 50, 700, 5000])
def test_pruning_low_scores_preserves_top_k_hits_and_ties(depth):
    scores = np.random.default_rng(3).integers(0, 40, (4, 3000)).astype(float)
    scores[0], scores[1] = 0, np.arange(3000)
    hits = bm25._TopKHits(len(scores), depth)
    for block in np.array_split(scores, 31, axis=1):
        hits.add(block)
    top_hits = hits.best()
    positions = ~np.sort(top_hits)[:, ::-1] & bm25._MAX_POSITION
    assert positions.tolist() == np.argsort(-scores, kind="stable")[:, :depth].tolist()
    assert top_hits[:, 0].tolist() == top_hits.min(axis=1).tolist()


def test_encoder_matches_tokenizer_on_mixed_simple_and_complex_words():
    tokenizer = Tokenizer.from_file(PackingConfig().tokenizer)
    encoder = tokens.Encoder(tokenizer.to_str())
    simple_words = f"straße ÿþð a {'è' * 5000} {generate_text(1, 400, 'fr').lower().replace('.', '')}"
    complex_words = "a÷b ÉCOLE it's e\u0301 x1 end</w> µm 12"
    for text in (
        simple_words,
        complex_words,
        f"new {complex_words}! word {simple_words}s",
        simple_words,
        "",
    ):
        (ids,) = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
