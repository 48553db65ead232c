from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import decontamination
from cartilha.llm.decontamination import Decontaminator
from cartilha.llm.simhash import HammingIndex, WindowFingerprints
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    create_edge_case_documents,
    make_text,
)
from tests.support import assert_rows_equal, collect_rows, table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def random_uint64s(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def max_window_similarity(text: str, item: str) -> float:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4))

    words = text.split()
    size = len(item.split())
    item_shingles = count_shingles(item.split())
    windows = (
        count_shingles(words[n : n + size])
        for n in range(max(len(words) - size + 1, 1))
    )
    return max(
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    )


def collect_leaks_by_document(result_df) -> dict[int, dict[int, float]]:
    rows = collect_rows(result_df, "doc_id", "leaks")
    return {
        doc_id: {leak["item_id"]: leak["similarity"] for leak in leaks}
        for doc_id, leaks in rows
        if leaks
    }


@pytest.mark.parametrize("size", [1, 21, 255])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(size):
    shingles = random_uint64s(3000, seed=1)
    starts = np.array([0, 700, 3000 - size])
    expected = [
        sum(2**bit for bit in range(64) if 2 * sum(s >> bit & 1 for s in window) > size)
        for window in (shingles[start : start + size].tolist() for start in starts)
    ]
    assert (
        WindowFingerprints(shingles).between(starts, starts + size).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 2, 7, 13])
def test_hamming_index_matches_brute_force_radius_search(radius):
    fingerprints = random_uint64s(300, seed=2)
    rng = np.random.default_rng(3)
    flip_masks = [
        sum(2 ** int(bit) for bit in rng.permutation(64)[: n % 16]) for n in range(6000)
    ]
    queries = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    matches = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*batch)
    }
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    assert matches == set(map(tuple, np.argwhere(distances <= radius)))


def test_finds_exact_copies_at_any_length_and_offset(spark):
    items = [
        (size, make_text(size, seed=size)) for size in [*range(5, 90), 150, 300, 900]
    ]
    cases = [
        (size, item, offset) for size, item in items for offset in (0, 1, 2, 3, 5, 8)
    ]
    texts = [
        f"{make_text(n, -1)} «{item.upper()}», {make_text(n % 3, -2)}"
        for _, item, n in cases
    ]
    result_df = Decontaminator().find(
        create_documents_df(spark, texts), table(spark, BENCHMARK_SCHEMA, *items)
    )
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)")
    assert_rows_equal(
        leaks_df,
        [
            (n, size, offset, offset + size, 1.0)
            for n, (size, _, offset) in enumerate(cases)
        ],
    )


def test_finds_edited_copies_with_exact_similarity_and_high_recall(spark):
    items = [(n, make_text(50 + n, seed=n)) for n in range(60)]
    texts = [
        f"{make_text(20, 1000 + n)} {replace_random_words(items[n % 60][1], 1 + n // 120, n)} {make_text(9, 2000 + n)}"
        for n in range(360)
    ]
    similarities = {
        n: max_window_similarity(text, items[n % 60][1]) for n, text in enumerate(texts)
    }
    expected = {
        n: {n % 60: similarity}
        for n, similarity in similarities.items()
        if similarity >= 0.8
    }
    result_df = Decontaminator().find(
        create_documents_df(spark, texts), table(spark, BENCHMARK_SCHEMA, *items)
    )
    leaks = collect_leaks_by_document(result_df)
    assert all(expected[doc_id] == doc_leaks for doc_id, doc_leaks in leaks.items())
    assert 100 < 0.95 * len(expected) <= len(leaks) <= len(expected) < 300


def test_finds_leaks_in_documents_slightly_shorter_than_benchmark_item(spark):
    items = [(size, make_text(size, seed=size)) for size in range(20, 70)]
    texts = [make_text(size - (size - 4) // 8, seed=size) for size, _ in items]
    result_df = Decontaminator().find(
        create_documents_df(spark, texts), table(spark, BENCHMARK_SCHEMA, *items)
    )
    assert len(collect_leaks_by_document(result_df)) >= 48


def test_finds_all_leaks_when_benchmark_exceeds_index_and_broadcast_limits(spark):
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, *[(n, make_text(30, n)) for n in range(4)]
    )
    docs_df = create_documents_df(
        spark,
        [f"{make_text(30, 3)} {make_text(30, 0)} {make_text(30, 2)}", make_text(30, 9)],
    )
    result_df = Decontaminator(index_chars=200, broadcast_chars=400).find(
        docs_df, benchmark_df
    )
    assert collect_rows(result_df.orderBy("doc_id"), "leaks.item_id") == [
        ([0, 2, 3],),
        ([],),
    ]


def test_large_benchmark_gives_same_leaks_without_collecting_text_to_driver(
    spark, monkeypatch
):
    items = [
        (n, make_text(size, seed=n))
        for n, size in enumerate([5, 9, *range(30, 120, 3), 900])
    ]
    texts = [
        f"{make_text(n, -1)} {replace_random_words(item, k, n)}"
        for n, item in items
        for k in range(4)
    ]
    texts.append(" ".join(item for _, item in items))
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, *items, items[3], (None, items[2][1]), (98, None)
    )
    docs_df = table(spark, DOCS_SCHEMA, *EDGE_CASE_ROWS, *enumerate(texts, 100))
    expected = Decontaminator().find(docs_df, benchmark_df).collect()

    def forbid_string_columns(action):
        def wrapper(df, *args, **kwargs):
            assert "string" not in df.schema.simpleString()
            return action(df, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(docs_df), name, forbid_string_columns(getattr(type(docs_df), name))
            )
        result_df = Decontaminator(broadcast_chars=5000).find(docs_df, benchmark_df)
    assert sorted(result_df.collect(), key=repr) == sorted(expected, key=repr)
    assert len(items) < sum(bool(row.leaks) for row in expected) < len(texts)


def test_indexes_each_benchmark_shard_once_across_text_batches():
    shards = [((n, make_text(30, n)),) for n in range(3)]
    filler = make_text(2000, seed=9) * 100
    texts = pa.array([f"{filler} {make_text(30, n)}" for n in (2, 7, 0, 1)])
    decontamination._get_cached_index.cache_clear()
    (leaks,) = Decontaminator()._leaks(shards, texts)
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [2],
        [],
        [0],
        [1],
    ]
    assert decontamination._get_cached_index.cache_info().misses == len(shards)


def test_handles_edge_case_rows_and_empty_inputs(spark):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-25:])
    items = [
        (1, None),
        (2, ""),
        (3, "nul byte"),
        *[(4, suffix)] * 2,
        (None, make_text(30, seed=2)),
    ]
    benchmark_df = table(spark, BENCHMARK_SCHEMA, *items)
    docs_df = create_edge_case_documents(spark, "leaks", "item_id")
    contaminated_df = (
        Decontaminator().find(docs_df, benchmark_df).where("size(leaks) > 0")
    )
    assert_rows_equal(
        contaminated_df.select("doc_id", "leaks.item_id"),
        [(5, [None]), (5, [None]), (7, [4])],
    )
    clean_df = Decontaminator().drop(docs_df, benchmark_df)
    assert_rows_equal(
        clean_df.select("doc_id", "leaks"),
        [(n, "clash") for n in (1, 2, 3, None, 6, 6)],
    )
    assert Decontaminator().drop(
        docs_df, table(spark, BENCHMARK_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        Decontaminator().find(table(spark, DOCS_SCHEMA), benchmark_df).collect() == []
    )
