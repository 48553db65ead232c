"""Test each operator on a sample corpus against an independent reference implementation."""

import base64
import hashlib
import html
import re
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from cartilha.llm import queries
from cartilha.llm.__main__ import main
from cartilha.llm.bpe import SPLIT_PATTERN
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    make_text,
    reference_component_labels,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import reference_probability_jaccard, counted
from tests.llm.test_token_store import reference_encode
from tests.llm.test_toxicity import make_labelled_text
from tests.support import (
    SQL_STATEMENTS,
    assert_rows_equal,
    get_data_folder,
    collect_rows,
    table,
)

DATA_FOLDER = get_data_folder("sf0.001")
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def sample(table_name: str, *columns: str, folder: str = DATA_FOLDER) -> list[tuple]:
    values = (
        pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return sorted(zip(*values, strict=True))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def byte_pairs() -> tiktoken.Encoding:
    lines = (
        queries.get_tokenizer_path(queries.BYTE_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [(queries.warc_round_trip, "pages"), (queries.embedding_components, "embeddings")],
)
def test_query_matches_reference_sql_with_duplicate_rows(spark, tmp_path, query, name):
    with duckdb.connect() as connection:
        key = (
            connection.read_parquet(f"{DATA_FOLDER}/{name}.parquet")
            .create_view("once")
            .columns[0]
        )
        duplicates_sql = (
            f"SELECT * REPLACE (-1 - {key} AS {key}) FROM once WHERE {key} % 3 = 0"
        )
        input_relation = connection.sql(
            f"FROM once UNION ALL {duplicates_sql}"
        ).create_view(name)
        input_relation.write_parquet(str(tmp_path / f"{name}.parquet"))
        expected = connection.sql(SQL_STATEMENTS[query.__name__])
        result_df = query(spark, str(tmp_path))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_secret_spans(spark):
    assignment = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    access_key = "(AKIA[A-Z0-9]+)"
    hexadecimal = "([0-9a-f]+)"
    patterns = {
        "assign": (assignment, 12),
        "access": (access_key, 18),
        "hex": (hexadecimal, 16),
    }
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text"):
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in patterns]
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert_rows_equal(queries.secret_spans(spark, DATA_FOLDER), expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake test credentials.
    cases = [
        (
            "\N{GRINNING FACE} TOKEN='0123456789abcdef'",
            (1, 0, 1),
            "assign:2:25,hex:9:25",
        ),
        (
            "0" * 15 + "apikey:AKIA0123456789ABCD",
            (1, 1, 1),
            "hex:0:16,assign:15:40,access:22:40",
        ),
        (None, (0, 0, 0), ""),
    ]
    docs_df = create_documents_df(spark, [text for text, _, _ in cases])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (n, *counts, sha256(spans), spans) for n, (_, counts, spans) in enumerate(cases)
    ]
    assert_rows_equal(queries.secret_spans(spark, str(tmp_path)), expected)


def test_token_store_round_trip(spark):
    ids_by_doc = {
        n: [*reference_encode(text), 2]
        for n, text in sample("documents", "doc_id", "text")
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (n, next(offsets), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for n, ids in ids_by_doc.items()
    ]
    assert_rows_equal(queries.token_store_round_trip(spark, DATA_FOLDER), expected)


def test_byte_pair_round_trip(spark, byte_pairs):
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text in sample("documents", "doc_id", "text")
        for ids in [byte_pairs.encode_ordinary(text)]
    ]
    assert_rows_equal(queries.byte_pair_round_trip(spark, DATA_FOLDER), expected)


def test_cli_extracts_main_texts(spark, tmp_path):
    expected = []
    for page_id, url, markup in sample("pages", "page_id", "url", "html"):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    main(
        ["main_texts", "--data", DATA_FOLDER, "--output", str(tmp_path / "out")], spark
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), expected)


def test_duplicate_classes(spark):
    bags = [counted(text, 5) for _, text in sample("documents", "doc_id", "text")]
    inverted_index = defaultdict(list)
    for doc_id, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if reference_probability_jaccard(bags[a], bags[b]) >= 0.8
    ]
    result_df = queries.duplicate_classes(spark, DATA_FOLDER).select(
        "doc_id", "class_id"
    )
    assert edges
    assert_rows_equal(
        result_df, enumerate(reference_component_labels(len(bags), edges))
    )


def test_benchmark_leaks(spark):
    items = sample("benchmark", "item_id", "text")
    leaks = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    expected = [(doc_id, bool(ids), ids, float(bool(ids))) for doc_id, ids in leaks]
    assert_rows_equal(queries.benchmark_leaks(spark, DATA_FOLDER), expected)


def test_quality_scores_agree_with_unseen_labels(spark):
    folder = get_data_folder("sf0.01")
    predictions = dict(
        collect_rows(queries.quality_scores(spark, folder), "doc_id", "kept")
    )
    labels = sample("labels", "doc_id", "quality", folder=folder)
    assert np.mean([predictions[doc_id] == label for doc_id, label in labels]) > 0.98


def test_toxicity_scores_are_accurate_on_held_out_fold(spark):
    folder = get_data_folder("sf0.1")
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    predictions = dict(collect_rows(held_out_df, "doc_id", "predicted"))
    assert set(predictions) == {
        n for n in range(10_000) if zlib.crc32(str(n).encode()) % 5 == 0
    }
    all_labels = sample("labels", "doc_id", "toxic", folder=folder)
    held_out_labels = [
        (doc_id, toxic) for doc_id, toxic in all_labels if doc_id in predictions
    ]
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in held_out_labels if toxic])
        > 0.9
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in held_out_labels if not toxic])
        < 0.01
    )


def write_corpus(
    spark,
    folder,
    doc_rows: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, *[(*row, None, None, None) for row in doc_rows]
    )
    for name, df in {
        "documents": with_conflicting_columns(
            docs_df, "toxicity", "digest", "leaks", "ids"
        ),
        "labels": table(spark, "doc_id bigint, toxic int", *labels),
        "benchmark": table(spark, "item_id bigint, text string", *benchmark_items),
    }.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path, byte_pairs):
    labelled_docs = {doc_id: make_labelled_text(doc_id) for doc_id in range(100, 400)}
    item = make_text(30, seed=-7)
    original = make_text(200, seed=-8)
    injected_rows = [
        (500, f"{original} {' snarf grawlix' * 3}"),
        (501, replace_random_words(original, 1, seed=1)),
        (502, original),
        (503, f"{make_text(50, seed=-9)} {item}"),
        (504, 'part = "Xk9!mQ2#vL"\npassword = part'),  # Fake test credential
    ]
    doc_rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, text) for doc_id, (text, _) in labelled_docs.items()],
        *injected_rows,
    ]
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in labelled_docs.items()]
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, doc_rows, labels, [(1, item)])
    )
    assert_rows_equal(
        [
            (doc_id, byte_pairs.decode(ids))
            for doc_id, ids in collect_rows(result_df, "doc_id", "ids")
        ],
        [
            (1, ""),
            *set(EDGE_CASE_ROWS[3:]),
            *[
                (doc_id, text)
                for doc_id, (text, toxic) in labelled_docs.items()
                if not toxic
            ],
            injected_rows[1],
            (504, 'part = "[REDACTED]"\npassword = part'),
        ],
    )


def test_pipeline_stages_preserve_schema_on_empty_corpus(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = [
        stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    assert not any(df.collect() for df in stage_outputs)
