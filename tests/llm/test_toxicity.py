# The insults and their obfuscated variants in this file are synthetic test data.

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartilha.llm import toxicity
from cartilha.llm.lexicon import LENGTH_PRIOR, Lexicon
from cartilha.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_rows_equal, collect_rows, table

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"idiot": 2.0, "loser": 1.0, "trash": 1.0, "stupid*": 1.0, "shut up": 0.5}
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("What an IDIOT!", ["idiot"]),
        ("1d10t and 1o$er, tr@sh", ["idiot", "loser", "trash"]),
        (
            "tr\N{CYRILLIC SMALL LETTER A}sh idi\N{GREEK SMALL LETTER OMICRON}t",
            ["idiot", "trash"],
        ),
        ("ｌｏｓｅｒ id\N{ZERO WIDTH SPACE}iot", ["idiot", "loser"]),
        ("stupidity; shut\n  up", ["shut up", "stupid*"]),
        ("trash$$$", ["trash"]),
        ("idiotic closer ioser 1 2 3", []),
        ("an idiot-proof Trash Can", []),
        ("a trash can, you trash", ["trash"]),
        ("trash candle", ["trash"]),
    ],
)
def test_matches_obfuscated_terms_and_skips_exception_phrases(text, terms):
    assert sorted(LEXICON.rates(text)) == terms


@given(st.lists(st.sampled_from(["idiot", "idiots", "trash", "can", "x"])))
def test_rates_match_naive_term_counts(words):
    bigrams = list(zip(words, [*words[1:], ""]))
    exception_count = bigrams.count(("trash", "can"))
    counts = {
        "idiot": words.count("idiot"),
        "trash": words.count("trash") - exception_count,
    }
    expected = {
        term: 100 * n / (len(words) + LENGTH_PRIOR) for term, n in counts.items() if n
    }
    assert LEXICON.rates(" ".join(words)) == expected


def test_score_increases_with_term_weight_and_decreases_with_text_length():
    def score(term: str, num_filler_words: int) -> float:
        return LEXICON.score(
            LEXICON.rates(f"{term} {make_text(num_filler_words, seed=1)}")
        )

    assert (score("loser", 49), score("idiot", 49), score("idiot", 149)) == (
        0.5,
        0.75,
        0.5,
    )


def make_labelled_text(seed: int) -> tuple[str, int]:
    words = make_words(40 + seed % 150, seed=seed)
    rng = random.Random(seed)
    insults = [
        "grawlix",
        "snarf",
        *[f"blorg{suffix}" for suffix in make_words(40, seed=-1)],
    ]
    if seed % 6 == 0:
        for index in rng.sample(range(len(words)), 2 + len(words) // 60):
            words[index] = rng.choice(insults[:2] if seed % 12 else insults[2:])
    return " ".join(words), int(seed % 6 == 0)


def test_learned_lexicon_classifies_held_out_texts_despite_many_near_duplicates(spark):
    training = [make_labelled_text(seed) for seed in range(600)]
    training += [
        (replace_random_words(training[6][0], 1, seed) + " snarf", 1)
        for seed in range(300)
    ]
    labels_df = table(spark, LABELS_SCHEMA, *enumerate(label for _, label in training))
    lexicon = learn_lexicon(
        create_documents_df(spark, [text for text, _ in training]), labels_df
    )
    assert {"grawlix", "snarf", "blorg*"} <= lexicon.weights.keys()

    held_out = [make_labelled_text(seed) for seed in range(1000, 1400)]
    scored_df = score_toxicity(
        create_documents_df(spark, [text for text, _ in held_out]), lexicon
    )
    predicted = [
        int(score >= 0.5)
        for (score,) in collect_rows(scored_df.orderBy("doc_id"), "toxicity")
    ]
    assert predicted == [label for _, label in held_out]


def test_lexicon_retains_insults_despite_near_duplicates_of_long_toxic_text(spark):
    long_text = " ".join(
        f"y{a}{b}"
        for a, b in zip(make_words(12_000, seed=-2), make_words(12_000, seed=-3))
    )
    training = [make_labelled_text(seed) for seed in range(600)]
    training += [(replace_random_words(long_text, 1, seed), 1) for seed in range(60)]
    labels_df = table(spark, LABELS_SCHEMA, *enumerate(label for _, label in training))
    lexicon = learn_lexicon(
        create_documents_df(spark, [text for text, _ in training]), labels_df
    )

    held_out = [make_labelled_text(seed) for seed in range(1000, 1400)]
    flagged_labels = [
        label for text, label in held_out if lexicon.score(lexicon.rates(text)) >= 0.5
    ]
    assert (flagged_labels.count(1), flagged_labels.count(0)) == (
        sum(label for _, label in held_out),
        0,
    )
    assert {"grawlix", "snarf", "blorg*"} <= lexicon.weights.keys()


@pytest.mark.parametrize("in_memory", [0, 10_000])
def test_gradient_matches_reference_in_memory_and_in_spark(
    spark, monkeypatch, in_memory
):
    rows = [([n % 7, 7 + n % 3], [0.5, (1 + n % 5) / 4]) for n in range(700)]
    weights = np.linspace(0.1, 2, 11)
    expected = np.zeros(11)
    for terms, rates in rows:
        expected[terms] += rates / np.expm1(weights[terms] @ rates)
    monkeypatch.setattr(toxicity, "_MATCHES_IN_MEMORY", in_memory)
    matches_df = table(
        spark, "terms array<int>, rates array<float>", *rows
    ).repartition(3)
    assert toxicity._make_toxic_gradient_fn(matches_df)(weights) == pytest.approx(
        expected
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (8, make_text(60_000, seed=5) + " idiot" * 400)]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, *rows), "toxicity", "toxic", "row", "terms"
    )
    scored_df = score_toxicity(docs_df, LEXICON).filter("toxicity > 0")
    assert collect_rows(scored_df, "doc_id", "toxic_terms") == [(8, ["idiot"])]
    non_toxic_df = drop_toxic(docs_df, LEXICON)
    assert_rows_equal(
        non_toxic_df.select("doc_id", "text", "toxicity"),
        [(*row, "clash") for row in EDGE_CASE_ROWS],
    )
    labels_df = table(
        spark, LABELS_SCHEMA, (None, 1), (1, 1), (2, None), (5, 0), (5, 1), (99, 1)
    )
    assert learn_lexicon(docs_df, labels_df).weights == {}


def test_empty_input_returns_empty_lexicon_and_no_scores(spark):
    lexicon = learn_lexicon(
        table(spark, DOCS_SCHEMA), table(spark, LABELS_SCHEMA), exceptions=()
    )
    assert lexicon.rates("anything") == lexicon.weights == {}
    assert score_toxicity(table(spark, DOCS_SCHEMA), lexicon).collect() == []
