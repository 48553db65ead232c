import numpy as np
import pytest

from cartilha.llm.label_model import ABSTAIN, LabelModel
from cartilha.llm.quality import LABELLERS, Labeller, QualityClassifier
from cartilha.llm.text_signals import with_signals
from tests.llm.support import (
    DOCS_SCHEMA,
    create_documents_df,
    create_edge_case_documents,
    make_words,
)
from tests.support import collect_rows, table

# Synthetic corruptions that turn a list of words into low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(word for word in words[:6] for _ in range(12)),
]


def make_labelled_corpus(seeds: range) -> tuple[list[str], list[bool]]:
    labels = [seed % 5 > 0 for seed in seeds]
    texts = [
        (" ".join if is_clean else TEXT_CORRUPTIONS[seed % 4])(
            make_words(20 + seed % 200, seed)
        )
        for seed, is_clean in zip(seeds, labels, strict=True)
    ]
    return texts, labels


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.97, 0.9, 0.6, 0.6, 0.55])
    labels = rng.random(40_000) < 0.7
    votes = np.where(
        rng.random((len(labels), 5)) < accuracies, labels[:, None], ~labels[:, None]
    )
    votes = np.where(rng.random(votes.shape) < 0.2, ABSTAIN, votes)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == labels)
        > np.mean(majority_vote == labels) + 0.03
    )


def test_signals_match_hand_computed_values(spark):
    signals_df = with_signals(
        create_documents_df(spark, ["go go on, NOW #1\nend\nend", "end", None])
    )
    first, second, third = (
        row for (row,) in collect_rows(signals_df.orderBy("doc_id"), "signals")
    )
    assert first == pytest.approx(
        {
            "length": 0.3,
            "alphabetic": 6 / 7,
            "capitals": 1 / 7,
            "symbols": 1 / 7,
            "running": 2 / 7,
            "echoes": 2 / 7,
            "variety": np.log(6) / np.log(8),
            "repeated_lines": 1 / 3,
        }
    )
    assert second["echoes"] == 0 and set(third.values()) == {0}


def test_classifies_held_out_texts_despite_noisy_labeller(spark):
    noisy_labeller = Labeller(
        lambda s: (s.length * 1e6).cast("int") % 2 == 0, lambda s: s.length > 0
    )
    train_df = create_documents_df(spark, make_labelled_corpus(range(900))[0])
    classifier = QualityClassifier.fit(
        train_df, LABELLERS | {"coin": noisy_labeller}, max_examples=500
    )
    assert (
        classifier.accuracies["coin"]
        < 0.65
        < 0.9
        < classifier.accuracies["running_words"]
    )

    texts, labels = make_labelled_corpus(range(1000, 1300))
    scores = collect_rows(
        classifier.score(create_documents_df(spark, texts)).orderBy("doc_id"), "quality"
    )
    assert [score >= 0.5 for (score,) in scores] == labels


def test_fit_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, make_labelled_corpus(range(200))[0])
    first, second = (
        QualityClassifier.fit(docs_df.repartition(n), max_examples=90) for n in (1, 5)
    )
    assert np.array_equal(first.scorer.weights, second.scorer.weights)


def test_duplicates_do_not_shrink_training_sample(spark):
    texts, labels = make_labelled_corpus(range(60))
    docs_df = create_documents_df(spark, texts)
    classifier = QualityClassifier.fit(
        docs_df.crossJoin(spark.range(200)), max_examples=60
    )
    scores = collect_rows(classifier.score(docs_df).orderBy("doc_id"), "quality")
    assert [score >= 0.5 for (score,) in scores] == labels


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents(spark, "quality", "signals", "votes")
    rows = collect_rows(
        QualityClassifier.fit(docs_df).score(docs_df), "doc_id", "quality", "signals"
    )
    assert len(rows) == docs_df.count() and {row[2] for row in rows} == {"clash"}
    assert {doc_id for doc_id, quality, _ in rows if not 0 < quality <= 1} == {1, 2, 3}
    assert len({quality for doc_id, quality, _ in rows if doc_id == 5}) == 1

    untrained = QualityClassifier.fit(table(spark, DOCS_SCHEMA))
    assert untrained.score(table(spark, DOCS_SCHEMA)).collect() == []
    assert collect_rows(
        untrained.score(create_documents_df(spark, ["a text"])), "quality"
    ) == [(0.5,)]
