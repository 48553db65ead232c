"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, a label model combines the votes into soft labels, and
those labels are used to train a linear scorer on hashed words and text statistics.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from cartilha.llm.linear_scorer import Features, LinearScorer, extract_hashed_features
from cartilha.llm.tasks import Columns, with_computed_columns, clean_text
from cartilha.llm.text_signals import with_signals

THRESHOLD = 0.5
MAX_EXAMPLES = 10_000


class Labeller(NamedTuple):
    """A labelling function that votes bad or good, or abstains. ``bad_if`` takes precedence."""

    bad_if: Callable[[Column], Column]
    good_if: Callable[[Column], Column] = lambda _: F.lit(False)

    def vote(self, signals: Column) -> Column:
        """Return the vote for a struct of ``text_signals.SIGNALS``."""
        is_bad = self.bad_if(signals)
        is_good = self.good_if(signals)
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def _noise_score(signals: Column) -> Column:
    return signals.capitals + signals.symbols + signals.echoes


def _wording_score(signals: Column) -> Column:
    return (signals.alphabetic - signals.capitals) * signals.variety


# Each kind of low-quality text triggers several labellers; their agreement indicates accuracy.
LABELLERS = {
    "running_words": Labeller(
        lambda s: (s.running < 0.2) & (s.length > 0.4), lambda s: s.running > 0.45
    ),
    "ordinary_words": Labeller(
        lambda s: _noise_score(s) > 0.35, lambda s: _noise_score(s) < 0.15
    ),
    "varied_wording": Labeller(
        lambda s: _wording_score(s) < 0.5, lambda s: _wording_score(s) > 0.75
    ),
    "symbols": Labeller(lambda s: s.symbols > 0.3),
    "few_letters": Labeller(lambda s: s.alphabetic < 0.6),
    "shouting": Labeller(lambda s: s.capitals > 0.5),
    "stutter": Labeller(lambda s: s.echoes > 0.3),
    "repeated_lines": Labeller(lambda s: s.repeated_lines > 0.5),
}


@dataclass(frozen=True)
class QualityClassifier:
    """A scorer trained on labeller votes, with the estimated accuracy of each labeller."""

    accuracies: Mapping[str, float]
    scorer: LinearScorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Mapping[str, Labeller] = LABELLERS,
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Fit the label model to the votes on every ``text``, and the scorer to a sample.

        The label model needs only the count of each vote pattern. The sample is the
        ``max_examples`` distinct texts with the smallest hashes, regardless of frequency. Null and
        blank texts are ignored, as are all other columns. If no texts remain, the scorer is
        untrained and predicts 0.5.
        """
        texts = docs.select(clean_text("text").alias("text")).filter(
            F.col("text").rlike(r"(?U)\S")
        )
        votes = F.array(
            *[labeller.vote(F.col("signals")) for labeller in labellers.values()]
        )
        pattern_counts = sorted(with_signals(texts).groupBy(votes).count().collect())
        if not pattern_counts:
            return cls({}, LinearScorer())
        patterns, counts = map(np.array, zip(*pattern_counts, strict=True))
        model = LabelModel.fit(patterns, counts)

        hashes = texts.select(F.xxhash64("text").alias("turn")).distinct()
        (max_hash,) = (
            hashes.orderBy("turn").limit(max_examples).agg(F.max("turn")).first()
        )
        sample = texts.filter(F.xxhash64("text") <= F.lit(max_hash))
        sample_votes = with_signals(sample.distinct()).select(
            "text", votes.alias("votes")
        )
        examples = (
            with_computed_columns(
                sample_votes,
                "text",
                _extract_feature_lists,
                "places array<int>, values array<float>",
            )
            .select(F.xxhash64("text").alias("turn"), "votes", "places", "values")
            .orderBy("turn")
            .limit(max_examples)
            .toArrow()
        )
        vote_matrix = np.array(examples["votes"].to_pylist(), int).reshape(
            -1, len(labellers)
        )
        features = Features.from_lists(examples["places"], examples["values"])
        accuracies = dict(zip(labellers, model.accuracies.tolist(), strict=True))
        return cls(accuracies, LinearScorer.fit(features, model.posterior(vote_matrix)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``quality`` score in [0, 1] for each full ``text``. Null and blank texts score 0.

        Rows are scored independently, so duplicate rows and other columns are preserved. An
        existing ``quality`` column is replaced.
        """

        def score_batch(texts: pa.Array) -> Columns:
            features = extract_hashed_features(texts)
            return [self.scorer.chances(features) * features.has_words]

        return with_computed_columns(docs, "text", score_batch, "quality double")


def _extract_feature_lists(texts: pa.Array) -> Columns:
    return extract_hashed_features(texts).to_lists()
