"""Toxicity scoring with a weighted lexicon, and lexicon training on labelled documents."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.lexicon import EXCEPTIONS, STEM_WILDCARD, Lexicon, normalize_words
from cartilha.llm.tasks import (
    Columns,
    with_computed_columns,
    map_batches,
    map_partitions,
    iter_chunks,
    materialize,
    clean_text,
)

THRESHOLD = 0.5
MAX_EXAMPLES = 30_000

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_CHARS = 40
# Minimum support in toxic examples, and minimum lift over clean ones, for a candidate term.
_MIN_TOXIC_EXAMPLES = 3
_MIN_LIFT = 5
_L2_PENALTY = 0.1
_FITTING_STEPS = 200
_NEGLIGIBLE_WEIGHT = 0.02
# Maximum (toxic example, term) pairs to fit on the driver. Larger inputs use Spark jobs.
_MATCHES_IN_MEMORY = 2**22
_EXAMPLES_PER_BATCH = 2**7


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the sorted ``toxic_terms`` found in each text.

    Null, empty and non-matching texts score 0. Each row is scored on its full text alone, so
    duplicates are kept and other columns pass through. Existing output columns are overwritten.
    """

    def score_texts(texts: pa.Array) -> Columns:
        term_rates = [lexicon.rates(text) for text in texts.to_pylist()]
        return [lexicon.score(rates) for rates in term_rates], [
            sorted(rates) for rates in term_rates
        ]

    return with_computed_columns(
        docs, text_column, score_texts, "toxicity double, toxic_terms array<string>"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, leaving all columns unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), lexicon)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Select the words and stems that predict toxicity in any language, and fit their weights.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Training
    uses at most ``max_examples`` labelled ids, sampled by hash, and every term with enough support
    and lift in that sample. Label rows with nulls are ignored, ids with conflicting labels count as
    toxic, and examples are deduplicated. The lexicon is empty if there are no toxic examples.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", clean_text("text").alias("text"))
    examples = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    terms = _select_discriminative_terms(examples)
    weights = _fit_weights(examples, terms, exceptions) if terms else []
    term_weights = zip(terms, weights, strict=True)
    return Lexicon(
        {term: w for term, w in term_weights if w >= _NEGLIGIBLE_WEIGHT}, exceptions
    )


def _extract_words_and_stems(text: str) -> list[str]:
    words = set(normalize_words(text))
    stems = {
        word[:size] for size in _STEM_LENGTHS for word in words if len(word) >= size
    }
    return [w for w in words if len(w) <= _MAX_TERM_CHARS] + [
        stem + STEM_WILDCARD for stem in stems
    ]


def _count_terms(examples: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each chunk's terms with their document frequencies in toxic and clean examples."""
    for chunk in iter_chunks(examples["text"]):
        toxic_counts, clean_counts = Counter(), Counter()
        for row in examples[chunk].to_pylist():
            (toxic_counts if row["toxic"] else clean_counts).update(
                _extract_words_and_stems(row["text"])
            )
        yield list(toxic_counts), list(toxic_counts.values()), np.zeros(
            len(toxic_counts), np.int32
        )
        yield list(clean_counts), np.zeros(len(clean_counts), np.int32), list(
            clean_counts.values()
        )


def _select_discriminative_terms(examples: DataFrame) -> list[str]:
    """Select terms by support and lift, dropping stems that cover no additional toxic examples."""
    count_exprs = F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias(
        "clean"
    )
    totals = examples.agg(*count_exprs).first()
    lift = (F.col("toxic") / (totals.toxic + 1)) / (
        (F.col("clean") + 0.5) / (totals.clean + 1)
    )
    candidates = (
        map_batches(examples, _count_terms, "term string, toxic int, clean int")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= _MIN_TOXIC_EXAMPLES) & (lift >= _MIN_LIFT))
        .select("term", "toxic")
        .toArrow()
    )
    support = dict(
        zip(
            candidates["term"].to_pylist(), candidates["toxic"].to_pylist(), strict=True
        )
    )
    redundant_stems = {
        stem
        for term, count in support.items()
        for size in _STEM_LENGTHS
        if (stem := term.removesuffix(STEM_WILDCARD)[:size] + STEM_WILDCARD) != term
        and support.get(stem) == count
    }
    return sorted(support.keys() - redundant_stems)


def _fit_weights(
    examples: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> list[float]:
    """Fit term weights by L2-regularized maximum likelihood, treating scores as probabilities.

    Weights are fitted jointly, so a term that merely co-occurs with others shrinks towards zero.
    """
    matcher = Lexicon(dict.fromkeys(terms, 1.0), exceptions)
    term_to_index = {term: index for index, term in enumerate(terms)}

    def match_terms(texts: pa.Array) -> Columns:
        term_rates = [matcher.rates(text) for text in texts.to_pylist()]
        return [[term_to_index[term] for term in r] for r in term_rates], [
            list(r.values()) for r in term_rates
        ]

    matched = with_computed_columns(
        examples, "text", match_terms, "terms array<int>, rates array<float>"
    )
    matched = materialize(
        matched.select("toxic", "terms", "rates").filter(F.size("terms") > 0)
    )
    clean_matches = matched.filter(~F.col("toxic")).select(
        F.inline(F.arrays_zip("terms", "rates"))
    )
    clean_gradient = _sum_by_term(clean_matches.toDF("term", "amount"), len(terms))
    toxic_gradient_fn = _make_toxic_gradient_fn(
        matched.filter("toxic").select("terms", "rates")
    )

    # Damped multiplicative update: scale each weight by a root of the ratio between the positive
    # and negative parts of its gradient.
    weights = np.full(len(terms), 0.1)
    for _ in range(_FITTING_STEPS):
        ratio = toxic_gradient_fn(weights) / (clean_gradient + _L2_PENALTY * weights)
        weights = np.maximum(weights * ratio**0.1, 1e-9)
    return np.round(weights / math.log(2), 4).tolist()


def _make_toxic_gradient_fn(matched: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build the gradient function for all toxic examples, collecting them if matches are few."""
    (num_matches,) = matched.agg(F.sum(F.size("terms"))).first()
    if (num_matches or 0) <= _MATCHES_IN_MEMORY:
        return partial(
            _compute_toxic_gradient, matched.toArrow().combine_chunks().to_batches()
        )

    def compute_distributed_gradient(weights: np.ndarray) -> np.ndarray:
        def compute_partition_gradient(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            gradient = _compute_toxic_gradient(batches, weights)
            yield np.flatnonzero(gradient), gradient[gradient != 0]

        partial_sums = map_partitions(
            matched, compute_partition_gradient, "term bigint, amount double"
        )
        return _sum_by_term(partial_sums, len(weights))

    return compute_distributed_gradient


def _compute_toxic_gradient(
    batches: Iterable[pa.RecordBatch], weights: np.ndarray
) -> np.ndarray:
    """Compute the given toxic examples' contribution to the log-likelihood gradient."""
    gradient = np.zeros(len(weights))
    for batch in batches:
        for start in range(0, len(batch), _EXAMPLES_PER_BATCH):
            chunk = batch.slice(start, _EXAMPLES_PER_BATCH)
            example_idx = pc.list_parent_indices(chunk["terms"]).to_numpy()
            term_idx, rates = (
                pc.list_flatten(chunk[name]).to_numpy() for name in ("terms", "rates")
            )
            hazard = np.clip(
                np.bincount(example_idx, weights[term_idx] * rates), 0.01, 30
            )
            gradient += np.bincount(
                term_idx, rates / np.expm1(hazard)[example_idx], len(weights)
            )
    return gradient


def _sum_by_term(df: DataFrame, count: int) -> np.ndarray:
    sums = df.groupBy("term").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(sums["term"].to_numpy(), sums["amount"].to_numpy(), count)
