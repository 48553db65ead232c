"""Detect and redact credentials using regex patterns and assignments to sensitive names."""

import math
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.assignments import Assignment, parse_assignments
from cartilha.llm.tasks import Columns, with_computed_columns, unique_column_name

MIN_SCORE = 0.5
REDACTION = "[REDACTED]"

# Known secret formats: a regex whose group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
KINDS = (*PATTERNS, "literal", "propagated")

# Confidence that a word in a name, or two adjacent words concatenated, indicates a credential.
_SENSITIVE_WORDS = {
    **dict.fromkeys(
        "password passwd passphrase pwd secret credential credentials".split(), 1.0
    ),
    **dict.fromkeys(
        "apikey accesskey privatekey secretkey signingkey encryptionkey".split(), 1.0
    ),
    **dict.fromkeys("token authorization bearer".split(), 0.9),
    **dict.fromkeys("auth pass".split(), 0.7),
    "key": 0.5,
}
# Name suffixes that indicate credential metadata rather than the credential itself.
_DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env error expiry field file header hint id label length message method"
    " mode name path pattern policy prompt size timeout ttl type uri url user username".split()
)
# Placeholder values that are not real credentials.
_PLACEHOLDER = re.compile(
    r"change_?me|example|password|redacted|required|undefined|your[_ -].*|<.*>|\[.*\]|\{.*\}"
    r"|%\(?\w+\)?[s%]|\$[a-z_]+",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLAIN_WORDS = re.compile(r"(?:[^\W\d]|[ .!?-])*")
_MIN_VALUE_CHARS = 6
_RANDOM_BITS = 64
# Characters kept at each end of a summary: enough to cover the fixed parts of ``_PLACEHOLDER``
# and to reach the maximum score.
_END_CHARS = _RANDOM_BITS // 2
# The complement of each repeated character class in ``_PLACEHOLDER`` and ``_PLAIN_WORDS``.
_CHAR_CLASS_PATTERNS = tuple(
    map(re.compile, (r"\n", r"\W", r"(?i)[^a-z_]", r"\d|[^\w .!?-]"))
)


class Secret(NamedTuple):
    """A secret's code point span (end exclusive) and the sensitive name it flows into, if any.

    The span covers only the credential. A pattern's match may begin earlier, at ``match_start``.
    """

    kind: str
    start: int
    end: int
    target: str | None
    score: float
    match_start: int


def find_secrets(
    docs: DataFrame, text_column: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``secrets`` column of ``Secret`` spans, sorted by start and then in ``KINDS`` order.

    The full text is scanned and all matches of ``PATTERNS`` are reported. Additional spans come
    from assignments: a ``literal`` is assigned directly to a sensitive name, and a ``propagated``
    one reaches such a name through other variables. These must score at least ``min_score``.

    Null and empty texts have no spans. Rows are scanned independently, so duplicate rows and other
    columns are preserved. An existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return [[find_secrets_in_text(text, min_score) for text in texts.to_pylist()]]

    span_schema = "kind: string, start: int, end: int, target: string, score: double, match_start: int"
    return with_computed_columns(
        docs, text_column, scan_batch, f"secrets array<struct<{span_schema}>>"
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
    marker: str = REDACTION,
) -> DataFrame:
    """Replace each span from ``find_secrets`` with ``marker``, merging overlapping spans.

    Null texts stay null. All rows and all other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        return [[_redact_text(text, min_score, marker) for text in texts.to_pylist()]]

    redacted_col = unique_column_name(docs)
    redacted = with_computed_columns(
        docs, text_column, redact_batch, f"{redacted_col} string"
    )
    text = F.when(F.isnotnull(text_column), F.col(redacted_col))
    return redacted.withColumn(text_column, text).drop(redacted_col)


def find_secrets_in_text(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    """Return the secrets in a text, without duplicating literals already matched by a pattern."""
    secrets = [
        Secret(kind, *match.span(1), None, 1.0, match.start())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    matched_spans = {(secret.start, secret.end) for secret in secrets}
    secrets += [
        secret
        for secret in _score_assigned_literals(text)
        if secret.score >= min_score and (secret.start, secret.end) not in matched_spans
    ]
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a snake_case, camelCase or dotted name holds a credential."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_WORDS:
        return 0.0
    return max(
        _SENSITIVE_WORDS.get(word, 0.0)
        for word in (*words, *map("".join, pairwise(words)))
    )


def _summarize_value(value: str) -> str:
    """Shorten a value while preserving its plausibility score, alone or concatenated with others.

    The middle of a value affects the score only through whether it has three distinct characters
    and which ``_CHAR_CLASS_PATTERNS`` it matches.
    """
    if len(value) <= 3 * _END_CHARS:
        return value
    middle = value[_END_CHARS:-_END_CHARS]
    class_chars = [
        match[0]
        for pattern in _CHAR_CLASS_PATTERNS
        if (match := pattern.search(middle))
    ]
    return "".join(
        [
            value[:_END_CHARS],
            *sorted(set(middle))[:3],
            *class_chars,
            value[-_END_CHARS:],
        ]
    )


def _summarize_assignments(text: str) -> dict[Assignment, str]:
    """Summarize each assigned value with ``_summarize_value``, in text order.

    Full values can grow exponentially through repeated concatenation and exhaust memory.
    """
    values: dict[Assignment, str] = {}
    for assignment in parse_assignments(text):
        value = ""
        for piece in assignment.pieces:
            piece_value = (
                values[piece] if isinstance(piece, Assignment) else text[slice(*piece)]
            )
            value = _summarize_value(value + piece_value)
        values[assignment] = value
    return values


def _score_value_plausibility(value: str, quoted: bool) -> float:
    """Score from 0 to 1 how likely a value is a credential rather than prose or a placeholder."""
    alphabet_size = len(set(value))
    if (
        len(value) < _MIN_VALUE_CHARS
        or alphabet_size < 3
        or _PLACEHOLDER.fullmatch(value)
    ):
        return 0.0
    if _PLAIN_WORDS.fullmatch(value):
        return 0.55 if quoted else 0.0
    return 0.6 + 0.4 * min(1.0, len(value) * math.log2(alphabet_size) / _RANDOM_BITS)


def _score_assigned_literals(text: str) -> Iterator[Secret]:
    """Yield each literal with the highest score among the assignments that its value flows into."""
    propagated: dict[Assignment, tuple[float, str, str]] = {}
    for assignment, value in reversed(_summarize_assignments(text).items()):
        direct_score = score_name_sensitivity(
            assignment.name
        ) * _score_value_plausibility(value, assignment.quoted)
        score, kind, target = max(
            (direct_score, "literal", assignment.name),
            propagated.get(assignment, (0.0, "", "")),
            key=lambda candidate: candidate[0],
        )
        if score:
            for start, end in assignment.literals:
                yield Secret(kind, start, end, target, score, start)
            candidate = (score, "propagated", target)
            for source in assignment.sources:
                propagated[source] = max(candidate, propagated.get(source, candidate))


def _redact_text(text: str, min_score: float, marker: str) -> str:
    parts, position = [], 0
    for secret in find_secrets_in_text(text, min_score):
        if secret.start >= position:
            parts += [text[position : secret.start], marker]
        position = max(position, secret.end)
    return "".join([*parts, text[position:]])
