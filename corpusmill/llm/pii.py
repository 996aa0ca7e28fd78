"""PII detection and redaction by weak supervision, using only DataFrame functions.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. The corpus is
aggregated into counts of vote patterns, a table whose size does not depend on the data. From these counts,
expectation-maximisation estimates each labeler's reliability (Dawid and Skene 1979), and the resulting soft labels
train a logistic span classifier. That classifier is a column expression, so no text is ever shuffled.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from corpusmill.core.rows import explode_array
from corpusmill.functions.arrays import bind, constant_array, prefix_scan
from corpusmill.llm.pii_labelers import PII_TYPES, LABELERS, PiiType

CONTEXT_CHARACTERS = 40
# Each labeler's prior accuracy, and the weight of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.9, 50

_SHAPE_FEATURES: tuple[Callable[[Column], Column], ...] = (
    lambda value: length(value) >= 12,
    lambda value: length(value) >= 24,
    lambda value: value.rlike("[A-Z]"),
    lambda value: value.rlike("[^A-Za-z0-9]"),
)
_CANDIDATES_SCHEMA = "array<struct<kind:int,start:int,end:int,features:array<int>>>"


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler ``reliabilities`` and classifier ``weights`` (intercept first) for each PII type."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def spans(self, text: Column | str) -> Column:
        """Return an array of ``(kind, start, end)`` spans, sorted by type in ``PII_TYPES`` order and then by start.

        Offsets are in code points, end exclusive. Spans of the ``certain`` types (e-mail and IP addresses, card and
        international phone numbers) are always included and may overlap. The classifier adds spans of the other
        types, unless they are contained in another span. A null text has no spans.
        """
        type_names = constant_array([pii_type.name for pii_type in PII_TYPES], "string")
        sorted_spans = sort_array(
            transform(
                self._found(text), lambda span: struct(span.kind, span.start, span.end)
            )
        )
        return transform(
            sorted_spans.cast("array<struct<kind:int,start:long,end:long>>"),
            lambda span: span.withField("kind", type_names[span.kind]),
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each span with a marker such as ``[EMAIL]``; overlapping spans share the first span's marker.

        A text without spans, including null, is returned unchanged.
        """
        markers = constant_array(
            [f"[{pii_type.name.upper()}]" for pii_type in PII_TYPES], "string"
        )

        def replace_spans(
            spans: Column, max_ends: Column, utf32_text: Column
        ) -> Column:
            # UTF-32 is fixed-width, so slicing does not need a scan from the start of the text.
            def slice_text(start: Column, end: Column) -> Column:
                encoded = substr(utf32_text, 4 * start + 1, 4 * (end - start))
                return decode(concat(lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

            def redact_segment(span: Column, i: Column) -> Column:
                start = coalesce(get(max_ends, i - 1), lit(0))
                return when(
                    span.start >= start,
                    concat(slice_text(start, span.start), markers[span.kind]),
                )

            suffix = slice_text(
                element_at(max_ends, -1), (length(utf32_text) / 4).cast("int")
            )
            return concat(array_join(transform(spans, redact_segment), ""), suffix)

        def apply_redaction(spans: Column) -> Column:
            max_ends = prefix_scan(spans.end, greatest)
            utf32_text = encode(text, "UTF-32")
            redacted = bind(
                max_ends,
                lambda ends: bind(
                    utf32_text, lambda encoded: replace_spans(spans, ends, encoded)
                ),
            )
            return coalesce(when(size(spans) > 0, redacted), text)

        return bind(self._found(text), apply_redaction)

    def _found(self, text: Column | str) -> Column:
        """Return the accepted spans sorted by start offset, longest first on ties."""
        weights = constant_array(self.weights.tolist(), "array<double>")
        is_certain = constant_array(
            [pii_type.certain for pii_type in PII_TYPES], "boolean"
        )

        def is_pii(span: Column) -> Column:
            terms = zip_with(
                array_prepend(span.features, 1),
                weights[span.kind],
                lambda x, weight: x * weight,
            )
            log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
            return when(is_certain[span.kind], span.features[0] > 0).otherwise(
                log_odds > 0
            )

        def to_sortable_span(span: Column) -> Column:
            fields = {
                "start": span.start,
                "shortness": -span.end,
                "kind": span.kind,
                "end": span.end,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        def drop_nested_spans(spans: Column) -> Column:
            def should_keep(span: Column, previous_max_end: Column) -> Column:
                return is_certain[span.kind] | (
                    span.end > coalesce(previous_max_end, lit(0))
                )

            max_ends = prefix_scan(spans.end, greatest)
            return bind(
                max_ends,
                lambda ends: F.filter(
                    spans, lambda span, i: should_keep(span, get(ends, i - 1))
                ),
            )

        return bind(
            sort_array(
                transform(F.filter(extract_candidates(text), is_pii), to_sortable_span)
            ),
            drop_nested_spans,
        )


def fit_pii_model(docs: DataFrame, text: str = "text") -> PiiModel:
    """Fit the model on the candidates of every row, duplicates included. A type without candidates keeps its prior."""
    candidates = explode_array(docs, [], extract_candidates(text), "span")
    pattern_counts = sorted(
        candidates.groupBy("span.kind", "span.features").count().collect()
    )
    reliabilities, weights = [], []
    for type_index, pii_type in enumerate(PII_TYPES):
        rows = [
            (1, *features, count)
            for span_type, features, count in pattern_counts
            if span_type == type_index
        ]
        table = np.array(rows, float).reshape(
            -1, len(LABELERS) + len(_SHAPE_FEATURES) + 2
        )
        features, counts = table[:, :-1], table[:, -1]
        votes = features[:, 1 : len(LABELERS) + 1]
        reliabilities.append(estimate_reliabilities(votes, counts))
        soft_labels = _sigmoid(
            _logit(pii_type.prior) + votes @ _logit(reliabilities[-1])
        )
        prior_weights = _logit(
            np.array(
                [
                    pii_type.prior,
                    *[PRIOR_RELIABILITY] * len(LABELERS),
                    *[0.5] * len(_SHAPE_FEATURES),
                ]
            )
        )
        weights.append(_fit_logistic(features, soft_labels, counts, prior_weights))
    return PiiModel(np.array(reliabilities), np.array(weights))


def extract_candidates(text: Column | str) -> Column:
    """Return each PII type's leftmost non-overlapping matches as an array of ``(kind, start, end, features)``.

    The features are the labelers' votes, followed by the span's shape features.
    """
    triggers = sorted({pii_type.trigger for pii_type in PII_TYPES})

    def extract_triggered(trigger_matches: Column) -> Column:
        is_triggered = [
            trigger_matches[triggers.index(pii_type.trigger)] for pii_type in PII_TYPES
        ]
        candidates = [
            when(is_triggered[i], _extract_candidates_for_type(text, i, pii_type))
            for i, pii_type in enumerate(PII_TYPES)
        ]
        return flatten(array_compact(array(*candidates)))

    return bind(
        array(*(regexp_like(text, lit(trigger)) for trigger in triggers)),
        extract_triggered,
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by EM from the counts of each vote pattern.

    Classes are assumed balanced, so only agreement between labelers matters, regardless of the true class balance.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(1_000):
        posterior = _sigmoid(votes @ _logit(reliability))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        updated = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        # Clip so that no labeler is infallible or worse than chance; the latter would allow label switching.
        previous = reliability
        reliability = updated.clip(0.55, 0.95)
        if np.abs(reliability - previous).max() < 1e-7:
            break
    return reliability


def _extract_candidates_for_type(
    text: Column | str, type_index: int, pii_type: PiiType
) -> Column:
    """Return the candidate spans for one PII type, or null if there are none.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def build_candidate(value: Column, gap: Column, end: Column) -> Column:
        def compute_features(left_context: Column) -> Column:
            votes = [
                labeler(pii_type, value, left_context) for labeler in LABELERS.values()
            ]
            return array(
                *votes,
                *(
                    shape_feature(value).cast("int")
                    for shape_feature in _SHAPE_FEATURES
                ),
            )

        left_context = right(gap, lit(CONTEXT_CHARACTERS))
        return struct(
            lit(type_index),
            end - length(value),
            end,
            bind(left_context, compute_features),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, add),
            lambda end, i: build_candidate(matches[i], gaps[i], end),
        ).cast(_CANDIDATES_SCHEMA)

    return bind(
        regexp_extract_all(text, lit(pii_type.pattern), 0),
        lambda matches: when(
            size(matches) > 0,
            bind(
                split(text, pii_type.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        ),
    )


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to weighted soft labels by Newton's method.

    The weights have a unit Gaussian prior centred on ``prior_weights``.
    """
    weights = prior_weights
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - targets)) + weights - prior_weights
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior_weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-7:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
