"""Detect PII with weak supervision, using only built-in DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one. Spark
counts the vote patterns across the corpus, expectation-maximisation estimates labeler reliabilities
and soft labels from those counts, and a logistic span classifier is trained on the result (Ratner
et al., "Data programming", 2016). Inference runs as a column expression and needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exp,
    format_string,
    greatest,
    inline,
    left,
    lit,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from trastienda.llm.fitting import fit_label_model, logit, fit_logistic_regression
from trastienda.llm.frames import bind_once, text_or_empty, with_struct_fields
from trastienda.llm.pii_labelers import (
    BASE_PATTERNS,
    LABELERS,
    SEARCH_PATTERNS,
    EXTENDED_PATTERNS,
    SearchPattern,
    well_formed,
)

PII_KINDS = [*BASE_PATTERNS, "secret", *EXTENDED_PATTERNS]

# Prior reliability of every labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.9
_PRIOR_STRENGTH = 100

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and the classifier's weights per labeler and per PII kind."""

    reliabilities: dict[str, float]
    vote_weights: list[float]
    kind_weights: list[float]

    def chance(self, span: Column) -> Column:
        weighted_votes = zip_with(
            span["votes"], lit(self.vote_weights), lambda vote, w: vote * w
        )
        margin = aggregate(
            weighted_votes, lit(self.kind_weights)[span["rank"]], lambda acc, x: acc + x
        )
        return 1 / (1 + exp(-margin))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the model on all candidates in `docs`, collecting only one count per kind and vote pattern.

    With little or no data, labeler reliabilities stay close to `PRIOR_RELIABILITY`.
    """
    candidates = docs.select(inline(_find_candidate_spans(text_or_empty())))
    vote_patterns = sorted(candidates.groupBy("rank", "votes").count().collect())
    votes = np.array([row["votes"] for row in vote_patterns]).reshape(-1, len(LABELERS))
    one_hot_kinds = np.eye(len(PII_KINDS))[[row["rank"] for row in vote_patterns]]
    counts = np.array([row["count"] for row in vote_patterns], float)

    reliability, soft_labels = fit_label_model(
        votes, counts, PRIOR_RELIABILITY, _PRIOR_STRENGTH
    )
    prior = np.concatenate([logit(reliability), np.zeros(len(PII_KINDS))])
    weights = fit_logistic_regression(
        np.hstack([votes, one_hot_kinds]), soft_labels * counts, counts, prior, 1.0
    )
    vote_weights, kind_weights = np.split(weights, [len(LABELERS)])
    return SpanModel(
        dict(zip(LABELERS, reliability.tolist())),
        vote_weights.tolist(),
        kind_weights.tolist(),
    )


def detect_pii(docs: DataFrame, model: SpanModel, threshold: float = 0.7) -> DataFrame:
    """Add `spans` (`start`, `end`, `kind`, `base`, `chance`), sorted by start, then `PII_KINDS` order.

    Offsets are zero-based, in code points, and end-exclusive. A `base` span is a well-formed email
    address, IP address, card number or international phone number; these are always kept and may
    overlap. Any other span needs a probability (`chance`) of at least `threshold` and must not
    overlap a base span. Null and empty texts have no spans, and each row is scored independently.
    """

    def score_span(span: Column) -> Column:
        is_base = span["kind"].isin(*BASE_PATTERNS) & span["well_formed"]
        fields = [span[name].alias(name) for name in ("start", "rank", "end", "kind")]
        return struct(
            *fields, is_base.alias("base"), model.chance(span).alias("chance")
        )

    def is_accepted(span: Column) -> Column:
        return span["base"] | (span["rank"] >= len(BASE_PATTERNS)) & (
            span["chance"] >= threshold
        )

    spans = sort_array(
        F.filter(
            transform(_find_candidate_spans(text_or_empty()), score_span), is_accepted
        )
    )
    spans = transform(
        bind_once(spans, _drop_spans_overlapping_base),
        lambda span: span.dropFields("rank"),
    )
    return with_struct_fields(docs, struct(spans.alias("spans")))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the `spans` in `text` with a `[kind]` placeholder. Null text stays null."""

    def redact(chars: Column, max_ends: Column) -> Column:
        def text_before(position: Column, i: Column) -> Column:
            length = greatest(position - max_ends[i], lit(0))
            return concat_ws("", F.slice(chars, max_ends[i] + 1, length))

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = when(
                span["end"] > max_ends[i], format_string("[%s]", span["kind"])
            )
            return concat_ws("", text_before(span["start"], i), placeholder)

        return concat_ws(
            "", transform(spans, build_segment), text_before(size(chars), size(spans))
        )

    max_ends = _prefix_scan(spans["end"], greatest)
    redacted = bind_once(
        split(text, ""),
        lambda chars: bind_once(max_ends, lambda ends: redact(chars, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _find_candidate_spans(text: Column) -> Column:
    """Return all search pattern matches, each with its kind's `rank` and the labelers' `votes`."""

    def add_well_formed(span: Column) -> Column:
        return span.withField("well_formed", well_formed(span["kind"], span["value"]))

    def add_votes(span: Column) -> Column:
        votes = array(*(labeler.vote(span) for labeler in LABELERS.values()))
        rank = array_position(lit(PII_KINDS), span["kind"]).cast("int") - 1
        return span.withField("votes", votes).withField("rank", rank)

    matches = concat(*(_find_matches(text, search) for search in SEARCH_PATTERNS))
    return transform(transform(matches, add_well_formed), add_votes)


def _find_matches(text: Column, search: SearchPattern) -> Column:
    """Return a pattern's matches with context. Offsets are running sums of match and gap lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(value: Column, i: Column, end: Column) -> Column:
            kind_cases = [
                when(value.rlike(f"^(?:{pattern})$"), kind)
                for kind, pattern in EXTENDED_PATTERNS.items()
            ]
            return struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                (lit(search.kind) if search.kind else coalesce(*kind_cases)).alias(
                    "kind"
                ),
                value.alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        end_offsets = _prefix_scan(segment_lengths, lambda acc, x: acc + x)
        return bind_once(
            end_offsets,
            lambda ends: transform(
                values, lambda value, i: build_span(value, i, ends[i + 1])
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = split(text, search.pattern)
        return when(
            size(values) > 0,
            bind_once(gaps, lambda bound_gaps: build_spans(values, bound_gaps)),
        )

    values = regexp_extract_all(text, lit(search.pattern), 0)
    return coalesce(
        when(text.rlike(search.hint), bind_once(values, locate_matches)), array()
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return 0 followed by the running result of `combine`, built in blocks to keep appends cheap."""

    def append(acc: Column, x: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), x))

    def scan_in_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1

        def append_block(acc: Column, start: Column) -> Column:
            block = aggregate(
                F.slice(values, start + 1, block_size), F.slice(acc, -1, 1), append
            )
            return concat(acc, F.slice(block, 2, block_size))

        return aggregate(
            sequence(lit(0), size(values), block_size), array(lit(0)), append_block
        )

    return bind_once(numbers, scan_in_blocks)


def _drop_spans_overlapping_base(spans: Column) -> Column:
    """Drop non-base spans that overlap an earlier or later base span. `spans` must be sorted."""
    max_int = 2**31 - 1
    base_ends = transform(spans, lambda span: when(span["base"], span["end"]))
    inverted_starts = transform(
        spans, lambda span: when(span["base"], max_int - span["start"])
    )

    def drop_overlaps(prefix_max: Column, suffix_max: Column) -> Column:
        def is_disjoint(span: Column, i: Column) -> Column:
            return (prefix_max[i] <= span["start"]) & (
                span["end"] <= max_int - suffix_max[i]
            )

        return F.filter(spans, lambda span, i: span["base"] | is_disjoint(span, i))

    suffix_scan = reverse(_prefix_scan(reverse(inverted_starts), greatest))
    return bind_once(
        _prefix_scan(base_ends, greatest),
        lambda a: bind_once(suffix_scan, lambda b: drop_overlaps(a, b)),
    )
