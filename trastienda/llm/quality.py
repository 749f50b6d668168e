"""Document quality filtering: count-based rejection rules followed by line classification.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate in context,
so a heading within prose counts as content while a sentence among menu items does not. A document
is kept if its content share is high enough. The CRF is initialised with the heuristic
`DEFAULT_FEATURE_WEIGHTS` and trained on labelled documents.
"""

import string
from collections import Counter
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, xxhash64

from trastienda.llm.crf import Chain
from trastienda.llm.frames import (
    WHITESPACE,
    make_batched_udf,
    text_or_empty,
    with_struct_fields,
)
from trastienda.operators.joins import broadcast_if_small

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"

# Caps both the labelled documents and the line segments sampled from them to train the CRF.
TRAINING_SAMPLE_SIZE = 4_000

# Initial weight of each line feature. Positive weights favour the content label.
DEFAULT_FEATURE_WEIGHTS = {
    "any_line": -0.5,
    "log_words": 0.7,
    "ends_a_sentence": 1.5,
    "repeats_a_line": -2.0,
    "symbols_per_word": -10.0,
    "exclamations_per_word": -4.0,
    "capitals_share": -6.0,
    "digits_share": -4.0,
    "punctuation_share": -5.0,
    "stutter_share": -10.0,
}
DEFAULT_LINE_LABELLER = Chain(
    np.array(list(DEFAULT_FEATURE_WEIGHTS.values())),
    np.array([[0.5, -0.5], [-0.5, 0.5]]),
)

_LINES_PER_SEGMENT = 8
_LINES_PER_SEQUENCE = 16
_SENTENCE_TERMINATORS = tuple(char.encode() for char in '.!?"»”…。')
_CHARACTER_CLASSES = [
    chars.encode()
    for chars in (string.ascii_uppercase, string.digits, string.punctuation)
]
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, boilerplate_lines array<int>, content_share double, kept boolean"
)


def fit_line_labeller(
    docs: DataFrame, labels: DataFrame, sample_size: int = TRAINING_SAMPLE_SIZE
) -> Chain:
    """Train the CRF on up to `sample_size` documents with a `quality` of 0 or 1 in `labels`.

    Labels are joined on `doc_id`, and lines inherit their document's label. Short line segments
    from different documents are concatenated so the training sequences contain label transitions.
    Null ids and labels are ignored, and conflicting labels resolve to 0. Returns
    `DEFAULT_LINE_LABELLER` unless both classes are present.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("int")).alias("quality")
    )
    sampled_labels = broadcast_if_small(
        valid_labels.orderBy(xxhash64("doc_id")).limit(sample_size), sample_size
    )
    segmented = make_batched_udf(
        _extract_feature_segments, "runs array<array<array<double>>>"
    )(col("text"))
    segments = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(sampled_labels, "doc_id")
        .select(
            "doc_id", "quality", posexplode(segmented["runs"]).alias("number", "run")
        )
        .orderBy(xxhash64("doc_id", "number", "run"))
        .limit(sample_size)
        .collect()
    )
    features = np.array([line for row in segments for line in row["run"]])
    targets = np.array([row["quality"] for row in segments for _ in row["run"]])
    n_usable = len(targets) - len(targets) % _LINES_PER_SEQUENCE
    if len(set(targets[:n_usable])) < 2:
        return DEFAULT_LINE_LABELLER
    targets = targets[:n_usable].reshape(-1, _LINES_PER_SEQUENCE)
    return DEFAULT_LINE_LABELLER.trained(
        features[:n_usable].reshape(*targets.shape, -1), targets, pull=1.0
    )


def score_quality(
    docs: DataFrame,
    labeller: Chain = DEFAULT_LINE_LABELLER,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics, line classification results and a `kept` flag for each `text`.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `boilerplate_lines`: zero-based indices of the lines labelled as boilerplate.
    - `content_share`: the fraction of words in content lines.

    Null or empty text gets zero counts and share and is not kept. Rows are scored independently.
    """
    score_udf = make_batched_udf(
        partial(_score_batch, labeller, min_content_share), _QUALITY_SCHEMA
    )
    return with_struct_fields(docs, score_udf(text_or_empty().cast("binary")))


def _score_batch(
    labeller: Chain, min_content_share: float, texts: pa.Array
) -> list[tuple]:
    def score_text(text: bytes) -> tuple:
        words = text.split()
        n_repeat_words = _count_repeated_words(words)
        base_failed = len(
            words
        ) < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * len(words)
        line_numbers, word_counts, features = _extract_line_features(text)
        is_content = np.array(labeller.decode(features), bool)
        content_share = int(word_counts[is_content].sum()) / max(len(words), 1)
        return (
            len(words),
            len(text.translate(None, WHITESPACE.encode()).decode(errors="replace")),
            _count_characters(text, SYMBOLS),
            int(
                features[:, list(DEFAULT_FEATURE_WEIGHTS).index("repeats_a_line")].sum()
            ),
            n_repeat_words,
            base_failed,
            line_numbers[~is_content].tolist(),
            content_share,
            not base_failed and content_share >= min_content_share,
        )

    return list(map(score_text, texts.to_pylist()))


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> zip:
        return zip(*(words[offset:] for offset in range(REPEAT_WINDOW)))

    counts = Counter(iter_ngrams())
    if len(counts) > len(words) - REPEAT_WINDOW:
        return 0
    starts = [start for start, ngram in enumerate(iter_ngrams()) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _extract_line_features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line numbers, word counts and features of the non-blank lines.

    Feature columns follow the order of `DEFAULT_FEATURE_WEIGHTS`.
    """
    rows, seen = [], set()
    for line_number, line in enumerate(text.split(b"\n")):
        if words := line.split():
            n_words = len(words)
            rows.append(
                (
                    *(line_number, n_words, 1.0, np.log(min(n_words, 50))),
                    *(words[-1].endswith(_SENTENCE_TERMINATORS), line in seen),
                    *(
                        min(_count_characters(line, symbols) / n_words, 1.0)
                        for symbols in (SYMBOLS, b"!")
                    ),
                    *(
                        _count_characters(line, characters) / len(line)
                        for characters in _CHARACTER_CLASSES
                    ),
                    sum(map(eq, words, words[1:])) / n_words,
                )
            )
            seen.add(line)
    matrix = np.array(rows, float).reshape(-1, 2 + len(DEFAULT_FEATURE_WEIGHTS))
    return matrix[:, 0].astype(int), matrix[:, 1].astype(int), matrix[:, 2:]


def _count_characters(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _extract_feature_segments(texts: pa.Array) -> list[tuple]:
    features_per_doc = (
        _extract_line_features(text)[2].tolist() for text in texts.to_pylist()
    )
    return [
        (
            [
                features[start : start + _LINES_PER_SEGMENT]
                for start in range(0, len(features), _LINES_PER_SEGMENT)
            ],
        )
        for features in features_per_doc
    ]
