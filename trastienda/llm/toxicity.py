"""Toxicity scoring based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and its *gain* is the reduction in compressed length from using
the toxic dictionary, in tenths. A threshold and a weight for each of a document's top gains are
calibrated on all labelled documents after deduplication.

Most of the text in a toxic document is non-toxic, so dictionaries trained on whole documents would
differ only by noise. Windows are therefore single words, the length of a typical insult, and the
toxic dictionary is trained on windows that are significantly associated with toxic labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log,
    struct,
)

from trastienda.llm.arrays import slice_by_size, make_list_array
from trastienda.llm.fitting import fit_logistic_regression
from trastienda.llm.frames import (
    make_batched_udf,
    bind_once,
    steps,
    text_or_empty,
    with_struct_fields,
)
from trastienda.llm.near_copies import drop_near_duplicate_examples
from trastienda.operators.joins import broadcast_if_small

# Maximum distinct training windows per dictionary. The most frequent in each class are used.
TRAINING_WINDOWS = 20_000
DICTIONARY_BYTES = 1 << 20

# Longer words, and scripts without spaces, are split into overlapping windows of this many bytes.
WINDOW_BYTES = 32

_CANDIDATE_THRESHOLDS = range(1, 11)
_NUM_TOP_GAINS = 3
_PRIOR_WEIGHTS = np.array([-3.0, 3.0, 1.0, 1.0])

# Compressed lengths are whole bytes. These delimiters make a partial match cost several bytes more.
_WINDOW_TEMPLATE = b"\1\2\3%s\4\5\6"
_MATCH_BYTES = 3

# Zstandard stores short inputs uncompressed. This padding ensures every window gets compressed.
_TAIL_PADDING = b"\0" * 40
_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def top_gains(self, text: Column) -> Column:
        """Return the top gains of a text's distinct windows, sorted descending and floored at 0."""
        return make_batched_udf(self._top_gains, "gains array<int>", 1 << 23)(text)[
            "gains"
        ]

    def _top_gains(self, texts: pa.Array) -> pa.StructArray:
        windows, row_indices, window_indices = _extract_windows(texts)
        padded_windows = [
            _WINDOW_TEMPLATE % window + _TAIL_PADDING for window in windows.to_pylist()
        ]
        toxic_dist = _compression_distances(self.toxic, padded_windows)
        ordinary_dist = _compression_distances(self.ordinary, padded_windows)
        gains = (10 * (ordinary_dist - toxic_dist) // np.maximum(ordinary_dist, 1))[
            window_indices
        ]
        row_indices = row_indices[gains > 0]
        gains = gains[gains > 0]
        order = np.lexsort((-gains, row_indices))
        row_indices = row_indices[order]
        gains = gains[order]
        ranks = np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
        top_k = np.zeros((len(texts), _NUM_TOP_GAINS), np.int32)
        top_k[row_indices[ranks < _NUM_TOP_GAINS], ranks[ranks < _NUM_TOP_GAINS]] = (
            gains[ranks < _NUM_TOP_GAINS]
        )
        list_offsets = np.arange(len(texts) + 1) * _NUM_TOP_GAINS
        return pa.StructArray.from_arrays(
            [make_list_array(list_offsets, top_k.ravel())], ["gains"]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over thresholded gains.

    `weights` holds the intercept, then the log-odds added by each top gain meeting its threshold.
    """

    dictionaries: CompressionDictionaries
    thresholds: tuple[int, ...]
    weights: list[float]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training_windows: int = TRAINING_WINDOWS
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null IDs and labels are ignored, and conflicting labels resolve to 1. Exact duplicates are
    removed, as are near-duplicates with the same label, whose rare words would otherwise appear
    predictive. A near-duplicate is dropped only if its word 5-gram Jaccard similarity to a retained
    text is at least 0.8. With no toxic examples, every text gets the same low score.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with steps(docs.sparkSession) as stage:
        valid_labels = stage(valid_labels)
        labelled = stage(
            texts.join(broadcast_if_small(valid_labels, valid_labels.count()), "doc_id")
        )
        deduplicated = stage(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        examples = drop_near_duplicate_examples(deduplicated, "toxic", stage)
        partial_counts = examples.mapInArrow(
            _count_windows, "window binary, docs long, toxic long"
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("docs", "toxic")]
        window_counts = stage(partial_counts.groupBy("window").agg(*sum_exprs))
        is_toxic = _is_significantly_toxic(window_counts)

        def collect_top_windows(condition: Column) -> list[bytes]:
            ranked = window_counts.where(condition).orderBy(desc("docs"), "window")
            return [
                bytes(row["window"]) for row in ranked.limit(training_windows).collect()
            ]

        toxic_windows = collect_top_windows(is_toxic)
        ordinary_windows = collect_top_windows(~is_toxic)
        dictionaries = CompressionDictionaries(
            _train_dictionary(toxic_windows or ordinary_windows),
            _train_dictionary(ordinary_windows),
        )
        by_gains = examples.groupBy(dictionaries.top_gains(col("text")).alias("gains"))
        counts = by_gains.agg(
            F.sum("toxic").alias("toxic"), count("*").alias("docs")
        ).collect()
    return ToxicityModel(dictionaries, *_calibrate(sorted(counts)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and `top_gain`, its highest window gain.

    The score depends only on the text, so identical texts score the same. Null and empty texts are
    scored like a text with no positive gains.
    """

    def score_gains(gains: Column) -> Column:
        indicators = [
            (gains[rank] >= model.thresholds[rank]).cast("int")
            for rank in range(_NUM_TOP_GAINS)
        ]
        logit = sum(
            feature * weight
            for feature, weight in zip([lit(1), *indicators], model.weights)
        )
        return struct(
            (1 / (1 + exp(-logit))).alias("score"), gains[0].alias("top_gain")
        )

    return with_struct_fields(
        docs, bind_once(model.dictionaries.top_gains(text_or_empty()), score_gains)
    )


def _is_significantly_toxic(window_counts: DataFrame) -> Column:
    """Return a predicate for windows that are significantly overrepresented in toxic documents.

    By the Chernoff bound, the probability of observing a toxic rate s in n documents is at most
    exp(-n KL(s, base_rate)), where base_rate is the toxic rate over all window occurrences. This
    bound must be below both 0.05 and 1 / (number of recurring windows), which corrects for
    multiple testing.
    """
    base_rate, num_tests = window_counts.agg(
        (F.sum("toxic") + 1) / (F.sum("docs") + 2), count_if(col("docs") > 2)
    ).first()
    toxic_rate = col("toxic") / col("docs")
    base_rate = base_rate or 0.5
    non_toxic_term = coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    log_likelihood_ratio = col("docs") * (
        toxic_rate * log(toxic_rate / base_rate) + non_toxic_term
    )
    return (
        (toxic_rate > (1 + base_rate) / 2)
        & (log_likelihood_ratio > np.log(max(num_tests, 20)))
    ).eqNullSafe(True)


def _train_dictionary(windows: list[bytes]) -> bytes:
    """Train a Zstandard dictionary on the given windows.

    The trainer keeps content that recurs across samples, so every sample contains all windows.
    """
    sample = b"".join(_WINDOW_TEMPLATE % window for window in windows) + b"\n" * 64
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, [sample] * 8, k=1024, d=8
    ).as_bytes()


def _calibrate(counts: list) -> tuple[tuple[int, ...], list[float]]:
    """Grid search for the thresholds and logistic regression weights with the lowest log loss.

    Each top gain has its own threshold because a partial match is a weak signal on its own but a
    strong one alongside other matches.
    """
    gains = np.array([row["gains"] for row in counts]).reshape(-1, _NUM_TOP_GAINS)
    toxic_counts, doc_counts = (
        np.array([row[name] for row in counts], float) for name in ("toxic", "docs")
    )
    candidates = []
    for thresholds in product(_CANDIDATE_THRESHOLDS, repeat=_NUM_TOP_GAINS):
        features = np.column_stack([np.ones(len(gains)), gains >= thresholds])
        weights = fit_logistic_regression(
            features, toxic_counts, doc_counts, _PRIOR_WEIGHTS, pull=0.5
        )
        logits = features @ weights
        log_loss = doc_counts @ np.logaddexp(0, logits) - toxic_counts @ logits
        candidates.append((log_loss, thresholds, weights.tolist()))
    return min(candidates)[1:]


def _compression_distances(
    dictionary: bytes, padded_windows: list[bytes]
) -> np.ndarray:
    """Return each window's compressed size in bytes, minus that of an exact dictionary match."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=4,
        search_log=6,
        hash_log=17,
        chain_log=20,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    lengths = np.fromiter(
        map(len, map(compress, padded_windows)), np.int64, len(padded_windows)
    )
    return np.maximum(lengths - len(compress(_TAIL_PADDING)) - _MATCH_BYTES, 0)


def _extract_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows, and the row and window indices of each distinct pair."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    space_delimited = [
        text.translate(_SEPARATOR_TABLE)
        for text in lowercased.cast(pa.binary()).to_pylist()
    ]
    words = pc.split_pattern(pa.array(space_delimited, pa.binary()), b" ")
    row_indices, words = pc.list_parent_indices(words).to_numpy(), words.flatten()

    long_word_indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() > WINDOW_BYTES
    )
    stride = WINDOW_BYTES // 2
    extra_pairs = [
        (row, word[start : start + WINDOW_BYTES])
        for row, word in zip(
            row_indices[long_word_indices], words.take(long_word_indices).to_pylist()
        )
        for start in range(stride, len(word) - stride, stride)
    ]
    row_indices = np.concatenate(
        [row_indices, np.array([row for row, _ in extra_pairs], np.int64)]
    )
    extra_windows = pa.array([window for _, window in extra_pairs], pa.binary())
    windows = pa.concat_arrays(
        [pc.binary_slice(words, 0, WINDOW_BYTES), extra_windows]
    ).dictionary_encode()
    packed_pairs = pd.unique(row_indices << 32 | windows.indices.to_numpy())
    return windows.dictionary, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], 1 << 23):
            windows, row_indices, window_indices = _extract_windows(
                batch["text"][row_slice]
            )
            toxic_indices = window_indices[
                batch["toxic"][row_slice].to_numpy()[row_indices] == 1
            ]
            doc_counts, toxic_counts = (
                np.bincount(indices, minlength=len(windows))
                for indices in (window_indices, toxic_indices)
            )
            yield pa.record_batch(
                {"window": windows, "docs": doc_counts, "toxic": toxic_counts}
            )
