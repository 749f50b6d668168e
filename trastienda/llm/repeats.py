"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A single Burrows-Wheeler transform (BWT) of the corpus would shuffle every byte on each refinement
pass, so the corpus is first partitioned to co-locate identical windows. A window's *anchor* is its
minimizer, the minimum hash of its fixed-length substrings, and consecutive windows with the same
anchor form a *segment*. A segment whose anchor occurs only once cannot contain a repeat. The rest
are repartitioned by anchor. Each task merges the BWTs of its shards and reports suffix intervals
with a long enough common prefix as repeats.

Identical segments are deduplicated and counted before that shuffle. Segments of a skewed anchor are
recursively repartitioned by longer anchors, up to the window length, which bounds the data per task
without missing any repeats.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    zip_with,
)
from pyspark.sql.types import StructType

from trastienda.llm import bwt
from trastienda.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_size,
    make_list_array,
    offsets,
    find_run_boundaries,
    mix64,
)
from trastienda.llm.frames import (
    document_key_columns,
    bind_once,
    steps,
    text_or_empty,
    join_on_document_key,
)
from trastienda.operators.joins import lookup_join, repartition_for_fanout
from trastienda.scratch import Stage, checkpoint

MIN_BYTES = 400

# Anchors with more distinct segments than this are repartitioned. Does not affect results.
MAX_SEGMENTS_PER_ANCHOR = 1024

_NUM_SHARDS = 4
_MERGE_BATCH_BYTES = 1 << 15
_WINDOWS_PER_CHUNK = 1 << 16
_WINDOWS_PER_SEGMENT = 512
_EMPTY_SPANS = "CAST(array() AS array<struct<start: int, end: int>>)"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    Adds `removed`, the maximal removed spans as (`start`, `end`) byte offsets into the UTF-8 text,
    and `kept`, the remaining bytes, which may split a multi-byte character. All occurrences are
    removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. A duplicate row counts as another occurrence. Ids may be null or
    duplicated, and nothing is removed from null or short texts.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte")
    data = text_or_empty().cast("binary")
    texts = docs.select(
        struct(*document_key_columns()).alias("owner"), data.alias("data")
    )
    anchor_lengths = sorted(
        {-(-min_bytes // 3), min_bytes - min_bytes // 16, min_bytes}
    )
    with steps(docs.sparkSession) as stage:
        spans = _find_repeated_spans(
            texts, min_bytes, anchor_lengths, segments_per_anchor, stage
        )
        removed_spans = checkpoint(
            spans.select("owner.*", col("spans").alias("removed"))
        )
    annotated = join_on_document_key(docs, removed_spans)
    annotated = annotated.withColumn("removed", coalesce("removed", expr(_EMPTY_SPANS)))
    return annotated.withColumn(
        "kept", bind_once(data, lambda text: _remove_spans(text, col("removed")))
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_lengths: list[int],
    max_segments: int,
    stage: Stage,
) -> DataFrame:
    """Return the maximal repeated `spans` for each `owner` whose `data` contains a repeat."""
    segments = stage(_find_candidate_segments(texts, length, anchor_lengths[0], stage))
    copy_count = count("*").alias("copies")
    distinct_segments = stage(
        segments.groupBy("anchor", "segment", "data").agg(copy_count)
    )
    skewed_results = []
    if anchor_lengths[1:]:
        anchor_counts = distinct_segments.groupBy("anchor").count()
        skewed_anchors = stage(
            anchor_counts.filter(col("count") > max_segments).select("anchor")
        )
        if not skewed_anchors.isEmpty():
            capped_copies = array_repeat("data", least("copies", lit(2)).cast("int"))
            skewed_segments = lookup_join(
                distinct_segments, skewed_anchors, ["anchor"], "left_semi"
            ).select(
                col("segment").alias("owner"), explode(capped_copies).alias("data")
            )
            skewed_results.append(
                _find_repeated_spans(
                    stage(skewed_segments),
                    length,
                    anchor_lengths[1:],
                    max_segments,
                    stage,
                )
            )
            distinct_segments = lookup_join(
                distinct_segments, skewed_anchors, ["anchor"], "left_anti"
            )

    segment_spans = (
        repartition_for_fanout(distinct_segments, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats_by_anchor, length),
            "segment binary, spans array<struct<start: int, end: int>>",
        )
    )
    for skewed_spans in skewed_results:
        segment_spans = segment_spans.union(skewed_spans)
    segment_offsets = segments.select("owner", "segment", col("start").alias("shift"))
    spans = lookup_join(
        segment_offsets, stage(segment_spans), ["segment"], "inner"
    ).select("owner", "shift", inline("spans"))
    shifted_span = expr("struct(start + shift AS start, end + shift AS end)")
    return spans.groupBy("owner").agg(
        _merge_overlapping_spans(collect_set(shifted_span)).alias("spans")
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, anchor: int, stage: Stage
) -> DataFrame:
    """Return the segments whose anchor occurs more than once.

    The output columns are `owner`, `start`, `anchor`, `data` and `segment` (the hash of `data`).
    """
    texts = texts.filter(F.length("data") >= length)
    fields = StructType.fromDDL("anchor long, start int, size int, sightings int")
    schema = StructType([texts.schema["owner"], *fields])
    segments = stage(
        texts.mapInArrow(partial(_segment_batches, length, anchor), schema)
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("sightings").alias("total"))
        .filter("total > 1")
    )
    candidates = stage(
        lookup_join(segments, repeated_anchors, ["anchor"], "left_semi")
        .groupBy("owner")
        .agg(collect_set(struct("start", "size", "anchor")).alias("cuts"))
    )
    data = substring("data", col("start") + 1, col("size"))
    return (
        texts.join(candidates, "owner")
        .select("owner", "data", inline(sort_array("cuts")))
        .select("owner", "start", "anchor", data.alias("data"))
        .withColumn("segment", unhex(sha2("data", 256)))
    )


def _segment_batches(
    length: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["data"], 1 << 21):
            row_indices, segments = [], []
            for row_index, data in enumerate(
                batch["data"][row_slice].to_pylist(), row_slice.start
            ):
                for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
                    chunk = data[
                        chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1
                    ]
                    segments.append(_segment_text(chunk, length, anchor))
                    segments[-1][1] += chunk_start
                    row_indices.append(row_index)
            owners = batch["owner"].take(
                np.repeat(row_indices, [array.shape[1] for array in segments])
            )
            anchors, *int_columns = np.hstack(segments)
            columns = [
                owners,
                anchors,
                *(column.astype(np.int32) for column in int_columns),
            ]
            yield pa.record_batch(
                columns, names=["owner", "anchor", "start", "size", "sightings"]
            )


def _segment_text(data: bytes, length: int, anchor: int) -> np.ndarray:
    """Return each segment's anchor, start, size and anchor occurrence count (capped at 2)."""
    hashes = _hash_substrings(data, anchor)
    # Pack each hash's position into its low bits so the sliding minimum also yields the argmin.
    position_mask = np.uint64((1 << (_WINDOWS_PER_CHUNK + length).bit_length()) - 1)
    window_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, length - anchor + 1):
        window_min = np.minimum(window_min[:-step], window_min[step:])
    positions = (window_min & position_mask).view(np.int64)
    anchors = hashes.view(np.int64)[positions]

    bounds = find_run_boundaries(anchors)
    for run in np.flatnonzero(bounds[1:] - bounds[:-1] > _WINDOWS_PER_SEGMENT)[::-1]:
        split_points = np.arange(bounds[run], bounds[run + 1], _WINDOWS_PER_SEGMENT)
        bounds = np.concatenate([bounds[:run], split_points, bounds[run + 1 :]])
    first, last = bounds[:-1], bounds[1:] - 1
    occurrences = 1 + (positions[first] != positions[last])
    return np.array([anchors[first], first, last - first + length, occurrences])


def _hash_substrings(data: bytes, size: int) -> np.ndarray:
    width = 8 if size >= 8 else 1
    strided_view = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    hashes = mix64(strided_view.astype(np.uint64))
    for step in _doubling_steps(width, size):
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * step)) ^ hashes[step:]
        )
    return mix64(hashes)


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        step = min(width, target_width - width)
        width += step
        yield step


def _find_repeats_by_anchor(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeats in segments sorted by anchor, in batches that never split an anchor group."""
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, buffer_bytes = [], 0
    for _, segments in groupby(rows, itemgetter("anchor")):
        for segment in segments:
            buffer.append(segment)
            buffer_bytes += len(segment["data"])
        if buffer_bytes >= _MERGE_BATCH_BYTES:
            yield _find_repeats_in_shards(buffer, length)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _find_repeats_in_shards(buffer, length)


def _find_repeats_in_shards(segments: list[dict], length: int) -> pa.RecordBatch:
    shards = [
        segments[shard::_NUM_SHARDS] for shard in range(min(_NUM_SHARDS, len(segments)))
    ]
    is_repeat_start = bwt.find_repeat_starts(
        [[segment["data"] for segment in shard] for shard in shards], length
    )
    segments = [segment for shard in shards for segment in shard]
    segment_offsets = offsets(
        np.array([len(segment["data"]) + 1 for segment in segments])
    )
    for segment, start, end in zip(segments, segment_offsets, segment_offsets[1:]):
        # If a segment had duplicates, every window in it is a repeat even without another match.
        if segment["copies"] > 1:
            is_repeat_start[start : end - length] = True

    starts, ends = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(segment_offsets, starts, "right") - 1
    relative_spans = (
        np.array([starts, ends - 1 + length]) - segment_offsets[segment_indices]
    )
    spans = pa.StructArray.from_arrays(
        list(relative_spans.astype(np.int32)), ["start", "end"]
    )
    bounds = find_run_boundaries(segment_indices)
    segment_hashes = pa.array(
        [segments[index]["segment"] for index in segment_indices[bounds[:-1]]],
        pa.binary(),
    )
    return pa.record_batch(
        {"segment": segment_hashes, "spans": make_list_array(bounds, spans)}
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, there is a gap wherever `starts[n] > ends[n - 1]`.
    """

    def merge_endpoints(endpoints: Column) -> Column:
        starts = endpoints["start"]
        ends = endpoints["end"]
        merged_starts = F.filter(
            starts, lambda start, n: (n == 0) | (start > get(ends, n - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, n: coalesce(get(starts, n + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    endpoints = [sort_array(spans[field]).alias(field) for field in ("start", "end")]
    return bind_once(struct(*endpoints), merge_endpoints)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. Casting between binary and string preserves the bytes."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return concat_ws("", gaps).cast("binary")
