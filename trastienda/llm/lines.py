"""Exact and near-duplicate line removal across a corpus.

Lines that share a MinHash band key are candidate pairs. A pair is linked when the exact Jaccard
similarity of its character shingles reaches the threshold, and each connected component keeps its
first line. To avoid generating all pairs in a bucket, its lines are compared with a single pivot,
which resolves a cluster of duplicates in linear time. Only the lines that union-find then leaves
outside the bucket's largest component are compared further, block by block. If there are many such
lines, as with templated text, the bucket is split by prefix filtering: similar lines must share one
of their rarest shingles (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008).

Each line is identified by `node`, a 64-bit hash of its text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    ltrim,
    max_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trastienda.llm.arrays import slice_by_size, make_list_array, find_run_boundaries
from trastienda.llm.frames import (
    DOCUMENT_KEY,
    WHITESPACE,
    document_key_columns,
    bind_once,
    steps,
    text_or_empty,
    join_on_document_key,
)
from trastienda.llm.minhash import MinHashBanding
from trastienda.llm.union_find import find_components
from trastienda.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    repartition_for_fanout,
)
from trastienda.scratch import Stage, checkpoint

JACCARD_THRESHOLD = 0.8

# These control the amount of work per task and do not reduce recall.
LINES_PER_BLOCK = 64
STRAYS_PER_BUCKET = 512
_KEYS_PER_BATCH = 1 << 20
_KEYS_PER_PARTITION = 1 << 20

_EPSILON = 1e-12


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    banding: MinHashBanding = MinHashBanding(),
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence in the document with the lowest id.

    Duplicates are removed from `text`, and `removed_lines` lists their zero-based line numbers.
    Lines are split on line feeds. Blank lines are always kept, and null text stays null. Null ids
    sort last, and different texts with the same id are ordered by hash. Duplicate rows are treated
    as one document and all receive the same result.
    """
    lines = (
        docs.select(
            *document_key_columns(), split(text_or_empty(), "\n").alias("lines")
        )
        .select(*DOCUMENT_KEY, posexplode("lines").alias("number", "line"))
        .filter(ltrim("line", lit(WHITESPACE)) != "")
        .withColumn("node", xxhash64("line"))
    )
    with steps(docs.sparkSession) as stage:
        positions = stage(lines.drop("line"))
        components = cluster_similar_lines(
            lines, positions.count(), threshold, banding, stage
        )
        clustered = lookup_join(positions, components, ["node"]).withColumn(
            "component", coalesce("component", "node")
        )
        duplicates = _get_duplicate_positions(stage(clustered.drop("node")), stage)
        line_numbers = sort_array(collect_set("number")).alias("removed_lines")
        removed_by_doc = checkpoint(duplicates.groupBy(*DOCUMENT_KEY).agg(line_numbers))
    removed = col("removed_lines")
    text = col("text").cast("string")
    return join_on_document_key(docs, removed_by_doc).withColumns(
        {
            "text": when(removed.isNull(), text).otherwise(
                _remove_lines(text, removed)
            ),
            "removed_lines": coalesce(removed, array().cast("array<int>")),
        }
    )


def cluster_similar_lines(
    lines: DataFrame,
    num_lines: int,
    threshold: float,
    banding: MinHashBanding,
    stage: Stage,
) -> DataFrame:
    """Return the `component` of each `node` that is similar to at least one different line."""

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        verify = partial(_verify_candidates, threshold, banding)
        return candidates.mapInArrow(verify, "node long, partners array<long>")

    members = stage(_find_shared_buckets(lines, num_lines, banding))
    candidates = lookup_join(
        lines, members.select("node").distinct(), ["node"], "left_semi"
    )
    texts = stage(candidates.select("node", "line").distinct())
    pivots = members.groupBy("bucket").agg(F.min("node").alias("pivot"))
    non_pivots = stage(lookup_join(members, pivots, ["bucket"]).filter("node != pivot"))
    pivot_texts = texts.select(
        col("node").alias("pivot"), array(struct("*")).alias("others")
    )
    pairs = lookup_join(
        lookup_join(non_pivots.drop("bucket").distinct(), texts, ["node"]),
        pivot_texts,
        ["pivot"],
    )
    components = find_components(verify_pairs(pairs.drop("pivot")), stage)

    remaining = lookup_join(non_pivots, components, ["node"]).selectExpr(
        "bucket", "node", "nvl(component, node) AS component", "true AS filed"
    )
    unresolved = _get_unresolved_buckets(remaining, texts, stage)
    is_oversized = col("strays") > STRAYS_PER_BUCKET
    if not unresolved.filter(is_oversized).isEmpty():
        rebucketed = _bucket_by_rare_shingles(
            unresolved.filter(is_oversized), threshold, banding.shingle
        )
        unresolved = unresolved.filter(~is_oversized).union(
            _get_unresolved_buckets(rebucketed, texts, stage)
        )
    known_edges = components.select("node", array("component").alias("partners"))
    return find_components(
        known_edges.union(verify_pairs(_build_candidate_blocks(unresolved))), stage
    )


def _find_shared_buckets(
    lines: DataFrame, num_lines: int, banding: MinHashBanding
) -> DataFrame:
    """Return (`bucket`, `node`) rows for band keys shared by at least two distinct lines.

    Nearly all keys are unique, so they are shuffled as packed arrays rather than one row per key.
    """
    slots = max(
        4 * get_shuffle_partitions(lines),
        num_lines * banding.bands // _KEYS_PER_PARTITION,
    )
    packed_keys = lines.select("node", "line").mapInArrow(
        partial(_pack_band_keys, banding, slots),
        "slot long, shared boolean, buckets array<long>, nodes array<long>",
    )
    by_slot = repartition_for_fanout(packed_keys, "slot").groupBy("slot")
    return by_slot.applyInArrow(
        _unpack_shared_keys, "bucket long, node long"
    ).distinct()


def _pack_band_keys(
    banding: MinHashBanding, slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_keys = [], 0
    for batch in batches:
        for chunk in slice_by_size(batch["line"], 1 << 16):
            keys = banding.keys(batch["line"][chunk].to_pylist()).ravel()
            buffer.append(
                [keys, np.repeat(batch["node"][chunk].to_numpy(), banding.bands)]
            )
            num_keys += len(keys)
            if num_keys >= _KEYS_PER_BATCH:
                yield from _partition_band_keys(*np.hstack(buffer), slots)
                buffer, num_keys = [], 0
    if num_keys:
        yield from _partition_band_keys(*np.hstack(buffer), slots)


def _partition_band_keys(
    keys: np.ndarray, nodes: np.ndarray, slots: int
) -> Iterator[pa.RecordBatch]:
    """Assign band keys to slots, sending only one line per key to its slot to avoid hot-key skew.

    Lines whose key is already known to be shared are partitioned by node and passed through.
    """
    keys, nodes, first_rows, shared_rows = _sort_keys(keys, nodes)
    for is_shared, rows, partition_key in (
        (False, first_rows, keys),
        (True, shared_rows, nodes),
    ):
        slot = (((partition_key[rows] >> 32) + 2**31) * slots) >> 32
        order = np.argsort(slot, kind="stable")
        rows, slot = rows[order], slot[order]
        bounds = find_run_boundaries(slot)
        yield pa.record_batch(
            {
                "slot": slot[bounds[:-1]],
                "shared": np.full(len(bounds) - 1, is_shared),
                "buckets": make_list_array(bounds, keys[rows]),
                "nodes": make_list_array(bounds, nodes[rows]),
            }
        )


def _unpack_shared_keys(parcels: pa.Table) -> pa.Table:
    def flatten_entries(is_shared: bool) -> list[np.ndarray]:
        subset = parcels.filter(parcels["shared"].to_numpy() == is_shared)
        return [
            subset[name].combine_chunks().flatten().to_numpy()
            for name in ("buckets", "nodes")
        ]

    keys, nodes, _, shared_rows = _sort_keys(*flatten_entries(is_shared=False))
    keys, nodes = np.hstack(
        [flatten_entries(is_shared=True), [keys[shared_rows], nodes[shared_rows]]]
    )
    return pa.table({"bucket": keys, "node": nodes})


def _sort_keys(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return both arrays sorted by key, each key's first index, and the indices of multi-node keys."""
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    bounds = find_run_boundaries(keys)
    node_changes = np.flatnonzero((keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1]))
    is_shared = np.zeros(len(bounds) - 1, bool)
    is_shared[np.searchsorted(bounds, node_changes, "right") - 1] = True
    return (
        keys,
        nodes,
        bounds[:-1],
        np.flatnonzero(np.repeat(is_shared, np.diff(bounds))),
    )


def _get_unresolved_buckets(
    members: DataFrame, texts: DataFrame, stage: Stage
) -> DataFrame:
    """Return the lines of buckets that span multiple components, with per-bucket counts.

    Two members of a bucket are a candidate pair if at least one is indexed (`filed`) under it.
    """
    members = stage(members)
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("lines"), count_if("filed").alias("filed"))
        .groupBy("bucket")
        .agg(
            max_by("component", struct("lines", "component")).alias("largest"),
            (F.sum("lines") - F.max("lines")).alias("strays"),
            ceil(F.sum("filed") / LINES_PER_BLOCK).alias("filed_blocks"),
            ceil(expr("sum(lines - filed)") / LINES_PER_BLOCK).alias("other_blocks"),
        )
        .filter("strays > 0 AND filed_blocks > 0")
    )
    return stage(
        lookup_join(
            lookup_join(members, stage(bucket_stats), ["bucket"], "inner"),
            texts,
            ["node"],
        )
    )


def _bucket_by_rare_shingles(
    lines: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Bucket lines by prefix filtering: two similar lines must share one of their rarest shingles.

    The bound is tighter for the smaller line, so lines are indexed (`filed`) on a shorter prefix.
    """
    shingles = array_distinct(
        regexp_extract_all("line", lit(f"(?s)(?=(.{{{shingle_size}}}))."))
    )
    members = (
        repartition_for_fanout(
            lines.select("node", "component", "line").distinct(), "node"
        )
        .select("node", "component", explode_outer(shingles).alias("shingle"))
        .select(xxhash64("shingle").alias("bucket"), "node", "component")
    )
    by_node = Window.partitionBy("node")
    relative_rank = (row_number().over(by_node.orderBy("count", "bucket")) - 1) / count(
        "*"
    ).over(by_node)
    with_counts = lookup_join(members, members.groupBy("bucket").count(), ["bucket"])
    ranked = with_counts.withColumn("rarer", relative_rank - _EPSILON)
    is_indexed = (col("rarer") <= (1 - threshold) / (1 + threshold)).alias("filed")
    return ranked.filter(col("rarer") <= 1 - threshold).select(
        *members.columns, is_indexed
    )


def _build_candidate_blocks(lines: DataFrame) -> DataFrame:
    """Pair each line outside its bucket's largest component with blocks of candidates (`others`)."""
    block_id = expr(
        "if(filed, pmod(node, filed_blocks), -1 - pmod(node, other_blocks))"
    )
    blocks = lines.groupBy("bucket", block_id.alias("block")).agg(
        collect_list(struct("node", "line", "component")).alias("others")
    )
    probe_block_ids = expr(
        "explode(sequence(if(filed, -other_blocks, 0), filed_blocks - 1))"
    )
    probes = lines.filter("component != largest").withColumn("block", probe_block_ids)

    def needs_comparison(other: Column) -> Column:
        return (other["component"] == col("largest")) | (
            other["component"] < col("component")
        )

    join_keys = ["bucket", "block"]
    joined = repartition_for_fanout(probes, *join_keys).join(blocks, join_keys)
    return joined.select(
        "node", "line", F.filter("others", needs_comparison).alias("others")
    )


def _verify_candidates(
    threshold: float, banding: MinHashBanding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parent_rows = pc.list_parent_indices(batch["others"])
        others = batch["others"].flatten()
        nodes = pa.concat_arrays([batch["node"], others.field("node")]).to_numpy()
        lines = pa.concat_arrays([batch["line"], others.field("line")])
        pairs = np.stack([parent_rows.to_numpy(), len(batch) + np.arange(len(others))])
        for chunk in slice_by_size(others.field("line"), 1 << 17):
            indices = pairs[:, chunk].ravel()
            unique_nodes, first_indices, inverse = np.unique(
                nodes[indices], True, return_inverse=True
            )
            inverse = inverse.reshape(2, -1)
            scores = banding.similarities(
                lines.take(indices[first_indices]).to_pylist(), *inverse
            )
            src, dst = unique_nodes[inverse[:, scores >= threshold]]
            yield pa.record_batch(
                {"node": src, "partners": make_list_array(range(len(src) + 1), dst)}
            )


def _get_duplicate_positions(positions: DataFrame, stage: Stage) -> DataFrame:
    """Return the positions of all lines except the first in each `component`."""
    duplicated_components = (
        positions.groupBy("component").count().filter(col("count") > 1)
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEY, "number")
    occurrences = stage(
        lookup_join(positions, duplicated_components, ["component"], "left_semi")
    )
    first_occurrences = occurrences.groupBy("component").agg(
        F.min(sort_key).alias("first")
    )
    return lookup_join(occurrences, first_occurrences, ["component"]).filter(
        sort_key != col("first")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return bind_once(split(text, "\n"), join_remaining)
