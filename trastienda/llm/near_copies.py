"""Drop texts that are near duplicates of a retained text with the same label.

Texts are processed in ascending order of shingle count. A text is dropped only if the exact Jaccard
similarity between its five-word shingles and those of a retained text reaches the threshold.

MinHash blocking keys are used only to select candidates. Candidates are then clustered by prefix
filtering: similar texts must share one of their rarest shingles (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008), so a common passage does not cluster unrelated texts.
The first text in a cluster is always retained, and the others are compared with it in parallel. A
single task then scans the remainder of the cluster.

Each text is identified by `node`, a 64-bit hash of the text and its label.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from trastienda.llm.frames import WORD_PATTERN, bind_once
from trastienda.llm.union_find import find_components
from trastienda.operators.joins import (
    broadcast_if_small,
    lookup_join,
    repartition_for_fanout,
)
from trastienda.scratch import Stage

JACCARD_THRESHOLD = Fraction(4, 5)
SHINGLE_WORDS = 5

# With this many MinHash keys, a pair at the threshold is missed with probability 1 in 15,625.
_NUM_BLOCKING_KEYS = 6


def drop_near_duplicate_examples(
    examples: DataFrame, label_col: str, stage: Stage
) -> DataFrame:
    """Return `examples` without near duplicates. `text` must be distinct and non-null."""
    with_ids = examples.withColumn("node", xxhash64("text", label_col))

    def filter_by_nodes(nodes: DataFrame, how: str) -> DataFrame:
        return with_ids.join(broadcast_if_small(nodes, nodes.count()), "node", how)

    candidates = filter_by_nodes(
        stage(_find_candidates(with_ids, label_col, stage)), "semi"
    )
    prefixes = stage(_build_shingle_prefixes(candidates, label_col))
    members = stage(
        candidates.join(
            prefixes.join(_cluster_candidates(prefixes, stage), "node"), "node"
        )
    )
    return filter_by_nodes(stage(_find_duplicates(members, stage)), "anti").select(
        examples.columns
    )


def _word_shingles(
    text_col: str, encode=lambda words: array_join(words, " ")
) -> Column:
    """Return a text's word shingles, each mapped through `encode`. A short text yields one shingle."""

    def build_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts, lambda start: encode(F.slice(words, start, SHINGLE_WORDS))
        )

    return bind_once(regexp_extract_all(text_col, lit(WORD_PATTERN), 0), build_shingles)


def _find_candidates(texts: DataFrame, label_col: str, stage: Stage) -> DataFrame:
    """Return each `node` that shares a MinHash blocking key with another text of the same label."""

    def build_blocking_keys(hashes: Column) -> Column:
        def min_hash(seed: int) -> Column:
            return array_min(transform(hashes, lambda x: xxhash64(x, lit(seed))))

        return array(
            *(xxhash64(min_hash(seed), label_col) for seed in range(_NUM_BLOCKING_KEYS))
        )

    key = explode_outer(
        bind_once(_word_shingles("text", xxhash64), build_blocking_keys)
    )
    keyed = stage(texts.select("node", key.alias("key")))
    shared_keys = keyed.groupBy("key").count().filter(col("count") > 1)
    return (
        lookup_join(keyed, shared_keys, ["key"], "left_semi").select("node").distinct()
    )


def _build_shingle_prefixes(texts: DataFrame, label_col: str) -> DataFrame:
    """Return each `node` with its shingle count (`size`) and prefixes of its rarest shared shingles.

    For any similar pair, the larger text's probe prefix (`probes`) overlaps the smaller text's
    index prefix (`filed`).
    """
    hashes = array_distinct(_word_shingles("text", xxhash64))
    occurrences = texts.select(
        "node", label_col, explode_outer(hashes).alias("shingle")
    )
    occurrences = occurrences.select(
        "node", xxhash64("shingle", label_col).alias("shingle")
    )
    counts = occurrences.groupBy("shingle").count().filter(col("count") > 1)
    shared_shingle = when(col("count").isNotNull(), struct("count", "shingle"))
    ranked = (
        lookup_join(occurrences, counts, ["shingle"])
        .groupBy("node")
        .agg(
            count("*").alias("size"),
            sort_array(collect_list(shared_shingle))["shingle"].alias("shared"),
        )
    )

    def build_prefix(overlap: Fraction) -> Column:
        min_shared = ceil(col("size") * overlap.numerator / overlap.denominator).cast(
            "int"
        )
        return F.slice("shared", 1, greatest(size("shared") - min_shared + 1, lit(0)))

    probe_prefix = build_prefix(JACCARD_THRESHOLD).alias("probes")
    index_prefix = build_prefix(2 * JACCARD_THRESHOLD / (1 + JACCARD_THRESHOLD)).alias(
        "filed"
    )
    return ranked.select("node", "size", probe_prefix, index_prefix).filter(
        size("probes") > 0
    )


def _cluster_candidates(prefixes: DataFrame, stage: Stage) -> DataFrame:
    """Assign a `component` to each `node` with a possible match. Similar texts share a component."""
    indexed, probes = (
        prefixes.select("node", explode(name).alias("shingle"))
        for name in ("filed", "probes")
    )
    min_nodes = indexed.groupBy("shingle").agg(F.min("node").alias("first"))
    edges = lookup_join(probes, min_nodes, ["shingle"], "inner").filter("node != first")
    return find_components(
        edges.groupBy("node").agg(collect_set("first").alias("partners")), stage
    )


def _find_duplicates(members: DataFrame, stage: Stage) -> DataFrame:
    """Return each `node` that is similar to an earlier retained text in its `component`."""
    sort_key = struct("size", "node")
    representatives = members.groupBy("component").agg(
        min_by("node", sort_key).alias("first"),
        min_by("text", sort_key).alias("original"),
    )

    def is_similar(pair: Column) -> Column:
        intersection_size = size(array_intersect(pair[0], pair[1]))
        union_size = size(array_union(pair[0], pair[1]))
        return intersection_size / union_size >= float(JACCARD_THRESHOLD)

    is_duplicate = bind_once(
        array(_word_shingles("text"), _word_shingles("original")), is_similar
    )
    pairs = lookup_join(members, representatives, ["component"]).filter("node != first")
    compared = stage(pairs.withColumn("is_copy", is_duplicate).drop("original"))
    remaining = (
        repartition_for_fanout(compared.filter("NOT is_copy"), "component")
        .sortWithinPartitions("component", "size", "node")
        .select(
            "component",
            "node",
            "probes",
            "filed",
            _word_shingles("text").alias("shingles"),
        )
    )
    duplicates = remaining.mapInArrow(_scan_for_duplicates, "node long")
    return compared.filter("is_copy").select("node").union(duplicates)


def _scan_for_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, texts in groupby(rows, itemgetter("component")):
        retained, inverted_index, duplicates = [], defaultdict(list), []
        for text in texts:
            shingles = set(text["shingles"])
            candidates = {
                i for shingle in text["probes"] for i in inverted_index.get(shingle, ())
            }
            if any(
                _jaccard(shingles, retained[i]) >= JACCARD_THRESHOLD for i in candidates
            ):
                duplicates.append(text["node"])
                continue
            for shingle in text["filed"]:
                inverted_index[shingle].append(len(retained))
            retained.append(shingles)
        if duplicates:
            yield pa.record_batch({"node": pa.array(duplicates, pa.int64())})


def _jaccard(left: set[str], right: set[str]) -> Fraction:
    intersection_size = len(left & right)
    return Fraction(intersection_size, len(left) + len(right) - intersection_size)
