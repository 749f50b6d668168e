"""Near-duplicate document detection using SimHash and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // 2 bits in one of their halves.
Each distinct fingerprint is therefore indexed by both halves and probes the Hamming ball of that
radius around each half. Candidates are then verified against the full distance (Norouzi, Punjani
and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).

Oversized buckets are recursively re-indexed on the bits not yet in their key. The number of free
bits halves at each level, so every lookup ends in a bucket of bounded size and no pair is missed.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from trastienda.llm.frames import (
    DOCUMENT_KEY,
    make_batched_udf,
    document_key_columns,
    steps,
    text_or_empty,
    unique_column_name,
    join_on_document_key,
)
from trastienda.llm.union_find import find_components
from trastienda.operators.joins import lookup_join
from trastienda.scratch import Stage, checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Buckets with more fingerprints than this are re-indexed. Does not affect results.
BUCKET_SIZE = 512

_BUCKET_COLUMNS = ["free", "key"]
_HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash of UTF-8 text: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than
    `shingle_words` words forms a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `digest`, `fingerprint`, `component_id` and `first` for each input row.

    Documents are connected when their fingerprints differ by at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, and is null only if all its ids
    are null. `first` flags the group's representative document, including its duplicate rows.
    Null and empty texts have fingerprint zero and are matched like any other text. Other input
    columns are ignored.
    """
    if shingle_words < 1 or max_distance < 0 or bucket_size < 2:
        raise ValueError(
            "Need a shingle of a word or more, a distance, and room for two a bucket"
        )
    simhash_udf = make_batched_udf(
        partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )
    with steps(docs.sparkSession) as stage:
        fingerprint_col = simhash_udf(text_or_empty().cast("binary"))[
            "fingerprint"
        ].alias("fingerprint")
        hashed_docs = stage(docs.select(*document_key_columns(), fingerprint_col))
        fingerprints = stage(hashed_docs.select("fingerprint").distinct())
        components = find_components(
            find_hamming_neighbors(fingerprints, max_distance, bucket_size, stage),
            stage,
        )
        sort_key = struct(col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEY)
        # Hint sort-merge joins: both lookup tables grow with the corpus and use far more memory
        # than their file sizes suggest.
        group_lookup = components.toDF("fingerprint", "group").hint("merge")
        grouped = stage(
            lookup_join(hashed_docs, group_lookup, ["fingerprint"]).withColumns(
                {"group": coalesce("group", "fingerprint"), "rank": sort_key}
            )
        )
        representatives = (
            grouped.groupBy("group").agg(F.min("rank").alias("leader")).hint("merge")
        )
        return checkpoint(
            lookup_join(grouped, representatives, ["group"]).select(
                *DOCUMENT_KEY,
                "fingerprint",
                col("leader.doc_id").alias("component_id"),
                (col("rank") == col("leader")).alias("first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with the columns of `docs`."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    count_col = unique_column_name(docs, "copies")
    representatives = (
        groups.filter("first").groupBy(*DOCUMENT_KEY).agg(count("*").alias(count_col))
    )
    joined = join_on_document_key(docs, representatives)
    row_number = F.row_number().over(
        Window.partitionBy(*document_key_columns()).orderBy(to_json(struct("*")))
    )
    ranked_duplicates = joined.filter(col(count_col) > 1).withColumn(
        count_col, row_number
    )
    return joined.union(ranked_duplicates).filter(col(count_col) == 1).drop(count_col)


def find_hamming_neighbors(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, stage: Stage
) -> DataFrame:
    """Return adjacency lists (`node`, `partners`) of distinct fingerprints within `max_distance`.

    Every such pair appears at least once. A bucket is identified by `key`, the fingerprint with a
    range of bits cleared, and `free`, the offset of the first bit in that range.
    """
    fingerprint_col = col("fingerprint")
    index = fingerprints.withColumn("free", lit(0))
    probes = index.withColumn("probe", fingerprint_col)
    results = []
    for width in (32, 16, 8, 4, 2, 1):
        index = _split_free_bits(index, width).withColumn(
            "key", _clear_bits(fingerprint_col, width)
        )
        probes = _expand_hamming_ball(
            _split_free_bits(probes, width), width, max_distance
        )
        if width == 32:
            # Hamming distance is symmetric, so each pair only needs to be probed from one side.
            probes = probes.filter(col("probe") <= fingerprint_col)

        bucket_counts = index.groupBy(*_BUCKET_COLUMNS).count()
        oversized_buckets = stage(
            bucket_counts.filter(col("count") > bucket_size).drop("count")
        )
        small_bucket_rows = lookup_join(
            index, oversized_buckets, _BUCKET_COLUMNS, "left_anti"
        )
        buckets = small_bucket_rows.groupBy(*_BUCKET_COLUMNS).agg(
            collect_list(fingerprint_col).alias("filed")
        )
        neighbors = F.filter(
            "filed",
            lambda other: _hamming_distance(fingerprint_col, other).between(
                1, max_distance
            ),
        )
        # Hint a sort-merge join: Spark estimates one probe per fingerprint and would broadcast them.
        matches = lookup_join(probes, buckets.hint("merge"), _BUCKET_COLUMNS, "inner")
        results.append(
            matches.select(fingerprint_col.alias("node"), neighbors.alias("partners"))
        )
        if oversized_buckets.isEmpty():
            break
        index = stage(
            lookup_join(index, oversized_buckets, _BUCKET_COLUMNS, "left_semi")
        )
        probes = stage(
            lookup_join(probes, oversized_buckets, _BUCKET_COLUMNS, "left_semi")
        )
    return reduce(DataFrame.union, results)


def _split_free_bits(df: DataFrame, width: int) -> DataFrame:
    """Emit one row per half of the free bits, with `segment` locating the half added to the key."""
    exploded = df.withColumn("turn", explode(lit([0, width])))
    free, offset = col("free"), col("turn")
    return exploded.withColumns(
        {"segment": free + width - offset, "free": free + offset}
    ).drop("turn")


def _expand_hamming_ball(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Generate a probe for every value in the Hamming ball around the segment's bits."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    return (
        probes.withColumn("flips", explode(lit(flip_masks).cast("array<long>")))
        .withColumn("probe", expr("probe ^ shiftleft(flips, segment)"))
        .filter(_hamming_distance(col("probe"), col("fingerprint")) <= max_distance)
        .select(
            "fingerprint",
            "probe",
            "free",
            _clear_bits(col("probe"), width).alias("key"),
        )
    )


def _clear_bits(bits: Column, width: int) -> Column:
    return bits.bitwiseAND(expr(f"~shiftleft({2**width - 1}L, free)"))


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[tuple]:
    return [(fingerprint(text, shingle_words),) for text in texts.to_pylist()]
