"""Weighted MinHash fingerprints via consistent weighted sampling, using only built-in functions.

Each text is treated as a bag of lowercased words, with term weight 1 + ln(count). For each sample,
a term draws r and c from Gamma(2, 1) and b from U(0, 1), all seeded by its hash. With level
t = floor(ln(weight) / r + b), the term that minimises c / exp(r (t - b + 1)) is selected (Ioffe,
"Improved consistent sampling, weighted minhash and L1 sketching", 2010). The probability that two
texts select the same term and level equals their generalised Jaccard similarity: the sum of the
minimum weights divided by the sum of the maximum weights. The minimum value depends only on the
selected term and level, so its hash identifies that pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    col,
    expr,
    floor,
    format_string,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trastienda.llm.frames import WHITESPACE, text_or_empty

NUM_SAMPLES = 32

# With this many hex digits, two different samples collide with a probability of 1 in 16 million.
_HEX_DIGITS_PER_SAMPLE = 6
_UNIFORM_BITS = 21


def compute_weighted_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return the `keys` and a hex `fingerprint` for each distinct combination of keys and `text`.

    Duplicate rows produce one result; different texts with equal or null keys produce one each.
    Null or blank text has the empty string as its only term. Other columns are ignored.
    Terms are counted within each row, so only aggregated fingerprints are shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, text_or_empty()).toDF(*key_aliases, "text")
    terms = _compute_term_weights(texts.withColumn("digest", xxhash64("text")))
    min_values = [
        F.min(_sample_value(sample_index)) for sample_index in range(num_samples)
    ]
    sample_hashes = [
        xxhash64(value).bitwiseAND(16**_HEX_DIGITS_PER_SAMPLE - 1)
        for value in min_values
    ]
    fingerprint = format_string(
        f"%0{_HEX_DIGITS_PER_SAMPLE}x" * num_samples, *sample_hashes
    )
    fingerprinted = terms.groupBy(*key_aliases, "digest").agg(fingerprint)
    return fingerprinted.drop("digest").toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    samples = [
        regexp_extract_all(column, lit("." * _HEX_DIGITS_PER_SAMPLE), 0)
        for column in (left, right)
    ]
    matches = zip_with(*samples, lambda a, b: a == b)
    return size(array_remove(matches, False)) * _HEX_DIGITS_PER_SAMPLE / length(left)


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """Explode each `text` into one row per distinct word, with its hash (`term`) and `weight`."""
    words = split(btrim(lower("text"), lit(WHITESPACE)), f"[{WHITESPACE}]+")
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))
    run_ends = expr(
        "filter(sequence(1, size(hashes)), n -> NOT hashes[n - 1] <=> get(hashes, n))"
    )
    term_count = expr("end - nvl(get(ends, run - 1), 0)")
    return (
        texts.withColumn("hashes", hashes)
        .withColumn("ends", run_ends)
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .withColumns({"term": expr("hashes[end - 1]"), "weight": 1 + log(term_count)})
    )


def _sample_value(sample_index: int) -> Column:
    """Return a term's weighted MinHash value for one sample.

    For uniform u and v, r = -ln(u v) is Gamma(2, 1), and b = -ln(u) / r is uniform and independent
    of r. The value then simplifies to c v (u v)**t, where the level t is 0 if weight * v < 1.
    """
    (u, v), (x, y) = _uniform_pair(2 * sample_index), _uniform_pair(
        2 * sample_index + 1
    )
    weight = col("weight")
    level = floor(log(u / weight) / log(u * v))
    return -log(x * y) * when(weight * v < 1, v).otherwise(v * F.pow(u * v, level))


def _uniform_pair(seed: int) -> list[Column]:
    """Derive two uniform values in the open interval (0, 1) from the halves of a seeded term hash."""
    term_hash = xxhash64(lit(seed), "term")
    halves = term_hash.bitwiseAND(2**32 - 1), shiftrightunsigned(term_hash, 32)
    return [(half + 0.5) * 2.0**-32 for half in halves]
