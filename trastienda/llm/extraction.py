"""Extract the main text of web pages using per-host voting on the content path.

Each page scores its containers and votes for the generalised tag-class path of the highest-scoring
one. Spark aggregates the votes by host, and a second pass extracts each page using its host's
top-ranked paths. This finds the article at its usual location in the template, even on pages where
it is shorter than the comments or teasers.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from trastienda.llm.frames import (
    make_batched_udf,
    steps,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from trastienda.llm.markup import TextBlock, blocks
from trastienda.operators.joins import lookup_join
from trastienda.scratch import checkpoint

# A host may have several templates, so keep every path with at least this share of its votes.
MIN_VOTE_SHARE = 0.2

# Weight of a block's score in its own container, that container's parent, and its grandparent.
_ANCESTOR_WEIGHTS = (1.0, 0.7, 0.5)


def rank_host_paths(pages: DataFrame, min_share: float = MIN_VOTE_SHARE) -> DataFrame:
    """Return each `url` `host` with its top content `paths`, ordered by descending vote count.

    A path needs at least `min_share` of the votes, so a host has at most 1 / `min_share` paths.
    Ties are broken by path. Pages with no host or no text are ignored.
    """
    best_path = make_batched_udf(_vote_on_paths, "path string")(text_or_empty("html"))
    page_votes = pages.select(
        _url_host().alias("host"), inline(array(best_path))
    ).dropna()
    with steps(pages.sparkSession) as stage:
        vote_counts = stage(
            page_votes.groupBy("host", "path").agg(count("*").alias("votes"))
        )
        host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
        with_totals = lookup_join(vote_counts, host_totals, ["host"])
        top_paths_by_host = with_totals.filter(
            col("votes") >= min_share * col("turnout")
        ).groupBy("host")
        ranked = sort_array(collect_list(struct(-col("votes"), "path")))
        return checkpoint(stage(top_paths_by_host.agg(ranked["path"].alias("paths"))))


def extract_main_text(pages: DataFrame, min_share: float = MIN_VOTE_SHARE) -> DataFrame:
    """Add the main `text` of each page's `html` and the `path` it was extracted from.

    Text blocks are separated by blank lines. Uses the first path from `rank_host_paths` that
    contains text on the page, falling back to the page's own best path, for example when `url` is
    null or malformed. Pages with null `html` or no text get an empty string and a null path.
    Duplicate pages are not removed: each one votes and gets its own result.
    """
    host_paths_col = unique_column_name(pages, "consensus")
    host_paths = rank_host_paths(pages, min_share).select(
        struct("*").alias(host_paths_col)
    )
    pages_with_paths = pages.join(
        host_paths, _url_host() == col(host_paths_col)["host"], "left"
    )
    extract_udf = make_batched_udf(_extract_batch, "text string, path string")
    extracted = extract_udf(
        struct(text_or_empty("html").alias("html"), col(host_paths_col)["paths"])
    )
    return with_struct_fields(pages_with_paths, extracted).drop(host_paths_col)


def find_content_path(page_blocks: list[TextBlock]) -> str | None:
    """Return the path with the most non-link text in or just below it. Article paths score double."""
    scores = Counter()
    for block in page_blocks:
        path = block.path
        for weight in _ANCESTOR_WEIGHTS[: path.count("/")]:
            scores[path] += weight * (len(block.text) - 1.5 * block.linked)
            path = path[: path.rfind("/", 0, -1) + 1]

    def ranking_key(path: str) -> tuple[float, str]:
        return scores[path] * (1 + ("/article" in path)), path

    return max(
        (path for path, score in scores.items() if score > 0),
        key=ranking_key,
        default=None,
    )


def _url_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(?:(?i)www\.)?([^/?#:]*)"
    return nullif(lower(regexp_extract("url", host_pattern, 1)), lit(""))


def _vote_on_paths(pages: pa.Array) -> list[tuple]:
    return [(find_content_path(list(blocks(html))),) for html in pages.to_pylist()]


def _extract_batch(pages: pa.StructArray) -> list[tuple]:
    def extract_page(html: str, host_paths: list[str] | None) -> tuple[str, str | None]:
        page_blocks = list(blocks(html))
        for path in filter(None, [*(host_paths or []), find_content_path(page_blocks)]):
            if texts := [
                block.text for block in page_blocks if block.path.startswith(path)
            ]:
                return "\n\n".join(texts), path
        return "", None

    return list(map(extract_page, *(column.to_pylist() for column in pages.flatten())))
