"""Main-text extraction from HTML using per-host consensus.

Scoring a page in isolation is unreliable: its article may be shorter than an advert or a reader's
comment. But a site's pages share a few templates, so every page votes for the tag-class path of its
best container, Spark counts the votes per host, and a second pass extracts the text at a consensus path.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
)

from bondmill.llm.batches import Batches, make_text_udf, slice_text_batches
from bondmill.llm.page_layout import PageLayout
from bondmill.operators.joins import lookup_join
from bondmill.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_host(url: Column | str) -> Column:
    """Return the lower-case host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def find_consensus_paths(
    pages: DataFrame, min_share: float = 0.3, min_votes: int = 2
) -> DataFrame:
    """Return, per ``host``, the ``paths`` whose votes reach both ``min_share`` and ``min_votes``.

    A host has at most ``1 / min_share`` paths. Votes are pre-aggregated before the shuffle, so large
    hosts do not cause skew.
    """

    def find_best_paths(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [PageLayout(html or "").best_path() for html in htmls.to_pylist()],
            pa.string(),
        )

    path = make_text_udf(find_best_paths, "string")(make_valid_utf8("html"))
    page_paths = pages.select(extract_host("url").alias("host"), path.alias("path"))
    votes = materialize(
        page_paths.groupBy("host", "path").agg(count("*").alias("votes"))
    ).dropna()
    with_totals = lookup_join(
        votes, votes.groupBy("host").agg(F.sum("votes").alias("turnout")), ["host"]
    )
    consensus = with_totals.filter(
        col("votes") >= greatest(min_share * col("turnout"), lit(min_votes))
    )
    return consensus.groupBy("host").agg(
        array_sort(collect_list("path")).alias("paths")
    )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars`` and the container ``path`` for every row.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and comments: one line per block, with character references decoded and whitespace
    collapsed. ``host_paths`` can be precomputed with :func:`find_consensus_paths`.

    A page with no host, or with none of its host's consensus paths, falls back to its own best container.
    Null or empty HTML gives empty text. Duplicate rows each vote and are all returned, ties go to the
    later container, other columns are ignored, and empty input gives empty output.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            paths, texts = [], []
            for html, consensus_paths in zip(
                batch["text"].to_pylist(), batch["paths"].to_pylist()
            ):
                layout = PageLayout(html or "")
                paths.append(layout.best_path(consensus_paths or ()))
                texts.append(layout.text_at(paths[-1]))
            extracted_columns = {
                "text": pa.array(texts, pa.string()),
                "path": pa.array(paths, pa.string()),
            }
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], **extracted_columns}
            )

    host_paths = (
        materialize(find_consensus_paths(pages)) if host_paths is None else host_paths
    )
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        make_valid_utf8("html").alias("text"),
        extract_host("url").alias("host"),
    )
    pages_with_paths = lookup_join(
        pages_with_host, host_paths.select("host", "paths"), ["host"]
    )
    extracted = pages_with_paths.mapInArrow(
        extract_batches, "page_id long, url string, text string, path string"
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )
