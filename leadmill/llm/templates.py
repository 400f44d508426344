"""Extract the main text of web pages by removing each site's template.

Every block-level subtree is hashed, and Spark counts the pages per host that contain each hash.
Recurring subtrees form the host's template: its menus, headers, footers and notices, regardless of
markup (Gibson, Punera and Tomkins, 2005). Counting shuffles only hashes and uses map-side
aggregation; the pages of a very large host are distributed across many tasks.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
)

from leadmill.llm.article import extract_article_text
from leadmill.llm.batches import iter_bounded_slices, byte_lengths
from leadmill.llm.markup import BLOCK_TAGS, parse_page
from leadmill.operators.evaluation import spread
from leadmill.operators.joins import lookup_join
from leadmill.storage.scratch import materialize

# Sentinel that matches no real fingerprint. Emitted once per page to get each host's page count.
_PAGE_TOTAL_KEY = -1
_SUBTREE_COUNT_SCHEMA = pa.schema(
    {"host": pa.string(), "subtree": pa.int64(), "pages": pa.int64()}
)


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Thresholds for classifying a subtree as part of its host's template.

    A subtree must occur on at least ``least_pages`` pages and at least ``least_share`` of the
    host's pages. This caps the template size at ``1 / least_share`` times the mean subtree count
    per page. At or above ``sitewide_share``, a subtree is removed even if it is an article
    paragraph.
    """

    least_pages: int = 3
    least_share: float = 0.02
    sitewide_share: float = 0.9


def detect_site_templates(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Return the ``template`` for each ``host``: its recurring subtrees with a sitewide flag."""

    def count_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_html_batches(batches):
            counts = Counter()
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                root, *elements = parse_page(html).elements
                blocks = [
                    root,
                    *(element for element in elements if element.tag in BLOCK_TAGS),
                ]
                if subtrees := {
                    block.fingerprint for block in blocks if block.has_text
                }:
                    counts.update(
                        (host, subtree) for subtree in (_PAGE_TOTAL_KEY, *subtrees)
                    )
            if counts:
                hosts, subtrees = map(list, zip(*counts))
                yield pa.record_batch(
                    [hosts, subtrees, list(counts.values())],
                    schema=_SUBTREE_COUNT_SCHEMA,
                )

    pages_with_host = spread(
        pages.select(_extract_host().alias("host"), col("html").cast("string"))
    )
    counts = pages_with_host.filter(col("host") != "").mapInArrow(
        count_subtrees, "host string, subtree long, pages long"
    )
    counts = counts.groupBy("host", "subtree").agg(F.sum("pages").alias("pages"))
    counts = materialize(
        counts.filter(col("pages") >= thresholds.least_pages), "subtrees"
    )
    is_total = col("subtree") == _PAGE_TOTAL_KEY
    host_totals = counts.filter(is_total).select(
        "host", col("pages").alias("host_pages")
    )
    page_fraction = col("pages") / col("host_pages")
    entry = struct(
        "subtree", (page_fraction >= thresholds.sitewide_share).alias("sitewide")
    )
    return (
        lookup_join(counts.filter(~is_total), host_totals, ["host"], "inner")
        .filter(page_fraction >= thresholds.least_share)
        .groupBy("host")
        .agg(sort_array(collect_list(entry)).alias("template"))
    )


def extract_main_text(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Return each ``page_id`` and ``url`` with the article ``text`` from its full ``html``.

    Blocks are joined with newlines, and whitespace is collapsed to single spaces and trimmed. Null
    pages and pages without an article produce empty text. If the URL is null or has no host, no
    template applies and boilerplate is detected from markup alone. Ties between candidate articles
    go to the first. Duplicate rows count as separate pages and each produces an output row. Other
    columns are ignored, and empty input produces empty output.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_html_batches(batches):
            templates, texts = {}, []
            for i, (host, html) in enumerate(
                zip(batch["host"].to_pylist(), batch["html"])
            ):
                if host not in templates:
                    entries = batch["template"][i : i + 1].flatten().flatten()
                    templates[host] = dict(
                        zip(*(field.to_pylist() for field in entries))
                    )
                texts.append(
                    extract_article_text(parse_page(html.as_py()), templates[host])
                )
            id_columns = batch.select(["page_id", "url"])
            yield id_columns.append_column("text", pa.array(texts, pa.string()))

    pages_with_host = pages.select(
        "page_id", "url", _extract_host().alias("host"), col("html").cast("string")
    )
    templates = materialize(detect_site_templates(pages, thresholds), "templates")
    schema = pages_with_host.select("page_id", "url", col("html").alias("text")).schema
    joined = lookup_join(
        spread(pages_with_host), templates, ["host"], key_source=pages_with_host
    )
    return joined.mapInArrow(extract_partition, schema)


def _extract_host() -> Column:
    """Extract the lowercase URL host without user info or port, or an empty string if missing."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
    return coalesce(lower(regexp_extract("url", pattern, 1)), lit(""))


def _slice_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_bounded_slices(byte_lengths(batch["html"]))
    )
