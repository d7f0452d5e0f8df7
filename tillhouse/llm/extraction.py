"""Main-text extraction for web pages, using wrapper induction to learn each site's template from batches of its pages.

A few dozen pages are enough to infer a template, so each host's pages are sorted by hash and split into batches of
about that size, and a wrapper is induced per batch. To avoid skew, large hosts are first salted into buckets (the
``lot`` column), so even a host with a third of the crawl is spread across all tasks. The HTML is shuffled once, and
each page is parsed once.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillhouse.llm.arrays import chunk_slices, runs
from tillhouse.llm.documents import unpack_row, pack_row
from tillhouse.llm.expressions import url_host
from tillhouse.llm.html_blocks import parse_html
from tillhouse.llm.wrappers import extract_articles
from tillhouse.operators.joins import repartition_for_parallelism

MAX_LARGE_HOSTS = 1_000_000
"""Maximum number of rows in the broadcast table of salted hosts, which stores two integers per host."""

_PAGE_BATCH_BYTES = 16 << 20


def extract_main_text(pages: DataFrame, cohort_pages: int = 48) -> DataFrame:
    """Return every row of ``pages`` (``url``, ``html``), replacing the HTML with the article ``text`` and ``n_chars``.

    Article blocks are joined in page order with single spaces, with character references decoded and whitespace
    collapsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.

    Null or empty HTML yields an empty string. If a host has only one distinct page, extraction falls back to that
    page's own structure. Pages without a host are treated as one site. Duplicate rows are preserved.
    """
    host_hash = F.xxhash64(url_host("url")).alias("host")
    packed = pages.select(
        pack_row(emptied="html"), host_hash, F.col("html").cast("binary")
    )
    # Only hosts that need multiple buckets are broadcast, so their count is bounded by the number of full buckets.
    bucket_size = max(2 * cohort_pages, pages.count() // MAX_LARGE_HOSTS + 1)
    large_hosts = (
        packed.groupBy("host")
        .agg(F.ceil(F.count("*") / bucket_size).alias("lots"))
        .filter("lots > 1")
    )

    hashable_cols = (
        F.col("row")[name]
        for name, dtype in pages.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted = (
        packed.join(F.broadcast(large_hosts), "host", "left")
        .withColumn("draw", F.xxhash64("html", *hashable_cols))
        .selectExpr(
            "row",
            "html",
            "draw",
            "xxhash64(host, pmod(draw, coalesce(lots, 1))) AS lot",
        )
    )
    schema = StructType([packed.schema["row"]]).add("text", StringType())
    bucketed = repartition_for_parallelism(salted, "lot").sortWithinPartitions(
        "lot", "draw"
    )
    extracted = bucketed.mapInArrow(
        partial(_extract_partition, cohort_pages=cohort_pages), schema
    )
    return unpack_row(
        extracted, text=F.col("text"), n_chars=F.length("text").cast("long")
    ).drop("html")


def _extract_partition(
    batches: Iterable[pa.RecordBatch], cohort_pages: int
) -> Iterator[pa.RecordBatch]:
    chunks = (batch[run] for batch in batches for run in runs(batch["lot"].to_numpy()))
    for _, bucket_chunks in groupby(chunks, key=lambda chunk: chunk["lot"][0].as_py()):
        for page_batch in _iter_page_batches(bucket_chunks, cohort_pages):
            trees = [
                parse_html((html or b"").decode(errors="replace"))
                for html in page_batch["html"].to_pylist()
            ]
            yield pa.record_batch(
                [page_batch["row"], pa.array(extract_articles(trees), pa.string())],
                ["row", "text"],
            )


def _iter_page_batches(
    bucket_chunks: Iterable[pa.RecordBatch], cohort_pages: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``cohort_pages`` consecutive pages, or fewer if they exceed the byte limit.

    The last batch absorbs the remainder, so a leftover page is not processed on its own.
    """
    buffered = []
    for chunk in bucket_chunks:
        pending = pa.concat_batches([*buffered, chunk])
        while 2 * (
            count := next(
                chunk_slices(pending["html"][:cohort_pages], _PAGE_BATCH_BYTES)
            ).stop
        ) <= len(pending):
            yield pending[:count]
            pending = pending[count:]
        buffered = [pending]
    yield from buffered
