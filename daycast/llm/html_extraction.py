"""Extract the main text of web pages using per-host wrapper induction.

Training aligns a host's pages map-side and shuffles only the resulting partial wrappers, so even a host with a third
of all pages causes no skew. Extraction then needs only a page and its host's wrapper.
"""

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from daycast.llm.arrays import rebatch_by_size
from daycast.llm.frames import null_to_empty, stored
from daycast.llm.html_article import extract_article_text
from daycast.llm.html_parsing import parse_page
from daycast.llm.wrappers import Node

MAX_WRAPPER_NODES = 1000
# A task flushes its wrappers once it holds MAX_CACHED_HOSTS, and prunes each one every PAGES_BETWEEN_PRUNING pages.
MAX_CACHED_HOSTS = 256
PAGES_BETWEEN_PRUNING = 32
# A host's partial wrappers are merged in this many salted groups before the final merge.
MERGE_GROUPS = 64
MAX_BROADCAST_BYTES = 64 * 1024**2

_WRAPPER_SCHEMA = "host string, pages long, pattern string, wrapper string"


def learn_wrappers(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Infer one wrapper per host from all of its pages (``url, html``) and write the wrappers to a new directory.

    Returns ``host``, its number of ``pages``, a human-readable ``pattern`` and the ``wrapper`` as JSON. Pages whose
    URL is null or has no host are grouped under the host ''. Null HTML is treated as an empty page. Duplicates of an
    article do not cause its text to be classified as boilerplate.
    """

    def learn_partial_wrappers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrappers_by_host: dict[str, Node] = {}
        for batch in rebatch_by_size(batches, "html"):
            for host, markup in zip(
                batch["host"].to_pylist(), batch["html"].to_pylist()
            ):
                page = parse_page(markup)
                for node in page.walk():
                    node.blocks.clear()
                if wrappers_by_host.setdefault(host, page) is not page:
                    wrappers_by_host[host].absorb(page)
                if wrappers_by_host[host].seen % PAGES_BETWEEN_PRUNING == 1:
                    wrappers_by_host[host].prune(MAX_WRAPPER_NODES)
            if len(wrappers_by_host) >= MAX_CACHED_HOSTS:
                yield _wrappers_to_batch(wrappers_by_host)
                wrappers_by_host = {}
        if wrappers_by_host:
            yield _wrappers_to_batch(wrappers_by_host)

    def merge_wrappers(partial_wrappers: pa.Table) -> pa.Table:
        wrappers = map(Node.from_json, sorted(partial_wrappers["wrapper"].to_pylist()))
        merged = next(wrappers)
        for wrapper in wrappers:
            merged.absorb(wrapper)
            merged.prune(MAX_WRAPPER_NODES)
        return pa.table(
            _wrappers_to_batch({partial_wrappers["host"][0].as_py(): merged})
        )

    return stored(
        _with_hosts(pages, "html")
        .mapInArrow(learn_partial_wrappers, _WRAPPER_SCHEMA)
        .groupBy("host", pmod(xxhash64("wrapper"), lit(MERGE_GROUPS)))
        .applyInArrow(merge_wrappers, _WRAPPER_SCHEMA)
        .groupBy("host")
        .applyInArrow(merge_wrappers, _WRAPPER_SCHEMA),
        path,
    )


def extract_articles(
    pages: DataFrame,
    wrappers: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Extract the article from each row of ``page_id, url, html`` and return ``page_id, url, text``.

    The text includes the title. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are separated by a blank line. The wrapper identifies which slots usually hold article content
    and which hold links or boilerplate; tags and names like ``nav`` or ``comments`` are also used. Where a page
    differs from its wrapper, or has none, it is classified from its own content alone.

    Null or empty HTML and pages without an article yield ''. Ties between equally weighted parts go to the first.
    Null and duplicate ids pass through, and other columns are ignored. If the wrappers exceed
    ``max_broadcast_bytes``, a shuffle join is used, in which adaptive query execution splits skewed hosts.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_wrapper = functools.lru_cache(MAX_CACHED_HOSTS)(Node.from_json)
        for batch in rebatch_by_size(batches, "html"):
            texts = []
            for markup, wrapper in zip(
                batch["html"].to_pylist(), batch["wrapper"].to_pylist()
            ):
                page = parse_page(markup)
                if wrapper:
                    page.absorb(load_wrapper(wrapper))
                texts.append(extract_article_text(page))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    wrappers = wrappers.select("host", "wrapper")
    if (
        wrappers.agg(F.sum(octet_length(concat("host", "wrapper")))).first()[0] or 0
    ) <= max_broadcast_bytes:
        wrappers = broadcast(wrappers)
    keyed_pages = _with_hosts(
        pages.withColumn("page_id", col("page_id").cast("long")),
        "page_id",
        "url",
        "html",
    )
    return keyed_pages.join(wrappers, "host", "left").mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )


def _with_hosts(pages: DataFrame, *columns: str) -> DataFrame:
    host = lower(
        regexp_extract(
            null_to_empty("url"),
            r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )
    return pages.withColumn("html", null_to_empty("html")).select(
        host.alias("host"), *columns
    )


def _wrappers_to_batch(wrappers: dict[str, Node]) -> pa.RecordBatch:
    for wrapper in wrappers.values():
        wrapper.prune(MAX_WRAPPER_NODES)
    return pa.RecordBatch.from_pylist(
        [
            {
                "host": host,
                "pages": wrapper.seen,
                "pattern": wrapper.pattern(),
                "wrapper": wrapper.to_json(),
            }
            for host, wrapper in wrappers.items()
        ]
    )
