"""Extract the main text of web pages using a wrapper (site template) inferred from all pages of the same host.

To avoid collecting a host's pages in one task, each task learns partial wrappers from its own partition, and these are
shuffled and merged. Page frequencies are computed first to remove element names that occur on only one page, so a
wrapper grows only with the number of layouts on a site.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.llm.batches import map_batches
from oreline.llm.columns import text_or_empty
from oreline.llm.html_tokens import parse_page
from oreline.llm.main_text import ArticleReader
from oreline.llm.page_census import PageFrequencies, count_shared_fingerprints
from oreline.llm.words import blocks
from oreline.llm.wrappers import Term, Wrapper, decode, encode
from oreline.operators.joins import with_join_hint
from oreline.scratch import stored

WRAPPER_SCHEMA = "host string, wrapper binary"
MAX_TERMS_PER_TASK = 100_000
MERGE_TASKS_PER_HOST = 32
READER_CACHE_SIZE = 128


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one encoded ``wrapper`` per ``host`` from pages (``url``, ``html``). Pages without a host share one."""
    return _build_wrappers(_join_page_counts(pages))


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame | None = None, separator: str = " "
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's full-page ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed. Whitespace
    is collapsed within each block, and blocks are joined by ``separator``. ``wrappers`` may come from an earlier crawl;
    parts of a page that match its host's wrapper are extracted with it, and only unmatched parts are treated as new.

    Null or empty markup produces empty text. Each input row produces one output row, including duplicates and rows
    with a null id or URL. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_reader = lru_cache(READER_CACHE_SIZE)(_load_reader)
        for block in blocks(batches, "html"):
            inputs = zip(
                map(get_reader, block["wrapper"].to_pylist()),
                _iter_pages(block),
                strict=True,
            )
            texts = [
                separator.join(reader.read(freqs.parse(markup, reader.labels)))
                for reader, (freqs, markup) in inputs
            ]
            yield block.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    pages_with_counts = _join_page_counts(
        pages, F.col("page_id").cast("long"), F.col("url")
    )
    lookup = with_join_hint(
        stored(
            _build_wrappers(pages_with_counts) if wrappers is None else wrappers,
            "wrappers",
        )
    )
    return map_batches(
        pages_with_counts.join(lookup, "host", "left"),
        extract,
        "page_id long, url string, text string",
    )


def _join_page_counts(pages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``extra_columns``, ``host`` and ``html``, and join each page's shared fingerprint counts."""
    with_host = pages.select(
        *extra_columns, _extract_host().alias("host"), _valid_utf8_html().alias("html")
    )
    keyed = with_host.withColumn(
        "page", F.unhex(F.md5(F.concat_ws("/", "host", "html")))
    )
    return keyed.join(
        with_join_hint(count_shared_fingerprints(keyed.select("page", "host", "html"))),
        "page",
        "left",
    ).drop("page")


def _iter_pages(block: pa.RecordBatch) -> Iterator[tuple[PageFrequencies, str]]:
    for row in block.select(["host", "counts", "html"]).to_pylist():
        yield PageFrequencies(row["host"], dict(row["counts"] or ())), row["html"]


def _build_wrappers(pages_with_counts: DataFrame) -> DataFrame:
    partial_wrappers = map_batches(
        pages_with_counts.drop("page_id", "url"), _learn, WRAPPER_SCHEMA
    )
    salted = partial_wrappers.repartition(
        "host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_TASKS_PER_HOST))
    )
    return _merge_wrappers(_merge_wrappers(salted).repartition("host"))


def _extract_host() -> Column:
    url = F.lower(F.make_valid_utf8(text_or_empty("url")))
    return F.regexp_extract(
        url, "^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))


def _load_reader(wrapper: bytes | None) -> ArticleReader:
    return ArticleReader(decode(wrapper) if wrapper else Term.of(parse_page("")))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Wrapper] = defaultdict(Wrapper)
    for block in blocks(batches, "html"):
        for freqs, markup in _iter_pages(block):
            page = freqs.parse(markup)
            wrappers[freqs.host].learn(Term.of(page, freqs.weight(page)))
        if (
            sum(wrapper.n_terms + 1 for wrapper in wrappers.values())
            > MAX_TERMS_PER_TASK
        ):
            yield _encode_wrappers(wrappers)
            wrappers.clear()
    yield _encode_wrappers(wrappers)


def _merge_wrappers(partial_wrappers: DataFrame) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        wrappers, n_terms = {}, 0
        for host, host_rows in groupby(rows, itemgetter("host")):
            wrappers[host] = Wrapper()
            for host_row in host_rows:
                wrappers[host].learn(decode(host_row["wrapper"]))
            if (n_terms := n_terms + wrappers[host].n_terms + 1) > MAX_TERMS_PER_TASK:
                yield _encode_wrappers(wrappers)
                wrappers, n_terms = {}, 0
        yield _encode_wrappers(wrappers)

    return partial_wrappers.sortWithinPartitions("host", "wrapper").mapInArrow(
        merge, WRAPPER_SCHEMA
    )


def _encode_wrappers(wrappers: Mapping[str, Wrapper]) -> pa.RecordBatch:
    encoded = pa.array(
        [encode(wrapper.root) for wrapper in wrappers.values()], pa.binary()
    )
    return pa.record_batch(
        {"host": pa.array(list(wrappers), pa.string()), "wrapper": encoded}
    )
