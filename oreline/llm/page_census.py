"""Per-host page frequencies of text nodes and element names.

Spark computes exact counts over 64-bit fingerprints (the ``mark`` column). The counts distinguish a site's boilerplate
from its content, and template element names from page-specific ones such as ``id="post-<slug>"``.
Pages with identical text outside their boilerplate elements are duplicates and are counted once.
"""

from __future__ import annotations

from collections.abc import Container, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from oreline.llm.batches import map_batches
from oreline.llm.html_tokens import TEXT_TAG, Node, parse_page
from oreline.llm.words import blocks
from oreline.operators.joins import with_join_hint
from oreline.scratch import stored

# A name belongs to the template if it occurs on multiple pages and on at least this fraction of the eligible pages.
MIN_TEMPLATE_FRACTION = 0.001


def count_shared_fingerprints(pages_df: DataFrame) -> DataFrame:
    """Return shared fingerprint ``counts`` per page, given rows of ``host``, ``html`` and their digest ``page``."""
    fingerprints_df = map_batches(
        pages_df, _fingerprint_pages, "page binary, content long, marks array<long>"
    )
    deduped_df = stored(
        fingerprints_df.groupBy(fingerprints_df.columns).count(), "marks"
    )
    counts_df = (
        deduped_df.select("content", F.explode("marks").alias("mark"))
        .distinct()
        .groupBy("mark")
        .count()
    )
    dup_counts_df = deduped_df.groupBy(F.col("content").alias("mark")).agg(
        F.sum("count").alias("count")
    )
    shared_df = with_join_hint(
        stored(
            counts_df.unionByName(dup_counts_df).filter(F.col("count") > 1),
            "shared-marks",
        )
    )
    exploded_df = deduped_df.select(
        "page", F.explode(F.array_append("marks", F.col("content"))).alias("mark")
    )
    count_map = F.map_from_entries(F.collect_list(F.struct("mark", "count")))
    return stored(
        exploded_df.join(shared_df, "mark")
        .groupBy("page")
        .agg(count_map.alias("counts")),
        "census",
    )


@dataclass(frozen=True, slots=True)
class PageFrequencies:
    """Page counts for the fingerprints that a page shares with other pages on its host."""

    host: str
    counts: Mapping[int, int]

    def parse(self, html: str, known_labels: Container[str] = ()) -> Node:
        """Parse a page, add page counts to text nodes, and generalise page-specific labels not in ``known_labels``."""
        page = parse_page(html)
        page.n_pages = self.counts.get(_fingerprint(self.host), 1)
        for node in page.walk():
            if node.tag == TEXT_TAG:
                node.mark = _fingerprint(self.host, TEXT_TAG, node.text)
                node.n_pages = self.counts.get(node.mark, 1)
            sibling_indices: dict[str, int] = {}
            for child in node.children:
                if child.name and child.label not in known_labels:
                    child.label = self._label(child, sibling_indices)
        return page

    def weight(self, page: Node) -> float:
        """Return the page's weight in its host's statistics. The weights of duplicate pages sum to 1."""
        return 1 / self.counts.get(_content_fingerprint(self.host, page), 1)

    def _label(self, node: Node, sibling_indices: dict[str, int]) -> str:
        """Return the label, replacing a rare name with its stem, or a rare stem with its index among such siblings."""
        host_count, stem_count, name_count = (
            self.counts.get(key, 1) for key in _name_fingerprints(self.host, node)
        )
        if not _is_frequent(stem_count, host_count):
            wildcard = (
                f"*{sibling_indices.setdefault(node.label, len(sibling_indices))}"
            )
        elif not _is_frequent(name_count, stem_count):
            wildcard = f".{_name_stem(node)}*"
        else:
            return node.label
        return f"{node.role}{node.tag}{wildcard}>{node.children[0].tag if node.children else ''}"


def _is_frequent(n_pages: int, total_pages: int) -> bool:
    return n_pages > 1 and n_pages >= MIN_TEMPLATE_FRACTION * total_pages


def _name_stem(node: Node) -> str:
    return node.name.split(".")[1]


def _fingerprint(*parts: str) -> int:
    return xxh3_64_intdigest("/".join(parts).encode()) - 2**63


def _content_fingerprint(host: str, page: Node) -> int:
    return _fingerprint(host, "#content", "\n".join(node.text for node in page.texts()))


def _name_fingerprints(host: str, node: Node) -> tuple[int, int, int]:
    return (
        _fingerprint(host),
        _fingerprint(host, node.tag, _name_stem(node)),
        _fingerprint(host, node.tag, node.name),
    )


def _fingerprint_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "html"):
        content_hashes, hashes = [], []
        for host, html in zip(
            block["host"].to_pylist(), block["html"].to_pylist(), strict=True
        ):
            page = parse_page(html)
            text_hashes = (
                _fingerprint(host, TEXT_TAG, node.text) for node in page.texts()
            )
            name_hashes = (
                key
                for node in page.walk()
                if node.name
                for key in _name_fingerprints(host, node)
            )
            content_hashes.append(_content_fingerprint(host, page))
            hashes.append(list({_fingerprint(host), *text_hashes, *name_hashes}))
        columns = {
            "content": pa.array(content_hashes, pa.int64()),
            "marks": pa.array(hashes, pa.list_(pa.int64())),
        }
        yield pa.record_batch({"page": block["page"], **columns})
