"""Extract a page's main content using the slots of its site's wrapper (template).

A slot's content score, ``worth``, is its character count excluding links and text repeated across pages. The article
is built around the core: the element whose own paragraphs score highest across the site.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, takewhile

from oreline.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    PROSE_TAGS,
    SUSPECT,
    TEXT_TAG,
    Node,
)
from oreline.llm.wrappers import Term, Wrapper, bind

# An element's markup role weights the scores of its whole subtree. Descendants cannot override a SUSPECT penalty.
ROLE_WEIGHTS = {SUSPECT: 0.2, ARTICLE: 10}
HEADLINE_WEIGHT = 3
HEADLINE_LEVELS = 2

# A slot has thin content if, across the site, it is mostly links or its content density is far below the core's.
# Headings and tables are exempt from the density check because their text repeats anyway. Text is dropped from a
# container in a thin slot only if, on this page too, it is mostly links or text repeated across different articles.
MAX_LINK_DENSITY = 0.65
MIN_RELATIVE_DENSITY = 0.35
SHORT_TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 table tbody td th thead tr".split())

Path = tuple[Node, ...]


@dataclass(frozen=True, slots=True)
class _TermStats:
    """A term's site-wide character count, link character count, content score and mean score of its own paragraphs."""

    chars: float
    link_chars: float
    worth: float
    mean_own_worth: float
    repeated: bool
    has_records: bool

    @property
    def density(self) -> float:
        return self.worth / max(self.chars, 1)


class ArticleReader:
    """Extracts articles using a single wrapper."""

    def __init__(self, wrapper: Term) -> None:
        self.wrapper = wrapper
        self.values: dict[Term, _TermStats] = {}
        self._appraise(wrapper, wrapper, repeated=False)
        self.labels = {term.label for term in self.values}
        self.wording = {
            fingerprint: n_pages
            for term in self.values
            for n_pages, fingerprint in term.wording
        }

    def read(self, page: Node) -> list[str]:
        """Return the article's text blocks in page order. Only elements new to the wrapper use page-level stats."""
        nodes = list(page.walk())
        for node in nodes:
            node.n_pages = max(node.n_pages, self.wording.get(node.mark, 1))
        node_stats = self._bound_values(page)
        if len(node_stats) < len(nodes):
            site_stats = {
                node: stats for node, stats in node_stats.items() if stats.chars
            }
            node_stats = (
                ArticleReader(Wrapper.of_page(page).root)._bound_values(page)
                | site_stats
            )
        return _Article(page, node_stats).blocks()

    def _bound_values(self, page: Node) -> dict[Node, _TermStats]:
        return {
            node: self.values[term] for node, term in bind(self.wrapper, page).items()
        }

    def _appraise(self, term: Term, parent: Term, repeated: bool) -> float:
        """Record the stats of a term and its descendants, and return the score of its own paragraphs.

        Repeated text-only containers are treated as paragraphs and scored together. Repeated containers with several
        children are treated as records, such as user comments and teasers.
        """
        chars = term.chars
        link_chars = term.link_chars
        members = term.members
        score = own_score = term.worth
        has_records = (
            repeated
            and len(members) > 1
            and term.label.lstrip(ARTICLE).startswith(("div", "article"))
        )
        for group in term.groups:
            for member in group.terms.values():
                own_score += (
                    self._appraise(member, term, group.repeated) * member.is_prose
                )
                if not member.label.startswith((SUSPECT, FURNITURE)):
                    stats = self.values[member]
                    chars = chars + stats.chars
                    link_chars = link_chars + stats.link_chars
                    score = score + stats.worth
                    has_records |= stats.has_records
        is_paragraph = repeated and [member.label for member in members] == [TEXT_TAG]
        mean_score = own_score / (parent if is_paragraph else term).count
        self.values[term] = _TermStats(
            chars, link_chars, score, mean_score, repeated, has_records
        )
        return own_score


class _Article:
    """The article on a single page, identified from the term stats of its nodes."""

    def __init__(self, page: Node, values: dict[Node, _TermStats]) -> None:
        self.values = values
        _, self.path = max(
            self._candidates((page,), 1.0, False), key=lambda candidate: candidate[0]
        )
        self.core = self.path[-1]
        self.tail = {
            *takewhile(
                lambda node: node.tag not in PROSE_TAGS, reversed(self.core.children)
            )
        }
        for parent in self.path[:-1]:
            self.tail.update(
                takewhile(
                    lambda node: not self._is_like_path(node), reversed(parent.children)
                )
            )

    def blocks(self) -> list[str]:
        return [text for part in self._parts() for text in self._texts(part)]

    def _candidates(
        self, path: Path, weight: float, follows_headline: bool
    ) -> Iterator[tuple[float, Path]]:
        """Yield the score and path of each core candidate. Skip ``SUSPECT`` nodes unless they may hold an article."""
        children = path[-1].children
        has_headline = follows_headline or any(child.tag == "h1" for child in children)
        yield weight * (1 + self.values[path[-1]].mean_own_worth) * (
            HEADLINE_WEIGHT if has_headline else 1
        ), path
        for child in children:
            if (
                child.role == FURNITURE
                or child.role == SUSPECT
                and not child.may_hold_article
            ):
                continue
            if child.tag not in PROSE_TAGS:
                child_weight = (
                    weight if weight < 1 else ROLE_WEIGHTS.get(child.role, weight)
                )
                yield from self._candidates(
                    (*path, child), child_weight, follows_headline
                )
            follows_headline = child.tag == "h1"

    def _is_like_path(self, node: Node) -> bool:
        return any(
            self.values[node] is self.values[path_node] for path_node in self.path
        )

    def _parts(self) -> list[Node]:
        """Return the enclosing ``ARTICLE`` node, or else the core, its repetitions and the lead from the headline."""
        for node in reversed(self.path):
            if node.role == ARTICLE:
                return [node]
        parts = [self.core]
        if self.values[self.core].repeated:
            indices = [
                index
                for index, child in enumerate(self.path[-2].children)
                if self._is_like_path(child)
            ]
            parts = self.path[-2].children[indices[0] : indices[-1] + 1]
        return (
            parts
            if any(_contains_tag(part, ("h1",)) for part in parts)
            else self._lead(parts[0]) + parts
        )

    def _lead(self, start_node: Node) -> list[Node]:
        lead = []
        for parent in self.path[-2::-1][:HEADLINE_LEVELS]:
            for sibling in reversed(
                parent.children[: parent.children.index(start_node)]
            ):
                lead.append(sibling)
                if (
                    sibling.tag == "h1"
                    or parent is not self.path[0]
                    and not sibling.role
                    and _contains_tag(sibling, ("h1",))
                ):
                    return lead[::-1]
            start_node = parent
        return []

    def _texts(self, node: Node, in_boilerplate: bool = False) -> Iterator[str]:
        if node.tag == TEXT_TAG:
            if not (in_boilerplate and self._is_stock(node)):
                yield node.text
        elif node in self.path or node.tag == "h1":
            yield from (
                text
                for child in node.children
                for text in self._texts(child, in_boilerplate)
            )
        elif not self._is_inset(node):
            in_boilerplate = (
                in_boilerplate
                or _is_container(node)
                and self._has_thin_slot(node)
                and self._is_stock(node)
            )
            yield from (
                text
                for child in node.children
                for text in self._texts(child, in_boilerplate)
            )
        elif "header" in node.label and node not in self.path[0].children:
            yield from (
                text
                for child in node.children
                if child.tag == "h1"
                for text in self._texts(child, in_boilerplate)
            )

    def _is_inset(self, node: Node) -> bool:
        """Return whether an element inside the article is marked as boilerplate, is a menu, or is a comment list."""
        is_menu = (
            _is_container(node) and self._has_thin_slot(node) and _is_mostly_links(node)
        )
        return (
            node.role in (SUSPECT, FURNITURE)
            or is_menu
            or self.values[node].has_records
            and node in self.tail
        )

    def _has_thin_slot(self, node: Node) -> bool:
        stats = self.values[node]
        is_low_density = (
            node.tag not in SHORT_TEXT_TAGS
            and stats.density < MIN_RELATIVE_DENSITY * self.values[self.core].density
        )
        return is_low_density or stats.link_chars > MAX_LINK_DENSITY * stats.chars

    def _is_stock(self, node: Node) -> bool:
        """Return whether the node's text is boilerplate: mostly links or text repeated across different articles."""
        texts = node.texts()
        score = sum(
            (len(text.text) - text.link_chars) * self._share(text) for text in texts
        )
        return score < MIN_RELATIVE_DENSITY * sum(len(text.text) for text in texts)

    def _share(self, text: Node) -> float:
        """Score how specific a text is to this article: low if it is on far more pages, or on most other pages."""
        median_pages, max_pages = self.n_versions
        n_other_pages = max(text.n_pages - max_pages, 0)
        if 2 * n_other_pages > self.path[0].n_pages - max_pages:
            return 1 / (1 + n_other_pages)
        return min(median_pages / text.n_pages, 1)

    @cached_property
    def n_versions(self) -> tuple[int, int]:
        """The number of pages with a version of this article, as the weighted median and maximum over its body text."""
        texts = sorted(
            (text.n_pages, len(text.text))
            for part in self._parts()
            for text in self._running_text(part)
        )
        ends = list(accumulate(chars for _, chars in texts))
        return (texts[bisect(ends, ends[-1] / 2)][0], texts[-1][0]) if texts else (1, 1)

    def _running_text(self, node: Node) -> Iterator[Node]:
        if (
            node in self.path
            or node.role not in (SUSPECT, FURNITURE)
            and not self._has_thin_slot(node)
        ):
            if node.tag == TEXT_TAG:
                yield node
            for child in node.children:
                yield from self._running_text(child)


def _is_container(node: Node) -> bool:
    return node.label != node.tag or node.tag in ("ul", "ol", "li")


def _is_mostly_links(node: Node) -> bool:
    return (
        sum(
            text.link_chars - MAX_LINK_DENSITY * len(text.text) for text in node.texts()
        )
        > 0
    )


def _contains_tag(node: Node, tags: tuple[str, ...]) -> bool:
    return node.role != FURNITURE and (
        node.tag in tags or any(_contains_tag(child, tags) for child in node.children)
    )
