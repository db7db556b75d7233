"""Wrapper induction: infer a union-free regular expression for a site's pages (Crescenzi, Mecca and Merialdo, 2001).

A wrapper starts empty and is aligned with each page in turn. Text nodes become slots. Tag mismatches generalize the
wrapper: recurring tags become a repeated group, and tags missing from either side become optional.
Two wrappers can be merged by the same alignment, so subsets of a site can be learned independently.
"""

from __future__ import annotations

import json
import math
import zlib
from dataclasses import dataclass, field

from oreline.llm.html_tokens import PROSE_TAGS, TEXT_TAG, Node

MAX_POSITIONS_PER_LABEL = 3
MAX_TRACKED_TEXTS = 16


@dataclass(slots=True, eq=False)
class Term:
    """An element with its child groups, or a text slot with statistics on the texts seen so far.

    ``worth`` sums each text's non-link character count divided by the number of pages containing that text. ``wording``
    holds (page count, fingerprint) pairs for the most frequent texts, so a later, smaller crawl can recognize them.
    """

    label: str
    is_prose: bool
    count: float = 0
    chars: float = 0
    link_chars: float = 0
    worth: float = 0
    wording: list[tuple[int, int]] = field(default_factory=list)
    groups: list[Group] = field(default_factory=list)

    @classmethod
    def of(cls, node: Node, weight: float = 1) -> Term:
        """Build a term that matches exactly this node, with its statistics scaled by ``weight``."""
        if node.tag == TEXT_TAG:
            content_score = weight * (len(node.text) - node.link_chars) / node.n_pages
            frequent_texts = [(node.n_pages, node.mark)] if node.n_pages > 1 else []
            return cls(
                TEXT_TAG,
                True,
                weight,
                weight * len(node.text),
                weight * node.link_chars,
                content_score,
                frequent_texts,
            )
        groups = [
            Group({child.label: cls.of(child, weight)}) for child in node.children
        ]
        return cls(
            node.label, node.tag in PROSE_TAGS and not node.role, weight, groups=groups
        )

    @property
    def members(self) -> list[Term]:
        """The direct children of this term."""
        return [term for group in self.groups for term in group.terms.values()]

    def __str__(self) -> str:
        return (
            TEXT_TAG
            if self.label == TEXT_TAG
            else f"<{self.label}>{''.join(map(str, self.groups))}</>"
        )


@dataclass(slots=True, eq=False)
class Group:
    """A single term or, in a repeated group, multiple terms with distinct labels, each optional in any repetition."""

    terms: dict[str, Term]
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        body = "".join(
            f"({term})?" if len(self.terms) > 1 else str(term)
            for term in self.terms.values()
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


class Wrapper:
    """The template inferred for a site. It covers every element of every page unless limited by ``max_terms``."""

    def __init__(self, max_terms: float = math.inf) -> None:
        self.root = Term("body", False)
        self.n_terms = 0
        self.max_terms = max_terms

    @classmethod
    def of_page(cls, page: Node) -> Wrapper:
        """Build a wrapper from a single page."""
        wrapper = cls()
        wrapper.learn(Term.of(page))
        return wrapper

    def learn(self, other: Term) -> None:
        """Generalize the wrapper to also match everything that ``other`` matches."""
        self._align(self.root, other)

    def _align(self, term: Term, other: Term) -> None:
        groups = term.groups
        cursor = 0
        is_new = term.count == 0
        term.count += other.count
        if other.chars:
            term.chars += other.chars
            term.link_chars += other.link_chars
            term.worth += other.worth
            if other.wording:
                term.wording = sorted({*term.wording, *other.wording})[
                    -MAX_TRACKED_TEXTS:
                ]

        for other_index, other_group in enumerate(other.groups):
            start = math.inf
            for child in other_group.terms.values():
                index = self._find(
                    groups,
                    cursor,
                    child,
                    other.groups[other_index + 1 : other_index + 2],
                )
                if index is None:
                    if self.n_terms >= self.max_terms:
                        continue
                    index, self.n_terms = cursor, self.n_terms + 1
                    groups.insert(
                        index,
                        Group(
                            {child.label: Term(child.label, child.is_prose)}, not is_new
                        ),
                    )
                for skipped in groups[cursor:index]:
                    skipped.optional = True
                groups[index].optional |= other_group.optional
                self._align(groups[index].terms[child.label], child)
                start, cursor = min(start, index), index + 1
            if other_group.repeated and start < cursor:
                cursor = self._fold(groups, start, cursor) + 1
        for skipped in groups[cursor:]:
            skipped.optional = True

    def _find(
        self, groups: list[Group], cursor: int, child: Term, lookahead: list[Group]
    ) -> int | None:
        """Return the index of the group to align ``child`` with, or None if it needs a new group.

        Tries the last matched group, then a later group, then an earlier one that starts a repeated pattern. Matching
        a group before the cursor merges the groups from there up to the cursor into one repeated group.
        """
        indices = [
            index for index, group in enumerate(groups) if child.label in group.terms
        ]
        if cursor - 1 in indices:
            return self._fold(groups, cursor - 1, cursor)
        if not indices or indices[-1] >= cursor:
            return next((index for index in indices if index >= cursor), None)
        lookahead_matches = any(
            group.terms.keys() & groups[indices[-1] + 1].terms.keys()
            for group in lookahead
        )
        if (
            child.is_prose
            or lookahead_matches
            or len(indices) >= MAX_POSITIONS_PER_LABEL
        ):
            return self._fold(groups, indices[-1], cursor)
        return None

    def _fold(self, groups: list[Group], start: int, stop: int) -> int:
        """Merge ``groups[start:stop]`` in place into one repeated group and return its index."""
        merged = groups[start]
        merged.repeated = True
        for group in groups[start + 1 : stop]:
            merged.optional &= group.optional
            for label, term in group.terms.items():
                if merged.terms.setdefault(label, term) is not term:
                    self._align(merged.terms[label], term)
        del groups[start + 1 : stop]
        return start


def match(term: Term, node: Node, bindings: dict[Node, Term]) -> bool:
    """Match a subtree to terms in order, populating ``bindings``. Incomplete or truncated pages still match."""
    bindings[node], cursor = term, 0
    for child in node.children:
        for index in range(cursor, len(term.groups)):
            group = term.groups[index]
            if child.label in group.terms and match(
                group.terms[child.label], child, bindings
            ):
                cursor = index if group.repeated else index + 1
                break
        else:
            return False
    return True


def bind(term: Term, node: Node) -> dict[Node, Term]:
    """Map a node and its descendants to terms, skipping only elements with no matching label in the expression."""
    if match(term, node, bindings := {}):
        return bindings
    bindings, cursor = {node: term}, 0
    for child in node.children:
        if indices := [
            index
            for index, group in enumerate(term.groups)
            if child.label in group.terms
        ]:
            index = next((index for index in indices if index >= cursor), indices[-1])
            bindings |= bind(term.groups[index].terms[child.label], child)
            cursor = index if term.groups[index].repeated else index + 1
    return bindings


def encode(root: Term) -> bytes:
    """Serialize a term tree to compressed JSON."""

    def serialize_term(term: Term) -> list:
        groups = [
            [
                list(map(serialize_term, group.terms.values())),
                group.optional,
                group.repeated,
            ]
            for group in term.groups
        ]
        return [
            term.label,
            term.is_prose,
            term.count,
            term.chars,
            term.link_chars,
            term.worth,
            term.wording,
            groups,
        ]

    return zlib.compress(
        json.dumps(serialize_term(root), separators=(",", ":")).encode()
    )


def decode(data: bytes) -> Term:
    """Deserialize a term tree produced by ``encode``."""

    def deserialize_term(fields: list) -> Term:
        groups = [
            Group({child[0]: deserialize_term(child) for child in terms}, *flags)
            for terms, *flags in fields[-1]
        ]
        return Term(*fields[:-2], list(map(tuple, fields[-2])), groups)

    return deserialize_term(json.loads(zlib.decompress(data)))
