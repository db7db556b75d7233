"""Parse HTML into block elements and text nodes. Unclosed and stray tags are repaired much as a browser would."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT_TAG = "#text"
MAX_DEPTH = 80

# Roles inferred from an element's own markup: no signal, article, possible boilerplate and definite boilerplate.
NEUTRAL = ""
ARTICLE = "="
SUSPECT = "~"
FURNITURE = "!"

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
EMPTY_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
PROSE_TAGS = frozenset(
    f"{TEXT_TAG} blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
ARTICLE_TAGS = frozenset("article h1 main".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe label menu nav noscript object select svg template "
    "video".split()
)

# Maps each start tag to the open elements it implicitly closes. Other block tags close an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
LAYOUT_FLAG = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_CHAR_REFERENCE = re.compile("&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


@dataclass(slots=True, eq=False)
class Node:
    """A block element or text node. Nodes from different pages can be aligned if their labels are equal.

    A text node's hash (``mark``) and page count (``n_pages``) are set when the host's page frequencies are applied.
    """

    tag: str
    label: str
    role: str = NEUTRAL
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    name: str = ""
    may_hold_article: bool = False
    mark: int = 0
    n_pages: int = 1

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]

    def texts(self) -> list[Node]:
        """Return the text nodes of this subtree in document order."""
        return [node for node in self.walk() if node.tag == TEXT_TAG]


def parse_page(markup: str) -> Node:
    """Parse a page into a tree, stripping inline tags, comments, scripts and styles.

    Entities are decoded and whitespace is collapsed. Definite boilerplate, and possible boilerplate that cannot
    contain the article, retain only their ``h1`` children. Tags are matched and assigned roles at any depth; completed
    subtrees below ``MAX_DEPTH`` are partially flattened without losing text.
    """
    builder = _TreeBuilder()
    parts = MARKUP.split(markup)
    builder.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("body", "body")]
        self.open_tags: dict[str, int] = defaultdict(int)
        self.pieces: list[str] = []
        self.link_chars, self.in_link = 0, False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(OVERLONG_CHAR_REFERENCE.sub(r"&#0\1", text))
        self.pieces.append(text)
        if self.in_link:
            self.link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
            return
        name, role = _infer_name_and_role(tag, attributes)
        if tag in INLINE_TAGS and (
            tag in ("img", "source") or role == NEUTRAL and self.open[-1].tag != tag
        ):
            self.in_link |= tag == "a"
            return
        self._end_text()
        if tag in EMPTY_TAGS or attributes.endswith("/") and tag in BOILERPLATE_TAGS:
            return
        if tag not in INLINE_TAGS:
            while self.open[-1].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
        node = Node(
            tag,
            role + tag + name,
            role,
            name=name,
            may_hold_article=tag in ARTICLE_TAGS,
        )
        self.open[-1].children.append(node)
        self.open.append(node)
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS and self.open[-1].tag != tag:
            self.in_link &= tag != "a"
            return
        self._end_text()
        self.in_link = False
        if self.open_tags[tag]:
            while self._close().tag != tag:
                pass

    def finish(self) -> Node:
        self._end_text()
        while len(self.open) > 1:
            self._close()
        return self.open[0]

    def _end_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.open[-1].children.append(
                    Node(
                        TEXT_TAG,
                        TEXT_TAG,
                        text=text,
                        link_chars=min(self.link_chars, len(text)),
                    )
                )
            self.pieces, self.link_chars = [], 0

    def _close(self) -> Node:
        """Close the innermost open element. An unnamed container's label is disambiguated by its first child."""
        node = self.open.pop()
        self.open_tags[node.tag] -= 1
        if node.may_hold_article and node.role != FURNITURE:
            self.open[-1].may_hold_article = True
        elif node.role in (SUSPECT, FURNITURE) and node.tag != "h1":
            node.children = [child for child in node.children if child.tag == "h1"]
        if node.label == node.tag and node.tag not in PROSE_TAGS and node.children:
            first_child = node.children[0]
            node.label += (
                ">a"
                if 2 * first_child.link_chars > len(first_child.text)
                else f">{first_child.tag}"
            )
        if len(self.open) == MAX_DEPTH:
            _limit_depth(node)
        return node


def _limit_depth(root: Node) -> None:
    """Replace elements whose subtrees are too deep with their children, to stay within the recursion limit.

    The innermost ``MAX_DEPTH // 2`` levels are preserved. Elements with a role are preserved up to a total height of
    ``MAX_DEPTH``.
    """
    heights, to_unwrap = {}, set()
    for node in reversed(list(root.walk())):
        heights[node] = max((heights[child] for child in node.children), default=0)
        if heights[node] < (MAX_DEPTH if node.role else MAX_DEPTH // 2):
            heights[node] += 1
        else:
            to_unwrap.add(node)
    for node in root.walk():
        stack, node.children = node.children[::-1], []
        while stack:
            if (child := stack.pop()) in to_unwrap:
                stack += child.children[::-1]
            else:
                node.children.append(child)


def _infer_name_and_role(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's name and role. The name is built from the words in its first two classes, or else its id."""
    attr_map = (
        {
            key.lower(): value.strip("\"'")
            for key, value in ATTRIBUTE.findall(attributes)
        }
        if attributes
        else {}
    )
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attr_map
        or "style" in attr_map
        and HIDDEN_STYLE.search(attr_map["style"])
    ):
        return "", FURNITURE
    classes = attr_map.get("class", "")
    element_id = "" if tag in PROSE_TAGS and tag != "ul" else attr_map.get("id", "")
    name, maybe_boilerplate = "", tag == "form"
    if classes or element_id or "role" in attr_map:
        name = "".join(
            f".{word}"
            for word in NAME_WORD.findall(" ".join(classes.split()[:2]) or element_id)
        )
        words = NAME_WORD.findall(
            LAYOUT_FLAG.sub("", f"{classes} {element_id} {attr_map.get('role', '')}")
        )
        maybe_boilerplate |= not BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
    if maybe_boilerplate:
        return name, SUSPECT
    is_article = (
        tag == "article"
        or attr_map.get("role") == "article"
        or attr_map.get("itemprop") == "articleBody"
    )
    return name, ARTICLE if is_article else NEUTRAL
