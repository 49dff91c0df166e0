"""Parse a web page into text blocks within nested containers and locate its main article."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import count
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | {
    "p",
    "pre",
    "dd",
    "dt",
    "li",
    "caption",
    "figcaption",
    "summary",
}
_LIST_TAGS = {"ul", "ol", "dl", "blockquote", "figure", "hgroup", "address", "details"}
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
_CONTAINER_TAGS = set(
    """article body center div fieldset form header main section table tbody td tfoot th thead
    tr""".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _LIST_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_CODE_TAGS = {"code", "pre"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
# Keywords in a class, id or role that indicate reader comments or other boilerplate.
_COMMENT_WORDS = set(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    recommended related share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Classes that describe an element's topic or context rather than the element itself.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Every alternative can terminate at end of input, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?: !--.*? (?:-->|\Z)
        | (script|style|textarea|title) (?=[\s>]) (?![^<>]*/>) .*? (?:</\1[^>]*>?|\Z)
        | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?
        | [!?/] [^>]* >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTES = {"class", "hidden", "id", "role", "style"}
# Used to truncate long numeric entities, since Python rejects integers with thousands of digits.
# Eight digits are already outside the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Container:
    """An element spanning blocks ``first`` to ``stop``, with aggregate statistics for their text.

    ``step`` is the tag plus its classes with digits removed. ``path`` hashes the steps from the
    root, so a given position in a site template has the same path on every page. ``holder`` is the
    nearest container, including this one, that is not a paragraph or list. ``furniture`` flags
    boilerplate. A ``landmark`` is or contains an ``h1``, the main element or the first article.
    """

    tag: str
    step: str
    parent: "Container | None"
    path: int
    first: int
    holder: "Container" = field(init=False, repr=False)
    furniture: bool = False
    header: bool = False
    in_article: bool = False
    in_comments: bool = False
    landmark: bool = False
    stop: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    score: float = 0.0

    def __post_init__(self) -> None:
        self.holder = (
            self.parent.holder
            if self.tag in _PARAGRAPH_TAGS or self.tag in _LIST_TAGS
            else self
        )

    def prose(self) -> int:
        """Return the number of non-link characters."""
        return self.chars - self.link_chars

    def is_content(self) -> bool:
        """Return whether its direct text can be article content. In headers, only headings can."""
        return not self.furniture and (not self.header or self.tag in _HEADING_TAGS)

    def holds(self, other: "Container") -> bool:
        """Return whether this container's block range includes that of ``other``."""
        return self.first <= other.first and other.stop <= self.stop

    def describe(self) -> str:
        """Return the selector-style path from the root, e.g. ``body>div.post-``."""
        steps, node = [], self
        while node.parent:
            steps.append(node.step)
            node = node.parent
        return ">".join(reversed(steps))


@dataclass(slots=True)
class Block:
    """A paragraph, heading or other run of text, with internal whitespace preserved."""

    text: str
    container: Container


@dataclass
class Page:
    """A parsed page, with containers in start-tag order and blocks in reading order."""

    containers: list[Container] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def _content(self, start: int, stop: int) -> list[Block]:
        return [
            block for block in self.blocks[start:stop] if block.container.is_content()
        ]

    def content(self, container: Container) -> list[Block]:
        """Return the container's blocks that can be article content."""
        return self._content(container.first, container.stop)

    def best_container(self) -> Container | None:
        """Return the highest-scoring container, expanded to cover the rest of its article.

        It expands to an enclosing ``article`` element if there is one, or otherwise to an ancestor
        that adds only a missing title, plain paragraphs or more sections with the same path.
        """
        best = max(self.containers, key=lambda container: container.score)
        return self._widened(best) if best.score > 0 else None

    def _widened(self, node: Container) -> Container:
        best = node
        if best.in_article:
            while best.tag != "article":
                best = best.parent
            return best
        untitled = not any(block.container.tag == "h1" for block in self.content(best))
        while parent := node.parent:
            added = self._content(parent.first, node.first) + self._content(
                node.stop, parent.stop
            )
            if not all(
                _is_article_continuation(best, block.container, parent, untitled)
                for block in added
            ):
                break
            best, node = parent if added else best, parent
        return best

    def article_at(self, path: int) -> list[Block]:
        """Return the blocks from all parts of the article at ``path``, in reading order.

        The highest-scoring container with this path is always included. Other matches are included
        if they are sections, or if the page's best container encloses both them and the top match.
        """
        matches = [
            node for node in self.containers if node.path == path and self.content(node)
        ]
        if len(matches) < 2:
            return self.content(matches[0]) if matches else []
        best = max(matches, key=lambda node: (node.score, node.prose()))
        page_best = self.best_container()
        enclosing = page_best if page_best and page_best.holds(best) else best
        parts = [
            node for node in matches if enclosing.holds(node) or self._is_section(node)
        ]
        return (
            self._joined(parts, best, enclosing)
            if len(parts) > 1
            else self.content(best)
        )

    def _is_section(self, node: Container) -> bool:
        """Return whether ``node`` is a section. Self-contained ``article`` elements never are."""
        content_nodes = (block.container for block in self.content(node))
        return node.tag != "article" and any(
            _is_section_text(other, node) for other in content_nodes
        )

    def _joined(
        self, parts: list[Container], best: Container, enclosing: Container
    ) -> list[Block]:
        """Merge the parts with their titles and plain paragraphs.

        Blocks between the parts are also included if they fall within ``enclosing``.
        """
        first, last = parts[0].first, parts[-1].first
        indices = set(range(max(first, enclosing.first), min(last, enclosing.stop)))
        for node in (*parts, self._widened(best)):
            indices.update(range(node.first, node.stop))
        for parent in {node.parent for node in parts}:
            for i in range(parent.first, parent.stop):
                if _is_article_continuation(
                    best, self.blocks[i].container, parent, untitled=i < last
                ):
                    indices.add(i)
        return [
            self.blocks[i]
            for i in sorted(indices)
            if self.blocks[i].container.is_content()
        ]


def _is_section_text(node: Container, holder: Container) -> bool:
    """Return whether the text in ``node`` qualifies ``holder`` as an article section.

    Bare divs, table cells and text placed directly in ``holder`` are too generic to qualify.
    """
    return holder.step != "div" and holder.tag != "td" and node is not holder


def _is_article_continuation(
    article: Container, other: Container, parent: Container, untitled: bool
) -> bool:
    """Return whether text next to an article, under the same parent, belongs to that article."""
    holder = other.holder
    if holder.path == article.path:
        return _is_section_text(other, holder)
    if parent.tag in ("", "body"):
        return False
    is_title = (
        untitled and other.tag in _HEADING_TAGS and (holder is parent or other.header)
    )
    return is_title or (holder is parent and other.step == "p")


class _Element(NamedTuple):
    """A parsed start tag. ``words`` holds the tokens from its class, role and id attributes."""

    step: str
    words: frozenset[str]
    hidden: bool


@lru_cache(maxsize=4096)
def _parse_element(tag: str, attributes: tuple[tuple[str, str], ...]) -> _Element:
    """Extract the path step, name tokens and visibility from a start tag.

    Heading ids are not tokenised because they only repeat the heading text. Attributes on ``body``
    are ignored because its classes describe the whole page.
    """
    attrs = {
        name.lower(): value.strip("\"'") for name, value in attributes if tag != "body"
    }
    name_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    names = _QUALIFIER.sub("", " ".join(attrs.get(name, "") for name in name_attrs))
    classes = re.sub(r"\d+", "", attrs.get("class") or attrs.get("id", "")).split()
    hidden_by_style = _HIDDEN_STYLE.search(attrs.get("style", ""))
    return _Element(
        step=".".join([tag, *sorted(set(classes))]),
        words=frozenset(map(str.lower, _NAME_WORDS.findall(names))),
        hidden=tag in _IGNORED_TAGS or "hidden" in attrs or bool(hidden_by_style),
    )


class _PageParser:
    """Parses HTML into containers and blocks. Tolerates missing, stray and misnested end tags."""

    def __init__(self) -> None:
        self.current = Container("", "", None, 0, 0)
        self.page = Page([self.current])
        self.numbers = count()
        self.open: dict[int, str] = {}
        self.open_by_tag: dict[str, list[int]] = defaultdict(list)
        self.unseen: set[int] = set()
        self.pending: list[str] = []
        self.after_break = self.seen_article = False

    def read(self, html: str) -> Page:
        """Parse a full page, dropping any tag or comment truncated by the end of input."""
        parts = _MARKUP.split(_LONG_NUMERIC_ENTITY.sub(r"&#\1", html))
        self._text(parts[0])
        for i in range(2, len(parts), _MARKUP.groups + 1):
            slash, tag, attributes, text = parts[i : i + 4]
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._text(text)
        while self.open:
            self._close(self.open.popitem()[1])
        self._end_block()
        self.current.stop = len(self.page.blocks)
        return self.page

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self.after_break):
            self._end_block()
        if tag == "br":
            self.pending.append(" ")
            self.after_break = True
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head")
            or (tag in _IGNORED_TAGS and attributes.endswith("/"))
        ):
            return
        while tag in _BLOCK_TAGS and self._is_ended_by(tag):
            self._end_tag(self.current.tag)

        relevant_attrs = (
            pair
            for pair in _ATTRIBUTE.findall(attributes)
            if pair[0].lower() in _RELEVANT_ATTRIBUTES
        )
        element = _parse_element(tag, tuple(relevant_attrs) if attributes else ())
        self.open[element_id := next(self.numbers)] = tag
        self.open_by_tag[tag].append(element_id)
        if tag in _BLOCK_TAGS:
            self._open_container(tag, element.step, element.words)
        elif element.words & _BOILERPLATE_WORDS and not any(
            map(self.open_by_tag.get, _CODE_TAGS)
        ):
            self.unseen.add(element_id)
        if element.hidden:
            self.unseen.add(element_id)

    def _is_ended_by(self, tag: str) -> bool:
        implies_end = (
            self.current.tag == "p"
            or self.current.tag in _IMPLIED_END_TAGS.get(tag, ())
        )
        return implies_end and not (
            self.unseen and any(map(self.open_by_tag.get, _IGNORED_TAGS))
        )

    def _open_container(self, tag: str, step: str, words: frozenset[str]) -> None:
        self._end_block()
        parent = self.current
        path = xxh3_64_intdigest(step.encode(), parent.path) >> 1
        self.current = node = Container(tag, step, parent, path, len(self.page.blocks))
        node.header = tag == "header" or "header" in words
        has_article_context = (
            parent.in_article or parent.tag == "main" or words & _ARTICLE_WORDS
        )
        is_page_header = (
            node.header and not has_article_context and tag not in _HEADING_TAGS
        )
        is_reply = tag == "article" and parent.in_article
        node.furniture = (
            tag == "form"
            or is_page_header
            or is_reply
            or bool(words & _BOILERPLATE_WORDS)
        )
        node.in_article = parent.in_article or tag == "article"
        node.in_comments = parent.in_comments or bool(words & _COMMENT_WORDS)
        is_first_article = tag == "article" and not (
            self.seen_article or node.in_comments
        )
        node.landmark = tag in ("h1", "main") or is_first_article
        self.seen_article |= is_first_article
        self.page.containers.append(node)

    def _end_tag(self, tag: str) -> None:
        """Close the innermost element with this tag and, unless it is inline, its descendants."""
        if not self.open_by_tag[tag]:
            return
        element_id = self.open_by_tag[tag][-1]
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS:
            while element_id in self.open:
                self._close(self.open.popitem()[1])
        else:
            self._close(self.open.pop(element_id))

    def _close(self, tag: str) -> None:
        self.unseen.discard(self.open_by_tag[tag].pop())
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.current.stop, self.current = len(self.page.blocks), self.current.parent

    def _text(self, escaped: str) -> None:
        if self.unseen:
            return
        self.pending.append(text := unescape(escaped))
        if size := len(text.strip()):
            self.after_break = False
            self.current.chars += size
            if self.open_by_tag["a"]:
                self.current.link_chars += size
                self.current.links += 1

    def _end_block(self) -> None:
        if self.pending:
            if text := "".join(self.pending).strip():
                self.page.blocks.append(Block(text, self.current))
            self.pending, self.after_break = [], False


def parse_page(html: str) -> Page:
    """Parse a page, flag its boilerplate, and score its containers.

    A container's score is the number of non-link characters directly inside it, plus a third of
    those one level deeper. Text inside an ``article`` element gets triple weight.
    """
    page = _PageParser().read(html)
    root, *containers = page.containers
    direct_prose_chars = [node.prose() for node in page.containers]
    for node in reversed(containers):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.links += node.links
        node.parent.landmark |= node.landmark
    for node in containers:
        node.furniture = node.parent.furniture or _is_boilerplate(node, root)
        node.header = node.parent.header or (
            node.header and not _wraps_article(node, root)
        )
    for node, prose_chars in zip(page.containers, direct_prose_chars, strict=True):
        if prose_chars and node.is_content():
            weight = prose_chars * (3 if node.in_article else 1)
            node.holder.score += weight
            if node.holder.parent:
                node.holder.parent.score += weight / 3
    return page


def _wraps_article(node: Container, root: Container) -> bool:
    return node.landmark and node.tag != "header" and 2 * node.prose() > root.prose()


def _is_boilerplate(node: Container, root: Container) -> bool:
    """Return whether a container is boilerplate based on its tag, name or link density.

    A form, or a container with a name such as ``sidebar-layout``, is exempt if it wraps both a
    landmark and most of the page's non-link text.
    """
    can_be_menu = node.tag == "div" or (
        node.links > 1 and node.tag not in _PARAGRAPH_TAGS
    )
    is_menu = can_be_menu and node.link_chars > 0.75 * node.chars and not node.landmark
    is_flagged = node.furniture and not _wraps_article(node, root)
    return (
        node.tag in _BOILERPLATE_TAGS or is_flagged or (is_menu and node.tag != "body")
    )
