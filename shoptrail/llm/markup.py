"""Parse an HTML page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories: inline elements, void elements, and elements not rendered as prose.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Tags and class, id or role tokens that mark boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_PATTERN = re.compile(
    r"ads?|alert|aside|complementary|contentinfo|dialog|discussion|foot|gdpr|replies|reply|side|"
    r"(ad(box|sby|slot|vert)|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|disclaimer|"
    r"footer|header|masthead|menu|modal|nav(?!al|y)|newsletter|notice|pagina|popup|promo|related|"
    r"shar(e|ing)|side(bar|nav)|signup|social|sponsor|subscri|to(ol|p)bar|topnav|widget).*"
)
# Maps the role or itemprop value of a div or section to the equivalent semantic tag.
_ROLES = {"main": "main", "articleBody": "main", "search": "form"}

# Open elements that each start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_POSITIONAL_TAGS = ("article", "div", "td")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes, which describe an element's state or topic rather than its purpose.
_MODIFIER = re.compile(
    r"\b(has|no|with|without|category|tag)[-_]\S+|(?<!\S)[a-z]+[-_](enabled|disabled)(?!\S)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class TagPath:
    """A path of block elements from the root, with statistics for the text it directly contains.

    Each segment is a tag plus its class, id and role tokens. Containers without tokens give no
    indication of their content, so each one gets a separate path.
    """

    parent: "TagPath | None" = None
    tag: str = "body"
    names: tuple[str, ...] = ()
    elements: int = 0
    blocks: int = 0
    breaks: int = 0
    chars: int = 0
    link_chars: int = 0
    children: dict = field(default_factory=dict)


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
    """Tokenize the class, id and role. Heading ids are skipped as they only repeat the text."""
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    labels = " ".join(attributes.get(name, "") for name in attr_names)
    return tuple(word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", labels)))


def _resolve_tag(tag: str, attributes: dict[str, str]) -> str:
    role = attributes.get("role") or attributes.get("itemprop")
    return _ROLES.get(role, tag) if tag in ("div", "section") else tag


def _is_link(attributes: dict[str, str]) -> bool:
    """Return whether an ``a`` element is a hyperlink rather than a named anchor."""
    return "href" in attributes or not attributes.keys() & {"name", "id"}


class PageParser(HTMLParser):
    """HTML parser that collects ``paths`` (parents first) and text ``blocks`` in document order."""

    def __init__(self):
        super().__init__()
        self.paths = [TagPath(elements=1)]
        self.blocks: list[tuple[TagPath, str]] = []
        self._open = [("", self.paths[0], False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            path = self._open[-1][1]
            path.blocks += 1
            path.chars += len(text)
            self.blocks.append((path, text))
        self._pieces.clear()

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def _step(self, tag: str, names: tuple[str, ...]) -> TagPath:
        while (path := self._open[-1][1]).tag in ("p", *_CLOSED_BY.get(tag, ())):
            self._close_through(path.tag)
        if (tag, names) not in path.children or (tag in _POSITIONAL_TAGS and not names):
            self.paths.append(TagPath(path, tag, names))
            path.children[tag, names] = self.paths[-1]
        path.children[tag, names].elements += 1
        return path.children[tag, names]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._pieces.append("" if tag in INLINE_TAGS else " ")
            self._open[-1][1].breaks += tag == "br"
            return
        attributes = {name: value or "" for name, value in attrs}
        names = _extract_name_tokens(tag, attributes) if attributes else ()
        skip_text = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag in INLINE_TAGS or tag in NON_CONTENT_TAGS:
            path = self._open[-1][1]
            skip_text |= (
                any(map(BOILERPLATE_PATTERN.fullmatch, names))
                and not self._open_tags["pre"]
            )
            if not (
                skip_text
                or self._open_tags[tag]
                or (tag == "a" and _is_link(attributes))
            ):
                return
        else:
            self._end_block()
            path = self._step(_resolve_tag(tag, attributes), names)
        self._open.append((tag, path, skip_text or self._open[-1][2]))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        _, path, skip_text = self._open[-1]
        if not skip_text:
            self._pieces.append(data)
            if self._open_tags["a"]:
                path.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Discard an unterminated tag or comment as browsers do, avoiding quadratic parse time."""
        self.feed("<wbr>")
        self._end_block()
