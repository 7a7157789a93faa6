"""Parse an HTML page into a tree of its visible elements, inferring omitted end tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 100

# Tag categories from the parsing and rendering sections of the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
PREFORMATTED = frozenset("listing pre textarea xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main nav optgroup option p search section summary table tr".split()
).union(HEADINGS, LISTS, CELLS, ROW_GROUPS, PREFORMATTED)
_VOID_TAGS = frozenset(
    "area base basefont br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_IGNORED_TAGS = frozenset("body colgroup head html".split())
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_ENDS_PARAGRAPH = BLOCKS - _TABLE_PARTS - {"optgroup", "option", "textarea"}
_SCOPE_TAGS = ("button", "object", "table", "template")

# Start tag -> (tags it closes, scope boundaries). The innermost open match is closed unless a boundary is nearer.
_IMPLIED_END_TAGS = {
    "li": (("li",), (*LISTS, *_SCOPE_TAGS)),
    "dd": (("dd", "dt"), ("dl", *_SCOPE_TAGS)),
    "dt": (("dd", "dt"), ("dl", *_SCOPE_TAGS)),
    "option": (("option",), ("select", *_SCOPE_TAGS)),
    "optgroup": (("optgroup",), ("select", *_SCOPE_TAGS)),
    "rp": (("rp", "rt"), ("ruby",)),
    "rt": (("rp", "rt"), ("ruby",)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) (?:>|\Z)
           | !-- (?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An HTML element. ``properties`` holds its attributes and inline styles; style keys end with a colon."""

    tag: str
    properties: dict[str, str]
    children: list


class _OpenElement(NamedTuple):
    tag: str
    children: list
    depth: int
    nearest_block: int


def _parse_properties(attributes: str) -> dict[str, str]:
    properties = {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(attributes))
    }
    for declaration in properties.pop("style", "").lower().split(";"):
        name, colon, value = declaration.partition(":")
        if colon:
            properties[name.strip() + colon] = value.partition("!")[0].strip()
    return properties


def _is_hidden(tag: str, properties: dict[str, str]) -> bool:
    is_closed_dialog = tag == "dialog" and "open" not in properties
    return (
        tag in _HIDDEN_TAGS
        or is_closed_dialog
        or "hidden" in properties
        or properties.get("display:") == "none"
    )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Build the element tree using a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self):
        self.root = Element("div", {}, [])
        self.stack = [_OpenElement("", self.root.children, 0, 0)]
        self.places = defaultdict(list)

    def nearest(self, tags: Iterable[str]) -> int:
        """Return the stack index of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [indices[-1] for tag in tags if (indices := self.places.get(tag))],
            default=0,
        )

    def close_from(self, index: int) -> None:
        while len(self.stack) > index:
            if tag := self.stack.pop().tag:
                self.places[tag].pop()

    def close(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        index = self.nearest(tags)
        in_scope = index > 0 and index >= self.nearest(scope)
        if in_scope:
            self.close_from(index)
        return in_scope

    def enter_table(self, tag: str) -> None:
        """Close elements that cannot contain this table part, and open an implicit row for a cell without one."""
        if tag in CELLS and self.nearest(("tr",)) < self.nearest(("table",)):
            self.start("tr", {})
        parent_tags = (
            ("tr",)
            if tag in CELLS
            else ("table", *ROW_GROUPS) if tag == "tr" else ("table",)
        )
        self.close_from(self.nearest(parent_tags) + 1)

    def start(self, tag: str, properties: dict[str, str]) -> None:
        if tag in _TABLE_PARTS:
            if self.nearest(("table",)) <= self.nearest(("template",)):
                return
            self.enter_table(tag)
        elif tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if tag in _ENDS_PARAGRAPH:
            self.close(("p",), _SCOPE_TAGS)
            if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
                self.close_from(len(self.stack) - 1)
        _, children, depth, nearest_block = self.stack[-1]
        if _is_hidden(tag, properties):
            children = []
        elif (
            tag in BLOCKS or tag == "br" or any(name[-1] == ":" for name in properties)
        ):
            children.append(element := Element(tag, properties, []))
            if depth < MAX_DEPTH:
                children, depth = element.children, depth + 1
        if tag not in _VOID_TAGS:
            index = len(self.stack)
            self.places[tag].append(index)
            self.stack.append(
                _OpenElement(
                    tag, children, depth, index if tag in BLOCKS else nearest_block
                )
            )

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif (
            tag in BLOCKS
            or tag in _HIDDEN_TAGS
            or tag in ("button", "object", "select")
        ):
            scope = (
                ()
                if tag == "template"
                else (
                    ("table", "template")
                    if tag in {"table", *_TABLE_PARTS}
                    else _SCOPE_TAGS
                )
            )
            closed = self.close(HEADINGS if tag in HEADINGS else (tag,), scope)
            if (tag == "p" and not closed) or (
                closed and self.stack[-1].depth == MAX_DEPTH
            ):
                self.stack[-1].children.append(Element(tag, {}, []))
        elif (index := self.nearest((tag,))) > self.stack[-1].nearest_block:
            self.close_from(index)
        elif index > self.nearest(_SCOPE_TAGS):
            # Misnested tags: an inline element ends inside a descendant block, so leave the block open.
            self.stack[self.places[tag].pop()] = self.stack[index - 1]._replace(tag="")

    def text(self, text: str) -> None:
        if text:
            self.stack[-1].children.append(text)


def parse(html: str) -> Element:
    """Parse HTML into a tree of text and layout-affecting elements, in linear time even for malformed input.

    Hidden elements are dropped with their descendants. Elements deeper than ``MAX_DEPTH`` only act as text separators.
    """
    builder, position = _TreeBuilder(), 0
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\N{BYTE ORDER MARK}")
    )
    while match := _MARKUP.search(html, position):
        builder.text(_decode_entities(html[position : match.start()]))
        is_end_tag, tag, attributes = match.groups()
        position = match.end()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
        elif not (
            attributes.endswith("/")
            and (tag in ("math", "svg") or builder.nearest(("math", "svg")))
        ):
            builder.start(tag, _parse_properties(attributes) if attributes else {})
            if tag in PREFORMATTED and html.startswith("\n", position):
                position += 1
            if tag in _RAW_TEXT_TAGS:
                start = position
                position = _RAW_TEXT_END[tag].search(html, position).start()
                builder.text(
                    _decode_entities(html[start:position])
                    if tag == "textarea"
                    else html[start:position]
                )
    builder.text(_decode_entities(html[position:]))
    return builder.root
