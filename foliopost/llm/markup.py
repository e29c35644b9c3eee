"""Parse HTML into block elements and text blocks. Intended for code that runs on executors."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their effect on text extraction: inline elements, void elements, and elements whose content
# is not page text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"
# Elements with an optional end tag, mapped to the start tags that close them. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^<>=]+|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED_TAGS_PATTERN})(?![\w-]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][\w:-]*+)((?=[\s/>]){_ATTRIBUTE_LIST_PATTERN})>|<[!?][^<>]*>|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``role`` hashes the tags and ``names`` along its DOM path and is stable across pages."""

    tag: str
    names: str
    parent: "Element | None"
    role: int
    position: int
    n_breaks: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """Whitespace-normalised text between block element boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int
    position: int

    @property
    def prose_chars(self) -> int:
        return len(self.text) - self.link_chars


def tokenize_html(page: str) -> Iterator[tuple[bool, str, str, str]]:
    """Yield (is_end, name, attributes, "") for tags and (False, "", "", text) for text, skipping comments and code."""
    for match in _TOKEN_PATTERN.finditer(page):
        _, slash, tag, attributes, text = match.groups("")
        if tag or text:
            yield bool(slash), tag.lower(), attributes, text


def parse_attributes(attributes: str) -> dict[str, str]:
    """Return a tag's raw attribute values, keyed by lowercase name."""
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def child_role(parent_role: int, text: str) -> int:
    """Return the role hash of a child element or text node. The result fits a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode(errors="replace"), parent_role) >> 1


def parse_page(page: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (root first) and text blocks in document order. Tolerates missing and unmatched end tags."""
    current = Element("body", "", None, 0, -1)
    elements = [current]
    blocks = []
    open_counts = Counter()
    text_buffer, link_chars, in_link = [], 0, False
    for position, (is_end, tag, attributes, text) in enumerate(
        [*tokenize_html(page), (False, "hr", "", "")]
    ):
        if text or tag == "br":
            text_buffer.append(html.unescape(text) if text else " ")
            link_chars += len(text) * in_link
            current.n_breaks += not text
        elif tag in INLINE_TAGS or tag in ("html", "head", "body"):
            in_link = (
                not is_end and "href" in attributes.lower() if tag == "a" else in_link
            )
        else:
            if text_buffer and (block_text := " ".join("".join(text_buffer).split())):
                blocks.append(
                    Block(
                        current,
                        block_text,
                        min(link_chars, len(block_text)),
                        position - 1,
                    )
                )
                in_link = False
            text_buffer, link_chars = [], 0
            if is_end:
                closed_tag = None
                while open_counts[tag] and closed_tag != tag:
                    closed_tag, current = current.tag, current.parent
                    open_counts[closed_tag] -= 1
            elif tag not in _VOID_TAGS:
                while current.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                    current.tag, ()
                ):
                    open_counts[current.tag] -= 1
                    current = current.parent
                names = _extract_semantic_names(attributes) if attributes else ""
                role = child_role(
                    current.role, f"<{tag} {_SERIAL_NUMBER_PATTERN.sub('', names)}"
                )
                elements.append(current := Element(tag, names, current, role, position))
                open_counts[tag] += 1
    return elements, blocks


def _extract_semantic_names(attributes: str) -> str:
    """Join an element's id, class, role and itemprop values, appending "hidden" if the element is hidden."""
    values = parse_attributes(attributes)
    names = [
        values[name] for name in ("id", "class", "role", "itemprop") if name in values
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return " ".join(names + ["hidden"] * is_hidden)
