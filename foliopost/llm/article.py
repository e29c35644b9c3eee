"""Select the template slot that contains a page's article. Runs inside executor tasks.

The selected slot is the wrapper element with the most prose not explained by the host's template; ties go to the first.
Within that slot, only template text and explicitly marked boilerplate are removed. A partial boilerplate match on an id
or class lowers a wrapper's score, but never removes text.
"""

import re
from collections import Counter

from foliopost.llm.markup import Block, Element, child_role, parse_page
from foliopost.llm.page_templates import Template

# Tags, and keywords in ids, classes and roles, that commonly mark boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header hidden masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Neutral keywords that only describe an element's position, layout or owner.
_LAYOUT_NAMES = _ARTICLE_NAMES | frozenset(
    "area articles bar block body bottom box button buttons col column container global icons inline inner item js "
    "left link links list mobile module outer page panel posts primary reader right row secondary section side signup "
    "site slot sticky stories text thread tools top unit user wrap wrapper".split()
)
# Tags that group paragraphs, tags that contain prose, and tags that can label the text that follows them.
_WRAPPER_TAGS = frozenset("article body center div form main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote dl figure ol p pre ul".split())
_LABEL_TAGS = _HEADING_TAGS - {"h1"} | frozenset(
    "caption dd dt li summary td th".split()
)

_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category|overflow)[-_]\S+")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Slot scoring: the multipliers for an article hint and a boilerplate hint, and the weight of template text.
_HINT_BONUS = 3
_HINT_PENALTY = 0.1
_FIXED_WORTH = 0.02


class Page:
    """A parsed page: its text blocks and the amount of non-template prose directly inside each wrapper element."""

    def __init__(self, markup: str, template: Template) -> None:
        self.elements, self.blocks = parse_page(markup)
        self._template = template
        self._roles = {
            block: child_role(block.element.role, block.text) for block in self.blocks
        }
        self._positions = {
            element.role: element.position for element in reversed(self.elements)
        }
        self._positions.update(
            (self._roles[block], block.position) for block in reversed(self.blocks)
        )
        self._matched = template.match(self._positions)
        self._measure()
        self._classify()
        self._prose = [
            block for block in self.blocks if block.element not in self._furniture
        ]
        self._fixed = set(filter(self._is_fixed, self._prose))
        self._held = Counter()
        self._set_aside = Counter()
        for block in self._prose:
            self._held[self._holders[block.element]] += block.prose_chars
            self._set_aside[self._holders[block.element]] += block.prose_chars * (
                block in self._fixed
            )

    def identity(self) -> int:
        """Return a deduplication hash of the prose in the article element around the best slot, or else of all prose."""
        article = self._articles[
            max(self._held, key=self._weight, default=self.elements[0])
        ]
        article_blocks = (
            block
            for block in self._prose
            if article in (None, self._articles[block.element])
        )
        return child_role(
            0, " ".join(block.text for block in article_blocks if block.prose_chars)
        )

    def tokens(self) -> list[tuple]:
        """Return one row per page token, in the format expected by ``infer_templates``."""
        chars = Counter({element.role: 0 for element in self.elements})
        parts = {}
        for block in self._prose:
            role, wrapper = self._roles[block], self._holders[block.element]
            chars[role] += block.prose_chars
            chars[wrapper.role] += block.prose_chars
            part = (self._articles[wrapper] or wrapper).role
            parts[role] = parts[part] = part
        counts = Counter(
            (element.role, element.parent and element.parent.role, False)
            for element in self.elements
        )
        counts.update(
            (role, block.element.role, True) for block, role in self._roles.items()
        )
        return [
            (*key, n, self._positions[key[0]], chars.get(key[0]), parts.get(key[0]))
            for key, n in counts.items()
        ]

    def main_text(self) -> str:
        """Return the article slot's text blocks, with boilerplate removed, joined by spaces."""
        if not any(self._held.values()):
            return ""
        best = max(self._held, key=self._weight)
        included = set(self._article_parts(best))
        start = next(
            block.position
            for block in self._prose
            if self._holders[block.element] is best and block.prose_chars
        )
        for element in self.elements:
            is_content = (
                element.tag in _PROSE_TAGS
                and self._holders[element] is best
                or self._articles[element]
            )
            if element.parent in included and (
                is_content
                and element.position > start
                or not self._is_link_list(element)
            ):
                included.add(element)
        # If the best slot contains only template text, it is an article repeated across several pages, so keep it.
        template_blocks = (
            self._fixed if self._held[best] > self._set_aside[best] else set()
        )
        selected = _remove_template_blocks(
            [block for block in self._prose if block.element in included],
            template_blocks,
        )
        if not any(block.prose_chars for block in selected):
            return ""
        if not any(block.element.tag == "h1" for block in selected):
            preceding = self._prose[: self._prose.index(selected[0])]
            selected = [
                b
                for b in preceding
                if b.element.tag == "h1" and b not in template_blocks
            ][-1:] + selected
        return " ".join(block.text for block in selected)

    def _measure(self) -> None:
        """Sum block counts, text length and link length per subtree, and flag those containing a headline or article."""
        self._n_blocks, self._chars, self._link_chars = (
            dict.fromkeys(self.elements, 0) for _ in range(3)
        )
        for block in self.blocks:
            self._n_blocks[block.element] += 1
            self._chars[block.element] += len(block.text)
            self._link_chars[block.element] += block.link_chars
        self._headed, self._with_article = set(), set()
        for element in self.elements[:0:-1]:
            for totals in (self._n_blocks, self._chars, self._link_chars):
                totals[element.parent] += totals[element]
            if element.tag == "h1" or element in self._headed:
                self._headed.add(element.parent)
            if element.tag in ("article", "main") or element in self._with_article:
                self._with_article.add(element.parent)

    def _classify(self) -> None:
        """Flag boilerplate, and map each element to its enclosing article and the wrapper its text is attributed to."""
        root = self.elements[0]
        parents = {element.parent for element in self.elements}
        prose_parents = {
            element.parent for element in self.elements if element.tag in _PROSE_TAGS
        }
        leaf_counts = Counter(
            (element.parent, element.role)
            for element in self.elements
            if element not in parents
        )
        self._furniture, self._suspect, self._articles, self._holders = (
            {},
            set(),
            {root: None},
            {root: root},
        )
        for element in self.elements[1:]:
            parent = element.parent
            self._articles[element] = self._articles[parent] or (
                element if element.tag == "article" else None
            )
            is_plain_div = (
                element.tag == "div" and element not in parents and element.n_breaks < 2
            )
            is_paragraph = is_plain_div and (
                parent in prose_parents or leaf_counts[parent, element.role] > 1
            )
            self._holders[element] = (
                element
                if element.tag in _WRAPPER_TAGS and not is_paragraph
                else self._holders[parent]
            )
            boilerplate_root = (
                self._furniture.get(parent) or self._is_furniture(element) and element
            )
            if boilerplate_root and not (
                element.tag in _HEADING_TAGS and self._is_own_header(boilerplate_root)
            ):
                self._furniture[element] = boilerplate_root
            is_content = (
                element in self._headed
                or element.tag == "main"
                or self._articles[element]
            )
            if (
                parent in self._suspect
                or element.names
                and not is_content
                and _tokenize_element_names(element) & _BOILERPLATE_NAMES
            ):
                self._suspect.add(element)

    def _is_furniture(self, element: Element) -> bool:
        if element.tag == "article" and self._articles[element.parent]:
            return element not in self._headed
        if element.tag not in _BOILERPLATE_TAGS and not any(
            map(_is_boilerplate_name, element.names.split())
        ):
            return False
        # Some sites wrap the whole page in a form, or leave a menu tag unclosed.
        is_form = element.tag == "form"
        may_wrap_page = (is_form or element in self._headed) and self._n_blocks[
            element
        ] > 2
        prose_chars, page_prose_chars = (
            self._chars[el] - self._link_chars[el] for el in (element, self.elements[0])
        )
        return not (
            may_wrap_page
            and prose_chars > 0.7 * page_prose_chars
            or is_form
            and element in self._with_article
        )

    def _is_own_header(self, element: Element) -> bool:
        """Return whether this is a content header rather than a site header, in which case its headings are kept."""
        is_in_content = (
            element.tag in _HEADING_TAGS
            or self._articles[element]
            or element.parent.tag in ("main", "section")
        )
        return bool(is_in_content) and "header" in {
            element.tag,
            *_tokenize_element_names(element),
        }

    def _is_fixed(self, block: Block) -> bool:
        """Return whether the block is template text, either static or from a slot's pool of rotating texts."""
        role = self._roles[block]
        tag = block.element.tag
        slot = self._template.tokens.get(block.element.role)
        allows_pooled_text = (
            tag in _WRAPPER_TAGS and tag != "td" or tag == "p" and slot and slot["once"]
        )
        return (
            role in self._matched
            or role in self._template.pooled
            and bool(allows_pooled_text)
        )

    def _is_link_list(self, element: Element) -> bool:
        return self._link_chars[element] > 0.8 * self._chars[
            element
        ] and element.tag in ("div", "section", "ul", "ol")

    def _weight(self, element: Element) -> float:
        """Score a slot by its average prose length across the host's pages, to limit the effect of outlier pages."""
        slot = self._template.tokens.get(element.role)
        chars = self._held[element]
        template_chars = self._set_aside[element]
        avg_chars = (
            slot["chars"] if slot and slot["once"] and chars > template_chars else chars
        )
        has_hint = (
            self._articles[element]
            or element.tag == "main"
            or _tokenize_element_names(element) & _ARTICLE_NAMES
        )
        bonus = _HINT_BONUS ** (
            bool(has_hint) + (element in self._headed and element.parent is not None)
        )
        return (max(avg_chars - template_chars, 0) + _FIXED_WORTH * template_chars) * (
            _HINT_PENALTY if element in self._suspect else bonus
        )

    def _article_parts(self, best: Element) -> list[Element]:
        """Return the elements of the best slot's article, which a site may split around ads or into sections."""
        main_element = best
        while main_element and main_element.tag != "main":
            main_element = main_element.parent
        if self._articles[best] or main_element or best.parent is None:
            return [self._articles[best] or main_element or best]
        is_nested = best.parent.parent is not None
        siblings = [
            element for element in self.elements if element.parent is best.parent
        ]
        similar_siblings = (
            el
            for el in siblings
            if best.tag == "section" or best.names and el.names == best.names
        )
        continuations = [el for el in similar_siblings if el.tag == best.tag]
        return [
            best,
            *continuations,
            *(el for el in siblings if is_nested and el.tag in _PROSE_TAGS),
        ]


def _remove_template_blocks(
    blocks: list[Block], template_blocks: set[Block]
) -> list[Block]:
    """Remove template blocks, except for headings and labels that introduce page-specific content."""
    retained, should_keep = [], False
    for block in reversed(blocks):
        should_keep = (
            block not in template_blocks
            or should_keep
            and block.element.tag in _LABEL_TAGS
            and block.prose_chars > 0
        )
        retained += [block] * should_keep
    return retained[::-1]


def _is_boilerplate_name(name: str) -> bool:
    """Return whether an id or class unambiguously marks boilerplate, e.g. ``ad-slot`` but not ``market-share``."""
    words = {word.lower() for word in _NAME_PART_PATTERN.findall(name)} - _LAYOUT_NAMES
    return bool(words) and words <= _BOILERPLATE_NAMES


def _tokenize_element_names(element: Element) -> set[str]:
    return {
        word.lower()
        for word in _NAME_PART_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", element.names)
        )
    }
