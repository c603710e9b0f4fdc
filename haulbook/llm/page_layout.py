"""Analyze a page against its host's template: token class nesting and main content extraction."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Container, Iterable, Mapping, Sequence

from haulbook.llm.markup import HEADINGS, NAMED, TAGGED, Block, Page

# Sentinel slot for top-level classes. It never collides with a token's role.
ROOT_SLOT = -1

_COLLECTION_TAGS = ("ul", "ol", "dl", "table")


def find_class_arrangements(
    roles: Sequence[int], class_by_role: Mapping[int, int]
) -> dict[int, tuple[tuple[int, ...], int]]:
    """Return the token order and slot of each class that is ordered and nested on this page.

    A class is ordered if its tokens always repeat in the same sequence. It is nested if every
    repetition lies within the same gap between tokens of the enclosing class. That gap is its slot,
    identified by the preceding token.
    """
    tokens = [(role, class_by_role[role]) for role in roles if role in class_by_role]
    roles_by_class: dict[int, list[int]] = {}
    for role, class_id in tokens:
        roles_by_class.setdefault(class_id, []).append(role)
    orders = {}
    for class_id, sequence in roles_by_class.items():
        order = list(dict.fromkeys(sequence))
        if sequence == order * (len(sequence) // len(order)):
            orders[class_id] = tuple(order)

    slots, misnested, open_classes = {}, set(), {}
    for role, class_id in tokens:
        if class_id not in orders:
            continue
        if role == orders[class_id][0]:
            slot = next(reversed(open_classes.values()), ROOT_SLOT)
            if slots.setdefault(class_id, slot) != slot:
                misnested.add(class_id)
        elif class_id not in open_classes:
            continue
        open_classes[class_id] = role
        while next(reversed(open_classes)) != class_id:
            misnested.add(open_classes.popitem()[0])
        if role == orders[class_id][-1]:
            del open_classes[class_id]
    return {
        class_id: (orders[class_id], slots[class_id])
        for class_id in orders.keys() - misnested
    }


def collect_template_tokens(classes: Iterable[tuple[Sequence[int], int]]) -> set[int]:
    """Return the tokens of the top-level classes and of all classes nested under them."""
    tokens_by_slot: dict[int, list[int]] = {}
    for order, slot in classes:
        tokens_by_slot.setdefault(slot, []).extend(order)
    tokens, pending_slots = set(), [ROOT_SLOT]
    while pending_slots:
        slot_tokens = tokens_by_slot.pop(pending_slots.pop(), ())
        tokens.update(slot_tokens)
        pending_slots.extend(slot_tokens)
    return tokens


def extract_main_blocks(page: Page, template: Container[int]) -> list[str]:
    """Extract a page's article: the text in every content slot of its host's ``template``.

    The headline locates the article. The content region is the ``article`` element that contains
    it, falling back to ``main`` or the whole page. All slots in the region are content, except

    - those in elements marked as boilerplate, unless that element encloses the article,
    - link-heavy blocks outside an ``article`` element, and
    - standalone fields outside the article body with a template label, such as "Read next: ...".

    Link-heavy blocks and template text are still kept as a subheading above content, or as part of
    a list or table that has content. An ``article`` whose headline is itself in the template is
    treated as a duplicated article and kept whole. No block is dropped for being short.
    """
    layout = _Layout(page, template)
    region_blocks = [block for block in page.blocks if layout.in_region(block)]
    if layout.is_copied:
        return [block.text for block in region_blocks]
    content = set(filter(layout.fills_slot, region_blocks)) - layout.stray_fields()
    content_collections = {layout.collection[block.element] for block in content} - {0}

    # Iterate in reverse so ``next_content`` holds the content, if any, under each heading level.
    texts, next_content = [], [None] * len(HEADINGS)
    for block in reversed(region_blocks):
        keep = (
            block in content or layout.collection[block.element] in content_collections
        )
        if (name := page.elements[block.element].name) in HEADINGS:
            level = HEADINGS.index(name)
            keep = keep or (level > 0 and layout.introduces(block, next_content[level]))
            next_content[level:] = [None] * (len(HEADINGS) - level)
        elif keep:
            next_content = [block] * len(HEADINGS)
        if keep:
            texts.append(block.text)
    return texts[::-1]


class _Layout:
    """Locates a page's article. Elements are in document order, so a subtree is an index range."""

    def __init__(self, page: Page, template: Container[int]):
        self._elements = page.elements
        self._blocks = page.blocks
        self._template = template
        self._article = self._innermost(lambda i: page.elements[i].name == "article")
        self._main = self._innermost(lambda i: page.elements[i].name == "main")
        self._named = self._innermost(lambda i: page.elements[i].declared == NAMED)
        self._tagged = self._innermost(lambda i: page.elements[i].declared == TAGGED)
        self._last = list(range(len(page.elements)))
        self._sizes = Counter(block.element for block in page.blocks)
        for i in range(len(page.elements) - 1, 0, -1):
            parent = page.elements[i].parent
            self._last[parent] = max(self._last[parent], self._last[i])
            self._sizes[parent] += self._sizes[i]

        self._prose = [
            block
            for block in page.blocks
            if not (
                block.role in template or block.is_links or self._tagged[block.element]
            )
            and page.elements[block.element].name not in HEADINGS
        ]
        self._headline = self._find_headline()
        self._region, anchors = self._find_region()
        self.is_copied = self._headline is not None and self._headline.role in template
        self._furniture = self._innermost(
            lambda i: page.elements[i].declared
            and not any(self._holds(i, a) for a in anchors)
        )
        # A table or list that wraps the whole article is page layout, not part of the text.
        primary_anchor = (
            self._headline.element if self._headline else max(anchors, default=0)
        )
        self.collection = self._innermost(
            lambda i: page.elements[i].name in _COLLECTION_TAGS
            and not self._holds(i, primary_anchor)
        )

    def in_region(self, block: Block) -> bool:
        """Return whether a block is the headline, or in the content region and not boilerplate."""
        is_inside = (
            self._holds(self._region, block.element)
            and not self._furniture[block.element]
        )
        return is_inside or block is self._headline

    def fills_slot(self, block: Block) -> bool:
        """Return whether a block is neither template text nor a navigation menu."""
        is_menu = block.is_links and not (
            self._article[block.element] or block is self._headline
        )
        return not (is_menu or block.role in self._template)

    def introduces(self, heading: Block, content: Block | None) -> bool:
        """Return whether ``content`` is in the innermost element holding more than the heading."""
        scope = heading.element
        while scope and self._sizes[scope] == 1:
            scope = self._elements[scope].parent
        return content is not None and self._holds(scope, content.element)

    def stray_fields(self) -> set[Block]:
        """Return standalone blocks with a template label, outside the headline and article body."""
        if self._headline is None or self._article[self._headline.element]:
            return set()
        container, prose_elements = self._headline.element, sorted(
            {block.element for block in self._prose}
        )
        while container and bisect_left(prose_elements, container) == bisect_right(
            prose_elements, self._last[container]
        ):
            container = self._elements[container].parent
        return {
            block
            for block in self._prose
            if block.label in self._template
            and self._sizes[block.element] == 1
            and not self._holds(container, block.element)
        }

    def _find_headline(self) -> Block | None:
        """Return the first ``h1``, preferring one outside boilerplate, then one inside an article.

        An ``h1`` in the template is treated as the site name, unless it is in an article. So is one
        in the page header, unless the template shows that it varies between pages.
        """

        def is_candidate(block: Block) -> bool:
            tagged_ancestor = self._tagged[block.element]
            if block.role in self._template:
                return bool(self._article[block.element]) and not tagged_ancestor
            return not tagged_ancestor or (
                bool(self._template)
                and self._elements[tagged_ancestor].name == "header"
            )

        def rank_key(block: Block) -> tuple[bool, ...]:
            element = block.element
            return (
                bool(self._tagged[element]),
                bool(self._named[element]),
                not self._article[element],
            )

        h1_blocks = (
            block
            for block in self._blocks
            if self._elements[block.element].name == "h1"
        )
        return min(filter(is_candidate, h1_blocks), key=rank_key, default=None)

    def _find_region(self) -> tuple[int, list[int]]:
        """Return the article's container and the anchors, whose ancestors are never boilerplate."""
        anchors = [self._headline.element] if self._headline else []
        if anchors and (article := self._article[anchors[0]]):
            return article, anchors
        anchors += [main for main in self._main if main][:1]
        excluded_by_name = self._innermost(
            lambda i: self._elements[i].declared == NAMED
            and not any(self._holds(i, anchor) for anchor in anchors)
        )
        text_lengths = Counter()
        for block in self._prose:
            text_lengths[block.element] += len(block.text)
        # Name-based exclusion alone never empties a page, unless it has an ``article`` elsewhere.
        articles = [i for i in self._article if i and not excluded_by_name[i]]
        candidates = (
            [i for i in text_lengths if not excluded_by_name[i]]
            or articles[:1]
            or list(text_lengths)
        )
        if not candidates:
            return 0, anchors
        body = max(candidates, key=lambda i: text_lengths[i])
        article = 0 if self._headline else self._article[body]
        if article:
            # Sibling articles without a headline, such as the posts of a thread, form one text.
            parent = self._elements[article].parent
            siblings = [
                element
                for element in self._elements
                if element[:2] == ("article", parent)
            ]
            article = parent if len(siblings) > 1 else article
        return article or self._main[body], [*anchors, body]

    def _innermost(self, predicate: Callable[[int], object]) -> list[int]:
        """Return each element's nearest ancestor-or-self matching ``predicate``, or 0 if none."""
        nearest = [0]
        for i in range(1, len(self._elements)):
            nearest.append(i if predicate(i) else nearest[self._elements[i].parent])
        return nearest

    def _holds(self, outer: int, inner: int) -> bool:
        return outer <= inner <= self._last[outer]
