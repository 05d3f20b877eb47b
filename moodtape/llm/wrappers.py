"""Wrapper induction: learn the DOM template shared by a site's pages and find its variable content.

Trees are aligned by simple tree matching (Yang, 1991). A single page is also a wrapper, and merging
two wrappers yields the wrapper for all their pages, so the work can be partitioned arbitrarily.

A wrapper keeps only the slots that occur in many of its pages. A page's unmatched subtrees are its
branches. Branches at the same position get their own wrapper, recursively.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from moodtape.llm.dom import PROSE_TAGS, Block, Element, Label, parse

# Text is template text if every page has it in the same slot. These are the minimum numbers of
# distinct pages required when the whole slot is constant, and when it also contains variable text.
PAGES_FOR_CONSTANT_SLOT = 3
PAGES_FOR_CONSTANT_TEXT = 6
# Slots found in fewer than 1 in N pages are pruned and handled as branches, to bound wrapper size.
RARE_SLOT_RATIO = 50
# Above this count, same-label siblings collapse into a single list slot, as paragraphs always do.
MAX_SEPARATE_SIBLINGS = 8

_TITLE_TAGS = ("h1", "h2")
_Pairs = list[tuple["Slot", "Slot"]]


@dataclass(slots=True, eq=False)
class Slot:
    """A tree node with statistics on its direct text, aggregated over all pages that contain it."""

    label: Label
    children: list[Slot]
    pages: int
    texts: int
    chars: int
    link_chars: int
    common_texts: dict[
        int, int
    ]  # hash -> length of each text that every page has in this slot
    witnesses: frozenset[
        int
    ]  # bounded set of page fingerprints, so duplicate pages count once
    blocks: list[Block] = field(default_factory=list)

    @classmethod
    def of_page(cls, html: str) -> Slot:
        """Build a one-page wrapper. Pages with the same titles and longest text are duplicates."""
        slots = list(_merge_elements([parse(html)]).walk())
        longest_text = max(
            (block.text for slot in slots for block in slot.blocks), key=len, default=""
        )
        titles = (
            block.text
            for slot in slots
            if slot.label.tag in _TITLE_TAGS
            for block in slot.blocks
        )
        fingerprints = frozenset(
            [xxh3_64_intdigest("\n".join([*titles, longest_text]))]
        )
        for slot in slots:
            slot.witnesses, slot.blocks = fingerprints, []
        return slots[0]

    @classmethod
    def from_json(cls, serialized: str) -> Slot:
        """Deserialize a wrapper written by ``to_json``."""

        def decode_slot(fields: list) -> Slot:
            (
                (tag, names, is_boilerplate),
                children,
                counts,
                common_texts,
                fingerprints,
            ) = fields
            label = Label(tag, tuple(names), is_boilerplate)
            return cls(
                label,
                [*map(decode_slot, children)],
                *counts,
                dict(common_texts),
                frozenset(fingerprints),
            )

        return decode_slot(json.loads(serialized))

    def to_json(self) -> str:
        """Serialize the wrapper as plain JSON, so that loading it cannot execute code."""

        def encode_slot(slot: Slot) -> list:
            counts = slot.pages, slot.texts, slot.chars, slot.link_chars
            common_texts = sorted(slot.common_texts.items())
            fingerprints = sorted(slot.witnesses)
            return [slot.label, slot.children, counts, common_texts, fingerprints]

        return json.dumps(self, default=encode_slot, separators=(",", ":"))

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants, parents before children."""
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += slot.children

    def merge(self, other: Slot) -> Slot:
        """Merge ``other`` into this wrapper in place. ``other`` must not be reused afterwards."""
        matches = {source: target for target, source in match_trees(self, other)}
        total_pages = self.pages + other.pages
        for source, target in matches.items():
            target.pages += source.pages
            target.texts += source.texts
            target.chars += source.chars
            target.link_chars += source.link_chars
            target.common_texts = dict(
                target.common_texts.items() & source.common_texts.items()
            )
            fingerprints = sorted(target.witnesses | source.witnesses)
            target.witnesses = frozenset(fingerprints[:PAGES_FOR_CONSTANT_TEXT])
        for source, target in matches.items():
            index = 0
            for child in source.children:
                if child not in matches:
                    target.children.insert(index, child)
                index = target.children.index(matches.get(child, child), index) + 1
            target.children = [
                c for c in target.children if c.pages * RARE_SLOT_RATIO >= total_pages
            ]
        return self

    def settle(self) -> Slot:
        """Prune slots that may have lost fingerprints in an earlier merge; they become branches."""
        if self.pages > RARE_SLOT_RATIO:
            required_count = len(self.witnesses)
            for slot in self.walk():
                slot.children = [
                    c for c in slot.children if len(c.witnesses) == required_count
                ]
        return self

    def template_texts(self) -> dict[int, int]:
        """Return the common texts if they appear on enough distinct pages to count as template."""
        is_constant = sum(self.common_texts.values()) * self.pages == self.chars
        min_pages = PAGES_FOR_CONSTANT_SLOT if is_constant else PAGES_FOR_CONSTANT_TEXT
        return self.common_texts if len(self.witnesses) >= min_pages else {}

    def varying_chars(self) -> float:
        """Return the mean number of non-template characters per page in this slot."""
        return self.chars / self.pages - sum(self.template_texts().values())


def match_trees(left: Slot, right: Slot) -> _Pairs:
    """Return the maximum matching of same-label slots that preserves hierarchy and sibling order."""
    if left.label != right.label:
        return []
    shared_labels = {child.label for child in left.children} & {
        child.label for child in right.children
    }
    left_slots, right_slots = (
        [c for c in slot.children if c.label in shared_labels] for slot in (left, right)
    )
    if len(left_slots) == len(shared_labels) and [c.label for c in left_slots] == [
        c.label for c in right_slots
    ]:
        return [
            (left, right),
            *(
                pair
                for roots in zip(left_slots, right_slots)
                for pair in match_trees(*roots)
            ),
        ]
    return [(left, right), *_match_siblings(left_slots, right_slots)]


class _Alignment(NamedTuple):
    """A partial sibling alignment: last matched index, total size, last match's pairs, backpointer."""

    end: int
    size: int
    pairs: _Pairs
    before: _Alignment | None


def _match_siblings(left_slots: list[Slot], right_slots: list[Slot]) -> _Pairs:
    """Align siblings by sparse dynamic programming, storing only the indexes where a row increases.

    Only same-label siblings are compared, so thousands of siblings with distinct ids stay cheap.
    """
    indexes_by_label = defaultdict(list)
    get_end = attrgetter("end")
    get_size = attrgetter("size")
    for index, slot in enumerate(right_slots):
        indexes_by_label[slot.label].append(index)
    row = [_Alignment(-1, 0, [], None)]
    for child in left_slots:
        starts = [
            (i, row[bisect_left(row, i, key=get_end) - 1])
            for i in indexes_by_label[child.label]
        ]
        for index, previous in starts:
            pairs = match_trees(child, right_slots[index])
            candidate = _Alignment(index, previous.size + len(pairs), pairs, previous)
            if candidate.size > row[bisect_right(row, index, key=get_end) - 1].size:
                first = bisect_left(row, index, key=get_end)
                row[first : bisect_left(row, candidate.size, first, key=get_size)] = [
                    candidate
                ]
    best, reversed_pairs = row[-1], []
    while best:
        reversed_pairs += reversed(best.pairs)
        best = best.before
    return reversed_pairs[::-1]


def branches(pairs: _Pairs, path: str = "") -> Iterator[tuple[str, Slot]]:
    """Yield each branch's path and tree, given ``match_trees`` pairs for the wrapper at ``path``.

    A branch groups a slot's unmatched children that share a label under an empty root.
    """
    # Stop at a branch with no matches below its root, which would only yield itself again.
    if not pairs or pairs[0][1].pages <= RARE_SLOT_RATIO or (path and len(pairs) == 1):
        return
    (tree, wrapper), matches, groups = pairs[0], dict(pairs), defaultdict(list)
    for slot, wrapper_slot in pairs:
        for child in slot.children:
            if child not in matches:
                groups[wrapper_slot, child.label].append(child)
    slot_indexes = (
        {slot: index for index, slot in enumerate(wrapper.walk())} if groups else {}
    )
    for (wrapper_slot, label), children in groups.items():
        path_hash = xxh3_64_intdigest(
            json.dumps([path, slot_indexes[wrapper_slot], label])
        )
        yield f"/{path_hash:x}", Slot(
            Label(""), children, 1, 0, 0, 0, {}, tree.witnesses
        )


def main_text(
    html: str,
    wrapper: Slot | None,
    get_branch_wrapper: Callable[[str], Slot | None] = lambda _: None,
) -> str:
    """Extract non-template article text, one line per block. With no wrapper, nothing is template."""
    page, matches = _merge_elements([parse(html)]), {}
    stack = [("", page, wrapper)]
    while stack:
        path, tree, tree_wrapper = stack.pop()
        pairs = match_trees(tree, tree_wrapper) if tree_wrapper else []
        matches.update(pairs)
        stack += (
            (subpath, branch, get_branch_wrapper(subpath))
            for subpath, branch in branches(pairs, path)
        )
    return "\n".join(
        block.text for block in sorted(_AlignedPage(page, matches).article())
    )


class _AlignedPage:
    """A page whose slots are scored on their wrapper slots' statistics, or their own if unmatched."""

    def __init__(self, page: Slot, matches: dict[Slot, Slot]):
        self._page = page
        slots = list(page.walk())
        self._known = {slot: matches.get(slot, slot) for slot in slots}
        self._weight: dict[Slot, float] = {}
        self._titled: set[Slot] = set()
        self._dropped: set[Slot] = set()
        chars, link_chars = {}, {}
        page_chars = sum(stats.chars / stats.pages for stats in self._known.values())
        for slot in reversed(slots):
            stats, tag = self._known[slot], slot.label.tag
            chars[slot] = stats.chars / stats.pages + sum(map(chars.get, slot.children))
            link_chars[slot] = stats.link_chars / stats.pages + sum(
                map(link_chars.get, slot.children)
            )
            weight = stats.varying_chars() + sum(map(self._weight.get, slot.children))
            has_title = tag in ("h1", "main") or not self._titled.isdisjoint(
                slot.children
            )
            is_titled = has_title and weight > 0
            # A form, or a class such as "with-sidebar", may also wrap the whole article.
            contains_article = is_titled and 2 * chars[slot] > page_chars
            is_boilerplate = slot.label.is_furniture and not contains_article
            is_menu = (
                tag in ("ul", "ol", "div", "section")
                and link_chars[slot] > 0.7 * chars[slot]
            )
            if is_boilerplate or (is_menu and not is_titled):
                self._dropped.add(slot)
                weight = chars[slot] = link_chars[slot] = 0
            elif is_titled:
                self._titled.add(slot)
            self._weight[slot] = weight

    def article(self) -> Iterator[Block]:
        content_root = self._page
        while content_root.label.tag != "article" and (
            main_child := self._main_child(content_root)
        ):
            content_root = main_child
        stack = [content_root]
        while stack:
            slot = stack.pop()
            template = self._known[slot].template_texts()
            for block in slot.blocks:
                if xxh3_64_intdigest(block.text) not in template:
                    yield block
            stack += (child for child in slot.children if child not in self._dropped)

    def _main_child(self, slot: Slot) -> Slot | None:
        """Return the child with the title and body, or else with most of the variable text, if any."""
        titled = [child for child in slot.children if child in self._titled]
        best = max(titled or slot.children, key=self._weight.get, default=None)
        if (
            not best
            or not best.children
            or best.label.tag in PROSE_TAGS
            or not self._weight[best]
        ):
            return None
        weight_ratio = self._weight[best] / self._weight[slot]
        if best.label.tag in ("article", "main"):
            return best if titled or weight_ratio >= 1 / 3 else None
        if titled:
            body = [
                self._known[node]
                for node in best.walk()
                if node.label.tag not in _TITLE_TAGS
            ]
            if best.label.tag == "header" or not any(node.texts for node in body):
                return None
            # A title with several paragraphs is the article, even next to a longer thread of posts.
            has_paragraphs = any(
                node.texts >= 2 * node.pages for node in body if node.label.tag == "p"
            )
            has_other_prose = any(map(self._has_prose, {slot, *slot.children} - {best}))
            return (
                best
                if weight_ratio >= 1 / 3 or (has_paragraphs and not has_other_prose)
                else None
            )
        return best if weight_ratio >= 2 / 3 and not self._has_prose(slot) else None

    def _has_prose(self, slot: Slot) -> bool:
        return any(
            self._weight[child]
            for child in slot.children
            if child.label.tag in PROSE_TAGS
        )


def _merge_elements(elements: list[Element]) -> Slot:
    """Merge same-label elements into one slot, recursively collapsing repeated children."""
    children = [child for element in elements for child in element.children]
    label_counts = Counter(child.label for child in children)
    groups = defaultdict(list)
    for index, child in enumerate(children):
        is_repeated = (
            child.label.tag in PROSE_TAGS
            or label_counts[child.label] > MAX_SEPARATE_SIBLINGS
        )
        groups[child.label if is_repeated else index].append(child)
    blocks = [block for element in elements for block in element.blocks]
    return Slot(
        label=elements[0].label,
        children=list(map(_merge_elements, groups.values())),
        pages=1,
        texts=len(blocks),
        chars=sum(len(block.text) for block in blocks),
        link_chars=sum(block.link_chars for block in blocks),
        common_texts={
            xxh3_64_intdigest(block.text): len(block.text) for block in blocks
        },
        witnesses=frozenset(),
        blocks=blocks,
    )
