"""Per-host page templates that map a page's tokens to equivalence classes and content slots."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from starmill.llm.html_tokens import (
    ARTICLE,
    BARE_BOX,
    CLOSE,
    HEADLINE,
    NAMED_BOX,
    OPEN,
    TEXT,
    Token,
)

# A slot counts as main content if its weight exceeds this fraction of the maximum slot weight.
MAIN_SLOT_SHARE = 0.5

# Weight multipliers for text in an article, under a headline, and in a repeated container
# (such as a comment).
_IN_ARTICLE = 3.0
_UNDER_HEADLINE = 2.0
_IN_REPEATED_BOX = 0.4


@dataclass(slots=True)
class Slot:
    """A container's token span, from `start` to `end`. `weight` excludes text in nested slots.

    `listed` maps the position of each text block inside a repeated container (such as a comment)
    to its depth in that container, where 1 means the container's direct text.
    """

    key: int
    start: int
    end: int
    is_known: bool = True
    article: "Slot | None" = None
    bonus: float = 1.0
    weight: float = 0.0
    listed: dict[int, int] = field(default_factory=dict)


class Template:
    """A host's page template.

    Each class lists its `roles` in page order and sets `is_steady` if it does not repeat like a
    list item.
    """

    def __init__(
        self, classes: Sequence[dict] | None, main_slots: Sequence[int] | None = None
    ):
        self._classes = [entry["roles"] for entry in classes or ()]
        self._is_steady = {
            role: c["is_steady"] for c in classes or () for role in c["roles"]
        }
        self._place = {
            role: (class_index, rank)
            for class_index, roles in enumerate(self._classes)
            for rank, role in enumerate(roles)
        }
        self._main_rank = {key: rank for rank, key in enumerate(main_slots or ())}

    def misplaced(self, roles: Sequence[int]) -> Iterator[int]:
        """Yield the roles on a page that violate their class's order or the nesting of two classes.

        Two classes nest if an occurrence of one lies entirely between two consecutive tokens of
        the other, so the open occurrences form a stack.
        """
        open_class_ranks: dict[int, int] = {}
        for role in roles:
            if role not in self._place:
                continue
            class_index, rank = self._place[role]
            if rank and rank <= open_class_ranks.get(class_index, rank):
                yield role
                continue
            while class_index in open_class_ranks:
                open_class_ranks.popitem()
            if rank < len(self._classes[class_index]) - 1:
                open_class_ranks[class_index] = rank

    def slots(
        self, roles: Sequence[int], kinds: Sequence[int], sizes: Sequence[int]
    ) -> list[Slot]:
        """Build the page's nested slots. A non-template container gets a slot if it occurs once."""
        role_counts = Counter(roles)
        bare_box_counts = Counter()
        slots = [Slot(0, 0, len(roles))]
        stack = [(slots[0], 1.0, False, 0)]
        for position, (role, kind, size) in enumerate(zip(roles, kinds, sizes)):
            slot, multiplier, owns_slot, depth = stack[-1]
            child_depth = depth and depth + 1
            if kind >= TEXT:
                if role not in self._place:
                    slot.bonus = _UNDER_HEADLINE if kind == HEADLINE else slot.bonus
                    slot.weight += size * multiplier * slot.bonus
                    if depth:
                        slot.listed[position] = depth
            elif kind == CLOSE:
                slot.end = position if owns_slot else slot.end
                stack.pop()
            elif kind == OPEN:
                stack.append((slot, multiplier, False, child_depth))
            elif self._is_steady.get(role, role_counts[role] == 1):
                bare_box_counts[role] += kind == BARE_BOX
                key = role + bare_box_counts[role]
                is_known = role in self._place
                slots.append(
                    Slot(key, position, position, is_known, slot.article, slot.bonus)
                )
                if kind == ARTICLE:
                    slots[-1].article, multiplier = slots[-1], multiplier * _IN_ARTICLE
                stack.append((slots[-1], multiplier, True, child_depth))
            else:
                child_depth = child_depth or int(kind in (ARTICLE, NAMED_BOX))
                stack.append((slot, multiplier * _IN_REPEATED_BOX, False, child_depth))
        return slots

    def main_text(self, tokens: Sequence[Token]) -> str:
        """Extract the article's text blocks in page order, excluding boilerplate and comments.

        The article is the smallest container enclosing all main slots and their headline, or the
        `<article>` element around that container if there is one.
        """
        roles, kinds, texts = zip(*tokens) if tokens else ((), (), ())
        slots = self.slots(roles, kinds, list(map(len, texts)))
        main_slots = self._main_of(slots)
        main_positions = _token_positions(main_slots)
        content_blocks = [
            i
            for i, kind in enumerate(kinds)
            if kind >= TEXT and roles[i] not in self._place
        ]
        main_blocks = [i for i in content_blocks if i in main_positions]
        if not main_blocks:
            return ""
        if all(kinds[i] != HEADLINE for i in main_blocks):
            main_blocks = [
                i for i in content_blocks if i < main_blocks[0] and kinds[i] == HEADLINE
            ][-1:] + main_blocks
        container = next(
            s
            for s in reversed(slots)
            if s.start <= main_blocks[0] and main_blocks[-1] < s.end
        )
        article_positions = _token_positions([container]) - _find_comment_blocks(
            slots, main_slots
        )
        return "\n".join(texts[i] for i in content_blocks if i in article_positions)

    def _main_of(self, slots: Sequence[Slot]) -> list[Slot]:
        """Return the page's main content slots, highest ranked first.

        Uses the host's main slots if the page has any, otherwise its highest-weighted slots.
        """
        if main_slots := [slot for slot in slots if slot.key in self._main_rank]:
            return sorted(main_slots, key=lambda slot: self._main_rank[slot.key])
        weight_threshold = MAIN_SLOT_SHARE * max(slot.weight for slot in slots)
        return sorted(
            (s for s in slots if s.weight > weight_threshold),
            key=lambda slot: -slot.weight,
        )


def _token_positions(slots: Sequence[Slot]) -> set[int]:
    """Return the token positions covered by the slots or their enclosing articles.

    Nested spans are visited only once.
    """
    positions, covered_end = set(), 0
    for span in sorted(
        (slot.article or slot for slot in slots), key=lambda slot: slot.start
    ):
        positions.update(range(max(span.start, covered_end), span.end))
        covered_end = max(covered_end, span.end)
    return positions


def _find_comment_blocks(slots: Sequence[Slot], main_slots: Sequence[Slot]) -> set[int]:
    """Return the positions of text blocks in repeated containers after the top-ranked slot.

    Within a main slot, a repeated container's direct text counts as a paragraph, not a comment.
    """
    top_slot_end = max(
        (slot.article or slot).end
        for slot in main_slots
        if slot.key == main_slots[0].key
    )
    main_keys = {slot.key for slot in main_slots}
    return {
        position
        for slot in slots
        for position, depth in slot.listed.items()
        if position > top_slot_end and (depth > 1 or slot.key not in main_keys)
    }
