"""Wrapper induction: union-free regular expressions over the block tags of a site's pages (Crescenzi et al., 2001).

A parsed page is a wrapper that matches only itself. Aligning it with another page generalises it at each mismatch:
differing texts become a slot, an unmatched item that also occurred shortly before forms a repeated group, and any
other unmatched item becomes optional. Wrappers are aligned with each other in the same way, so they can be learnt
independently on partitions of a site and then merged.
"""

import enum
import heapq
import itertools
import json
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

TEXT, REPEAT, PAGE = "#text", "+", "#page"
# How many items to look ahead for the end of a mismatch, and back for the start of a repetition.
MAX_LOOKAHEAD_ITEMS = 32
# Each slot keeps its smallest text hashes (bottom-k sampling), which gives a uniform sample of its distinct texts.
SAMPLED_TEXTS = 8
SEVERAL_ARTICLES = -1


class Role(enum.Enum):
    """Whether an element's tag or names mark it as article content or boilerplate (``FURNITURE``)."""

    UNKNOWN = enum.auto()
    ARTICLE = enum.auto()
    FURNITURE = enum.auto()


@dataclass(eq=False)
class Node:
    """A wrapper tree node: an element with ordered child ``items``, a text slot, or a repeated group of optional items.

    ``seen`` is the node's occurrence count. A slot also tracks its total (``chars``) and link (``linked``) character
    counts. Its ``texts`` maps each sampled text hash to the only article it appeared in, or to SEVERAL_ARTICLES.
    ``role`` and ``blocks`` (a slot's numbered texts) apply only to the current page and are not serialized.
    """

    label: str
    items: list["Node"] = field(default_factory=list)
    optional: bool = False
    seen: int = 1
    chars: int = 0
    linked: int = 0
    texts: dict[int, int] = field(default_factory=dict)
    role: Role = Role.UNKNOWN
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The label without the names that distinguish elements with the same tag."""
        return self.label.partition(" ")[0]

    def members(self) -> list["Node"]:
        """Return the items of a repeated group, or ``[self]`` for any other node."""
        return self.items if self.label == REPEAT else [self]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for item in self.items:
            yield from item.walk()

    def own_share(self) -> float:
        """Return the fraction of a slot's sampled texts that are unique to one article."""
        return sum(
            article != SEVERAL_ARTICLES for article in self.texts.values()
        ) / len(self.texts)

    def absorb(self, other: "Node") -> None:
        """Merge ``other``, which has the same label, into this node so it matches both. ``other`` is not modified."""
        self.optional |= other.optional
        self.seen += other.seen
        if self.label != TEXT:
            self.items = _align(self.items, other.items)
            return
        self.chars += other.chars
        self.linked += other.linked
        self.blocks += other.blocks
        for text_hash, article in other.texts.items():
            if self.texts.setdefault(text_hash, article) != article:
                self.texts[text_hash] = SEVERAL_ARTICLES
        while len(self.texts) > SAMPLED_TEXTS:
            del self.texts[max(self.texts)]

    def prune(self, max_nodes: int) -> None:
        """Drop the least frequent nodes beyond ``max_nodes``. Pruned sections are classified from each page alone."""
        retained_nodes = set(
            heapq.nlargest(max_nodes - 1, self.walk(), key=lambda node: node.seen)
        )
        for node in self.walk():
            node.items = [item for item in node.items if item in retained_nodes]

    def copy(self) -> "Node":
        """Return a deep copy of this node."""
        stats = (self.optional, self.seen, self.chars, self.linked)
        items = [item.copy() for item in self.items]
        return Node(
            self.label, items, *stats, dict(self.texts), self.role, list(self.blocks)
        )

    def pattern(self) -> str:
        """Render a human-readable expression, with ``#fixed`` for constant text and ``#slot`` for variable text."""
        if self.label == TEXT:
            inner = "#slot" if len(self.texts) > 1 else "#fixed"
        elif self.label == REPEAT:
            return f"({''.join(item.pattern() for item in self.items)}){'*' if self.optional else '+'}"
        else:
            inner = f"<{self.label}>{''.join(item.pattern() for item in self.items)}</{self.tag}>"
        return f"({inner})?" if self.optional else inner

    def to_json(self) -> str:
        """Serialize the wrapper to JSON."""
        return json.dumps(self, default=_serialize_node, separators=(",", ":"))

    @staticmethod
    def from_json(serialized: str) -> "Node":
        """Deserialize a wrapper produced by ``to_json``."""
        return _deserialize_node(json.loads(serialized))


def _serialize_node(node: Node) -> list:
    return [
        node.label,
        node.items,
        node.optional,
        node.seen,
        node.chars,
        node.linked,
        sorted(node.texts.items()),
    ]


def _deserialize_node(serialized: list) -> Node:
    label, items, *stats, texts = serialized
    return Node(label, [_deserialize_node(item) for item in items], *stats, dict(texts))


def _align(own_items: list[Node], other_items: list[Node]) -> list[Node]:
    """Align two sequences into one that matches both, reusing nodes from the first and copying from the second."""
    own_queue = deque(own_items)
    other_queue = deque(other_items)
    aligned = []
    while own_queue or other_queue:
        if (
            own_queue
            and other_queue
            and own_queue[0].label == other_queue[0].label != REPEAT
        ):
            aligned.append(own_queue.popleft())
            aligned[-1].absorb(other_queue.popleft())
            continue
        if own_queue and other_queue and _labels_overlap(own_queue[0], other_queue[0]):
            aligned.append(own_queue.popleft())
            unmatched = other_queue.popleft().copy()
            aligned[-1].optional |= unmatched.optional
        else:
            unmatched = (
                own_queue.popleft()
                if _should_skip_own_item(own_queue, other_queue, aligned)
                else other_queue.popleft().copy()
            )
        lookback = _distance_to_match(unmatched, reversed(aligned))
        if lookback < MAX_LOOKAHEAD_ITEMS:
            _merge_repeated_group(aligned, len(aligned) - 1 - lookback, unmatched)
        else:
            unmatched.optional = True
            aligned.append(unmatched)
    return aligned


def _should_skip_own_item(
    own_queue: deque[Node], other_queue: deque[Node], aligned: list[Node]
) -> bool:
    """Return whether to advance ``own_queue`` on a mismatch: prefer continuing a repetition, then the nearest match."""
    if not own_queue or not other_queue:
        return bool(own_queue)
    for queue in (own_queue, other_queue):
        if aligned and _labels_overlap(queue[0], aligned[-1]):
            return queue is own_queue
    return _distance_to_match(other_queue[0], own_queue) <= _distance_to_match(
        own_queue[0], other_queue
    )


def _merge_repeated_group(aligned: list[Node], start: int, unmatched: Node) -> None:
    """Merge ``aligned[start:]``, its preceding repetitions, and ``unmatched`` into one repeated group, in place."""
    members: dict[str, Node] = {}
    occurrences = [*aligned[start:], unmatched]
    labels = {member.label for item in occurrences for member in item.members()}
    while start and all(
        member.label in labels for member in aligned[start - 1].members()
    ):
        start -= 1
        occurrences.insert(0, aligned[start])
    for item in occurrences:
        for member in item.members():
            if members.setdefault(member.label, member) is not member:
                members[member.label].absorb(member)
    optional = all(item.optional for item in occurrences[:-1])
    seen_count = max(member.seen for member in members.values())
    for member in members.values():
        member.optional = len(members) > 1
    aligned[start:] = [Node(REPEAT, list(members.values()), optional, seen_count)]


def _distance_to_match(item: Node, candidates: Iterable[Node]) -> int:
    for distance, candidate in enumerate(
        itertools.islice(candidates, MAX_LOOKAHEAD_ITEMS)
    ):
        if _labels_overlap(item, candidate):
            return distance
    return MAX_LOOKAHEAD_ITEMS


def _labels_overlap(left: Node, right: Node) -> bool:
    return not {member.label for member in left.members()}.isdisjoint(
        [member.label for member in right.members()]
    )
