"""Wrapper induction: union-free regular expressions over tags and text, generalized by alignment.

The method follows Crescenzi et al., "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (2001).
Each page starts as an expression that matches only itself. Aligning two expressions resolves each mismatch: differing
text becomes a slot, a sequence found on only one side becomes optional, and consecutive repeats become a repeated node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT = "#text"
MAX_GROUP_PARTS = 4


@dataclass(slots=True)
class WrapperNode:
    """A text node, an element with its children, or a sibling group. Nodes align only if their ``key`` is equal.

    ``constant`` is the text hash if the text never varied, or None for a slot. ``pages`` counts the pages containing
    the node, and ``chars`` and ``link_chars`` are its character totals across them. ``story`` is the article hash if
    all those pages contain the same article, otherwise None. In a single-page expression, ``blocks`` holds the
    indices of the text blocks that the node matches.
    """

    key: str
    parts: list[WrapperNode] = field(default_factory=list)
    constant: int | None = None
    chars: int = 0
    link_chars: int = 0
    pages: int = 1
    optional: bool = False
    repeated: bool = False
    story: int | None = None
    blocks: list[int] | None = None

    def __str__(self) -> str:
        inner = " ".join(map(str, self.parts))
        if self.key == TEXT:
            body = "SLOT" if self.constant is None else "TEXT"
        else:
            body = f"({inner})" if self.is_group() else f"{self.key}[{inner}]"
        return body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]

    def is_group(self) -> bool:
        """Return whether this node is a sibling group."""
        return self.key[0] == "("

    def shape(self) -> str:
        """Return a structural signature that is equal for expressions that align with no tag mismatches."""
        return f"{self.key}[{' '.join([child.shape() for child in self.parts])}]"

    def size(self) -> int:
        """Return the number of nodes in this subtree, including this node."""
        return 1 + sum(child.size() for child in self.parts)

    def credit(self, article_hash: int) -> None:
        """Set the page's article hash on this node and all its descendants."""
        self.story = article_hash
        for child in self.parts:
            child.credit(article_hash)

    def as_lists(self) -> list:
        """Serialize to JSON-compatible nested lists, omitting ``blocks``."""
        values = [
            self.constant,
            self.chars,
            self.link_chars,
            self.pages,
            int(self.optional),
            int(self.repeated),
        ]
        return [
            self.key,
            [child.as_lists() for child in self.parts],
            *values,
            self.story,
        ]

    @classmethod
    def from_lists(cls, serialized: list) -> WrapperNode:
        """Deserialize the output of :meth:`as_lists`."""
        key, children, *values = serialized
        return cls(key, [cls.from_lists(child) for child in children], *values)


def collapse_repeats(nodes: list[WrapperNode]) -> list[WrapperNode]:
    """Collapse consecutive repeats of a sibling sequence into a single repeated node."""
    nodes = _collapse_runs(nodes)
    for width in range(2, min(MAX_GROUP_PARTS, len(nodes) // 2) + 1):
        keys = tuple(node.key for node in nodes)
        windows = (keys[i : i + 2 * width] for i in range(len(keys) - 2 * width + 1))
        nodes = _group_siblings(
            nodes,
            {window[:width] for window in windows if window[:width] == window[width:]},
        )
    return nodes


def generalize(
    ours: WrapperNode, theirs: WrapperNode, same_pages: bool = False
) -> WrapperNode:
    """Generalize ``ours`` in place to also cover ``theirs``, and return it. ``theirs`` must not be reused."""
    ours.pages = (
        max(ours.pages, theirs.pages) if same_pages else ours.pages + theirs.pages
    )
    ours.optional |= theirs.optional
    ours.repeated |= theirs.repeated
    ours.story = ours.story if ours.story == theirs.story else None
    if ours.key == TEXT:
        ours.constant = ours.constant if ours.constant == theirs.constant else None
        ours.chars += theirs.chars
        ours.link_chars += theirs.link_chars
        if same_pages and ours.blocks and theirs.blocks:
            ours.blocks += theirs.blocks
        return ours
    if _keys(ours.parts) != _keys(theirs.parts):
        signatures = _group_signatures(ours.parts + theirs.parts)
        ours.parts, theirs.parts = _group_siblings(
            ours.parts, signatures
        ), _group_siblings(theirs.parts, signatures)
    merged = []
    for left, right in _align_siblings(ours.parts, theirs.parts):
        merged.append(
            generalize(left, right, same_pages) if left and right else left or right
        )
        merged[-1].optional |= not (left and right)
    ours.parts = merged
    return ours


def match_children(
    wrapper: WrapperNode | None, page: WrapperNode
) -> list[tuple[WrapperNode | None, WrapperNode]]:
    """Return a (wrapper node, child) pair for each child of ``page``. The wrapper node is None if unmatched."""
    if wrapper is None:
        return [(None, child) for child in page.parts]
    children = _group_siblings(page.parts, _group_signatures(wrapper.parts))
    return [
        (wrapper_node, child)
        for wrapper_node, child in _align_siblings(wrapper.parts, children)
        if child
    ]


def prune_wrapper(wrapper: WrapperNode, max_nodes: int) -> WrapperNode:
    """Prune the nodes with the lowest page counts in place until at most ``max_nodes`` remain; return the wrapper."""

    def drop_rare_nodes(node: WrapperNode, min_pages: int) -> None:
        node.parts = [
            child for child in node.parts if child.pages >= min_pages or node.is_group()
        ]
        for child in node.parts:
            drop_rare_nodes(child, min_pages)

    min_pages = 1
    while wrapper.size() > max_nodes:
        min_pages *= 2
        drop_rare_nodes(wrapper, min_pages)
    return wrapper


def _keys(nodes: list[WrapperNode]) -> list[str]:
    return [node.key for node in nodes]


def _group_signatures(nodes: list[WrapperNode]) -> set[tuple[str, ...]]:
    return {tuple(_keys(node.parts)) for node in nodes if node.is_group()}


def _collapse_runs(nodes: list[WrapperNode]) -> list[WrapperNode]:
    collapsed = nodes[:1]
    for node in nodes[1:]:
        if node.key == collapsed[-1].key:
            generalize(collapsed[-1], node, same_pages=True).repeated = True
        else:
            collapsed.append(node)
    return collapsed


def _group_siblings(
    nodes: list[WrapperNode], signatures: set[tuple[str, ...]]
) -> list[WrapperNode]:
    """Group sibling sequences whose keys match one of ``signatures``, then collapse consecutive repeats."""
    if not signatures:
        return nodes
    keys, grouped, i = tuple(_keys(nodes)), [], 0
    while i < len(nodes):
        candidates = (keys[i : i + width] for width in range(2, MAX_GROUP_PARTS + 1))
        signature = next(
            (candidate for candidate in candidates if candidate in signatures), None
        )
        members = nodes[i : i + (len(signature) if signature else 1)]
        page_count = max(member.pages for member in members)
        optional = all(member.optional for member in members)
        grouped.append(
            WrapperNode(
                f"({' '.join(signature)})", members, pages=page_count, optional=optional
            )
            if signature
            else members[0]
        )
        i += len(members)
    return _collapse_runs(grouped)


def _align_siblings(
    ours: list[WrapperNode], theirs: list[WrapperNode]
) -> Iterator[tuple[WrapperNode | None, WrapperNode | None]]:
    """Align two sibling lists by key. On a mismatch, skip a node on the side that is closer to its next match."""
    our_keys, their_keys = _keys(ours), _keys(theirs)
    if our_keys == their_keys:
        yield from zip(ours, theirs)
        return
    remaining_keys = iter(our_keys)
    is_subsequence = all(key in remaining_keys for key in their_keys)
    left = right = 0
    while left < len(ours) and right < len(theirs):
        our_key = our_keys[left]
        their_key = their_keys[right]
        if our_key == their_key:
            yield ours[left], theirs[right]
            left, right = left + 1, right + 1
        elif is_subsequence or _distance_to_key(
            our_keys, left, their_key
        ) <= _distance_to_key(their_keys, right, our_key):
            yield ours[left], None
            left += 1
        else:
            yield None, theirs[right]
            right += 1
    yield from ((node, None) for node in ours[left:])
    yield from ((None, node) for node in theirs[right:])


def _distance_to_key(keys: list[str], start: int, target_key: str) -> float:
    try:
        return keys.index(target_key, start) - start
    except ValueError:
        return float("inf")
