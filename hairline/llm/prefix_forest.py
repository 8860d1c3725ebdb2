"""Build the trie of a sorted range of conversations with union-find, and contract it for the next merge.

A conversation is represented by its *path*: the concatenated digests of its turns. A node's members are contiguous when
sorted by path, so a node is *closed* (final) unless it contains the range's first or last conversation. Open nodes are
passed to the next merge as *stubs*: conversations that also summarize the closed subtrees directly below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

DIGEST_BYTES = 16

# totals[d] is the cumulative size of the first d turns; n_leaves and saved cover the subtrees below the node.
STUB_SCHEMA = (
    "struct<path: binary, totals: array<bigint>, conv_id: bigint, n_convs: bigint, "
    "n_children: bigint, n_leaves: bigint, saved: bigint, may_be_first: boolean>"
)
# An open node's smallest member is not known yet, so the node is referenced by a hash of its path instead.
_NODE_REF_SCHEMA = "struct<conv_id: bigint, key: binary>"
# A closed node and the non-branching chain of nodes above it. Its totals start at the depth of its parent.
BRANCH_SCHEMA = (
    "struct<key: binary, depth: bigint, totals: array<bigint>, conv_id: bigint, n_convs: bigint, "
    f"n_children: bigint, n_leaves: bigint, saved: bigint, parent: {_NODE_REF_SCHEMA}>"
)
ENDING_SCHEMA = (
    f"struct<node: {_NODE_REF_SCHEMA}, depth: bigint, conv_ids: array<bigint>>"
)


@dataclass(slots=True, eq=False)
class TrieNode:
    """A node created from a conversation, a stub or a new branch point. Its counts include only closed children."""

    path: bytes
    totals: list[int]
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    may_be_first: bool = False
    was_stub: bool = False
    is_open: bool = False
    ends: list[int] = field(default_factory=list)
    parent: TrieNode | None = None

    @property
    def depth(self) -> int:
        return len(self.path) // DIGEST_BYTES

    def take(self, other: TrieNode) -> None:
        """Merge in another partial result for the same node, or attach a deeper node as a child."""
        self.is_open |= other.is_open
        if len(other.path) == len(self.path):
            self._count(other, other.n_children, other.n_leaves, other.saved)
            self.may_be_first |= other.may_be_first
            self.was_stub |= other.was_stub
            self.ends += other.ends
            return
        other.parent = self
        if not other.is_open:
            chain_size = other.totals[other.depth] - other.totals[self.depth]
            self._count(
                other,
                1,
                max(other.n_leaves, 1),
                other.saved + (other.n_convs - 1) * chain_size,
            )

    def _count(
        self, other: TrieNode, n_children: int, n_leaves: int, saved: int
    ) -> None:
        if other.n_convs and (not self.n_convs or other.conv_id < self.conv_id):
            self.conv_id = other.conv_id
        self.n_convs += other.n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved

    def as_stub(self) -> tuple:
        return (
            self.path,
            self.totals[: self.depth + 1],
            *self._figures(),
            self.may_be_first,
        )

    def as_branch(self) -> tuple:
        parent_or_self = self.parent or self
        totals = self.totals[parent_or_self.depth : self.depth + 1]
        key = self._key() if self.was_stub else None
        return (
            key,
            self.depth,
            totals,
            *self._figures(),
            self.parent and parent_or_self._name(),
        )

    def as_ending(self) -> tuple:
        return self._name(), self.depth, self.ends

    def _figures(self) -> tuple:
        return self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved

    def _name(self) -> tuple:
        return (None, self._key()) if self.is_open else (self.conv_id, None)

    def _key(self) -> bytes:
        return hashlib.sha256(self.path).digest()[:DIGEST_BYTES]


def _common_prefix_turns(left_path: bytes, right_path: bytes) -> int:
    length = min(len(left_path), len(right_path))
    diff_bits = int.from_bytes(left_path[:length]) ^ int.from_bytes(right_path[:length])
    return (8 * length - diff_bits.bit_length()) // (8 * DIGEST_BYTES)


def build_forest(nodes: list[TrieNode], complete: bool) -> Iterator[TrieNode]:
    """Link nodes sorted by path into a trie and yield its nodes. All nodes are closed if the range is complete.

    Adjacent nodes share an edge whose depth is the length of their common prefix. Edges are processed deepest first.
    Each unions two components under a node at that depth, which is created unless the left component already has one.
    """
    if complete:
        nodes = [TrieNode(b"", [0]), *nodes]
    else:
        first = next(node for node in nodes if node.may_be_first)
        for node in nodes:
            node.may_be_first = node is first
        first.is_open = nodes[-1].is_open = True
    parents = list(range(len(nodes)))
    subtree_roots = list(nodes)
    new_nodes = []

    def find(index: int) -> int:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    depths = [
        _common_prefix_turns(prev.path, curr.path) for prev, curr in pairwise(nodes)
    ]
    for edge in sorted(range(len(depths)), key=depths.__getitem__, reverse=True):
        left, right = find(edge), find(edge + 1)
        if (child := subtree_roots[left]).depth > depths[edge]:
            subtree_roots[left] = TrieNode(
                child.path[: depths[edge] * DIGEST_BYTES], child.totals
            )
            subtree_roots[left].take(child)
            new_nodes.append(subtree_roots[left])
        subtree_roots[left].take(subtree_roots[right])
        parents[right] = left
    return (
        node for node in (*nodes, *new_nodes) if node.parent or node is subtree_roots[0]
    )
