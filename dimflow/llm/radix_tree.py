"""An adaptive radix tree over byte strings, of which one may begin another."""

from __future__ import annotations

from collections.abc import Iterator


def first_difference(a: bytes, b: bytes, start: int, end: int) -> int:
    """First place from ``start`` on where ``a`` and ``b`` differ, at most ``end`` or the end of ``b``."""
    end = min(end, len(b))
    if a[start:end] == b[start:end]:
        return end
    while end - start > 1:  # they agree before start and differ before end
        half = (start + end) // 2
        if a[start:half] == b[start:half]:
            start = half
        else:
            end = half
    return start


class Node:
    """A place in the tree, after the first ``end`` bytes of ``key``.

    The bytes between two nodes are not stored; any key that passes through
    the lower one holds them. The next bytes lead to children in one of three
    layouts: sorted keys up to 16, then an index of places up to 48, then one
    place per byte.
    """

    __slots__ = ("key", "end", "value", "index", "nodes")

    def __init__(self, key: bytes, end: int, value=None):
        self.key, self.end, self.value = key, end, value
        self.index: bytearray | None = bytearray()
        self.nodes: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.nodes[byte]
        if len(self.nodes) > 16:
            return self.nodes[self.index[byte] - 1] if self.index[byte] else None
        at = self.index.find(byte)
        return self.nodes[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        if self.index is None:
            self.nodes[byte] = node
        elif len(self.nodes) < 16:
            at = sum(b < byte for b in self.index)
            self.index.insert(at, byte)
            self.nodes.insert(at, node)
        elif len(self.nodes) < 48:
            if len(self.nodes) == 16:
                places = bytearray(256)
                for at, b in enumerate(self.index):
                    places[b] = at + 1
                self.index = places
            self.nodes.append(node)
            self.index[byte] = len(self.nodes)
        else:
            self.nodes = [self.nodes[at - 1] if at else None for at in self.index]
            self.nodes[byte] = node
            self.index = None

    def children(self) -> Iterator[Node]:
        """The children in the order of their bytes."""
        if self.index is None:
            return (n for n in self.nodes if n is not None)
        if len(self.nodes) > 16:
            return (self.nodes[at - 1] for at in self.index if at)
        return iter(self.nodes)


def insert(root: Node, key: bytes, value) -> None:
    """Put ``value`` at ``key``; ``root`` is a node at the end of an empty key."""
    node, start = root, 0
    while True:
        same = first_difference(node.key, key, start, node.end)
        if same < node.end:  # the key leaves between two nodes, or ends there
            lower = Node(node.key, node.end, node.value)
            lower.index, lower.nodes = node.index, node.nodes
            node.end, node.value, node.index, node.nodes = same, None, bytearray(), []
            node.add(node.key[same], lower)
        if node.end == len(key):
            node.value = value
            return
        below = node.child(key[node.end])
        if below is None:
            node.add(key[node.end], Node(key, len(key), value))
            return
        node, start = below, node.end + 1


def nodes_towards(root: Node, key: bytes) -> set[int]:
    """Identities of the nodes on the way to a key that is in the tree."""
    node, out = root, {id(root)}
    while node.end < len(key):
        node = node.child(key[node.end])
        out.add(id(node))
    return out
