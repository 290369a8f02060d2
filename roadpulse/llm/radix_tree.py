"""An adaptive radix tree over byte keys.

Inner nodes hold their children in the smallest of four layouts that fits (4, 16, 48 or 256) and grow into the next one;
runs of bytes without a branch are kept in one node.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class SortedChildren:
    """Up to 4, then up to 16 children beside their sorted bytes."""

    __slots__ = ("labels", "nodes", "room")

    def __init__(self) -> None:
        self.labels, self.nodes, self.room = bytearray(), [], 4

    def get(self, label: int):
        at = self.labels.find(label)
        return None if at < 0 else self.nodes[at]

    def put(self, label: int, node: Node):
        at = bisect_left(self.labels, label)
        if at < len(self.labels) and self.labels[at] == label:
            self.nodes[at] = node
            return self
        if len(self.labels) == self.room:
            if self.room == 16:
                return IndexedChildren(self).put(label, node)
            self.room = 16
        self.labels.insert(at, label)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.labels, self.nodes)


class IndexedChildren:
    """Up to 48 children, found through a table of 256 one-byte positions; position 0 means none."""

    __slots__ = ("places", "nodes")

    def __init__(self, smaller: SortedChildren) -> None:
        self.places, self.nodes = bytearray(256), [None]
        for label, node in smaller.items():
            self.put(label, node)

    def get(self, label: int):
        return self.nodes[self.places[label]]

    def put(self, label: int, node: Node):
        if self.places[label]:
            self.nodes[self.places[label]] = node
            return self
        if len(self.nodes) > 48:
            return DirectChildren(self).put(label, node)
        self.places[label] = len(self.nodes)
        self.nodes.append(node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((label, self.nodes[place]) for label, place in enumerate(self.places) if place)


class DirectChildren:
    """One slot for each of the 256 bytes."""

    __slots__ = ("nodes",)

    def __init__(self, smaller: IndexedChildren) -> None:
        self.nodes = [smaller.get(label) for label in range(256)]

    def get(self, label: int):
        return self.nodes[label]

    def put(self, label: int, node: Node):
        self.nodes[label] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((label, node) for label, node in enumerate(self.nodes) if node is not None)


class Node:
    """``path`` is the run of bytes that leads to the node after its parent's label; ``values`` belong to the key that ends here."""

    __slots__ = ("path", "children", "values")

    def __init__(self, path: bytes) -> None:
        self.path, self.children, self.values = path, None, []

    def child(self, label: int):
        return None if self.children is None else self.children.get(label)

    def attach(self, label: int, node: Node) -> None:
        self.children = (self.children or SortedChildren()).put(label, node)


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        """Add ``value`` to those of ``key``; keys may be prefixes of each other."""
        node, parent, label, at = self.root, None, 0, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                shared = next((i for i, (a, b) in enumerate(zip(path, key[at : at + len(path)])) if a != b), len(key) - at)
                branch = Node(path[:shared])
                node.path = path[shared + 1 :]
                branch.attach(path[shared], node)
                parent.attach(label, branch)
                node, path = branch, branch.path
            at += len(path)
            if at == len(key):
                node.values.append(value)
                return
            parent, label, at = node, key[at], at + 1
            node = parent.child(label)
            if node is None:
                node = Node(key[at:])
                node.values.append(value)
                parent.attach(label, node)
                return
