"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, 2013).

Each node branches on one byte and uses the smallest of four layouts that fits its children. Non-branching paths
are compressed, so a long unique suffix costs no more than a short one.
"""

from bisect import bisect_left
from collections.abc import Iterator


class Listed:
    """Node4/Node16 layout: up to 4 or 16 children, stored parallel to a sorted array of their key bytes."""

    __slots__ = ("capacity", "_bytes", "_nodes")

    def __init__(self, capacity: int = 4) -> None:
        self.capacity = capacity
        self._bytes = bytearray()
        self._nodes = []

    def __len__(self) -> int:
        return len(self._nodes)

    def get(self, byte: int) -> "Node | None":
        slot = self._bytes.find(byte)
        return self._nodes[slot] if slot >= 0 else None

    def add(self, byte: int, node: "Node") -> None:
        slot = bisect_left(self._bytes, byte)
        self._bytes.insert(slot, byte)
        self._nodes.insert(slot, node)

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return zip(self._bytes, self._nodes, strict=True)

    def larger(self) -> "Listed | Indexed":
        return Listed(16) if self.capacity < 16 else Node48()


class Node48:
    """Node48 layout: up to 48 children, looked up through an index of 256 one-byte slots."""

    __slots__ = ("_slots", "_nodes")
    capacity = 48

    def __init__(self) -> None:
        self._slots, self._nodes = bytearray(256), [None]

    def __len__(self) -> int:
        return len(self._nodes) - 1

    def get(self, byte: int) -> "Node | None":
        return self._nodes[self._slots[byte]]

    def add(self, byte: int, node: "Node") -> None:
        self._slots[byte] = len(self._nodes)
        self._nodes.append(node)

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return (
            (byte, self._nodes[slot]) for byte, slot in enumerate(self._slots) if slot
        )

    def larger(self) -> "Direct":
        return Direct()


class Direct:
    """Node256 layout: up to 256 children, indexed directly by key byte."""

    __slots__ = ("_nodes", "_size")
    capacity = 256

    def __init__(self) -> None:
        self._nodes, self._size = [None] * 256, 0

    def __len__(self) -> int:
        return self._size

    def get(self, byte: int) -> "Node | None":
        return self._nodes[byte]

    def add(self, byte: int, node: "Node") -> None:
        self._nodes[byte] = node
        self._size += 1

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return (
            (byte, node) for byte, node in enumerate(self._nodes) if node is not None
        )


class Node:
    """The subtree of keys with prefix `key[:depth]`. `value` is the value of the key ending at this node, or None."""

    __slots__ = ("key", "depth", "value", "layout")

    def __init__(self, key: bytes, depth: int, value: object = None) -> None:
        self.key = key
        self.depth = depth
        self.value = value
        self.layout: Listed | Node48 | Direct | None = None

    @property
    def children(self) -> list["Node"]:
        """The child nodes in ascending key order."""
        return [child for _, child in self.layout.items()] if self.layout else []

    def adopt(self, child: "Node") -> None:
        if self.layout is None:
            self.layout = Listed()
        elif len(self.layout) == self.layout.capacity:
            old_layout, self.layout = self.layout, self.layout.larger()
            for byte, sibling in old_layout.items():
                self.layout.add(byte, sibling)
        self.layout.add(child.key[self.depth], child)

    def split(self, depth: int) -> None:
        """Split this node's compressed path at `depth`, moving its value and children to a new child node."""
        child = Node(self.key, self.depth, self.value)
        child.layout = self.layout
        self.depth, self.value, self.layout = depth, None, None
        self.adopt(child)


class RadixTree:
    """A map from byte strings to non-None values. A key may be empty or a prefix of another key."""

    def __init__(self) -> None:
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value: object) -> None:
        node = self.root
        while node.depth < len(key):
            child = node.layout.get(key[node.depth]) if node.layout else None
            if child is None:
                child = Node(key, len(key))
                node.adopt(child)
            else:
                edge = slice(node.depth, child.depth)
                if (
                    match_depth := node.depth
                    + common_prefix_length(key[edge], child.key[edge])
                ) < child.depth:
                    child.split(match_depth)
            node = child
        node.value = value

    def bottom_up(self) -> Iterator[tuple[Node, int]]:
        """Iterate over (node, parent depth) in post-order, with children in key order. The root's parent depth is -1."""
        stack, top_down = [(self.root, -1)], []
        while stack:
            node, _ = entry = stack.pop()
            top_down.append(entry)
            stack.extend((child, node.depth) for child in node.children)
        return reversed(top_down)


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length], "big") ^ int.from_bytes(
        right[:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8
