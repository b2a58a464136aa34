"""A double-array trie (Aoe 1989) over byte strings."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

NO_VALUE = -1


class DoubleArrayTrie:
    """Trie in which node `n` has child `base[n] + b` for byte `b` if `check[base[n] + b] == n`."""

    def __init__(self, values: Mapping[bytes, int]) -> None:
        children = defaultdict(set)
        for key in values:
            for length, byte in enumerate(key):
                children[key[:length]].add(byte)
        bases = _assign_bases(children)
        size = max(bases.values(), default=0) + 256
        self.base = [0] * size
        self.check = [-1] * size
        self.value = [NO_VALUE] * size
        stack = [(b"", 0)]
        while stack:
            prefix, node = stack.pop()
            self.base[node], self.value[node] = bases.get(prefix, 0), values.get(
                prefix, NO_VALUE
            )
            for byte in children.get(prefix, ()):
                self.check[self.base[node] + byte] = node
                stack.append((prefix + bytes([byte]), self.base[node] + byte))

    def matches(self, text: bytes, start: int) -> Iterator[tuple[int, int]]:
        """Yield `(end, value)` for every key that is a prefix of `text[start:]`, shortest first."""
        base = self.base
        check = self.check
        value = self.value
        node = 0
        for position in range(start, len(text)):
            child = base[node] + text[position]
            if check[child] != node:
                return
            node = child
            if value[node] != NO_VALUE:
                yield position + 1, value[node]


def _assign_bases(children: Mapping[bytes, set[int]]) -> dict[bytes, int]:
    """Find a base offset for each node at which all of its child slots are free.

    Nodes are placed in descending order of child count, so smaller nodes fill the remaining gaps.
    """
    occupied = bytearray(b"\1")
    bases = {}
    cursors = defaultdict(int)
    for prefix in sorted(children, key=lambda prefix: -len(children[prefix])):
        labels = sorted(children[prefix])
        slot = max(cursors[len(labels)], labels[0])
        while True:
            occupied.extend(bytes(max(slot + 1024 - len(occupied), 0)))
            base = slot - labels[0]
            if not any(occupied[base + label] for label in labels):
                break
            slot = occupied.find(0, slot + 1)
        for label in labels:
            occupied[base + label] = 1
        bases[prefix], cursors[len(labels)] = base, slot
    return bases
