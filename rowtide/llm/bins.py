"""Balanced tree of open bins, ordered by remaining capacity for best-fit bin packing."""

from dataclasses import dataclass
from random import Random


@dataclass(slots=True)
class Bin:
    """A bin with remaining capacity ``room`` and a bitmask ``barred`` of item kinds it rejects."""

    number: int
    room: int
    barred: int = 0


@dataclass(slots=True)
class _Node:
    bin: Bin
    key: tuple[int, int]
    priority: float
    # Bitmask of the kinds rejected by every bin in this subtree, used to prune searches.
    all_bar: int
    left: "_Node | None" = None
    right: "_Node | None" = None

    def with_children(self, left: "_Node | None", right: "_Node | None") -> "_Node":
        self.left, self.right = left, right
        children_mask = (left.all_bar if left else -1) & (
            right.all_bar if right else -1
        )
        self.all_bar = self.bin.barred & children_mask
        return self


class OpenBins:
    """A treap of bins. The tree structure is randomized, but results depend only on the bins."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._chance = Random(0)

    def add(self, bin: Bin) -> None:
        node = _Node(bin, (bin.room, bin.number), self._chance.random(), bin.barred)
        self._root = _insert(self._root, node)

    def take_tightest(self, size: int, kinds: int = 0) -> Bin | None:
        """Pop the best-fit bin for ``size`` that accepts all ``kinds``, preferring the oldest on ties."""
        self._root, best_fit = _pop_best_fit(self._root, size, kinds)
        return best_fit


def _insert(node: _Node | None, new_node: _Node) -> _Node:
    if node is None or new_node.priority > node.priority:
        return new_node.with_children(*_split(node, new_node.key))
    if new_node.key < node.key:
        return node.with_children(_insert(node.left, new_node), node.right)
    return node.with_children(node.left, _insert(node.right, new_node))


def _pop_best_fit(
    node: _Node | None, size: int, kinds: int
) -> tuple[_Node | None, Bin | None]:
    if node is None or node.all_bar & kinds:
        return node, None
    if node.bin.room >= size:
        left, best_fit = _pop_best_fit(node.left, size, kinds)
        if best_fit:
            return node.with_children(left, node.right), best_fit
        if not node.bin.barred & kinds:
            return _merge(node.left, node.right), node.bin
    right, best_fit = _pop_best_fit(node.right, size, kinds)
    return (node.with_children(node.left, right) if best_fit else node), best_fit


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        left, right = _split(node.right, key)
        return node.with_children(node.left, left), right
    left, right = _split(node.left, key)
    return left, node.with_children(right, node.right)


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        return left.with_children(left.left, _merge(left.right, right))
    return right.with_children(_merge(left, right.left), right.right)
