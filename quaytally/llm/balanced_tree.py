"""An AVL tree that supports popping the ceiling key: the smallest key at or above a bound."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    """A sorted multiset of comparable keys with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest path from the root."""
        return _height(self._root)

    def add(self, key: Any) -> None:
        """Insert a key. Duplicates are allowed."""
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: Any) -> Any | None:
        """Remove and return the smallest key >= `lower_bound`, or None if there is none."""
        ceiling, self._root = _pop_ceiling(self._root, lower_bound)
        return ceiling


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, lower_bound: Any
) -> tuple[Any | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        ceiling, right = _pop_ceiling(node.right, lower_bound)
        return ceiling, _rebalance(node.left, node.key, right)
    ceiling, left = _pop_ceiling(node.left, lower_bound)
    if ceiling is not None:
        return ceiling, _rebalance(left, node.key, node.right)
    successor, right = _pop_ceiling(node.right, lower_bound)
    return node.key, left if successor is None else _rebalance(left, successor, right)


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Build a balanced node from two subtrees whose heights differ by at most two."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) < _height(left.right):
            left = _rotate_left(left.left, left.key, left.right)
        return _rotate_right(left, key, right)
    if _height(right) > _height(left) + 1:
        if _height(right.right) < _height(right.left):
            right = _rotate_right(right.left, right.key, right.right)
        return _rotate_left(left, key, right)
    return _make_node(left, key, right)


def _rotate_left(left: _Node | None, key: Any, right: _Node) -> _Node:
    return _make_node(_make_node(left, key, right.left), right.key, right.right)


def _rotate_right(left: _Node, key: Any, right: _Node | None) -> _Node:
    return _make_node(left.left, left.key, _make_node(left.right, key, right))


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
