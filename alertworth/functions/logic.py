"""Three-valued logic over any number of conditions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Node = TypeVar("Node")

# Trees up to this depth compile to plain ANDs and ORs, which allows predicate pushdown.
_MAX_NESTING_DEPTH = 12


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return _reduce_balanced(list(conditions) or [F.lit(True)], operator.and_)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return _reduce_balanced(list(conditions) or [F.lit(False)], operator.or_)


def compile_condition_tree(
    root: Node,
    unpack_node: Callable[[Node], tuple[str, Sequence[Node], bool]],
    compile_leaf: Callable[[Node], Column],
) -> Column:
    """Compile a tree of any depth into a column that is true where the tree is true, and otherwise false or null.

    `unpack_node` returns a node's kind ('and', 'or' or 'leaf'), its children and whether it is negated.
    Spark traverses expressions recursively, so a deep tree must not become a deep expression. Negations
    are pushed down to the leaves, and each heavy path (following the largest children) is flattened into
    one CASE, so nesting depth is logarithmic in the size of the tree.
    """
    stack, preorder = [(root, False)], []
    while stack:
        node, parent_negated = stack.pop()
        kind, children, negated = unpack_node(node)
        preorder.append((node, kind, len(children), negated != parent_negated))
        stack += [(child, negated != parent_negated) for child in reversed(children)]

    subtrees: list[_Subtree] = []
    for node, kind, child_count, negated in reversed(preorder):
        if kind == "leaf":
            subtrees.append(
                _Subtree(~compile_leaf(node) if negated else compile_leaf(node))
            )
        else:
            subtrees.append(
                _Subtree.of(
                    [subtrees.pop() for _ in range(child_count)],
                    needs_all=(kind == "and") != negated,
                )
            )
    return subtrees[0].column()


@dataclass(frozen=True, eq=False)
class _Subtree:
    """A compiled subtree: `exits` holds the ordered CASE WHEN branches and `base` is the ELSE value."""

    base: Column
    exits: tuple[tuple[Column, bool], ...] = ()
    size: int = 1
    depth: int = 0

    @classmethod
    def of(cls, children: list[_Subtree], needs_all: bool) -> _Subtree:
        combine = all_of if needs_all else any_of
        size = 1 + sum(child.size for child in children)
        depth = 1 + max((child.depth for child in children), default=0)
        if depth <= _MAX_NESTING_DEPTH:
            return cls(combine(child.column() for child in children), (), size, depth)
        largest = max(children, key=lambda child: child.size)
        siblings = combine(child.column() for child in children if child is not largest)
        short_circuit = (~is_true(siblings), False) if needs_all else (siblings, True)
        return cls(largest.base, (short_circuit, *largest.exits), size, depth)

    def column(self) -> Column:
        if not self.exits:
            return self.base
        case_expr = F.when(*self.exits[0])
        for condition, value in self.exits[1:]:
            case_expr = case_expr.when(condition, value)
        return case_expr.otherwise(self.base)


def keys_where(conditions: Mapping[object, Column], key_type: str = "string") -> Column:
    """Return an array of the keys whose condition is true, in mapping order.

    `array_compact` would also drop the nulls, but it makes Spark interpret the conditions instead of using codegen.
    """
    candidates = F.array(
        *[F.when(condition, key) for key, condition in conditions.items()]
    )
    return F.array_except(
        candidates.cast(f"array<{key_type}>"), F.array(F.lit(None).cast(key_type))
    )


def _reduce_balanced(
    conditions: Sequence[Column], combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce as a balanced binary tree, so the expression stays shallow even with thousands of conditions."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return combine(
        _reduce_balanced(conditions[:middle], combine),
        _reduce_balanced(conditions[middle:], combine),
    )
