"""Export the top levels of a decision tree as a node table, decision rules or indented text."""

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, rint, when

from reelsift.operators.trees.model import Trees
from reelsift.runtime import collect_bounded, create_local_table

MAX_RULE_CONDITIONS = 6


def ceil_to_display_precision(value: Column) -> Column:
    """Round a feature up to two decimals, the precision used to display rules.

    Rounding up preserves `value <= threshold` for any two-decimal threshold, so the displayed
    conditions of a tree trained on rounded features select exactly the rows counted in training.
    """
    rounded = rint(value * 100)
    return when(rounded / 100 < value, rounded + 1).otherwise(rounded) / 100


def get_top_nodes(tree: Trees, max_depth: int = 4) -> DataFrame:
    """Return the nodes down to `max_depth`; `truncated` flags those whose children are omitted."""
    include_split = col("depth") < max_depth
    purity = aggregate(
        "class_counts", lit(0.0), lambda acc, count: acc + F.pow(count / col("rows"), 2)
    )
    return tree.nodes.filter((col("depth") <= max_depth) & (col("rows") > 0)).select(
        "node_id",
        "depth",
        when(include_split, get(lit(list(tree.feature_names)), "feature")).alias(
            "feature"
        ),
        when(include_split, col("threshold")).alias("threshold"),
        "rows",
        "class_counts",
        (1 - purity).alias("impurity"),
        tree.prediction().alias("prediction"),
        (col("feature").isNotNull() & ~include_split).alias("truncated"),
    )


class TreeOutline:
    """Root-to-leaf decision paths, truncated to a maximum number of conditions."""

    def __init__(self, tree: Trees, conditions: int = MAX_RULE_CONDITIONS):
        self._spark = tree.nodes.sparkSession
        top_nodes = collect_bounded(
            get_top_nodes(tree, conditions), 2 ** (conditions + 1), "nodes"
        )
        self._nodes = {node.node_id: node for node in top_nodes}

    def _walk(
        self, node_id: int = 1, path: tuple[str, ...] = ()
    ) -> Iterator[tuple[Row, tuple]]:
        """Yield each node and its decision path in preorder, visiting `<=` branches first."""
        node = self._nodes.get(node_id)
        if node is None:
            return
        yield node, path
        if node.feature is not None:
            threshold = math.floor(round(node.threshold * 100, 4)) / 100
            for child_id, op in ((2 * node_id, "<="), (2 * node_id + 1, ">")):
                yield from self._walk(
                    child_id, (*path, f"{node.feature} {op} {threshold:.2f}")
                )

    def rules(self) -> DataFrame:
        """Return one rule per path, with counts of training `rows` and `correct` predictions."""
        leaf_paths = [
            (node, path) for node, path in self._walk() if node.feature is None
        ]
        return create_local_table(
            self._spark,
            [
                (
                    rule_no,
                    path,
                    node.truncated,
                    node.rows,
                    node.prediction,
                    max(node.class_counts),
                )
                for rule_no, (node, path) in enumerate(leaf_paths, start=1)
            ],
            "rule_no int, conditions array<string>, truncated boolean, rows bigint, "
            "prediction bigint, correct bigint",
        )

    def lines(self, class_names: Mapping[int, str]) -> list[str]:
        """Format the rules as lines of indented text."""
        lines = []
        for node, path in self._walk():
            if path:
                lines.append("    " * (len(path) - 1) + f"if {path[-1]}:")
            if node.feature is None:
                stats = f"{max(node.class_counts)} of {node.rows}"
                note = ", splits further" if node.truncated else ""
                lines.append(
                    "    " * len(path)
                    + f"{class_names[node.prediction]} ({stats}){note}"
                )
        return lines
