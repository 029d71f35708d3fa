"""Gini decision trees and forests with nodes stored in a Spark table.

MLlib holds a fitted tree in one process, merges leaves that predict the same class and has no
minimum node size for splitting. A full-depth tree has about as many nodes as training rows, so this
package keeps it distributed and implements importances, pruning and rules as node table queries.
"""

from reelsift.operators.trees.growth import TreeSpec
from reelsift.operators.trees.model import Trees
from reelsift.operators.trees.training import grow_trees

__all__ = ["TreeSpec", "Trees", "grow_trees"]
