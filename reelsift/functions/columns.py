"""Helpers for handling arbitrary column names and building small literal columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain, count
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, lit, map_from_arrays


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names with ",2", ",3", etc., comparing case-insensitively as Spark does."""
    seen, unique_names = set(), []
    for name in names:
        candidates = chain([name], (f"{name},{suffix}" for suffix in count(2)))
        unique_names.append(
            next(alias for alias in candidates if alias.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, map(isnotnull, names))


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single call, regardless of length."""
    return expr("array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")")


def map_values(column: Column, mapping: Mapping) -> Column:
    """Look up each value in a small `mapping`, returning null for missing keys."""
    if not mapping:
        return lit(None)
    keys = lit(list(mapping))
    if all(isinstance(key, int) for key in mapping):
        # Widen the keys, or Spark would downcast the column to their narrower integer type.
        keys = keys.cast("array<bigint>")
    return map_from_arrays(keys, lit(list(mapping.values())))[column]
