"""Column expressions for tag lists and itemsets, both sorted arrays of distinct strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    exists,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    when,
)

from reelsift.functions.columns import map_values

MASK_BITS = 63
# Match each comma-separated tag from its first to its last non-whitespace character.
_TAG_BOUNDARY_CHAR = r"[^,\p{IsWhite_Space}]"
_TAG_PATTERN = f"{_TAG_BOUNDARY_CHAR}(?:[^,]*{_TAG_BOUNDARY_CHAR})?"


def split_tags(text: Column) -> Column:
    """Split on commas into sorted, distinct, non-empty tags, trimming Unicode whitespace."""
    return sort_array(array_distinct(regexp_extract_all(text, lit(_TAG_PATTERN), 0)))


def tag_mask(tags: Column, vocabulary: Sequence[str]) -> Column:
    """Encode `tags` as a bitmask where bit i is set if `vocabulary[i]` is present.

    The vocabulary may contain at most `MASK_BITS` tags.
    """
    bits = {tag: 1 << index for index, tag in enumerate(vocabulary)}
    zero = lit(0).cast("bigint")
    return aggregate(
        tags,
        zero,
        lambda mask, tag: mask.bitwiseOR(coalesce(map_values(tag, bits), zero)),
    )


def format_itemset(items: Column) -> Column:
    """Format items as a comma-separated string, sorted by code point."""
    return array_join(sort_array(items), ", ")


def filter_items_by_prefix(items: Column, prefix: str) -> Column:
    """Return the items that start with `prefix`."""
    return F.filter(items, lambda item: item.startswith(prefix))


def has_item_with_prefix(items: Column, prefix: str) -> Column:
    """Check whether any item starts with `prefix`."""
    return exists(items, lambda item: item.startswith(prefix))


def is_single_item_with_prefix(items: Column, prefix: str) -> Column:
    """Check whether the itemset consists of a single item that starts with `prefix`."""
    return (size(items) == 1) & has_item_with_prefix(items, prefix)


def strip_prefix(item: Column, prefix: str) -> Column:
    """Remove `prefix` from an item if present, e.g. `genre_Drama` becomes `Drama`."""
    return when(item.startswith(prefix), substr(item, lit(len(prefix) + 1))).otherwise(
        item
    )
