"""Tests for column expressions."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelsift.functions import numeric, tags
from reelsift.functions.columns import map_values
from reelsift.runtime import create_local_table


def evaluate_expression(spark, expression, schema, rows):
    df = create_local_table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(expression).collect()]


def test_split_tags_trims_sorts_and_deduplicates(spark):
    expected = {
        "Drama, Drama,,Sci-Fi": ["Drama", "Sci-Fi"],
        "\tMusical ,　Music\n": ["Music", "Musical"],
        "horror,Horror,Coming  of Age": ["Coming  of Age", "Horror", "horror"],
        "a|b,x": ["a|b", "x"],
        " , ": [],
        "": [],
        None: None,
    }
    actual = evaluate_expression(
        spark, tags.split_tags(col("text")), "text string", expected
    )
    assert actual == list(expected.values())


def test_prefix_helpers_match_only_at_start_of_item(spark):
    itemsets = [["genre_A"], ["genre_A", "genre_B"], ["subgenre_A"]]
    items = col("items")
    schema = "items array<string>"
    assert evaluate_expression(
        spark, tags.has_item_with_prefix(items, "genre_"), schema, itemsets
    ) == [1, 1, 0]
    assert evaluate_expression(
        spark, tags.is_single_item_with_prefix(items, "genre_"), schema, itemsets
    ) == [1, 0, 0]
    stripped = tags.strip_prefix(col("item"), "genre_")
    actual = evaluate_expression(
        spark, stripped, "item string", ["genre_genre_A", "subgenre_A"]
    )
    assert actual == ["genre_A", "subgenre_A"]


def test_floor_bucket_rounds_down_positive_and_negative_years(spark):
    actual = evaluate_expression(
        spark, numeric.floor_bucket(col("year")), "year int", [1999, 2000, -1]
    )
    assert actual == [1990, 2000, -10]


def test_rounding_matches_numpy(spark):
    values = [0.125, 1.015, 0.135, -2.675, 1e6 + 0.005]
    actual = evaluate_expression(
        spark, numeric.round_half_even(col("x"), 2), "x double", values
    )
    assert actual == np.round(values, 2).tolist()


def test_min_max_scales_constant_to_zero_and_preserves_null(spark):
    assert evaluate_expression(
        spark, numeric.min_max(col("x"), 3, 3), "x double", [3.0, None]
    ) == [0, None]


def test_fraction_threshold_comparison_is_exact(spark):
    meets_threshold = numeric.fraction_at_least(col("a"), col("b"), 0.07)
    rows = [(7, 100), (7 * 10**16 - 1, 10**18), (7 * 10**16, 10**18)]
    assert evaluate_expression(spark, meets_threshold, "a bigint, b bigint", rows) == [
        True,
        False,
        True,
    ]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    large = 10**12 - 2
    rows = [
        (large, large, large - 1, large + 1),
        (1, 1, 1, 1),
        (large - 1, large + 1, large, large),
        (2, 3, 6, 1),
    ]
    sort_key = numeric.fraction_sort_key(
        numeric.exact_product(col("a"), col("b")),
        numeric.exact_product(col("c"), col("d")),
    )
    keys = evaluate_expression(
        spark, sort_key, "a bigint, b bigint, c bigint, d bigint", rows
    )
    fractions = [Fraction(a * b, c * d) for a, b, c, d in rows]
    assert list(map(sorted(keys).index, keys)) == list(
        map(sorted(fractions).index, fractions)
    )


def test_digamma_matches_known_values(spark):
    actual = evaluate_expression(
        spark, numeric.digamma("x"), "x double", [0.5, 1.0, 3.0, 1e12]
    )
    gamma = np.euler_gamma
    expected = [-gamma - 2 * math.log(2), -gamma, 1.5 - gamma, math.log(1e12)]
    assert actual == pytest.approx(expected, abs=1e-8)


def test_map_values_handles_bigint_ids_with_int_keys(spark):
    names = map_values(col("id"), {1: "one"})
    assert evaluate_expression(spark, names, "id bigint", [1, 2**32 + 1, None]) == [
        "one",
        None,
        None,
    ]
