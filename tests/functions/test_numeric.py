"""Tests for safe arithmetic and sampling."""

import math

import pytest

from polyloom.functions.numeric import finite_or_null, floor_div, in_sample


def test_finite_or_null_replaces_nan_and_infinity_with_null(evaluate):
    assert evaluate(
        finite_or_null("x"), [1.5, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.5, *[None] * 4]


def test_floor_div_is_exact_for_negative_and_large_numbers(evaluate):
    numbers = [-7, -6, 0, 7, 2**62 + 1]
    assert evaluate(floor_div("x", 3), numbers, "bigint") == [
        number // 3 for number in numbers
    ]


def test_sample_is_deterministic_by_key_and_includes_smaller_samples(spark):
    def sample_ids(fraction, num_partitions):
        keys_df = spark.range(20_000).repartition(num_partitions)
        return {row.id for row in keys_df.filter(in_sample("id", fraction)).collect()}

    assert sample_ids(0.05, 1) < sample_ids(0.1, 3) == sample_ids(0.1, 7)
    assert len(sample_ids(0.1, 1)) == pytest.approx(2000, abs=150)
    with pytest.raises(ValueError, match="fraction"):
        in_sample("id", 10)
