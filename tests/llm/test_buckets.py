"""Tests for packing hashed keys into buckets and building a Bloom filter from them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larderwatch.llm import buckets
from larderwatch.llm.key_filter import build_bloom_filter


@pytest.mark.parametrize(
    "values",
    [[], [5], [3, 1, 2, 1, 0, -1, -3, -2], [2**63 - 1, -(2**63), 2**40, 2**40]],
)
def test_sort_and_pack_preserve_adjacent_and_extreme_keys(values):
    input_keys = np.array(values, np.int64)

    keys, sort_indices = buckets.sort_keys_with_indices(input_keys)
    packed = buckets.pack_by_bucket(keys, keys, 7)

    assert list(keys) == list(input_keys[sort_indices]) == sorted(values)
    assert list(buckets.unpack_records(packed["records"], keys.dtype)[0]) == sorted(
        values
    )
    assert set(packed["bucket"].to_pylist()) <= set(range(7))


def test_multi_slice_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000).select("id", F.xxhash64("id").alias("key"))
    keys = df.toArrow().sort_by("id")["key"].to_numpy()

    might_contain = build_bloom_filter(df.filter("id < 200000")).may_have(keys)

    assert might_contain[:200_000].all()
    assert might_contain[200_000:].mean() < 0.02
