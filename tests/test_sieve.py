"""Tests that the Bloom filter has no false negatives at any filter size."""

import pytest

from strandline.plans import sieve


@pytest.mark.parametrize(
    "n_wanted, most_others", [(100_000, 3000), (1, 60_000), (10**12, 300_000)]
)
def test_bloom_filter_keeps_all_matches_with_bounded_false_positives(
    spark, n_wanted, most_others
):
    df = spark.range(400_000)
    keys = spark.range(0, 400_000, 4).selectExpr("int(id) AS id")
    filtered = sieve.apply_bloom_filter(df, keys.union(keys), ["id"], n_wanted)
    n_true_positives, n_false_positives = filtered.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 > 0)"
    ).first()
    assert n_true_positives == 100_000 and n_false_positives <= most_others


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert sieve.apply_bloom_filter(
        spark.range(100), spark.range(0), ["id"], 0
    ).isEmpty()
