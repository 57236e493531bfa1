"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from strandline.plans import skew
from tests.helpers import collect
from tests.models.common import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, salting, how):
    df = spark.range(90).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup = spark.range(40).selectExpr("id AS value", "nullif(id DIV 2, 5) AS key")
    joined = skew.lookup_join(df, lookup, ["key"], ["id"], how)
    assert_same_rows(collect(joined), collect(df.join(lookup, "key", how)))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(20 * skew.ROWS_PER_SALT).selectExpr(
        "id", "if(id % 100 = 0, id, -1) AS key"
    )
    joined = skew.salted_join(df, df.groupBy("key").count(), ["key"], ["id"])
    partition_stats = joined.groupBy(spark_partition_id()).agg(
        count_if(col("key") == -1).alias("n_hot"), F.max("id")
    )
    hot_key_counts = [row.n_hot for row in partition_stats.collect()]
    assert max(hot_key_counts) < 0.6 * sum(hot_key_counts)
