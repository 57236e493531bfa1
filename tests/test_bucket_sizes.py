"""Tests that sort columns in bucketed tables are delta-encoded, using synthetic seeds."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strandline.sources.buckets import BucketLayout, read_bucketed, write_bucketed
from tests.helpers import data_files

N_SEEDS = 200_000


def test_sorted_seeds_round_trip_within_size_limit(spark, tmp_path):
    seeds_df = spark.range(N_SEEDS).selectExpr(f"pmod(xxhash64(id), {4**19}) AS seed")
    layout = BucketLayout(["seed"], ["seed"])
    write_bucketed(seeds_df, str(tmp_path), layout, 1)
    stored_df = read_bucketed(spark, [str(tmp_path)], "seed long", layout, 1)
    checksums = count("*"), F.sum("seed"), F.sum(F.hash("seed"))
    assert stored_df.agg(*checksums).first() == seeds_df.agg(*checksums).first()
    assert sum(file.stat().st_size for file in data_files(tmp_path)) / N_SEEDS < 3.25
