"""Track the keys a stream has finalized, without a state store or a full scan of its history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from strandline.sources.files import HadoopFolder

N_BUCKETS = 4096


class BucketedKeyStore:
    """A Parquet key store, hash-partitioned on the `group` columns so a batch reads only the buckets it needs."""

    def __init__(self, spark: SparkSession, path: str, group: Sequence[str]):
        self._folder = HadoopFolder(spark, path)
        self._bucket = pmod(xxhash64(*group), lit(N_BUCKETS)).alias("bucket")

    def note(self, keys: DataFrame, batch_id: int) -> None:
        """Append a batch's keys. Replaying a batch writes duplicates, which do not affect membership checks."""
        bucketed = keys.select(
            "*", lit(batch_id).cast("long").alias("batch"), self._bucket
        )
        bucketed.hint("rebalance", "bucket").write.parquet(
            self._folder.path, "append", ["bucket"]
        )

    def near(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the stored keys that share a bucket with `keys` and have a batch ID less than `before`."""
        bucket_dirs = {
            f"bucket={row.bucket}"
            for row in keys.select(self._bucket).distinct().collect()
        }
        paths = [
            f"{self._folder.path}/{name}"
            for name in self._folder.glob("bucket=*")
            if name in bucket_dirs
        ]
        if not paths:
            return keys.limit(0)
        stored_keys = keys.sparkSession.read.schema(
            f"{keys.schema.toNullable().toDDL()}, batch long"
        ).parquet(*paths)
        return stored_keys.where(col("batch") < before).select(keys.columns)
