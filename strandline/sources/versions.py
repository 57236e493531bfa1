"""Versioned Parquet tables with atomic commits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from strandline.sources.files import HadoopFolder
from strandline.sources.tables import empty_table

_COMMITS = "_commits"
_SNAPSHOTS = "snapshots"
_WHOLE = "_whole"


class VersionedTable:
    """A table that stores each write in a `version=N` directory, visible only once its commit marker exists.

    Writes are idempotent: a retry overwrites an interrupted write and leaves a committed one unchanged.
    A micro-batch can therefore use its batch ID as the version and be replayed safely.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = f"{schema}, version long"

    def _numbers(self, marker_glob: str) -> list[int]:
        return sorted(
            int(name.split("/")[1]) for name in self._folder.glob(marker_glob)
        )

    def versions(self) -> list[int]:
        return self._numbers(f"{_COMMITS}/*")

    def append(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        marker = f"{_COMMITS}/{version}"
        if self._folder.has(marker):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            df.write.format("noop").mode("append").save()
        else:
            df.write.parquet(
                f"{self._folder.path}/version={version}",
                "overwrite",
                list(partition_by),
            )
            self._folder.write_text(marker, "")

    def read(self) -> DataFrame:
        """Return all committed rows with their `version`."""
        return self._read(self.versions())

    def read_version(self, version: int) -> DataFrame:
        """Read one version without listing the others. The result is empty if it is not committed."""
        return self._read(
            [version] if self._folder.has(f"{_COMMITS}/{version}") else []
        )

    def _read(self, versions: list[int]) -> DataFrame:
        paths = [f"{self._folder.path}/version={version}" for version in versions]
        if not paths:
            return empty_table(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )


class UpsertTable(VersionedTable):
    """A table of the latest row per key by `newest_by`, with the `summed` columns totaled across all upserts.

    Uses merge-on-read: an upsert writes only its own rows without reading existing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = ("version",),
        summed: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._newest_by = newest_by
        self._summed = summed

    def _merge(self, df: DataFrame) -> DataFrame:
        value_columns = df.drop(*self._key, *self._newest_by, *self._summed).columns
        latest = F.max(struct(*self._newest_by, *value_columns)).alias("newest")
        merged = df.groupBy(*self._key).agg(
            latest, *[F.sum(name).alias(name) for name in self._summed]
        )
        return merged.select("*", "newest.*").select(df.columns)

    def _as_of(self, max_version: int) -> DataFrame:
        snapshot_version = max(
            (n for n in self._numbers(f"{_SNAPSHOTS}/*/{_WHOLE}") if n <= max_version),
            default=-1,
        )
        df = self._read(
            [
                version
                for version in self.versions()
                if snapshot_version < version <= max_version
            ]
        )
        if snapshot_version >= 0:
            snapshot = self._spark.read.schema(self._schema).parquet(
                f"{self._folder.path}/{_SNAPSHOTS}/{snapshot_version}"
            )
            df = df.unionByName(snapshot)
        return self._merge(df)

    def upsert(self, df: DataFrame, version: int) -> None:
        self.append(
            self._merge(df.withColumn("version", lit(version))).drop("version"), version
        )

    def compact(self) -> None:
        """Merge all committed versions into a snapshot so readers can skip them. Safe during concurrent upserts."""
        latest_version = max(self.versions(), default=-1)
        snapshot_dir = f"{_SNAPSHOTS}/{latest_version}"
        if latest_version >= 0 and not self._folder.has(f"{snapshot_dir}/{_WHOLE}"):
            self._as_of(latest_version).write.parquet(
                f"{self._folder.path}/{snapshot_dir}", "overwrite"
            )
            self._folder.write_text(f"{snapshot_dir}/{_WHOLE}", "")

    def current(self) -> DataFrame:
        return self._as_of(max(self.versions(), default=-1)).drop("version")
