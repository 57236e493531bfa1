"""Tables maintained incrementally by streaming queries.

Each class owns a directory. `follow` starts the query, resuming from its checkpoint if there is one,
and `current` reads the table. Each micro-batch is committed under its batch ID, so replays are idempotent.
No watermark is set, so late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    exists,
    expr,
    length,
    posexplode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from strandline.align.index import Index
from strandline.align.mapper import align
from strandline.functions import sam
from strandline.functions.quality import count_at_least, failed_instrument_filter
from strandline.operators.reads import with_standard_qual
from strandline.operators.records import READ_KEY, with_mate
from strandline.options import MappingOptions, SeededOptions
from strandline.sources import fastq
from strandline.sources.text import strip_carriage_return
from strandline.sources.versions import UpsertTable, VersionedTable
from strandline.streaming.arrivals import start
from strandline.streaming.ledger import BucketedKeyStore

GOOD_QUALITY = 30


class _StreamingTable:
    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self.path, self.table = path, VersionedTable(
            spark, f"{path}/table", self.schema
        )


class _StreamingUpsertTable:
    schema: str
    key: list[str]
    newest_by = ("version",)
    summed = ()

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = UpsertTable(
            spark, f"{path}/table", self.schema, self.key, self.newest_by, self.summed
        )

    def current(self) -> DataFrame:
        return self.table.current()


class RunYield(_StreamingUpsertTable):
    """Read, base and base quality counts per run and UTC hour. The state holds one row per run and hour."""

    schema = "run_id long, hour_start timestamp, n_reads long, n_bases long, n_filtered long, q30_bases long"
    key = ["run_id", "hour_start"]

    def follow(
        self, reads: DataFrame, runs: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        hour = expr(
            "timestamp_seconds(floor(unix_seconds(called_at) / 3600) * 3600) AS hour_start"
        )
        hourly_groups = with_standard_qual(reads, runs).groupBy("run_id", hour)
        totals = hourly_groups.agg(
            count("*").alias("n_reads"),
            F.sum(length("seq")).alias("n_bases"),
            count_if(failed_instrument_filter("remark")).alias("n_filtered"),
            F.sum(zeroifnull(count_at_least("qual", GOOD_QUALITY))).alias("q30_bases"),
        )
        return start(totals, self.table.upsert, self.path, interval, "update")


class CurrentAlignments(_StreamingUpsertTable):
    """The latest primary alignment of each read. The query is stateless, and each batch writes only its own reads."""

    schema = """run_id long, qname string, mate int, rec_id long, flag int, rname string, pos long, mapq int,
                cigar string, aligned_at timestamp, n_versions long"""
    key = READ_KEY
    newest_by = ("aligned_at", "rec_id")
    summed = ("n_versions",)

    def follow(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        primary = with_mate(records).where(sam.is_primary())
        columns = [
            *READ_KEY,
            "rec_id",
            "flag",
            "rname",
            "pos",
            "mapq",
            "cigar",
            "aligned_at",
            "1L AS n_versions",
        ]
        return start(
            primary.selectExpr(*columns), self.table.upsert, self.path, interval
        )


class MappedReads(_StreamingTable):
    """SAM records for reads aligned in single-end mode as they arrive."""

    schema = """frag_id long, mate int, line_no int, qname string, flag int, rname string, pos long, mapq int,
                cigar string, rnext string, pnext long, tlen long, seq string, qual string, tags array<string>,
                score int, nm int"""

    def follow(
        self,
        reads: DataFrame,
        runs: DataFrame,
        index: Index,
        options: MappingOptions = SeededOptions(),
        interval: str | None = None,
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            records = align(batch_df, index, options, paired=False)
            self.table.append(
                records.select(
                    "frag_id.*", "line_no", *sam.FIELDS, "tags", "score", "nm"
                ),
                batch_id,
            )

        single_end_reads = with_standard_qual(reads, runs).selectExpr(
            "run_id",
            "struct(frag_id, mate) AS frag_id",
            "0 AS mate",
            "read_name AS qname",
            "seq",
            "qual",
            "remark",
        )
        return start(single_end_reads, write_batch, self.path, interval)

    def current(self) -> DataFrame:
        return self.table.read().drop("version")


class FastqPairs(_StreamingTable):
    """Read pairs assembled from FASTQ lines that may arrive out of order or be duplicated.

    Each batch writes completed records as 'paired' or 'invalid', and incomplete ones as 'waiting'.
    Only waiting lines carry over to the next batch, so the working state grows with the amount of
    out-of-order data rather than the input size. Redelivered lines are deduplicated against a store
    of finalized keys, bucketed by run and chunk.
    """

    schema = """run_id long, chunk_no long, record_no long, lines array<string>, completed_at timestamp,
                read_name string, state string"""
    _KEY = ["run_id", "chunk_no", "record_no"]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._settled = BucketedKeyStore(
            spark, f"{path}/settled", ["run_id", "chunk_no"]
        )

    def follow(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start(lines, self._store, self.path, interval)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.select(
            "run_id",
            "chunk_no",
            expr("line_no DIV 4 AS record_no"),
            "written_at",
            expr("int(4 * (mate - 1) + line_no % 4) AS slot"),
            strip_carriage_return("line").alias("line"),
        )
        pending = self.table.read_version(batch_id - 1).where("state = 'waiting'")
        slots = [expr(f"max(if(slot = {slot}, line, NULL))") for slot in range(8)]
        records = (
            new_lines.union(
                pending.select(*self._KEY, "completed_at", posexplode("lines"))
            )
            .groupBy(*self._KEY)
            .agg(
                array(*slots).alias("lines"), F.max("written_at").alias("completed_at")
            )
            .join(
                self._settled.near(new_lines.select(self._KEY), before=batch_id),
                self._KEY,
                "anti",
            )
        )
        name1, name2 = (
            fastq.valid_name(*[f"lines[{offset + slot}]" for slot in range(4)])
            for offset in (0, 4)
        )
        is_incomplete = exists("lines", lambda line: line.isNull())
        state = (
            when(is_incomplete, "waiting")
            .when(name1 == name2, "paired")
            .otherwise("invalid")
        )
        self.table.append(
            records.withColumns({"read_name": name1, "state": state}),
            batch_id,
            ["state"],
        )
        self._settled.note(
            self.table.read_version(batch_id)
            .where("state != 'waiting'")
            .select(self._KEY),
            batch_id,
        )

    def current(self) -> DataFrame:
        paired = self.table.read().where("state = 'paired'")
        mate_columns = [
            "lines[1] AS seq1",
            "lines[3] AS qual1",
            "lines[5] AS seq2",
            "lines[7] AS qual2",
        ]
        return paired.selectExpr(*self._KEY, "read_name", *mate_columns, "completed_at")

    def unpaired(self) -> DataFrame:
        """Return records that are 'invalid' or still 'waiting', with their eight lines (null where missing)."""
        latest_version = max(self.table.versions(), default=-1)
        df = self.table.read().where(
            f"state = 'invalid' OR (state = 'waiting' AND version = {latest_version})"
        )
        return df.select(*self._KEY, "state", "lines")
