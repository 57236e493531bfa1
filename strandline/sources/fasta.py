"""Read FASTA and its decimal quality files. A record can be a whole chromosome, so it spans many rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    char,
    col,
    exists,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    when,
)

from strandline.functions.bases import split_into_chunks
from strandline.functions.common import concat_ordered
from strandline.functions.quality import (
    STANDARD_OFFSET,
    header_name,
    header_comment,
    without_mate_suffix,
)
from strandline.plans.ordering import with_prefix_aggregates
from strandline.plans.workspace import materialize
from strandline.sources.text import read_lines, with_chunk_numbers

TILE_SIZE = 1000
MAX_QUALITY = 93
LINE_WIDTH = 100


@dataclass(frozen=True)
class Fasta:
    """FASTA lines, each with its `record_no` and `before`, the count of preceding sequence characters in the file."""

    lines: DataFrame
    file_key: Sequence[str]

    @classmethod
    def parse(cls, lines: DataFrame, file_key: Sequence[str]) -> "Fasta":
        """Assign numbered lines to records, dropping lines before the first header."""
        flagged = lines.withColumn("is_header", col("line").startswith(">"))
        prefix_sums = {
            "headers": col("is_header").cast("long"),
            "before": expr("if(is_header, 0, length(line))"),
        }
        with_sums = with_prefix_aggregates(
            flagged, file_key, ["line_no"], prefix_sums, dense=True
        )
        record_lines = with_sums.withColumn(
            "record_no", expr("headers + int(is_header) - 1")
        ).drop("headers")
        return cls(materialize(record_lines.where("record_no >= 0")), file_key)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Fasta":
        return cls.parse(read_lines(spark, path), ["file"])

    @property
    def key(self) -> list[str]:
        return [*self.file_key, "record_no"]

    def records(self) -> DataFrame:
        """Return each record's `name`, `remark`, `seq_len` and `base_offset` (total length of preceding records)."""
        header = F.max(when(col("is_header"), col("line")))
        records = self.lines.groupBy(*self.key).agg(
            header_name(header).alias("name"),
            header_comment(header).alias("remark"),
            expr("sum(if(is_header, 0, length(line))) AS seq_len"),
            F.min("before").alias("before"),
        )
        preamble_lengths = self.lines.where("is_header AND record_no = 0").selectExpr(
            *self.file_key, "before AS preamble"
        )
        joined = records.join(preamble_lengths, list(self.file_key))
        return joined.selectExpr(
            *self.key, "name", "remark", "seq_len", "before - preamble AS base_offset"
        )

    def tiles(self) -> DataFrame:
        """Split sequences into (record key, tile_start, bases) tiles, regardless of the input line width."""
        record_offsets = self.lines.where("is_header").select(
            *self.key, col("before").alias("base_offset")
        )
        segments = (
            self.lines.where("NOT is_header")
            .join(record_offsets, self.key)
            .select(
                *self.key,
                "before",
                "base_offset",
                posexplode(split_into_chunks("line", TILE_SIZE)).alias("piece", "text"),
            )
            .selectExpr(
                *self.key,
                "text",
                f"before - base_offset + piece * {TILE_SIZE}L AS start",
            )
        )
        tile_remaining = f"int({TILE_SIZE} - start % {TILE_SIZE})"
        split_segments = segments.selectExpr(
            *self.key,
            f"stack(2, start, left(text, {tile_remaining}), start + {tile_remaining}, substr(text, {tile_remaining} + 1)) AS (start, text)",
        )
        return (
            split_segments.where("text != ''")
            .groupBy(
                *self.key, expr(f"start - start % {TILE_SIZE}").alias("tile_start")
            )
            .agg(concat_ordered("text", "start").alias("bases"))
        )

    def sequences(self) -> DataFrame:
        """Return one row per record with its `header` and full `seq`, for formats that need it on one line."""
        return self.lines.groupBy(*self.key).agg(
            expr("max(if(is_header, line, NULL))").alias("header"),
            concat_ordered(expr("if(is_header, NULL, line)"), "line_no").alias("seq"),
        )

    def decimal_qualities(self) -> DataFrame:
        """Return one row per quality record with FASTQ-encoded `qual` and `unfit`, true if any score is invalid."""
        scores = transform(
            regexp_extract_all("line", lit(r"\S+"), 0),
            lambda token: when(
                token.rlike(r"^0*[0-9]{1,2}\z"), token.try_cast("int")
            ).otherwise(MAX_QUALITY + 1),
        )
        encoded_scores = array_join(
            transform("values", lambda score: char(score + STANDARD_OFFSET)), ""
        )
        return (
            self.lines.withColumn(
                "values", when(col("is_header"), array()).otherwise(scores)
            )
            .groupBy(*self.key)
            .agg(
                concat_ordered(encoded_scores, "line_no").alias("qual"),
                bool_or(exists("values", lambda score: score > MAX_QUALITY)).alias(
                    "unfit"
                ),
            )
        )


def read_fasta_reads(
    spark: SparkSession, path: str, mate: int = 1, run_id: int = 0
) -> DataFrame:
    """Read FASTA files into the schema of parsed FASTQ records, with null qualities."""
    return with_chunk_numbers(Fasta.read(spark, path).sequences(), path).select(
        lit(run_id).cast("long").alias("run_id"),
        "chunk_no",
        lit(mate).alias("mate"),
        "record_no",
        lit("ok").alias("status"),
        without_mate_suffix(header_name("header")).alias("read_name"),
        header_comment("header").alias("remark"),
        "seq",
        lit(None).cast("string").alias("qual"),
        lit(None).cast("array<string>").alias("lines"),
    )


def join_qualities(sequences: Fasta, qualities: Fasta, on: Sequence[str]) -> DataFrame:
    """Join FASTA records to quality records by `on` and record number; `status` holds the validation result."""
    join_keys = [*on, "record_no"]
    status = expr("""
        CASE WHEN qual IS NULL THEN 'no_qual' WHEN unfit THEN 'bad_value'
             WHEN length(qual) != length(seq) THEN 'length_mismatch' ELSE 'ok' END""")
    return (
        sequences.sequences()
        .join(
            qualities.decimal_qualities().select(*join_keys, "qual", "unfit"),
            join_keys,
            "left",
        )
        .withColumn("status", status)
        .selectExpr(
            *join_keys,
            "'@' || substr(header, 2) AS header",
            "seq",
            "if(status = 'ok', qual, NULL) AS qual",
            "status",
        )
    )


def fasta_text(contigs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Format contigs as FASTA text, returning their columns plus `tile_start` (-1 for the header) and `line`."""
    headers = contigs.withColumns(
        {"tile_start": lit(-1), "line": expr("'>' || concat_ws(' ', contig, anno)")}
    )
    body = tiles.select(
        "contig",
        "tile_start",
        array_join(split_into_chunks("bases", LINE_WIDTH), "\n").alias("line"),
    )
    return headers.unionByName(contigs.join(body, "contig"))
