"""Parse FASTQ. Four-line records are delimited by line number alone, because quality lines may start with @."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from strandline.functions.common import ColumnOrName, to_column
from strandline.functions.quality import (
    header_name,
    header_comment,
    without_mate_suffix,
)
from strandline.sources.text import read_lines, with_chunk_numbers

FILE_KEY = ["run_id", "chunk_no", "mate"]
RECORD_KEY = [*FILE_KEY, "record_no"]
LINE_COLUMNS = ["header", "bases", "plus", "qualities"]


def group_record_lines(
    lines: DataFrame, file_key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot lines into one row per record with four line columns, null where a line is missing.

    Partial aggregation assembles nearly every record before the shuffle.
    """
    line_aggs = [
        expr(f"max(if(line_no % 4 = {i}, line, NULL)) AS {name}")
        for i, name in enumerate(LINE_COLUMNS)
    ]
    return lines.groupBy(*file_key, expr("line_no DIV 4").alias("record_no")).agg(
        *line_aggs, *extra_aggs
    )


def _record_status(header: str, bases: str, plus: str, qualities: str) -> Column:
    return expr(f"""
        CASE WHEN {header} IS NULL OR {bases} IS NULL OR {plus} IS NULL OR {qualities} IS NULL THEN 'incomplete'
             WHEN NOT startswith({header}, '@') THEN 'bad_header'
             WHEN NOT startswith({plus}, '+') THEN 'bad_plus'
             WHEN length({bases}) != length({qualities}) THEN 'length_mismatch'
             ELSE 'ok' END""")


def valid_name(header: str, bases: str, plus: str, qualities: str) -> Column:
    """Return the read name of the record with these four lines, or null if the record is invalid."""
    return when(
        _record_status(header, bases, plus, qualities) == "ok",
        without_mate_suffix(header_name(expr(header))),
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Add `status` and, for 'ok' records, `read_name`, `remark`, `seq` and `qual`.

    Invalid records keep their raw text in `lines` so they can be quarantined.
    """
    is_valid = col("status") == "ok"
    parsed_cols = {
        "read_name": valid_name(*LINE_COLUMNS),
        "remark": when(is_valid, header_comment("header")),
        "seq": when(is_valid, col("bases")),
        "qual": when(is_valid, col("qualities")),
        "lines": when(~is_valid, array(*LINE_COLUMNS)),
    }
    return (
        raw_records.withColumn("status", _record_status(*LINE_COLUMNS))
        .withColumns(parsed_cols)
        .drop(*LINE_COLUMNS)
    )


def frame_records(
    lines: DataFrame, file_key: Sequence[str] = tuple(FILE_KEY)
) -> DataFrame:
    """Parse numbered lines into validated records."""
    return parse_records(group_record_lines(lines, file_key))


def read_fastq(
    spark: SparkSession,
    path: str,
    mate: int = 1,
    run_id: int = 0,
    sequential_chunks: bool = False,
) -> DataFrame:
    """Read plain or compressed FASTQ records from a file, directory or glob pattern.

    Each file is a chunk, identified by a hash of its path, so its ID is stable across loads. With
    `sequential_chunks`, chunks are numbered from 0 in file name order instead, so mate files can be paired.
    """
    lines = read_lines(spark, path)
    with_path_hash = lines.withColumn(
        "chunk_no", shiftrightunsigned(xxhash64("file"), 1)
    ).drop("file")
    lines = with_chunk_numbers(lines, path) if sequential_chunks else with_path_hash
    return frame_records(
        lines.withColumns({"run_id": lit(run_id).cast("long"), "mate": lit(mate)})
    )


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the invalid records as quarantine rows (record key, reason, lines)."""
    return records.where("status != 'ok'").select(
        *RECORD_KEY, col("status").alias("reason"), "lines"
    )


def valid_records(records: DataFrame) -> DataFrame:
    return records.where("status = 'ok'").drop("status", "lines")


def format_record(
    name: ColumnOrName,
    seq: ColumnOrName = "seq",
    qual: ColumnOrName = "qual",
    *comments,
) -> Column:
    """Format a read as FASTQ text, or as FASTA if it has no qualities."""
    header = concat_ws(" ", name, *comments)
    return when(
        to_column(qual).isNull(), concat(lit(">"), header, lit("\n"), seq)
    ).otherwise(concat(lit("@"), header, lit("\n"), seq, lit("\n+\n"), qual))
