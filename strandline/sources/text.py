"""Read line-numbered text in parallel splits, and write text as ordered part files or single files."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    left,
    length,
    shiftright,
    when,
    zeroifnull,
)

from strandline.functions.common import ColumnOrName, to_column
from strandline.plans.ordering import preceding_frame, number_rows
from strandline.plans.workspace import (
    materialize_lookup,
    new_temp_path,
    parallelism,
    spread,
)
from strandline.sources.files import HadoopFolder
from strandline.sources.tables import empty_table

PART_BITS = 20
_MIN_SPLITS = "spark.sql.files.minPartitionNum"


def strip_carriage_return(line: ColumnOrName) -> Column:
    line = to_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def read_lines(
    spark: SparkSession, paths: str | list[str], partition_schema: str = ""
) -> DataFrame:
    """Read text as (file, line_no, line), plus the partition columns declared in `partition_schema`.

    The first pass counts the lines in each split. The second offsets each line's position within
    its split by the line count of the preceding splits. The lines themselves are not shuffled.
    """
    # Both passes must use the same file splits, even if executors are added or removed between them.
    if spark.conf.get(_MIN_SPLITS, None) is None:
        spark.conf.set(_MIN_SPLITS, spark.sparkContext.defaultParallelism)
    text = spark.read.schema(
        ", ".join(filter(None, ["value string", partition_schema]))
    ).text(paths, lineSep="\n")
    lines = text.selectExpr(
        "*",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
    )
    lines_before = zeroifnull(
        F.sum("size").over(preceding_frame(Window.partitionBy("file").orderBy("split")))
    )
    split_offsets = (
        lines.groupBy("file", "split")
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .select("file", "split", (lines_before - col("first")).alias("shift"))
    )
    return lines.join(materialize_lookup(split_offsets), ["file", "split"]).select(
        *text.columns[1:],
        "file",
        expr("serial + shift").alias("line_no"),
        strip_carriage_return("value").alias("line"),
    )


def with_chunk_numbers(rows: DataFrame, path: str) -> DataFrame:
    """Replace `file` with `chunk_no`, its index among the files matching `path`, sorted by name."""
    files = (
        rows.sparkSession.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file")
    )
    return rows.join(
        materialize_lookup(number_rows(files, [], ["file"], "chunk_no")), "file"
    ).drop("file")


def restore_files(lines: DataFrame, file_key: Sequence[str], path: str) -> None:
    """Write (file key, line_no, line) rows as text files, with one partition directory per original file.

    Each file is split into parts of consecutive lines, partitioned by `first_line`. This lets
    multiple tasks write a large file, and missing lines leave a gap instead of shifting later
    line numbers. Lines are deduplicated by file key and line number.
    """
    part_key = [*file_key, "part"]
    partitioned = spread(
        lines.select(
            *file_key, "line_no", "line", shiftright("line_no", PART_BITS).alias("part")
        ),
        *part_key,
    )
    line_window = Window.partitionBy(*part_key).orderBy("line_no")
    (
        partitioned.withColumn(
            "step", col("line_no") - lag("line_no", 1, -2).over(line_window)
        )
        .where("step > 0")
        .withColumn(
            "first_line", F.max(expr("if(step > 1, line_no, NULL)")).over(line_window)
        )
        .sortWithinPartitions(*file_key, "first_line", "line_no")
        .select(*file_key, "first_line", "line")
        .write.partitionBy(*file_key, "first_line")
        .text(path)
    )


def read_restored(spark: SparkSession, path: str, file_key_schema: str) -> DataFrame:
    """Read the output of `restore_files` as (file key, line_no, line)."""
    if not HadoopFolder(spark, path).glob("*=*"):
        return empty_table(spark, f"{file_key_schema}, line_no long, line string")
    parts = read_lines(spark, path, f"{file_key_schema}, first_line long")
    return parts.withColumn("line_no", expr("first_line + line_no")).drop(
        "file", "first_line"
    )


def round_trip_through_files(
    lines: DataFrame, file_key: Sequence[str], path: str | None = None
) -> DataFrame:
    """Write archived lines to text files and read them back, simulating ingestion of the original files."""
    path = path or new_temp_path(lines.sparkSession, "text")
    restore_files(lines, file_key, path)
    types = dict(lines.dtypes)
    return read_restored(
        lines.sparkSession,
        path,
        ", ".join(f"{name} {types[name]}" for name in file_key),
    )


def write_parts(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    order: Sequence[ColumnOrName],
    text: ColumnOrName = "line",
) -> None:
    """Overwrite `path` with text partitioned by `folders`. Part file names follow the sort order in each directory.

    Range partitioning lets multiple tasks write a large output partition.
    """
    partitioned = rows.repartitionByRange(
        parallelism(rows.sparkSession), *folders, *order
    )
    lines = partitioned.sortWithinPartitions(*folders, *order).select(
        *folders, to_column(text).alias("value")
    )
    lines.write.partitionBy(*folders).option("partitionOverwriteMode", "static").mode(
        "overwrite"
    ).text(path)


def write_files(
    rows: DataFrame,
    path: str,
    name: str,
    folders: Sequence[str],
    order: Sequence[ColumnOrName],
    text: ColumnOrName = "line",
) -> None:
    """Overwrite `path` with one file called `name` per partition directory. Files are visible only once complete.

    The text is sorted and written to part files in parallel. The final step only concatenates them.
    """
    write_parts(rows, path, folders, order, text)
    concat_part_files(rows.sparkSession, path, name, len(folders))


def concat_part_files(
    spark: SparkSession, path: str, name: str, depth: int, line_end: str = "\n"
) -> None:
    """Concatenate newly written part files, `depth` partition levels below `path`, into one file per directory."""
    output = HadoopFolder(spark, path, line_end)
    parts_by_file = defaultdict(list)
    for part in output.glob("/".join([*["*=*"] * depth, "part-*"])):
        parts_by_file["/".join([*part.split("/")[:-1], name])].append(part)
    output.concatenate(
        {file: sorted(parts, key=_part_number) for file, parts in parts_by_file.items()}
    )


def _part_number(part: str) -> tuple[int, str]:
    name = part.rpartition("/")[2]
    return int(name.split("-")[1]), name
