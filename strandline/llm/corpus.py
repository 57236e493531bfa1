"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
    zeroifnull,
)

from strandline.functions.common import ColumnOrName, to_column
from strandline.plans.ordering import preceding_frame
from strandline.plans.workspace import ensure_min_parallelism, materialize_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ensure_min_parallelism(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(to_column(text), lit(""))


def text_bytes(text: ColumnOrName = "text") -> Column:
    return text_or_empty(text).cast("binary").alias("text")


def valid_text(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 sequences so that downstream code can decode the text."""
    return make_valid_utf8(text_or_empty(text)).alias("text")


def row_key(documents: DataFrame) -> Column:
    """Return a 128-bit hash key that identifies a document across scans, even if ids are null or duplicated."""
    hash_input = concat(
        text_or_empty(documents["doc_id"].cast("string")),
        lit(" "),
        text_or_empty(documents["text"]),
    )
    return unhex(substring(sha2(hash_input, 256), 1, 32))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document belongs to the given fold, based on the CRC32 of its id. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def assign_group_index(
    df: DataFrame, group_cols: Sequence[str], part_col: str, index_col: str
) -> DataFrame:
    """Convert `index_col` from a zero-based index per materialized part to an index across each group's ordered parts."""
    join_keys = [*group_cols, part_col]
    part_offset = zeroifnull(
        F.sum("count").over(
            preceding_frame(Window.partitionBy(*group_cols).orderBy(part_col))
        )
    )
    offsets = materialize_lookup(
        df.groupBy(*join_keys).count().select(*join_keys, part_offset.alias("_shift"))
    )
    return (
        df.join(offsets, join_keys)
        .withColumn(index_col, col(index_col) + col("_shift"))
        .drop("_shift")
    )
