"""SAM text: parsing records and headers, building headers, and writing shards or sorted files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    regexp_extract,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from strandline import __version__
from strandline.functions import sam
from strandline.functions.common import ColumnOrName
from strandline.plans.ordering import number_rows
from strandline.plans.workspace import materialize, parallelism, prevent_broadcast
from strandline.sources.text import read_lines, write_files, write_parts

PROGRAM_LINE = f"@PG\tID:strandline\tPN:strandline\tVN:{__version__}"
MAX_READ_GROUP_ID = 255
# Maximum absolute value and column type of each numeric SAM field.
NUMERIC_FIELDS = {
    "flag": (65535, "int"),
    "pos": (2**31 - 1, "long"),
    "mapq": (255, "int"),
    "pnext": (2**31 - 1, "long"),
    "tlen": (2**31 - 1, "long"),
}
# Sections of a SAM file, in output order.
FORMAT, CONTIGS, READ_GROUPS, EXTRA, PROGRAM, RECORDS = range(6)


def parse_records(lines: DataFrame) -> DataFrame:
    """Drop empty and header lines, then add `status`, the typed SAM fields and `tags`.

    Fields and tags are null unless the status is 'ok'. Malformed tags are dropped, and the rest are
    deduplicated by name, keeping the first.
    """
    raw_fields = {name: f"get(fields, {i})" for i, name in enumerate(sam.FIELDS)}
    numeric_checks = " AND ".join(
        rf"{raw_fields[name]} RLIKE r'^{'-?' if name == 'tlen' else ''}[0-9]+\z' "
        f"AND try_cast({raw_fields[name]} AS long) BETWEEN -{max_value} AND {max_value}"
        for name, (max_value, _) in NUMERIC_FIELDS.items()
    )
    status = f"CASE WHEN size(fields) < 11 THEN 'too_few_fields' WHEN {numeric_checks} THEN 'ok' ELSE 'bad_number' END"
    field_exprs = raw_fields | {
        name: f"try_cast({raw_fields[name]} AS {data_type})"
        for name, (_, data_type) in NUMERIC_FIELDS.items()
    }
    field_exprs["tags"] = (
        "filter(tags, (tag, i) -> array_position(transform(tags, t -> left(t, 2)), left(tag, 2)) = i + 1)"
    )
    valid_tags = "filter(fields, (field, i) -> i >= 11 AND field RLIKE '^[A-Za-z][A-Za-z0-9]:[AifZHB]:')"
    return (
        lines.where("line != '' AND NOT startswith(line, '@')")
        .withColumn("fields", split("line", "\t"))
        .withColumns({"status": expr(status), "tags": expr(valid_tags)})
        .selectExpr(
            *lines.columns,
            "status",
            *[
                f"if(status = 'ok', {sql}, NULL) AS {name}"
                for name, sql in field_exprs.items()
            ],
        )
    )


def tag_map() -> Column:
    """Return the tags of a parsed record as a map from name to (type, value)."""
    return expr(
        """map_from_entries(transform(
        tags, tag -> (left(tag, 2), named_struct('type', substr(tag, 4, 1), 'value', substr(tag, 6)))))"""
    )


def read_sam(spark: SparkSession, path: str | list[str], run_id: int = 0) -> DataFrame:
    """Read the valid records of SAM files as an alignment table; `rec_id` follows file and line order."""
    records = (
        parse_records(read_lines(spark, path))
        .where("status = 'ok'")
        .drop("line", "status")
    )
    numbered = number_rows(records, [], ["file", "line_no"], "rec_id")
    return numbered.select(
        "rec_id", lit(run_id).cast("long").alias("run_id"), *sam.FIELDS, "tags"
    )


def read_header(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the header of the first SAM file that has one, with the same columns as `header_lines`."""
    lines = materialize(read_lines(spark, path).where(col("line").startswith("@")))
    first_header = lines.where(col("file") == lines.agg(F.min("file")).scalar())
    return first_header.selectExpr(
        f"{FORMAT} AS section", "line_no AS header_no", "line"
    )


def read_placements(spark: SparkSession, path: str) -> DataFrame:
    """Read ALT placements from SAM text. A line with only a name marks that contig as ALT but unplaced."""
    lines = read_lines(spark, path).where("line != '' AND NOT startswith(line, '@')")
    return lines.withColumn("fields", split("line", "\t")).selectExpr(
        "line_no AS placement_id",
        "fields[0] AS alt_contig",
        f"coalesce(try_cast(get(fields, 1) AS int), {sam.UNMAPPED}) AS flag",
        "coalesce(get(fields, 2), '*') AS rname",
        "coalesce(try_cast(get(fields, 3) AS long), 0) AS pos",
        "coalesce(get(fields, 5), '*') AS cigar",
    )


def placement_line() -> Column:
    return concat_ws(
        "\t",
        "alt_contig",
        "flag",
        "rname",
        "pos",
        lit(255),
        "cigar",
        lit("*\t0\t0\t*\t*"),
    )


def header_field(name: str) -> Column:
    """Return the value of the first NAME: field in a header line's `fields`."""
    return expr(
        f"substr(get(filter(fields, field -> startswith(field, '{name}:')), 0), 4)"
    )


def with_read_group(runs: DataFrame) -> DataFrame:
    """Validate and unescape each raw `read_group`. Adds `error` and, for valid rows, `group_line` and `group_id`."""
    unescaped = expr(
        r"""
        array_join(transform(regexp_extract_all(read_group, r'(?s)\\.?|[^\\]+', 0), piece ->
            CASE WHEN NOT startswith(piece, '\\') THEN piece
                 ELSE decode(substr(piece, 2), 't', '\t', 'n', '\n', 'r', '\r', '\\', '\\', '') END), '')"""
    )
    error = expr(rf"""
        CASE WHEN NOT startswith(read_group, '@RG') THEN 'no_prefix'
             WHEN contains(read_group, '\t') THEN 'literal_tab'
             WHEN NOT contains(group_line, '\tID:') THEN 'no_id'
             WHEN length(group_id) > {MAX_READ_GROUP_ID} THEN 'long_id' END""")
    return (
        runs.withColumn("group_line", unescaped)
        .withColumn("group_id", regexp_extract("group_line", "\tID:([^\t\n]*)", 1))
        .withColumn("error", error)
        .withColumns(
            {
                name: when(col("error").isNull(), col(name))
                for name in ["group_line", "group_id"]
            }
        )
    )


def contig_line() -> Column:
    """Build the @SQ line for a sequence dictionary row, which must have an `is_alt` column."""
    return expr(
        r"concat_ws('\t', '@SQ', 'SN:' || contig, 'LN:' || contig_len, if(is_alt, 'AH:*', NULL))"
    )


def header_lines(
    contigs: DataFrame, extra_lines: Sequence[str] = (), sorted_by: str | None = None
) -> DataFrame:
    """Build a header as (section, header_no, line) rows. @SQ lines in `extra_lines` replace those from `contigs`."""
    static_lines = [
        (FORMAT if line.startswith("@HD") else EXTRA, line) for line in extra_lines
    ] + [(PROGRAM, PROGRAM_LINE)]
    if sorted_by and all(section != FORMAT for section, _ in static_lines):
        static_lines.append((FORMAT, f"@HD\tVN:1.6\tSO:{sorted_by}"))
    rows = [
        struct(lit(section), lit(header_no), lit(line))
        for header_no, (section, line) in enumerate(static_lines)
    ]
    header = contigs.sparkSession.range(1, numPartitions=1).select(inline(array(*rows)))
    if not any(line.startswith("@SQ") for line in extra_lines):
        header = header.union(contigs.select(lit(CONTIGS), "contig_id", contig_line()))
    return header.toDF("section", "header_no", "line")


def read_group_lines(runs: DataFrame, *folders: str) -> DataFrame:
    """Build header rows for the distinct valid read groups of runs prepared by `with_read_group`."""
    groups = runs.where("group_line IS NOT NULL").groupBy(*folders, "group_id")
    deduplicated = groups.agg(
        F.min("run_id").alias("header_no"), min_by("group_line", "run_id").alias("line")
    )
    return deduplicated.select(
        *folders, lit(READ_GROUPS).alias("section"), "header_no", "line"
    )


def replicate_header(
    header: DataFrame, outputs: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate header rows for each value of the output partition column, such as the run ID.

    Every file needs the full header. Each task replicates one hash bucket of the header lines, so neither
    the lines nor the partition values are collected or broadcast.
    """
    n_buckets = parallelism(header.sparkSession)
    lines = header.withColumn("share", pmod(xxhash64(*header.columns), lit(n_buckets)))
    partition_values = (
        outputs.select(partition_col)
        .dropna()
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {n_buckets - 1})) AS share")
    )
    return lines.join(prevent_broadcast(partition_values), "share").drop("share")


def _file_rows(
    records: DataFrame,
    header: DataFrame | None,
    folders: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    body = records.select(
        *folders,
        lit(RECORDS).alias("section"),
        struct(*order).alias("place"),
        sam.line().alias("line"),
    )
    if header is None:
        return body.withColumn("header_no", lit(0))
    return header.unionByName(body, allowMissingColumns=True)


_FILE_ORDER = ["section", "header_no", "place"]


def write_sam(
    records: DataFrame,
    header: DataFrame | None,
    path: str,
    order: Sequence[ColumnOrName],
    folders: Sequence[str] = (),
    file_name: str | None = None,
) -> None:
    """Write one sorted SAM per partition directory, header first: as part files, or one file if `file_name` is set."""
    rows = _file_rows(records, header, folders, order)
    if file_name:
        write_files(rows, path, file_name, folders, _FILE_ORDER)
    else:
        write_parts(rows, path, folders, _FILE_ORDER)


def write_shards(
    records: DataFrame,
    header: DataFrame,
    path: str,
    n_shards: int,
    order: Sequence[ColumnOrName],
) -> None:
    """Write `n_shards` SAM files, each with the header, keeping a template's records in the same shard."""
    shard_no = pmod(xxhash64("run_id", "frag_id"), lit(n_shards)).cast("int")
    headers = header.withColumn(
        "shard_no", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    rows = _file_rows(
        records.withColumn("shard_no", shard_no), headers, ["shard_no"], order
    )
    sorted_rows = rows.repartitionById(n_shards, "shard_no").sortWithinPartitions(
        "shard_no", *_FILE_ORDER
    )
    sorted_rows.select("shard_no", "line").write.partitionBy("shard_no").mode(
        "overwrite"
    ).text(path)
