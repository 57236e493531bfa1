"""Read and write BAM, the compressed binary form of SAM. Both directions split each file across many tasks."""

import gzip
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    format_string,
    length,
    lit,
    lpad,
    posexplode,
    regexp_replace,
    struct,
    translate,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandline.functions import cigar, sam
from strandline.functions.compare import arrow_function
from strandline.kernels import bam
from strandline.plans.ordering import number_rows, with_prefix_aggregates
from strandline.plans.workspace import ensure_min_parallelism, materialize_lookup
from strandline.sources import frames
from strandline.sources.sam import replicate_header
from strandline.sources.text import concat_part_files

# Patterns for the TYPE:VALUE part that follows a tag's name.
_NUMBER_PATTERN = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_TAG_VALUE_PATTERNS = [
    "A:[!-~]",
    "i:[-+]?[0-9]+",
    f"f:{_NUMBER_PATTERN}",
    r"Z:[^\x00]*",
    "H:(?:[0-9A-F]{2})*+",
    f"B:[cCsSiIf](?:,{_NUMBER_PATTERN})*+",
]
_RECORD_SCHEMA = """file string, record_no long, qname string, flag int, contig_no int, pos long, mapq int, cigar string,
    mate_contig_no int, pnext long, tlen long, seq string, qual string, tags array<string>"""
# Upper bound on the pieces per decompressed chunk, even when a boundary span has merged many chunks.
_PIECES_PER_CHUNK = 1 << 16


def _with_contig_numbers(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `contig_no` and `mate_contig_no`: -1 for *, and null for an unknown name."""
    numbered = records.withColumn("mate_rname", expr("if(rnext = '=', rname, rnext)"))
    for name_col, number_col in [
        ("rname", "contig_no"),
        ("mate_rname", "mate_contig_no"),
    ]:
        numbered = numbered.join(
            dictionary.selectExpr(
                f"contig AS {name_col}", f"contig_no AS {number_col}"
            ),
            name_col,
            "left",
        )
        numbered = numbered.withColumn(
            number_col, expr(f"int(if({name_col} = '*', -1, {number_col}))")
        )
    return numbered.select(*records.columns, "contig_no", "mate_contig_no")


def _first_unencodable_field(partition_col: str) -> Column:
    """Return `bad_<field>` for the first field that cannot be encoded as BAM, or null if all are valid."""
    seq = col("seq")
    qual = col("qual")
    cigar_missing = col("cigar") == "*"
    n_bases = when(seq == "*", 0).otherwise(length(seq))
    checks = {
        partition_col: col(partition_col).isNotNull(),
        "qname": col("qname").rlike(r"^[!-~]{1,254}\z"),
        "flag": col("flag").between(0, 2**16 - 1),
        "rname": col("contig_no").isNotNull(),
        "pos": col("pos").between(0, 2**31 - 1),
        "mapq": col("mapq").between(0, 2**8 - 1),
        "cigar": cigar_missing | cigar.is_well_formed("cigar"),
        "rnext": col("mate_contig_no").isNotNull(),
        "pnext": col("pnext").between(0, 2**31 - 1),
        "tlen": col("tlen").between(-(2**31), 2**31 - 1),
        "seq": seq.isNotNull()
        & (cigar_missing | (seq == "*") | sam.seq_length_matches_cigar()),
        "qual": (qual == "*") | (qual.rlike(r"^[!-~]*+\z") & (length(qual) == n_bases)),
    }
    return coalesce(
        *[
            when(is_valid, None).otherwise(f"bad_{name}")
            for name, is_valid in checks.items()
        ]
    )


def _stored_fields() -> Column:
    """Build a struct of `encode_record` arguments. The first tag of each name is kept if it is well-formed."""
    tag_pattern = rf"^[A-Za-z][A-Za-z0-9]:(?:{'|'.join(_TAG_VALUE_PATTERNS)})\z"
    tag_names = expr(
        "transform(tags, tag -> if(tag LIKE '__:_:%', left(tag, 2), NULL))"
    )
    deduplicated_tags = F.filter(
        "tags", lambda tag, i: array_position(tag_names, tag.substr(1, 2)) == i + 1
    )
    normalized_seq = regexp_replace(
        translate("seq", bam.BASES.lower(), bam.BASES), f"[^{bam.BASES}]", "N"
    )
    overrides = {
        "rname": col("contig_no"),
        "rnext": col("mate_contig_no"),
        "seq": when(col("seq") == "*", "").otherwise(normalized_seq),
        "tags": coalesce(
            F.filter(deduplicated_tags, lambda tag: tag.rlike(tag_pattern)), array()
        ),
    }
    return struct(
        *[overrides.get(name, col(name)).alias(name) for name in [*sam.FIELDS, "tags"]]
    )


def _encode_int32(value: Column) -> Column:
    return unhex(
        regexp_replace(lpad(F.hex(value), 8, "0"), "(..)(..)(..)(..)", "$4$3$2$1")
    )


def _encode_header(dictionary: DataFrame) -> DataFrame:
    """Encode the header as (place, section, data) rows, plus an empty EOF row after the records (section 4)."""
    hd_line = "@HD\tVN:1.6\n"
    sq_line = format_string("@SQ\tSN:%s\tLN:%d\n", "contig", "contig_len").cast(
        "binary"
    )
    name = expr("binary(contig) || x'00'")
    contig_entry = concat(
        _encode_int32(length(name)), name, _encode_int32(col("contig_len"))
    )
    text_len = zeroifnull(F.sum(length(sq_line))) + len(hd_line)
    file_sections = {
        0: concat(lit(bam.MAGIC), _encode_int32(text_len), lit(hd_line.encode())),
        2: _encode_int32(F.count("*")),
    }
    file_sections = create_map(
        *[lit(item) for pair in [*file_sections.items(), (5, b"")] for item in pair]
    )
    file_rows = dictionary.agg(file_sections.alias("parts")).select(
        lit(0).alias("place"), explode("parts")
    )
    contig_rows = dictionary.select(
        "contig_no", explode(create_map(lit(1), sq_line, lit(3), contig_entry))
    )
    return contig_rows.union(file_rows).toDF("place", "section", "data")


def _compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress sorted (file, data, record) rows into BGZF blocks, omitting each block's last byte (always zero)."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    block_numbers = count()
    for file, file_rows in groupby(rows, lambda row: row[0]):
        buffer = bytearray()
        for _, data, record in file_rows:
            data = bam.encode_record(*record.values()) if record else data
            while buffer and (not data or len(buffer) + len(data) > bam.BLOCK_BYTES):
                yield frames.chunk_batch(
                    file,
                    next(block_numbers),
                    bam.compress_block(buffer[: bam.BLOCK_BYTES])[:-1],
                )
                del buffer[: bam.BLOCK_BYTES]
            buffer += data
        for start in range(0, max(len(buffer), 1), bam.BLOCK_BYTES):
            yield frames.chunk_batch(
                file,
                next(block_numbers),
                bam.compress_block(buffer[start : start + bam.BLOCK_BYTES])[:-1],
            )


def write_bam(
    records: DataFrame,
    contigs: DataFrame,
    path: str,
    partition_col: str = "run_id",
    sort_col: str = "rec_id",
) -> DataFrame:
    """Write one `all.bam` per value of `partition_col`, sorted by `sort_col`, overwriting `path`.

    Spark sizes the part files by data volume, since each must be concatenated into its file afterwards.
    Returns the records that cannot be encoded as BAM, with a `reason` column.
    """
    dictionary = number_rows(contigs, [], ["contig_id"], "contig_no")
    validated = _with_contig_numbers(records, dictionary).withColumn(
        "reason", _first_unencodable_field(partition_col)
    )
    body = validated.where("reason IS NULL").withColumns(
        {"section": lit(4), "record": _stored_fields()}
    )
    body = body.select(partition_col, "section", col(sort_col).alias("place"), "record")
    rows = replicate_header(
        _encode_header(dictionary), records, partition_col
    ).unionByName(body, True)
    sort_keys = [partition_col, "section", "place"]
    (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(f"string({partition_col}) AS file", "data", "record")
        .mapInArrow(_compress_blocks, frames.CHUNK_SCHEMA)
        .withColumnRenamed("file", partition_col)
        .sortWithinPartitions(partition_col, "chunk")
        .selectExpr(partition_col, "string(data) AS value")
        .write.partitionBy(partition_col)
        .option("partitionOverwriteMode", "static")
        .mode("overwrite")
        .text(path, lineSep=frames.LAST_BYTE)
    )
    concat_part_files(records.sparkSession, path, "all.bam", 1, frames.LAST_BYTE)
    return validated.where("reason IS NOT NULL").select(*records.columns, "reason")


def _decompress_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, chunk, data in zip(*batch.columns):
            with gzip.open(pa.BufferReader(data.as_buffer())) as stream:
                for piece_no, piece in enumerate(iter(partial(stream.read, size), b"")):
                    yield frames.chunk_batch(
                        file.as_py(),
                        chunk.as_py() * _PIECES_PER_CHUNK + piece_no,
                        piece,
                    )


def _decode_records(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode (file, frames_before, data) chunks into records, skipping each file's first frame (the header)."""
    for batch in batches:
        for scalars in zip(*batch.columns):
            (file, frames_before, data), rows = (
                scalar.as_py() for scalar in scalars
            ), []
            offset = 0 if frames_before else bam.header_end(data, 0)
            while offset < len(data):
                rows.append(
                    (
                        file,
                        max(frames_before - 1, 0) + len(rows),
                        *bam.decode_record(data, offset),
                    )
                )
                offset = bam.record_end(data, offset)
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def contig_names(headers: pa.Array) -> pa.Array:
    names = (
        [name for name, _ in bam.parse_header_contigs(header)][1:]
        for header in headers.to_pylist()
    )
    return pa.array(names, pa.list_(pa.string()))


def _raise_on_invalid_files(invalid_files: DataFrame, reason: str) -> None:
    if first_invalid := invalid_files.select("file").head():
        raise ValueError(f"{first_invalid.file} is {reason}")


def _read_decompressed_chunks(
    spark: SparkSession, path: str, file_sizes: DataFrame
) -> DataFrame:
    """Read and decompress chunks, checking that each file consists of complete blocks and ends with the EOF block."""
    compressed = frames.align_chunks_to_frames(
        frames.read_chunks(spark, path, bam.BLOCK_MAGIC), bam.block_end
    )
    eof_block = bam.compress_block(b"")
    last_bytes = expr(
        f"max_by(substr(data, -{len(eof_block)}), if(n_frames > 0, chunk, -1)) AS last"
    )
    file_stats = (
        compressed.groupBy("file")
        .agg(last_bytes, F.sum(length("data")).alias("n_read"))
        .join(file_sizes, "file")
    )
    _raise_on_invalid_files(
        file_stats.where((col("last") != eof_block) | (col("n_read") != col("length"))),
        "cut short",
    )
    decompress = partial(_decompress_chunks, size=frames.CHUNK_BYTES)
    return ensure_min_parallelism(compressed.drop("n_frames")).mapInArrow(
        decompress, frames.CHUNK_SCHEMA
    )


def read_bam(spark: SparkSession, path: str) -> DataFrame:
    """Read all BAM files under a path as records with `file`, `record_no`, the SAM fields and `tags`.

    Raises ValueError if a file is not BAM or is truncated, even if only its EOF block is missing.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_sizes = files.selectExpr("_metadata.file_path AS file", "length")
    chunks = frames.align_chunks_to_frames(
        _read_decompressed_chunks(spark, path, file_sizes),
        bam.record_end,
        bam.header_end,
    )
    headers = chunks.where("chunk = 0 AND n_frames > 0")
    _raise_on_invalid_files(
        file_sizes.join(headers, "file", "anti"), "not of the expected format"
    )
    contig_lookup = headers.withColumn(
        "names", arrow_function(contig_names, "array<string>")("data")
    )
    contig_lookup = materialize_lookup(
        contig_lookup.select("file", posexplode("names"))
    )

    prefix_counts = with_prefix_aggregates(
        chunks.drop("data"), ["file"], ["chunk"], {"frames_before": col("n_frames")}
    )
    numbered = chunks.join(materialize_lookup(prefix_counts), ["file", "chunk"]).select(
        "file", "frames_before", "data"
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    records = numbered.mapInArrow(
        partial(_decode_records, schema=schema), _RECORD_SCHEMA
    )
    for number_col, name_col in [("contig_no", "rname"), ("mate_contig_no", "rnext")]:
        records = records.join(
            contig_lookup.toDF("file", number_col, name_col),
            ["file", number_col],
            "left",
        )
    rnext_sql = "CASE WHEN rnext IS NULL THEN '*' WHEN mate_contig_no = contig_no THEN '=' ELSE rnext END"
    resolved = records.withColumns(
        {"rname": expr("nvl(rname, '*')"), "rnext": expr(rnext_sql)}
    )
    return resolved.select("file", "record_no", *sam.FIELDS, "tags")
