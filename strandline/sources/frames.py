"""Read binary files of any size in parallel, for formats where each frame only locates the next one.

A file is read as a sequence of *chunks* (file, chunk, data). The offset of each chunk's first complete frame
is detected speculatively. The bytes between the complete frames of two chunks form a *boundary span* (seam),
which must itself parse as complete frames. Since the first span begins at the start of the file, validating
every span confirms every candidate offset; a candidate that fails validation is discarded.
"""

import struct
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from strandline.functions.compare import arrow_function
from strandline.plans.ordering import top_n_per_group, with_prefix_aggregates
from strandline.plans.workspace import materialize_table

CHUNK_BYTES = 1 << 18
CHUNK_SCHEMA = "file string, chunk long, data binary"
LAST_BYTE = "\0"

FrameEnd = Callable[[bytes, int], int | None]
"""Returns the end of the frame at an offset, or None if none starts there. May raise `struct.error` if truncated."""


def chunk_batch(file: str, chunk: int, data: bytes) -> pa.RecordBatch:
    return pa.record_batch([[file], [chunk], [data]], ["file", "chunk", "data"])


def _splits_to_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (file, chunk_id), split_rows in groupby(rows, lambda row: row[:2]):
        buffer = bytearray()
        for *_, segment in split_rows:
            buffer += segment + LAST_BYTE.encode()
            if len(buffer) >= size:
                yield chunk_batch(file, chunk_id, bytes(buffer))
                chunk_id, buffer = chunk_id + 1, bytearray()
        yield chunk_batch(file, chunk_id, bytes(buffer))


def read_chunks(spark: SparkSession, path: str, magic: bytes) -> DataFrame:
    """Read all files under a path as chunks. Each file must start with `magic` and end with a zero byte.

    Spark only splits text input, so the files are read as text with the zero byte as the line separator.
    """
    lines = spark.read.text(path, lineSep=LAST_BYTE, recursiveFileLookup=True)
    size = CHUNK_BYTES
    segments = lines.selectExpr(
        "_metadata.file_path",
        "2 * _metadata.file_block_start AS first",
        "binary(value)",
    )
    chunks = materialize_table(
        segments.mapInArrow(
            lambda batches: _splits_to_chunks(batches, size), CHUNK_SCHEMA
        ),
        "chunks",
    )
    file_signatures = chunks.groupBy("file").agg(
        expr(f"min_by(substr(data, 1, {len(magic)}), chunk) AS magic")
    )
    invalid_file = F.min(when(col("magic") != magic, col("file")))
    n_files, invalid_file = file_signatures.agg(count("*"), invalid_file).first()
    if invalid_file or n_files < len(lines.inputFiles()):
        raise ValueError(
            f"{invalid_file or f'an empty file under {path}'} is not of the expected format"
        )
    return chunks


def _scan_frames(
    data: bytes, offset: int, frame_end: FrameEnd, first_end: FrameEnd
) -> tuple[int, int, str | None]:
    """Return the number of complete frames from `offset`, their end offset, and any error in the remaining bytes."""
    n_frames = 0
    while offset < len(data):
        try:
            end = (frame_end if n_frames else first_end)(data, offset)
        except struct.error:
            end = len(data) + 1
        if end is None or end > len(data):
            return (
                n_frames,
                offset,
                "cut short" if end else "damaged or not of the expected format",
            )
        n_frames, offset = n_frames + 1, end
    return n_frames, offset, None


def guesses(chunks: pa.Array, *, frame_end: FrameEnd) -> pa.Array:
    """Find each chunk's first offset from which consecutive frames run to its end. The last may be truncated."""

    def find_candidate(data: bytes) -> dict:
        for start in range(len(data)):
            n_frames, stop, error = _scan_frames(data, start, frame_end, frame_end)
            if n_frames and error in (None, "cut short"):
                return {"entry": start, "stop": stop, "n_frames": n_frames}
        return {}

    result_type = pa.struct(
        [(name, pa.int32()) for name in ("entry", "stop", "n_frames")]
    )
    return pa.array((find_candidate(chunk.as_py()) for chunk in chunks), result_type)


def checked_seams(
    parts: pa.Array, opens_file: pa.Array, *, frame_end: FrameEnd, first_end: FrameEnd
) -> pa.Array:
    def validate_span(segments: list[bytes], is_first: bool) -> tuple:
        data = b"".join(segments)
        n_frames, _, error = _scan_frames(
            data, 0, frame_end, first_end if is_first else frame_end
        )
        return data, n_frames, error

    result_type = pa.struct(
        [("data", pa.binary()), ("n_frames", pa.int32()), ("flaw", pa.string())]
    )
    return pa.array(
        map(validate_span, parts.to_pylist(), opens_file.to_pylist()), result_type
    )


def _find_boundary_spans(
    candidates: DataFrame, frame_end: FrameEnd, first_end: FrameEnd
) -> DataFrame:
    """Build and validate boundary spans, each from chunk `opened_by` (-1 for the first) to chunk `closed_by`."""
    head_sql = "if(entry IS NULL, data, substr(data, 1, entry)) AS head"
    chunk_edges = candidates.selectExpr(
        "file",
        "chunk",
        "entry",
        head_sql,
        "if(entry IS NULL, NULL, substr(data, stop + 1)) AS tail",
    )
    span_start = {"opened_by": when(col("entry").isNotNull(), col("chunk"))}
    segments_sql = "stack(2, nvl(opened_by, -1), head, if(entry IS NULL, NULL, chunk), chunk, tail, NULL)"
    result_schema = "data binary, n_frames int, flaw string"
    validate_udf = arrow_function(
        checked_seams, result_schema, frame_end=frame_end, first_end=first_end
    )
    return (
        with_prefix_aggregates(chunk_edges, ["file"], ["chunk"], maxima=span_start)
        .selectExpr("file", "chunk", f"{segments_sql} AS (opened_by, data, closed_by)")
        .where("data IS NOT NULL")
        .groupBy("file", "opened_by")
        .agg(
            expr("sort_array(collect_list((chunk, data))).data AS parts"),
            F.max("closed_by").alias("closed_by"),
        )
        .withColumn("checked", validate_udf("parts", col("opened_by") < 0))
        .select("file", "opened_by", "closed_by", "checked.*")
    )


def align_chunks_to_frames(
    chunks: DataFrame, frame_end: FrameEnd, first_end: FrameEnd | None = None
) -> DataFrame:
    """Realign chunks so each holds `n_frames` complete frames. Raises ValueError if a file does not parse as frames.

    Each file starts with chunk 0, whose first frame is parsed with `first_end` if given.
    """
    candidate_udf = arrow_function(
        guesses, "entry int, stop int, n_frames int", frame_end=frame_end
    )
    candidates = materialize_table(
        chunks.withColumn("guess", candidate_udf("data")).select(
            *chunks.columns, "guess.*"
        ),
        "frames",
    )
    while True:
        spans = materialize_table(
            _find_boundary_spans(candidates, frame_end, first_end or frame_end), "seams"
        )
        first_invalid_spans = top_n_per_group(
            spans.where("flaw IS NOT NULL").drop("data"), ["file"], ["opened_by"]
        )
        if first_invalid_spans.isEmpty():
            break
        if fatal_error := first_invalid_spans.where(
            "closed_by IS NULL OR flaw != 'cut short'"
        ).head():
            raise ValueError(f"{fatal_error.file} is {fatal_error.flaw}")
        flagged = candidates.join(
            first_invalid_spans.selectExpr("file", "closed_by AS chunk", "flaw"),
            ["file", "chunk"],
            "left",
        )
        candidates = flagged.withColumn(
            "entry", expr("if(flaw IS NULL, entry, NULL)")
        ).drop("flaw")
    trimmed_chunks = candidates.where("entry IS NOT NULL").withColumn(
        "data", expr("substr(data, entry + 1, stop - entry)")
    )
    boundary_chunks = spans.selectExpr(
        "file", "2 * opened_by + 2 AS chunk", "data", "n_frames"
    )
    return boundary_chunks.union(
        trimmed_chunks.selectExpr("file", "2 * chunk + 1", "data", "n_frames")
    )
