"""Test helpers for reading job output and shuffle metrics."""

import json
import uuid
from collections import namedtuple

import pyarrow.dataset as ds

from strandline.functions.sam import FIELDS
from tests.models.common import table_to_rows

SamRecord = namedtuple("SamRecord", [*FIELDS, "tags"])


def data_files(folder):
    return sorted(
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )


def read_output_lines(folder):
    return [
        line
        for path in data_files(folder)
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def read_output_json(folder):
    return [json.loads(line) for line in read_output_lines(folder)]


def read_output_table(folder):
    return table_to_rows(ds.dataset(folder, partitioning="hive").to_table())


def read_output_fastx(folder):
    """Parse mixed FASTQ and single-line FASTA records into (title, seq, qual) tuples."""
    lines = iter(read_output_lines(folder))
    records = []
    for title in lines:
        seq, qual = next(lines), None
        if title.startswith("@"):
            assert next(lines) == "+"
            qual = next(lines)
        records.append((title[1:], seq, qual))
    return records


def read_output_sam(folder):
    """Return the SAM header lines and records, asserting that the header comes first."""
    lines = read_output_lines(folder)
    header = [line for line in lines if line.startswith("@")]
    assert lines[: len(header)] == header
    fields = (line.split("\t") for line in lines[len(header) :])
    int_indices = (1, 3, 4, 7, 8)
    return header, [
        SamRecord(
            *(int(v) if i in int_indices else v for i, v in enumerate(f[:11])), f[11:]
        )
        for f in fields
    ]


def collect(df):
    return table_to_rows(df.toArrow())


def measure_shuffle_rows(spark, action):
    """Run `action` and return its result and the number of shuffle records written by each stage."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return result, [
        jvm_context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    ]
