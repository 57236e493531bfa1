from tests.models.alignments import carry_insert_models, read_key
from tests.models.common import group_by
from tests.models.mapping import (
    assert_max_failure_rate,
    assert_valid_alignment,
    best_candidate_score,
    clip_adjusted_score,
)
from tests.models.reads import is_filtered, decode_qualities


def stream_fastq_pairs(data):
    for r1, r2 in data.pairs():
        yield r1.run_id, r1.chunk_no, r1.record_no, r1.name, r1.seq, r1.qual, r2.seq, r2.qual, max(
            r1.written_at, r2.written_at
        )


def check_stream_align_reads(data, rows):
    reads = {
        read[:2]: read.seq
        for read in data.seq_reads
        if data.runs[read.run_id].platform == "short"
    }
    assert sorted(row[:2] for row in rows) == sorted(reads)
    for row in rows:
        assert_valid_alignment(data, reads[row[:2]], row)
    imperfect_rows = [
        row for row in rows if clip_adjusted_score(row) < len(reads[row[:2]])
    ]
    assert_max_failure_rate(
        [
            row
            for row in imperfect_rows
            if clip_adjusted_score(row)
            < best_candidate_score(data, reads[row[:2]], True)
        ],
        len(rows),
        0.01,
    )


def stream_run_yield(data):
    reads_by_run_hour = group_by(
        data.seq_reads,
        lambda read: (
            read.run_id,
            read.called_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    for key, reads in reads_by_run_hour.items():
        q30_bases = sum(
            quality >= 30
            for read in reads
            for quality in decode_qualities(data, read) or []
        )
        yield *key, len(reads), sum(len(read.seq) for read in reads), sum(
            map(is_filtered, reads)
        ), q30_bases


def stream_alignment_upsert(data):
    for key, records in group_by(
        (record for record in data.alignments if not record.flag & 2304), read_key
    ).items():
        latest = max(records, key=lambda record: (record.aligned_at, record.rec_id))
        yield *key, latest.rec_id, *latest[3:8], latest.aligned_at, len(records)


def stream_insert_models(data):
    return carry_insert_models(data)
