import gzip
import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from hashlib import sha1
from itertools import chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from strandline.llm import capture_index, queries, warc
from tests.llm.samples import PAGES, same_rows


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=20))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.merge_runs(runs)) == sorted(chain(*runs))


def test_edge_case_pages_round_trip_through_archives(spark, corpus, tmp_path):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if other_html == html and other_id is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        )
    index = queries.web_archive_index(spark, corpus, str(tmp_path))
    assert same_rows(index.select(index.columns[:5]), expected)
    cdxj_lines = b"".join(
        part.read_bytes() for part in sorted((tmp_path / "index").glob("part-*"))
    ).splitlines()
    sorted_rows = index.orderBy("position").collect()
    assert [line.split(b" ")[0].decode() for line in cdxj_lines] == [
        row.url_key for row in sorted_rows
    ]

    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for row in warc.read_archives(spark, str(tmp_path / "archives")).collect():
        assert row.payload == (
            payloads[row.page_id] if row.record_type == "response" else None
        )
        member = Path(row.archive.removeprefix("file:")).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_capture_history_is_sorted_across_runs_and_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(capture_index, "CAPTURES_PER_RANGE", 20)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4500)
    urls = [
        "http://www.Example.org:80/a/?y=2&x=1#top",
        "https://example.org/a?x=1&y=2",
        "http://b.example.com:8080",
    ]
    start = datetime(2024, 1, 1, tzinfo=UTC)
    pages = [
        (n, urls[n % 3], "", start + timedelta(hours=n * 37 % 150)) for n in range(150)
    ]
    schema = "page_id long, url string, html string, captured_at timestamp"
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, schema), path)
    index = (
        capture_index.build_capture_histories(warc.read_archives(spark, path))
        .orderBy("position")
        .collect()
    )
    assert Counter(row.url_key for row in index) == {
        "com,example,b:8080)/": 50,
        "org,example)/a?x=1&y=2": 100,
    }
    assert [row.page_id for row in index] == sorted(
        range(150), key=lambda n: (n % 3 != 2, pages[n][3])
    )
    assert [(row.position, row.capture_no) for row in index] == list(
        enumerate([*range(50), *range(100)])
    )
    assert index[50].date == "2024-01-01T00:00:00Z"


def test_reads_large_records_and_rejects_truncated_archives(spark, tmp_path):
    pages = spark.range(2, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(id, 17000000) AS html"
    )
    warc.write_archives(pages, str(tmp_path / "whole"))
    assert same_rows(
        warc.read_archives(spark, str(tmp_path / "whole")).select("payload_bytes"),
        [(17_000_000,)] * 2,
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        next((tmp_path / "whole").glob("part-*")).read_bytes()[:-100]
    )
    with pytest.raises(PythonException, match="ends inside"):
        warc.read_archives(spark, str(tmp_path / "cut.warc.gz")).count()


def test_archives_roll_over_at_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5000)
    noise = (
        "array_join(transform(sequence(0, id), n -> sha2(concat(id, ' ', n), 256)), '')"
    )
    pages = spark.range(60, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", f"{noise} AS html"
    )
    warc.write_archives(pages, str(tmp_path / "archives"))
    records = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert sorted(row.page_id for row in records) == list(range(60))
    assert max(row.offset for row in records) < 5000
    archives = [path.read_bytes() for path in (tmp_path / "archives").glob("*.warc.gz")]
    assert len(archives) > 10 and sum(len(archive) < 5000 for archive in archives) <= 1
    assert all(
        gzip.decompress(archive).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for archive in archives
    )


def test_resolve_revisits_restores_payloads_with_skewed_join_key(
    spark, tmp_path, salting
):
    pages = PAGES + [
        (1000 + n, f"http://example.org/{n}", "not found " * 200) for n in range(30)
    ]
    warc.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string"),
        str(tmp_path / "a"),
    )
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "a")))
    assert records.where("refers_to = 1029").count() == 29
    restored = records.selectExpr("page_id", "CAST(payload AS string)")
    assert same_rows(restored, [(page_id, html or "") for page_id, _, html in pages])


def test_cdxj_lines_are_sorted_and_point_to_warc_records(spark, tmp_path):
    pages = [
        *PAGES,
        (1000, " http://example.org/a b\n", "x"),
        (1001, "http://example.org/a", "y"),
    ]
    warc.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string"),
        str(tmp_path / "a"),
    )
    histories = capture_index.build_capture_histories(
        warc.read_archives(spark, str(tmp_path / "a"))
    )
    capture_index.write_cdxj(histories, str(tmp_path / "index"))
    text = b"".join(
        part.read_bytes() for part in sorted((tmp_path / "index").glob("part-*"))
    )
    lines = [line.split(b" ", 2) for line in text.splitlines()]
    assert len(lines) == len(pages) and lines == sorted(
        lines, key=lambda line: line[:2]
    )
    for _, timestamp, json_block in lines:
        location = json.loads(json_block)
        member = (tmp_path / "a" / location["filename"]).read_bytes()[
            location["offset"] :
        ][: location["length"]]
        assert timestamp == b"19700101000000" and gzip.decompress(member).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )
