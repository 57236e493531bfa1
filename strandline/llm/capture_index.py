"""Build an index of archived captures, sorted by URL key and time, using an external merge sort.

Each task sorts its captures into a materialized run. The key space is then partitioned into ranges of
bounded size, and each range merges its slice of every run with a loser tree. The sort key includes the
record's archive and offset, so even the captures of a single URL can be spread across many ranges.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring_index,
    to_json,
    trim,
    when,
    zeroifnull,
)

from strandline.llm.batches import run_starts
from strandline.llm.corpus import text_or_empty
from strandline.plans.ordering import preceding_frame
from strandline.plans.workspace import materialize_lookup, materialize_table

CAPTURES_PER_RANGE = 100_000
_SORT_COLUMNS = ["url_key", "date", "archive", "offset"]
# Skips the scheme, user info, "www" and default ports; captures the host, port, path and query.
_URL_PATTERN = r"^(?:[a-z][\w+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """The form of a URL that sorts by site: "http://www.Example.org/a/?y=2&x=1#top" is "org,example)/a?x=1&y=2"."""
    # Strip control characters and escape spaces, as browsers do. Either would corrupt an index line.
    cleaned_url = regexp_replace(
        regexp_replace(lower(trim(text_or_empty(url))), r"\p{Cntrl}", ""), " ", "%20"
    )
    host, port, path, query = (
        regexp_extract(cleaned_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    sorted_query = nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
    return concat_ws(
        "?", concat(reversed_host, port, lit(")/"), trim(path, lit("/"))), sorted_query
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, using one comparison per level per item. Ties go to the earlier run."""
    readers = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next_entry(run: int) -> tuple:
        """Return the run's next entry, or a sentinel that sorts after every item if the run is exhausted."""
        for item in readers[run]:
            return False, item, run
        return True, None, run

    # Node i has children 2i and 2i + 1. The runs are the leaves, and each internal node stores the loser of its comparison.
    losers = [None] * n_runs
    winners = losers + [read_next_entry(run) for run in range(n_runs)]
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run = winners[1] if runs else (True, None, None)
    while not exhausted:
        yield item
        winner = read_next_entry(run)
        node = (run + n_runs) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run = winner


def build_capture_histories(records: DataFrame) -> DataFrame:
    """Index the records from `read_archives`, dropping their payloads.

    Adds url_key, position (a contiguous zero-based index ordered by URL key and date) and capture_no
    (a zero-based index within each URL's history). Ties are broken by archive and offset.
    """
    captures = (
        records.drop("payload")
        .withColumn("url_key", url_key(col("url")))
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    numbered = captures.withColumns(
        {"run": spark_partition_id(), "position": monotonically_increasing_id()}
    )
    runs = materialize_table(numbered, "capture-runs")

    n_ranges = max(
        runs.count() // CAPTURES_PER_RANGE + 1,
        records.sparkSession.sparkContext.defaultParallelism,
    )
    slices = runs.repartitionByRange(n_ranges, *_SORT_COLUMNS).sortWithinPartitions(
        "position"
    )
    schema = (
        runs.drop("run", "position")
        .schema.add("position", "long")
        .add("capture_no", "long")
    )
    merged = slices.mapInArrow(_merge_range, schema).withColumn(
        "range_no", spark_partition_id()
    )
    return _assign_global_positions(materialize_table(merged, "capture-index"))


def write_cdxj(histories: DataFrame, path: str) -> None:
    """Write the output of `build_capture_histories` to the new directory `path` as CDXJ.

    CDXJ is the index format used by replay tools. Concatenating the part files in name order gives one
    sorted file.
    """
    metadata = struct(
        "url",
        when(col("record_type") == "revisit", "warc/revisit").alias("mime"),
        col("payload_digest").alias("digest"),
        "length",
        "offset",
        substring_index("archive", "/", -1).alias("filename"),
    )
    line = concat_ws(
        " ", "url_key", regexp_replace("date", r"\..*|\D", ""), to_json(metadata)
    )
    histories.orderBy("position").select(line).write.text(path)


def _assign_global_positions(merged: DataFrame) -> DataFrame:
    """Convert `position` and `capture_no` from per-range to global indices.

    Only the first URL history in a range can continue from an earlier range.
    """
    range_stats = merged.groupBy("range_no").agg(
        count("*").alias("size"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        (max_by("capture_no", "position") + 1).alias("n_last"),
    )
    range_window = Window.orderBy("range_no")
    running_count = F.sum("n_last").over(
        Window.partitionBy("last_key").orderBy("range_no")
    )
    is_continuation = lag("last_key").over(range_window) == col("first_key")
    offsets = range_stats.withColumn("so_far", running_count).select(
        "range_no",
        zeroifnull(F.sum("size").over(preceding_frame(range_window))).alias("before"),
        when(is_continuation, lag("so_far").over(range_window))
        .otherwise(0)
        .alias("begun"),
    )
    global_indices = {
        "position": expr("position + before"),
        "capture_no": expr("capture_no + if(capture_no = position, begun, 0)"),
    }
    return (
        merged.join(materialize_lookup(offsets), "range_no")
        .withColumns(global_indices)
        .drop(*offsets.columns)
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range's run slices, which arrive consecutively, and assign per-range `position` and `capture_no`."""
    if not (batches := list(batches)):
        return
    captures = pa.Table.from_batches(batches)
    keys = list(
        zip(
            *(captures[name].to_pylist() for name in _SORT_COLUMNS),
            range(len(captures)),
        )
    )
    bounds = [*np.flatnonzero(run_starts(captures["run"].to_numpy())), len(captures)]
    order = [
        key[-1]
        for key in merge_runs([keys[start:end] for start, end in pairwise(bounds)])
    ]
    merged = captures.drop_columns(["run", "position"]).take(order)
    positions = np.arange(len(order))
    history_starts = np.maximum.accumulate(
        positions * run_starts(merged["url_key"].to_numpy())
    )
    merged = merged.append_column("position", [positions]).append_column(
        "capture_no", [positions - history_starts]
    )
    yield from merged.to_batches()
