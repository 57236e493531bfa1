"""Preprocess parsed reads for mapping and build QC reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    left,
    length,
    lit,
    struct,
    when,
)

from strandline.functions import compare
from strandline.functions.bases import count_ambiguous, normalise
from strandline.functions.quality import (
    STANDARD_OFFSET,
    count_at_least,
    failed_instrument_filter,
    decode_phred_scores,
    to_phred33,
    usable_qual,
    without_mate_suffix,
)
from strandline.operators.seeds import SEED_LEN
from strandline.plans.ordering import with_prefix_aggregates
from strandline.plans.workspace import materialize, spread
from strandline.sources.fastq import FILE_KEY
from strandline.sources.tables import with_run_columns

READ_KEY = ["frag_id", "mate"]
LOW_BARCODE_QUALITY = 13
MIN_TRIMMED_LEN = 35


def with_standard_qual(
    reads: DataFrame, runs: DataFrame, *run_columns: str
) -> DataFrame:
    """Convert `qual` to Phred+33 (null if unusable) and add `run_columns` from the run sheet."""
    joined = with_run_columns(reads, runs, "qual_offset", *run_columns)
    return joined.withColumn("qual", to_phred33(usable_qual(), "qual_offset")).drop(
        "qual_offset"
    )


def prepare_search_reads(reads: DataFrame) -> DataFrame:
    """Return normalised reads as (frag_id, mate, bases, read_len), evenly partitioned for seed extraction."""
    partitioned = spread(reads.select(*READ_KEY, "seq"), *READ_KEY)
    return partitioned.select(
        *READ_KEY, normalise("seq").alias("bases"), length("seq").alias("read_len")
    )


def quality_trim_length(threshold: int, min_len: int = MIN_TRIMMED_LEN) -> Column:
    """Return the number of 3' bases to trim, maximising the sum of `threshold` minus quality over those bases.

    The scan from the 3' end stops once the running sum is negative, and leaves at least `min_len` bases.
    """
    threshold_code = threshold + STANDARD_OFFSET
    return expr(f"""
        CASE WHEN length(qual) > {min_len} AND ascii(right(qual, 1)) <= {threshold_code} THEN aggregate(
            transform(split(reverse(substr(qual, {min_len + 1})), ''), code -> {threshold_code} - ascii(code)),
            named_struct('walked', 0, 'sum', 0, 'highest', 0, 'cut', 0),
            (walk, shortfall) -> if(walk.sum < 0, walk, named_struct(
                'walked', walk.walked + 1,
                'sum', walk.sum + shortfall,
                'highest', greatest(walk.highest, walk.sum + shortfall),
                'cut', if(walk.sum + shortfall > walk.highest, walk.walked + 1, walk.cut))),
            walk -> walk.cut) ELSE 0 END""")


def extract_barcodes(reads: DataFrame) -> DataFrame:
    """Move the first `barcode_len` bases into `barcode`, lowercasing low-quality bases."""
    is_low_qual = (
        f"ascii(substr(qual, i + 1, 1)) < {LOW_BARCODE_QUALITY + STANDARD_OFFSET}"
    )
    bases = f"transform(split(left(seq, barcode_len), ''), (base, i) -> if({is_low_qual}, lower(base), upper(base)))"
    trimmed_columns = {
        name: expr(f"substr({name}, barcode_len + 1)") for name in ["seq", "qual"]
    }
    return reads.withColumns(
        {"barcode": expr(f"array_join({bases}, '')")} | trimmed_columns
    )


def prepare(reads: DataFrame, runs: DataFrame, trim_quality: int = 15) -> DataFrame:
    """Assign each read a `status`. For 'ok' reads, extract the barcode, quality-trim the 3' end and normalise."""
    status = (
        when(failed_instrument_filter("remark"), "filtered")
        .when(length("seq") <= col("barcode_len"), "too_short")
        .otherwise("ok")
    )
    retained_len = expr("length(seq) - n_trimmed")
    output_columns = {
        "barcode": col("barcode"),
        "seq": normalise(left("seq", retained_len)),
        "qual": left("qual", retained_len),
        "n_trimmed": col("n_trimmed"),
    }
    return (
        extract_barcodes(
            with_standard_qual(reads, runs, "barcode_len").withColumn("status", status)
        )
        .withColumn("n_trimmed", quality_trim_length(trim_quality))
        .select(
            "run_id",
            *READ_KEY,
            without_mate_suffix("read_name", "12").alias("read_name"),
            "status",
            *[
                when(col("status") == "ok", value).alias(name)
                for name, value in output_columns.items()
            ],
        )
    )


def preparation_report(prepared: DataFrame) -> DataFrame:
    """Report the number of dropped reads and the fraction of bases trimmed for each run."""
    return prepared.groupBy("run_id").agg(
        expr("count(*) AS n_reads"),
        expr("count_if(status = 'filtered') AS n_filtered"),
        expr("count_if(status = 'too_short') AS n_too_short"),
        expr(
            "try_divide(sum(n_trimmed), sum(length(seq) + n_trimmed)) AS trimmed_share"
        ),
    )


def barcode_counts(reads: DataFrame, runs: DataFrame) -> DataFrame:
    """Count fragments by run and barcode. A fragment's barcode is mate 1's followed by mate 2's."""
    barcoded_reads = with_standard_qual(reads, runs, "barcode_len").where(
        "barcode_len > 0"
    )
    read_barcode = normalise(left("seq", "barcode_len"))
    is_low_qual = count_at_least(
        left("qual", "barcode_len"), LOW_BARCODE_QUALITY
    ) < col("barcode_len")
    fragments = barcoded_reads.groupBy("run_id", "frag_id").agg(
        concat_ws(
            "", *[F.max(when(col("mate") == mate, read_barcode)) for mate in (1, 2)]
        ).alias("barcode"),
        bool_or(is_low_qual).alias("is_poor"),
        expr("bool_and(length(seq) > barcode_len) AS long_enough"),
    )
    counts = (
        fragments.where("long_enough")
        .groupBy("run_id", "barcode")
        .agg(
            count("*").alias("n_fragments"), count_if("is_poor").alias("n_low_quality")
        )
    )
    counts = materialize(counts)
    totals = counts.groupBy("run_id").agg(F.sum("n_fragments").alias("total"))
    return (
        counts.join(totals, "run_id")
        .withColumn("share", expr("n_fragments / total"))
        .drop("total")
    )


def trim_adapters(reads: DataFrame, runs: DataFrame) -> DataFrame:
    """Truncate `seq` and `qual` at `adapter_start`. An unusable `qual` becomes null."""
    retained_len = coalesce("adapter_start", length("seq"))
    trimmed_columns = {
        "seq": left("seq", retained_len),
        "qual": left(usable_qual(), retained_len),
    }
    return with_adapter_start(reads, runs).withColumns(trimmed_columns)


def with_adapter_start(
    reads: DataFrame, runs: DataFrame, min_overlap: int = 8, bases_per_error: int = 10
) -> DataFrame:
    """Add `adapter_start`: the offset of the first approximate match to a prefix of the run's adapter, or null."""
    adapter = normalise(coalesce("adapter", lit("")))
    start = compare.adapter_start(
        normalise("seq"), adapter, min_overlap, bases_per_error
    )
    return (
        with_run_columns(reads, runs, "adapter")
        .withColumn("adapter_start", start)
        .drop("adapter")
    )


def quality_report(reads: DataFrame, runs: DataFrame) -> DataFrame:
    """Report read length, ambiguous bases, base quality and unmappable read counts by run and mate."""
    quality_sum = aggregate(
        decode_phred_scores("qual"), expr("0L"), lambda acc, quality: acc + quality
    )
    read_metrics = with_standard_qual(reads, runs).select(
        "run_id",
        "mate",
        length("seq").alias("size"),
        count_ambiguous("seq").alias("ambiguous"),
        quality_sum.alias("quality"),
    )
    return read_metrics.groupBy("run_id", "mate").agg(
        expr("count(*) AS n_reads"),
        expr("sum(size) AS n_bases"),
        expr("avg(size) AS mean_len"),
        expr("max(size) AS max_len"),
        expr("sum(ambiguous) AS n_ambiguous"),
        expr(f"count_if(size < {SEED_LEN}) AS n_too_short"),
        expr("count_if(size > 0 AND 4L * ambiguous >= size) AS n_too_ambiguous"),
        expr("count_if(quality IS NULL) AS n_no_qual"),
        expr(
            "try_divide(sum(quality), sum(if(quality IS NULL, 0, size))) AS mean_quality"
        ),
    )


def join_mate_files(records: DataFrame) -> DataFrame:
    """Pair valid records from two mate files by `record_no`, returning `status` and structs `first` and `second`."""
    read = "struct(read_name, remark, seq, qual)"
    status = """CASE WHEN second IS NULL THEN 'only_1' WHEN first IS NULL THEN 'only_2'
                     WHEN first.read_name != second.read_name THEN 'name_mismatch' ELSE 'paired' END"""
    return (
        records.groupBy("run_id", "chunk_no", "record_no")
        .agg(
            expr(f"max(if(mate = 1, {read}, NULL)) AS first"),
            expr(f"max(if(mate = 2, {read}, NULL)) AS second"),
        )
        .withColumn("status", expr(status))
    )


def explode_mates(pairs: DataFrame) -> DataFrame:
    """Unpivot the output of `join_mate_files` to one row per record, keeping the pair's other columns."""
    pair_columns = [name for name in pairs.columns if name not in ("first", "second")]
    stacked = pairs.selectExpr(
        *pair_columns, "stack(2, 1, first, 2, second) AS (mate, read)"
    )
    return stacked.where("read IS NOT NULL").select(*pair_columns, "mate", "read.*")


def pair_interleaved(records: DataFrame) -> DataFrame:
    """Pair adjacent valid records with the same name, adding `end_no` (1, 2, or 0 if unpaired) and `partner_no`.

    In a group of consecutive records with the same name, every second record completes a pair. Two
    prefix scans therefore replace a sequential pass over the file: the first finds each record's
    predecessor and the second finds the start of its group.
    """
    previous = {"previous": struct("record_no", "read_name")}
    lagged = materialize(
        with_prefix_aggregates(
            records, FILE_KEY, ["record_no"], {"nth": lit(1)}, previous, dense=True
        )
    )
    matches_previous = expr("previous.read_name <=> read_name")
    grouped = with_prefix_aggregates(
        lagged,
        FILE_KEY,
        ["record_no"],
        maxima={"opened": when(~matches_previous, col("nth"))},
        dense=True,
    )
    is_mate2 = matches_previous & expr("(nth - opened) % 2 = 1")
    last_no = F.max("record_no").over(Window.partitionBy(*FILE_KEY, "first_no"))
    return (
        grouped.withColumn(
            "first_no",
            when(is_mate2, col("previous.record_no")).otherwise(col("record_no")),
        )
        .withColumn("last_no", last_no)
        .selectExpr(
            *records.columns,
            "CASE WHEN first_no = last_no THEN 0 WHEN record_no = first_no THEN 1 ELSE 2 END AS end_no",
            "nullif(first_no + last_no - record_no, record_no) AS partner_no",
        )
    )
