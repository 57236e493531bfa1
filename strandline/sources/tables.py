"""Schemas and readers for the service's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from strandline.functions.quality import STANDARD_OFFSET

SCHEMAS = {
    "seq_runs": """run_id long, sample_name string, library_name string, platform string, layout string,
        qual_offset int, barcode_len int, adapter string, insert_mean int, read_group string""",
    "fastq_lines": "run_id long, chunk_no long, mate int, line_no long, line string, written_at timestamp",
    "seq_reads": """frag_id long, mate int, run_id long, read_name string, remark string, seq string,
        qual string, called_at timestamp""",
    "ref_contigs": "contig_id long, contig string, anno string, contig_len long",
    "ref_tiles": "contig string, tile_start long, bases string",
    "alt_placements": "placement_id long, alt_contig string, flag int, rname string, pos long, cigar string",
    "gene_exons": "contig string, exon_start long, exon_end long, gene string",
    "candidate_hits": """hit_id long, run_id long, frag_id long, mate int, read_len int, contig string,
        is_rev boolean, ref_start long, ref_end long, q_start int, q_end int, score int, cigar string, nm int,
        anchors int, tandem_score int, frac_rep double, is_origin boolean""",
    "alignments": """rec_id long, run_id long, qname string, flag int, rname string, pos long, mapq int,
        cigar string, rnext string, pnext long, tlen long, seq string, qual string, tags array<string>,
        aligned_at timestamp""",
    "sam_lines": "job_id long, shard_no long, line_no long, line string",
    "fasta_lines": "assembly_id long, file_kind string, line_no long, line string",
    "exon_hits": """donor_id long, gene string, allele string, exon_no int, flag int, unitig string,
        unitig_len int, pos int, cigar string, nm int""",
}

_RUN_DEFAULTS = {"qual_offset": STANDARD_OFFSET, "barcode_len": 0}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def with_run_columns(df: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Left join run metadata columns. Unmatched runs default to the standard quality offset and no barcode.

    Spark broadcasts the runs table as long as its files are below the session's broadcast threshold.
    """
    joined = df.join(runs.select("run_id", *columns), "run_id", "left")
    defaults = {
        name: coalesce(name, lit(value))
        for name, value in _RUN_DEFAULTS.items()
        if name in columns
    }
    return joined.withColumns(defaults)
