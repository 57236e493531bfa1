"""Jobs that prepare references: indexing FASTA files and writing analysis sets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from strandline.align.index import Index
from strandline.operators.reference import (
    REFERENCE_SETS,
    build_reference_sets,
    with_alt_flag,
)
from strandline.operators.seeds import MAX_OCCURRENCES, SEED_LEN
from strandline.plans.ordering import top_n_per_group, number_rows
from strandline.plans.workspace import run_concurrently, materialize
from strandline.sources.fasta import Fasta, fasta_text
from strandline.sources.sam import placement_line, read_placements
from strandline.sources.text import write_parts


def index_files(
    spark: SparkSession,
    fasta_path: str,
    index_path: str,
    alt_path: str | None = None,
    seed_len: int = SEED_LEN,
    max_occurrences: int = MAX_OCCURRENCES,
    piece_keys: bool = False,
) -> Index:
    """Index a single reference from FASTA files. The file at `alt_path` lists ALT contigs and their placements."""
    fasta = Fasta.read(spark, fasta_path)
    records = number_rows(fasta.records(), [], fasta.key, "contig_id")
    contigs = records.selectExpr(
        "contig_id", "name AS contig", "remark AS anno", "seq_len AS contig_len"
    )
    flagged_contigs = with_alt_flag(
        contigs, read_placements(spark, alt_path) if alt_path else None
    )
    tiles = materialize(
        fasta.tiles()
        .join(records, fasta.key)
        .select("contig_id", "tile_start", "bases")
    )
    build_options = {"max_occurrences": max_occurrences, "piece_keys": piece_keys}
    return Index.build(
        flagged_contigs, tiles, index_path, seed_len, **build_options
    ).verify()


def add_files(
    spark: SparkSession, fasta_path: str, index_path: str, alt_path: str | None = None
) -> Index:
    """Append contigs that are not yet in the index, such as decoys or ALT contigs.

    FASTA records are deduplicated by name, keeping the first occurrence.
    """
    index = Index.load(spark, index_path, verify=False)
    fasta = Fasta.read(spark, fasta_path)
    contigs = fasta.records().withColumnsRenamed(
        {"name": "contig", "remark": "anno", "seq_len": "contig_len"}
    )
    new_contigs = top_n_per_group(contigs, ["contig"], fasta.key).join(
        index.contigs, "contig", "anti"
    )
    next_id = index.contigs.selectExpr("nvl(max(contig_id) + 1, 0)").first()[0]
    records = number_rows(new_contigs, [], fasta.key, "contig_id").withColumn(
        "contig_id", col("contig_id") + next_id
    )
    tiles = materialize(
        fasta.tiles().join(records, fasta.key).select("contig", "tile_start", "bases")
    )
    return index.with_contigs(
        records, tiles, read_placements(spark, alt_path) if alt_path else None
    ).verify()


def index_assemblies(fasta: Fasta, index_path: str, seed_len: int = SEED_LEN) -> Index:
    """Index each FASTA file separately in a shared store, using the file key as the index scope."""
    column_mapping = {
        "record_no": "contig_id",
        "name": "contig",
        "remark": "anno",
        "seq_len": "contig_len",
    }
    contigs = with_alt_flag(fasta.records().withColumnsRenamed(column_mapping), None)
    tiles = materialize(fasta.tiles().withColumnsRenamed(column_mapping))
    return Index.build(contigs, tiles, index_path, seed_len, fasta.file_key).verify()


def describe_index(index: Index) -> DataFrame:
    """Return the sequence dictionary with `n_holes`, `n_seeds` and `n_unique_seeds` for each contig."""
    contig_key = [*index.scope, "contig_id"]
    by_seed = index.seeds.groupBy(*index.scope, "seed")
    unique_seeds = by_seed.agg(
        F.min("contig_id").alias("contig_id"), count("*").alias("n")
    ).where("n = 1")
    metric_sources = {
        "n_holes": index.holes,
        "n_seeds": index.seeds,
        "n_unique_seeds": unique_seeds,
    }
    contig_stats = index.contigs
    for metric, df in metric_sources.items():
        contig_stats = contig_stats.join(
            df.groupBy(*contig_key).agg(count("*").alias(metric)), contig_key, "left"
        )
    return contig_stats.fillna(0, list(metric_sources))


def write_reference_sets(
    contigs: DataFrame,
    tiles: DataFrame,
    placements: DataFrame,
    output: str,
    set_names: Sequence[str] = tuple(REFERENCE_SETS),
) -> DataFrame:
    """Write each analysis set as FASTA, along with its ALT contig placements. Returns the contigs in each set."""
    set_contigs = materialize(
        build_reference_sets(contigs, tiles, placements, set_names)
    )
    fasta_lines = fasta_text(
        set_contigs.select("set_name", "contig_no", "contig", "anno"), tiles
    )
    set_placements = placements.join(
        set_contigs.selectExpr("set_name", "contig AS alt_contig"), "alt_contig"
    )
    run_concurrently(
        contigs.sparkSession,
        partial(
            write_parts,
            fasta_lines,
            f"{output}/fasta",
            ["set_name"],
            ["contig_no", "tile_start"],
        ),
        partial(
            write_parts,
            set_placements,
            f"{output}/alt",
            ["set_name"],
            ["placement_id"],
            placement_line(),
        ),
    )
    return set_contigs
