"""Input loaders and result formatting shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate, when

from strandline.align.index import Index
from strandline.functions import sam
from strandline.options import MappingOptions, SeededOptions
from strandline.plans.workspace import new_temp_path
from strandline.sources.fasta import Fasta
from strandline.sources.tables import table, tables
from strandline.sources.text import round_trip_through_files


def assembly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        table(spark, data_dir, "fasta_lines")
        .where("file_kind = 'fasta'")
        .drop("file_kind")
    )


def read_assemblies(spark: SparkSession, data_dir: str) -> Fasta:
    """Read the assemblies from their FASTA files."""
    return Fasta.parse(
        round_trip_through_files(assembly_lines(spark, data_dir), ["assembly_id"]),
        ["assembly_id"],
    )


def build_reference_index(
    spark: SparkSession, data_dir: str, options: MappingOptions
) -> Index:
    """Build a new reference index, including ALT placements and seeds if `options` requires them."""
    contigs, tiles = tables(spark, data_dir, "ref_contigs", "ref_tiles")
    placements = table(spark, data_dir, "alt_placements") if options.alt_aware else None
    seed_len = options.seed_len if isinstance(options, SeededOptions) else None
    return Index.of_reference(
        contigs, tiles, placements, new_temp_path(spark, "index"), seed_len
    )


def to_alignment_table(records: DataFrame) -> DataFrame:
    """Convert SAM records to an alignment table, nulling the mate-derived or `*` fields of unmapped reads."""
    fields = {
        "rname": col("rname"),
        "is_rev": sam.is_reverse(),
        "pos": col("pos"),
        "cigar": translate("cigar", "H", "S"),
    }
    nullable_fields = {
        name: when(~sam.has_flag(sam.UNMAPPED), value) for name, value in fields.items()
    }
    return records.withColumns(nullable_fields | {"segment_no": col("line_no")})
