"""Jobs that export typed gene data: reads as FASTQ, unitigs as FASTA and genotype calls as TSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, explode, expr, format_string

from strandline.sources.fastq import format_record
from strandline.sources.text import write_parts


def write_gene_reads(reads: DataFrame, output: str) -> None:
    """Write `typed_gene_reads` output as FASTQ partitioned by run and gene. Skips records with no sequence."""
    fastq_record = format_record(
        "fastq_name",
        "seq",
        expr("if(qual != '*' AND length(qual) = length(seq), qual, NULL)"),
    )
    write_parts(
        reads.where("seq != '*'"),
        f"{output}/genes",
        ["run_id", "gene"],
        ["qname", "mate"],
        fastq_record,
    )


def write_unitigs(unitigs: DataFrame, output: str) -> None:
    """Write unitigs as FASTA partitioned by sample and gene, with each unitig's support in its header."""
    fasta_record = format_string(
        ">utg%d support=%d\n%s", "unitig_no", "support", "bases"
    )
    write_parts(
        unitigs,
        f"{output}/unitigs",
        ["sample_name", "gene"],
        ["unitig_no"],
        fasta_record,
    )


def write_genotypes(genotypes: DataFrame, output: str) -> None:
    """Write genotype calls as TSV: the top-ranked call per donor and gene to list=top, and all calls to list=all."""
    exploded = genotypes.withColumn(
        "list", explode(expr("if(rank_no = 1, array('top', 'all'), array('all'))"))
    )
    tsv_line = concat_ws("\t", *genotypes.columns)
    write_parts(
        exploded,
        f"{output}/genotypes",
        ["list"],
        ["donor_id", "gene", "rank_no"],
        tsv_line,
    )
