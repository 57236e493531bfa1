"""Prepare genotyping input by assembling a typed gene's reads into unitigs and aligning allele exons to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    regexp_extract,
    right,
    row_number,
    split,
)

from strandline.functions import cigar, compare, sam
from strandline.functions.bases import normalise, orient_sequence, reverse_complement
from strandline.functions.common import concat_ordered
from strandline.operators.genes import ALLELE_PATTERN, EXON
from strandline.operators.genotyping import TYPING_KEY
from strandline.operators.reference import interval_sequences
from strandline.operators.seeds import (
    SEED_LEN,
    BASES_PER_WORD,
    read_seeds,
    encode_seed,
    seed_hits,
    decode_seed,
)
from strandline.options import SeededOptions
from strandline.plans.ordering import number_rows
from strandline.plans.workspace import materialize, materialize_table

GRAPH_K = 27
# A k-mer is treated as a sequencing error if one that differs only in an end base has this many times its depth.
ERROR_DEPTH_RATIO = 3
# Number of a unitig's k-mers that are concatenated in one aggregation group.
SPELLED_BLOCK = 4096


def _on_both_strands(seeds: DataFrame, k: int) -> DataFrame:
    """Explode each seed into one row per strand, with `kmer` and `node` (the seed, bit-inverted if reversed)."""
    stranded = seeds.withColumn("kmer", decode_seed(k=k)).withColumn(
        "node", expr("explode(array(seed, ~seed))")
    )
    return stranded.withColumn("kmer", orient_sequence("kmer", col("node") < 0))


def _build_kmer_graph(reads: DataFrame, k: int) -> DataFrame:
    """Count k-mers per typing key on both strands, setting `is_weak` on those that branch off a much deeper path."""
    max_depth = F.max("count").over(
        Window.partitionBy(*TYPING_KEY, left("kmer", lit(k - 1)))
    )
    return materialize(
        read_seeds(reads.withColumn("bases", normalise("seq")), TYPING_KEY, k)
        .groupBy(*TYPING_KEY, "seed")
        .count()
        .transform(_on_both_strands, k)
        .withColumn("is_weak", col("count") * ERROR_DEPTH_RATIO <= max_depth)
        .withColumn(
            "is_weak", bool_or("is_weak").over(Window.partitionBy(*TYPING_KEY, "seed"))
        )
        .select(*TYPING_KEY, "node", "kmer", "count", "is_weak")
    )


def _link_solid_kmers(graph: DataFrame, k: int) -> DataFrame:
    """Link each solid k-mer to its `next` node unless the path branches, and flag those with only weak successors."""
    successors = graph.groupBy(
        *TYPING_KEY, left("kmer", lit(k - 1)).alias("overlap")
    ).agg(
        expr("count_if(NOT is_weak) AS n_out"),
        expr("min(if(is_weak, NULL, node)) AS follower"),
    )
    return materialize(
        graph.where("NOT is_weak")
        .withColumn("overlap", right("kmer", lit(k - 1)))
        .join(successors, [*TYPING_KEY, "overlap"], "left")
        .withColumn("n_in", count("*").over(Window.partitionBy(*TYPING_KEY, "overlap")))
        .withColumn(
            "next",
            expr(
                "if(n_in = 1 AND n_out = 1 AND follower NOT IN (node, ~node), follower, NULL)"
            ),
        )
        .selectExpr(*TYPING_KEY, "node", "next", "count", "n_out <=> 0 AS meets_error")
    )


def _rank_path_nodes(steps: DataFrame) -> DataFrame:
    """Find the `last` node of each node's path and the `distance` to it. A cycle ends at its smallest seed.

    Uses pointer jumping: each node tracks the best `goal` among the `stride` nodes starting at it, and the `next`
    node after them. Each self-join doubles the stride. Reaching the same goal twice indicates a cycle.
    """
    goal = "struct(next IS NOT NULL AS goes_on, greatest(node, ~node) AS seed, 0L AS distance, node)"
    nodes = steps.withColumn("goal", expr(goal))
    stride = 1
    resolved = nodes.where("next IS NULL")
    while not (active := nodes.where("next IS NOT NULL")).isEmpty():
        successors = active.unionByName(resolved).selectExpr(
            *TYPING_KEY, "node AS next", "next AS beyond", "goal AS further"
        )
        next_goal = col("further").withField(
            "distance", col("further.distance") + stride
        )
        updates = {
            "goal": least("goal", next_goal),
            "next": expr("if(goal.node = further.node, NULL, beyond)"),
        }
        nodes = (
            active.join(successors, [*TYPING_KEY, "next"])
            .withColumns(updates)
            .drop("beyond", "further")
        )
        nodes = materialize_table(nodes, "ranks")
        stride = 2 * stride
        resolved = resolved.unionByName(nodes.where("next IS NULL"))
    return resolved.selectExpr(
        *TYPING_KEY,
        "node",
        "count",
        "meets_error",
        "goal.node AS last",
        "goal.distance",
        "goal.goes_on AS is_cycle",
    )


def _spelled_blocks(ranked: DataFrame, k: int, from_least: bool = False) -> DataFrame:
    """Compute the `bases` that each `block` contributes to its path, and the total `support` of its k-mers.

    Cycles are emitted on one strand only: the one ending in the smallest k-mer, or the opposite one if `from_least`.
    """
    aggregates = bool_or("meets_error").alias("is_error"), F.sum("count").alias(
        "support"
    )
    return (
        ranked.where(~col("is_cycle") | ((col("last") < 0) == from_least))
        .withColumns({"seed": expr("greatest(node, ~node)"), "nth": -col("distance")})
        .withColumn("kmer", decode_seed(k=k))
        .withColumn("kmer", orient_sequence("kmer", col("node") < 0))
        .withColumn("bases", expr("if(distance = 0, kmer, left(kmer, 1))"))
        .groupBy(*TYPING_KEY, "last", expr(f"nth DIV {SPELLED_BLOCK}").alias("block"))
        .agg(concat_ordered("bases", "nth", separator="").alias("bases"), *aggregates)
    )


def assemble(reads: DataFrame, k: int = GRAPH_K) -> DataFrame:
    """Assemble reads with `donor_id`, `gene` and `seq` into de Bruijn unitigs (typing key, unitig, bases).

    `k` must be odd. K-mers are ranked along non-branching paths by joins and concatenated in blocks, so no group
    holds all k-mers of a long unitig. A path attached to an erroneous k-mer on either strand is dropped as an error.
    """
    is_error = bool_or("is_error").alias("is_error")
    return materialize(
        _spelled_blocks(
            _rank_path_nodes(_link_solid_kmers(_build_kmer_graph(reads, k), k)), k
        )
        .groupBy(*TYPING_KEY, "last")
        .agg(concat_ordered("bases", "block", separator="").alias("bases"), is_error)
        .groupBy(
            *TYPING_KEY, least("bases", reverse_complement("bases")).alias("bases")
        )
        .agg(is_error)
        .where("NOT is_error")
        .selectExpr(*TYPING_KEY, "'utg' || hex(xxhash64(bases)) AS unitig", "bases")
    )


def solid_unitigs(
    reads: DataFrame, k: int = BASES_PER_WORD, min_count: int = 2
) -> DataFrame:
    """Build unitigs (typing key, unitig_no, bases, support) from k-mers that occur at least `min_count` times.

    Unlike in `assemble`, every such k-mer belongs to exactly one unitig. Unitigs are numbered by descending length.
    """
    if k % 2 == 0 or not 1 < k <= BASES_PER_WORD:
        raise ValueError(f"k must be odd and from 3 to {BASES_PER_WORD}")
    kmer = col("kmer")
    graph = materialize(
        reads.select(*TYPING_KEY, explode(split(normalise("seq"), "N+")).alias("clear"))
        .where(length("clear") >= k)
        .selectExpr(*TYPING_KEY, "binary(clear) AS clear")
        .selectExpr("*", f"explode(sequence(1, length(clear) - {k - 1})) AS at")
        .withColumn("kmer", expr(f"string(substr(clear, at, {k}))"))
        .groupBy(
            *TYPING_KEY,
            encode_seed(least(kmer, reverse_complement(kmer))).alias("seed"),
        )
        .count()
        .where(col("count") >= min_count)
        .transform(_on_both_strands, k)
        .withColumn("is_weak", lit(False))
    )
    unitigs = materialize(
        _spelled_blocks(
            _rank_path_nodes(_link_solid_kmers(graph, k)), k, from_least=True
        )
        .groupBy(*TYPING_KEY, "last")
        .agg(
            concat_ordered("bases", "block").alias("bases"),
            F.sum("support").alias("support"),
        )
        .select(
            *TYPING_KEY,
            least("bases", reverse_complement("bases")).alias("bases"),
            "support",
        )
        .distinct()
    )
    numbered = number_rows(
        unitigs, TYPING_KEY, [-length("bases"), "bases"], "unitig_no"
    )
    return numbered.selectExpr(
        *TYPING_KEY, "unitig_no + 1 AS unitig_no", "bases", "support"
    )


def allele_exons(exons: DataFrame, contigs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return (gene, allele, exon_no, bases) for the exons annotated on the reference's allele contigs."""
    exon_intervals = exons.where(
        regexp_extract("contig", ALLELE_PATTERN, 1) == col("gene")
    )
    exon_sequences = interval_sequences(exon_intervals, EXON, contigs, tiles).where(
        "status = 'ok'"
    )
    return materialize(
        exon_sequences.select(
            regexp_extract("contig", ALLELE_PATTERN, 1).alias("gene"),
            col("contig").alias("allele"),
            row_number()
            .over(Window.partitionBy("contig").orderBy(*EXON))
            .alias("exon_no"),
            normalise("seq").alias("bases"),
        )
    )


def align_exons(
    exons: DataFrame, unitigs: DataFrame, options: SeededOptions = SeededOptions()
) -> DataFrame:
    """Align allele exons to the unitigs they share a seed with, returning rows in the format of `exon_hits`.

    A unitig that aligns better to another gene's exon is dropped as a paralogue. Exons that no
    allele matched are omitted, so a coverage gap does not rule out every allele.
    """
    exon_key = ["exon_gene", "allele", "exon_no"]
    unitig_key = [*TYPING_KEY, "unitig"]
    margin = options.band_margin
    queries = exons.withColumnRenamed("gene", "exon_gene").withColumn(
        "read_len", length("bases")
    )
    targets = read_seeds(unitigs, unitig_key).withColumnsRenamed(
        {"offset": "pos", "read_flipped": "flipped"}
    )
    bands = (
        seed_hits(read_seeds(queries, [*exon_key, "read_len"]), targets, SEED_LEN)
        .groupBy(*exon_key, *unitig_key, "is_rev")
        .agg(
            (F.min("diagonal") - margin).alias("low"),
            (F.max("diagonal") + margin).alias("high"),
        )
        .join(queries, exon_key)
        .join(unitigs.withColumnRenamed("bases", "ref"), unitig_key)
    )
    query = orient_sequence("bases", col("is_rev"))
    clip_penalties = (options.clip_5prime, options.clip_3prime)
    alignment = compare.best_alignment(
        query, "ref", options.scoring, ("low", "high"), clip_penalties
    )
    best_hit = F.max(expr("struct(found.score, exon_gene = gene AS own)")).over(
        Window.partitionBy(*unitig_key)
    )
    hits = materialize(
        bands.withColumn("found", alignment)
        .where(col("found.score") >= options.min_score)
        .withColumn("belongs", best_hit["own"])
        .where("belongs AND exon_gene = gene")
        .select(
            *unitig_key,
            "allele",
            "exon_no",
            sam.flag_if("is_rev", sam.REVERSE).alias("flag"),
            length("ref").alias("unitig_len"),
            expr("found.t_start + 1 AS pos"),
            cigar.with_clips(
                "found.q_start", "found.cigar", expr("read_len - found.q_end")
            ).alias("cigar"),
            "found.nm",
        )
    )
    covered_exons = (
        hits.select(*TYPING_KEY, "exon_no")
        .distinct()
        .join(exons.drop("bases"), ["gene", "exon_no"])
    )
    return hits.unionByName(
        covered_exons.withColumn("flag", lit(sam.UNMAPPED)), allowMissingColumns=True
    )
