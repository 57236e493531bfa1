"""Lift hits on alternate (ALT) contigs over to the primary assembly and correct mapping qualities.

A read that aligns equally well to a locus and its ALT copy is not ambiguous. Liftover identifies hits
at the same locus, so that MAPQ can be computed across loci instead of across contigs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    last,
    lit,
    min_by,
    shiftright,
    struct,
    when,
    xxhash64,
)

from strandline.functions import cigar, sam
from strandline.functions.common import clamp
from strandline.functions.hits import MAX_QUALITY
from strandline.operators.records import (
    READ_KEY,
    TEMPLATE_KEY,
    hit_sam_fields,
    mapped_records,
    with_hits,
)
from strandline.options import Scoring
from strandline.plans.intervals import BIN_BITS, explode_bins, with_islands
from strandline.plans.ordering import preceding_frame
from strandline.plans.workspace import materialize_lookup, materialize

QUALITY_PER_POINT = 6


def deduplicate_placements(placements: DataFrame) -> DataFrame:
    """Deduplicate the mapped placements, keeping the lowest `placement_id` of each."""
    grouped = placements.where(sam.is_mapped()).groupBy(
        "alt_contig", sam.is_reverse().alias("is_rev"), "rname", "pos", "cigar"
    )
    return grouped.agg(F.min("placement_id").alias("placement_id"))


def _bin_placements(placements: DataFrame) -> DataFrame:
    """Group placements, with parsed CIGARs, by ALT contig and each bin that their aligned span overlaps."""
    start = when(col("is_rev"), cigar.right_clip("cigar")).otherwise(
        cigar.left_clip("cigar")
    )
    cigar_columns = {
        "start": start,
        "end": start + cigar.total("cigar", "MI"),
        "alt_len": cigar.total("cigar", "MISH"),
        "steps": cigar.parse_operations("cigar"),
    }
    return (
        explode_bins(
            deduplicate_placements(placements).withColumns(cigar_columns),
            ("start", "end"),
        )
        .groupBy(col("alt_contig").alias("contig"), "bin")
        .agg(
            collect_list(
                struct("placement_id", "rname", "pos", "is_rev", "alt_len", "steps")
            ).alias("routes")
        )
    )


def _liftover_position_sql(position: str) -> str:
    """Build SQL that lifts an ALT position over through the placement `route`.

    Clipped positions map to null, and inserted bases map to the next reference base.
    """
    query_pos = f"if(route.is_rev, route.alt_len - 1 - ({position}), {position})"
    contains_pos = f"step.op IN ('M', 'I') AND {query_pos} >= step.query AND {query_pos} < step.query + step.size"
    lifted_pos = (
        f"route.pos - 1 + step.ref + if(step.op = 'M', {query_pos} - step.query, 0)"
    )
    return f"get(transform(filter(route.steps, step -> {contains_pos}), step -> {lifted_pos}), 0)"


def with_liftover(hits: DataFrame, placements: DataFrame) -> DataFrame:
    """Add `is_alt`, `is_placed` and `lift` to rows with `contig`, `is_rev`, `ref_start` and `ref_end`.

    `lift` is (placement_id, contig, ref_start, ref_end, is_rev) on the primary assembly, using the first
    placement that maps both ends of the span, or null if there is none.
    """
    contig_status = placements.groupBy(col("alt_contig").alias("contig")).agg(
        bool_or(sam.is_mapped()).alias("is_placed")
    )
    endpoints_sql = f"""struct(route.placement_id AS id, route.rname AS contig, route.is_rev != is_rev AS is_rev,
                      {_liftover_position_sql("ref_start")} AS first, {_liftover_position_sql("ref_end - 1")} AS last)"""
    lifted_span_sql = """if(ends.first + ends.last IS NULL, NULL, struct(
        ends.id AS placement_id, ends.contig AS contig, least(ends.first, ends.last) AS ref_start,
        greatest(ends.first, ends.last) + 1 AS ref_end, ends.is_rev AS is_rev))"""
    return (
        hits.withColumn("bin", shiftright("ref_start", BIN_BITS))
        .join(contig_status, "contig", "left")
        .join(_bin_placements(placements), ["contig", "bin"], "left")
        .selectExpr(
            *hits.columns,
            "is_placed IS NOT NULL AS is_alt",
            "nvl(is_placed, false) AS is_placed",
            f"array_min(transform(transform(routes, route -> {endpoints_sql}), ends -> {lifted_span_sql})) AS lift",
        )
    )


def lifted_hits(records: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each mapped record's own hit and XA hits, with reference spans and the `with_liftover` columns."""
    span_columns = {
        "contig": col("hit.rname"),
        "is_rev": col("hit.is_rev"),
        "ref_start": expr("hit.pos - 1"),
        "ref_end": expr("hit.pos - 1") + cigar.span("hit.cigar"),
    }
    return with_liftover(
        with_hits(records.where(sam.is_mapped())).withColumns(span_columns), placements
    )


def lift_alt_hits(records: DataFrame, placements: DataFrame) -> DataFrame:
    """Return every ALT hit with its liftover `status` and, if 'lifted', its primary-assembly coordinates."""
    alt_hits = lifted_hits(records, placements).where("is_alt")
    return alt_hits.selectExpr(
        "rec_id",
        "hit_no",
        "contig AS alt_contig",
        "ref_start AS alt_start",
        "ref_end AS alt_end",
        "CASE WHEN NOT is_placed THEN 'unplaced' WHEN lift IS NULL THEN 'outside' ELSE 'lifted' END AS status",
        "lift.*",
    )


def _hit_score(scoring: Scoring) -> Column:
    """Compute a hit's alignment score from its CIGAR and edit distance."""
    gap_bases = cigar.total("hit.cigar", "ID")
    mismatches = greatest(col("hit.nm") - gap_bases, lit(0))
    gap_penalty = (
        cigar.count_gaps("hit.cigar") * scoring.deletion_open
        + gap_bases * scoring.deletion_extend
    )
    return (
        cigar.total("hit.cigar", "M") * scoring.match
        - mismatches * (scoring.match + scoring.mismatch)
        - gap_penalty
    )


def _recompute_mapq_by_locus(
    records: DataFrame, placements: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return the hits of records that have an ALT hit, with `new_mapq` and `is_here` (at the record's own locus).

    Hits use their lifted coordinates if available, otherwise their original ones. Overlapping hits form one locus.
    """
    record_window = Window.partitionBy("rec_id")
    locus_columns = {
        f"locus_{name}": coalesce(f"lift.{name}", name)
        for name in ["contig", "ref_start", "ref_end"]
    }
    hits = (
        lifted_hits(records.where("NOT contains(cigar, 'H')"), placements)
        .where(col("is_alt") | sam.tag("XA").isNotNull())
        .withColumn("has_alt", bool_or("is_alt").over(record_window))
        .where("has_alt")
        .withColumns(locus_columns | {"implied": _hit_score(scoring)})
    )
    locus = struct("locus_contig", "island")
    record_aggregates = {
        "best_here": "max(if(is_here, implied, NULL))",
        "best_elsewhere": "max(if(is_here, NULL, implied))",
        "n_here": "count_if(is_here)",
        "own_is_placed": "min_by(is_placed, hit_no)",
    }
    raw_mapq = expr(
        f"nvl((best_here - best_elsewhere) * {QUALITY_PER_POINT}, {MAX_QUALITY})"
    )
    new_mapq = "if(n_here = 1, mapq, if(own_is_placed, greatest(between_loci, mapq), least(between_loci, mapq)))"
    return (
        with_islands(
            hits, ["rec_id", "locus_contig"], ("locus_ref_start", "locus_ref_end")
        )
        .withColumn("is_here", locus == min_by(locus, "hit_no").over(record_window))
        .withColumns(
            {
                name: expr(sql).over(record_window)
                for name, sql in record_aggregates.items()
            }
        )
        .withColumn("between_loci", clamp(raw_mapq, 0, MAX_QUALITY).cast("int"))
        .withColumn("new_mapq", expr(new_mapq))
    )


def regroup_alt_hits(
    records: DataFrame, placements: DataFrame, scoring: Scoring = Scoring()
) -> DataFrame:
    """Recompute MAPQ for records that have an ALT hit, and add a supplementary record per ALT hit at their locus.

    Returns SAM records with `hit_no`, the original MAPQ in an `om` tag and lifted spans in an `lt` tag.
    """
    liftover_tag = expr(
        "lift.contig || ',' || lift.ref_start || ',' || lift.ref_end || if(lift.is_rev, ',-;', ',+;')"
    )
    record_tags = sam.with_tags(
        {"om:i": expr("if(n_here > 1, mapq, NULL)"), "lt:Z": liftover_tag}
    )
    supplementary_tags = sam.make_tags(
        {"NM:i": "hit.nm", "lt:Z": liftover_tag, "RG:Z": sam.tag("RG")}
    )
    supplementary_flag = f"flag & ~{sam.REVERSE} | {sam.SUPPLEMENTARY} | if(hit.is_rev, {sam.REVERSE}, 0)"
    updates = {
        "flag": expr(f"if(hit_no = 0, flag, {supplementary_flag})"),
        "mapq": col("new_mapq"),
        "rnext": expr("if(rnext = '=' AND hit.rname != rname, rname, rnext)"),
        "tags": when(col("hit_no") == 0, record_tags).otherwise(supplementary_tags),
    }
    locus_hits = _recompute_mapq_by_locus(records, placements, scoring).where(
        "hit_no = 0 OR (is_here AND is_placed)"
    )
    return locus_hits.withColumns(hit_sam_fields() | updates).select(
        *records.columns, "hit_no"
    )


def adjust_primary_quality(records: DataFrame, placements: DataFrame) -> DataFrame:
    """Adjust the MAPQ of each primary-assembly record using the next ALT record of the same read.

    If both are at the same locus, use the lower MAPQ of the two. Otherwise set it to 0 if the record's
    `pa` tag indicates that the ALT hit scores higher.
    """
    mapped = mapped_records(records).withColumn("pa", sam.float_tag("pa"))
    later_records_window = preceding_frame(
        Window.partitionBy(*READ_KEY).orderBy(desc("rec_id"))
    )
    alt_candidate = expr(
        "if(is_alt AND NOT contains(cigar, 'H'), struct(rec_id, mapq, lift), NULL)"
    )
    same_locus = """nvl(alt.lift.contig = contig AND alt.lift.is_rev = is_rev
                        AND alt.lift.ref_start < ref_end AND ref_start < alt.lift.ref_end, false)"""
    return (
        with_liftover(mapped, placements)
        .withColumn(
            "alt", last(alt_candidate, ignorenulls=True).over(later_records_window)
        )
        .where("NOT is_alt AND alt IS NOT NULL")
        .withColumn("same_locus", expr(same_locus))
        .selectExpr(
            "rec_id",
            "alt.rec_id AS alt_rec_id",
            "same_locus",
            "CASE WHEN same_locus THEN least(mapq, alt.mapq) WHEN pa < 1 THEN 0 ELSE mapq END AS new_mapq",
            "if(NOT same_locus AND pa < 1, mapq, NULL) AS old_mapq",
        )
    )


def merge_regrouped(
    records: DataFrame, regrouped: DataFrame, placements: DataFrame
) -> DataFrame:
    """Upsert `regrouped` into `records`, apply `adjust_primary_quality` and return all records with `hit_no`.

    Only templates with an ALT hit can change. All others pass through unchanged.
    """
    template_hash = xxhash64(*TEMPLATE_KEY).alias("template")
    alt_records = records.join(
        placements.selectExpr("alt_contig AS rname"), "rname", "semi"
    )
    alt_templates = materialize_lookup(
        alt_records.select(template_hash)
        .union(regrouped.select(template_hash))
        .distinct()
    )
    keyed = records.select("*", lit(0).alias("hit_no"), template_hash)
    affected, unaffected = (
        keyed.join(alt_templates, "template", how).drop("template")
        for how in ("semi", "anti")
    )
    merged = materialize(
        affected.join(regrouped, "rec_id", "anti").unionByName(regrouped)
    )
    adjustments = adjust_primary_quality(
        merged.where("hit_no = 0"), placements
    ).withColumn("hit_no", lit(0))
    old_mapq = when(sam.tag("om").isNull(), col("old_mapq"))
    updates = {
        "mapq": coalesce("new_mapq", "mapq"),
        "tags": sam.with_tags({"om:i": old_mapq}),
    }
    updated = (
        merged.join(adjustments, ["rec_id", "hit_no"], "left")
        .withColumns(updates)
        .select(*merged.columns)
    )
    return updated.unionByName(unaffected)
