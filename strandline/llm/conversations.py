"""Repair conversations so that each has an optional system turn followed by pairs of user and assistant turns.

Turns are rows of (conv_id, turn, role, text). Each turn is assigned the first fault that applies, if any:

* blank: the text contains only ASCII whitespace. The turn is deleted.
* duplicate: an earlier turn has the same role and text. The turn is deleted.
* truncated: the text does not end in . ! or ?. Keeping the turn incurs a small cost.

Only single-character role and fault codes are sent to Python; the text stays in the JVM.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    expr,
    lag,
    lead,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from strandline.functions.common import concat_ordered
from strandline.functions.compare import arrow_function
from strandline.llm import turn_alignment
from strandline.llm.corpus import text_or_empty
from strandline.llm.turn_alignment import (
    PHASE_AFTER_ROLE,
    DELETE,
    INSERT,
    PhaseTransition,
    Phase,
)
from strandline.plans.ordering import preceding_frame, top_n_per_group, number_rows
from strandline.plans.workspace import (
    broadcast_if_small,
    materialize,
    materialize_table,
    prevent_broadcast,
)

MAX_PART_TURNS = 512
METRICS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

_ROLE_NAMES = {"u": "user", "a": "assistant"}
_FAULTS_TO_DELETE = "bd"
_STEP_TYPE = pa.struct([("source", pa.int32()), ("role", pa.string())])
_EDITS_TYPE = pa.struct(
    [("audit", pa.string()), ("cost", pa.int64()), ("steps", pa.list_(_STEP_TYPE))]
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("entry", "exit", "cost")])
)


def repair_conversations(
    turns: DataFrame, max_part_turns: int = MAX_PART_TURNS
) -> DataFrame:
    """Compute the minimum-cost repair of each conversation, in parts of at most `max_part_turns` original turns.

    Returns one row per part: conv_id, `part` (zero-based), `is_whole` (true if it is the only part), the
    repaired `turns` as (role, text), the `audit` edit script and the `METRICS`. Ties in cost go to the
    lexicographically smallest audit. The parts of long conversations are aligned in parallel, and the
    repair does not depend on `max_part_turns`.

    Turns are ordered by `turn`, nulls first, then by role and text. A null role or text is treated as empty,
    and rows with a null conv_id form one conversation. A repeated row counts as a duplicate. Texts may have
    any length, other columns are ignored, and empty input produces empty output.
    """
    rows = turns.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    long_keys = materialize(
        rows.groupBy("key").count().where(col("count") > max_part_turns).select("key")
    )
    if not (n_long := long_keys.count()):
        return _repair_parts(_group_into_single_parts(rows))
    long_keys = broadcast_if_small(long_keys, n_long)
    short_conversations = rows.join(long_keys, "key", "anti")
    long_conversations = rows.join(long_keys, "key", "semi")
    return _repair_parts(_group_into_single_parts(short_conversations)).union(
        _repair_parts(
            _with_boundary_phases(_split_into_parts(long_conversations, max_part_turns))
        )
    )


def repair_report(parts: DataFrame) -> DataFrame:
    """Return the full `audit` and the summed `METRICS` for each conversation.

    `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions between adjacent turns.
    """
    totals = [F.sum(name).alias(name) for name in METRICS]
    return parts.groupBy("conv_id").agg(
        *totals, concat_ordered("audit", "part").alias("audit")
    )


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode repaired conversations into (conv_id, turn, role, text) rows, renumbering turns from 0."""
    parts = materialize_table(
        parts.select(struct("conv_id", "part").alias("key"), "is_whole", "turns"),
        "repaired",
    )
    turn_offset = F.sum(size("turns")).over(
        preceding_frame(Window.partitionBy("key.conv_id").orderBy("key.part"))
    )
    split_parts = parts.where("NOT is_whole")
    with_offsets = split_parts.join(
        split_parts.select("key", turn_offset.alias("before")), "key"
    )
    return (
        with_offsets.unionByName(parts.where("is_whole"), allowMissingColumns=True)
        .selectExpr("key.conv_id", "before", "posexplode(turns) AS (nth, own)")
        .selectExpr("conv_id", "nvl(before, 0) + nth AS turn", "own.*")
    )


def _group_into_single_parts(rows: DataFrame) -> DataFrame:
    messages = expr("transform(turns, own -> struct(own.role, own.text))")
    return (
        rows.groupBy("key")
        .agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))
        .withColumn("said", messages)
        .selectExpr(
            "key",
            "0L AS part",
            "true AS is_whole",
            "turns",
            "transform(said, (own, i) -> array_position(said, own) <= i) AS repeats",
            "CAST(NULL AS struct<turn: long, role: string>) AS before",
            f"{Phase.EMPTY} AS entry",
            "CAST(NULL AS int) AS exit",
        )
        .withColumns(_role_and_fault_codes())
    )


def _split_into_parts(rows: DataFrame, max_part_turns: int) -> DataFrame:
    """Split long conversations into parts after a range sort. Heavily repeated texts are reduced before the shuffle."""
    numbered = number_rows(rows, ["key"], ["turn", "role", "text"], "position")
    digests = numbered.select(
        "key", "position", "role", sha2("text", 256).alias("digest")
    )
    first_occurrences = top_n_per_group(
        digests, ["key", "role", "digest"], ["position"]
    )
    parts = (
        numbered.join(
            prevent_broadcast(
                first_occurrences.selectExpr("key", "position", "true AS is_new")
            ),
            ["key", "position"],
            "left",
        )
        .groupBy("key", expr(f"position DIV {max_part_turns} AS part"))
        .agg(
            expr(
                "sort_array(collect_list(struct(position, is_new, struct(turn, role, text) AS own))) AS rows"
            )
        )
        .selectExpr(
            "key",
            "part",
            "rows.own AS turns",
            "transform(rows.is_new, mark -> mark IS NULL) AS repeats",
        )
        .withColumns(_role_and_fault_codes())
        .withColumn("last", element_at("turns", -1).dropFields("text"))
    )
    return materialize_table(parts, "conversation-parts")


def _role_and_fault_codes() -> dict[str, Column]:
    """Build columns that encode each turn's role (s, u, a or ?) and fault (b, d, t or -) as one character each."""
    last_char = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM own.text), 1)"
    fault_code = """CASE WHEN end = '' THEN 'b' WHEN again THEN 'd' WHEN end IN ('.', '!', '?') THEN '-' ELSE 't' END"""
    role_code = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?')"
    return {
        "roles": expr(f"array_join(transform(turns.role, role -> {role_code}), '')"),
        "faults": expr(
            f"array_join(zip_with(transform(turns, own -> {last_char}), repeats, (end, again) -> {fault_code}), '')"
        ),
    }


def _with_boundary_phases(parts: DataFrame) -> DataFrame:
    """Add each part's `entry` and `exit` phases in the overall minimum-cost repair, and its preceding turn (`before`).

    Only a few values per part are grouped by conversation. The last part ends the conversation, so its `exit` is null.
    """
    return_type = "array<struct<entry: int, exit: int, cost: int>>"
    part_window = Window.partitionBy("key").orderBy("part")
    boundary_phases = (
        parts.select(
            "key",
            "part",
            "last",
            arrow_function(_ways, return_type)("roles", "faults").alias("ways"),
        )
        .groupBy("key")
        .agg(sort_array(collect_list(struct("part", "last", "ways"))).alias("own"))
        .withColumn("way", arrow_function(_routes, return_type)("own.ways"))
        .selectExpr("key", "inline(arrays_zip(own, way))")
        .select("key", "own.part", "own.last", "way.entry")
        .withColumns(
            {
                "exit": lead("entry").over(part_window),
                "before": lag("last").over(part_window),
            }
        )
        .drop("last")
    )
    return parts.join(prevent_broadcast(boundary_phases), ["key", "part"]).withColumn(
        "is_whole", lit(False)
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    edits_udf = arrow_function(
        _edits,
        "audit string, cost long, steps array<struct<source: int, role: string>>",
    )
    gap_sizes = "transform(turns.turn, (turn, i) -> greatest(turn - if(i = 0, before.turn, turns[i - 1].turn) - 1, 0))"
    source_turn = "get(turns, step.source)"
    repaired_turn = f"named_struct('role', nvl(step.role, {source_turn}.role), 'text', nvl({source_turn}.text, ''))"
    fault_counts = [
        f"bigint(regexp_count(faults, '{name[0]}')) AS {name}"
        for name in ("blank", "duplicate", "truncated")
    ]
    return parts.withColumn(
        "edits", edits_udf("roles", "faults", "entry", "exit")
    ).selectExpr(
        "key.conv_id",
        "part",
        "is_whole",
        f"transform(edits.steps, step -> {repaired_turn}) AS turns",
        "edits.audit",
        f"aggregate({gap_sizes}, 0L, (so_far, n) -> so_far + n) AS gaps",
        *fault_counts,
        "bigint(regexp_count(nvl(left(before.role || '?', 1), '') || roles, '(?s)(?!su|ua|au).(?=.)')) AS illegal",
        "edits.cost",
    )


def _align_retained_turns(
    roles: str, faults: str, entry_phases: list[Phase]
) -> list[PhaseTransition]:
    """Return the possible phase transitions over the turns that are neither blank nor duplicates."""
    retained = [
        (role, fault == "t")
        for role, fault in zip(roles, faults)
        if fault not in _FAULTS_TO_DELETE
    ]
    return turn_alignment.passages(
        "".join(role for role, _ in retained),
        [is_truncated for _, is_truncated in retained],
        entry_phases,
    )


def _ways(roles: pa.Array, faults: pa.Array) -> pa.Array:
    parts = zip(roles.to_pylist(), faults.to_pylist())
    return pa.array(
        [
            [transition[1:] for transition in _align_retained_turns(*part, list(Phase))]
            for part in parts
        ],
        _TRANSITIONS_TYPE,
    )


def _routes(ways: pa.Array) -> pa.Array:
    conversations = (
        [
            [PhaseTransition("", **transition) for transition in part]
            for part in parts.as_py()
        ]
        for parts in ways
    )
    return pa.array(
        [
            [transition[1:] for transition in turn_alignment.find_min_cost_path(parts)]
            for parts in conversations
        ],
        _TRANSITIONS_TYPE,
    )


def _steps(
    audit: str, roles: str, phase: Phase
) -> Iterator[tuple[int | None, str | None]]:
    """Yield (source index, new role) per repaired turn. The index is None if inserted; the role is None if unchanged."""
    source_indices = iter(range(len(roles)))
    for edit in audit:
        source_index = None if edit == "I" else next(source_indices)
        if edit != "D":
            yield source_index, None if edit == "K" else _ROLE_NAMES[phase.due]
            phase = PHASE_AFTER_ROLE[roles[source_index] if edit == "K" else phase.due]


def _compute_edit_script(
    roles: str, faults: str, entry_phase: Phase, exit_phase: int | None
) -> tuple[str, int]:
    transitions = _align_retained_turns(roles, faults, [entry_phase])
    if exit_phase is not None:
        return next(
            (transition.audit, transition.cost)
            for transition in transitions
            if transition.exit == exit_phase
        )
    [transition] = turn_alignment.find_min_cost_path([transitions], entry_phase)
    return transition.audit + transition.exit.closing, transition.cost + INSERT * len(
        transition.exit.closing
    )


def _compute_part_edits(
    roles: str, faults: str, entry_phase: int, exit_phase: int | None
) -> tuple:
    """Align a part's retained turns and return (audit, cost, steps).

    Deletions of blank and duplicate turns precede any adjacent insertion, because D sorts before I.
    """
    retained_indices = [
        i for i, fault in enumerate(faults) if fault not in _FAULTS_TO_DELETE
    ]
    audit, cost = _compute_edit_script(
        *("".join(codes[i] for i in retained_indices) for codes in (roles, faults)),
        Phase(entry_phase),
        exit_phase,
    )
    turn_edits = iter(re.findall("I*[DKR]|I+", audit))
    audit = "".join(
        "D" if fault in _FAULTS_TO_DELETE else next(turn_edits) for fault in faults
    ) + next(turn_edits, "")
    return (
        audit,
        cost + DELETE * (len(faults) - len(retained_indices)),
        list(_steps(audit, roles, Phase(entry_phase))),
    )


def _edits(*columns: pa.Array) -> pa.Array:
    """Compute edits once per distinct (roles, faults, entry, exit) signature in a batch.

    Most conversations share a signature with others, so this avoids redundant work.
    """
    signatures = {}
    indices = [
        signatures.setdefault(signature, len(signatures))
        for signature in zip(*(column.to_pylist() for column in columns))
    ]
    return pa.array(
        [_compute_part_edits(*signature) for signature in signatures], _EDITS_TYPE
    ).take(pa.array(indices, pa.int32()))
