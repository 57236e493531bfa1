"""Find minimum-cost edits that turn a role sequence into an optional system turn and alternating user/assistant turns.

Roles are encoded by their initials and aligned to every feasible length of the string uaua... with the
Wagner-Fischer algorithm (1974). The table is filled backwards, so all target lengths can share it through
their common suffixes. The cost of a greedy repair is the upper bound that limits the band (Ukkonen 1985).

An *audit* is the edit script: D deletes a turn, I inserts one, K keeps one and R changes its role.
"""

from collections.abc import Iterator, Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

DELETE = 3
INSERT = 2
REROLE = 2
KEEP_TRUNCATED = 1
_INFINITE_COST = 1 << 29


class Phase(IntEnum):
    """State of the repaired conversation, determined by its last turn so far."""

    EMPTY = 0
    INSTRUCTED = 1
    ASKED = 2
    ANSWERED = 3

    @property
    def due(self) -> str:
        return "a" if self is Phase.ASKED else "u"

    @property
    def closing(self) -> str:
        """The insertions that complete the conversation."""
        return {Phase.INSTRUCTED: "II", Phase.ASKED: "I"}.get(self, "")


PHASE_AFTER_ROLE = {"s": Phase.INSTRUCTED, "u": Phase.ASKED, "a": Phase.ANSWERED}


class PhaseTransition(NamedTuple):
    """An edit script for a run of turns, with its entry phase, exit phase and cost."""

    audit: str
    entry: Phase
    exit: Phase
    cost: int


def _greedy_cost(roles: str, truncated: Sequence[bool], phase: Phase) -> int:
    cost = KEEP_TRUNCATED * sum(truncated)
    for role in roles:
        if role == phase.due or (role == "s" and phase is Phase.EMPTY):
            phase = PHASE_AFTER_ROLE[role]
        elif role in "ua":
            cost += INSERT
            phase = PHASE_AFTER_ROLE[role]
        else:
            cost += DELETE
    return cost


class _AlignmentTable:
    """Banded edit-distance table.

    Cell [i, e, w] is the cost of aligning `roles[i:]` to `len(roles) - i + surplus[w]` alternating roles ending
    in "ua"[e]. Insertions after the last turn are left to the next segment or the closing edits.
    """

    def __init__(self, roles: str, truncated: Sequence[bool], limit: int):
        self.roles = roles
        self.truncated = truncated
        self.limit = limit
        n = len(roles)
        # The first and last columns are sentinels that bound the band.
        self.surplus = np.arange(
            -min(n, limit // DELETE) - 1, min(n, limit // INSERT) + 2
        )
        self.cells = np.full((n + 1, 2, len(self.surplus)), _INFINITE_COST, np.int32)
        self.cells[n, :, -self.surplus[0]] = 0
        insert_costs = INSERT * self.surplus[1:-1]
        expects_user = (self.surplus[1:-1] + np.arange(2)[:, None]) % 2 == 0
        for i in reversed(range(n)):
            role_matches = (
                expects_user
                if roles[i] == "u"
                else ~expects_user if roles[i] == "a" else False
            )
            keep_costs = (
                self.cells[i + 1, :, 1:-1]
                + np.where(role_matches, 0, REROLE)
                + KEEP_TRUNCATED * truncated[i]
            )
            min_costs = np.minimum(keep_costs, self.cells[i + 1, :, 2:] + DELETE)
            self.cells[i, :, 1:-1] = (
                np.minimum.accumulate(min_costs - insert_costs, axis=1) + insert_costs
            )
            expects_user = ~expects_user

    def _backtrace(self, i: int, end_role: int, w: int) -> str:
        """Return the lexicographically smallest minimum-cost audit from a cell by trying edits alphabetically."""
        cost_at, edits = self.cells[:, end_role].item, []
        while i < len(self.roles):
            if cost_at(i, w) == cost_at(i + 1, w + 1) + DELETE:
                edits.append("D")
                i, w = i + 1, w + 1
            elif cost_at(i, w) == cost_at(i, w - 1) + INSERT:
                edits.append("I")
                w -= 1
            else:
                edits.append(
                    "K"
                    if cost_at(i, w)
                    == cost_at(i + 1, w) + KEEP_TRUNCATED * self.truncated[i]
                    else "R"
                )
                i += 1
        return "".join(edits)

    def _openings(self, entry: Phase) -> Iterator[PhaseTransition]:
        """Yield the prefixes that may precede the alternating roles. A system turn can be kept but never created."""
        yield PhaseTransition("", entry, entry, 0)
        for i, role in enumerate(
            self.roles[: self.limit // DELETE + 1] if entry is Phase.EMPTY else ""
        ):
            if role == "s":
                yield PhaseTransition(
                    "D" * i + "K",
                    entry,
                    PHASE_AFTER_ROLE[role],
                    DELETE * i + KEEP_TRUNCATED * self.truncated[i],
                )

    def passages(self, entry: Phase) -> Iterator[PhaseTransition]:
        """Yield the minimum-cost transition to each reachable phase, breaking ties between target lengths by audit."""
        candidates_by_phase = {phase: [] for phase in Phase}
        for opening in self._openings(entry):
            i = len(opening.audit)
            for end_role, w in np.argwhere(
                self.cells[i] <= self.limit - opening.cost
            ).tolist():
                length = len(self.roles) - i + self.surplus.item(w)
                if length == 0 or "ua"[(end_role + length - 1) % 2] == opening.exit.due:
                    exit_phase = (
                        PHASE_AFTER_ROLE["ua"[end_role]] if length else opening.exit
                    )
                    candidates_by_phase[exit_phase].append(
                        (
                            opening.cost + self.cells.item(i, end_role, w),
                            opening.audit,
                            end_role,
                            w,
                        )
                    )
        for exit_phase, candidates in candidates_by_phase.items():
            if candidates:
                min_cost = min(candidates)[0]
                audits = (
                    prefix + self._backtrace(len(prefix), *cell)
                    for cost, prefix, *cell in candidates
                    if cost == min_cost
                )
                yield PhaseTransition(min(audits), entry, exit_phase, min_cost)


def passages(
    roles: str, truncated: Sequence[bool], entry_phases: Sequence[Phase]
) -> list[PhaseTransition]:
    """Return the transitions over these turns that can be part of a minimum-cost repair, sorted by audit.

    A different exit phase saves later turns at most one insertion and one system turn deletion, so
    transitions that exceed the greedy upper bound by more than that are pruned.
    """
    upper_bound = max(_greedy_cost(roles, truncated, entry) for entry in entry_phases)
    table = _AlignmentTable(roles, truncated, upper_bound + INSERT + DELETE)
    return sorted(
        transition for entry in entry_phases for transition in table.passages(entry)
    )


def find_min_cost_path(
    segments: Sequence[Sequence[PhaseTransition]], entry: Phase = Phase.EMPTY
) -> list[PhaseTransition]:
    """Select one of the `passages` of each consecutive segment to minimize the total cost.

    The total includes the closing insertions. Ties go to the lexicographically smallest audit.
    """
    suffix_costs = [{phase: INSERT * len(phase.closing) for phase in Phase}]
    for segment in reversed(segments[1:]):
        costs = dict.fromkeys(Phase, float("inf"))
        for transition in segment:
            costs[transition.entry] = min(
                costs[transition.entry],
                transition.cost + suffix_costs[-1][transition.exit],
            )
        suffix_costs.append(costs)
    path = []
    for segment, remaining_costs in zip(segments, reversed(suffix_costs)):
        path.append(
            min(
                (t for t in segment if t.entry == entry),
                key=lambda t: t.cost + remaining_costs[t.exit],
            )
        )
        entry = path[-1].exit
    return path
