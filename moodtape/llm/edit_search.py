"""Viterbi search for the minimum-cost edits that make a conversation valid, one turn at a time.

A valid conversation is empty, or an optional system turn followed by user/assistant turn pairs. This is a
four-state automaton, and the search tracks the best path to each state. A *backpointer* is one byte encoding the
state before a turn and the move applied. A turn's four backpointers, one per next state, are packed into an integer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Optional insertions followed by Delete, Keep or Rerole, in ASCII order. Insert-only moves are valid only at the end.
MOVES = ("D", "I", "ID", "II", "IID", "IIK", "IIR", "IK", "IR", "K", "R")
MOVE_BITS = 4

# Reachable states and their costs relative to the minimum, in ASCII order of their edit sequences.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keep is free, and a ``truncated`` turn incurs a penalty unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no edit may cost less than nothing, and an insertion must cost something"
            )


class EditSearch:
    """Search with memoized frontier transitions. Pruning dominated states keeps the number of frontiers small."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._steps: dict[tuple, tuple[Frontier, int]] = {}

    def advance(
        self, frontier: Frontier, role: str | None, fault: str | None
    ) -> tuple[Frontier, int]:
        """Process one turn and return the next frontier and the turn's packed backpointers."""
        key = (frontier, role[0] if role and role[0] in "sua" else "", fault)
        if key not in self._steps:
            self._steps[key] = self._step(*key)
        return self._steps[key]

    def close(self, frontier: Frontier) -> tuple[int, int | None]:
        """Return the best state after the last turn and the backpointer for its trailing insertions, if any."""
        insertions = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
        state, _ = min(
            frontier,
            key=lambda entry: entry[1] + insertions[entry[0]] * self._costs.insert,
        )
        return state, (
            _encode_backpointer(state, "I" * insertions[state])
            if insertions[state]
            else None
        )

    def _step(
        self, frontier: Frontier, role_initial: str, fault: str | None
    ) -> tuple[Frontier, int]:
        candidates = sorted(
            (cost + self._price(move, fault), rank, move, state, next_state)
            for rank, (state, cost) in enumerate(frontier)
            for move in MOVES
            if (next_state := _next_state(state, move, role_initial, fault)) is not None
        )
        # Pruning is safe: any state can match another's continuations with two insertions and a deletion.
        min_cost = candidates[0][0]
        slack = 2 * self._costs.insert + self._costs.delete
        best = {}
        for cost, rank, move, state, next_state in candidates:
            if cost <= min_cost + slack:
                best.setdefault(
                    next_state,
                    (rank, move, cost - min_cost, _encode_backpointer(state, move)),
                )
        ranked = sorted(best, key=best.get)
        return tuple((state, best[state][2]) for state in ranked), sum(
            best[state][3] << 8 * state for state in best
        )

    def _price(self, move: str, fault: str | None) -> int:
        costs = self._costs
        penalty = costs.truncated * (fault == TRUNCATED)
        return (
            costs.insert * move.count("I")
            + {"D": costs.delete, "K": penalty, "R": costs.rerole + penalty}[move[-1]]
        )


def trace_back(backpointers: Sequence[int], state: int) -> tuple[bytearray, int]:
    """Backtrack from the end ``state``, returning the path (one backpointer per turn) and its start state."""
    path = bytearray()
    for packed in reversed(backpointers):
        path.append(packed >> 8 * state & 0xFF)
        state = path[-1] >> MOVE_BITS
    return path[::-1], state


def _encode_backpointer(state: int, move: str) -> int:
    return state << MOVE_BITS | MOVES.index(move)


def _next_state(
    state: int, move: str, role_initial: str, fault: str | None
) -> int | None:
    """Return the state after applying ``move`` to a turn, or None if the move is invalid."""
    if move[-1] == "I" or (fault in (BLANK, DUPLICATE) and move[-1] != "D"):
        return None
    if (state, move, role_initial) == (START, "K", "s"):
        return AFTER_SYSTEM
    for edit in move.removesuffix("D"):
        expected, state = (
            ("a", AFTER_ASSISTANT) if state == AFTER_USER else ("u", AFTER_USER)
        )
        if edit == "K" and role_initial != expected:
            return None
    return state
