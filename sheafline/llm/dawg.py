"""Minimum-cost edits that turn a sequence of turns into a valid dialogue, memoized by suffix.

A *signature* has one symbol per turn, plus a final *sink* symbol that encodes the required end state.
Signatures are minimised from the end into a directed acyclic word graph (DAWG), so those with a
common suffix share its nodes. For each state of the dialogue grammar, a node stores the cost-to-go
and the first edit of the optimal edit sequence. Both are computed once, when the node is created.
"""

import math
from typing import NamedTuple

# The states of the grammar (s?(ua)+)?, over the initials of system, user and assistant.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

# A turn's symbol is "s", "u", "a" or OTHER_ROLE, in upper case if its text is truncated. A turn
# that must be deleted is UNFIT regardless of its role.
OTHER_ROLE, UNFIT = "o", "x"

# Sink symbol for the end of a conversation. A non-final segment ends in its end state's digit instead.
END_SYMBOL = "$"

KEEP, REROLE, DELETE, INSERT = "KRDI"
_STOP = ""


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for a ``truncated`` turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def get_expected_role(state: int) -> str:
    """Return the role given to a turn that is inserted or has its role reassigned in this state."""
    return "assistant" if state == AFTER_USER else "user"


def get_next_state(state: int, edit: str, symbol: str) -> int | None:
    """Return the state after applying an edit to a turn, or None if the grammar rejects the turn."""
    if edit == DELETE:
        return state
    return _TRANSITIONS.get(
        (state, symbol.lower() if edit == KEEP else get_expected_role(state)[0])
    )


class Node(NamedTuple):
    """A suffix: its first ``symbol``, the ``rest``, and the cost-to-go and first edit per state.

    Each edit leads to exactly one node and state. Following the alphabetically first minimum-cost
    edit at each step therefore yields the lexicographically smallest minimum-cost edit sequence.
    """

    symbol: str
    rest: "Node | None"
    best: tuple[tuple[float, str], ...]

    def audit(self, state: int) -> str:
        """Return the optimal edit sequence from this state to the sink, which must be reachable."""
        node, edits = self, []
        while (edit := node.best[state][1]) != _STOP:
            edits.append(edit)
            state = get_next_state(state, edit, node.symbol)
            node = node if edit == INSERT else node.rest
        return "".join(edits)


class SuffixGraph:
    """A word graph built incrementally from signatures sorted by suffix (Daciuk et al., 2000).

    In that order, signatures with a common suffix are adjacent. Only the nodes of the most recent
    signature can be reused, so no others are kept in memory.
    """

    def __init__(self, costs: EditCosts = EditCosts()):
        if costs.insert <= 0 or min(costs) < 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )
        self._costs = costs
        self._path: list[Node] = []
        self.n_nodes = 0

    def add(self, signature: str) -> Node:
        """Add a signature and return its node, reusing the suffix shared with the previous one."""
        for depth, symbol in enumerate(reversed(signature)):
            if depth < len(self._path) and self._path[depth].symbol == symbol:
                continue
            del self._path[depth:]
            self._path.append(
                self._node(symbol, self._path[-1]) if depth else self._sink(symbol)
            )
            self.n_nodes += 1
        return self._path[len(signature) - 1]

    def _sink(self, symbol: str) -> Node:
        accepting_states = (
            (START, AFTER_ASSISTANT) if symbol == END_SYMBOL else (int(symbol),)
        )
        best = [
            (0 if state in accepting_states else math.inf, _STOP) for state in STATES
        ]
        # An insertion at a segment boundary belongs to the next segment.
        return Node(
            symbol,
            None,
            self._with_insertions(best) if symbol == END_SYMBOL else tuple(best),
        )

    def _node(self, symbol: str, rest: Node) -> Node:
        edit_costs = {DELETE: self._costs.delete}
        if symbol != UNFIT:
            truncation_penalty = self._costs.truncated * symbol.isupper()
            edit_costs |= {
                KEEP: truncation_penalty,
                REROLE: self._costs.rerole + truncation_penalty,
            }
        best = [
            min(
                (cost + rest.best[next_state][0], edit)
                for edit, cost in edit_costs.items()
                if (next_state := get_next_state(state, edit, symbol)) is not None
            )
            for state in STATES
        ]
        return Node(symbol, rest, self._with_insertions(best))

    def _with_insertions(
        self, best: list[tuple[float, str]]
    ) -> tuple[tuple[float, str], ...]:
        """Update ``best`` to allow up to two leading insertions. A third would only form a cycle."""
        for _ in range(2):
            costs_after_insert = (
                best[get_next_state(state, INSERT, "")][0] for state in STATES
            )
            best = [
                min(current, (self._costs.insert + cost, INSERT))
                for current, cost in zip(best, costs_after_insert, strict=True)
            ]
        return tuple(best)
