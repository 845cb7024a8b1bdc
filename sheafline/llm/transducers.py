"""Weighted finite-state grammar for detecting abusive clauses.

Five small transducers each rewrite a clause's symbols and weight the patterns they match. They are
composed into one transducer that processes a clause in a single pass. A weight is a bitmask of
named multiplicative factors, so the factor values can be fitted without recomposing.
"""

from collections.abc import Callable, Hashable, Sequence
from functools import reduce
from typing import NamedTuple

# Symbol alphabet. HARM affects a verb's object, while DOOM affects its subject. YOU is the addressee
# in any grammatical case, VICTIM an object-only pronoun, and PERSON any other person reference.
# ABUSE is only emitted by the transducers, and END terminates every clause.
SYMBOLS = range(12)
WORD, INSULT, HARM, DOOM, INTENT, YOU, VICTIM, PERSON, NEGATOR, REPORT, ABUSE, END = (
    SYMBOLS
)

# Prior value of each factor. The order here determines its bit position in a weight.
PRIOR_FACTORS = {"threat": 2.0, "negated": 0.03, "reported": 0.05, "targeted": 2.0}
_THREAT, _NEGATED, _REPORTED, _TARGETED = (
    1 << bit for bit in range(len(PRIOR_FACTORS))
)

# Number of following words in the scope of an intent, negation or target.
_SCOPE_WORDS = 4

# Ordered symbol pairs that form a threat.
_THREAT_PAIRS = {(HARM, YOU), (HARM, VICTIM), (VICTIM, HARM), (YOU, DOOM)}


class Transducer(NamedTuple):
    """Deterministic transducer: ``step(state, symbol)`` returns (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, int]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second`` and ORs their weights."""

    def step(state: tuple, symbol: int) -> tuple[tuple, int, int]:
        first_state, intermediate, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weight | second_weight

    return Transducer((first.start, second.start), step)


def _update_scope(remaining: int, reset: bool) -> int:
    return _SCOPE_WORDS if reset else max(remaining - 1, 0)


def _insult_step(state: None, symbol: int) -> tuple[None, int, int]:
    """Rewrite INSULT to ABUSE."""
    return state, ABUSE if symbol == INSULT else symbol, 0


def _threat_step(
    state: tuple[int, int], symbol: int
) -> tuple[tuple[int, int], int, int]:
    """Emit ABUSE for intended harm to a person: "will hurt you", but not "will hurt sales".

    The state holds the remaining intent scope and the pending first symbol of a threat pair: either
    a verb awaiting its object, or a person inside or immediately before the intent scope.
    """
    intent_scope, pending = state
    if intent_scope and (pending, symbol) in _THREAT_PAIRS:
        return (0, WORD), ABUSE, _THREAT | _TARGETED
    remaining = _update_scope(
        intent_scope, symbol == INTENT or bool(intent_scope) and symbol == HARM
    )
    if symbol in (YOU, VICTIM, HARM):
        return (remaining, symbol), symbol, 0
    return (remaining, pending if remaining and pending != HARM else WORD), symbol, 0


def _negation_step(scope: int, symbol: int) -> tuple[int, int, int]:
    """Mark the next ABUSE within a negator's scope as negated."""
    if symbol == ABUSE and scope:
        return 0, symbol, _NEGATED
    return _update_scope(scope, symbol == NEGATOR), symbol, 0


def _reported_speech_step(reported: bool, symbol: int) -> tuple[bool, int, int]:
    """Mark every ABUSE that follows a reporting verb in the clause as reported speech."""
    return (
        reported or symbol == REPORT,
        symbol,
        _REPORTED * (reported and symbol == ABUSE),
    )


def _target_step(
    state: tuple[int, int], symbol: int
) -> tuple[tuple[int, int], int, int]:
    """Mark a clause as targeted if a person and ABUSE occur near each other, in either order.

    The state holds the more recent of the two and its remaining scope, or END after a match.
    """
    last_kind, remaining = state
    if last_kind == END:
        return state, symbol, _TARGETED * (symbol == END)
    kind = PERSON if symbol in (YOU, VICTIM) else symbol
    if kind not in (PERSON, ABUSE):
        return (last_kind, remaining - 1) if remaining > 1 else (WORD, 0), symbol, 0
    return (
        (END, 0) if remaining and kind != last_kind else (kind, _SCOPE_WORDS),
        symbol,
        0,
    )


class ClauseGrammar:
    """Transition table composed from the insult, threat, negation, speech and target transducers."""

    def __init__(self):
        transducers = [
            Transducer(None, _insult_step),
            Transducer((0, WORD), _threat_step),
            Transducer(0, _negation_step),
            Transducer(False, _reported_speech_step),
            Transducer((WORD, 0), _target_step),
        ]
        composed = reduce(compose, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._arcs = []
        for state in states:
            arcs = [composed.step(state, symbol) for symbol in SYMBOLS]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            self._arcs.append(
                [(state_ids[next_state], *rest) for next_state, *rest in arcs]
            )

    def matches(self, clause: Sequence[int]) -> list[tuple[int, int]]:
        """Return (position, weight) for each ABUSE in a clause, each including the final weight."""
        state, abuse_matches = 0, []
        for position, symbol in enumerate(clause):
            state, output, weight = self._arcs[state][symbol]
            if output == ABUSE:
                abuse_matches.append((position, weight))
        *_, final_weight = self._arcs[state][END]
        return [(position, weight | final_weight) for position, weight in abuse_matches]
