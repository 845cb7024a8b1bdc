"""Reference implementation of conversation repair, run per conversation with full audit strings."""

import re
from collections import defaultdict
from itertools import pairwise

from tests.llm.plain import sha256

WHITESPACE = " \t\n\v\f\r"


def find_turn_errors(rows):
    """Return the error type of each (role, text) row, or None if the row is valid."""
    seen, errors = set(), []
    for role, text in rows:
        if not text.strip(WHITESPACE):
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def choices(row, error):
    """Yield each possible edit of a row as (cost, operation code, output rows)."""
    yield 4, "D", ()
    if error not in ("blank", "duplicate"):
        penalty = 3 * (error == "truncated")
        yield penalty, "K", (row,)
        yield from (
            (3 + penalty, "R", ((role, row[1]),)) for role in ("user", "assistant")
        )


INSERTIONS = [(0, "", ()), (3, "I", (("user", ""),)), (3, "I", (("assistant", ""),))]


def find_min_cost_repair(rows):
    """Return the cost, audit and rows of the cheapest repair, using forward dynamic programming.

    Only the best partial repair is kept for each combination of last role and audit length.
    """
    steps = [INSERTIONS] * 2
    for row, error in zip(rows, find_turn_errors(rows), strict=True):
        steps += [list(choices(row, error)), INSERTIONS, INSERTIONS]
    partial_repairs = [(0, "", ())]
    for step in steps:
        best_by_state, min_cost_by_role = {}, defaultdict(lambda: float("inf"))
        for cost, audit, prefix_rows in partial_repairs:
            for edit_cost, op_code, new_rows in step:
                transition = "".join(
                    role[:1] or " " for role, _ in (*prefix_rows[-1:], *new_rows)
                )
                if not new_rows or transition in (
                    ("su", "ua", "au") if prefix_rows else ("s", "u")
                ):
                    candidate = (
                        cost + edit_cost,
                        audit + op_code,
                        prefix_rows + new_rows,
                    )
                    state = transition[-1:], len(candidate[1])
                    best_by_state[state] = min(
                        best_by_state.get(state, candidate), candidate
                    )
                    min_cost_by_role[state[0]] = min(
                        min_cost_by_role[state[0]], candidate[0]
                    )
        partial_repairs = [
            repair
            for (last_role, _), repair in best_by_state.items()
            if repair[0] == min_cost_by_role[last_role]
        ]
    return min(
        repair
        for repair in partial_repairs
        if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repair[2]))
    )


def audits(turns):
    """Yield one report row per conversation from (conv_id, turn, role, text) tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_turns in conversations.items():
        rows, turn_numbers = [row[2:] for row in sorted(conv_turns)], {
            turn for has_number, turn, *_ in conv_turns if has_number
        }
        cost, audit, repaired = find_min_cost_repair(rows)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(find_turn_errors(rows).count, ("blank", "duplicate", "truncated")),
            sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in pairwise(rows)
            ),
            cost,
            audit,
            sha256("\n".join(map(":".join, repaired))),
        )
