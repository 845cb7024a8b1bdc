"""Probabilistic automata for string formats, inferred by ALERGIA (Carrasco and Oncina, 1994).

The examples are loaded into a prefix tree. Working outward from the root, each candidate (blue)
state is merged into the first finalized (red) state that is compatible under the Hoeffding bound,
or is promoted to red if there is none. A fixed prefix therefore remains a chain of states, while a
random body collapses into a loop.

Transitions are labeled with character classes, so a few hundred random keys are enough training
data. Each state also counts individual characters, which are used for merge tests and likelihoods.
"""

import math
import string
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence

# Characters that formats tend to allow or forbid together. Any other character is its own class.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

# End-of-string sentinel.
_END_SYMBOL = ""

# States with less support than this are too rare to indicate a distinct part of the format.
_MIN_SUPPORT = 10


def _get_char_class(char: str) -> str:
    return _CHAR_TO_CLASS.get(char, char)


class _State:
    def __init__(self):
        self.characters = Counter()
        self.classes = Counter()
        self.arcs: dict[str, _State] = {}

    @property
    def support(self) -> int:
        return self.classes.total()


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in [*example, _END_SYMBOL]:
            state.characters[char] += 1
            state.classes[_get_char_class(char)] += 1
            if char != _END_SYMBOL:
                state = state.arcs.setdefault(_get_char_class(char), _State())
    return root


def _state_distance(a: _State, b: _State) -> float:
    """Return the largest difference in relative frequency of any character, class or end symbol."""
    n_a, n_b = a.support, b.support
    counter_pairs = ((a.characters, b.characters), (a.classes, b.classes))
    return max(
        abs(x[key] / n_a - y[key] / n_b)
        for x, y in counter_pairs
        for key in x.keys() | y.keys()
    )


def _are_compatible(red_state: _State, candidate: _State, alpha: float) -> bool:
    """Check whether two states and all their corresponding successors pass the Hoeffding test."""
    stack = [(red_state, candidate)]
    scale = math.sqrt(math.log(2 / alpha) / 2)
    while stack:
        a, b = stack.pop()
        bound = scale * (a.support**-0.5 + b.support**-0.5)
        if bound < 1:
            if _state_distance(a, b) > bound:
                return False
            stack += [
                (a.arcs[label], b.arcs[label])
                for label in a.arcs.keys() & b.arcs.keys()
            ]
    return True


def _fold_subtree(red_state: _State, candidate: _State) -> None:
    """Merge the counts and transitions of the candidate's subtree, starting at ``red_state``."""
    stack = [(red_state, candidate)]
    while stack:
        target, source = stack.pop()
        target.characters.update(source.characters)
        target.classes.update(source.classes)
        for label, child in source.arcs.items():
            if target.arcs.setdefault(label, child) is not child:
                stack.append((target.arcs[label], child))


def _merge_states(root: _State, alpha: float) -> list[_State]:
    """Merge prefix tree states in place, highest support first, and return the remaining states."""
    red_states, red_set = [root], {root}
    while fringe := [
        (parent, label, child)
        for parent in red_states
        for label, child in parent.arcs.items()
        if child not in red_set
    ]:
        parent, label, candidate = max(fringe, key=lambda arc: arc[2].support)
        merge_targets = sorted(
            red_states, key=lambda state: _state_distance(state, candidate)
        )
        if candidate.support < _MIN_SUPPORT:
            merge_targets.insert(0, parent)
        for state in merge_targets:
            if _are_compatible(state, candidate, alpha):
                parent.arcs[label] = state
                _fold_subtree(state, candidate)
                break
        else:
            red_states.append(candidate)
            red_set.add(candidate)
    return red_states


class Automaton:
    """A deterministic probabilistic automaton that models the format shared by the examples.

    ``alpha`` is the significance level: the probability that a test separates two equivalent states.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.01):
        states = _merge_states(_build_prefix_tree(sorted(examples)), alpha)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        self._arcs = [
            {
                char: (state_ids.get(state.arcs.get(label)), _bits(state, char))
                for label in state.classes
                for char in label or [_END_SYMBOL]
            }
            for state in states
        ]

    @property
    def n_states(self) -> int:
        """The number of states after merging."""
        return len(self._arcs)

    def log_likelihood(self, value: str) -> float:
        """Return the log2 probability that the automaton generates exactly this string."""
        state, total = 0, 0.0
        for char in [*value, _END_SYMBOL]:
            if char not in self._arcs[state]:
                return -math.inf
            state, log_prob = self._arcs[state][char]
            total += log_prob
        return total

    def best_spans(
        self,
        text: str,
        starts: Container[int],
        ends: Container[int],
        baseline: Sequence[float],
        min_length: int,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, score)`` for the best matching span ending at each of ``ends``.

        The score is the span's log likelihood minus the change in the cumulative ``baseline`` over
        the span. All starts are tracked in a single pass. Among paths that have reached
        ``min_length`` and are in the same state, only the best is kept, so the pass is linear time.
        """
        # Maps (state, start) to (score, start). The key's start becomes None at min_length.
        paths: dict[tuple, tuple[float, int]] = {}
        for pos, char in enumerate([*text, None]):
            if pos in ends:
                accepted = [
                    (score + self._arcs[state][_END_SYMBOL][1], start)
                    for (state, start_key), (score, start) in paths.items()
                    if start_key is None and _END_SYMBOL in self._arcs[state]
                ]
                if accepted:
                    score, start = max(accepted)
                    yield start, pos, score - baseline[pos]
            if pos in starts:
                paths[0, pos] = baseline[pos], pos
            prev_paths, paths = paths, {}
            for (state, _), (score, start) in prev_paths.items():
                if arc := self._arcs[state].get(char):
                    key = arc[0], start if pos + 1 - start < min_length else None
                    paths[key] = max(
                        paths.get(key, (-math.inf,)), (score + arc[1], start)
                    )


def _bits(state: _State, char: str) -> float:
    """Return the log2 probability of a character, with Laplace smoothing within its class."""
    label = _get_char_class(char)
    prob_in_class = (state.characters[char] + 1) / (
        state.classes[label] + max(len(label), 1)
    )
    return math.log2(prob_in_class * state.classes[label] / state.support)
