"""Probabilistic automata inferred from example strings by state merging.

The examples form a prefix tree whose states count how often they were passed,
left by each character, and ended in.  Taken in order from the start, each state
is merged with an earlier one if their counts, and those of all states behind them,
could come from the same distribution by Hoeffding's bound (Carrasco and Oncina,
1994).  What remains is a small automaton that also accepts strings like the examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

#: Probability of a character that a state has never been left by.
UNSEEN = 1e-4
#: Smaller values merge more states.
ALPHA = 0.05


class Automaton:
    """States with counts: `passed`, `ended` and, per character, `moves` to (state, count)."""

    def __init__(self, examples: Iterable[str], alpha: float = ALPHA):
        self.passed = [0]
        self.ended = [0]
        self.moves: list[dict[str, list[int]]] = [{}]
        for text in examples:
            state = 0
            self.passed[0] += 1
            for char in text:
                if char not in self.moves[state]:
                    self.moves[state][char] = [len(self.passed), 0]
                    self.passed.append(0)
                    self.ended.append(0)
                    self.moves.append({})
                move = self.moves[state][char]
                move[1] += 1
                state = move[0]
                self.passed[state] += 1
            self.ended[state] += 1
        self._bound = math.sqrt(0.5 * math.log(2.0 / alpha))
        self._merge_states()

    def _differ(self, times_a: int, of_a: int, times_b: int, of_b: int) -> bool:
        return abs(times_a / of_a - times_b / of_b) > self._bound * (of_a**-0.5 + of_b**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            of_a, of_b = self.passed[a], self.passed[b]
            if self._differ(self.ended[a], of_a, self.ended[b], of_b):
                return False
            for char in self.moves[a].keys() | self.moves[b].keys():
                to_a, times_a = self.moves[a].get(char, (None, 0))
                to_b, times_b = self.moves[b].get(char, (None, 0))
                if self._differ(times_a, of_a, times_b, of_b):
                    return False
                if to_a is not None and to_b is not None:
                    pairs.append((to_a, to_b))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Adds the counts of the tree under `b` to the states that `a` reaches."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for char, (to, times) in self.moves[b].items():
                if char in self.moves[a]:
                    self.moves[a][char][1] += times
                    pairs.append((self.moves[a][char][0], to))
                else:
                    self.moves[a][char] = [to, times]

    def _merge_states(self) -> None:
        settled, waiting = [0], [(0, char) for char in sorted(self.moves[0])]
        while waiting:
            source, char = waiting.pop(0)
            state = self.moves[source][char][0]
            if state in settled:
                continue
            for old in settled:
                if self._compatible(old, state):
                    self.moves[source][char][0] = old
                    self._fold(old, state)
                    break
            else:
                settled.append(state)
            waiting = [
                (s, c) for s in settled for c in sorted(self.moves[s]) if self.moves[s][c][0] not in settled
            ]
        place = {state: i for i, state in enumerate(settled)}
        self.moves = [{c: [place[to], n] for c, (to, n) in self.moves[s].items()} for s in settled]
        self.passed = [self.passed[s] for s in settled]
        self.ended = [self.ended[s] for s in settled]
        self.logs = [
            {c: (to, math.log(n / passed)) for c, (to, n) in moves.items()}
            for moves, passed in zip(self.moves, self.passed)
        ]
        self.end_logs = [math.log(max(UNSEEN, ended / max(1, passed))) for ended, passed in zip(self.ended, self.passed)]

    def score(self, text: str) -> float:
        """Log likelihood of `text`, its end included."""
        state, total = 0, 0.0
        for char in text:
            to = self.logs[state].get(char)
            if to is None:
                total += math.log(UNSEEN)
            else:
                state = to[0]
                total += to[1]
        return total + self.end_logs[state]
