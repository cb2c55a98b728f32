"""Probabilistic automata of string formats, inferred by merging the states of a prefix tree.

A format is a string with its characters reduced to kinds: digits, letters up
to f and beyond (hexadecimal digits or not) in either case; other characters
stand for themselves.
"""

from __future__ import annotations

from math import log, sqrt

_KINDS = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
_TABLE = str.maketrans({letter: kind for kind, letters in _KINDS.items() for letter in letters})

# Two states count as different if their shares differ by more than chance explains at this level.
LEVEL = 0.05

# Chance of each character where the automaton has no move left: one of about a dozen kinds.
UNKNOWN = log(1 / 12)


class FormatAutomaton:
    """States with the number of strings that arrive and end there, and `moves` by kind of character to (state, strings)."""

    def __init__(self, strings: list[str]):
        self.arrive, self.end, self.moves = [0], [0], [{}]
        for string in strings:
            state = 0
            self.arrive[0] += 1
            for kind in string.translate(_TABLE):
                move = self.moves[state].get(kind)
                if move is None:
                    move = self.moves[state][kind] = [len(self.arrive), 0]
                    self.arrive.append(0)
                    self.end.append(0)
                    self.moves.append({})
                move[1] += 1
                state = move[0]
                self.arrive[state] += 1
            self.end[state] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        """Go through the tree from its root: a state becomes one with that compatible kept state which its strings fit best."""
        kept, waiting = [0], [(0, kind) for kind in sorted(self.moves[0])]
        for source, kind in waiting:
            state = self.moves[source][kind][0]
            if state in kept:
                continue
            twin = max((other for other in kept if self._compatible(other, state)), key=lambda other: self._fit(other, state), default=None)
            if twin is None:
                kept.append(state)
                waiting.extend((state, kind) for kind in sorted(self.moves[state]))
                continue
            self.moves[source][kind][0] = twin
            grown = self._fold(twin, state)
            waiting.extend((other, kind) for other in kept if other in grown for kind in sorted(self.moves[other]))

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            bound = sqrt(0.5 * log(2 / LEVEL)) * (1 / sqrt(self.arrive[a]) + 1 / sqrt(self.arrive[b]))
            if bound >= 1:
                continue  # Too few strings to tell these apart, or any states after them.
            shares = [(self.end[a] / self.arrive[a], self.end[b] / self.arrive[b])]
            for kind in self.moves[a].keys() | self.moves[b].keys():
                left, right = self.moves[a].get(kind, (None, 0)), self.moves[b].get(kind, (None, 0))
                shares.append((left[1] / self.arrive[a], right[1] / self.arrive[b]))
                if left[1] and right[1]:
                    pairs.append((left[0], right[0]))
            if any(abs(x - y) > bound for x, y in shares):
                return False
        return True

    def _fit(self, kept: int, state: int) -> float:
        """Logarithm of the chance of the state's next characters and ends, had they come after the kept state."""
        def chance(strings: int) -> float:
            return log((strings + 0.5) / (self.arrive[kept] + 1))

        moves = self.moves[kept]
        return self.end[state] * chance(self.end[kept]) + sum(
            strings * chance(moves[kind][1] if kind in moves else 0) for kind, (_, strings) in self.moves[state].items())

    def _fold(self, into: int, state: int) -> set[int]:
        """Add the strings of a subtree to another state and those after it; the states that got new moves."""
        grown, pairs = set(), [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.arrive[into] += self.arrive[state]
            self.end[into] += self.end[state]
            for kind, (target, strings) in self.moves[state].items():
                move = self.moves[into].get(kind)
                if move is None:
                    self.moves[into][kind] = [target, strings]
                    grown.add(into)
                else:
                    move[1] += strings
                    pairs.append((move[0], target))
        return grown

    def log_likelihood(self, string: str) -> float:
        """Natural logarithm of the chance that the format of a string is this one's."""
        state, total = 0, 0.0
        for at, kind in enumerate(string.translate(_TABLE)):
            move = self.moves[state].get(kind)
            if move is None:
                return total + log(0.5 / (self.arrive[state] + 1)) + (len(string) - at) * UNKNOWN
            total += log(move[1] / (self.arrive[state] + 1))
            state = move[0]
        return total + log((self.end[state] + 0.5) / (self.arrive[state] + 1))
