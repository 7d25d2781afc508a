"""A minimal acyclic transducer from words to lists of numbers, kept in a flat file.

Words share common beginnings and common endings, so a large lexicon stays small. Each
arc also carries how many words sort before those behind it; the sum along a word's path
is the word's number, which selects its output. The file is opened as a memory map,
so all tasks of a machine share one copy.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np

NO_WORD = -1


class _State:
    __slots__ = ("final", "arcs")

    def __init__(self) -> None:
        self.final, self.arcs = False, []  # arcs: [byte, state], by byte

    def key(self) -> tuple:
        return (self.final, *((label, id(target)) for label, target in self.arcs))


def _minimal_automaton(words: Iterable[bytes]) -> _State:
    """Build from sorted words: a path that no further word extends is merged at once with
    an equal one that is already there."""
    root, known, path, last = _State(), {}, [], b""
    path.append(root)

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            path[-1].arcs[-1][1] = known.setdefault(state.key(), state)

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared)
        for byte in word[shared:]:
            state = _State()
            path[-1].arcs.append([byte, state])
            path.append(state)
        path[-1].final, last = True, word
    settle(0)
    return root


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer as one array: section sizes, states, arcs and outputs."""
    words = sorted(entries)
    root = _minimal_automaton(words)
    order, counts, seen, stack = [], {}, set(), [(root, False)]
    while stack:  # a state comes after all states it leads to
        state, left = stack.pop()
        if left:
            order.append(state)
            counts[id(state)] = state.final + sum(counts[id(t)] for _, t in state.arcs)
        elif id(state) not in seen:
            seen.add(id(state))
            stack += [(state, True), *((t, False) for _, t in state.arcs)]
    order.reverse()
    number = {id(state): i for i, state in enumerate(order)}
    first, final, labels, targets, before = [0], [], [], [], []
    for state in order:
        passed = int(state.final)
        for label, target in state.arcs:
            labels.append(label)
            targets.append(number[id(target)])
            before.append(passed)
            passed += counts[id(target)]
        first.append(len(labels))
        final.append(int(state.final))
    starts = np.cumsum([0, *(len(entries[w]) for w in words)])
    outputs = [n for w in words for n in entries[w]]
    sections = [first, final, labels, targets, before, starts, outputs]
    return np.concatenate([[len(s) for s in sections], *sections]).astype(np.uint32)


class Lexicon:
    """Look-up of words in a compiled lexicon."""

    def __init__(self, table: np.ndarray) -> None:
        ends = 7 + np.cumsum(table[:7].astype(np.int64))
        parts = [memoryview(table[end - size:end]) for end, size in zip(ends, table[:7].tolist())]
        self._first, self._final, self._labels, self._targets, self._before, self._starts, \
            self._outputs = parts
        # Each arc's state and byte as one number; arcs are stored in that order.
        first, labels = np.asarray(self._first), np.asarray(self._labels)
        self._arcs = np.repeat(np.arange(len(first) - 1), np.diff(first)) << 8 | labels

    @classmethod
    def open(cls, path: str) -> Lexicon:
        return cls(np.load(path, mmap_mode="r"))

    def number(self, word: bytes) -> int:
        """The word's position in sorted order, or ``NO_WORD``."""
        state = passed = 0
        for byte in word:
            end = self._first[state + 1]
            arc = bisect_left(self._labels, byte, self._first[state], end)
            if arc == end or self._labels[arc] != byte:
                return NO_WORD
            passed += self._before[arc]
            state = self._targets[arc]
        return passed if self._final[state] else NO_WORD

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """:meth:`number` of many words, which take their steps side by side."""
        found = np.full(len(words), NO_WORD)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        final, targets, before = map(np.asarray, (self._final, self._targets, self._before))
        left, at = np.arange(len(words)), np.cumsum(lengths) - lengths
        state, passed, depth = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        while len(left):
            ended = lengths[left] == depth
            done = ended & (final[state] == 1)
            found[left[done]] = passed[done]
            left, state, passed = left[~ended], state[~ended], passed[~ended]
            if not len(left) or not len(self._arcs):
                break
            wanted = state << 8 | text[at[left] + depth]
            arc = np.minimum(np.searchsorted(self._arcs, wanted), len(self._arcs) - 1)
            known = self._arcs[arc] == wanted
            left, arc = left[known], arc[known]
            state, passed = targets[arc].astype(np.int64), passed[known] + before[arc]
            depth += 1
        return found

    def get_all(self, words: list[bytes]) -> list[bytes | None]:
        """:meth:`get` of many words."""
        return [None if n == NO_WORD else self._output(n) for n in self.numbers(words).tolist()]

    def get(self, word: bytes) -> bytes | None:
        """The word's output as little-endian 32-bit numbers; None for an unknown word."""
        n = self.number(word)
        return None if n == NO_WORD else self._output(n)

    def _output(self, number: int) -> bytes:
        return bytes(self._outputs[self._starts[number]:self._starts[number + 1]])
