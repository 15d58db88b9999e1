"""Compile regular expressions to deterministic finite automata (DFAs) over bytes.

Patterns are combined into one epsilon-free position automaton (Glushkov, 1961), which is then
determinized by subset construction and minimized with Moore's algorithm.

Patterns must be ASCII and use Python's bytes regex syntax. Character classes, escapes, ``|``, plain
and ``(?i:`` groups, and greedy quantifiers are supported. Anchors, lookarounds and backreferences
are rejected.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

from barlytics.llm.arrays import RaggedArray

MAX_STATES = 2**16

_LANE_BYTES = 250
# Sentinel that separates texts. It is outside the byte range, so no pattern can match it.
_BOUNDARY = 256
_TOKEN_PATTERN = re.compile(
    r"\(\?i?:|\{\d+(?:,\d*)?\}|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\.|.",
    re.DOTALL,
)
_QUANTIFIERS = {"*": "{0,}", "+": "{1,}", "?": "{0,1}"}
_NON_BYTE_TOKEN = re.compile(r"[$^*+?\[\\]|\{.*|\\[AbBZ0-9]")


@dataclass(frozen=True)
class Automaton:
    """A minimal DFA stored as arrays. The initial state is 0."""

    classes: np.ndarray
    """Maps each symbol to its column in ``transitions``. Equivalent bytes share a column."""
    transitions: np.ndarray
    accepts: np.ndarray
    """Whether each state is accepting for each pattern, indexed by ``[state, pattern]``."""

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of all matches that begin at ``start``, in ascending order."""
        classes, transitions, is_accepting, is_dead = self._as_lists
        state = 0
        for offset in range(start, len(data)):
            if is_accepting[state]:
                yield offset
            if is_dead[state := transitions[state][classes[data[offset]]]]:
                return
        if is_accepting[state]:
            yield len(data)

    def states_after(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol, identical to the result of a sequential scan.

        The input is split into short lanes that run speculatively in lockstep, each from the
        initial state. A fix-up pass then propagates the correct state into each lane until it
        converges with the speculative one, typically within a few symbols.
        """
        table = self.transitions.ravel()
        width = self.transitions.shape[1]
        columns = np.pad(self.classes[symbols], (0, -len(symbols) % _LANE_BYTES))
        steps = np.ascontiguousarray(columns.reshape(-1, _LANE_BYTES).T)
        states = np.empty(steps.shape, table.dtype)
        current = np.zeros(steps.shape[1], table.dtype)
        for step, step_states in zip(steps, states):
            current = table.take(current * width + step, out=step_states, mode="clip")

        states = states.T.ravel()
        unverified = np.arange(_LANE_BYTES, len(symbols), _LANE_BYTES)
        while len(unverified):
            corrected = table[states[unverified - 1] * width + columns[unverified]]
            should_propagate = (corrected != states[unverified]) & (
                unverified + 1 < len(symbols)
            )
            states[unverified] = corrected
            unverified = unverified[should_propagate] + 1
        return states[: len(symbols)]

    @cached_property
    def _as_lists(self) -> tuple[list, ...]:
        is_accepting = self.accepts.any(axis=1)
        is_sink = (self.transitions.T == np.arange(len(is_accepting))).all(axis=0)
        arrays = self.classes, self.transitions, is_accepting, is_sink & ~is_accepting
        return tuple(array.tolist() for array in arrays)


class MatchStartFinder:
    """Find the match start offsets of multiple patterns in a single pass over the bytes.

    The input is scanned in reverse, so an accepting state marks the start of a match.
    """

    def __init__(self, patterns: Sequence[str]):
        self.automaton = _minimize(
            _determinize(_PositionAutomaton(patterns, backward=True), anywhere=True)
        )

    def find(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pattern id, row and byte offset of each match start, sorted in that order."""
        symbols = np.insert(
            texts.values.astype(np.uint16), texts.offsets[1:], _BOUNDARY
        )
        delimited = RaggedArray(symbols, texts.offsets + np.arange(len(texts.offsets)))
        states = self.automaton.states_after(symbols[::-1])[::-1]
        starts = np.flatnonzero(self.automaton.accepts.any(axis=1)[states])
        pattern_ids, start_indices = np.nonzero(
            self.automaton.accepts[states[starts]].T
        )
        rows = delimited.row_of(starts[start_indices])
        return pattern_ids, rows, starts[start_indices] - delimited.offsets[rows]


def compile_anchored(pattern: str) -> Automaton:
    """Compile ``pattern`` to a forward DFA anchored at the start of the match."""
    return _minimize(
        _determinize(_PositionAutomaton([pattern], backward=False), anywhere=False)
    )


class _Repeat(NamedTuple):
    """A byte set or an alternation of sequences, with its minimum and maximum repeat counts."""

    item: frozenset[int] | list[list[_Repeat]]
    least: int
    most: int | None


def _parse_alternation(tokens: deque[str], flags: int) -> list[list[_Repeat]]:
    """Parse alternatives, consuming tokens up to and including the closing parenthesis."""
    alternatives = [[]]
    while tokens:
        token = tokens.popleft()
        if token == ")":
            return alternatives
        if token == "|":
            alternatives.append([])
            continue
        if token.startswith("("):
            item = _parse_alternation(
                tokens, flags | re.IGNORECASE if token == "(?i:" else flags
            )
        elif _NON_BYTE_TOKEN.fullmatch(token) or not token.isascii():
            raise ValueError(f"an automaton cannot express {token!r} here")
        else:
            item = frozenset(
                b"".join(re.findall(token.encode(), bytes(range(256)), flags))
            )
        alternatives[-1].append(_Repeat(item, *_parse_quantifier(tokens)))
    raise ValueError("a group is not closed")


def _parse_quantifier(tokens: deque[str]) -> tuple[int, int | None]:
    match = tokens and re.fullmatch(
        r"\{(\d+)(,?)(\d*)\}", _QUANTIFIERS.get(tokens[0], tokens[0])
    )
    if not match:
        return 1, 1
    tokens.popleft()
    max_count = match[3] if match[2] else match[1]
    return int(match[1]), int(max_count) if max_count else None


class _Fragment(NamedTuple):
    """The first and last position sets of a subexpression, as bitsets."""

    first: int = 0
    last: int = 0
    may_be_empty: bool = True


class _PositionAutomaton:
    """A Glushkov NFA with one state per byte set in the patterns, plus initial state 0."""

    def __init__(self, patterns: Sequence[str], backward: bool):
        self.backward = backward
        self.reads = [frozenset()]
        self.successors = [0]
        self.finals = []
        for pattern in patterns:
            tokens = deque([*_TOKEN_PATTERN.findall(pattern), ")"])
            root = self._chain(
                _Fragment(1, 1, False), self._add(_parse_alternation(tokens, re.NOFLAG))
            )
            if tokens:
                raise ValueError("a group is closed but was not opened")
            self.finals.append(root.last)

    def _add(self, item: frozenset[int] | list[list[_Repeat]]) -> _Fragment:
        if isinstance(item, frozenset):
            position_bit = 1 << len(self.reads)
            self.reads.append(item)
            self.successors.append(0)
            return _Fragment(position_bit, position_bit, False)
        sequences = (sequence[::-1] if self.backward else sequence for sequence in item)
        branches = [
            reduce(self._chain, map(self._repeat, seq), _Fragment())
            for seq in sequences
        ]
        return _Fragment(*(reduce(or_, field) for field in zip(*branches)))

    def _repeat(self, repeat: _Repeat) -> _Fragment:
        item, min_count, max_count = repeat
        optional = _Fragment()
        if max_count is None:
            optional = self._add(item)._replace(may_be_empty=True)
            self._chain(optional, optional)
        for _ in range(min_count, max_count or 0):
            optional = self._chain(self._add(item), optional)._replace(
                may_be_empty=True
            )
        return reduce(
            self._chain, [*(self._add(item) for _ in range(min_count)), optional]
        )

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.successors[position] |= right.first
        return _Fragment(
            left.first | (right.first if left.may_be_empty else 0),
            right.last | (left.last if right.may_be_empty else 0),
            left.may_be_empty and right.may_be_empty,
        )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _determinize(nfa: _PositionAutomaton, anywhere: bool) -> Automaton:
    """Build a DFA by subset construction, with one state per reachable set of positions.

    With ``anywhere``, every subset includes the initial position, so matching is unanchored.
    """
    symbol_masks = [
        sum(
            1 << position
            for position, byte_set in enumerate(nfa.reads)
            if symbol in byte_set
        )
        for symbol in range(_BOUNDARY + 1)
    ]
    class_masks = list(dict.fromkeys(symbol_masks))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        follow_set = reduce(
            or_, (nfa.successors[pos] for pos in _iter_set_bits(subset)), 0
        )
        targets = [follow_set & mask | anywhere for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; count fewer repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    return Automaton(
        np.array([class_masks.index(mask) for mask in symbol_masks], np.uint16),
        np.array(transitions, np.int32),
        np.array(
            [[bool(subset & last) for last in nfa.finals] for subset in subsets], bool
        ),
    )


def _minimize(automaton: Automaton) -> Automaton:
    """Minimize a DFA: group states by accepted patterns, then refine by transition until stable."""
    signatures, n_groups = automaton.accepts, 0
    while True:
        ids = {}
        groups = np.array(
            [ids.setdefault(row.tobytes(), len(ids)) for row in signatures]
        )
        if len(ids) == n_groups:
            break
        signatures, n_groups = np.column_stack(
            [groups, groups[automaton.transitions]]
        ), len(ids)
    _, representatives = np.unique(groups, return_index=True)
    transitions = groups[automaton.transitions[representatives]].astype(np.int32)
    return Automaton(automaton.classes, transitions, automaton.accepts[representatives])
