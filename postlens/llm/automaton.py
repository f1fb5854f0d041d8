"""One deterministic automaton for many byte patterns, as a flat transition array."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

import numpy as np

_LANE_BYTES = 2048
_AHEAD = 64              # bytes read before a lane to guess its first state
_WINDOW_BYTES = 1 << 22


class _Nfa:
    """States with byte sets and free moves, grown from a pattern.

    Patterns know literals, ``\\xHH`` and escaped characters, ``[...]`` sets with ranges,
    groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``.
    """

    def __init__(self) -> None:
        self.reads: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def _state(self) -> int:
        self.reads.append(None)
        self.free.append([])
        return len(self.free) - 1

    def add(self, pattern: str, any_case: bool) -> tuple[int, int]:
        """Start and end state of ``pattern``."""
        self._text, self._at, self._any_case = pattern, 0, any_case
        part = self._either()
        if self._at < len(pattern):
            raise ValueError(f"cannot read {pattern!r} at {self._at}")
        return part

    def _next(self) -> str:
        return self._text[self._at:self._at + 1]

    def _either(self) -> tuple[int, int]:
        start, end = self._state(), self._state()
        while True:
            first, last = self._sequence()
            self.free[start].append(first)
            self.free[last].append(end)
            if self._next() != "|":
                return start, end
            self._at += 1

    def _sequence(self) -> tuple[int, int]:
        start = end = self._state()
        while self._next() not in ("", "|", ")"):
            at = self._at
            first, last = self._atom()
            after = self._next()
            if after == "{":
                close = self._text.index("}", self._at)
                times, resume = int(self._text[self._at + 1:close]), close + 1
                for _ in range(times - 1):
                    self._at = at
                    more, tail = self._atom()
                    self.free[last].append(more)
                    last = tail
                self._at = resume
            elif after and after in "?*+":
                self._at += 1
                if after in "?*":
                    self.free[first].append(last)
                if after in "*+":
                    self.free[last].append(first)
            self.free[end].append(first)
            end = last
        return start, end

    def _atom(self) -> tuple[int, int]:
        if self._next() == "(":
            self._at += 1
            part = self._either()
            self._at += 1
            return part
        if self._next() == "[":
            self._at += 1
            chosen: set[int] = set()
            while self._next() != "]":
                low = high = self._char()
                if self._next() == "-" and self._text[self._at + 1] != "]":
                    self._at += 1
                    high = self._char()
                chosen.update(range(low, high + 1))
            self._at += 1
        else:
            chosen = {self._char()}
        if self._any_case:
            chosen |= {ord(c) for b in chosen for c in (chr(b).lower(), chr(b).upper())}
        # A free move in and out keeps repeats from leaking into what comes before.
        start, end = self._state(), self._state()
        self.reads[start] = frozenset(chosen), end
        outer, final = self._state(), self._state()
        self.free[outer].append(start)
        self.free[end].append(final)
        return outer, final

    def _char(self) -> int:
        char, self._at = self._next(), self._at + 1
        if char == "\\":
            char, self._at = self._next(), self._at + 1
            if char == "x":
                self._at += 2
                return int(self._text[self._at - 2:self._at], 16)
        return ord(char)

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that free moves lead to."""
        waiting = list(states)
        while waiting:
            for to in self.free[waiting.pop()]:
                if to not in states:
                    states.add(to)
                    waiting.append(to)
        return states

    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        """Where ``byte`` leads from ``states``."""
        reads = [self.reads[s] for s in states]
        return frozenset(self.reach({r[1] for r in reads if r and byte in r[0]}))

    def reverse(self) -> _Nfa:
        """The same moves backwards; every state is read into from one other at most."""
        back = _Nfa()
        for _ in self.free:
            back._state()
        for state, (read, free) in enumerate(zip(self.reads, self.free)):
            if read:
                back.reads[read[1]] = read[0], state
            for to in free:
                back.free[to].append(state)
        return back


@dataclass(frozen=True)
class Rule:
    """A find is ``head`` and then as many ``run`` bytes as follow, at least ``least``.

    Finds of a rule are leftmost first and do not overlap; shorter ones are dropped, yet
    take their place.  Without a ``run`` the head is the whole find.  A head must be
    settled by the first run byte after it.
    """

    kind: str
    head: str
    run: str = ""
    least: int = 0
    any_case: bool = False


def _classes(reads: list[tuple]) -> tuple[bytes, list[int]]:
    """Number the different entries of ``reads`` (one per byte); a byte of each class."""
    kinds: dict[tuple, int] = {}
    classes = [kinds.setdefault(r, len(kinds)) for r in reads]
    return bytes(classes), [classes.index(k) for k in range(len(kinds))]


def _minimal(moves: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that found the same and lead alike; the start stays state 0."""
    block = np.unique(found, return_inverse=True)[1].ravel()
    while True:
        _, first, finer = np.unique(np.column_stack((block, block[moves])), axis=0,
                                    return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == block.max() + 1:
            break
        block = finer
    order = np.argsort(np.arange(len(first)) != finer[0], kind="stable")
    name = np.argsort(order)
    return name[finer[moves[first[order]]]], found[first[order]]


def _determine(begin: Hashable, step: Callable[[Hashable, int], Hashable],
               symbols: Iterable[int]) -> tuple[np.ndarray, list]:
    """All states reached from ``begin``, and their moves by symbol."""
    number, queue, rows = {begin: 0}, [begin], []
    for state in queue:
        row = []
        for symbol in symbols:
            onward = step(state, symbol)
            if onward not in number:
                number[onward] = len(number)
                queue.append(onward)
            row.append(number[onward])
        rows.append(row)
    return np.array(rows), queue


def _compile(rule: Rule) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Subset construction: moves by byte and finding states, onwards and back to the start."""
    nfa = _Nfa()
    start, end = nfa.add(rule.head, rule.any_case)
    run = frozenset()
    if rule.run:
        nfa.add(rule.run, rule.any_case)
        run = next(r[0] for r in reversed(nfa.reads) if r)
    classes, byte_of = _classes([(byte in run, *(bool(r) and byte in r[0] for r in nfa.reads))
                                 for byte in range(256)])
    begin = frozenset(nfa.reach({start}))
    done = "done"

    def onward(state, byte):
        """``state``: a set while looking for the head, then the number of run bytes."""
        if isinstance(state, int) and byte in run:
            return min(state + 1, rule.least)
        states = state if isinstance(state, frozenset) else begin
        if end in states and byte in run:
            return 1
        moved = nfa.step(states, byte)
        return done if not run and end in moved else begin | moved

    moves, states = _determine(begin, onward, byte_of)
    moves, found = _minimal(moves, np.array([s == done or s == rule.least and bool(run)
                                             for s in states]))
    back = nfa.reverse()
    back_moves, back_states = _determine(frozenset(back.reach({end})), back.step, byte_of)
    by_byte = np.frombuffer(classes, np.uint8)
    # No state at all is where a way back ends.
    return (moves[:, by_byte], found, back_moves[:, by_byte],
            np.array([2 if start in s else int(bool(s)) for s in back_states]))


@dataclass
class Automaton:
    """Finds all rules' spans in one pass over the bytes."""

    rules: tuple[Rule, ...]
    classes: bytes           # byte -> class
    width: int               # number of classes
    table: np.ndarray        # state * width + class -> next state * width
    found: np.ndarray        # state * width -> bits of the rules whose find goes on here
    back: list[tuple]        # per rule: moves from a head's end to its start, kind of state

    def _run(self, read: np.ndarray, state: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
        """Take every lane (column of ``read``) from its ``state`` to its end."""
        for k in range(len(read)):
            state = self.table[state + read[k]]
            if seen is not None:
                seen[k] = self.found[state]
        return state

    def _bits(self, text: bytes, state: int) -> tuple[np.ndarray, int]:
        """Per byte the rules whose find goes on there, and the last state.

        The text is read in lanes side by side.  A lane's first state is guessed from the
        bytes before it; where the lane before ends otherwise, it is read again.
        """
        lanes = -(-len(text) // _LANE_BYTES)
        padded = np.zeros(lanes * _LANE_BYTES, np.uint8)
        padded[:len(text)] = np.frombuffer(text.translate(self.classes), np.uint8)
        read = np.ascontiguousarray(padded.reshape(lanes, _LANE_BYTES).T)
        guess = np.zeros(lanes, np.int32)
        guess[1:] = self._run(read[-_AHEAD:, :-1], guess[1:])
        guess[0] = state
        seen = np.empty(read.shape, np.uint8)
        ends = self._run(read, guess, seen)
        right = guess.copy()
        ends_from: dict[int, np.ndarray] = {}
        for lane in range(1, lanes):
            before = int(ends[lane - 1])
            if right[lane] != before:
                if before not in ends_from:
                    ends_from[before] = self._run(read, np.full(lanes, before, np.int32))
                right[lane], ends[lane] = before, ends_from[before][lane]
        wrong = np.flatnonzero(right != guess)
        if len(wrong):
            again = np.empty((_LANE_BYTES, len(wrong)), np.uint8)
            self._run(read[:, wrong], right[wrong], again)
            seen[:, wrong] = again
        filled = len(text) - (lanes - 1) * _LANE_BYTES
        last = self._run(read[:filled, -1:], right[-1:])
        return seen.T.ravel()[:len(text)], int(last[0])

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """All finds as (start, rule number, end), in order."""
        found, state = [], 0
        open_at: dict[int, int] = {}
        bits_before = 0
        for at in range(0, len(text), _WINDOW_BYTES):
            bits, state = self._bits(text[at:at + _WINDOW_BYTES], state)
            changed = np.flatnonzero(np.diff(bits, prepend=np.uint8(bits_before)))
            for place, now in zip((changed + at).tolist(), bits[changed].tolist()):
                for k in range(len(self.rules)):
                    if (now ^ bits_before) >> k & 1:
                        if now >> k & 1:
                            open_at[k] = place
                        else:
                            found.append(self._whole(text, k, open_at.pop(k), place))
                bits_before = now
        found += [self._whole(text, k, place, len(text)) for k, place in open_at.items()]
        return sorted(found)

    def _whole(self, text: bytes, k: int, complete: int, end: int) -> tuple[int, int, int]:
        """The span that had enough run bytes at ``complete``: go back over its head."""
        moves, kinds = self.back[k]
        start = at = complete + 1 - self.rules[k].least
        state = 0
        while at and kinds[state]:
            at -= 1
            state = moves[state][text[at]]
            if kinds[state] == 2:
                start = at
        return start, k, end


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """The least automaton that finds all ``rules`` in one pass."""
    single = [_compile(r) for r in rules]
    classes, byte_of = _classes([tuple(moves[:, byte].tobytes() for moves, *_ in single)
                                 for byte in range(256)])
    columns = [moves[:, byte_of].T.tolist() for moves, *_ in single]
    moves, states = _determine(
        (0,) * len(rules), lambda state, symbol: tuple(
            column[symbol][s] for column, s in zip(columns, state)), range(len(byte_of)))
    found = np.array([sum(1 << k for k, (s, one) in enumerate(zip(state, single)) if one[1][s])
                      for state in states], np.uint8)
    moves, found = _minimal(moves, found)
    return Automaton(rules, classes, len(byte_of), (moves * len(byte_of)).astype(np.int32).ravel(),
                     np.repeat(found, len(byte_of)), [(m.tolist(), kinds.tolist())
                                                      for _, _, m, kinds in single])
