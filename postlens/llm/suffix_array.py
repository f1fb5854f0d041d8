"""Suffix arrays by induced sorting, whole buckets at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from postlens.llm.repeats import byte_units, run_sums


def _ends_lower(text: np.ndarray) -> np.ndarray:
    """For every suffix, whether it is smaller than the next one (type S)."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(np.diff(text.astype(np.int16)))
    step[-1] = -1                                  # the end counts as the least letter
    # Within a run of one letter the letter after the run decides.
    decides = np.where(step != 0, np.arange(len(text)), len(text))
    decides = np.minimum.accumulate(decides[::-1])[::-1]
    return step[decides] > 0


def _induce(text: np.ndarray, lower: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the leftmost-smaller ones, given in order.

    One scan up the letters places the larger-type suffixes and one down the letters the
    smaller-type ones, each from the suffix that follows it in the text.
    """
    order = np.empty(len(text), np.int64)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    heads = ends - counts
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=256))

    def scan(letters: range, side: Callable[[np.ndarray], np.ndarray],
             place: Callable[[np.ndarray, np.ndarray], None], region, after) -> None:
        for letter in letters:
            done = 0
            while True:                            # a letter's run feeds its own bucket
                block = region(letter, done)
                if not len(block):
                    break
                done += len(block)
                before = block[block > 0] - 1
                before = before[side(before)]
                place(before, text[before])
            before = after(letter)
            before = before[before > 0] - 1
            before = before[side(before)]
            place(before, text[before])

    def grouped(found: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, ...]:
        by_letter = np.argsort(letters, kind="stable")
        found, letters = found[by_letter], letters[by_letter]
        number = np.bincount(letters, minlength=256)
        return found, letters, number, np.arange(len(found)) - (np.cumsum(number) - number)[letters]

    # Larger-type suffixes fill their buckets from the head.
    filled = np.zeros(256, np.int64)

    def place_up(found: np.ndarray, letters: np.ndarray) -> None:
        if len(found):
            found, letters, number, at = grouped(found, letters)
            order[heads[letters] + filled[letters] + at] = found
            filled[:] += number

    place_up(np.array([len(text) - 1]), text[-1:])
    scan(range(256), lambda x: ~lower[x], place_up,
         lambda c, done: order[heads[c] + done:heads[c] + filled[c]].copy(),
         lambda c: seeds[seed_ends[c - 1] if c else 0:seed_ends[c]])

    # Smaller-type suffixes fill theirs from the end.
    larger = filled.copy()
    filled[:] = 0

    def place_down(found: np.ndarray, letters: np.ndarray) -> None:
        if len(found):
            found, letters, number, at = grouped(found, letters)
            order[ends[letters] - 1 - filled[letters] - at] = found
            filled[:] += number

    scan(range(255, -1, -1), lambda x: lower[x], place_down,
         lambda c, done: order[ends[c] - filled[c]:ends[c] - done][::-1].copy(),
         lambda c: order[heads[c]:heads[c] + larger[c]][::-1])
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (bytes), sorted by ``depth`` bytes at least."""
    lower = _ends_lower(text)
    seeds = np.flatnonzero(lower[1:] & ~lower[:-1]) + 1
    if len(seeds):
        rough = _induce(text, lower, seeds[np.argsort(text[seeds], kind="stable")])
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        ranked = rough[is_seed[rough]]             # by the stretch up to the next seed
        until = np.append(seeds[1:], len(text) - 1) + 1
        stretch = run_sums(byte_units(text), seeds, until)
        number = np.empty(len(text), np.int64)
        number[seeds] = np.arange(len(seeds))
        in_order = number[ranked]
        differs = (stretch[in_order[1:]] != stretch[in_order[:-1]]) | (
            (until - seeds)[in_order[1:]] != (until - seeds)[in_order[:-1]])
        names = np.empty(len(seeds), np.int64)
        names[in_order] = np.concatenate(([0], np.cumsum(differs)))
        # Sort the string of names the same way, twice as far with every step; a name
        # spans two letters at least.
        span = 1
        while names.max() + 1 < len(names) and 2 * span < depth:
            onward = np.concatenate((names[span:] + 1, np.zeros(min(span, len(names)), np.int64)))
            names = np.unique(names * (len(names) + 1) + onward[:len(names)], return_inverse=True)[1]
            span *= 2
        seeds = seeds[np.argsort(names, kind="stable")]
    return _induce(text, lower, seeds)


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares ``length`` bytes with the one before it."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    same = np.concatenate(([False], np.ones(max(0, len(order) - 1), bool)))
    # Neighbours share their first bytes most often, so the last ones are compared first.
    for at in [length - 8, *range(0, length - 7, 8)]:
        live = np.flatnonzero(same)
        same[live] = words[order[live] + at] == words[order[live - 1] + at]
    return same
