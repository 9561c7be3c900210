"""Estimate the guesses needed to crack a value from its minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are log10 of the guess count, so the costs of consecutive segments are additive.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby
from typing import NamedTuple

# Placeholder credentials used in examples and defaults, in roughly descending order of frequency.
PLACEHOLDER_WORDS = """
password secret token key your my the here api example sample test admin root user default changeme change me
none null true false value string dummy fake demo placeholder redacted hidden required optional insert enter
replace todo env name pass login welcome letmein hello world guest master access private public auth foo bar
""".split()

# Unshifted and shifted rows of a US keyboard; a leading space pads a row that starts further right.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_NEIGHBOUR_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

_LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_LEET_SUBSTITUTIONS = str.maketrans("@4310$57!", "aaeiossti")
_MAX_WORD_LENGTH = 20

_YEAR = r"(?:19|20)\d\d"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
# Date patterns, each paired with the size of its search space.
_DATES = [
    (re.compile(f"(?=({pattern}))", re.ASCII), guesses)
    for pattern, guesses in (
        (_YEAR, 200),
        (rf"{_YEAR}([-/._]?){_MONTH}\2{_DAY}", 200 * 366 * 5),
        (rf"{_DAY}([-/._]?){_MONTH}\2(?:{_YEAR}|\d\d)", 300 * 366 * 5),
        (rf"{_MONTH}([-/._]?){_DAY}\2(?:{_YEAR}|\d\d)", 300 * 366 * 5),
    )
]
_REPEAT = re.compile(r"(.{1,16}?)\1++", re.DOTALL)

# Per-segment penalty, since an attacker must also guess which pattern comes next.
_SEGMENT_COST = math.log10(2)
_BRUTE_FORCE_COST = 1.0


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def build_word_ranks(frequent_words: Iterable[str] = ()) -> dict[str, int]:
    """Map words to 1-based ranks: placeholder words first, then ``frequent_words``, which must be lowercase."""
    return {
        word: rank
        for rank, word in enumerate(
            dict.fromkeys(chain(PLACEHOLDER_WORDS, frequent_words)), 1
        )
    }


def find_pattern_matches(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield a segment for each dictionary word, date, repeat, keyboard walk or character sequence in ``value``."""
    return chain(
        _words(value, ranks),
        _match_dates(value),
        _repeats(value, ranks),
        _match_walks(value),
    )


def find_min_cost_segmentation(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum cost of ``value`` and the segments that achieve it, in linear time."""
    matches_by_end = defaultdict(list)
    for match in find_pattern_matches(value, ranks):
        matches_by_end[match.end].append(match)

    # Brute force has a constant cost per character, so only its best start position so far needs tracking.
    costs = [0.0]
    backpointers = [None]
    brute_start = 0
    for end in range(1, len(value) + 1):
        brute_start = min(
            brute_start,
            end - 1,
            key=lambda start: costs[start] - start * _BRUTE_FORCE_COST,
        )
        brute_force = Segment(
            "brute force", brute_start, end, (end - brute_start) * _BRUTE_FORCE_COST
        )
        backpointers.append(
            min(
                [brute_force, *matches_by_end[end]],
                key=lambda seg: costs[seg.start] + seg.cost,
            )
        )
        costs.append(
            costs[backpointers[end].start] + backpointers[end].cost + _SEGMENT_COST
        )

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return costs[-1], segments[::-1]


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield dictionary matches. Guesses equal the word's rank, doubled per case variation or leet substitution."""
    lowered = value.translate(_LOWER_CASE)
    normalised = lowered.translate(_LEET_SUBSTITUTIONS)
    for start in range(len(value)):
        for end in range(start + 2, min(start + _MAX_WORD_LENGTH, len(value)) + 1):
            if rank := ranks.get(normalised[start:end]):
                n_upper, n_leet = (
                    sum(map(str.__ne__, form[start:end], lowered[start:end]))
                    for form in (value, normalised)
                )
                variation_bits = min(n_upper, end - start - n_upper + 1) + n_leet
                yield Segment("word", start, end, math.log10(rank << variation_bits))


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATES:
        yield from (
            Segment("date", *match.span(1), math.log10(guesses))
            for match in pattern.finditer(value)
        )


def _repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT.finditer(value):
        unit_cost, _ = find_min_cost_segmentation(match[1], ranks)
        yield Segment(
            "repeat",
            *match.span(),
            unit_cost + math.log10(len(match[0]) // len(match[1])),
        )


def _key_step(key: str, following: str) -> tuple[int, int] | None:
    if key not in _KEY_POSITIONS or following not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[following][0] - _KEY_POSITIONS[key][0],
        _KEY_POSITIONS[following][1] - _KEY_POSITIONS[key][1],
    )
    return step if step in _NEIGHBOUR_OFFSETS else None


def _alphabet_step(letter: str, following: str) -> int | None:
    step = ord(following) - ord(letter)
    return step if abs(step) == 1 else None


def _match_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks and character sequences, scored by start key, length, and turn positions and directions."""
    for step_func, n_directions in (
        (_key_step, len(_NEIGHBOUR_OFFSETS)),
        (_alphabet_step, 2),
    ):
        start = 0
        for is_walk, run in groupby(map(step_func, value, value[1:]), bool):
            steps = list(run)
            if is_walk and len(steps) > 1:
                n_runs = sum(1 for _ in groupby(steps))
                guesses = (
                    len(_KEY_POSITIONS)
                    * len(steps)
                    * math.comb(len(steps) - 1, n_runs - 1)
                    * n_directions**n_runs
                )
                yield Segment(
                    "walk", start, start + len(steps) + 1, math.log10(guesses)
                )
            start += len(steps)
