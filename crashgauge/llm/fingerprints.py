"""Document fingerprints based on polynomial prefix hashes.

Entry ``i`` of a text's prefix array is the sum of ``(code point j + 1) * base ** j`` over all ``j < i``, modulo a
prime. Two entries give the hash of any span, so spans of any length compare in constant time, and binary search finds
the longest common extension from any pair of offsets. Three primes give a 93-bit hash, which makes accidental
collisions negligible but does not protect against deliberate ones.

The operators are column functions, so they need no shuffle, give duplicate rows the same result and leave other
columns unchanged. Offsets are zero-based and measured in code points, and null text is treated as empty. A task needs
16 bytes of memory per code point in a single row's texts.
"""

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column

from crashgauge.llm.workers import apply_row_udf

# The three largest primes below 2^31, each with an arbitrary base.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_103_515_245, 1_664_525_013, 1_812_433_253)

# Small enough that a block's sum of (code point * power) terms cannot overflow uint64.
_BLOCK_SIZE = 4096
_MODULI = np.array(PRIMES, np.uint64)[:, None]

_COMPARISON_SCHEMA = "struct<fingerprint: string, common_prefix: bigint, common_suffix: bigint, likeness: double>"


def _modular_powers(exponent: int) -> list[int]:
    return [
        pow(base, exponent, prime) for base, prime in zip(BASES, PRIMES, strict=True)
    ]


_BLOCK_POWERS = np.array(
    [_modular_powers(exponent) for exponent in range(_BLOCK_SIZE)], np.uint64
).T.copy()


class PrefixHashes:
    """Prefix hash arrays for a single text, one per prime."""

    def __init__(self, text: str | None) -> None:
        code_points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
        self.length = len(code_points)
        self._prefixes = np.zeros((len(PRIMES), self.length + 1), np.uint32)
        for start in range(0, self.length, _BLOCK_SIZE):
            block = code_points[start : start + _BLOCK_SIZE] + 1
            sums = (block * _BLOCK_POWERS[:, : len(block)]).cumsum(axis=1) % _MODULI
            if start:
                sums = (
                    sums * np.array(_modular_powers(start), np.uint64)[:, None]
                    + self._prefixes[:, [start]]
                ) % _MODULI
            self._prefixes[:, start + 1 : start + 1 + len(block)] = sums

    def at(self, offset: int) -> list[int]:
        """Return the hashes of ``text[:offset]``, one per prime."""
        return self._prefixes[:, offset].tolist()

    def fingerprint(self) -> str:
        """Encode the length and hashes of the whole text as 32 hex digits."""
        return "".join(f"{value:08x}" for value in (self.length, *self.at(self.length)))


def _make_span_matcher(
    left: PrefixHashes, left_offset: int, right: PrefixHashes, right_offset: int
) -> Callable[[int], bool]:
    """Build a predicate that tests whether spans of a given length match at the two offsets.

    A negative length compares the spans that end at the offsets instead.
    """
    anchors = list(
        zip(
            PRIMES,
            _modular_powers(left_offset - right_offset),
            left.at(left_offset),
            right.at(right_offset),
            strict=True,
        )
    )

    def spans_match(length: int) -> bool:
        endpoints = zip(
            anchors,
            left.at(left_offset + length),
            right.at(right_offset + length),
            strict=True,
        )
        return all(
            (left_end - left_start - (right_end - right_start) * shift) % prime == 0
            for (
                prime,
                shift,
                left_start,
                right_start,
            ), left_end, right_end in endpoints
        )

    return spans_match


def _longest_match_length(
    spans_match: Callable[[int], bool], max_length: int, direction: int = 1
) -> int:
    if max_length == 0 or not spans_match(direction):
        return 0
    return bisect_left(
        range(1, max_length + 1),
        True,
        key=lambda length: not spans_match(direction * length),
    )


def _compare_text_row(text: str | None, *others: str | None) -> tuple:
    reference, comparisons = PrefixHashes(text), []
    for other in map(PrefixHashes, others):
        min_length, max_length = sorted((reference.length, other.length))
        prefix_length = _longest_match_length(
            _make_span_matcher(reference, 0, other, 0), min_length
        )
        suffix_length = _longest_match_length(
            _make_span_matcher(reference, reference.length, other, other.length),
            min_length - prefix_length,
            -1,
        )
        comparisons.append(
            (
                other.fingerprint(),
                prefix_length,
                suffix_length,
                (prefix_length + suffix_length) / max_length if max_length else 1.0,
            )
        )
    return reference.fingerprint(), comparisons


def _compare_spans_row(
    left_text: str | None, right_text: str | None, spans: list[dict | None] | None
) -> list | None:
    left = PrefixHashes(left_text)
    right = PrefixHashes(right_text)

    def compare_span(span: dict | None) -> tuple[bool, int] | None:
        if span is None or None in span.values():
            return None
        left_offset = span["left_start"]
        right_offset = span["right_start"]
        length = span["length"]
        max_length = min(left.length - left_offset, right.length - right_offset)
        if min(left_offset, right_offset, length, max_length) < 0:
            return None
        spans_match = _make_span_matcher(left, left_offset, right, right_offset)
        return length <= max_length and spans_match(length), _longest_match_length(
            spans_match, max_length
        )

    return None if spans is None else list(map(compare_span, spans))


def fingerprint(text: Column) -> Column:
    """Return a fingerprint of 32 hex digits that is the same for identical texts."""
    return apply_row_udf(
        lambda value: PrefixHashes(value).fingerprint(), "string", text
    )


def compare_texts(text: Column, *others: Column) -> Column:
    """Return a struct with the text's ``fingerprint`` and an ``others`` array holding one comparison per other text.

    Each comparison holds the other text's ``fingerprint``, the ``common_prefix`` length, the ``common_suffix`` length
    after removing that prefix, and ``likeness``: the fraction of the longer text covered by the prefix and suffix.
    This similarity score is 1 only for identical texts, including two empty strings.
    """
    return apply_row_udf(
        _compare_text_row,
        f"struct<fingerprint: string, others: array<{_COMPARISON_SCHEMA}>>",
        text,
        *others,
    )


def compare_spans(left: Column, right: Column, spans: Column) -> Column:
    """Compare two texts over an array of ``(left_start, right_start, length)`` spans.

    Each result says whether the two spans are ``equal`` and gives the longest common ``extension`` from their start
    offsets. A span that extends past the end of its text never matches. The result is null if the entry contains a
    null, a negative number or a start offset past the end of the text.
    """
    return apply_row_udf(
        _compare_spans_row,
        "array<struct<equal: boolean, extension: bigint>>",
        left,
        right,
        spans,
    )
