"""Document fingerprints from polynomial prefix hashes (Karp and Rabin, 1987).

Prefix hashes give the hash of any substring in constant time, so the longest common extension of
two positions can be found by binary search.

A stored fingerprint, ``length:hash:checkpoints``, samples the prefix hash array. It holds the
full-text hash plus 16 hash bits for each prefix whose length has at most four significant bits
(eight per doubling). All texts use the same checkpoint lengths, so two fingerprints are enough to
estimate the common prefix length to within a ninth. This detects duplicates that were truncated,
extended or given a different suffix; use SimHash for edits near the start.

The hashes are not cryptographic. Offsets are zero-based code points, and null text is treated as
empty. All functions are row-wise, so duplicate rows, extra columns and empty input need no special
handling.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import Column

from tallyhouse.llm.batches import map_text_rows

# Two prime moduli just under 2**31, and the polynomial hash base for each.
_MODULI = np.array([[2_147_483_647], [2_147_483_629]], np.uint64)
_BASES = np.array([[1_103_515_245], [1_664_525_017]], np.uint64)

_CHECKPOINT_LENGTHS = np.unique(
    [mantissa << shift for mantissa in range(1, 16) for shift in range(28)]
)
_CHECKPOINT_BITS = 4


class PowerCache:
    """Cache of the modular powers of both bases, extended on demand."""

    def __init__(self) -> None:
        self._known = np.ones((len(_BASES), 1), np.uint64)

    def first(self, count: int) -> np.ndarray:
        while self._known.shape[1] < count:
            multiplier = self._known[:, -1:] * _BASES % _MODULI
            self._known = np.hstack([self._known, self._known * multiplier % _MODULI])
        return self._known[:, :count]


class PrefixHashes:
    """Polynomial hashes of every prefix of a string."""

    def __init__(self, text: str, powers: PowerCache | None = None) -> None:
        self.length = len(text)
        self._powers = (powers or PowerCache()).first(self.length + 1)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1)
        # Sums of reduced terms cannot overflow, so the final modulo is deferred until read time.
        self._sums = np.zeros(self._powers.shape, np.uint64)
        for sums, base_powers, (modulus,) in zip(self._sums, self._powers, _MODULI):
            terms = codes * base_powers[:-1]
            # In NumPy, floor division by a constant is several times faster than modulo.
            np.cumsum(terms - terms // modulus * modulus, out=sums[1:])

    def span_equals(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        """Check whether the texts match for ``length`` code points from the given offsets."""
        max_length = min(self.length - start, other.length - other_start)
        if min(start, other_start, length) < 0 or length > max_length:
            raise IndexError("the span lies outside a text")
        # Each span sum includes a factor of base**start, so cross-multiply before comparing.
        for i, (modulus,) in enumerate(_MODULI.tolist()):
            self_hash = self._span_sum(i, start, length) * other._powers.item(
                i, other_start
            )
            other_hash = other._span_sum(i, other_start, length) * self._powers.item(
                i, start
            )
            if (self_hash - other_hash) % modulus:
                return False
        return True

    def common_extension(
        self, start: int, other: PrefixHashes, other_start: int
    ) -> int:
        """Return the length in code points of the longest match starting at the given offsets."""

        def has_mismatch(length: int) -> bool:
            return not self.span_equals(start, other, other_start, length)

        max_length = min(self.length - start, other.length - other_start)
        return bisect_left(range(1, max_length + 1), True, key=has_mismatch)

    def fingerprint(self) -> str:
        """Return the serialised fingerprint, whose size is logarithmic in the text length."""
        full_hash = self._sums[:, -1:] % _MODULI
        checkpoints = (
            self._sums[0, _CHECKPOINT_LENGTHS[_CHECKPOINT_LENGTHS <= self.length]]
            % _MODULI[0]
        )
        hex_parts = (
            full_hash.astype(">u4").tobytes().hex(),
            checkpoints.astype(">u2").tobytes().hex(),
        )
        return ":".join([str(self.length), *hex_parts])

    def _span_sum(self, hash_idx: int, start: int, length: int) -> int:
        return self._sums.item(hash_idx, start + length) - self._sums.item(
            hash_idx, start
        )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of each text. Identical texts have identical fingerprints."""
    powers = PowerCache()
    return map_text_rows(
        lambda text: PrefixHashes(text, powers).fingerprint(), "string", text
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the common prefix length from two fingerprints, as a fraction of the longer text.

    Returns 1 only for identical texts, and 0 if either fingerprint is null.
    """
    return map_text_rows(_prefix_similarity, "double", left, right)


def compare_texts(left: Column | str, right: Column | str) -> Column:
    """Return a struct of both fingerprints, their ``likeness`` and the exact ``common_prefix``."""
    powers = PowerCache()

    def compare(*texts: str) -> tuple:
        left_hashes, right_hashes = (PrefixHashes(text, powers) for text in texts)
        fingerprints = left_hashes.fingerprint(), right_hashes.fingerprint()
        return (
            *fingerprints,
            _prefix_similarity(*fingerprints),
            left_hashes.common_extension(0, right_hashes, 0),
        )

    schema = "left string, right string, likeness double, common_prefix bigint"
    return map_text_rows(compare, schema, left, right)


def _prefix_similarity(left: str, right: str) -> float:
    if not left or not right:
        return 0.0
    if left == right:
        return 1.0
    (left_len, _, left_hashes), (right_len, _, right_hashes) = left.split(
        ":"
    ), right.split(":")
    ends = range(
        _CHECKPOINT_BITS, min(len(left_hashes), len(right_hashes)) + 1, _CHECKPOINT_BITS
    )
    n_matches = bisect_left(
        ends, True, key=lambda end: left_hashes[:end] != right_hashes[:end]
    )
    max_len = max(int(left_len), int(right_len))
    return (
        min(_CHECKPOINT_LENGTHS.item(n_matches - 1), max_len - 1) / max_len
        if n_matches
        else 0.0
    )
