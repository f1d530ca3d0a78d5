"""Prefix filtering: two sets that meet a Jaccard similarity threshold always share a signature.

Tokens are sorted by ascending frequency, and a set is indexed by a prefix of its tokens. A rare
token is a signature by itself. Frequent tokens would generate too many candidate pairs, so they
are indexed only in pairs or triples, and the prefix is extended to compensate (Wang,
Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text", 2016).

Combinations are formed within small hash groups of tokens. A candidate that shares no k-combination
of a group has at most k - 1 of its tokens. A prefix ends once such a candidate would be missing
too many tokens to meet the threshold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, islice
from math import comb

import numpy as np

_MASK = (1 << 63) - 1


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter over k-token combinations, with k = 1 + the frequency limits a token exceeds."""

    threshold: Fraction
    class_limits: Sequence[int] = (32, 1024)

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def is_similar(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def least_overlap(self, size):
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def signatures(
        self, size: int, shared_tokens: np.ndarray, frequencies: np.ndarray
    ) -> dict[int, bool]:
        """Return a set's signatures, each mapped to whether it is in the *short* prefix.

        A set needs a larger overlap to match one that is at least as large, so the smaller of two
        similar sets always has a common signature in its short prefix.

        Args:
            size: Total number of tokens in the set.
            shared_tokens: Tokens also found in other sets. The rest sort first and cannot match.
            frequencies: Number of sets containing each shared token.
        """
        order = np.lexsort((shared_tokens, frequencies))
        tokens = shared_tokens[order].tolist()
        k_values = (1 + np.searchsorted(self.class_limits, frequencies[order])).tolist()
        numerator, denominator = self.threshold.as_integer_ratio()
        overlap_with_larger = -(-2 * size * numerator // (numerator + denominator))
        short_length = len(tokens) - overlap_with_larger + 1
        long_length = max(len(tokens) - self.least_overlap(size) + 1, 0)

        # Both sets must use the same hash groups, so derive them from the smaller set's size band.
        is_short: dict[int, bool] = defaultdict(bool)
        for band in range(self.least_overlap(size).bit_length(), size.bit_length() + 1):
            batches = _iter_combination_signatures(
                tokens, k_values, *self._layout(1 << band >> 1)
            )
            for num_missing, signatures in enumerate(islice(batches, long_length)):
                for signature in signatures:
                    is_short[signature] |= (
                        num_missing < short_length and band == size.bit_length()
                    )
        return is_short

    def _layout(self, min_size: int) -> tuple[int, int]:
        """Return the group count and maximum k for which the prefix fits even the smallest set."""
        min_overlap = self.least_overlap(min_size)
        num_groups = max(min_size - min_overlap, 1)
        k_values = range(1, len(self.class_limits) + 2)
        return num_groups, max(
            (k for k in k_values if num_groups * comb(k, 2) < min_overlap), default=1
        )


def _iter_combination_signatures(
    tokens: list[int], k_values: list[int], num_groups: int, max_k: int
) -> Iterator[list[int]]:
    """Yield the new signatures for each token that completes a combination."""
    tokens_by_group: dict[tuple[int, int], list[int]] = defaultdict(list)
    for token, k in zip(tokens, k_values):
        k = min(k, max_k)
        seen_tokens = tokens_by_group[k, token % num_groups]
        if len(seen_tokens) >= k - 1:
            yield [
                sum(subset, token) & _MASK
                for subset in combinations(seen_tokens, k - 1)
            ]
        if k > 1:
            seen_tokens.append(token)
