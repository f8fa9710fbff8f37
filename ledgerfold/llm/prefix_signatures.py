"""Prefix filtering with token combinations: a few signatures per set, such that any two similar sets share one.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are ordered from rare to
frequent and divided into frequency classes. A rare token is a signature by itself. Tokens of class ``k`` are hashed
into groups and indexed only as ``k``-combinations within a group, which are more selective than single tokens.

If two sets share no signature, each group of one prefix has at most ``k - 1`` tokens in the other set, and its
remaining tokens are *mismatches*. A prefix is extended until it implies more mismatches than the threshold allows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from ledgerfold.llm.shingles import log_scale_counts, get_sketch_buckets

MAX_CLASS = 3
# The number of tokens that fit in one group of every class before any of them counts as a mismatch.
_IDLE_TOKENS = sum(range(MAX_CLASS))
_MASK = 2**64 - 1


@dataclass(frozen=True)
class PrefixScheme:
    """A signature scheme for a Jaccard ``threshold``.

    ``levels`` maps sketch buckets to frequency levels, and ``classes`` maps those levels to token classes.
    """

    threshold: Fraction
    levels: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(
        cls, threshold: Fraction, levels: np.ndarray, num_sets: int, list_length: float
    ) -> PrefixScheme:
        """Assign each token the smallest class whose combinations are expected in at most ``list_length`` sets.

        As the sketch saturates, all levels rise and tokens move to classes that rely less on accurate counts.
        """
        max_counts = [
            num_sets * (list_length / max(num_sets, 1)) ** (1 / k)
            for k in range(1, MAX_CLASS)
        ]
        classes = 1 + np.searchsorted(
            log_scale_counts(np.maximum.accumulate(max_counts)), np.arange(256)
        )
        return cls(threshold, levels, classes)

    def signatures(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a set of ascending token hashes, and the mismatch count preceding each one.

        For the first signature two sets share, each set's count is a lower bound on its tokens missing from the other.
        """
        min_match_size = math.ceil(self.threshold * len(tokens))
        mismatch_limit = len(tokens) - min_match_size + 1
        levels = self.levels[
            get_sketch_buckets(tokens, len(self.levels).bit_length() - 1)
        ]
        order = np.argsort(levels, kind="stable")
        if not len(tokens) or self.classes[levels[order[mismatch_limit - 1]]] == 1:
            return tokens[order[:mismatch_limit]], np.arange(
                min(mismatch_limit, len(tokens))
            )
        # The smaller set of a pair determines the grouping, so also emit signatures for the sizes of smaller matches.
        ranked_tokens = list(
            zip(tokens[order].tolist(), self.classes[levels[order]].tolist())
        )
        min_mismatches = {}
        for log_size in range(
            min_match_size.bit_length() - 1, len(tokens).bit_length()
        ):
            for signature, mismatches in _combinations(
                ranked_tokens, self._groups(1 << log_size), mismatch_limit
            ):
                min_mismatches[signature] = min(
                    mismatches, min_mismatches.get(signature, mismatches)
                )
        return np.array(list(min_mismatches), np.uint64), np.array(
            list(min_mismatches.values())
        )

    def _groups(self, size: int) -> int:
        """Return the group count per class for sets of ``size`` to ``2 * size``, or 0 if too small for combinations.

        Using about one group per allowed mismatch keeps the number of combinations linear in the set size.
        """
        max_groups = (math.ceil(self.threshold * size) - 1) // _IDLE_TOKENS
        return min(math.ceil(2 * (1 - self.threshold) * size) + 1, max_groups)


def _combinations(
    ranked_tokens: list[tuple[int, int]], num_groups: int, mismatch_limit: int
) -> list[tuple[int, int]]:
    """Scan (token, class) pairs until ``mismatch_limit`` is reached; return (signature, prior mismatches) pairs."""
    signatures, mismatches, tokens_by_group = [], 0, defaultdict(list)
    for token, k in ranked_tokens:
        if k == 1 or not num_groups:
            signatures.append((token, mismatches))
            mismatches += 1
        else:
            group_tokens = tokens_by_group[k, token % num_groups]
            if len(group_tokens) >= k - 1:
                signatures += [
                    (sum(others, token) & _MASK, mismatches)
                    for others in combinations(group_tokens, k - 1)
                ]
                mismatches += 1
            group_tokens.append(token)
        if mismatches == mismatch_limit:
            break
    return signatures


def parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each bit is the parity of the number of tokens that hash to it.

    It uses one to two bits per token, packed into a power-of-two number of 64-bit words. The Hamming distance between
    two bitmaps, folded to the same length, is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = max(1 << len(tokens).bit_length(), 64)
    parities = (
        np.bincount(tokens.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
    )
    return np.packbits(parities).view(np.int64)
