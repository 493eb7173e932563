"""Set similarity join between two bounded groups of sets, using bitmap signature trees.

Each leaf represents one set. An internal node stores the bitwise OR of its children's bitmaps and
the range of their set sizes, which together bound the overlap of any two sets under a pair of
nodes. The two trees are traversed together, and node pairs whose upper bound is below the threshold
are pruned along with their subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tallyhouse.llm import arrays

FAN_OUT = 4

# Number of 64-bit words compared per traversal step.
_STEP_WORDS = 1 << 18


class Level(NamedTuple):
    """The nodes of one tree level. Node ``i``'s children start at ``FAN_OUT * i`` a level below."""

    bitmaps: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray

    def parents(self) -> Level:
        child_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.least_size, child_starts),
            np.maximum.reduceat(self.greatest_size, child_starts),
        )


def token_bitmaps(offsets: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Build one bitmap per set. Each shared token gets its own bit, so overlaps are exact."""
    codes = arrays.factorize(tokens)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bit_idx = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bitmaps = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    word_idx = (
        arrays.parent_indices(offsets)[shared_mask] * bitmaps.shape[1] + bit_idx // 64
    )
    np.add.at(
        bitmaps.ravel(), word_idx, np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    )
    return bitmaps


def find_similar_pairs(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    left: np.ndarray,
    right: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``left`` and ``right`` sets with Jaccard similarity >= ``threshold``.

    ``left`` and ``right`` are row indices into ``bitmaps``. If ``right`` is omitted, ``left`` is
    self-joined and each pair is returned once.
    """
    sides = [left, left if right is None else right]
    pairs = [(left[:0], left[:0])]
    if min(map(len, sides)):
        # Sets with the same first token tend to be similar, so grouping them tightens node bounds.
        word_idx = (bitmaps != 0).argmax(axis=1)
        first_words = bitmaps[np.arange(len(word_idx)), word_idx]
        sort_keys = np.stack(
            [
                sizes,
                np.bitwise_count(first_words ^ (first_words - np.uint64(1))),
                word_idx,
            ]
        )
        sides = [side[np.lexsort(sort_keys[:, side])] for side in sides]
        trees = [[Level(bitmaps[side], sizes[side], sizes[side])] for side in sides]
        while any(len(tree[-1].bitmaps) > 1 for tree in trees):
            for tree in trees:
                tree.append(tree[-1].parents())
        matches = _traverse_trees(*trees, threshold, is_self_join=right is None)
        pairs += [
            (sides[0][left_idx], sides[1][right_idx]) for left_idx, right_idx in matches
        ]
    return tuple(map(np.concatenate, zip(*pairs)))


def _traverse_trees(
    left: list[Level], right: list[Level], threshold: Fraction, is_self_join: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batch_size = max(_STEP_WORDS // left[0].bitmaps.shape[1], 1)
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    root = np.zeros(1, np.int64)
    stack = [(len(left) - 1, root, root)]
    while stack:
        height, left_idx, right_idx = stack.pop()
        is_candidate = _may_be_similar(
            left[height], left_idx, right[height], right_idx, threshold
        )
        if height == 0:
            is_match = (
                is_candidate & (left_idx != right_idx) if is_self_join else is_candidate
            )
            yield left_idx[is_match], right_idx[is_match]
            continue
        left_idx = (FAN_OUT * left_idx[is_candidate, None] + left_offsets).ravel()
        right_idx = (FAN_OUT * right_idx[is_candidate, None] + right_offsets).ravel()
        in_bounds = (left_idx < len(left[height - 1].bitmaps)) & (
            right_idx < len(right[height - 1].bitmaps)
        )
        valid_pairs = np.flatnonzero(
            in_bounds & (left_idx <= right_idx) if is_self_join else in_bounds
        )
        for start in range(0, len(valid_pairs), batch_size):
            batch = valid_pairs[start : start + batch_size]
            stack.append((height - 1, left_idx[batch], right_idx[batch]))


def _may_be_similar(
    left: Level,
    left_idx: np.ndarray,
    right: Level,
    right_idx: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Check whether each node pair's Jaccard upper bound meets ``threshold``.

    The bound is the maximum overlap divided by the minimum union, and is exact for leaves.
    """
    shared_bits = np.bitwise_count(
        left.bitmaps[left_idx] & right.bitmaps[right_idx]
    ).sum(1, dtype=np.int64)
    max_overlap = np.minimum(
        shared_bits,
        np.minimum(left.greatest_size[left_idx], right.greatest_size[right_idx]),
    )
    left_size = np.maximum(left.least_size[left_idx], max_overlap)
    right_size = np.maximum(right.least_size[right_idx], max_overlap)
    min_union = left_size + right_size - max_overlap
    return max_overlap * threshold.denominator >= min_union * threshold.numerator
