"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, from left to right.

    A segment is maximal if it outscores all its proper subsegments and is not contained in a
    longer segment with that property.

    Uses the linear-time algorithm of Ruzzo and Tompa (1999). Only positive scores can start or
    end a segment, so the rest are skipped and accounted for through prefix sums.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    # Each entry: start, end, their prefix sums, and the nearest entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, start_sum, end_sum in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        end, prev_idx = start + 1, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= start_sum:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            start, _, start_sum, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, end, start_sum, end_sum, prev_idx))
    return [
        Segment(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in stack
    ]


def chance_rate(scores: Iterable[float], background_probs: Iterable[float]) -> float:
    """Estimate the K parameter of Karlin and Altschul (1990) for log-likelihood ratio scores.

    Among n items drawn from the background distribution, about ``K * n * exp(-s)`` segments reach
    score s, so the maximum score follows a Gumbel distribution. The estimate is the limit of K
    for small negative steps.
    """
    scores = np.array(list(scores))
    background_probs = np.array(list(background_probs))
    kl_divergence = float(background_probs * np.exp(scores) @ scores)
    return (
        math.expm1(background_probs @ scores) ** 2 / kl_divergence
        if kl_divergence > 0
        else 1.0
    )


def surprisal(log_e_value: float) -> float:
    """Return ``-ln p`` for a segment with E-value ``exp(log_e_value)``, avoiding underflow."""
    if log_e_value < -30:
        return -log_e_value
    return -math.log(-math.expm1(-math.exp(log_e_value)))
