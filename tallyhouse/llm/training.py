"""Shared training utilities for small models: bounded sampling of labelled rows, and Adam."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.ordering import deterministic_random


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` rows, selected and ordered by a hash of ``key``."""
    sort_key = deterministic_random(0, key)
    # Pre-filter, or every task would send ``limit`` rows to the task that applies the final limit.
    sampled_df = df.filter(sort_key <= (2 * limit + 100) / max(df.count(), 1))
    return sampled_df.orderBy(sort_key, *df.columns).limit(limit)


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly to zero over the second half of the steps.
    """
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = rate * min(1, 2 * (steps + 1 - step) / steps) * bias_correction
        for param, grad, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
