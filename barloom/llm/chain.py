"""Forward-backward algorithm for a linear chain of tokens, each labelled clean or toxic.

A label sequence's weight is the product of its toxic tokens' ``potentials``, times ``coupling`` for each adjacent
toxic pair. With clean boundary states, this can express any 2x2 transition matrix. A token with potential 0 is
always clean and makes the two sides independent, so many texts can be batched in one array.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Per-token toxic marginals, expected counts of adjacent toxic pairs, and log partition function terms."""

    marginals: np.ndarray
    n_neighbours: np.ndarray
    log_weights: np.ndarray


def _forward_odds(potentials: np.ndarray, coupling: float) -> np.ndarray:
    """Compute each token's odds of being toxic, given only the tokens up to and including it.

    The chain is split into blocks, with two passes vectorized across them. The first computes each block's
    mapping from incoming to outgoing odds, and the second computes per-token odds from the known incoming odds.
    """
    block_size = isqrt(len(potentials)) + 1
    steps = (
        np.pad(potentials, (0, block_size * block_size - len(potentials)))
        .reshape(block_size, block_size)
        .T.copy()
    )
    clean = np.tile([[1.0], [0.0]], block_size)
    toxic = np.tile([[0.0], [1.0]], block_size)
    for step in steps:
        scale = 1 / (clean[0] + toxic[0])
        clean, toxic = (clean + toxic) * scale, (clean + coupling * toxic) * (
            step * scale
        )
    odds = np.zeros(block_size)
    for block in range(block_size - 1):
        incoming_odds = odds[block]
        odds[block + 1] = (toxic[0, block] + toxic[1, block] * incoming_odds) / (
            1 + clean[1, block] * incoming_odds
        )
    for step in steps:
        step *= (1 + coupling * odds) / (1 + odds)
        odds = step
    return steps.T.ravel()[: len(potentials)]


def forward_backward(potentials: np.ndarray, coupling: float) -> Posterior:
    """Compute the exact posterior. ``n_neighbours`` and ``log_weights`` hold per-token terms for the caller to sum."""
    forward = _forward_odds(potentials, coupling)
    next_backward = np.append(_forward_odds(potentials[::-1], coupling)[::-1], 0.0)[1:]
    odds = forward * (1 + coupling * next_backward) / (1 + next_backward)
    marginals = odds / (1 + odds)
    previous_odds = coupling * np.append(0.0, forward)[:-1]
    return Posterior(
        marginals, marginals * previous_odds / (1 + previous_odds), np.log1p(forward)
    )
