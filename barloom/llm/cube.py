"""Balanced sampling of the units in a single block, using the cube method.

In the flight phase, inclusion probabilities follow a random walk in the null space of two balancing constraints,
total tokens and total documents, until almost all are 0 or 1. Each step preserves both totals and every unit's
expected value (Deville and Tillé, "Efficient Balanced Sampling: The Cube Method", 2004). The landing phase rounds
the few remaining probabilities.
"""

from __future__ import annotations

import numpy as np

LANDING_UNITS = 10

_LARGEST_FIRST = 8
_DECISION_TOLERANCE = 1e-12


def run_flight_phase(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``LANDING_UNITS`` units remain undecided.

    ``totals`` has one row per unit, containing its token and document counts.

    The largest units are processed first, while many others can still offset their changes. After that, any three
    units have a direction that preserves both totals, and following it to the cube's boundary decides at least one
    of them. Disjoint triples of similarly sized units are updated together.
    """
    probs = probs.astype(float)
    undecided = np.lexsort((rng.random(len(probs)), -totals[:, 0]))
    largest_units = set(undecided[:_LARGEST_FIRST])
    while (
        len(undecided := undecided[(probs[undecided] > 0) & (probs[undecided] < 1)])
        > LANDING_UNITS
    ):
        direction = (
            _min_norm_direction(probs[undecided], totals[undecided])
            if undecided[0] in largest_units
            else None
        )
        if direction is not None:
            active = undecided[None]
        else:
            active = undecided[
                : 3 * min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
            ].reshape(-1, 3)
            direction = _triple_null_directions(totals[active].astype(float))
        max_forward = _max_step_size(probs[active], direction)
        max_backward = _max_step_size(probs[active], -direction)
        step = np.where(
            rng.random(len(active)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = probs[active] + step[:, None] * direction
        probs[active] = np.where(
            np.abs(updated - np.round(updated)) < _DECISION_TOLERANCE,
            np.round(updated),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities to minimize error in the totals, weighting tokens far above documents."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    candidates = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    errors = (
        (candidates - probs[undecided])
        @ totals[undecided]
        / np.maximum(totals[undecided].sum(axis=0), 1)
    )
    tie_break = candidates @ (rng.random(len(undecided)) - probs[undecided])
    rounded = probs.copy()
    rounded[undecided] = candidates[
        np.argmin(np.abs(errors) @ [1, 0.01] + 1e-12 * tie_break)
    ]
    return rounded


def _min_norm_direction(probs: np.ndarray, totals: np.ndarray) -> np.ndarray | None:
    """Find the null-space direction that moves the first unit with the least weighted change to the rest, or None."""
    weighted_totals = totals[1:].T * (probs[1:] * (1 - probs[1:]))
    deltas = (
        -np.linalg.lstsq(weighted_totals @ totals[1:], totals[0])[0] @ weighted_totals
    )
    return (
        np.append(1, deltas)[None]
        if np.allclose(deltas @ totals[1:], -totals[0], rtol=1e-9)
        else None
    )


def _triple_null_directions(totals: np.ndarray) -> np.ndarray:
    """Return a null-space direction per triple. If the constraints are collinear, use only the document constraint."""
    direction = np.cross(totals[..., 0], totals[..., 1])
    return np.where(
        direction.any(axis=1, keepdims=True),
        direction,
        np.cross(totals[..., 1], [0, 0, 1]),
    )


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along each row's direction that keeps all probabilities in [0, 1]."""
    slack = np.where(direction > 0, 1 - probs, probs)
    return np.divide(
        slack, np.abs(direction), out=np.full(slack.shape, np.inf), where=direction != 0
    ).min(axis=1)
