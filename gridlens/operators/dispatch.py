"""Optimal daily battery dispatch against a price signal.

Per hour the battery charges c or discharges d (never both) at up to P MW;
stored energy moves by c*sqrt(eta) - d/sqrt(eta) and stays within [0, E];
each day starts empty and may end anywhere. The objective is
sum s_t (d_t - c_t) - w (c_t + d_t).

This is a linear program per fixed charge/discharge pattern, so an optimum
lies at a vertex: every hour runs at full power, idles, or moves stored
energy exactly to a bound (0 or E). Stored energy is therefore always a
bound plus or minus whole full-power steps, which gives a small finite set
of levels. A dynamic program over those levels (vectorised over many days)
finds the exact optimum; ties prefer the smaller throughput.
"""

from __future__ import annotations

import numpy as np

_TOL = 1e-9
_THROUGHPUT_TIE = 1e-9


def energy_levels(power: float, energy: float, efficiency: float, hours: int = 24) -> np.ndarray:
    """Stored-energy levels an optimal schedule can visit."""
    up = power * np.sqrt(efficiency)
    down = power / np.sqrt(efficiency)
    i = np.arange(hours + 1)[:, None]
    j = np.arange(hours + 1)[None, :]
    steps = (i * up - j * down)[(i + j) <= hours]
    cand = np.concatenate([steps, -steps, energy + steps, energy - steps, [0.0, energy]])
    cand = cand[(cand >= -_TOL) & (cand <= energy + _TOL)]
    cand = np.clip(cand, 0.0, energy)
    return np.unique(np.round(cand, 9))


class RangeMaximum:
    """Largest of the rows ``first[j]`` to ``last[j]`` of a table, for every j.

    Two overlapping runs of 2^k rows cover each range; the maxima of such runs come from those half as long.
    """

    def __init__(self, first: np.ndarray, last: np.ndarray) -> None:
        ranks = np.frexp(last - first + 1)[1] - 1
        self.steps = []
        for rank in range(ranks.max() + 1):
            fits = np.flatnonzero(ranks == rank)
            self.steps.append((fits, first[fits], last[fits] + 1 - (1 << rank)))

    def __call__(self, values: np.ndarray) -> np.ndarray:
        out, runs = np.empty_like(values), values
        for rank, (fits, head, tail) in enumerate(self.steps):
            if rank:
                runs = np.maximum(runs[:-(1 << rank - 1)], runs[1 << rank - 1:])
            if len(fits):
                out[fits] = np.maximum(runs[head], runs[tail])
        return out


def dispatch_days(signal: np.ndarray, power: float, energy: float, efficiency: float,
                  wear: float) -> tuple[np.ndarray, np.ndarray]:
    """Optimal (charge, discharge) in MW for each day (rows) and hour (columns) of ``signal``.

    The levels that an hour can start from to reach another are neighbours, and its cash flow is linear in the energy
    moved, so the best start is a maximum over a range of levels. Starts are looked up only on the way back.
    """
    signal = np.asarray(signal, dtype=float)
    days, hours = signal.shape
    levels = energy_levels(power, energy, efficiency, hours)
    root, own = np.sqrt(efficiency), np.arange(len(levels))
    lowest = np.searchsorted(levels, levels - (power + 1e-7) * root)  # to charge from
    highest = np.searchsorted(levels, levels + (power + 1e-7) / root, side="right") - 1  # to discharge from
    best_charge, best_discharge = RangeMaximum(lowest, own), RangeMaximum(own, highest)
    cost = wear + _THROUGHPUT_TIE
    value = np.full((hours + 1, len(levels), days), -np.inf)
    value[0, 0] = 0.0
    for t in range(hours):
        paid, earned = np.outer(levels / root, signal[:, t] + cost), np.outer(levels * root, signal[:, t] - cost)
        value[t + 1] = np.maximum(best_charge(value[t] + paid) - paid, best_discharge(value[t] + earned) - earned)
    state = value[hours].argmax(axis=0)
    c_out, d_out = np.zeros((days, hours)), np.zeros((days, hours))
    rows = np.arange(days)
    for t in range(hours - 1, -1, -1):
        delta = levels[state] - levels[:, None]
        charge, discharge = np.maximum(delta, 0.0) / root, np.maximum(-delta, 0.0) * root
        reached = (own[:, None] >= lowest[state]) & (own[:, None] <= highest[state])
        gain = signal[:, t] * (discharge - charge) - cost * (charge + discharge)
        before = np.where(reached, value[t] + gain, -np.inf).argmax(axis=0)
        c_out[:, t] = np.minimum(charge[before, rows], power)
        d_out[:, t] = np.minimum(discharge[before, rows], power)
        state = before
    return c_out, d_out


def settle(prices: np.ndarray, charge: np.ndarray, discharge: np.ndarray, wear: float) -> np.ndarray:
    """Daily profit of schedules at the given prices, less wear."""
    return (prices * (discharge - charge) - wear * (charge + discharge)).sum(axis=1)
