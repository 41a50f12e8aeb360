"""Vectorised knockout simulation for one bracket and one chunk of runs.

Used through ``applyInPandas`` grouped by (bracket, chunk): Spark spreads the
runs of every bracket over many tasks; each task plays its runs of one
bracket with NumPy, all runs at once, round by round.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simulate_chunk(pdf: pd.DataFrame, runs: int, intercept: float) -> pd.DataFrame:
    """Title counts per entrant over ``runs`` simulated brackets.

    ``pdf`` holds one row per first-round slot: ``matchup_id``, ``team``,
    ``opponent``, their scores ``s_team``/``s_opp`` (w . x) and ``seed_key``
    (a per-chunk random seed).  In any game the side entering from the odd
    slot (the team side) wins with probability sigmoid(b + s_team - s_opp).
    """
    pdf = pdf.sort_values("matchup_id")
    names = np.empty(2 * len(pdf), dtype=object)
    names[0::2] = pdf["team"].to_numpy()
    names[1::2] = pdf["opponent"].to_numpy()
    scores = np.empty(2 * len(pdf))
    scores[0::2] = pdf["s_team"].to_numpy()
    scores[1::2] = pdf["s_opp"].to_numpy()
    rng = np.random.default_rng(int(pdf["seed_key"].iloc[0]) & 0x7FFFFFFFFFFFFFFF)
    alive = np.tile(np.arange(len(names)), (runs, 1))  # entrant index per position
    while alive.shape[1] > 1:
        a, b = alive[:, 0::2], alive[:, 1::2]
        p = 1.0 / (1.0 + np.exp(-(intercept + scores[a] - scores[b])))
        alive = np.where(rng.random(p.shape) < p, a, b)
    wins = np.bincount(alive[:, 0], minlength=len(names))
    first = pdf.iloc[0]
    return pd.DataFrame({"division": first["division"], "season": first["season"],
                         "team": names, "titles": wins.astype("int64")})
