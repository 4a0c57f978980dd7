"""The stepwise ordination on samples planted in a plane."""

import numpy as np
from lodestar.plans import coral


def planted(n, seed):
    """Rows whose dissimilarities grow with their distance along two directions of a plane."""
    rng = np.random.default_rng(seed)
    plane = rng.uniform(-1, 1, (n, 2))
    turns = np.linspace(0, np.pi, 12, endpoint=False)
    along = plane @ np.stack([np.cos(turns), np.sin(turns)])
    return plane, np.concatenate([2 + along, 2 - along], axis=1)


def test_all_samples_fit_no_worse_than_landmarks(spark, small_dir):
    steps = [r.stress for r in coral.coral_ordination_stress_by_iteration(spark, small_dir).orderBy("step").collect()]
    assert len(steps) > 2 and all(a >= b for a, b in zip(steps, steps[1:]))
