"""Distribution functions at known points, and families planted in made-up columns."""

import math

import numpy as np
import pytest

from playframe.functions.distributions import beta_share, gamma_share, normal_share
from playframe.learn.marginals import marginal_families
from playframe.plans import synthesis


def test_distribution_functions_at_known_points():
    x = np.array([0.0, 1e-6, 0.3, 0.9, 2.0, 7.5, 40.0])
    assert gamma_share(1.0, x) == pytest.approx(1 - np.exp(-x), abs=1e-13)
    assert gamma_share(0.5, x) == pytest.approx([math.erf(math.sqrt(v)) for v in x], abs=1e-13)
    assert gamma_share(3.0, x) == pytest.approx(1 - np.exp(-x) * (1 + x + x * x / 2), abs=1e-13)
    assert gamma_share(1e6, np.array([1e6]))[0] == pytest.approx(0.5 + 1 / (3 * math.sqrt(2 * math.pi * 1e6)), abs=1e-7)
    u = np.array([0.0, 1e-6, 0.2, 0.5, 0.77, 1.0])
    assert beta_share(1.0, 4.0, u) == pytest.approx(1 - (1 - u) ** 4, abs=1e-13)
    assert beta_share(0.5, 0.5, u) == pytest.approx(2 / math.pi * np.arcsin(np.sqrt(u)), abs=1e-13)
    assert beta_share(2.0, 3.0, u) == pytest.approx(6 * u ** 2 - 8 * u ** 3 + 3 * u ** 4, abs=1e-13)
    assert normal_share(np.array([-1.959963984540054, 0.0])) == pytest.approx([0.025, 0.5], abs=1e-13)


def test_planted_families_are_found(spark):
    rng = np.random.default_rng(5)
    n = 4000
    planted = {"normal": rng.normal(3, 2, n), "uniform": rng.uniform(-1, 5, n), "gamma": 2 + rng.gamma(1.5, 3, n),
               "beta": rng.beta(0.5, 0.7, n), "constant": np.full(n, 7.0), "tied": np.repeat([0.0, 1.0, 2.0, 4.0], n // 4)}
    wide = spark.createDataFrame([tuple(map(float, r)) for r in zip(*planted.values())], list(planted))
    rows = {(r.feature, r.family): r for r in marginal_families(wide.repartition(5), list(planted)).collect()}
    assert len(rows) == 24
    chosen = {f: g for (f, g), r in rows.items() if r.chosen}
    assert all(chosen[f] == f for f in ("normal", "gamma", "beta")) and len(chosen) == 6
    # The uniform family is the beta family with both shapes 1, so a fitted beta may lie as near.
    same = rows["uniform", "beta"]
    assert chosen["uniform"] in ("uniform", "beta") and (same.shape1, same.shape2) == pytest.approx((1, 1), abs=0.05)
    assert rows["constant", "normal"].ks_distance is None
    assert rows["tied", "uniform"].ks_distance == pytest.approx(0.25)
    x = np.sort(planted["uniform"])
    share = (x - x[0]) / (x[-1] - x[0])
    steps = np.arange(n + 1) / n
    assert rows["uniform", "uniform"].ks_distance == pytest.approx(max(abs(steps[1:] - share).max(), abs(steps[:-1] - share).max()))


def test_every_numerical_play_feature_gets_one_family(spark, odd_dir):
    rows = synthesis.job_marginal_families(spark, odd_dir).collect()
    features = {r.feature for r in rows}
    assert len(rows) == 4 * len(features) > 0 and sum(r.chosen for r in rows) == len(features)
    assert all(0 <= r.ks_distance <= 1 for r in rows if r.ks_distance is not None)
