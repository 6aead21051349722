"""Returns: the money-weighted solver, percentiles and time-weighted compounding."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from closebook.operators import performance


def _brute_force_root(amounts, years, target):
    """Scan a very fine grid for sign changes and bisect; nearest root to 0."""
    grid = np.concatenate([np.linspace(-0.99, 2.0, 300001)[1:], np.linspace(2.0, 100.0, 98001)[1:-1]])
    f = np.array([np.sum(amounts * (1 + r) ** years) - target for r in grid[::50]])
    coarse = grid[::50]
    roots = []
    for i in np.nonzero(np.sign(f[:-1]) * np.sign(f[1:]) < 0)[0]:
        lo, hi = coarse[i], coarse[i + 1]
        for _ in range(100):
            mid = (lo + hi) / 2
            if np.sign(np.sum(amounts * (1 + mid) ** years) - target) == np.sign(f[i]):
                lo = mid
            else:
                hi = mid
        roots.append((lo + hi) / 2)
    return min(roots, key=abs) if roots else None


@pytest.mark.parametrize("amounts,years,target", [
    ([1000.0], [1.0], 1100.0),                         # 10% over one year
    ([1000.0, 500.0], [2.0, 0.5], 1700.0),
    ([1000.0, -300.0, 200.0], [1.5, 1.0, 0.25], 880.0),
    ([5000.0], [0.1], 5000.0),                         # no gain: rate 0
    ([1000.0], [1.0], 5.0),                            # -99.5% is outside (-0.99, 100)
])
def test_money_weighted_solver(amounts, years, target):
    a, t = np.array(amounts), np.array(years)
    got = performance.solve_mwr(a, t, target)
    want = _brute_force_root(a, t, target)
    if want is None:
        assert got is None
    else:
        assert got == pytest.approx(want, abs=1e-6)
        assert abs(np.sum(a * (1 + got) ** t) - target) < 1e-6 * max(1.0, abs(target))


def test_money_weighted_return_frame(spark):
    d = dt.date
    nav = spark.createDataFrame([(d(2024, 1, 1), "A", 1000.0), (d(2024, 12, 31), "A", 1100.0),
                                 (d(2024, 12, 31), "B", 0.0)],
                                "tradeday date, account string, nav double")
    booked = spark.createDataFrame([(d(2024, 1, 1), "A", 1000.0, 1), (d(2024, 6, 1), "B", 10.0, 1)],
                                   "tradeday date, account string, amount double, n_flows long")
    funded = spark.createDataFrame([("A",), ("B",), ("C",)], "account string")
    out = {r.account: r for r in performance.money_weighted_return(
        nav, booked, funded, d(2024, 12, 31)).collect()}
    assert set(out) == {"A", "B"}
    years = (d(2024, 12, 31) - d(2024, 1, 1)).days / 365
    assert out["A"].mwr == pytest.approx(1.1 ** (1 / years) - 1, abs=1e-9)
    assert out["A"].n_flows == 1 and out["A"].nav_end == 1100.0
    assert out["B"].mwr is None


def test_percentiles_within_rank_tolerance(spark):
    rng = np.random.default_rng(7)
    values = {"A": rng.normal(0, 0.01, 400), "B": rng.normal(0, 0.02, 37),
              "C": np.array([0.01] * 10 + [0.02] * 10)}
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), acc, 1.0, 1.0, 0.0, float(v))
            for acc, vals in values.items() for i, v in enumerate(vals)]
    rows.append((dt.date(2020, 1, 1), "A", 1.0, 0.0, 0.0, None))
    returns = spark.createDataFrame(
        rows, "tradeday date, account string, nav double, prev_nav double, flow double, ret double")
    out = {r.account: r for r in performance.return_percentiles(returns).collect()}
    for acc, vals in values.items():
        ordered = np.sort(vals)
        n = len(vals)
        assert out[acc].n == n
        for p, got in [(0.05, out[acc].p05), (0.5, out[acc].p50), (0.95, out[acc].p95)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks, f"{got} is not one of the returns"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_time_weighted_return(spark):
    returns = spark.createDataFrame([
        (dt.date(2024, 1, 2), "A", 0.0, 0.0, 0.0, None),
        (dt.date(2024, 1, 3), "A", 0.0, 0.0, 0.0, 0.1),
        (dt.date(2024, 1, 4), "A", 0.0, 0.0, 0.0, -0.05),
        (dt.date(2024, 1, 2), "B", 0.0, 0.0, 0.0, None),
    ], "tradeday date, account string, nav double, prev_nav double, flow double, ret double")
    out = {r.account: r for r in performance.time_weighted_return(returns).collect()}
    assert out["A"].twr == pytest.approx(1.1 * 0.95 - 1)
    assert out["A"].n_days == 2 and out["A"].first_day == dt.date(2024, 1, 2)
    assert out["B"].twr == 0.0 and out["B"].n_days == 0
