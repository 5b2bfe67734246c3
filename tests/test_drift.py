import numpy as np

from plaguecast.operators.running_totals import running_totals
from plaguecast.plans.drift import feature_drift
from plaguecast.recipe import RunSettings


def test_running_totals_of_one_dominant_group(spark):
    rng = np.random.default_rng(3)
    rows = [("large", float(v), int(n)) for v, n in enumerate(rng.integers(0, 9, 3000))]
    rows += [("small", 1.0, 4), ("small", 0.5, 3)]
    df = spark.createDataFrame(rows, "g string, v double, n long").repartition(7)
    got = {(r.g, r.v): (r.n_before, r.n_total) for r in running_totals(df, ["g"], "v", ["n"]).collect()}
    before = np.cumsum([0] + [n for g, _, n in rows if g == "large"])
    assert len(got) == len(rows)
    assert all(got["large", float(v)] == (before[v], before[-1]) for v in range(3000))
    assert got["small", 0.5] == (0, 7) and got["small", 1.0] == (3, 7)


def test_drift_of_shifted_equal_and_missing_features(spark):
    settings = RunSettings(train_periods=("2019", "2020"), evaluation_periods=("2021", "2022"),
                           categorical_columns=("soil",), metadata_columns=())
    rows = [(f"{year}-{k}", year, 0, float(k + (10 if year == 2022 else 0)), True,
             None if year == 2022 else float("nan") if k == 0 else 1.0, "ab"[k % 2] if year < 2022 else "c")
            for year in (2019, 2020, 2021, 2022) for k in range(4)]
    ds = spark.createDataFrame(rows, "record_id string, target_rainy_year int, target int, size double, "
                                     "flat boolean, gone double, soil string")
    got = {(r.feature, r.target_rainy_year): r for r in feature_drift(ds, settings).collect()}
    assert len(got) == 8
    assert [got[f, 2021].drift for f in ("size", "flat", "gone", "soil")] == [0, 0, 0, 0]
    assert [got[f, 2022].drift for f in ("size", "flat", "gone", "soil")] == [1, 0, None, 1]
    assert (got["gone", 2022].train_missing_rate, got["gone", 2022].period_missing_rate) == (0.25, 1.0)
    assert got["soil", 2021].role == "categorical" and got["flat", 2021].role == "numeric"
