import math

from plaguecast.plans.features import infestation_history_features
from plaguecast.plans.spine import label_spine, season_assignment, yearly_outcomes
from tests.builders import sample, samples_df


def _by_key(df):
    return {(r["lot_key"], r["target_rainy_year"]): r for r in df.collect()}


def test_exact_threshold_is_negative(spark):
    df = samples_df(spark, [sample("a", "1000-001", "2019-07-01", 0.50)])
    r = _by_key(label_spine(df))[("1000-001", 2019)]
    assert r["target_plague_gt_050_clean"] == 0
    assert r["target_plague_gt_050_raw"] == 0
    assert r["target_status"] == "clean_negative"


def test_flagged_exceedance_is_suspicious_negative(spark):
    df = samples_df(spark, [sample("a", "1000-001", "2019-07-01", 0.2),
                            sample("b", "1000-001", "2019-08-01", 3.0, err=True)])
    r = _by_key(label_spine(df))[("1000-001", 2019)]
    assert r["target_plague_gt_050_raw"] == 1
    assert r["target_plague_gt_050_clean"] == 0
    assert r["target_status"] == "clean_negative_with_suspicious_measurement"
    assert r["target_max_ninfas_raw"] == 3.0 and r["target_max_valid_ninfas"] == 0.2


def test_only_null_or_flagged_is_unknown(spark):
    df = samples_df(spark, [sample("a", "1000-001", "2019-07-01", None),
                            sample("b", "1000-001", "2019-08-01", float("nan")),
                            sample("c", "1000-001", "2019-09-01", 1.0, err=True)])
    r = _by_key(label_spine(df))[("1000-001", 2019)]
    assert r["target_plague_gt_050_clean"] is None
    assert r["target_status"] == "unknown_no_valid_nymph_observation"
    assert r["target_trainable"] is False
    assert r["n_nymph_observations_raw"] == 1


def test_december_exceedance_labels_spine_but_not_history(spark):
    df = samples_df(spark, [sample("a", "1000-001", "2019-12-10", 2.0),
                            sample("b", "1000-001", "2019-07-01", 0.1)])
    r = _by_key(label_spine(df))[("1000-001", 2019)]
    assert r["target_plague_gt_050_clean"] == 1
    assert r["target_year_rules"] == "late_nov_dec_review, rainy_core_may_oct"
    h = _by_key(yearly_outcomes(df))[("1000-001", 2019)]
    assert h["clean_target"] == 0 and h["max_valid_ninfas"] == 0.1


def test_spine_drops_2021_and_repeats_history_keeps_2021(spark):
    df = samples_df(spark, [sample("a", "1000-001", "2021-07-01", 2.0),
                            sample("b", "1000-001", "2020-07-01", 0.1),
                            sample("c", "1000-001", "2020-07-02", 9.0, dup=True)])
    spine = _by_key(label_spine(df))
    assert ("1000-001", 2021) not in spine
    assert spine[("1000-001", 2020)]["n_observations"] == 1
    assert ("1000-001", 2021) in _by_key(yearly_outcomes(df))


def test_history_with_gaps(spark):
    # History for Y-4 and Y-2 only: previous year NULL, one known year in the last three.
    df = samples_df(spark, [sample("a", "1000-001", "2016-07-01", 2.0),
                            sample("b", "1000-001", "2018-07-01", 0.1),
                            sample("c", "1000-001", "2020-07-01", 0.3),
                            sample("d", "1000-002", "2020-07-01", 0.3)])
    hist = _by_key(infestation_history_features(label_spine(df), yearly_outcomes(df)))
    r = hist[("1000-001", 2020)]
    assert r["plague_prev_year"] is None
    assert r["plague_known_years_last3"] == 1 and r["plague_count_last3"] == 0
    assert r["plague_known_years_all_prior"] == 2 and r["plague_count_all_prior"] == 1
    assert math.isclose(r["plague_prior_mean_max_valid_ninfas"], 1.05)
    none = hist[("1000-002", 2020)]
    assert none["plague_known_years_last3"] == 0 and none["plague_known_years_all_prior"] == 0
    assert none["plague_count_last3"] is None and none["plague_prior_max_valid_ninfas"] is None


def test_season_rule_for_missing_date(spark):
    df = samples_df(spark, [sample("a", "1000-001", None, 1.0),
                            sample("b", "1000-001", "2020-02-01", 1.0),
                            sample("c", None, "2020-02-01", 1.0)])
    rows = {r["record_id"]: r for r in season_assignment(df).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["target_year_rule"] == "missing_date" and rows["a"]["visit_month"] is None
    assert rows["b"]["target_year_rule"] == "early_jan_apr_review"
