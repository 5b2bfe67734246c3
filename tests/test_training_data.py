import math

import pandas as pd
import pytest

from plaguecast.functions.text import normalized_codes
from plaguecast.plans.categorical import categorical_summary, normalization_collisions, top_values
from plaguecast.plans.training_data import (DatasetError, resolve_roles, validate_dataset,
                                            validation_report, walk_forward_splits)
from plaguecast.recipe import RunSettings


def _settings(**kw):
    base = dict(train_periods=("2019", "2020"), evaluation_periods=("2021",),
                categorical_columns=("category",), metadata_columns=())
    base.update(kw)
    return RunSettings(**base)


# Lots, years and labels below are made up for the tests.
LOTS = "record_id string, target_rainy_year string, target int, category string"


@pytest.mark.parametrize("least", [1, 2, 4])
def test_each_fold_learns_from_all_periods_before_the_one_it_validates(least):
    periods = ("2015", "2016", "2018", "2022", "2023")
    folds = walk_forward_splits(periods, least)
    assert [f.validation_period for f in folds] == list(periods[least:])
    for fold in folds:
        assert fold.train_periods == periods[:periods.index(fold.validation_period)]


def test_no_fold_without_a_period_to_validate():
    with pytest.raises(DatasetError):
        walk_forward_splits(("2015", "2016"), 2)


@pytest.mark.parametrize("rows, failed", [
    ([("7-1__2019", "2019", 0, "CP72"), ("7-2__2020", "2020", 1, None), ("7-1__2021", "2021", 0, "CP72")], None),
    ([("7-1__2019", "2019", 0, "CP72"), ("7-2__2020", "2020", 1, None), ("7-2__2020", "2021", 1, None)], "id_unique"),
    ([("7-1__2019", "2019", 3, "CP72"), ("7-2__2020", "2020", 1, None), ("7-1__2021", "2021", 0, None)], "target_binary"),
])
def test_validation_names_the_first_failed_check(spark, rows, failed):
    frame = spark.createDataFrame(rows, LOTS)
    checks = validation_report(frame, _settings()).collect()
    assert next((c["check_name"] for c in checks if c["passed"] is False), None) == failed
    if failed:
        with pytest.raises(DatasetError):
            validate_dataset(frame, _settings())
    else:
        validate_dataset(frame, _settings())


def test_excluded_columns_have_no_feature_role(spark):
    schema = spark.createDataFrame([], LOTS + ", rain double, note string").schema
    roles = resolve_roles(schema, _settings(excluded_columns=("note",)))
    assert roles.numeric == ("rain",) and roles.role_of("note") == "excluded"


def test_undeclared_text_feature_is_rejected(spark):
    df = spark.createDataFrame([("a", "2019", 0, "x", "free text")],
                               "record_id string, target_rainy_year string, target int, "
                               "category string, note string")
    with pytest.raises(DatasetError, match="note"):
        resolve_roles(df.schema, _settings())


def test_spellings_of_one_variety_share_a_code():
    spellings = pd.Series(["cp 72-2086", " CP72\u20132086\n", "Cp.72.2086", "ﬁnca Ñandú", "FINCA-NANDU", "ª¡", None])
    codes = normalized_codes(spellings)
    assert codes[:3].tolist() == ["CP722086"] * 3 and codes[3] == codes[4] == "FINCANANDU"
    assert codes[5] == ""  # an ordinal sign has no upper case, and decomposes to lower case
    assert codes[6] is None or pd.isna(codes[6])
    assert normalized_codes(codes).equals(codes)


def test_collisions_and_top_values(spark):
    # Made-up variety spellings with accents, case and punctuation variants.
    rows = [("Añil-1",), ("ANIL 1",), ("---",), (None,), (None,), ("B",), ("anil1",)]
    df = spark.createDataFrame(rows, "v string")
    got = {r["normalized_value"]: r for r in normalization_collisions(df, ["v"]).collect()}
    assert list(got) == ["ANIL1"]
    assert got["ANIL1"]["variant_count"] == 3
    assert got["ANIL1"]["variants"] == "ANIL 1 | Añil-1 | anil1"
    top = [(r["rank"], r["value"], r["count"]) for r in
           top_values(df, ["v"]).orderBy("rank").collect()]
    assert top[0] == (1, None, 2) and top[1][1] == "---"
    s = categorical_summary(df, ["v"]).first()
    assert s["top_value"] is None and s["top_count"] == 2 and s["cardinality"] == 5
    assert math.isclose(s["missing_rate"], 2 / 7)


def test_spearman_pairwise_complete(spark):
    from plaguecast.plans.diagnostics import spearman_matrix
    # x = 1, 2, 3, NULL and y = 1, 2, 3, 0 correlate perfectly on their complete rows.
    rows = [("a", "2019", 0, "k", 1.0, 1.0, 5.0), ("b", "2019", 1, "k", 2.0, 2.0, 5.0),
            ("c", "2020", 0, "k", 3.0, 3.0, 5.0), ("d", "2020", 1, "k", None, 0.0, 5.0)]
    df = spark.createDataFrame(rows, "record_id string, target_rainy_year string, target int, "
                                     "category string, x double, y double, flat double")
    got = {(r["feature_a"], r["feature_b"]): r["spearman"]
           for r in spearman_matrix(df, _settings()).collect()}
    assert got[("x", "y")] == pytest.approx(1.0) and got[("y", "x")] == pytest.approx(1.0)
    assert got[("x", "x")] == pytest.approx(1.0)
    assert got[("flat", "x")] is None and got[("flat", "flat")] is None
    assert len(got) == 9
