import pytest

from plaguecast.plans.harvest import harvest_losses

_SPINE = ("lot_key string, target_rainy_year int, productivity_lot_key string, target_trainable boolean, "
          "target_plague_gt_050_clean int")
_PRODUCTION = ("lote string, zafra string, variedad string, area double, toneladas_cana_ha double, "
               "rendimiento_kg_azucar_t double")


def _losses(spark, spine, production):
    rows = harvest_losses(spark.createDataFrame(spine, _SPINE), spark.createDataFrame(production, _PRODUCTION)).collect()
    return {(r.target_rainy_year, r.variety): tuple(r[2:]) for r in rows}


def test_losses_of_one_variety(spark):
    nan = float("nan")
    spine = [("a", 2022, "A", True, 1), ("b", 2022, "B", True, 0), ("c", 2022, "C", True, 0), ("d", 2022, "D", False, None),
             ("e", 2022, "E", True, 1), ("f", 2022, None, True, 1), ("a", 2023, "A", True, 1)]
    season = "2022-2023"
    production = [
        ("A", season, "cp-72", 10.0, 80.0, 100.0), ("A", season, "cp-72", 10.0, 80.0, 100.0),  # a repeated row counts once
        ("A", season, "CP 72", nan, 60.0, 100.0), ("A", season, "CP72", 99.0, nan, 100.0),
        ("B", season, "Cp72", 5.0, 100.0, 100.0), ("C", season, "ÇP72", None, 120.0, 100.0),
        ("D", season, "CP72", 5.0, 500.0, 100.0), ("E", season, " - ", nan, 70.0, 100.0),
        (None, season, "CP72", 5.0, 500.0, 100.0), ("A", "2023-24", "CP72", 5.0, 500.0, 100.0)]
    assert _losses(spark, spine, production) == {
        (2022, "CP72"): (1, 2, pytest.approx(7.0), pytest.approx(11.0), pytest.approx(4.0), 10.0, pytest.approx(40.0)),
        (2022, None): (1, 0, pytest.approx(7.0), None, None, None, None)}


def test_no_harvests(spark):
    assert _losses(spark, [("a", 2022, "A", True, 1)], []) == {}
