import datetime as dt

from plaguecast.operators.fingerprint import content_digest
from plaguecast.plans.features import production_features, shape_features

SPINE = "lot_key string, target_rainy_year int, productivity_lot_key string"
PRODUCTION = ("lote string, zafra string, cierre string, variedad string, grupo_de_suelo string, "
              "familia_de_suelo string, grupo_de_humedad string, area double, no_corte int, "
              "codigo_zae string, estrato string")


def _prod(lote, zafra, cierre, variedad, area=10.0):
    return (lote, zafra, cierre, variedad, "g", "f", "h", area, 2, "z", "e")


def test_production_asof_cutoff_and_nulls(spark):
    spine = spark.createDataFrame([("1000-001", 2020, "L1000001"), ("1000-002", 2020, "L1000002"),
                                   ("1000-003", 2020, "L1000003")], SPINE)
    prod = spark.createDataFrame([
        _prod("L1000001", "2019-2020", "2020-01-31", "A"),
        _prod("L1000001", "2019-2020", "2020-02-01", "B"),      # after the cutoff
        _prod("L1000002", "2018-2019", "2019-03-01", "C"),
        _prod("L1000002", "2019-2020", "2019-12-01", None),     # newest, attribute missing
        _prod("L1000003", "2019-2020", "2020-13-45", "D"),      # impossible date
        _prod("L1000003", "2019-2020", "05/01/2020", "E"),      # not ISO
        _prod("L1000003", "2019-2020", "1999-12-31", "F"),      # placeholder date
    ], PRODUCTION)
    got = {r["lot_key"]: r for r in production_features(spine, prod).collect()}
    assert got["1000-001"]["prod_variedad"] == "A"
    assert got["1000-001"]["prod_cierre_date"] == dt.date(2020, 1, 31)
    assert got["1000-001"]["crop_start_date"] == dt.date(2020, 2, 1)
    assert got["1000-001"]["crop_age_days_jun_01"] == (dt.date(2020, 6, 1) - dt.date(2020, 2, 1)).days
    assert got["1000-002"]["prod_variedad"] is None
    assert got["1000-002"]["prod_grupo_de_suelo"] == "g"
    r = got["1000-003"]
    assert r["prod_has_record_by_jan31"] is False and r["prod_cierre_date"] is None


def test_shape_asof_never_uses_later_snapshots(spark):
    spine = spark.createDataFrame([("1000-001", 2019, "x"), ("1000-001", 2021, "x"),
                                   ("1000-002", 2018, "y")], SPINE)
    snaps = spark.createDataFrame(
        [(2018, "1000-001", 1.0, None), (2020, "1000-001", 2.0, True),
         (2022, "1000-001", 3.0, True), (2019, "1000-002", 4.0, True)],
        "shape_year int, environmental_lot_key string, centroid_lon double, "
        "geometry_valid boolean").selectExpr(
        "*", "0.0 AS centroid_lat", "0.0 AS area_ha_dissolved", "0.0 AS perimeter_m_dissolved",
        "false AS geometry_empty")
    got = {(r["lot_key"], r["target_rainy_year"]): r for r in shape_features(spine, snaps).collect()}
    assert got[("1000-001", 2019)]["spatial_shape_year"] == 2018
    assert got[("1000-001", 2019)]["spatial_geometry_valid"] is None
    assert got[("1000-001", 2021)]["spatial_shape_year"] == 2020
    assert got[("1000-002", 2018)]["spatial_has_record"] is False


def test_fingerprint_laws(spark):
    rows = [("a", 1, None), ("b", 2, "x"), ("b", 2, "x")]
    schema = "k string, v int, t string"
    base = content_digest(spark.createDataFrame(rows, schema))
    shuffled = content_digest(spark.createDataFrame(rows[::-1], schema).repartition(3))
    assert base == shuffled and len(base["content_digest"]) == 64
    assert content_digest(spark.createDataFrame(rows[:2], schema)) != base
    changed = content_digest(spark.createDataFrame([("a", 1, ""), *rows[1:]], schema))
    assert changed["content_digest"] != base["content_digest"]
    zero = content_digest(spark.createDataFrame([("a", 0, None), *rows[1:]], schema))
    assert zero["content_digest"] != base["content_digest"]
