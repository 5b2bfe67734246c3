import datetime as dt
import math
import random

import numpy as np
import pytest

from plaguecast.operators.geo import nearest_places
from plaguecast.plans.features import climate_history_features

_SHAPE = ("shape_year int, mill_code string, mill_name string, environmental_lot_key string, productivity_lot_key string, "
          "centroid_lon double, centroid_lat double, area_ha double, area_ha_dissolved double, perimeter_m double, "
          "perimeter_m_dissolved double, geometry_valid boolean, geometry_empty boolean, geometry_wkt string")
_OUTCOME = "lot_key string, target_rainy_year int, clean_target int, max_valid_ninfas double"


def _shape(year, lot, lon=None, lat=None, area=None, wkt=None):
    return year, "01", "Mill", lot, f"L{lot}", lon, lat, area, area, None, None, True, False, wkt


def _km(a, b):
    """Great-circle distance from the angle between two directions."""
    (x1, y1), (x2, y2) = (tuple(map(math.radians, p)) for p in (a, b))
    one, two = ((math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)) for x, y in ((x1, y1), (x2, y2)))
    return 2 * 6371.0088 * math.asin(min(1, math.dist(one, two) / 2))


@pytest.fixture(scope="module")
def scattered():
    """Made-up lots around ordinary places, the poles and 180 degrees longitude, some at one position."""
    draw, lots = random.Random(4), {}
    for centre in ((-91.0, 14.4), (180.0, 0.0), (179.99, 65.0), (20.0, 89.99), (0.0, -90.0), (0.0, 0.0)):
        for _ in range(25):
            lat = max(-90.0, min(90.0, centre[1] + draw.uniform(-0.04, 0.04)))
            spread = 0.04 / max(math.cos(math.radians(lat)), 0.0002)
            lon = (centre[0] + draw.uniform(-spread, spread) + 180) % 360 - 180
            lots[f"{len(lots):04d}"] = (lon, lat)
        lots[f"{len(lots):04d}"] = lots[f"{len(lots) - 1:04d}"]
    return lots | {"nowhere": (None, 1.0), "beyond": (181.0, 1.0), "undefined": (float("nan"), 1.0)}


def _valid(position):
    return position[0] is not None and abs(position[0]) <= 180


def test_nearest_places_against_all_pairs(spark, scattered):
    draw = random.Random(3)
    lots = {lot: place for lot, place in scattered.items() if _valid(place)}
    known = [(group, *place, lot) for lot, place in lots.items() for group in (1, 2) if draw.random() < (0.3, 0.02)[group - 1]]
    anywhere = [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(60)]
    asking = [(group, *place) for place in [*lots.values(), *anywhere] for group in (1, 2, 3)]
    found = nearest_places(spark.createDataFrame(asking, "g int, lon double, lat double"),
                           spark.createDataFrame(known, "g int, lon double, lat double, lot string"), "g", "lot").collect()
    assert {(r.g, r.lon, r.lat) for r in found} == {row for row in asking if row[0] != 3} and len(found) == len(set(asking)) * 2 / 3
    for row in found:
        away = {lot: _km((row.lon, row.lat), (lon, lat)) for group, lon, lat, lot in known if group == row.g}
        assert row.distance_km == pytest.approx(min(away.values()), abs=1e-5)
        assert away[row.lot] == pytest.approx(min(away.values()), abs=1e-5)
        assert row.lot == min(lot for lot in away if lots[lot] == lots[row.lot])


_CLIMATE = ("cod_cg string, mes int, fecha_inicio date, precipitacion_sum double, eto_sum double, temperatura_mean double, "
            "temperatura_max double, temperatura_min double, humedad_relativa double, radiacion_sum double, "
            "indice_calor_max double, mojadura_mean double")


_SQUARE = "((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))"
_SHAPES = {
    "holed": f"POLYGON {_SQUARE}", "two": "MultiPolygon (((10 10,12 10,11 1.2e1,10 10)), ((-1 -1, -1 1, 1 1, 1 -1, -1 -1)))",
    "wide": "POLYGON((-170 -80, 170 -80, 170 80, -170 80, -170 -80))", "cut": "POLYGON ((0 0, 4 0, 4 4", "none": None, "empty": "",
    "bare": "POLYGON EMPTY", "line": "LINESTRING (0 0, 9 9)", "odd": "POLYGON ((0 0, 9 0 9, 0 9, 0 0))", "dot": "POLYGON ((0 0, x 1, 0 0))",
}
_POINTS = [((0.5, 0.5), {"holed", "two", "wide"}), ((1.5, 1.5), {"wide"}), ((3.0, 3.0), {"holed", "wide"}),
           ((11.0, 11.0), {"two", "wide"}), ((-0.5, -0.5), {"two", "wide"}), ((175.0, 0.0), set()), ((None, 1.0), set()),
           ((float("nan"), 1.0), set()), ((3.0, 3.0), {"holed", "wide"})]


def _ring(points):
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in [*points, points[0]]) + ")"


def _star(draw, x, y, size, corners=9):
    """A made-up ring around a point, without crossings, turning either way."""
    angles = sorted(draw.uniform(0, 2 * math.pi) for _ in range(corners))[::draw.choice([1, -1])]
    return [(x + size * r * math.cos(a), y + size * r * math.sin(a)) for a in angles for r in [draw.uniform(0.3, 1)]]


def _share_of_circle(rings, lon, lat):
    """Share of a one-kilometre circle inside the rings, from a dense grid of points."""
    side = (np.arange(700) + 0.5) / 350 - 1
    x, y = np.meshgrid(side, side)
    circle = x * x + y * y <= 1
    x, y = lon + x / 111.195 / math.cos(math.radians(lat)), lat + y / 111.195
    inside = np.zeros(x.shape, dtype=bool)
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]):
            if y1 != y2:
                inside ^= ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
    return (inside & circle).sum() / circle.sum()
