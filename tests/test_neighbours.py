"""Nearest neighbours and types of municipalities against plain searches over all of them."""

from collections import defaultdict
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from tests.conftest import prepared_frame, published_frame
from wattlens.operators import mixes, neighbours
from wattlens.plans import inputs


def metres(a, b):
    north, east = sin(radians(a[0] - b[0]) / 2), sin(radians(a[1] - b[1]) / 2)
    part = north * north + cos(radians(a[0])) * cos(radians(b[0])) * east * east
    return round(2 * neighbours.EARTH_RADIUS_M * asin(sqrt(min(1.0, part))), 6)


def compare_with_all(published):
    places = {r["commune_code"]: r for r in neighbours.placed_communes(published).collect()}
    got = {r["commune_code"]: r for r in neighbours.neighbour_comparison(published).collect()}
    assert got.keys() == places.keys()
    for code, own in places.items():
        away = sorted((metres((own.lat, own.lon), (o.lat, o.lon)), c) for c, o in places.items() if c != code)[:5]
        assert got[code]["neighbours"] == [c for _, c in away]
        mean = sum(places[c].mean_mwh for _, c in away) / len(away) if away else None
        assert got[code]["neighbour_mean_mwh"] == (pytest.approx(mean) if away else None)
        assert got[code]["difference_mwh"] == (pytest.approx(own.mean_mwh - mean, abs=1e-9) if away else None)
    return got


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_neighbours_are_the_nearest(spark, data_root, size):
    assert len(compare_with_all(inputs.published(spark, f"{data_root}/{size}"))) > 100


def test_neighbours_across_seams_and_at_one_place(spark):
    """Made-up places: many at one point, some at the date line and the poles, one far from all."""
    points = [(10.0, 10.0)] * 9 + [(0.0, 179.99), (0.0, -179.99), (0.01, 180.0), (90.0, 5.0), (89.99, -170.0), (-60.0, -100.0)]
    rows = [
        {"commune_code": f"01{i:03}", "geo_point": f"{lat}, {lon}", "res_sites": 1.0, "res_avg_mwh": float(i)}
        for i, (lat, lon) in enumerate(points)
    ]
    got = compare_with_all(published_frame(spark, rows))
    assert got["01009"]["neighbours"][:2] == ["01011", "01010"]


def test_places_and_means(spark):
    """Made-up rows: unreadable and outdated places, rows without sites, a code without its zero."""
    base = {"commune_code": "01001", "res_sites": 1.0, "res_avg_mwh": 2.0}
    rows = [
        base | {"year": 2018, "geo_point": " 45.5 , -1 "},
        base | {"year": 2017, "geo_point": "1, 1", "res_avg_mwh": 4.0},
        base | {"year": 2019, "geo_point": "95.0, 1.0", "commune_code": "1001", "res_avg_mwh": 6.0},
        base | {"year": 2020, "geo_point": None, "res_sites": 0.0, "res_avg_mwh": 100.0},
        base | {"commune_code": "01002", "geo_point": "north"},
        base | {"commune_code": "01003", "geo_point": "1, 2", "res_sites": 0.0},
    ]
    published = published_frame(spark, rows)
    assert [tuple(r) for r in neighbours.placed_communes(published).collect()] == [("01001", 4.0, 45.5, -1.0)]
    assert [tuple(r) for r in neighbours.neighbour_comparison(published).collect()] == [("01001", 4.0, [], None, None)]
    assert neighbours.neighbour_comparison(published.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_types_are_close_to_their_means(spark, data_root, size):
    rows = mixes.commune_types(inputs.prepared(spark, f"{data_root}/{size}")).collect()
    shares, types = np.array([tuple(r)[2:] for r in rows]), np.array([r["type"] for r in rows])
    assert np.allclose(shares.sum(axis=1), 1) and len({r["commune_code"] for r in rows}) == len(rows)
    sizes = np.bincount(types)[1:].tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    means = np.array([shares[types == t].mean(axis=0) for t in range(1, 6)])
    apart = ((shares[:, None] - means) ** 2).sum(axis=2)
    own = apart[np.arange(len(rows)), types - 1]
    assert np.mean(own <= apart.min(axis=1) + 1e-12) >= 0.99
    # No division that starts from randomly chosen municipalities is much better.
    rng, lowest = np.random.default_rng(1), np.inf
    for _ in range(100):
        centres = shares[rng.choice(len(shares), 5, replace=False)]
        for _ in range(30):
            nearest = ((shares[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([shares[nearest == t].mean(axis=0) if (nearest == t).any() else centres[t] for t in range(5)])
        lowest = min(lowest, ((shares - centres[nearest]) ** 2).sum())
    assert own.sum() <= 1.2 * lowest


def test_few_different_divisions(spark):
    rows = [{"commune_code": f"01{i:03}", "res_total_mwh": 0.1 * (i + 1), "pro_total_mwh": 0.3 * (i + 1) * (i % 3)} for i in range(10)]
    rows.append({"commune_code": "01999"})
    found = defaultdict(set)
    for r in mixes.commune_types(prepared_frame(spark, rows)).collect():
        found[r["type"]].add(int(r["commune_code"][2:]))
    assert found[1] == {0, 3, 6, 9} and sorted(map(sorted, found.values())) == [[0, 3, 6, 9], [1, 4, 7], [2, 5, 8]]
    assert mixes.commune_types(prepared_frame(spark, rows[-1:])).count() == 0
