"""Cleaning helpers, approximate counts and distances."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.functions.geo import distance_m_py
from tests.compare import duck
from tests.conftest import sf_dir


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first().o


def test_approx_applicants_within_ten_percent(spark):
    approx = {r.store_id: r.applicants_30d for r in jobs.approx_applicant_count(spark, sf_dir("sf0.1")).collect()}
    exact = {r.store_id: r.applicants_30d for r in jobs.applicant_count(spark, sf_dir("sf0.1")).collect()}
    dec = {r[0] for r in duck(sf_dir("sf0.1")).sql(
        "SELECT DISTINCT store_id FROM applications WHERE status IN (130,140,160) "
        "AND applied_at <= TIMESTAMP '2024-09-30 00:00:00'").fetchall()}
    for store, value in approx.items():
        if store not in dec:
            assert value == -1
        elif exact[store] <= 0:
            assert value == 0
        else:
            assert abs(value - exact[store]) <= 0.1 * exact[store]


def _vincenty(lat1, lon1, lat2, lon2):
    """Vincenty's inverse formula on WGS-84, written out for the test."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    L = math.radians(lon2 - lon1)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(math.cos(U2) * sl, math.cos(U1) * math.sin(U2) - math.sin(U1) * math.cos(U2) * cl)
        cs = math.sin(U1) * math.sin(U2) + math.cos(U1) * math.cos(U2) * cl
        sigma = math.atan2(ss, cs)
        sa = math.cos(U1) * math.cos(U2) * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * math.sin(U1) * math.sin(U2) / c2a
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sigma + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm ** 2) - B / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    return b * A * (sigma - ds)


@pytest.mark.parametrize("lat,lon,dlat,dlon", [(22.5, 114.0, 0.02, 0.015), (39.9, 116.4, -0.01, 0.03),
                                               (30.0, 110.0, 0.027, 0.0), (45.0, 125.0, 0.0, 0.038)])
def test_distance_matches_vincenty_at_a_few_km(lat, lon, dlat, dlon):
    ours = distance_m_py(lat, lon, lat + dlat, lon + dlon)
    assert abs(ours - _vincenty(lat, lon, lat + dlat, lon + dlon)) < 0.001
