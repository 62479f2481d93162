"""Blank test, number parsing, ids, carriers and geohash on hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.functions.carrier import normalize_carrier
from adlens.functions.geo import in_mainland, with_geohash
from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.functions.text import is_not_blank, parse_double, parse_int, request_hour
from tests.rows import log_rows


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_blank_rule(spark):
    values = [None, "", " ", "\t", "　", " ", "\x1c", "a", " a ", " ", " ", " "]
    got = [r[0] for r in one_col(spark, values).select(is_not_blank("v")).collect()]
    assert got == [False, False, False, False, False, False, False, True, True, True, True, True]


def test_int_parsing(spark):
    values = ["", "abc", "1.5", " 12 ", "2147483648", "+7", "007", "-3", None, "x"]
    got = [r[0] for r in one_col(spark, values).select(parse_int("v")).collect()]
    assert got == [0, 0, 0, 0, 0, 7, 7, -3, 0, 0]


def test_double_parsing(spark):
    values = [" 12 ", "1e3", "nan", "inf", "", None, "n/a", "-1", "181.5", ".5", "1.", "\t3.25\n"]
    got = [r[0] for r in one_col(spark, values).select(parse_double("v")).collect()]
    assert got == [12.0, 1000.0, 0.0, 0.0, 0.0, 0.0, 0.0, -1.0, 181.5, 0.5, 1.0, 3.25]


def test_request_hour_needs_a_real_date(spark):
    values = ["2026-03-01 23:59:59", "2026-02-30 10:00:00", "0000-00-00 00:00:00", "", None,
              "2026-3-01 10:00:00", "2026-03-01 24:00:00"]
    got = [r[0] for r in one_col(spark, values).select(request_hour("v")).collect()]
    assert got == ["2026-03-01 23", None, None, None, None, None, None]


def test_primary_and_all_ids(spark):
    df = log_rows(spark, {"imei": "\t", "mac": "m", "imeimd5": "x"}, {}, {"idfa": "A", "idfamd5": "A"})
    got = df.select(primary_user_id(), all_user_ids()).collect()
    assert got[0][0] == "MCm" and got[0][1] == ["MCm", "IMx"]
    assert got[1][0] == "其他" and got[1][1] == []
    assert got[2][0] == "IDA" and got[2][1] == ["IDA", "IDA"]


def test_carrier_is_exact(spark):
    values = ["电信", "联通", "移动", "移动 ", "中国移动", "未知", "", None]
    got = [r[0] for r in one_col(spark, values).select(normalize_carrier("v")).collect()]
    assert got == ["电信", "联通", "移动", "其他", "其他", "其他", "其他", "其他"]


@pytest.mark.parametrize("lon,lat,cell", [
    (116.310003, 39.991957, "wx4ew8"), (73.0, 3.0, "t8ecj4"), (136.0, 53.0, "z12twb"),
    (90.0, 45.0, "y00000"),
])
def test_geohash_examples(spark, lon, lat, cell):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    assert with_geohash(df, "lon", "lat").first()["geohash"] == cell


def test_geohash_matches_bisection(spark):
    import random
    rng = random.Random(7)
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"

    def bisect(lon, lat):
        lo = [-180.0, 180.0]
        la = [-90.0, 90.0]
        bits = []
        for i in range(30):
            rng_ = lo if i % 2 == 0 else la
            v = lon if i % 2 == 0 else lat
            mid = (rng_[0] + rng_[1]) / 2
            if v >= mid:
                bits.append(1)
                rng_[0] = mid
            else:
                bits.append(0)
                rng_[1] = mid
        return "".join(alphabet[int("".join(map(str, bits[k:k + 5])), 2)] for k in range(0, 30, 5))

    pts = [(round(rng.uniform(73, 136), 6), round(rng.uniform(3, 53), 6)) for _ in range(500)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = {(r.lon, r.lat): r.geohash for r in with_geohash(df, "lon", "lat").collect()}
    assert all(got[p] == bisect(*p) for p in pts)


def test_mainland_box_ends_included(spark):
    df = spark.createDataFrame([(73.0, 3.0), (136.0, 53.0), (72.9, 30.0), (100.0, 53.01)], "a double, b double")
    got = [r[0] for r in df.select(in_mainland(F.col("a"), F.col("b"))).collect()]
    assert got == [True, True, False, False]
