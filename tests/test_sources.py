"""Ingest, dictionary and geocoding-reply parsing on hand-made input."""

from __future__ import annotations

from adlens.operators.enrich import enrich_app_name
from adlens.sources.app_dict import app_dict_conflicts, load_app_dict
from adlens.sources.geo import parse_geo_responses
from adlens.sources.log import ingest
from tests.rows import log_rows


def line(fields):
    return ",".join(fields)


def test_ingest_accepts_rejects_and_converts(spark):
    # Made-up collector lines, some deliberately broken (short, quoted, junk numbers).
    good = ["s1", "5", "x", "0"] + ["1"] * 81
    short = good[:84]
    long_ = ["s3"] + good[1:] + ["extra"]
    quoted = ['"a', 'b"'] + ["0"] * 83
    numbers = ["s2", "+7", "007", " 12 "] + ["0"] * 5 + [" 12 ", "1e3"] + ["0"] * 74
    lines = spark.createDataFrame(
        [(i, line(f)) for i, f in enumerate([good, short, long_, quoted, numbers, [""]])], "line_no long, line string")
    accepted, rejected = ingest(lines)
    assert sorted(r.line_no for r in rejected.collect()) == [1, 5]
    assert {r.line_no: r.fields for r in rejected.collect()} == {1: 84, 5: 1}
    rows = {r.sessionid: r for r in accepted.collect()}
    assert len(rows) == 4
    assert rows["s1"].adorderid == 0 and rows["s1"].advertisersid == 5
    assert rows["s3"].mediatype == 1
    assert rows['"a'].advertisersid == 0
    n = rows["s2"]
    assert (n.advertisersid, n.adorderid, n.adcreativeid) == (7, 7, 0)
    assert (n.adprice, n.adppprice) == (12.0, 1000.0)
    assert accepted.count() + rejected.count() == lines.count()


def test_dictionary_last_line_wins(spark):
    # Made-up dictionary lines, including short and double-separated ones.
    lines = spark.createDataFrame([
        (1, "id\tname\tcategory\tvendor\tappid"),
        (2, "1\tMaps\tTools\tv\tcom.a"),
        (3, "2\tMapsPro\tTools\tv\tcom.a\thttps://x"),
        (4, "3\tShort\tTools"),
        (5, "4\t\tTools\tv\tcom.b"),
        (6, "5\tA　B\tc\tv\tcom.c"),
        (7, "6\tX\t\tcat\tv\tcom.d"),
    ], "line_no long, line string")
    d = {r.appid: r.appname for r in load_app_dict(lines).collect()}
    assert d["com.a"] == "MapsPro" and d["com.b"] == "" and d["com.c"] == "A　B"
    assert d["v"] == "X" and "appid" in d
    conflicts = app_dict_conflicts(lines).collect()
    assert [(r.appid, r.names, r.lines, r.winner) for r in conflicts] == [("com.a", ["Maps", "MapsPro"], 2, "MapsPro")]


def test_app_name_lookup(spark):
    df = log_rows(spark, {"appid": "com.a", "appname": " "}, {"appid": "com.a", "appname": "Own"},
                  {"appid": "zzz", "appname": ""}, {"appid": None, "appname": None})
    d = spark.createDataFrame([("com.a", "Maps")], "appid string, appname string")
    got = [r.app_name for r in enrich_app_name(df, d).orderBy("sessionid").collect()]
    assert got == ["Maps", "Own", "unknow", "unknow"]


def test_geo_replies(spark):
    # Made-up geocoding replies, including error pages and malformed area lists.
    bodies = [
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]}}}',
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[],{"name":"A"}]}}}',
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]}}}',
        '{"status":"0","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}',
        '{"status":0,"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}',
        '{"status":"1"}',
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"id":"1"},{"name":5},{"name":"A,B"},{"name":" C"}]}}}',
        '<html>502</html>',
        None,
        '[]',
        '{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}',
    ]
    df = spark.createDataFrame([("c", b, None) for b in bodies], "geohash string, body string, fetched_at timestamp")
    got = [r.areas for r in parse_geo_responses(df).collect()]
    assert got == [["A", "B"], ["A"], [], [], [], [], ["A,B", " C"], [], [], [], []]


def test_typed_log_round_trip(spark, tmp_path):
    from adlens.schema import LOG_SCHEMA
    from adlens.sources.log import scan_ad_log, write_ad_log
    from tests.rows import log_rows
    df = log_rows(spark, {"imei": "a", "adprice": 1.5, "requestmode": 2}, {"title": "x,y", "keywords": None})
    path = str(tmp_path / "typed")
    write_ad_log(df, path)
    back = scan_ad_log(spark, path)
    assert back.schema == LOG_SCHEMA
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    import pytest
    with pytest.raises(Exception):
        write_ad_log(df, path)
