"""Attribution, audiences, visits and identity history against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from adlens.functions.geo import cell_centre
from adlens.functions.ids import all_user_ids
from adlens.operators import attribution as at, audiences as au, nearest as nr, profiles as pf, visits as vs
from adlens.operators.funnel import is_click, is_impression
from adlens.operators.identity import resolve_identities
from adlens.plans import queries as Q
from adlens.schema import NO_ID_KEY
from adlens.session import table
from adlens.streaming.attribution import attributed_clicks, run_click_attribution
from adlens.streaming.jobs import read_log_stream
from tests.rows import log_rows

DENY = Q.DEFAULT_DENY_LIST


def clock(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and len(text) == 19 else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    return table(spark, odd_dir, "ad_log").select(
        "sessionid", "requestdate", "advertisersid", F.coalesce("adcreativeid", F.lit(0)).alias("creative"),
        is_impression().alias("seen"), is_click().alias("clicked"), all_user_ids().alias("ids")).collect()


def persons(rows) -> dict[str, str]:
    """Smallest linked id of every id, for lists of ids seen together."""
    label: dict[str, str] = {}

    def find(x: str) -> str:
        while label.setdefault(x, x) != x:
            x = label[x]
        return x
    for ids in rows:
        for x in ids:
            a, b = sorted((find(ids[0]), find(x)))
            label[b] = a
    return {x: find(x) for x in label}


def allowed(ids):
    return [x for x in ids if x not in DENY]


def led_clicks(rows, window=None):
    found, seen = Counter(), defaultdict(list)
    for r in rows:
        if r.seen and clock(r.requestdate):
            seen[r.sessionid].append((clock(r.requestdate), -r.creative))
    for r in rows:
        if r.clicked:
            t = clock(r.requestdate)
            best = max((x for x in seen[r.sessionid] if t and x[0] <= t and (window is None or (t - x[0]).total_seconds() <= window)), default=None)
            found[r.sessionid, r.requestdate, *((str(best[0]), -best[1], int((t - best[0]).total_seconds())) if best else (None,) * 3)] += 1
    return found


def test_clicks_find_their_impressions(spark, odd_dir, log):
    assert Counter(map(tuple, Q.click_attribution(spark, odd_dir).collect())) == led_clicks(log)


def made_up_clicks(spark):
    click, seen = {"requestmode": 3, "iseffective": 1}, {"requestmode": 2, "iseffective": 1}
    rows = [seen | {"requestdate": "2026-03-01 23:59:59", "adcreativeid": 7}, seen | {"requestdate": "2026-03-01 23:59:59", "adcreativeid": None},
            click | {"requestdate": "2026-03-01 23:59:59"}, click | {"requestdate": "2026-03-01 23:59:58"}, click | {"requestdate": "2026-03-04 12:00:00"},
            click | {"requestdate": "2026-03-04 12:00:00"}, seen | {"requestdate": "2026-03-04 12:00:01"}, click | {"requestdate": "2026-02-30 00:00:00"},
            click | {"requestdate": None}, seen | {"requestdate": "bad", "adcreativeid": 1}]
    return log_rows(spark, *[{"sessionid": "s"} | r for r in rows])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_equal_times_repeats_and_days_between(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = Counter(tuple(r[1:]) for r in at.attribute_clicks(made_up_clicks(spark)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    first = "2026-03-01 23:59:59"
    assert got == Counter({(first, first, 0, 0): 1, ("2026-03-01 23:59:58", None, None, None): 1, ("2026-03-04 12:00:00", first, 0, 216001): 2,
                           ("2026-02-30 00:00:00", None, None, None): 1, (None, None, None, None): 1})


def test_streamed_clicks_in_any_order_and_over_restarts(spark, tmp_path):
    """Clicks before their impressions, several batches, a restart, and old rows leaving memory."""
    rows = made_up_clicks(spark).collect()
    late = {"sessionid": "s", "requestmode": 2, "iseffective": 1, "requestdate": "2026-03-04 11:00:00", "adcreativeid": 3}
    far = {"sessionid": "t", "requestmode": 1, "requestdate": "2026-03-20 00:00:00"}
    batches = [rows[2:6], rows[:2], [late], rows[6:], [far | {"requestmode": 3, "iseffective": 1}], [far]]
    everything = []
    for k, batch in enumerate(batches):
        part = log_rows(spark, *[r if isinstance(r, dict) else r.asDict() for r in batch])
        everything.append(part)
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        if k % 2:  # two batches a run
            run_click_attribution(read_log_stream(spark, f"{tmp_path}/log", max_files_per_trigger=1), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    whole = everything[0]
    for part in everything[1:]:
        whole = whole.unionByName(part)
    want = Counter(map(tuple, at.attribute_clicks(whole, 86400).collect()))
    assert Counter(map(tuple, attributed_clicks(spark, f"{tmp_path}/out").collect())) == want
    assert spark.read.parquet(f"{tmp_path}/out/waiting/5").count() == 1  # only the last click still waits


def test_reach_counts_persons(spark, odd_dir, log):
    who = persons(r.ids for r in log if r.ids)
    seen, clicked = Counter(), set()
    for r in log:
        if r.ids and (r.seen or r.clicked):
            key = who[r.ids[0]], r.advertisersid or 0
            seen[key] += r.seen
            clicked |= {key} if r.clicked else set()
    want = Counter((ad, n) for (_, ad), n in seen.items() if n)
    clickers = Counter((key[1], n) for key, n in seen.items() if n and key in clicked)
    got = {(r.advertisersid, r.frequency): (r.persons, r.clickers) for r in Q.advertiser_reach_frequency(spark, odd_dir).collect()}
    assert got == {k: (n, clickers[k]) for k, n in want.items()}


def test_visits_and_retention(spark, odd_dir, log):
    who = persons(allowed(r.ids) for r in log if allowed(r.ids))
    rows = defaultdict(list)
    for r in log:
        if allowed(r.ids) and clock(r.requestdate):
            rows[who[allowed(r.ids)[0]]].append((r.requestdate, r.seen, r.clicked))
    visits, back = set(), Counter()
    for person, mine in rows.items():
        mine.sort()
        cuts = [0] + [i for i in range(1, len(mine)) if clock(mine[i][0]) - clock(mine[i - 1][0]) > dt.timedelta(minutes=30)] + [len(mine)]
        for a, b in zip(cuts, cuts[1:]):
            visits.add((person, mine[a][0], mine[b - 1][0], b - a, sum(x[1] for x in mine[a:b]), sum(x[2] for x in mine[a:b])))
        days = sorted({x[0][:10] for x in mine})
        back.update((days[0], (dt.date.fromisoformat(d) - dt.date.fromisoformat(days[0])).days) for d in days)
    timed = Q._timed_person_rows(spark, odd_dir)
    assert {tuple(r) for r in vs.person_visits(timed).collect()} == visits
    assert {(r.first_day, r.days_later): r.persons for r in vs.person_retention(timed).collect()} == back


def test_a_visit_includes_a_gap_of_exactly_half_an_hour(spark):
    times = ["2026-03-01 23:40:00", "2026-03-02 00:10:00", "2026-03-02 00:40:01", "2026-03-02 00:40:01"]
    log = log_rows(spark, *[{"imei": "1", "requestdate": t} for t in times])
    got = vs.person_visits(vs.timed_person_rows(log, resolve_identities(log))).orderBy("visit_start").collect()
    assert [(r.visit_start, r.visit_end, r.rows) for r in got] == [(times[0], times[1], 2), (times[2], times[2], 2)]


def test_person_of_an_id_on_each_day(spark, odd_dir, log):
    rows = [(r.sessionid, r.requestdate[:10], allowed(r.ids)) for r in log if clock(r.requestdate) and allowed(r.ids)]
    want = Counter()
    for day in {d for _, d, _ in rows}:
        who = persons(ids for _, d, ids in rows if d <= day)
        want.update((s, d, ids[0], who[ids[0]]) for s, d, ids in rows if d == day)
    assert Counter(map(tuple, Q.person_as_of_day(spark, odd_dir).collect())) == want


def test_erasure_takes_whole_persons_and_only_once(spark, odd_dir, log):
    store = table(spark, odd_dir, "profile_store")
    who = persons(allowed(r.ids) for r in log if allowed(r.ids))
    asked = {x for r in log for x in r.ids if x.endswith("00")} | {r.user_key for r in store.collect() if r.user_key.endswith("00")}
    gone = asked - set(DENY)
    gone |= {x for x, p in who.items() if p in {who[y] for y in gone if y in who}}
    left = Q.erase_person_job(spark, odd_dir)
    assert Counter((r.user_key, r.day) for r in left.collect()) == Counter((r.user_key, r.day) for r in store.collect() if r.user_key not in gone)
    from adlens.plans.jobs import erase_persons
    from adlens.session import scratch_path
    erased = spark.createDataFrame([(x,) for x in gone], "device_id string")
    kept, profiles = erase_persons(spark, table(spark, odd_dir, "ad_log"), store, erased, scratch_path(spark, "erased"), DENY)
    assert Counter(r.sessionid for r in kept.select("sessionid").collect()) == Counter(r.sessionid for r in log if not gone & set(r.ids))
    again = erase_persons(spark, kept, profiles, erased, scratch_path(spark, "erased"), DENY)
    assert again[0].count() == kept.count() and again[1].count() == profiles.count()


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    found = defaultdict(dict)
    for r in Q.user_profiles(spark, odd_dir).collect():
        if r.user_key != NO_ID_KEY:
            found[r.user_key][r.tag] = r.weight
    return found


def profile_rows(spark, vectors):
    return spark.createDataFrame([(u, t, w) for u, v in vectors.items() for t, w in v.items()], "user_key string, tag string, weight long")


def test_lookalikes_are_cosines(spark, odd_dir, log, vectors):
    seeds = {r.ids[0] for r in log if r.clicked and r.ids}
    length = lambda v: math.sqrt(sum(w * w for w in v.values()))
    mean = Counter()
    for s in seeds:
        for t, w in vectors[s].items():
            mean[t] += w / length(vectors[s]) / len(seeds)
    want = {u: sum(w * mean[t] for t, w in v.items()) / length(v) / length(mean) for u, v in vectors.items() if u not in seeds}
    got = {r.user_key: r.score for r in Q.lookalike_audience(spark, odd_dir).collect()}
    assert got.keys() == want.keys() and all(abs(got[u] - want[u]) < 1e-9 for u in want)


def test_lookalikes_of_strangers_and_of_nobody(spark):
    rows = profile_rows(spark, {"a": {"x": 3, "y": 4}, "b": {"x": 30, "y": 40}, "c": {"z": 1}})
    keys = lambda *k: spark.createDataFrame([(x,) for x in k], "user_key string")
    assert {r.user_key: round(r.score, 9) for r in au.lookalikes(rows, keys("a", "a", "unknown")).collect()} == {"b": 1.0, "c": 0.0}
    assert au.lookalikes(rows, keys("unknown")).count() == 0


def test_frequent_tag_sets_match_full_counting(spark):
    baskets = [set("abcd"), set("abc"), set("ab"), set("cd"), set("abd")] * 6
    rows = profile_rows(spark, {f"u{i}": {t: 1 + i for t in b} for i, b in enumerate(baskets)} | {NO_ID_KEY: {"a": 1, "z": 1}})
    for share in (0.1, 0.2, 0.4, 0.6, 0.7):
        want = {}
        for k in range(2, 5):
            for tags in combinations("abcd", k):
                n = sum(set(tags) <= b for b in baskets)
                if n >= round(share * len(baskets)):
                    want[tags] = n
        assert {tuple(r.tags): r.users for r in au.frequent_tag_sets(rows, share).collect()} == want, share


def test_frequent_tag_sets_count_users_without_reading_them_again(spark, monkeypatch):
    rows = profile_rows(spark, {"u": {"a": 1, "b": 1}, "v": {"a": 1, "b": 1, "c": 1}, NO_ID_KEY: {"a": 1, "b": 1}})
    monkeypatch.delattr(type(rows), "count")
    assert [tuple(r) for r in au.frequent_tag_sets(rows, 1.0).collect()] == [(["a", "b"], 2)]
    assert au.frequent_tag_sets(rows.filter(F.col("user_key") == NO_ID_KEY)).collect() == []
    assert au.frequent_tag_sets(rows.limit(0)).collect() == []


def test_audience_overlap_is_close(spark, mid_dir):
    hits = table(spark, mid_dir, "ad_log").select(
        F.substring("requestdate", 1, 10).alias("day"), F.get(all_user_ids(), 0).alias("key"), "provincename", "networkmannername").collect()
    users = defaultdict(set)
    for r in hits:
        if r.key and r.day and "2026-03-02" <= r.day <= "2026-03-04":
            users[f"ZP{r.provincename if r.provincename is not None else 'null'}"].add(r.key)
            if r.networkmannername == "WIFI":
                users["WIFI D00020001"].add(r.key)
    got = {(r.tag_a, r.tag_b): r for r in Q.audience_overlap(spark, mid_dir).collect()}
    for a, b in combinations(sorted(users), 2):
        either = len(users[a] | users[b])
        assert abs(got[a, b].either_est - either) <= 0.03 * either and abs(got[a, b].both_est - len(users[a] & users[b])) <= 0.03 * either


def test_nearest_area_matches_every_distance(spark, odd_dir):
    places = [(n, lon, lat) for n, lon, lat in table(spark, odd_dir, "geo_responses").select(
        F.inline(Q.geo_src.reply_places(F.col("body")))).distinct().collect() if lon is not None and lat is not None]
    assert places

    def away(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 2 * 6371000 * math.asin(math.sqrt(math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2))
    asked = Q.nearest_business_area(spark, odd_dir, 9000.0)
    lon, lat = cell_centre(F.col("geohash"))
    rows = asked.select("*", lon.alias("lon"), lat.alias("lat")).collect()
    for r in rows:
        best = min((away(r.lon, r.lat, x, y), n) for n, x, y in places)
        assert (r.area, r.distance_m) == (None, None) if best[0] > 9000 else r.area == best[1] and abs(r.distance_m - best[0]) < 1e-3
    assert any(r.area for r in rows)


def test_nearest_area_across_cells_and_ties(spark):
    cells = spark.createDataFrame([("wx4g0b",), ("wx4g0b",), ("ezs42e",)], "geohash string").distinct()
    (lon, lat), = cells.filter("geohash = 'wx4g0b'").select(*cell_centre(F.col("geohash"))).collect()
    assert abs(lon - 116.3) < 0.3 and abs(lat - 39.9) < 0.3
    places = spark.createDataFrame([("b", lon + 0.01, lat), ("a", lon + 0.01, lat), ("far", lon + 0.05, lat), (None, None, None)], "name string, lon double, lat double")
    assert {r.geohash: r.area for r in nr.nearest_areas(cells, places).collect()} == {"wx4g0b": "a", "ezs42e": None}


def test_rollup_and_audit_agree_with_the_daily_job(spark, odd_dir):
    day = Q.DEFAULT_ROLLING_END
    store = Q.daily_profile_job(spark, odd_dir, day)
    assert set(map(tuple, Q.daily_profile_rollup(spark, odd_dir).collect())) == set(map(tuple, pf.rolling_profiles(store, day).collect()))
    differing = Q.profile_store_audit(spark, odd_dir)
    seen = {r[0] for r in table(spark, odd_dir, "ad_log").filter(F.col("requestdate").startswith(day)).select(Q.primary_column()).collect()}
    computed = {(r.user_key, r.tag): r.weight for r in pf.stored_entries(store.filter(F.col("day") == day)).collect() if r.user_key in seen}
    stored = Counter()
    for r in pf.stored_entries(table(spark, odd_dir, "profile_store").filter(F.col("day") == day)).collect():
        stored[r.user_key, r.tag] += r.weight
    want = {(*k, stored[k], computed.get(k, 0)) for k in stored.keys() | computed.keys() if stored[k] != computed.get(k, 0)}
    assert {tuple(r[1:]) for r in differing.filter(F.col("day") == day).collect()} == want


def test_nightly_run_equals_its_parts(spark, odd_dir, tmp_path):
    for name in ("app_dict_lines", "geo_areas", "geo_responses", "profile_store"):
        table(spark, odd_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    Q.parse_ad_log(spark, odd_dir).write.parquet(f"{tmp_path}/ad_log.parquet")
    rows = lambda df: Counter((r.user_key, r.day, tuple(map(tuple, r.tags)) if r.tags is not None else None) for r in df.collect())
    assert rows(Q.nightly_log_run(spark, odd_dir)) == rows(Q.daily_profile_job(spark, str(tmp_path)))


def test_funnel_levels_equal_their_own_reports(spark, odd_dir):
    from adlens.operators.funnel import METRIC_COLUMNS, funnel
    log = table(spark, odd_dir, "ad_log")
    number = lambda r: tuple(None if r[c] is None else round(r[c], 6) for c in METRIC_COLUMNS)
    want = Counter(("total", None, None, number(r)) for r in funnel(log).collect())
    want.update(("province", r.provincename, None, number(r)) for r in funnel(log, "provincename").collect())
    want.update(("city", r.provincename, r.cityname, number(r)) for r in funnel(log, "provincename", "cityname").collect())
    assert Counter((r.level, r.provincename, r.cityname, number(r)) for r in Q.region_funnel_levels(spark, odd_dir).collect()) == want
