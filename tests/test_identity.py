"""Connected components against a union-find, on graphs the tests build."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adlens import session
from adlens.operators import identity
from adlens.operators.identity import (
    connected_components, extend_identity_map, identity_edges, identity_history, resolve_identities, suspect_shared_ids)
from adlens.operators.profiles import person_profiles
from adlens.plans.jobs import tag_events
from tests.rows import log_rows


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def run_cc(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r.node: r.label for r in connected_components(df).collect()}


def test_small_example(spark):
    df = log_rows(spark, {"imei": "a", "mac": "b"}, {"mac": "b", "idfa": "c"}, {"openudid": "d"}, {})
    got = {r.device_id: r.person_id for r in resolve_identities(df).collect()}
    assert got == {"IMa": "IDc", "MCb": "IDc", "IDc": "IDc", "ODd": "ODd"}


def test_hashes_that_collide_stay_apart(spark):
    df = log_rows(spark, {"imei": "Aa"}, {"imei": "BB"})
    got = {r.device_id: r.person_id for r in resolve_identities(df).collect()}
    assert got == {"IMAa": "IMAa", "IMBB": "IMBB"}


def test_long_chain_converges(spark):
    nodes = [f"n{i:04d}" for i in range(300)]
    order = nodes[:]
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = run_cc(spark, edges)
    assert set(got.values()) == {"n0000"} and len(got) == 300


def test_hub_and_lone_ids(spark):
    edges = [("hub", f"leaf{i}") for i in range(200)] + [("x", "x"), ("y", "z")]
    got = run_cc(spark, edges)
    assert got["x"] == "x" and got["z"] == "y"
    assert {got[f"leaf{i}"] for i in range(200)} == {"hub"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"v{i}" for i in range(400)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    used = {n for e in edges for n in e}
    assert run_cc(spark, edges) == union_find(edges, used)


def test_empty_graph(spark):
    assert run_cc(spark, []) == {}


def test_incremental_equals_full(spark):
    rows = [{"imei": f"{i}", "mac": f"{i // 3}"} for i in range(30)] + [{"mac": "0", "idfa": "z"}]
    first = log_rows(spark, *rows[:12])
    rest = log_rows(spark, *rows[12:])
    stored = resolve_identities(first)
    extended = {r.device_id: r.person_id for r in extend_identity_map(stored, rest).collect()}
    full = {r.device_id: r.person_id for r in resolve_identities(log_rows(spark, *rows)).collect()}
    assert extended == full


def test_incremental_rounds_see_only_new_links(spark, monkeypatch):
    stored = spark.createDataFrame([(f"IM{i:03}", "IM000") for i in range(100)] + [("MCx", "IDx"), ("IDx", "IDx")], "device_id string, person_id string")
    seen = []

    def spy(links, a, b):
        seen.extend(tuple(r) for r in links.collect())
        return connected_components(links, a, b)
    monkeypatch.setattr(identity, "connected_components", spy)
    got = {r.device_id: r.person_id for r in extend_identity_map(stored, log_rows(spark, {"imei": "007", "mac": "x"}, {"imei": "new"})).collect()}
    assert set(seen) == {("IM000", "IM000"), ("IM000", "IDx"), ("IMnew", "IMnew")}
    assert got == {f"IM{i:03}": "IDx" for i in range(100)} | {"MCx": "IDx", "IDx": "IDx", "IMnew": "IMnew"}


def test_deny_list_removes_placeholders(spark):
    df = log_rows(spark, {"imei": "000", "mac": "a"}, {"imei": "000", "mac": "b"}, {"mac": "c", "idfa": "d"})
    got = {r.device_id: r.person_id for r in resolve_identities(df, deny=["IM000"]).collect()}
    assert got == {"MCa": "MCa", "MCb": "MCb", "IDd": "IDd", "MCc": "IDd"}


def test_edges_are_stars_from_the_first_id(spark):
    df = log_rows(spark, {"imei": "a", "mac": "b", "imeimd5": "a"})
    got = sorted(tuple(r) for r in identity_edges(df).collect())
    assert got == [("IMa", "IMa"), ("IMa", "MCb")]


def test_first_id_repeated_counts_tags_once(spark):
    df = log_rows(spark, {"imei": "a", "imeimd5": "a", "adspacetype": 3})
    app_dict = spark.createDataFrame([], "appid string, appname string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    tagged = tag_events(df, app_dict, cache)
    prof = {r.tag: r.weight for r in person_profiles(tagged, resolve_identities(df)).collect()}
    assert prof["LC03"] == 1 and prof["IMa"] == 0


def test_shared_ids(spark):
    rows = [{"imei": "000", "mac": f"m{i}"} for i in range(5)] + [{"imei": "000"}]
    got = {r.device_id: (r.partners, r.rows) for r in suspect_shared_ids(log_rows(spark, *rows), 3).collect()}
    assert got == {"IM000": (5, 6)}


def test_history_follows_each_day_in_as_many_steps_for_any_number_of_days(spark, monkeypatch):
    steps, store = [], session._store
    monkeypatch.setattr(session, "_store", lambda df, path: steps.append(path) or store(df, path))
    day = lambda n: f"2026-03-{n:02}"
    lone = [{"imei": f"{n}", "requestdate": day(n)} for n in range(1, 13)]
    identity_history(log_rows(spark, *lone[:2]).withColumn("day", F.col("requestdate")))
    few = len(steps)
    assert identity_history(log_rows(spark, *lone).withColumn("day", F.col("requestdate"))).count() == 12
    assert len(steps) == 2 * few

    rng = random.Random(5)
    rows = [{"imei": f"{rng.randrange(60):02}", "mac": f"{rng.randrange(60):02}", "requestdate": day(rng.randrange(1, 13))} for _ in range(70)]
    got = identity_history(log_rows(spark, *rows).withColumn("day", F.col("requestdate"))).collect()
    for n in range(1, 13):
        edges = [("IM" + r["imei"], "MC" + r["mac"]) for r in rows if r["requestdate"] <= day(n)]
        held = [(r.device_id, r.person_id) for r in got if r.from_day <= day(n) and (r.to_day is None or day(n) < r.to_day)]
        assert sorted(held) == sorted(union_find(edges, {x for e in edges for x in e}).items())
    assert all(a.person_id != b.person_id for a in got for b in got if a.device_id == b.device_id and a.to_day == b.from_day)


def test_rounds_move_numbers_in_the_order_of_the_ids(spark, monkeypatch):
    kinds, star = set(), identity._large_star
    monkeypatch.setattr(identity, "_large_star", lambda e, *keep: kinds.update(t for _, t in e.dtypes) or star(e, *keep))
    assert run_cc(spark, [("b", "a10"), ("a9", "b"), ("Z", "Z"), ("é", "z")]) == {"b": "a10", "a10": "a10", "a9": "a10", "Z": "Z", "é": "z", "z": "z"}
    assert kinds == {"bigint"}
