"""Identity resolution: device ids seen on the same log row belong to one person.

The graph has one node per prefixed device id and, per row, a star of edges
from the row's first id to each of its ids.  Persons are the connected
components, labelled by their smallest id in code-point order.

Components are found with alternating *large-star* and *small-star* rounds
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
written as DataFrame aggregates and joins.  Each round needs O(log n) work
shuffles and the rounds converge in O(log^2 n), unlike label propagation,
which needs as many rounds as the graph is wide.  Edges are stored in the
cluster's shared checkpoint folder after every round, so lineage stays
short and a lost executor only repeats the current round.  A placeholder id
shared by many devices becomes one hot key: its neighbourhood minimum is a
partial aggregate and is stored, so that both sides of the join back are plain
shuffles, which adaptive skew handling splits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.session import short_lived, stage

MAX_ROUNDS = 200


def row_ids(log: DataFrame, deny: Sequence[str] = ()) -> Column:
    """The row's prefixed ids, with any id of ``deny`` removed."""
    return all_user_ids(deny)


def _row_edges(log: DataFrame, deny: Sequence[str], *keep: Column) -> DataFrame:
    """``keep`` columns and (src, dst): each row's first id with every id of the row."""
    # An inner explode would make Spark build the id list once more, to filter by its size.
    ids = log.select(*keep, row_ids(log, deny).alias("ids"))
    return ids.select("*", F.get("ids", 0).alias("src"), F.explode_outer("ids").alias("dst")).drop("ids").filter("dst is not null")


def identity_edges(log: DataFrame, deny: Sequence[str] = ()) -> DataFrame:
    """Distinct (src, dst): each row's first id linked to every id of the row."""
    return _row_edges(log, deny).distinct()


def _stage_links(df: DataFrame) -> DataFrame:
    return stage(df, "links")


def _large_star(e: DataFrame, keep: Callable[[DataFrame], DataFrame] = _stage_links) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    low = keep(both.groupBy("u").agg(F.min("v").alias("mv")))
    out = both.filter(F.col("v") > F.col("u")).join(low, "u")
    # Duplicates are left in: small-star's minimum ignores them and its own
    # de-duplication removes them, which saves one shuffle per round.
    return out.select(F.col("v").alias("hi"), F.least("u", "mv").alias("lo"))


def _small_star(e: DataFrame, keep: Callable[[DataFrame], DataFrame] = _stage_links) -> DataFrame:
    low = keep(e.groupBy("hi").agg(F.min("lo").alias("m")))
    j = e.join(low, "hi")
    leaves = j.filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = low.select("hi", F.col("m").alias("lo"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge points to a root and every node has one root.

    One aggregate over the nodes' roles: a node that is the larger end of two
    edges, or both a larger and a smaller end, means the rounds must go on.
    """
    roles = e.select(F.col("hi").alias("n"), F.lit(1).alias("h"), F.lit(0).alias("l")).unionByName(
        e.select(F.col("lo").alias("n"), F.lit(0).alias("h"), F.lit(1).alias("l")))
    per_node = roles.groupBy("n").agg(F.sum("h").alias("h"), F.sum("l").alias("l"))
    unsettled = per_node.filter((F.col("h") > 1) | ((F.col("h") > 0) & (F.col("l") > 0)))
    return unsettled.limit(1).count() == 0


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with a number ``n`` each, in the order of their distinct ``node``."""
    return nodes.orderBy("node").withColumn("n", F.monotonically_increasing_id())


def _numbered_links(edges: DataFrame, names: DataFrame) -> DataFrame:
    """(hi, lo) and other columns: the edges (a, b) between different nodes by their numbers in ``names``."""
    number = lambda end: names.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"))
    linked = edges.filter("a != b").join(number("a"), "a").join(number("b"), "b")
    return linked.select(F.greatest("n_a", "n_b").alias("hi"), F.least("n_a", "n_b").alias("lo"), *[c for c in edges.columns if c not in ("a", "b")])


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst",
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, label) for every node of the undirected edge list, label = smallest node.

    Nodes are numbered in their order first, so that the rounds move numbers
    however long the nodes are.  The edges are read once; the result is stored
    and can be used many times, and the tables of the rounds go.
    """
    with short_lived(edges.sparkSession, "components") as keep:
        raw = keep(edges.select(F.col(a).alias("a"), F.col(b).alias("b")))
        names = keep(_numbered(raw.select("a").unionByName(raw.select(F.col("b").alias("a"))).distinct().withColumnRenamed("a", "node")))
        e = keep(_numbered_links(raw, names).distinct())
        for _ in range(max_rounds):
            e = keep(_small_star(keep(_large_star(e, keep)), keep))
            if _is_star_forest(e):
                break
        else:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        roots = e.join(names.select(F.col("n").alias("lo"), F.col("node").alias("label")), "lo").select(F.col("hi").alias("n"), "label")
        return stage(names.join(roots, "n", "left").select("node", F.coalesce("label", "node").alias("label")), "components")


def resolve_identities(log: DataFrame, deny: Sequence[str] = ()) -> DataFrame:
    """(device_id, person_id) for every id of the log."""
    cc = connected_components(identity_edges(log, deny))
    return cc.select(F.col("node").alias("device_id"), F.col("label").alias("person_id"))


def extend_identity_map(stored: DataFrame, new_rows: DataFrame,
                        deny: Sequence[str] = ()) -> DataFrame:
    """Extend a stored (device_id, person_id) map with the ids of ``new_rows``.

    Ids of the new rows stand for their stored person, so only persons and ids
    that the new rows link enter the rounds.  One join then gives merged persons
    their smallest id.
    """
    stored = stored.select("device_id", "person_id")
    edges = stage(identity_edges(new_rows, deny), "new-edges")
    ids = edges.select(F.explode(F.array("src", "dst")).alias("device_id")).distinct()
    known = stage(ids.join(stored, "device_id", "left").select(
        "device_id", F.coalesce("person_id", "device_id").alias("person_id"), F.col("person_id").isNull().alias("is_new")), "new-ids")
    links = (edges.join(known.select(F.col("device_id").alias("src"), F.col("person_id").alias("a")), "src")
             .join(known.select(F.col("device_id").alias("dst"), F.col("person_id").alias("b")), "dst").select("a", "b").distinct())
    merged = connected_components(links, "a", "b").filter("node != label").withColumnRenamed("node", "person_id")
    everyone = stored.unionByName(known.filter("is_new").select("device_id", "person_id"))
    return everyone.join(merged, "person_id", "left").select("device_id", F.coalesce("label", "person_id").alias("person_id"))


def _lowest_by_day(links: DataFrame, node: str, other: str) -> DataFrame:
    """Per ``node`` and day with a new link: its smallest neighbour ``m`` by then, and ``before`` that day."""
    to_date = Window.partitionBy(node).orderBy("since")
    daily = links.groupBy(node, "since").agg(F.min(other).alias("m"))
    return daily.select(node, "since", F.min("m").over(to_date).alias("m"),
                        F.min("m").over(to_date.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))


def _dated_large_star(e: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Large-star on links that hold from the day ``since``: a link moves only to what its node had reached by then."""
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v"), "since").unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"), "since"))
    low = keep(_lowest_by_day(both, "u", "v").drop("before"))
    return both.filter("v > u").join(low, ["u", "since"]).select(F.col("v").alias("hi"), F.least("u", "m").alias("lo"), "since")


def _dated_small_star(e: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Small-star on dated links: a node keeps its first one, and each new smallest neighbour takes over the one before."""
    low = keep(_lowest_by_day(e, "hi", "lo"))
    leaves = e.join(low, ["hi", "since"]).filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"), "since")
    centre = low.filter("before is null or m < before").select(F.coalesce("before", "hi").alias("hi"), F.col("m").alias("lo"), "since")
    return leaves.unionByName(centre).groupBy("hi", "lo").agg(F.min("since").alias("since"))


def _is_merge_forest(e: DataFrame) -> bool:
    """True when every node has one smaller neighbour at most, and got it after all its larger ones."""
    none = F.lit(None).cast("int")
    roles = e.select(F.col("hi").alias("n"), F.col("since").alias("left"), none.alias("joined")).unionByName(
        e.select(F.col("lo").alias("n"), none.alias("left"), F.col("since").alias("joined")))
    per_node = roles.groupBy("n").agg(F.count("left").alias("h"), F.min("left").alias("left"), F.max("joined").alias("joined"))
    return per_node.filter("h > 1 or left <= joined").isEmpty()


def _merges(links: DataFrame, keep: Callable[[DataFrame], DataFrame], max_rounds: int) -> DataFrame:
    """(hi, lo, since): the day on which ``hi`` stopped being its person's smallest id, and the smallest id since then.

    The rounds of :func:`connected_components` for all days at once.  For each
    day, the links up to it connect the same ids before and after a round.
    """
    e = links
    for _ in range(max_rounds):
        e = keep(_dated_small_star(keep(_dated_large_star(e, keep)), keep))
        if _is_merge_forest(e):
            return e
    raise RuntimeError(f"the identity history did not converge in {max_rounds} rounds")


def identity_history(rows: DataFrame, deny: Sequence[str] = ()) -> DataFrame:
    """(device_id, person_id, from_day, to_day): whom each id was known as, and when.

    ``rows`` are log rows with a ``day``.  An id gets a new entry only when its
    person changes.  ``to_day`` is exclusive and NULL for entries that still hold.
    All days are resolved together, so ids that stay as they
    are cost nothing on later days.  The result is stored.
    """
    day_number = F.unix_date(F.col("day").cast("date")).alias("since")
    with short_lived(rows.sparkSession, "identity-history") as keep:
        edges = keep(_row_edges(rows, deny, day_number).groupBy("src", "dst").agg(F.min("since").alias("since")))
        # A row links its first id to itself too, so every id is some edge's dst.
        names = keep(_numbered(edges.groupBy(F.col("dst").alias("node")).agg(F.min("since").alias("first"))))
        links = keep(_numbered_links(edges.withColumnsRenamed({"src": "a", "dst": "b"}), names))
        merges = _merges(links, keep, MAX_ROUNDS)
        entries, now = None, names.select(F.col("n").alias("device"), F.col("n").alias("person"), F.col("first").alias("from"))
        while entries is None or not now.isEmpty():
            step = keep(now.join(merges.withColumnRenamed("hi", "person"), "person", "left"))
            held = step.filter("since is null or from < since").select("device", "person", "from", F.col("since").alias("to"))
            entries = held if entries is None else entries.unionByName(held)
            now = step.filter("since is not null").select("device", F.col("lo").alias("person"), F.col("since").alias("from"))
        day = lambda c: F.date_from_unix_date(c).cast("string")
        return stage(entries.join(names.select(F.col("n").alias("device"), F.col("node").alias("device_id")), "device")
                     .join(names.select(F.col("n").alias("person"), F.col("node").alias("person_id")), "person")
                     .select("device_id", "person_id", day("from").alias("from_day"), day("to").alias("to_day")), "identity-history")


def person_as_of_day(rows: DataFrame, history: DataFrame, deny: Sequence[str] = ()) -> DataFrame:
    """(sessionid, day, device_id, person_id): each row's first id and the person it was known as that day."""
    first = rows.select("sessionid", "day", primary_user_id(None, deny).alias("device_id")).filter("device_id is not null")
    return first.join(history, "device_id").filter("day >= from_day and (to_day is null or day < to_day)").select("sessionid", "day", "device_id", "person_id")


def erased_ids(requested: DataFrame, identity_map: DataFrame, deny: Sequence[str] = ()) -> DataFrame:
    """All ids of the persons behind the ``requested`` ids, and requested ids the map doesn't know.

    Ids of ``deny`` are shared by strangers and never erased.
    """
    asked = requested.select("device_id").distinct()
    if deny:
        asked = asked.filter(~F.col("device_id").isin(*deny))
    persons = identity_map.join(asked, "device_id", "left_semi").select("person_id").distinct()
    return identity_map.join(persons, "person_id", "left_semi").select("device_id").unionByName(asked).distinct()


def identity_vertices(tagged_ids: DataFrame) -> DataFrame:
    """Vertex attributes: per row's first id, its summed tags and each id of its rows at weight 0.

    ``tagged_ids`` holds a row's ``ids`` list and ``tags``; rows without ids
    are left out.  A row's tags count once, even when its first id repeats.
    """
    rows = tagged_ids.filter(F.size("ids") > 0).select(F.get("ids", 0).alias("device_id"), "ids", "tags")
    tags = rows.select("device_id", F.inline("tags"))
    ids = rows.select("device_id", F.explode(F.array_distinct("ids")).alias("tag"),
                      F.lit(0).cast("long").alias("weight"))
    return tags.unionByName(ids).groupBy("device_id", "tag").agg(F.sum("weight").alias("weight"))


def component_sizes(identity_map: DataFrame) -> DataFrame:
    """How many persons have each number of ids."""
    sizes = identity_map.groupBy("person_id").agg(F.count("*").alias("ids_per_person"))
    return sizes.groupBy("ids_per_person").agg(F.count("*").alias("persons"))


def attach_person_id(log: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Rows with an id: sessionid, user_key and the person of that key."""
    rows = log.select("sessionid", primary_user_id(no_id=None).alias("user_key")) \
        .filter(F.col("user_key").isNotNull())
    m = identity_map.select(F.col("device_id").alias("user_key"), "person_id")
    return rows.join(m, "user_key", "inner").select("sessionid", "user_key", "person_id")


def suspect_shared_ids(log: DataFrame, threshold: int = 20) -> DataFrame:
    """Ids that co-occur with at least ``threshold`` distinct other ids.

    Pairs are formed inside each row only (at most 15 ids), de-duplicated with
    a partial aggregate, then counted per id.
    """
    ids = log.select(F.array_distinct(all_user_ids()).alias("ids")).filter(F.size("ids") > 0)
    rows = ids.select(F.explode("ids").alias("device_id")).groupBy("device_id") \
        .agg(F.count("*").alias("rows"))
    pairs = (ids.filter(F.size("ids") > 1)
             .select(F.explode("ids").alias("device_id"), "ids")
             .select("device_id", F.explode("ids").alias("other"))
             .filter(F.col("device_id") != F.col("other"))
             .distinct())
    partners = pairs.groupBy("device_id").agg(F.count("*").alias("partners"))
    return (partners.filter(F.col("partners") >= threshold)
            .join(rows, "device_id").select("device_id", "partners", "rows"))
