"""Graph searches against a brute-force search; sketches against their error bounds."""

from __future__ import annotations

import os
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from pyspark.sql import functions as F

from millrace.operators.graph import connected_components, distances_from, two_sided_rank
from millrace.operators.sketch import approx_distinct, heavy_hitters
from millrace.plans import credits, graph, retail, weblog


def brute_components(pairs):
    by_group, by_vertex = defaultdict(set), defaultdict(set)
    for v, g in pairs:
        by_group[g].add(v)
        by_vertex[v].add(g)
    seen, result = set(), {}
    for start in by_vertex:
        if start in seen:
            continue
        comp, queue = {start}, deque([start])
        while queue:
            v = queue.popleft()
            for g in by_vertex[v]:
                for w in by_group[g] - comp:
                    comp.add(w)
                    queue.append(w)
        seen |= comp
        smallest = min(comp, key=lambda s: s.encode("utf-8"))
        for v in comp:
            result[v] = (smallest, len(comp))
    return result, by_vertex, by_group


def brute_distances(by_vertex, by_group, source):
    if source not in by_vertex:
        return {}
    dist, queue = {source: 0}, deque([source])
    while queue:
        v = queue.popleft()
        for g in by_vertex[v]:
            for w in by_group[g]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    queue.append(w)
    return dist


def test_components_and_distances_on_a_chain(spark):
    # A long chain (many rounds), a star around a hot title, an isolated actor,
    # accented names and a repeated membership.
    pairs = [(f"a{i:03d}", f"m{i}") for i in range(40)] + \
            [(f"a{i + 1:03d}", f"m{i}") for i in range(40)] + \
            [(f"hub{i}", "hot") for i in range(30)] + [("Élodie", "solo"), ("a000", "m0")]
    df = spark.createDataFrame(pairs, "actor string, movie string")
    expected, by_vertex, by_group = brute_components(pairs)
    got = {r.actor: (r.component, r.size)
           for r in connected_components(df, "actor", "movie").collect()}
    assert got == expected
    dist = {r.actor: r.distance for r in distances_from(df, "actor", "movie", "a010").collect()}
    assert dist == brute_distances(by_vertex, by_group, "a010")
    assert distances_from(df, "actor", "movie", "nobody").count() == 0


def test_actor_graph_matches_brute_force(spark, sf0001):
    pairs = [tuple(r) for r in graph.actor_memberships(spark, sf0001).distinct().collect()]
    expected, by_vertex, by_group = brute_components(pairs)
    got = {r.actor: (r.component, r.size) for r in graph.actor_components(spark, sf0001).collect()}
    assert got == expected
    dist = {r.actor: r.distance for r in graph.actor_separation(spark, sf0001).collect()}
    assert dist == brute_distances(by_vertex, by_group, graph.SOURCE_ACTOR)


def test_heavy_hitters_bound_under_skew(spark):
    rng = random.Random(7)
    keys = ["hot"] * 3000 + [f"k{rng.randrange(5000)}" for _ in range(7000)] + ["warm"] * 400
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "actor string").repartition(4)
    counters = 200
    est = dict(heavy_hitters(df, "actor", 20, counters).collect())
    exact = defaultdict(int)
    for k in keys:
        exact[k] += 1
    bound = 3 * len(keys) / counters
    assert all(abs(exact[k] - v) <= bound for k, v in est.items())
    assert all(k in est for k, n in exact.items() if n > bound)


def test_approx_top_actors_bounds(spark, sf001):
    top = credits.approx_top_actors(spark, sf001).collect()
    lines = credits.well_formed_credits(credits.credit_lines(spark, sf001))
    exact = dict(credits.actor_counts(lines).collect())
    total = sum(exact.values())
    assert len(top) <= 20
    assert all(abs(exact[r.actor] - r.n_est) <= 0.001 * total for r in top)
    found = {r.actor for r in top}
    assert all(a in found for a, n in exact.items() if n >= 0.01 * total)
    assert [r.n_est for r in top] == sorted((r.n_est for r in top), reverse=True)


def test_approx_distinct_small_sets_exact(spark):
    df = spark.range(0, 20000).select((F.col("id") % 997).alias("g"),
                                      (F.col("id") % 89).alias("v"))
    got = df.groupBy("g").agg(approx_distinct(F.col("v")).alias("n")).collect()
    exact = dict(df.groupBy("g").agg(F.count_distinct("v")).collect())
    assert all(r.n == exact[r.g] for r in got)


def test_approx_household_count_within_bound(spark, sf001):
    approx = retail.approx_household_count(spark, sf001).first()
    exact = retail.household_count(spark, sf001).first()
    for a, e in zip(approx, exact):
        assert abs(a - e) <= 0.02 * e


def test_approx_daily_visitors_within_bound(spark, sf001):
    timed = weblog.timed_log_lines(spark, sf001)
    exact = dict(timed.groupBy(weblog.utc_day(F.col("secs")).alias("day"))
                 .agg(F.count_distinct("ip_address")).collect())
    got = dict(weblog.approx_daily_visitors(spark, sf001).collect())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.03 * n


def test_order_value_quantiles_rank_bound(spark, sf001):
    values = retail.order_values(spark, sf001)
    result = retail.approx_order_value_quantiles(spark, sf001).collect()
    by_status = defaultdict(list)
    for r in values.collect():
        by_status[r.order_status].append(r.value)
    for row in result:
        group = sorted(by_status[row.order_status])
        assert row.n_orders == len(group)
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            import math
            target = math.ceil(q * len(group))
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(group))


def test_frequent_pairs_exact_when_large_orders_are_pruned(spark, sf001):
    import oracle
    for small_basket in (1, 2, 3, 64):
        got = retail.frequent_product_pairs(spark, sf001, small_basket=small_basket)
        oracle.assert_same(got, sf001, retail.FREQUENT_PRODUCT_PAIRS_SQL, ordered=True)


def brute_sessions(rows, gap):
    by_key = defaultdict(list)
    for key, secs, order in rows:
        by_key[key].append((secs, order))
    out = set()
    for key, events in by_key.items():
        events.sort()
        start = last = events[0][0]
        count = 0
        for secs, _ in events:
            if count and secs - last > gap:
                out.add((key, start, last, count))
                start, count = secs, 0
            last = secs
            count += 1
        out.add((key, start, last, count))
    return out


def test_sessions_stitch_across_buckets(spark):
    from millrace.operators.sessions import sessionize
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rng.randrange(20)}"
        rows.append((key, rng.randrange(0, 400_000), i))
    # A run of events every 20 minutes for two days: one session over many buckets.
    rows += [("steady", 1_000_000 + 1200 * j, 10_000 + j) for j in range(150)]
    df = spark.createDataFrame(rows, "k string, secs bigint, line_id bigint")
    for bucket in (60, 3600, 86_400):
        got = {tuple(r) for r in sessionize(df, "k", "secs", gap=1800,
                                            bucket_seconds=bucket).collect()}
        assert got == brute_sessions(rows, 1800)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_costar_counts_against_brute_force(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    pairs = [tuple(r) for r in graph.actor_memberships(spark, sf001).distinct().collect()]
    by_movie = defaultdict(set)
    for actor, movie in pairs:
        by_movie[movie].add(actor)
    costars = defaultdict(set)
    for actors in by_movie.values():
        for a in actors:
            costars[a] |= actors
    exact = {a: len(s) - 1 for a, s in costars.items()}
    got = dict(graph.actor_costar_counts(spark, sf001).collect())
    assert set(got) == set(exact)
    for actor, n in exact.items():
        assert abs(got[actor] - n) <= max(1, 0.05 * n)


def test_a_cast_is_sent_once_to_each_block_of_actors(spark):
    members = [(f"a{i}", "large") for i in range(900)] + [("a1", "small"), ("b", "small")]
    sent = graph.casts_by_block(spark.createDataFrame(members, "actor string, movie string"), 4).select(
        "block", "actors", F.hll_sketch_estimate("cast").alias("n")).collect()
    large = [r for r in sent if r.n > 2]
    assert sorted(r.block for r in large) == [0, 1, 2, 3]
    assert sorted(a for r in large for a in r.actors) == sorted(f"a{i}" for i in range(900))
    assert sorted(a for r in sent if r.n == 2 for a in r.actors) == ["a1", "b"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_order_dates_against_brute_force(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    import bisect
    import datetime as dt
    import math
    rows = retail.orders(spark, sf001, "order_date").filter(
        F.col("order_date").isNotNull()).collect()
    days = {r.order_id: (dt.date(1970, 1, 1) + dt.timedelta(days=r.order_date // 86_400_000))
            for r in rows}
    ids = sorted(days)
    expected = {}
    for oid in ids:
        lo, hi = bisect.bisect_left(ids, oid - 50), bisect.bisect_right(ids, oid + 50)
        near = sorted(days[i].toordinal() for i in ids[lo:hi] if i != oid)
        if not near:
            continue
        median = near[math.ceil(0.5 * len(near)) - 1]
        early = median - days[oid].toordinal()
        if early >= 7:
            expected[oid] = early
    got = {r.order_id: r.days_early for r in retail.late_order_dates(spark, sf001).collect()}
    assert got == expected and got


def exact_rank(pairs, damping=0.85):
    """Scores of both sides by a direct solver."""
    nodes = sorted({("l", a) for a, _ in pairs} | {("r", b) for _, b in pairs})
    number = {node: i for i, node in enumerate(nodes)}
    passes = np.zeros((len(nodes), len(nodes)))
    for a, b in set(pairs):
        passes[number["l", a], number["r", b]] = passes[number["r", b], number["l", a]] = 1
    n_links = passes.sum(0)
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * passes / n_links, np.full(len(nodes), (1 - damping) / len(nodes)))
    return {node: (n_links[i], scores[i]) for node, i in number.items()}


@pytest.mark.parametrize("shape", ["mixed", "chain", "star"])
def test_rank_equals_a_direct_solver(spark, shape):
    rnd = random.Random(4)
    pairs = {"mixed": [(f"a{int(rnd.paretovariate(1)) % 90}", f"a{rnd.randrange(60)}") for _ in range(500)] + [("", "")],
             "chain": [(f"a{i + d}", f"m{i}") for i in range(60) for d in (0, 1)],
             "star": [(f"a{i}", "hot") for i in range(300)] + [("a0", "cold"), ("b", "lone")]}[shape]
    left, right = two_sided_rank(spark.createDataFrame(pairs + pairs[:9], "actor string, movie string"), "actor", "movie")
    found = {("l", r[0]): r[1:] for r in left.collect()} | {("r", r[0]): r[1:] for r in right.collect()}
    exact = exact_rank(pairs)
    assert found.keys() == exact.keys()
    for node, (n_links, score) in exact.items():
        assert found[node][0] == n_links and found[node][1] == pytest.approx(score, rel=0.002)
    assert sum(score for _, score in found.values()) == pytest.approx(1, abs=0.002)


def test_rank_of_film_credits(spark, sf0001):
    pairs = [tuple(r) for r in graph.actor_memberships(spark, sf0001).collect()]
    exact = exact_rank(pairs)
    rows = graph.film_graph_rank(spark, sf0001).collect()
    assert len(rows) == len(exact)
    for row in rows:
        assert row.score == pytest.approx(exact["l" if row.kind == "actor" else "r", row.name][1], rel=0.01)


def test_rank_of_no_links(spark):
    left, right = two_sided_rank(spark.createDataFrame([], "a string, b string"), "a", "b")
    assert left.count() == right.count() == 0
