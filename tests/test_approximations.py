"""Sketches, sampling and components against brute force or their laws."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import batch
from salesmart.operators.graph import connected_components
from salesmart.operators.sampling import bernoulli_sample
from salesmart.operators.sketches import heavy_hitters
from salesmart.plans import analytics


def test_heavy_hitters_against_exact_counts(spark):
    rng = random.Random(7)
    # A hot item on a third of the rows, a few warm ones and a long tail.
    items = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(150)] + \
            [f"tail{rng.randrange(4000)}" for _ in range(5250)] + [None] * 20
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "sku string").repartition(6)
    n = len(items)
    exact = Counter(items)
    got = {r["item"]: r["est"] for r in heavy_hitters(df, F.col("sku"), 0.01, 0.001).collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert exact[item] - 0.001 * n <= est <= exact[item]


def test_heavy_hitter_skus_on_real_lines(spark, small_dir):
    lines = batch.current_lines(spark, small_dir)
    n = lines.count()
    exact = {r["SKU"]: r["count"] for r in lines.groupBy("SKU").count().collect()}
    got = {r["SKU"]: r["est_lines"] for r in batch.heavy_hitter_skus(spark, small_dir).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.005 * n and abs(exact[s] - e) <= 0.001 * n for s, e in got.items())


def test_approx_distinct_within_five_percent(spark, odd_dir):
    exact = {r["Date"]: r["orders"] for r in batch.distinct_orders_per_day(spark, odd_dir).collect()}
    for r in batch.approx_distinct_orders_per_day(spark, odd_dir).collect():
        assert abs(r["est_orders"] - exact[r["Date"]]) <= 0.05 * exact[r["Date"]]
    lines = batch.current_lines(spark, odd_dir).where(F.col("`ship-state`").isNotNull())
    skus = {r[0]: r[1] for r in lines.groupBy("`ship-state`").agg(F.count_distinct("SKU")).collect()}
    for r in batch.approx_distinct_skus_per_state(spark, odd_dir).collect():
        assert abs(r["est_skus"] - skus[r["state"]]) <= 0.05 * skus[r["state"]]


def test_percentiles_obey_rank_law(spark, odd_dir):
    lines = batch.current_lines(spark, odd_dir).where(F.col("Category").isNotNull())
    values = {}
    for r in lines.select("Category", "Amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in batch.amount_percentiles_by_category(spark, odd_dir).collect():
        v = sorted(values[r["Category"]])
        n = len(v)
        assert r["n"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            target = math.ceil(p * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_exact_median_is_rank_ceil_half(spark, odd_dir):
    lines = batch.current_lines(spark, odd_dir).where(F.col("Category").isNotNull())
    values = {}
    for r in lines.select("Category", "Amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in batch.exact_median_amount_by_category(spark, odd_dir).collect():
        v = sorted(values[r["Category"]])
        assert r["median_amount"] == v[math.ceil(len(v) / 2) - 1]


def test_sample_law_per_stratum(spark):
    rows = [(i, "big" if i % 10 else ("small" if i % 20 else None)) for i in range(40000)]
    df = spark.createDataFrame(rows, "id long, stratum string")
    sample = bernoulli_sample(df, 0.01, 5)
    again = bernoulli_sample(df, 0.01, 5)
    assert sorted(sample.collect()) == sorted(again.collect())
    sizes = Counter(r["stratum"] for r in df.collect())
    kept = Counter(r["stratum"] for r in sample.collect())
    for stratum, n in sizes.items():
        assert abs(kept[stratum] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.subtract(df).count() == 0


def _components_by_search(vertices, edges):
    graph = {v: set() for v in vertices}
    for a, b in edges:
        graph[a].add(b)
        graph[b].add(a)
    label = {}
    for v in sorted(vertices):
        if v in label:
            continue
        stack, seen = [v], {v}
        while stack:
            x = stack.pop()
            for y in graph[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            label[x] = min(seen)
    return label


def test_components_match_graph_search(spark):
    rng = random.Random(3)
    vertices = [f"v{i:03d}" for i in range(300)]
    # a long chain, a hub with many spokes and random edges
    edges = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(100, 160)]
    edges += [("v200", f"v{i:03d}") for i in range(201, 260)]
    edges += [(rng.choice(vertices), rng.choice(vertices)) for _ in range(40)]
    v = spark.createDataFrame([(x,) for x in vertices], "v string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["v"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == _components_by_search(vertices, edges)


def test_style_bundles_cover_every_style(spark, small_dir):
    out = batch.style_bundle_components(spark, small_dir).collect()
    styles = batch.current_lines(spark, small_dir).where(F.col("Style").isNotNull()) \
                  .select("Style").distinct().count()
    assert len(out) == styles == len({r["Style"] for r in out})
    sizes = Counter(r["component"] for r in out)
    assert all(sizes[r["component"]] == r["size"] and r["component"] <= r["Style"] for r in out)


def test_basket_pairs_support(spark, small_dir):
    lines = batch.current_lines(spark, small_dir)
    baskets = {}
    for r in lines.select("Order_ID", "SKU").collect():
        if r[0] != "UNKNOWN_ORDER_ID" and r[1] != "UNKNOWN_SKU":
            baskets.setdefault(r[0], set()).add(r[1])
    counts = Counter((a, b) for s in baskets.values() for a in s for b in s if a < b)
    expected = {p: c for p, c in counts.items() if c >= 3}
    got = {(r["sku_a"], r["sku_b"]): r["orders"] for r in analytics.basket_pairs(lines).collect()}
    assert got == expected


@pytest.mark.parametrize("coalesce", ["true", "false"])  # one range, and several for the hot category
def test_exact_median_with_a_hot_category_and_tiny_ones(spark, coalesce):
    rng = random.Random(11)
    rows = [("hot", round(rng.uniform(-50, 5000), 2)) for _ in range(30000)]
    rows += [("one", 7.0), ("two", 3.0), ("two", 1.0), ("ties", 2.0), ("ties", 2.0), ("ties", 9.0)]
    df = spark.createDataFrame(rows, "Category string, Amount double")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        got = {r["Category"]: (r["n"], r["median_amount"])
               for r in analytics.exact_median_amount_by_category(df).collect()}
    finally:
        spark.conf.set(setting, before)
    for cat in {c for c, _ in rows}:
        v = sorted(a for c, a in rows if c == cat)
        assert got[cat] == (len(v), v[math.ceil(len(v) / 2) - 1])


def test_status_transitions_of_a_line_with_many_deliveries(spark):
    from collections import Counter as C
    import datetime as dt

    from salesmart.plans.line_history import status_transition_counts
    rng = random.Random(5)
    base = dt.datetime(2022, 1, 1)
    statuses = ["Shipped", "Pending", None, "Cancelled"]
    rows = []
    for i in range(4000):
        line = 7 if i < 3000 else rng.randrange(100, 140)
        rows.append((line, rng.choice(statuses), base + dt.timedelta(hours=rng.randrange(500)),
                     rng.randrange(1, 4)))
    df = spark.createDataFrame(rows, "index long, Status string, ingestion_timestamp timestamp, "
                                     "file_id long").distinct()
    got = {(r[0], r[1]): r[2] for r in status_transition_counts(df).collect()}
    expected = C()
    distinct_rows = sorted(set(rows), key=lambda r: (r[0], r[2], r[3], (r[1] is not None, r[1] or "")))
    for a, b in zip(distinct_rows, distinct_rows[1:]):
        if a[0] == b[0] and a[1] != b[1]:
            expected[(a[1], b[1])] += 1
    assert got == dict(expected)
