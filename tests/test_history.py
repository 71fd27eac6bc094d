"""Change capture: the listed cases and a property test against a brute force."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.operators.history import latest_per_key, scd2_versions

SCHEMA = "k string, seq int, tie int, v string"


def versions(spark, events):
    df = spark.createDataFrame(events, SCHEMA)
    out = scd2_versions(df, ["k"], "seq", ["v"], ["v"], keep=["k", "v"])
    return sorted(((r["k"], r["v"], r["__START_AT"], r["__END_AT"]) for r in out.collect()),
                  key=lambda r: (r[0] or "", r[2]))


def current(spark, events):
    df = spark.createDataFrame(events, SCHEMA)
    out = latest_per_key(df, ["k"], [F.col("seq").desc(), F.col("tie").desc()])
    return {r["k"]: r["v"] for r in out.collect()}


CASES = [
    ("change", [("a", 1, 0, "A"), ("a", 2, 0, "B")], "B", [("A", 1, 2), ("B", 2, None)]),
    ("no change", [("a", 1, 0, "A"), ("a", 2, 0, "A")], "A", [("A", 1, None)]),
    ("reversion", [("a", 1, 0, "A"), ("a", 2, 0, "B"), ("a", 3, 0, "A")], "A",
     [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]),
    ("late event", [("a", 2, 0, "B"), ("a", 1, 0, "A")], "B", [("A", 1, 2), ("B", 2, None)]),
    ("late event splits a run", [("a", 1, 0, "A"), ("a", 3, 0, "A"), ("a", 2, 0, "B")], "A",
     [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]),
    ("tie", [("a", 1, 0, "A"), ("a", 1, 1, "B")], "B", [("B", 1, None)]),
    ("null key", [(None, 1, 0, "A"), (None, 2, 0, "B")], "B", [("A", 1, 2), ("B", 2, None)]),
    ("replay", [("a", 1, 0, "A"), ("a", 2, 0, "B"), ("a", 2, 0, "B")], "B",
     [("A", 1, 2), ("B", 2, None)]),
]


@pytest.mark.parametrize("name,events,latest,expected", CASES, ids=[c[0] for c in CASES])
def test_change_capture_cases(spark, name, events, latest, expected):
    key = events[0][0]
    assert current(spark, events)[key] == latest
    assert versions(spark, events) == [(key, v, s, e) for v, s, e in expected]


def brute_force(events):
    """The type 2 definition, spelled out in plain Python."""
    out = []
    for key in {e[0] for e in events}:
        mine = [e for e in events if e[0] == key]
        survivors = []
        for seq in sorted({e[1] for e in mine}):
            same = [e[3] for e in mine if e[1] == seq]
            survivors.append((seq, max(same, key=lambda v: (v is not None, v or ""))))
        opened = [s for i, s in enumerate(survivors) if i == 0 or s[1] != survivors[i - 1][1]]
        for i, (seq, v) in enumerate(opened):
            end = opened[i + 1][0] if i + 1 < len(opened) else None
            out.append((key, v, seq, end))
    return sorted(out, key=lambda r: (r[0] or "", r[2]))


events_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(1, 6), st.just(0),
              st.sampled_from(["A", "B", "b", None])),
    min_size=1, max_size=25)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy)
def test_versions_match_definition_and_ignore_delivery_order(spark, events):
    got = sorted(versions(spark, events), key=lambda r: (r[0] or "", r[2]))
    assert got == brute_force(events)
    assert sorted(versions(spark, list(reversed(events))), key=lambda r: (r[0] or "", r[2])) == got
    for key in {e[0] for e in events}:
        mine = sorted((r for r in got if r[0] == key), key=lambda r: r[2])
        assert sum(1 for r in mine if r[3] is None) == 1
        assert all(a[3] == b[2] for a, b in zip(mine, mine[1:]))
        assert all(a[1] != b[1] for a, b in zip(mine, mine[1:]))


def test_latest_per_key_ignores_physical_order(spark):
    rows = [("x", 1, 0, "A"), ("x", 1, 0, "C"), ("x", 1, 0, "B")]
    first = current(spark, rows)
    assert first == current(spark, list(reversed(rows))) == {"x": "C"}


def test_latest_rows_shuffle_no_column_behind_the_needed_ones(spark, small_dir, odd_dir):
    from salesmart.jobs import batch
    plan = lambda *columns: batch.current_lines(spark, small_dir, *columns)._jdf.queryExecution().executedPlan().toString()
    assert "promotion" in plan() and "promotion" in plan("promotion-ids")
    assert "promotion" not in plan("SKU", "Qty", "Year") and "B2B" not in plan("SKU", "Qty", "Year")
    for columns in [("SKU", "Qty", "Year"), ("promotion-ids", "file_id"), ("ingestion_timestamp", "index")]:
        whole = batch.current_lines(spark, odd_dir).select(*[F.col(f"`{c}`") for c in columns])
        narrow = batch.current_lines(spark, odd_dir, *columns)
        assert narrow.exceptAll(whole).isEmpty() and whole.exceptAll(narrow).isEmpty()
