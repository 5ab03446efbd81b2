"""Property tests of the keyed upsert on generated tables: idempotent, keys
stay unique, counts add up, and the result does not depend on partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.dedupe import key_profile
from strata.operators.upsert import merge_counts, merged

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "A"]))
ROW = st.tuples(KEYS, st.integers(0, 3), st.integers(-5, 5))
SCHEMA = "k1 string, k2 int, v int"


def unique_rows(rows):
    seen, out = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            out.append(r)
    return out


def collect(df):
    return sorted(df.collect(), key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(ROW, max_size=8), source=st.lists(ROW, max_size=8), parts=st.integers(1, 4))
def test_upsert_laws(spark, target, source, parts):
    target, source = unique_rows(target), unique_rows(source)
    t = spark.createDataFrame(target, SCHEMA).repartition(parts)
    s = spark.createDataFrame(source, SCHEMA)
    once = merged(t, s, ["k1", "k2"], null_safe=True)
    twice = merged(once, s, ["k1", "k2"], null_safe=True)
    assert collect(once) == collect(twice)
    rows, most = key_profile(once, ["k1", "k2"])
    assert most <= 1
    counts = merge_counts(len(source), len(target), rows)
    keys_before = {(r[0], r[1]) for r in target}
    assert counts.rows_inserted == len([r for r in source if (r[0], r[1]) not in keys_before])
    assert counts.rows_inserted + counts.rows_updated == len(source)
    single = merged(spark.createDataFrame(target, SCHEMA).coalesce(1), s, ["k1", "k2"], null_safe=True)
    assert collect(single) == collect(once)
    expected = {(r[0], r[1]): r for r in target}
    expected.update({(r[0], r[1]): r for r in source})
    assert sorted(map(tuple, collect(once)), key=str) == sorted(expected.values(), key=str)
