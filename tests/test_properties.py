"""Properties on generated inputs: brute-force agreement and partition independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.cleaning import dedupe_keep_last
from tessera.operators.ml.split import split_quotas, stratified_split
from tessera.operators.relational import assign_dense_ids, distinct_rows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)),
                                   st.sampled_from(["a", "A", "b", "á", None])),
                         min_size=1, max_size=40)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_keep_last_equals_brute_force(spark, rows, parts):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "o long, k long, v string").repartition(parts)
    expected = {}
    for o, k, v in data:
        expected[k] = (o, v)
    got = {r.k: (r.o, r.v) for r in dedupe_keep_last(df, ["k"], "o").collect()}
    assert got == expected


@SETTINGS
@given(rows=rows_strategy)
def test_distinct_then_ids_cover_one_to_n(spark, rows):
    df = spark.createDataFrame(rows, "k long, v string")
    distinct = distinct_rows(df, ["k", "v"])
    folded = {(k, None if v is None else v.lower().replace("á", "a")) for k, v in rows}
    assert distinct.count() == len(folded)
    ids = sorted(r.id for r in assign_dense_ids(distinct, "id", ["k", "v"], ["v"]).collect())
    assert ids == list(range(1, len(folded) + 1))


@SETTINGS
@given(negatives=st.integers(2, 60), positives=st.integers(2, 30), parts=st.integers(1, 4))
def test_split_is_exact_disjoint_and_complete(spark, negatives, positives, parts):
    data = [(i, 0) for i in range(negatives)] + [(10_000 + i, 1) for i in range(positives)]
    df = spark.createDataFrame(data, "id long, Class int").repartition(parts)
    split = {r.id: (r.Class, r.split) for r in stratified_split(df, "Class", "id").collect()}
    assert set(split) == {i for i, _ in data}
    quotas = split_quotas({0: negatives, 1: positives}, 0.2)
    for c in (0, 1):
        assert sum(1 for cls, s in split.values() if cls == c and s == "test") == quotas[c]
