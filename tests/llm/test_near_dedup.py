"""Near-duplicate groups against a comparison of all pairs; texts are made up."""

import random

from tessera.llm.near_dedup import drop_near_duplicates, near_duplicates


def expected(rows, size, percent=80):
    words = [(t or "").encode().lower().split() for _, t in rows]
    sets = [{tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set()) for w in words]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted(((rows[i][0], len(sets[i]), low[g]) for i, g in enumerate(group)), key=str), len(set(group))


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    base = [rng.choice("abcdefghijklmnopqrstuvwxyz") * 2 + str(rng.randint(0, 99)) for _ in range(60)]
    rows = [(1000 + i, " ".join(w if rng.random() > 0.05 else "x%d" % rng.randint(0, 999) for w in base)) for i in range(120)]
    rows += [(i, " ".join(rng.choices(base, k=30))) for i in range(40)]
    rows += [(500, None), (501, ""), (502, " \n"), (503, "one"), (504, "ONE"), (None, "one"), (505, "É a"), (506, "é a"),
             (507, rows[0][1]), (507, rows[0][1]), (None, "only null"), (None, "only null")]
    table = spark.createDataFrame([(i, t, "x", 1, None, 2, "y") for i, t in rows], "doc_id long, text string, node string, _id int, "
                                  "_key string, _copies int, _text_key string")
    for size in (2, 5):
        groups, count = expected(rows, size)
        assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(table, size=size).collect()), key=str) == groups
        kept = drop_near_duplicates(table, size=size)
        assert kept.columns == table.columns and kept.count() == count


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
