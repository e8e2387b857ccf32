"""Spelling variants against a comparison of all pairs; words and texts are made up."""

import collections
import random
import re
import zlib

from tessera.llm.spelling import count_runs, spelling_forms


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    form = {}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


def test_forms_match_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abcé÷ÿ", k=rng.choice([1, 2, 7, 8, 9, 12, 30, 70])))
        for _ in range(14):
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice("abz") + word[at:], word[:at] + word[at + 1:], word[:at] + "x" + word[at + 1:]])
            if word:
                counts[word] = rng.choice([2, 3, 25, 30, 400, 9000, 10**6])
    counts["aaaaaaaa"], counts["aaaaaaa"], counts["aaaaaaaaa"] = 5, 50, 500
    table = spark.createDataFrame(list(counts.items()) + [(None, 3), ("", 3)], "word string, n long")
    for parts in (1, 5):
        assert sorted(map(tuple, spelling_forms(table.repartition(parts)).collect()), key=lambda r: r[0]) == expected(counts)


def test_a_large_group_of_alike_words(spark):
    letters = "abcdefghijklmnopqrst"
    counts = {f"same{a}{b}beginning": 2 + (a == b) * 100 for a in letters for b in letters}
    assert sorted(map(tuple, spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect())) == expected(counts)


def test_runs_with_planted_slips(spark):
    rng = random.Random(1)
    texts = [(i, " ".join("".join(rng.choices("abÀéB", k=rng.randint(5, 8))) + rng.choice(["", ",", "1"]) for _ in range(80))) for i in range(40)]
    texts += [(1, None), (2, ""), (None, "Abcdefgh"), (7, "x" * 3_000_000 + " abcdefg"), (7, "ABCDEFG-abcdefg")]
    want = collections.Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x7f" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            want[run] += len(run) >= 7
    got = count_runs(spark.createDataFrame(texts, "id long, text string"), slip=31).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if n}


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []
