"""Quality rules, classifier, token counts and vector search on small made-up rows."""

import collections
import os
import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tessera.llm import quality_classifier, quality_rules, token_counts, vector_search


def test_rule_counts(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [(1, f"{line}\n{line}\né $#"), (2, None), (3, ""), (4, " \t\n"), (5, " ".join(f"w{i}" for i in range(30))), (5, "x"), (None, "a")]
    rows = quality_rules.judge_documents(spark.createDataFrame([(i, t, 7, 8) for i, t in texts], "doc_id long, text string, n_words int, _facts int"),
                                         spark.createDataFrame([(5,)], "doc_id long")).collect()
    assert all(r._facts == 8 for r in rows)
    facts = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) for r in rows]
    assert facts[0] == (1, 22, 81, 2, 1, 20, True, False)
    assert facts[1:4] == [(i, 0, 0, 0, 0, 0, True, False) for i in (2, 3, 4)]
    assert facts[4][-2:] == (False, True) and len(facts) == 7


def test_classifier_learns_and_scores_every_row(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "is", "of"], k=60)) + "." for _ in range(150)]
    bad = [" ".join(rng.choices(["$$$", "BUY", "###", "|", "NOW!!"], k=60)) for _ in range(150)]
    texts = list(enumerate(good + bad)) + [(900, None), (901, ""), (None, good[0]), (0, good[0])]
    marks = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rows = quality_classifier.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), marks, F.col("doc_id") % 3 != 1).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [r for r in rows if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 3 == 1]
    assert np.mean([r.predicted == (r.doc_id < 150) for r in unseen]) > 0.95


def test_pipeline_classifier_learns_from_texts_dropped_before(spark, scratch_dir):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "is", "of"], k=60)) + "." for _ in range(200)]
    bad = [" ".join(rng.choices(["$$$", "BUY", "###", "|", "NOW!!"], k=60)) for _ in range(200)]
    raw = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    folder = f"{scratch_dir}/classifier-stage"
    raw.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(350)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    left = raw.where("doc_id < 200 or doc_id >= 350")
    kept = {r.doc_id for r in corpus_pipeline.apply_quality_classifier(spark, left, folder).collect()}
    assert len([i for i in kept if i < 200]) >= 190 and len([i for i in kept if i >= 350]) <= 2


def test_token_counts_match_greedy_search():
    rng = random.Random(6)
    piece = lambda: "".join(rng.choices("abé", k=rng.randint(1, 4))).encode()
    for _ in range(30):
        first, later = {piece() for _ in range(9)}, {piece() for _ in range(9)}
        tried = ["".join(rng.choices("abé", k=rng.randint(1, 12))).encode() for _ in range(100)]

        def greedy(word):
            at = count = 0
            while at < len(word):
                at = next((e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)), None)
                if at is None:
                    return 1
                count += 1
            return count

        ends = np.cumsum([len(w) for w in tried])
        data = np.frombuffer(b"".join(tried), np.uint8)
        got = token_counts.LongestMatch(first, later).count(data, ends - [len(w) for w in tried], ends)
        assert got.tolist() == [greedy(w) for w in tried]


def test_token_counts_of_words_without_a_marked_start(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    pieces = {model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}

    def greedy(word):
        rest, count = "▁" + word, 0
        while rest:
            size = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), None)
            if size is None:
                return 1
            rest, count = rest[size:], count + 1
        return count

    tried = ["2024", "3rd", "1", "ñandú", "ñ", "中文" * 90, "的人", "the", "hello2024", "a▁the", "▁", "\U0001F9FF"]
    rows = token_counts.count_tokens(spark.createDataFrame(list(enumerate(tried)), "doc_id long, text string"), file).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: greedy(w) for i, w in enumerate(tried)}
    assert greedy("2024") == 5 and greedy("中文" * 90) == 181


def test_token_counts_keep_rows(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = token_counts.count_tokens(spark.createDataFrame([(1, "the the"), (1, None), (None, "")], "doc_id long, text string"), model)
    assert [tuple(r) for r in rows.collect()] == [(1, 2, 2), (1, 0, 0), (None, 0, 0)]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.RandomState(2)
    found = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 24)))]
    odd = [(700, None), (701, [0.0] * 24), (702, [float("nan")] * 24), (703, [None] * 24), (704, [1.0]), (900, found[0][1]), (901, found[0][1])]
    rows = vector_search.nearest_vectors(spark.createDataFrame(found + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    usable = found + odd[-2:]
    x = np.array([v for _, v in usable])
    x /= np.linalg.norm(x, axis=1)[:, None]
    got = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        got[r.query_id].append(r.vec_id)
    hits = 0
    for at, (i, _) in enumerate(usable):
        if i % 50 == 0:
            near = sorted((-round(float(x[at] @ x[j]), 12), k) for j, (k, _) in enumerate(usable) if j != at)[:5]
            hits += len({k for _, k in near} & set(got[i]))
            assert len(got[i]) == 5
    assert hits >= 0.9 * 5 * len(got) and len(got) == 13
    assert got[0][:2] == [900, 901]


def test_few_or_no_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert vector_search.nearest_vectors(table([]), F.col("vec_id") % 50 == 0).collect() == []
    rows = vector_search.nearest_vectors(table([(0, [1.0, 0.0]), (1, [1.0, 1.0])]), F.col("vec_id") % 50 == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in rows] == [(0, 1, 1)]
