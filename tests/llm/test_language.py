"""Language identification: held-out accuracy, gradients and odd texts."""

import random

import numpy as np

from hostgraph.llm.language import ByteNetwork, even_share, identify_languages, train_languages, windows_of

SCHEMA = "doc_id long, text string, lang string, score string"
PARTS = {"aa": ["th", "ing", "ed", "er"], "bb": ["sch", "ung", "ü", "ei"], "cc": ["ção", "os", "que", "é"]}


def made_up(rng, lang, n):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(0)
    langs = [rng.choice("abc") * 2 for _ in range(600)]
    rows = [(i, made_up(rng, lang, rng.randrange(3, 300)), lang, "own") for i, lang in enumerate(langs)]
    odd = [(1000, None, "aa", None), (1001, "", "bb", None), (1002, "12 ² _ !", "cc", None), (1003, "thing", None, None)]
    docs = spark.createDataFrame([*rows, *odd, (None, made_up(rng, "bb", 20_000), None, None)], SCHEMA)
    network = train_languages(docs.where("doc_id % 2 = 1"))
    found = {r.doc_id: r for r in identify_languages(docs, network).collect()}
    assert len(found) == docs.count()
    held_out = [i for i in range(0, 600, 2)]
    assert sum(found[i].lang_pred == langs[i] for i in held_out) >= 0.97 * len(held_out)
    assert all(found[i][1:] == ("und", 0.0) for i in (1000, 1001, 1002))
    assert found[1003].lang_pred == "aa" and found[None].lang_pred == "bb"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_rare_languages_are_taught(spark):
    rng = random.Random(1)
    langs = ["aa", "bb"] * 2000 + ["cc"] * 8
    rows = [(i, made_up(rng, lang, 100), lang, None) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA)
    network = train_languages(docs, sample=100)
    assert network.languages == ["aa", "bb", "cc"]
    new = spark.createDataFrame([(i, made_up(rng, "abc"[i % 3] * 2, 100), None, None) for i in range(90)], SCHEMA)
    assert all(r.lang_pred == "abc"[r.doc_id % 3] * 2 for r in identify_languages(new, network).collect())


def test_even_share():
    assert even_share([5], 100) == 5 and even_share([100, 3, 50], 43) == 20
    assert even_share([9, 9, 9], 2) == 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None, None)], SCHEMA)
    network = train_languages(docs)
    assert [tuple(r) for r in identify_languages(docs, network).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), network).collect() == []


def test_responses_equal_sliding_filters():
    network = ByteNetwork(["x", "y"])
    windows, counts = windows_of([b"abc" * 100, b""])
    pooled = network._pool(windows)
    assert counts.tolist() == [2, 1]
    table = network.weights[1]
    for row, window in zip(pooled, windows):
        plain = [sum(table[i, window[p + i]] for i in range(3)) for p in range(len(window) - 2)]
        assert np.allclose(row[16:32], np.max(plain, axis=0), atol=1e-5)
