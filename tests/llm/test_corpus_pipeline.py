"""The stages of the corpus pipeline on rows made up for the test."""

import random
from array import array

import pytest

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and with that house water", "de": "der und nicht über schön Straße wir"}


@pytest.fixture()
def documents(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choices(WORDS[lang].split(), k=rng.randrange(30, 90)))
        rows.append((i, text, lang if i % 5 else None, rng.choice(["a", "b", None]), len(text)))
    rows += [(1000 + i, rows[7][1], "de", "a", rows[7][4]) for i in range(20)]
    rows += [(2000, "10.0.0.1 " + rows[9][1][::-1], "de", "b", 0), rows[3], (None, None, None, None, None)]
    rows += [(3000, "123 456", "en", "a", 7), (3001, "", "en", "a", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_take_effect(spark, documents, scratch_dir):
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.dtypes == documents.dtypes
        path = f"{scratch_dir}/{len(kept)}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(docs.collect())
    known, single, clean, mixed = kept
    assert {r.doc_id for r in known} == {*range(300), *range(1000, 1020), 2000}
    assert len(known) == 322 and all(r.lang == ("en", "de")[r.doc_id % 2] for r in known if r.doc_id < 300)
    texts = [r.text for r in single]
    assert len(texts) == len(set(texts)) and len({*texts} & {r.text for r in known}) > 290
    assert not any("10.0.0.1" in r.text for r in clean) and len(clean) == len(single)
    assert all(r.n_chars == len(r.text) for r in clean)
    assert {r.text for r in mixed} <= {r.text for r in clean}
    pieces = run(spark, scratch_dir).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in mixed}
    assert sum(len(p.ids) // 4 for p in pieces if p.start == 0) > len(mixed)
    assert sum(array("I", p.ids).count(1) for p in pieces) == len(mixed)


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert run(spark, scratch_dir).collect() == []
