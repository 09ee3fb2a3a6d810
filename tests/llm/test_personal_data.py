"""Personal data against the plain patterns.  All names, numbers and addresses are made up."""

import random
import re

from hostgraph.llm.personal_data import find_personal_data, find_values, passes_luhn, remove_personal_data

SCHEMA = "doc_id long, text string, key string, spans string, n_chars long"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_values(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in re.findall("[0-9]", m[0])]
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *m.span()


def test_values_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "é", "@", "b.c", "@", ".", "-", " ", "+", "_", "1", "25", "256", "007", "(", "4111 1111 1111 1111"]
    parts += ["x@y.org", "10.0.0.1", "+1 (555) 010-9999", "٣"]
    found = 0
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert find_values(text) == list(plain_values(text)), text
        found += len(find_values(text))
    assert found > 10000
    assert passes_luhn([int(c) for c in "4111111111111111"]) and not passes_luhn([int(c) for c in "4111111111111112"])


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "a@" * 500_000, "1." * 500_000, "+1" * 500_000):
        find_values(text)


def corpus(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join(rng.choices([f"{a}{b}" for a in "bdfgk" for b in "aeiou"], k=n))
    texts = [f"{filler(30)} Zorvath 77123 +1 555 010 7788 {filler(30)}" for _ in range(6)]
    texts += [filler(60) for _ in range(50)] + ["write to one@example.org now"] * 5 + [None, "", "Zorvath"]
    rows = [(i, t, "own", "own", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "10.0.0.1", None, None, 1), rows[0]], SCHEMA).repartition(4), texts


def test_words_that_reveal_a_value(spark):
    docs, texts = corpus(spark)
    found = find_personal_data(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = "10.0.0.1" if r.doc_id is None else texts[r.doc_id] or ""
        assert [tuple(s) for s in r.spans] == list(plain_values(text))
        revealing = [w for w in ("Zorvath", "77123") if w in text]
        assert [text[s.start : s.end] for s in r.terms] == revealing


def test_sanitised_texts(spark):
    docs, texts = corpus(spark)
    cleaned = remove_personal_data(docs)
    assert cleaned.columns == docs.columns
    rows = cleaned.collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert (r.text, r.n_chars) == ("<ip>", 1)
        else:
            text = texts[r.doc_id]
            expected = text and text.replace("77123 +1 555 010 7788", "<number> <phone>").replace("Zorvath", "")
            assert r.text == (expected and expected.replace("one@example.org", "<email>"))


def test_revealing_words_are_removed_everywhere(spark):
    docs, texts = corpus(spark)
    far = f"zorvath {texts[10]} {texts[11]} Zorvath, zorvath@example.org Zorvaths +1 555 010 7788"
    alone = f"{texts[12]} ZORVATH {texts[13]}"
    more = spark.createDataFrame([(100, far, None, None, None), (101, alone, None, None, None)], SCHEMA)
    rows = {r.doc_id: r.text for r in remove_personal_data(docs.union(more)).collect()}
    assert rows[100] == f" {texts[10]} {texts[11]} , <email> Zorvaths <phone>"
    assert rows[101] == f"{texts[12]}  {texts[13]}"


def test_repeated_signature_in_different_texts(spark):
    _, texts = corpus(spark)
    signature = "Yours, Quillane Brax, office@example.org"
    rows = [(i, f"{t} {signature}", None, None, None) for i, t in enumerate(texts[10:20])]
    copies = [(i, "Only Copied: copy@example.org", None, None, None) for i in range(100, 110)]
    found = remove_personal_data(spark.createDataFrame(rows + copies, SCHEMA)).collect()
    for r in found:
        expected = "Only Copied: <email>" if r.doc_id >= 100 else f"{texts[10 + r.doc_id]} ,  , <email>"
        assert r.text == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_personal_data(docs).collect() == remove_personal_data(docs).collect() == []
