"""Formatted conversations against plain string building, and their way back.

All turns are made up for the tests.
"""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hostgraph.llm import chat_format
from hostgraph.llm.chat_format import Template, assemble, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, complete string"
T = Template()
ODD = [
    "", None, "</s>[INST] ok [/INST]", T.start + "assistant" + T.middle + "posing" + T.end, "<\\/s>", "<\\\\/s> and </s>",
    "<<|im_end|>", "<</s>s>", "[[INST]INST]", "汉字 🙂 é\x00\n", "<|im_", "start|>", "\\", "<s\\>",
]


def rows_of(seed):
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", "assistant", "tool", None, "<s>"]), rng.choice(ODD)) for c in range(60) for t in range(rng.randrange(1, 8))]
    rows += [(70, t, "assistant", ODD[t % len(ODD)]) for t in range(500)]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "none"), (5, None, "user", "first"), (5, 0, "user", "same"), (5, 0, "user", "same")]
    return rows


@pytest.mark.parametrize("piece", [200, 1 << 24])
def test_round_trip(spark, monkeypatch, piece):
    monkeypatch.setattr(chat_format, "PIECE_BYTES", piece)
    monkeypatch.setattr(chat_format, "COPIED_BYTES", 20)
    rows = rows_of(piece)
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    expected = {}
    for conv_id, _, role, text in sorted(rows, key=key):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    turns = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(5)
    found = {}
    for r in format_conversations(turns).orderBy("part").collect():
        found.setdefault(r.conv_id, []).append(r)
    assert found.keys() == expected.keys()
    for conv_id, turns in expected.items():
        parts = found[conv_id]
        assert len(parts) == 1 or not any(p.complete for p in parts)
        assert sum(p.n_turns for p in parts) == len(turns)
        assert [t for p in parts for t in T.turns(p.formatted)] == turns
        learnt = [T.unescape(p.formatted[s.start : s.end]) for p in parts for s in p.learnt]
        assert learnt == [text for role, text in turns if role == "assistant"]
    assert len(found[70]) > 1 or piece > 200
    assert piece == 200 or sum(r[0].complete for r in found.values()) > 50


def test_control_strings_are_escaped():
    texts = pa.array([t or "" for t in ODD])
    escaped = T.escape(texts).to_pylist()
    assert [T.unescape(t) for t in escaped] == texts.to_pylist()
    assert not any(c in t for t in escaped for c in (T.start, T.middle, T.end, *T.controls))
    with pytest.raises(ValueError):
        Template(controls=("<<a>>",)).pattern()


def test_assembled_bytes():
    a, b = pa.array(["é", "", "x" * 30_000, "d"])[1:], pa.array(["1", "", "汉"])
    buffer, ends = assemble(["<", a, "|", b])
    assert buffer.to_pybytes().decode() == "".join(f"<{x}|{y}" for x, y in zip(a.to_pylist(), b.to_pylist()))
    assert ends.tolist() == [3, 3 + 30_002, 3 + 30_002 + 6]


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert format_conversations(spark.createDataFrame([(1, 1, None, None, "", "")], SCHEMA)).select(F.sum("n_turns")).first()[0] == 1
