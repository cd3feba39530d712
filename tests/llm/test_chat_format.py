from __future__ import annotations

import json

from hypothesis import given, strategies as st

from sessionlens.llm.chat_format import CONTROL, escape, format_chats, parse, read_chats, render, unescape

# Made up: texts full of markers and of what looks like their escaped forms.
texts = st.lists(st.sampled_from([*CONTROL, "\\", "<", "|im_end|>", "<\\|im_end|>", "\n", "a", "é😀", "[", "INST]"])).map("".join)


@given(texts)
def test_escaping_is_reversible_and_leaves_no_marker(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb\\", "<s>"]), texts)))
def test_reading_back_gives_the_turns(turns):
    formatted, spans = render(turns)
    assert parse(formatted) == turns
    assert [unescape(formatted[s["start"]:s["end"]]) for s in spans] == [t for r, t in turns if r == "assistant"]


def test_layouts(spark):
    said = [("user", "Hi"), ("assistant", "Hello")]  # made-up chats
    records = [
        ({"messages": [{"role": r, "content": t} for r, t in said], "id": 3}, said),
        ({"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]}, said),
        ({"instruction": "Hi", "input": "", "output": "Hello"}, said),
        ({"instruction": "Hi", "input": "there", "output": None}, [("user", "Hi\n\nthere"), ("assistant", "")]),
        ({"system": "Be kind", "prompt": "Hi", "completion": "Hello"}, [("system", "Be kind"), *said]),
        ({"messages": []}, []),
        ({"text": "no chat"}, None)]
    rows = [(i, json.dumps(r), "x") for i, (r, _) in enumerate(records)] + [(90, None, "x"), (91, "{broken", "x"), (92, "[1]", None)]
    df = spark.createDataFrame(rows, "id long, record string, layout string")
    got = {r.source.id: r for r in read_chats(format_chats(df)).collect()}
    assert len(got) == len(rows)
    for i, (_, turns) in enumerate(records):
        assert (got[i].layout is None) == (turns is None)
        assert [tuple(t) for t in got[i].turns] == (turns or [])
    assert all(got[i].formatted is None and got[i].loss_text == "" for i in (6, 90, 91, 92))
    assert format_chats(df.limit(0)).count() == 0


def test_odd_records_keep_their_row(spark):
    """Made-up records whose turns are no list of objects, that hold half a character, or are nested very deeply."""
    odd = ['{"messages": 5}', '{"conversations": true}', '{"messages": "text"}', '{"messages": [1, "a"]}', '{"messages": null}', '[1]', "", None, "5",
           '{"prompt": "\\ud800", "completion": "x"}', '{"messages": ' + "[" * 5000 + "]" * 5000 + "}", '{"messages": [{"role": "user", "content": "a"}, 5]}']
    good = ['{"messages": []}', '{"messages": [{"role": null, "content": 5}]}', '{"prompt": "\\ud83d\\ude00", "completion": null}']
    rows = spark.createDataFrame(list(enumerate(odd + good)), "id int, record string").repartition(1)
    got = {r.id: r for r in read_chats(format_chats(rows)).select("source.id", "layout", "turns").collect()}
    assert all(got[i].layout is None and not got[i].turns for i in range(len(odd)))
    turns = [[tuple(t) for t in got[len(odd) + i].turns] for i in range(3)]
    assert turns == [[], [("", "5")], [("user", "😀"), ("assistant", "")]]
