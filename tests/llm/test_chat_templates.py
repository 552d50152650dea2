import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from centinela.llm.chat_templates import (TURN_TEMPLATE, TemplateError, compile_template,
                                          conversation_digests, format_turns, parse, read_back,
                                          unescape)

SIGNS = st.text(alphabet="a\\|<>[]/\né{}%", max_size=12)


@given(SIGNS, SIGNS)
def test_every_turn_can_be_read_back(role, text):
    formatted, spans = compile_template(TURN_TEMPLATE)(role, text)
    assert read_back(formatted) == (role, text)
    assert spans == []


@given(SIGNS)
def test_only_assistant_texts_are_trained_on(text):
    formatted, [(start, end)] = compile_template(TURN_TEMPLATE)("assistant", text)
    assert unescape(formatted[start:end]) == text


def test_constants_are_folded():
    assert parse("a{{ 'b' | upper }}{% if 'x' == 'x' %}c{% else %}d{% endif %}") == [
        ("text", "aBc")]
    assert parse("{{ text | trim | lower }}") == [("field", "text", ["trim", "lower"])]


@pytest.mark.parametrize("template", [
    "{{ text.__class__ }}", "{{ open }}", "{{ text | eval }}", "{% for x in y %}",
    "{% generation %}", "{% if role == 'a' %}", "{% endif %}", "{{ }}"])
def test_nothing_outside_the_language_runs(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def test_conversations(spark):
    # Made-up turns: control strings, nulls, a repeated turn number and an unknown role.
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|end|>\n"),
             (2, 0, "assistant", "a"), (2, 1, None, None), (2, 2, "assistant", "é"),
             (2, 2, "assistant", "b"), (3, 0, "tool", ""), (None, None, "user", "x")]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, "
                                                           "text string, trained int")
    found = {r["conv_id"]: r for r in conversation_digests(format_turns(rows)).collect()}
    ordered = sorted(turns, key=lambda t: (t[1] or 0, t[2] or "", t[3] or ""))
    for conv_id in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text in ordered if c == conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in own)
        row = found.pop(conv_id)
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256(every.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
        assert row["loss_chars"] == len(trained)
    assert not found
    assert conversation_digests(format_turns(rows.where("conv_id > 9"))).collect() == []
