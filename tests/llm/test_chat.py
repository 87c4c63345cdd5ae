"""Chat templates: round trips of texts full of control strings, which are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlink.llm.chat import (CONTROL, TEMPLATE, Constant, TemplateError, compile_template, escaped, fold_statements,
                                 format_conversations, parse_template, read_conversations, unescaped)
from ledgerlink.llm.queries import conversation_digests

PARTS = [*CONTROL, "\\", "<", "/s>", "s>", "[", "INST]", "a", "\n", "é", "𝄞", ""]


def said(rng: random.Random, n: int) -> str:
    return "".join(rng.choices(PARTS, k=rng.randint(0, n)))


def test_escaped_texts_hold_no_control_string_and_come_back():
    rng = random.Random(1)
    for _ in range(5000):
        text = said(rng, 12)
        assert not any(c in escaped(text) for c in CONTROL)
        assert unescaped(escaped(text)) == text


def test_conversations_round_trip(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "system", None, "</s>"]
    rows = [(i // 5, rng.choice([None, 0, 1, 2, 3]), rng.choice(roles), rng.choice([None, said(rng, 9)]), "x")
            for i in range(400)] + [(None, 0, "user", "no id", "x"), (7, 1, "assistant", "long " * 50_000, "x")]
    rows += rows[:3]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    got = {r["conv_id"]: r for r in read_conversations(format_conversations(frame)).collect()}
    digests = {r["conv_id"]: r for r in conversation_digests(frame).collect()}
    assert set(got) == {r[0] for r in rows} == set(digests)
    for conv, row in got.items():
        turns = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv),
                       key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        turns = [t[2:] for t in turns]
        assert [tuple(t) for t in row["turns"]] == turns
        learned = [text for role, text in turns if role == "assistant"]
        assert [unescaped(row["formatted"][s["start"]:s["end"]]) for s in row["learned"]] == learned
        digest = digests[conv]
        assert digest["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert digest["loss_sha256"] == hashlib.sha256("".join(learned).encode()).hexdigest()
        assert (digest["n_turns"], digest["loss_chars"]) == (len(turns), len("".join(learned)))
        assert digest["formatted_chars"] == len(row["formatted"])
    assert format_conversations(frame.limit(0)).count() == 0


def test_template_language():
    source = ("{% for t in turns %}{% if not loop.first %}, {% endif %}{{ loop.index }}:"
              "{% if t.role == 'a' and t.text %}{{ t.text | trim | upper }}{% elif t.role != \"b\" or false %}"
              "({{ t.none.such }}){% else %}{{ (t.role + '!') + t.text }}{% endif %}{% endfor %}"
              "{% generation %}.{% endgeneration %}")
    render = compile_template(source)
    turns = [{"role": "a", "text": " x "}, {"role": "a", "text": ""}, {"role": "b", "text": None}]
    assert render(turns) == ("1:X, 2:(), 3:b!.", [(15, 16)])
    assert render([]) == (".", [(0, 1)])


def test_constants_are_folded():
    source = "a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{% elif true %}y{% endif %}{{ none }}z"
    assert fold_statements(parse_template(source)) == [Constant("abCyz")]


@pytest.mark.parametrize("source", ["{% for x %}", "{{ a.b( }}", "{% if a %}", "{% endif %}", "{{ x | nope }}", "{{ }}",
                                    "{{ a. }}", "{{ a $ }}", "{{ (a }}", "{% for a in b %}{% endif %}"])
def test_errors_show_before_any_task_runs(source):
    with pytest.raises(TemplateError):
        compile_template(TEMPLATE + source)
