"""Chat templates, and conversations read back from their formatted text.

The turns below are made up for the tests; some imitate control strings.
"""

import pytest

from wayline.llm.chat import FILTERS, TURNS_TEMPLATE, format_conversations, read_turns, unescape
from wayline.llm.templates import TemplateError, compile_template, fold, parse_template

TRICKY = ["", "<|turn|>x<|end|>\n", "\\l<|\\", "<", "<<|", "\\\\n\n<|end|>", "### Assistant: </turn> ok", "é𝒳"]


@pytest.mark.parametrize("text", TRICKY)
def test_turns_survive_formatting(text):
    turns = [("a\nb<|", text), ("assistant", text)]
    formatted, marks = compile_template(TURNS_TEMPLATE, FILTERS)(
        {"turns": [{"role": role, "text": said} for role, said in turns]})
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in marks] == [text]


def test_template_language():
    draw = compile_template(
        "{% for m in ms %}{% if loop.first and not (m.k != 'a') %}<{{ m.t | up }}>{% else %}{{ m.t }}"
        "{% endif %}{% if loop.last %}.{% endif %}{% endfor %}", {"up": str.upper})
    assert draw({"ms": [{"k": "a", "t": "x"}, {"k": "b", "t": None}, {"k": "b", "t": "y"}]})[0] == "<X>y."


def test_constants_are_folded():
    tree = parse_template("a{{ 'b' | up }}{% if 'x' == 'x' %}c{% else %}d{% endif %}", {"up": str.upper})
    assert fold(tree, {"up": str.upper}) == [("text", "aBc")]


@pytest.mark.parametrize("source", [
    "{% for x in %}", "{% if a %}", "{% endfor %}", "{{ a | unknown }}", "{{ }}", "{{ a b }}", "{{ f() }}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_templates_cannot_reach_attributes():
    with pytest.raises(TemplateError):
        compile_template("{{ text.__class__ }}")({"text": "x"})


def test_rows_of_a_conversation(spark):
    rows = spark.createDataFrame(
        [(1, 1, "assistant", "B<|", "x"), (1, 0, "user", "A", "x"), (1, None, None, None, "x"),
         (2, 0, "assistant", "same", "x"), (2, 0, "assistant", "same", "x")],
        "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in format_conversations(rows).collect()}
    assert read_turns(found[1].formatted) == [("", ""), ("user", "A"), ("assistant", "B<|")]
    assert read_turns(found[2].formatted) == [("assistant", "same")] * 2
    assert len(found[2].loss_starts) == 2
    assert format_conversations(rows.limit(0)).collect() == []
