"""Test the chat template compiler and exact formatting round trips. All turns are synthetic."""

import hashlib
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm import chat, jobs
from reelsift.llm.chat import (
    TAGGED_TURNS,
    ChatTemplate,
    TemplateError,
    format_conversations,
)
from reelsift.llm.chat.compiler import TurnContext, unescape
from reelsift.llm.chat.syntax import Constant, Print
from reelsift.llm.chat.tagged import parse_tagged_turns
from reelsift.runtime import create_local_table
from tests.llm.corpus import with_conflicting_columns


def looped(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def render(template, messages):
    return template.render(
        TurnContext(*msg, i, len(messages)) for i, msg in enumerate(messages)
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.role | upper }}:{{ m['content'] | trim }};", "USER:hi;BOT:ho;"),
        ("{{ loop.index }}/{{ loop.length }}{{ ', ' if not loop.last }}", "1/2, 2/2"),
        ("{{ loop.index0 + 1 - 3 % 2 ~ '}}' }}", "0}}1}}"),
        (
            "{% if loop.last and 'x' in m.role %}a{% elif m.role < 'c' %}b{% else %}c{% endif %}",
            "cb",
        ),
        (" {#- note -#} \n {{- '\\n' + \"'\" -}} ", "\n'\n'"),
        ("{{ (m.content | length) >= 3 or false }}", "TrueFalse"),
    ],
)
def test_renders_supported_syntax(body, expected):
    assert (
        render(ChatTemplate(looped(body)), [("user", " hi "), ("bot", "ho")]).text
        == expected
    )


def test_folds_constants():
    source = (
        "{{ bos + '[' }}{% if n + 1 > 2 %}{{ 'a' | upper }}{% else %}b{% endif %}"
        + looped("<{{ bos ~ n ~ m.role }}{% if not n %}{{ m.content }}{% endif %}")
    )
    prefix, loop_body, suffix = ChatTemplate(
        source, constants={"bos": "^", "n": 2}
    ).sections
    assert (prefix, suffix) == ([Print(Constant("^[A"))], [])
    assert len(loop_body) == 2 and loop_body[0] == Print(Constant("<^2"))


@pytest.mark.parametrize(
    "source",
    [
        *map(
            looped,
            [
                "{{ m.__class__ }}",
                "{{ m.role.upper() }}",
                "{{ open }}",
                "{{ m | eval }}",
            ],
        ),
        *map(
            looped,
            ["{{ m.role + 1 }}", "{{ '%9d' % 1 }}", "{{ 1 if m.role else 'a' }}"],
        ),
        *map(
            looped,
            ["{{ }}", "{{ 'a }}", "{% if true %}", "{% import os %}", looped("")],
        ),
        *[
            "",
            looped("") * 2,
            "{{ m.role }}" + looped(""),
            "{% for m in range %}{% endfor %}",
        ],
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


def test_escapes_control_strings_after_applying_filters():
    template = ChatTemplate(looped("{{ '###' + m.content | lower }}"), ["###", "<s>"])
    assert render(template, [("", "<S> #####")]).text == r"###<\s> #\#\#\##"


def test_escapes_control_strings_spanning_template_and_value():
    template = ChatTemplate(looped("<{{ m.role }}>{{ m.content }}###"), ["</s>", "###"])
    assert render(template, [("/s", "a##")]).text == r"<\/s\>a##\###"
    assert render(template, [("s", "> a <")]).text == "<s>> a <###"


FRAGMENTS = st.text("#<s>\\", max_size=5)


@pytest.mark.parametrize("layout", ["<{}>{}###", "###{}:{}", "{}s{}<", "{}#{}#"])
@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.tuples(FRAGMENTS, FRAGMENTS), max_size=3))
def test_control_strings_never_overlap_values(layout, messages):
    values = (
        f"{{% generation %}}{{{{ m.{n} }}}}{{% endgeneration %}}"
        for n in TurnContext._fields[:2]
    )
    text, spans = render(
        ChatTemplate(looped(layout.format(*values)), ["###", "<s>"]), messages
    )
    for match in re.finditer("(?=###|<s>)", text):
        assert not any(
            start < match.start() + 3 and match.start() < end for start, end in spans
        )
    expected = [value for message in messages for value in message if value]
    assert [unescape(text[start:end]) for start, end in spans] == expected


TEXT_FRAGMENTS = [*"\\<>/\né", "<turn>", "</turn>", "<text>", "turn>"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        max_size=4,
    )
)
def test_conversation_round_trips_with_loss_mask(messages):
    text, spans = render(TAGGED_TURNS, messages)
    assert list(parse_tagged_turns(text)) == messages
    replies = [content for role, content in messages if role == "assistant" and content]
    assert [unescape(text[start:end]) for start, end in spans] == replies


def test_long_conversation_parts_concatenate_to_full_text(spark):
    template = ChatTemplate(
        "[" + looped("{{ loop.index }}/{{ loop.length }}{{ m.content }}") + "]"
    )
    turn_numbers = [-9, *range(0, 60, 2), *[70] * 25, None]
    rows = [("hot", turn, "user", f" {turn} ") for turn in turn_numbers] + [
        (None, 0, None, None)
    ]
    schema = "conv_id string, turn int, role string, text string"
    turns = with_conflicting_columns(create_local_table(spark, rows[::-1], schema))
    parts = (
        format_conversations(turns, template, part_turns=10)
        .orderBy("first_turn")
        .toPandas()
    )
    assert parts.n_turns.max() == 10
    full_text = render(template, [row[2:] for row in rows[:-1]]).text
    assert "".join(parts.text[parts.conv_id == "hot"]) == full_text
    assert parts.text[parts.conv_id.isna()].tolist() == ["[1/1]"]


def test_skewed_duplicate_turns_are_split_across_tasks(spark, monkeypatch):
    rows = [(1, None, "user", "again")] * 300 + [
        (1, 0, "user", "first"),
        (None, 3, None, None),
    ]
    rows += [(2, i // 2, "assistant", str(i)) for i in range(50)]
    turns = create_local_table(
        spark, rows, "conv_id int, turn int, role string, text string"
    )
    expected = sorted(
        format_conversations(turns, TAGGED_TURNS, part_turns=10).collect(), key=repr
    )

    monkeypatch.setattr(chat.formatting, "SLICE_ROWS", 100)
    parts = format_conversations(turns, TAGGED_TURNS, part_turns=10)
    assert sorted(parts.collect(), key=repr) == expected
    tasks = parts.where("conv_id = 1").selectExpr(
        "spark_partition_id() AS task", "n_turns"
    )
    assert tasks.toPandas().groupby("task").n_turns.sum().max() <= 100


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
def test_audit_report_matches_input_turns(spark, request, tables):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    corpus_dir = request.getfixturevalue(tables)
    expected = []
    table = pd.read_parquet(f"{corpus_dir}/conversations.parquet").fillna(
        {"role": "", "text": ""}
    )
    for conv_id, turns in table.sort_values(["turn", "role", "text"]).groupby(
        "conv_id"
    ):
        transcript = "".join(turns.role + "\n" + turns.text + "\n")
        replies = "".join(turns.text[turns.role == "assistant"])
        n_chars = len(render(TAGGED_TURNS, list(zip(turns.role, turns.text))).text)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(replies),
                digest(replies),
                n_chars,
            )
        )
    assert sorted(jobs.formatted_chats(spark, corpus_dir).collect()) == expected
