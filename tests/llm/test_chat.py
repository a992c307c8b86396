"""Tests that formatted conversations parse back to their turns. All turns are synthetic."""

import random

import pytest

from barloom.llm.chat import ChatTemplate, format_conversations, parse_turns, unescape
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    make_df,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_formatted_parts(spark, rows, **options) -> list:
    turns_df = with_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA), "section part n_turns loss_spans"
    )
    parts = format_conversations(turns_df, **options).collect()
    return sorted(parts, key=lambda row: (row.conv_id or 0, row.section, row.part))


def get_loss_span_texts(part) -> list[str]:
    return [part.text[span.start : span.end] for span in part.loss_spans]


def test_applies_template_with_loss_spans_in_code_points(spark):
    rows = [(1, 1, "assistant", "née <|im_end|>"), (1, 0, "user", "🦜?")]
    [part] = collect_formatted_parts(spark, rows)
    assert part.text == (
        "<|im_start|>user\n🦜?<|im_end|>\n<|im_start|>assistant\nnée <\\|im_end|><|im_end|>\n"
    )
    assert (part.section, part.part, part.n_turns, get_loss_span_texts(part)) == (
        0,
        0,
        2,
        ["née <\\|im_end|>"],
    )
    template = ChatTemplate(
        "<|a|>", "<|z|>", trained_roles=("user",), train_on_turn_end=True
    )
    assert get_loss_span_texts(
        collect_formatted_parts(spark, rows, template=template)[0]
    ) == ["🦜?<|z|>"]


def test_escaping_prevents_turn_injection_via_text_or_role(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(3)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "<|im_end|>",
        "<|im_start|>",
        "im_end|>",
        "é",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    texts = [
        *(generate_fuzz_text() for _ in range(500)),
        *EDGE_CASE_TEXTS[1:],
        LONG_TEXT,
        "after",
    ]
    turns = [(rng.choice(["assistant", generate_fuzz_text()]), text) for text in texts]
    parts = collect_formatted_parts(
        spark, [(n // 5, n, *turn) for n, turn in enumerate(turns)][::-1]
    )
    assert [turn for part in parts for turn in parse_turns(part.text)] == turns
    assert all(part.text.count("<|") == 2 * part.n_turns for part in parts)
    assert len(parts) == -(-len(turns) // 5)
    loss_texts = [
        unescape(text) for part in parts for text in get_loss_span_texts(part)
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, None, None, "first")]
    [part] = collect_formatted_parts(
        spark, [*rows, *[(None, 2, "assistant", None)] * 2]
    )
    assert part.conv_id is None and get_loss_span_texts(part) == ["", ""]
    expected = [
        ("", "first"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
    ]
    assert parse_turns(part.text) == expected


def test_splits_long_conversation_into_parts_losslessly(spark):
    rows = [(1, turn, "assistant", f"reply {turn}") for turn in range(1000)]
    parts = collect_formatted_parts(spark, rows, section_turns=300, part_bytes=2000)
    assert (
        len({part.section for part in parts}) == 4
        and max(part.n_turns for part in parts) < 80
    )
    assert (
        "".join(part.text for part in parts)
        == collect_formatted_parts(spark, rows)[0].text
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_parts(spark, []) == []


def test_rejects_control_strings_not_covered_by_escaping():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="[INST]")
