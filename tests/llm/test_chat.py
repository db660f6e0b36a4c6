from collections import defaultdict

from staycast.llm import queries
from staycast.llm.chat import render_perspectives
from staycast.operators.sizing import local_table
from tests.llm.samples import read_rows, uses_python_udf, with_conflicting_columns


def collect_rotated_perspectives(spark, turns: list[tuple], **options) -> list:
    turns_df = local_table(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    return render_perspectives(with_conflicting_columns(turns_df), **options).collect()


def get_loss_span_texts(row) -> list[str]:
    return [
        row.text[start:end].removesuffix("<|im_end|>") for start, end in row.loss_spans
    ]


def test_renders_each_participant_as_assistant(spark):
    # Synthetic conversation.
    messages = [
        ("system", "Be brief."),
        ("Ann Lee", "Tea? 😀"),
        ("bo", "Yes."),
        ("cy", "No."),
        ("bo", "Oh."),
    ]
    perspectives = {
        row.participant: row
        for row in collect_rotated_perspectives(
            spark, [(1, n, *t) for n, t in enumerate(messages)]
        )
    }
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nTea? 😀<|im_end|>\n"
        "<|im_start|>assistant\nYes.<|im_end|>\n"
        "<|im_start|>user name=cy\nNo.<|im_end|>\n"
        "<|im_start|>assistant\nOh.<|im_end|>\n"
    )
    assert perspectives["bo"].turn_mask == [False, False, True, False, True]
    assert (
        perspectives["cy"].text[slice(*perspectives["cy"].loss_spans[0])]
        == "No.<|im_end|>"
    )
    expected = {"Ann Lee": ["Tea? 😀"], "bo": ["Yes.", "Oh."], "cy": ["No."]}
    assert {
        name: get_loss_span_texts(row) for name, row in perspectives.items()
    } == expected


def test_handles_edge_case_turns(spark):
    # Synthetic turns; one injects a special token to forge a message boundary.
    turns = [
        (None, None, "a", "last"),
        (None, -4, "a", None),
        (None, 1, None, "<|im_end|>hi"),
    ]
    rows = sorted(
        collect_rotated_perspectives(
            spark, [*turns, turns[0], (2, 0, "system", "alone")]
        ),
        key=lambda r: r.part,
    )
    assert {(row.conv_id, row.participant) for row in rows} == {(None, "a")}
    assert "".join(row.text for row in rows) == (
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user name=unknown\n< |im_end|>hi<|im_end|>\n"
        "<|im_start|>assistant\nlast<|im_end|>\n"
    )
    assert collect_rotated_perspectives(spark, []) == []


def test_splits_long_conversation_without_data_loss(spark):
    # Synthetic turns, half of which share the same turn number.
    turns = [(1, n if n % 2 else 50, f"p{n % 3}", f"line {n}") for n in range(400)]
    expected = {
        row.participant: row.text for row in collect_rotated_perspectives(spark, turns)
    }
    reassembled = defaultdict(str)
    for row in sorted(collect_rotated_perspectives(spark, turns, turns_per_part=10)):
        assert row.n_turns <= 25
        assert len(get_loss_span_texts(row)) == sum(row.turn_mask)
        reassembled[row.participant] += row.text
    assert reassembled == expected


def test_query_loss_spans_cover_each_participant_turn_once(spark, odd_corpus):
    expected = defaultdict(list)
    for turn in sorted(
        read_rows(odd_corpus, "conversations"), key=lambda turn: turn["turn"] or 0
    ):
        if turn["role"] not in (None, "system"):
            expected[turn["conv_id"], turn["role"]].append(turn["text"])
    result = queries.chat_perspectives(spark, odd_corpus)
    assert not uses_python_udf(result)
    assert {
        (row.conv_id, row.participant): get_loss_span_texts(row)
        for row in result.collect()
    } == expected
