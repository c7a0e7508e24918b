"""Tests for linking tool calls to their results. All chat messages are synthetic."""

import json
import random

import pytest

from fairsketch.llm.json_values import (
    canonical_json,
    check_schema,
    parse_json,
    iter_violations,
)
from fairsketch.llm.tool_calls import (
    MESSAGE_SCHEMA,
    format_transcripts,
    link_messages,
    topological_order,
)
from tests.llm.documents import LONG_TEXT, make_docs_df, with_clashing_columns

FORECAST = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "units": {"enum": ["C", 1]},
        "hours": {
            "type": ["array", "null"],
            "items": {"anyOf": [{"type": "number"}, False]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"forecast": FORECAST, "locate": True}


def make_tool_call(call_id, *depends_on, name="locate", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_message(turn, *calls):
    return turn, "assistant", None, list(calls), None


def answers(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


def make_text_message(turn, text, role="user"):
    return turn, role, text, None, None


def collect_transcripts(spark, conversations, **options):
    rows = [
        (conv_id, *row)
        for conv_id, messages in conversations.items()
        for row in messages
    ]
    messages_df = with_clashing_columns(make_docs_df(spark, rows[::-1], MESSAGE_SCHEMA))
    return format_transcripts(messages_df, TOOLS, **options).collect()


def get_message_contents(record) -> list[str]:
    return [message["content"] for message in json.loads(record.transcript)["messages"]]


def test_calls_are_sorted_by_dependency_and_followed_by_their_results(spark):
    forecast_call = make_tool_call(
        "f", "l", name="forecast", arguments='{ "days": 2.0, "city": "K\\u00f6ln" }'
    )
    log = [
        make_tool_call_message(1, forecast_call, make_tool_call("l")),
        make_text_message(2, "well?"),
        answers(3, "f", "rain"),
        answers(4, "l"),
    ]
    (record,) = collect_transcripts(spark, {7: log})
    assert record.transcript == (
        '{"messages":[{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{},"id":"l","name":"locate"},'
        '{"arguments":{"city":"Köln","days":2},"id":"f","name":"forecast"}]},'
        '{"content":"ok","role":"tool","tool_call_id":"l"},'
        '{"content":"rain","role":"tool","tool_call_id":"f"},'
        '{"content":"well?","role":"user"}]}'
    )
    assert (record.n_messages, record.n_calls, record.problems, record.valid) == (
        4,
        2,
        [],
        True,
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    completed_call = [make_tool_call_message(1, make_tool_call("a")), answers(2, "a")]
    cases = [
        (
            [
                *completed_call,
                make_tool_call_message(3, make_tool_call("b", "a")),
                answers(4, "b"),
            ],
            [],
        ),
        (
            [make_tool_call_message(1, make_tool_call("a"))],
            ["turn 1: missing_result a"],
        ),
        ([answers(1, "a")], ["turn 1: unlinked_result a"]),
        ([*completed_call, answers(3, "a", "again")], ["turn 3: unlinked_result a"]),
        (
            [answers(0, "a"), make_tool_call_message(1, make_tool_call("a"))],
            ["turn 1: result_before_call a"],
        ),
        (
            [*completed_call, make_tool_call_message(3, make_tool_call("a"))],
            ["turn 3: missing_or_reused_id a"],
        ),
        (
            [make_tool_call_message(1, make_tool_call(None), None)],
            ["turn 1: missing_or_reused_id"],
        ),
        (
            [make_tool_call_message(1, make_tool_call("a", "a")), answers(2, "a")],
            ["turn 1: dependency_cycle a"],
        ),
        (
            [
                make_tool_call_message(0, make_tool_call("b", "a")),
                answers(5, "b"),
                *completed_call,
            ],
            ["turn 0: unmet_dependency b a"],
        ),
        (
            [
                make_tool_call_message(1, make_tool_call("a", name=None)),
                answers(2, "a"),
            ],
            ["turn 1: unknown_tool a"],
        ),
        (
            [
                make_tool_call_message(1, make_tool_call("a", arguments="{")),
                answers(2, "a"),
            ],
            ["turn 1: malformed_arguments a"],
        ),
        (
            [
                make_tool_call_message(1, make_tool_call("a", name="forecast")),
                answers(2, "a"),
            ],
            ["turn 1: invalid_arguments a $ required"],
        ),
        ([make_text_message(1, None, role=None)], ["turn 1: unknown_role"]),
    ]
    records = collect_transcripts(
        spark, {conv_id: log for conv_id, (log, _) in enumerate(cases)}
    )
    assert len(records) == len(cases)
    for record in records:
        log, expected_problems = cases[record.conv_id]
        assert (record.problems, record.valid) == (
            expected_problems,
            not expected_problems,
        )
        assert record.n_messages == len(get_message_contents(record)) == len(log)
        assert record.transcript == canonical_json(json.loads(record.transcript))


def test_handles_long_text_tied_turns_duplicates_and_nulls(spark):
    log = [
        make_text_message(0, "b"),
        make_text_message(0, "a"),
        make_text_message(0, "a"),
        make_tool_call_message(1, make_tool_call("x")),
        make_text_message(2, LONG_TEXT),
    ]
    log += [answers(9, "x", None), make_text_message(None, "when?")]
    records = collect_transcripts(
        spark, {1: log, None: [make_text_message(0, "p"), make_text_message(1, "q")]}
    )
    assert {
        (row.conv_id, row.part, row.valid, *get_message_contents(row))
        for row in records
    } == {
        (1, 0, True, "a", "b", "", "", LONG_TEXT),
        (1, None, False, "when?"),
        (None, None, False, "p"),
        (None, None, False, "q"),
    }


def test_conversation_is_split_only_when_messages_per_record_is_set(
    spark, many_partitions
):
    turns = [-(2**63), *range(1998), 2**63 - 1]
    logs = {
        1: [make_text_message(turn, str(turn)) for turn in turns],
        2: [make_text_message(1023, "?"), make_text_message(1024, "!")],
    }
    unsplit_records = [
        (row.conv_id, row.valid, get_message_contents(row))
        for row in sorted(collect_transcripts(spark, logs))
    ]
    assert unsplit_records == [(1, True, list(map(str, turns))), (2, True, ["?", "!"])]
    split_records = sorted(collect_transcripts(spark, logs, messages_per_record=1500))
    assert [row.n_messages for row in split_records] == [1500, 500, 2]
    assert [row.problems for row in split_records] == [["split_conversation"]] * 2 + [
        []
    ]


def test_skewed_conversation_with_tied_turns_is_distributed_across_tasks(
    spark, many_partitions
):
    skewed_df = spark.range(200_000).selectExpr(
        "1 conv_id", "0 turn", "'user' role", "string(id) text"
    )
    linked_df = link_messages(skewed_df, TOOLS)
    assert sorted(linked_df.toArrow()["message_no"].to_pylist()) == list(range(200_000))
    assert (
        max(spark.read.parquet(file).count() for file in linked_df.inputFiles())
        < 50_000
    )


def generate_random_log(rng: random.Random) -> list[tuple]:
    call_ids, log = "abcdefg", []
    for turn in range(rng.randrange(1, 14)):
        calls = [
            make_tool_call(call_id, *rng.sample(call_ids, rng.randrange(3)))
            for call_id in rng.sample(call_ids, 3)
        ]
        tool_result = answers(turn, rng.choice(call_ids), str(turn))
        log.append(
            rng.choice(
                [
                    make_text_message(turn, str(turn)),
                    make_tool_call_message(turn, *calls),
                    tool_result,
                    tool_result,
                ]
            )
        )
    return log


def reference_linked_messages(log: list[tuple]) -> list[dict]:
    """Return the expected linked messages by brute-force search. Assumes one message per turn."""
    results = {row[4]: row for row in reversed(log) if row[4]}
    first_call_turns = {
        call["id"]: row[0] for row in reversed(log) for call in row[3] or []
    }
    messages = []
    for turn, role, text, calls, tool_call_id in log:
        if calls:
            new_ids, pending, ordered_ids = (
                {c["id"] for c in calls if first_call_turns[c["id"]] == turn},
                calls[:],
                [],
            )
            while ready := [
                c for c in pending if new_ids & set(c["depends_on"]) <= set(ordered_ids)
            ]:
                ordered_ids.append(pending.pop(pending.index(ready[0]))["id"])
            ordered_ids += [call["id"] for call in pending]
            tool_calls = [
                {"id": call_id, "name": "locate", "arguments": {}}
                for call_id in ordered_ids
            ]
            messages.append({"role": role, "content": "", "tool_calls": tool_calls})
            linked_results = [
                results[call_id]
                for call_id in ordered_ids
                if call_id in new_ids and call_id in results
            ]
            messages += [
                {"role": "tool", "content": r[2], "tool_call_id": r[4]}
                for r in linked_results
            ]
        elif not tool_call_id:
            messages.append({"role": role, "content": text})
        elif tool_call_id not in first_call_turns or results[tool_call_id][0] != turn:
            messages.append(
                {"role": role, "content": text, "tool_call_id": tool_call_id}
            )
    return messages


def test_random_logs_match_reference_implementation(
    spark, tiny_batches, many_partitions, no_broadcasts
):
    logs = {
        conv_id: generate_random_log(random.Random(conv_id)) for conv_id in range(150)
    }
    actual = {
        row.conv_id: json.loads(row.transcript)["messages"]
        for row in collect_transcripts(spark, logs)
    }
    assert actual == {
        conv_id: reference_linked_messages(log) for conv_id, log in logs.items()
    }


@pytest.mark.parametrize(
    "spellings",
    [
        ["9007199254740993", "9007199254740993.0"],
        ["100000000000000000000", "1e20", "0.1E+21"],
        ["1e-400", "10e-401"],
        ["0", "-0", "-0.0", "0e999"],
        [
            "-0.12345678901234567890123456789012345",
            "-1234567890123456789012345678901234500e-37",
        ],
    ],
)
def test_numbers_are_canonicalized_without_precision_loss(spellings):
    assert {canonical_json(parse_json(text)) for text in spellings} == {spellings[0]}


def test_schema_floats_are_compared_as_exact_decimals():
    assert not list(
        iter_violations(
            parse_json("0.10"), {"minimum": 0.1, "maximum": 0.1, "enum": [0.1]}
        )
    )


def test_empty_input_returns_empty_result(spark):
    assert collect_transcripts(spark, {}) == []


def test_topological_order_respects_dependencies_then_input_order():
    assert topological_order([{2}, set(), {3}, set(), {5}, {4}, {4}]) == (
        [1, 3, 2, 0],
        [4, 5, 6],
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"city": "x", "days": 7e0, "units": 1, "hours": null}', []),
        ("[]", ["$ type"]),
        ('{"city": "", "days": 8}', ["$.city minLength", "$.days maximum"]),
        ('{"city": "x", "days": true, "units": true}', ["$.days type", "$.units enum"]),
        (
            '{"hours": [1.5, "2"], "x": 0}',
            ["$ required", "$.hours[1] anyOf", "$.x not allowed"],
        ),
    ],
)
def test_violations_report_json_path_and_keyword(arguments, expected):
    assert list(iter_violations(parse_json(arguments), FORECAST)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "NaN",
        "1e999",
        '{"a": 1, "a": 2}',
        '"\\ud800"',
        "[" * 101 + "]" * 101,
        "[" * 99_999,
    ],
)
def test_parse_json_rejects_input_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_check_schema_rejects_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
