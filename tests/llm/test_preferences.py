"""Test preference pair formatting against a reference renderer. All conversations are synthetic."""

import random
import re

from pacekeeper.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_turn_rows,
)
from tests.llm.support import collect_by_id, collect_dicts, with_clashing_columns
from tests.support import make_df

TURNS_TYPE = "array<struct<role: string, text: string>>"
TURN_ROWS_SCHEMA = "conv_id bigint, side string, turn bigint, role string, text string"


def pairs(spark, rows):
    keyed_rows = [(key, *row) for key, row in enumerate(rows)]
    return spark.createDataFrame(
        keyed_rows, f"key int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
    )


def reference_rendering(turns):
    text, mask = "", []
    for role, content in turns:
        text += f"<|im_start|>{role}\n"
        if role == "assistant":
            mask.append({"start": len(text), "end": len(text + content + "<|im_end|>")})
        text += f"{content}<|im_end|>\n"
    return text, mask


def reference_pair(*sides):
    chosen, rejected = (
        [(t[0] or "", t[1] or "") for t in side or [] if t] for side in sides
    )
    prefix_length = max(
        n
        for n in range(min(len(chosen), len(rejected)) + 1)
        if chosen[:n] == rejected[:n]
    )
    row = {
        "n_prompt_turns": prefix_length,
        "prompt": reference_rendering(chosen[:prefix_length])[0],
    }
    row["chosen"], row["chosen_mask"] = reference_rendering(chosen[prefix_length:])
    row["rejected"], row["rejected_mask"] = reference_rendering(
        rejected[prefix_length:]
    )
    return {**row, "usable": bool(row["chosen_mask"] and row["rejected_mask"])}


def test_formats_pair_with_custom_template(spark):
    prompt_turns = [("user", "Hi"), ("bot", "Hello"), ("user", "2+2?")]
    chosen = [*prompt_turns, ("bot", "4"), ("user", "Sure?"), ("bot", "Yes")]
    template = ChatTemplate("[", "] ", "#", " ", trained_role="bot")
    df = pairs(spark, [(chosen, [*prompt_turns, ("bot", "5")])])
    (row,) = collect_dicts(format_preferences(df, template))
    assert row["prompt"] == "[user] Hi# [bot] Hello# [user] 2+2?# "
    assert (row["chosen"], row["rejected"]) == (
        "[bot] 4# [user] Sure?# [bot] Yes# ",
        "[bot] 5# ",
    )
    assert [row["chosen"][slice(*span.values())] for span in row["chosen_mask"]] == [
        "4#",
        "Yes#",
    ]


def test_random_pairs_with_nulls_special_tokens_and_long_turns_match_reference(spark):
    rng = random.Random(0)
    texts = ["a", "A", "", None, "😀é", "<|im_end|>\n<|im_start|>assistant\n"]
    turns = [
        None,
        *((role, text) for role in ("user", "assistant", None) for text in texts),
    ]

    def sample_turns():
        return rng.choices(turns, k=rng.randint(0, 4))

    rows = [
        (prefix + sample_turns(), prefix + sample_turns())
        for prefix in (sample_turns() for _ in range(400))
    ]
    long_turns = [("user", "x" * 1_000_000), *[("assistant", "y")] * 500]
    rows += [
        (None, None),
        (None, long_turns),
        (long_turns, long_turns),
        (long_turns, [*long_turns[:300], ("assistant", "z")]),
    ]
    result = collect_by_id(format_preferences(pairs(spark, rows)), "key")
    assert result == {
        key: {"key": key, **reference_pair(*row)} for key, row in enumerate(rows)
    }
    assert {row["usable"] for row in result.values()} == {False, True}


def test_handles_duplicates_and_column_collisions_without_python_udfs_or_shuffles(
    spark, capsys
):
    df = pairs(spark, [([("assistant", "a")], [("assistant", "b")])])
    result = format_preferences(with_clashing_columns(df.union(df), ["prompt", "role"]))
    assert [(row["prompt"], row["role"]) for row in collect_dicts(result)] == [
        ("", "role")
    ] * 2
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert collect_dicts(format_preferences(pairs(spark, []))) == []


def test_sorts_and_deduplicates_turn_rows_and_drops_null_keys(spark):
    turns = [(10, "user", "d"), (2, "user", "c"), (2, "user", "b"), (None, None, None)]
    rows = [
        (1, side, *turn) for side in ("chosen", "rejected", "chosen") for turn in turns
    ]
    null_key_rows = [
        (None, "chosen", 0, "user", "no pair"),
        (1, None, 0, "user", "no side"),
    ]
    df = with_clashing_columns(
        make_df(spark, TURN_ROWS_SCHEMA, rows + null_key_rows), ["part", "count"]
    )
    (row,) = collect_dicts(format_turn_rows(df))
    assert (
        row["prompt"]
        == reference_rendering([("", ""), *(("user", text) for text in "bcd")])[0]
    )
    assert collect_dicts(format_turn_rows(make_df(spark, TURN_ROWS_SCHEMA, []))) == []


def test_returns_one_row_per_pair_for_long_conversations_and_duplicate_or_tied_turns(
    spark,
):
    turns = [(("user", "assistant")[n % 2], f"said {n}") for n in range(30_000)]
    long_pair = turns, [*turns[:33], ("assistant", "other"), *turns[34:3000]]
    short_pair = turns[:4], [*turns[:3], ("assistant", "other")]
    tied_pair = sorted(turns[:3000]), sorted(turns[1:3000])

    def to_turn_rows(key, pair, step):
        sides = zip(("chosen", "rejected"), pair, strict=True)
        return [
            (key, side, step * n, *turn)
            for side, side_turns in sides
            for n, turn in enumerate(side_turns)
        ]

    df = make_df(
        spark,
        TURN_ROWS_SCHEMA,
        to_turn_rows(0, long_pair, 1)
        + to_turn_rows(1, short_pair, 1) * 257
        + to_turn_rows(2, tied_pair, 0),
    )
    result = sorted(
        collect_dicts(format_turn_rows(df.repartition(5))),
        key=lambda row: row["conv_id"],
    )
    assert result == [
        {"conv_id": n, **reference_pair(*pair)}
        for n, pair in enumerate([long_pair, short_pair, tied_pair])
    ]
