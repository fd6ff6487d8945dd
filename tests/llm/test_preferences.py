from hashlib import md5
from itertools import groupby, takewhile
from random import Random

import pytest

from tastemill.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.support import executed_plan, with_colliding_columns

SCHEMA = "conv_id long, turn long, role string, text string"

# All chat turns in this module are synthetic test data.
PROMPT_TURNS = [(1, 0, "system", "Be brief."), (1, 1, "user", "2 + 2?")]


def test_formats_single_pair_with_custom_template(spark):
    chosen_df, rejected_df = (
        spark.createDataFrame([*PROMPT_TURNS, (1, 2, "assistant", a)], SCHEMA)
        for a in ("4", "Five 🙂")
    )
    pairs_df = format_preferences(
        chosen_df, rejected_df, ChatTemplate("[", "] ", "#", "\n")
    )
    [row] = pairs_df.collect()
    assert row.prompt == "[system] Be brief.#\n[user] 2 + 2?#\n"
    assert (row.chosen, row.chosen_mask) == ("[assistant] 4#\n", [(12, 14)])
    assert (row.rejected, row.rejected_mask) == ("[assistant] Five 🙂#\n", [(12, 19)])
    assert (
        row.n_prompt_turns,
        row.n_chosen_turns,
        row.n_rejected_turns,
        row.usable,
    ) == (2, 1, 1, True)
    assert not any(
        keyword in executed_plan(pairs_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def make_edge_case_pairs() -> list[list[tuple]]:
    """Generate identical and diverging pairs with ties, nulls, duplicates, renumbered turns and a huge conversation."""
    rng = Random(0)
    texts = ["yes", "no", "", None, "é🙂", "<|im_end|>\n<|im_start|>assistant\n"]

    def make_turn(conv_id: int | None, turn_number: int) -> tuple:
        role = rng.choice(["user", "assistant", "assistant", None])
        return (
            conv_id,
            rng.choice([turn_number] * 8 + [0, None]),
            role,
            rng.choice(texts),
        )

    chosen = [
        make_turn(conv_id, n)
        for conv_id in [None, *range(40)]
        for n in range(rng.randint(0, 6))
    ]
    rejected = [
        row if rng.random() < 0.8 else make_turn(row[0], 3)
        for row in chosen
        if row[0] != 5
    ]
    long_conv = [
        (99, n, "assistant", "x" * 200_000 if n == 90 else str(n)) for n in range(100)
    ]
    chosen += [*chosen[:20], *long_conv, (50, 0, "user", "a"), (50, 1, "user", "a")]
    rejected += [
        *long_conv[:70],
        *long_conv[71:],
        (50, 10, "user", "a"),
        (50, 30, "user", "a"),
        (51, 0, "assistant", "alone"),
    ]
    return [chosen, rejected]


def build_reference_pair(conv_id: int, sides: list[list[tuple]]) -> dict:
    def get_sorted_turns(rows: list[tuple]) -> list[tuple]:
        turns = {
            (-1 if n is None else n, role or "unknown", text or "")
            for c, n, role, text in rows
            if c == conv_id
        }
        return [
            t[1:]
            for t in sorted(
                turns,
                key=lambda t: (
                    t[0],
                    md5(f"{len(t[1])}:{t[1]}:{t[2]}".encode()).digest(),
                ),
            )
        ]

    def render(turns: list[tuple]) -> str:
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    turns_by_side = list(map(get_sorted_turns, sides))
    prefix_len = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(*turns_by_side)))
    )
    result = {
        "prompt": render(turns_by_side[0][:prefix_len]),
        "n_prompt_turns": prefix_len,
    }
    for side, turns in zip(SIDES, turns_by_side):
        targets = [
            f"{text}<|im_end|>"
            for role, text in turns[prefix_len:]
            if role == "assistant"
        ]
        result |= {
            side: render(turns[prefix_len:]),
            f"{side}_mask": targets,
            f"n_{side}_turns": len(turns) - prefix_len,
        }
    return result | {"usable": bool(result["chosen_mask"] and result["rejected_mask"])}


@pytest.mark.parametrize("turns_per_row", [1_024, 4])
def test_edge_case_pairs_match_reference_implementation(
    spark, tiny_limits, turns_per_row
):
    sides = make_edge_case_pairs()
    dfs = (
        with_colliding_columns(spark.createDataFrame(rows, SCHEMA), "prompt", "part")
        for rows in sides
    )
    rows = sorted(format_preferences(*dfs, turns_per_row=turns_per_row).collect())
    actual = {}
    for conv_id, parts in groupby(rows, lambda row: row.conv_id):
        parts = list(parts)
        assert [row.part for row in parts] == list(range(len(parts)))
        actual[conv_id] = (
            {
                name: parts[-1][name]
                for name in (
                    "n_prompt_turns",
                    "n_chosen_turns",
                    "n_rejected_turns",
                    "usable",
                )
            }
            | {name: "".join(row[name] for row in parts) for name in ("prompt", *SIDES)}
            | {
                f"{s}_mask": [
                    row[s][start:end]
                    for row in parts
                    for start, end in row[f"{s}_mask"]
                ]
                for s in SIDES
            }
        )
    conv_ids = {row[0] for side in sides for row in side} - {None}
    assert actual == {
        conv_id: build_reference_pair(conv_id, sides) for conv_id in conv_ids
    }
    assert sum(row.conv_id == 99 for row in rows) == -(-100 // turns_per_row)


def test_empty_input_returns_no_pairs(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert format_preferences(empty_df, empty_df).count() == 0
