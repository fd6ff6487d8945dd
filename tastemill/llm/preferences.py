"""Format preference pairs as a shared prompt and two masked completions, using only DataFrame functions.

Each pair's divergence point is computed from turn digests, so no task has to hold a whole conversation.
The texts are shuffled once, for rendering.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup
from tastemill.core.ordered import add_row_number
from tastemill.core.scratch import Snapshot
from tastemill.llm.settings import MIN_SLICE_ROWS

SIDES = ("chosen", "rejected")
_SUMMARY_COLUMNS = ["n_prompt_turns", "n_chosen_turns", "n_rejected_turns", "usable"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opening, role, after_role, text, closing, separator. Defaults to ChatML.

    The loss mask covers the text and closing of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)
    missing_role: str = "unknown"

    def is_trained(self, role: Column) -> Column:
        return role.isin(list(self.trained_roles))

    def render(self, turns: Column) -> Column:
        """Render an array of turns with ``role`` and ``text`` fields as one string."""
        suffix = F.lit(self.closing + self.separator)
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._header(turn), turn["text"], suffix)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as character spans in the rendered turns."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(turn["text"]) + len(self.closing)
            extended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(self.is_trained(turn["role"]), extended).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        acc_type = "struct<length: long, spans: array<struct<start: long, end: long>>>"
        return F.aggregate(
            turns, F.struct(F.lit(0), F.array()).cast(acc_type), accumulate_spans
        )["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
    turns_per_row: int = 1_024,
) -> DataFrame:
    """Pair and render the conversations that share a ``key`` in two ``key, turn, role, text`` tables.

    ``prompt`` is the longest common prefix of turns, compared by role and text. ``chosen`` and ``rejected``
    hold each side's remaining turns. ``chosen_mask`` and ``rejected_mask`` list their loss spans as 0-based
    character offsets, with ``start`` inclusive and ``end`` exclusive. Masks are computed from lengths,
    so template tokens inside a text can't shift them. ``n_prompt_turns``, ``n_chosen_turns`` and
    ``n_rejected_turns`` are totals for the whole pair. A pair is ``usable`` if both completions have a turn
    with a trained role; identical and one-sided pairs are still returned, flagged as not usable.

    Nothing is truncated. To bound row and task size, a pair with more than ``turns_per_row`` turns is split
    across rows with a 0-based ``part`` number. Concatenate their strings in that order to reassemble it.

    Turns are ordered by ``turn``, nulls first, with ties broken by the MD5 of role and text; turn numbers need
    not match between the sides. Rows are deduplicated. A null text is treated as empty, a null role becomes
    the template's ``missing_role``, and rows with a null key are dropped. Empty inputs produce no pairs.
    """
    turns = _turns(chosen, key, template, "chosen").union(
        _turns(rejected, key, template, "rejected")
    )
    turn_keys = ["pair", "side", "mark"]
    part = F.floor(F.col("position") / turns_per_row).alias("part")
    numbered = add_row_number(
        turns[turn_keys].distinct(),
        turn_keys[:2],
        ["mark"],
        "position",
        0,
        slices=MIN_SLICE_ROWS,
    )
    turn_positions = Snapshot(numbered, continuing=F.count_if(part > 0))
    overflow_turns = turn_positions.rows.select(*turn_keys, part).filter(
        F.col("part") > 0
    )
    with_parts = join_lookup(
        turns,
        overflow_turns,
        turn_keys,
        "left",
        lookup_rows=turn_positions.measures["continuing"],
    ).fillna(0, "part")
    side_turns = (
        F.when(F.col("side") == side, F.struct("mark", "role", "text"))
        for side in SIDES
    )
    grouped = with_parts.groupBy("pair", "part").agg(
        *(
            F.sort_array(F.collect_set(turn)).alias(side)
            for side, turn in zip(SIDES, side_turns)
        )
    )

    prefix_length = F.least(
        F.greatest(F.col("n_prompt_turns") - F.col("part") * turns_per_row, F.lit(0)),
        F.size("chosen"),
    )
    completions = {
        side: F.slice(side, prefix_length + 1, turns_per_row) for side in SIDES
    }
    return grouped.join(
        _find_divergence_points(turn_positions.rows, turns_per_row), ["pair", "part"]
    ).select(
        F.col("pair").alias(key),
        "part",
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        *_SUMMARY_COLUMNS,
    )


def _turns(df: DataFrame, key: str, template: ChatTemplate, side: str) -> DataFrame:
    """Normalize one side's turns and add ``mark``, a struct used as both sort key and content fingerprint."""
    role = F.coalesce("role", F.lit(template.missing_role))
    text = F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    sort_key = F.struct(
        "turn", digest.alias("digest"), template.is_trained(role).alias("trained")
    )
    columns = {
        "pair": F.col(key),
        "side": F.lit(side),
        "mark": sort_key,
        "role": role,
        "text": text,
    }
    return df.select(*(column.alias(name) for name, column in columns.items())).dropna(
        subset="pair"
    )


def _find_divergence_points(turn_positions: DataFrame, turns_per_row: int) -> DataFrame:
    """Return one row per pair and part, with the pair's prompt and completion turn counts and ``usable`` flag."""
    position = F.col("position")
    aligned_turns = turn_positions.groupBy("pair", "position").agg(
        *(
            F.max(F.when(F.col("side") == side, F.col("mark"))).alias(side)
            for side in SIDES
        )
    )
    differs = ~F.col("chosen.digest").eqNullSafe(F.col("rejected.digest"))
    divergence_pos = F.coalesce(F.min(F.when(differs, position)), F.count("*"))
    last_trained = [
        F.max(F.when(F.col(f"{side}.trained"), position).otherwise(-1))
        for side in SIDES
    ]
    summary_exprs = [
        divergence_pos,
        *(F.count(side) - divergence_pos for side in SIDES),
        F.least(*last_trained) >= divergence_pos,
    ]
    parts = F.sequence(F.lit(0), F.floor(F.max(position) / turns_per_row)).alias("part")
    pairs = aligned_turns.groupBy("pair").agg(
        parts,
        *(expr.alias(name) for name, expr in zip(_SUMMARY_COLUMNS, summary_exprs)),
    )
    return pairs.withColumn("part", F.explode("part"))
