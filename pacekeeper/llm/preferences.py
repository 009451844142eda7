"""Format preference pairs for training as a shared prompt and two completions with loss masks.

Formatting is a per-row column expression and requires no shuffle. Input with one row per turn is
first grouped into pairs in a single shuffle, with duplicate rows removed map-side.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    Defaults to ChatML. The loss mask covers the text and ``closing`` of ``trained_role`` turns.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        suffix = F.lit(self.closing + self.separator)
        rendered = F.transform(
            turns, lambda turn: F.concat(self._header(turn), turn.text, suffix)
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans of the rendered turns, as zero-based code point offsets."""

        def rendered_length(turn: Column) -> Column:
            suffix_length = len(self.closing + self.separator)
            return F.length(self._header(turn)) + F.length(turn.text) + suffix_length

        def loss_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.separator)
            start = end - F.length(turn.text) - len(self.closing)
            is_trained = turn.role == self.trained_role
            return F.when(is_trained, F.struct(start.alias("start"), end.alias("end")))

        return F.array_compact(
            F.zip_with(
                turns, _prefix_sums(F.transform(turns, rendered_length)), loss_span
            )
        )

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn.role, F.lit(self.after_role))


CHAT_ML = ChatTemplate()


def format_preferences(pairs: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Split ``chosen`` and ``rejected``, arrays of (role, text), into a prompt and completions.

    The longest common prefix, ``n_prompt_turns`` turns long, is rendered once as ``prompt``. Both
    input columns are replaced by their rendered remaining turns, so prompt plus completion is the
    full conversation. ``chosen_mask`` and ``rejected_mask`` hold the spans of each completion to
    train on. They are derived from the turn structure, so template markers inside a text cannot
    affect them. A pair is ``usable`` if both sides have at least one such span, which excludes
    pairs where the sides are identical or one is a prefix of the other.

    Returns one row per input row. A null conversation has no turns, null turns are skipped, and a
    null role or text is treated as empty. Other columns are preserved unless they share a name with
    an output column.
    """
    rendered = _render_pairs(_with_common_prefix(pairs), template)
    return rendered.withColumn(
        "usable", F.least(*(F.size(f"{side}_mask") for side in SIDES)) > 0
    )


def format_turn_rows(
    turns: DataFrame, key: str = "conv_id", template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Apply ``format_preferences`` to rows of ``key``, ``side``, ``turn``, ``role`` and ``text``.

    Returns one row per pair regardless of length, and tasks collect only the turns that end up in
    that row. Input rows are deduplicated. Distinct turns with the same turn number are all kept,
    ordered by role and text, and null turn numbers sort first. Rows with a null key or an invalid
    side are dropped. Other columns are ignored, and empty input produces empty output.
    """
    rows = turns.select(key, "side", "turn", "role", "text").fillna(
        {"role": "", "text": ""}
    )

    def collect_turns(side: str) -> Column:
        side_turns = F.collect_set(
            F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        )
        return F.sort_array(side_turns).alias(side)

    valid_rows = rows.filter(F.col(key).isNotNull() & F.col("side").isin(*SIDES))
    return format_preferences(
        valid_rows.groupBy(key).agg(*map(collect_turns, SIDES)), template
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one at a time would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(exponents, values, scan_step)


def _with_common_prefix(pairs: DataFrame) -> DataFrame:
    normalized = pairs.withColumns(
        {side: _normalize_turns(F.col(side)) for side in SIDES}
    )
    turn_matches = F.zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    first_mismatch = F.array_position(F.array_append(turn_matches, False), False)
    return normalized.withColumn("n_prompt_turns", (first_mismatch - 1).cast("int"))


def _render_pairs(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    prefix_length = F.col("n_prompt_turns")
    completions = {
        side: F.slice(side, prefix_length + 1, F.size(side) - prefix_length)
        for side in SIDES
    }
    return pairs.withColumns(
        {
            "prompt": template.render(F.slice("chosen", 1, prefix_length)),
            **{
                side: template.render(completion)
                for side, completion in completions.items()
            },
            **{
                f"{side}_mask": template.mask(completion)
                for side, completion in completions.items()
            },
        }
    )


def _normalize_turns(turns: Column) -> Column:
    def fill_nulls(turn: Column) -> Column:
        return F.struct(
            *(F.nvl(turn[name], F.lit("")).alias(name) for name in ("role", "text"))
        )

    return F.coalesce(
        F.transform(F.array_compact(turns), fill_nulls), F.array().cast(_TURNS_TYPE)
    )
