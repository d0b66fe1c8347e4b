"""Format chat logs as training text, dropping snapshots that are prefixes of a longer conversation.

Servers often log the whole conversation again after each turn. Training on all those snapshots would repeat
the first turns many times, so only conversations that are not a prefix of another are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    length,
    lit,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from moodstream.execution import materialize, scratch_tables
from moodstream.functions.arrays import bind
from moodstream.llm.frames import bloom_semi_join, bloom_anti_join, text_or_empty

HASHES = ("hash_a", "hash_b")
PREFIX = ("n_turns", *HASHES)
PART = ("conv_id", "part")
STRETCH = ("conv_id", "stretch")
TURN = ("conv_id", "turn", "content")
FIRST_NUMBER = -(2**63)
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn; ChatML by default. The model is trained on the turns of ``trained_role``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def escaped(self, content: Column) -> Column:
        """Insert a backslash after the first character of each delimiter in a text, to prevent turn injection."""
        for delimiter in dict.fromkeys(
            raw.strip() for raw in (self.before_role, self.after_role, self.after_text)
        ):
            if len(delimiter) > 1:
                content = replace(
                    content, lit(delimiter), lit(f"{delimiter[0]}\\{delimiter[1:]}")
                )
        return content


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns(conv_id, turn, role, text)``.

    A conversation is its turns sorted by ``turn``; only the order matters, not the values. It is dropped if its
    roles and texts are a prefix of a longer conversation, or duplicate those of one with a smaller ``conv_id``.

    Returns ``conv_id, part, n_turns, text, trained_spans``. Each row holds up to ``turns_per_part`` turns, so a
    very long conversation never has to fit in one task; concatenate its parts in order to reconstruct it.
    ``trained_spans`` are the ``[start, end)`` character ranges of the trained role's texts, including the closing
    delimiter. Template delimiters in roles and texts are escaped, and line breaks in roles become spaces.

    Duplicate rows count once. Ties on turn number are broken deterministically by content, and a null turn
    number sorts first. A null role becomes ``unknown`` and a null text becomes empty; long texts are not truncated.
    Rows with a null ``conv_id`` are dropped. Extra columns are ignored regardless of their names.
    Empty input produces empty output.
    """
    prepared = _prepare_turns(turns, template)
    with scratch_tables(turns.sparkSession, "chat") as checkpoint:
        stretch = call_function("div", col("turn"), lit(turns_per_part)).alias(
            "stretch"
        )
        prefixes = checkpoint(
            _prefix_hashes(checkpoint(prepared.select(*TURN, stretch).distinct()))
        )
        part = call_function("div", col("n_turns") - 1, lit(turns_per_part)).alias(
            "part"
        )
        turn_parts = prefixes.select(*TURN, part)
        overflow_turns = materialize(turn_parts.filter(col("part") > 0), "later-turns")
        deduped_parts = (
            turn_parts.select(*PART)
            .distinct()
            .join(_maximal_conversations(prefixes), "conv_id", "left_semi")
        )
        deduped_parts = materialize(deduped_parts, "maximal-chats")
    sorted_turns = sort_array(collect_set(struct("turn", "content", "role", "text")))
    parts = (
        _assign_parts(prepared, overflow_turns)
        .groupBy(*PART)
        .agg(sorted_turns.alias("turns"))
    )
    return parts.join(deduped_parts, list(PART), "left_semi").select(
        *PART,
        size("turns").cast("long").alias("n_turns"),
        array_join(
            transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _trained_spans(col("turns"), template).alias("trained_spans"),
    )


def _prepare_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = text_or_empty()
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(FIRST_NUMBER)).alias("turn"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("content"),
        template.escaped(translate(role, "\r\n", "  ")).alias("role"),
        template.escaped(text).alias("text"),
    )


def _assign_parts(turns: DataFrame, overflow_turns: DataFrame) -> DataFrame:
    """Add the ``part`` column. Only the few turns that may fall beyond the first part are shuffled for the lookup."""
    keyed, overflow = (
        df.withColumn("key", struct(*TURN)) for df in (turns, overflow_turns)
    )
    candidates = bloom_semi_join(keyed, "key", overflow).join(
        overflow.select("key", "part"), "key", "left"
    )
    return (
        bloom_anti_join(keyed, "key", overflow)
        .unionByName(candidates, allowMissingColumns=True)
        .fillna({"part": 0})
    )


def _prefix_hashes(digests: DataFrame) -> DataFrame:
    """Return each turn with ``n_turns, hash_a, hash_b``: the length and hash of the prefix ending at that turn.

    The 128-bit rolling hash is the previous prefix's hash XORed with a hash of the new turn and its position.
    Positions and hashes are computed per ``stretch`` (a bucket of turn numbers), then combined with the totals
    of the preceding buckets.
    """
    bucket_window = Window.partitionBy(*STRETCH)
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = digests.withColumn(
        "position", row_number().over(bucket_window.orderBy("turn", "content"))
    )
    sizes = digests.groupBy(*STRETCH).agg(count("*").alias("size"))
    offsets = sizes.select(
        *STRETCH, coalesce(F.sum("size").over(preceding), lit(0)).alias("offset")
    )
    indexed = numbered.join(offsets, list(STRETCH)).withColumn(
        "n_turns", col("offset") + col("position")
    )
    turn_hashes = indexed.withColumns(
        {name: xxhash64(lit(name), "n_turns", "content") for name in HASHES}
    )

    totals = turn_hashes.groupBy(*STRETCH).agg(
        *(bit_xor(name).alias(name) for name in HASHES)
    )
    preceding_hashes = totals.select(
        *STRETCH,
        *(
            coalesce(bit_xor(name).over(preceding), lit(0)).alias(f"carried_{name}")
            for name in HASHES
        ),
    )
    cumulative = bucket_window.orderBy("n_turns").rowsBetween(
        Window.unboundedPreceding, 0
    )
    hash_cols = (
        bit_xor(name).over(cumulative).bitwiseXOR(col(f"carried_{name}")).alias(name)
        for name in HASHES
    )
    return turn_hashes.join(preceding_hashes, list(STRETCH)).select(
        *TURN, "n_turns", *hash_cols
    )


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` for each distinct conversation that is not a proper prefix of another.

    Both sides of the anti-join are aggregated first, so a very common prefix or conversation cannot skew it.
    """
    convs = (
        prefixes.groupBy("conv_id")
        .agg(F.max(struct(*PREFIX)).alias("whole"))
        .select("conv_id", "whole.*")
    )
    proper_prefixes = prefixes.join(
        convs.select("conv_id", "n_turns"), ["conv_id", "n_turns"], "left_anti"
    )
    deduped = convs.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    return deduped.join(
        proper_prefixes.select(*PREFIX).distinct(), list(PREFIX), "left_anti"
    ).select("conv_id")


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return concat(
        lit(template.before_role),
        turn.role,
        lit(template.after_role),
        turn.text,
        lit(template.after_text),
    )


def _trained_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(state: Column, turn: Column) -> Column:
        start = (
            state.length
            + len(template.before_role)
            + length(turn.role)
            + len(template.after_role)
        )

        def update_state(end: Column) -> Column:
            span = struct(start.alias("start"), end.alias("end"))
            spans = when(
                turn.role == template.trained_role, array_append(state.spans, span)
            ).otherwise(state.spans)
            return struct(end.alias("length"), spans.alias("spans"))

        return bind(start + length(turn.text) + len(template.after_text), update_state)

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    return aggregate(
        turns,
        struct(lit(0).cast("long").alias("length"), empty_spans.alias("spans")),
        add_turn,
    ).spans
