"""Deduplicate logged conversations and render them as training text.

A chat service that logs the full history with every request stores a conversation of ``n`` exchanges ``n`` times,
each snapshot a prefix of the next. Training on all of them would overrepresent the early turns.

Every turn gets a 128-bit rolling hash of the preceding turns. A conversation is an earlier snapshot if and only if
its full hash is one of these prefix hashes, so one anti-join leaves the maximal conversations. The hash is an XOR of
position-keyed turn hashes, so very long conversations can be hashed in slices. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.plans.ordering import RunningAggregates
from shelfscore.plans.scratch import materialize, materialize_with_count
from shelfscore.plans.skew import HotKeys

_TURN_KEY = ["conversation", "turn", "digest"]
_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn. Defaults to ChatML.

    A turn is the concatenation of ``start``, the role, ``after_role``, the message, ``end`` and ``after_turn``.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def defuse(self, content: Column) -> Column:
        """Escape turn markers in a role or message by inserting a space, so content cannot inject another turn."""
        for marker in filter(None, (self.start, self.end)):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
            )
        return content


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render every conversation that is not a prefix of a longer one.

    Expects the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``: the ``start`` and
    exclusive ``end`` character offsets of each message from the trained role, including its end marker.
    Conversations longer than ``turns_per_part`` turns are split across rows, numbered by a zero-based ``part``.

    Conversations are compared by their ordered roles and texts, regardless of turn numbers. Of ``n_copies``
    duplicates, the smallest id is kept. Duplicate rows count once. Distinct turns with the same number are all kept,
    ordered by hash, and null turn numbers sort last. A null role becomes ``unknown``, a null text becomes empty, and
    rows with a null id form one conversation. Messages are never truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    messages = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "digest"
        ),
        role.alias("role"),
        text.alias("text"),
    )
    turn_keys, turn_count = materialize_with_count(
        messages.select(*_TURN_KEY).distinct(), "turns"
    )
    hot_keys = HotKeys.find(turn_keys, "conversation", at_most=turn_count)
    hashed = materialize(_with_prefix_hashes(turn_keys, hot_keys), "turn-prefixes")
    maximal = materialize(_find_maximal_conversations(hashed), "maximal-chats")

    # Regular conversations are grouped with a single shuffle of their texts. Very long ones (hot keys) get each
    # turn's position by joining on the turn key instead, and are grouped only by part to avoid skew.
    is_hot = hot_keys.shards > 1
    deduplicated = (
        messages.filter(~is_hot).repartition("conversation").dropDuplicates(_TURN_KEY)
    )
    position = (
        F.row_number().over(
            Window.partitionBy("conversation").orderBy("turn", "digest")
        )
        - 1
    )
    regular_turns = deduplicated.withColumn("position", position).join(
        maximal, "conversation"
    )
    rendered = _render(regular_turns, template, turns_per_part)
    if hot_keys:
        positions = hot_keys.join(
            hashed.filter(is_hot).select(*_TURN_KEY, "position"),
            maximal,
            scatter_by=["position"],
        )
        hot_turns = (
            messages.filter(is_hot).dropDuplicates(_TURN_KEY).join(positions, _TURN_KEY)
        )
        rendered = rendered.union(_render(hot_turns, template, turns_per_part))
    return rendered


def _with_prefix_hashes(turn_keys: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add each turn's zero-based ``position`` and prefix hashes ``before`` (exclusive) and ``through`` (inclusive)."""
    running = RunningAggregates(turn_keys, hot_keys, ["turn", "digest"])
    rows = running.count_before(running.rows, "position")
    hash_halves = {
        name: F.xxhash64(F.lit(name), "position", "digest") for name in ("low", "high")
    }
    for name, turn_hash in hash_halves.items():
        rows = running.xor_before(rows, turn_hash, name)
    inclusive = F.struct(
        *(
            turn_hash.bitwiseXOR(F.col(name)).alias(name)
            for name, turn_hash in hash_halves.items()
        )
    )
    return rows.select(
        *_TURN_KEY,
        "position",
        F.struct(*hash_halves).alias("before"),
        inclusive.alias("through"),
    )


def _find_maximal_conversations(hashed: DataFrame) -> DataFrame:
    """Deduplicate conversations by hash and drop those that are a proper prefix of another.

    Returns the ``conversation`` with the smallest id in each remaining group, with ``n_turns`` and ``n_copies``.
    """
    conversation_hashes = hashed.groupBy("conversation").agg(
        F.max_by("through", "position").alias("hash"), F.count("*").alias("n_turns")
    )
    deduplicated = conversation_hashes.groupBy("hash").agg(
        F.struct(F.min("conversation.conv_id").alias("conv_id")).alias("conversation"),
        F.max("n_turns").alias("n_turns"),
        F.count("*").alias("n_copies"),
    )
    proper_prefixes = (
        hashed.filter(F.col("position") > 0)
        .select(F.col("before").alias("hash"))
        .distinct()
    )
    return deduplicated.join(proper_prefixes, "hash", "left_anti").drop("hash")


def _render(turns: DataFrame, template: ChatTemplate, turns_per_part: int) -> DataFrame:
    header = F.concat(
        F.lit(template.start),
        template.defuse(F.col("role")),
        F.lit(template.after_role),
    )
    rendered = F.struct(
        "position",
        F.concat(
            header,
            template.defuse(F.col("text")),
            F.lit(template.end + template.after_turn),
        ).alias("text"),
        F.when(F.col("role") == template.trained_role, F.length(header)).alias(
            "trained_from"
        ),
    )
    part = F.floor(F.col("position") / turns_per_part).alias("part")
    parts = turns.groupBy("conversation", part, "n_turns", "n_copies").agg(
        F.sort_array(F.collect_list(rendered)).alias("turns")
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["length"] + F.length(turn["text"])
        start = acc["length"] + turn["trained_from"]
        span = F.struct(
            start.alias("start"), (end - len(template.after_turn)).alias("end")
        )
        spans = F.when(start.isNull(), acc["spans"]).otherwise(
            F.array_append(acc["spans"], span)
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    text = F.array_join("turns.text", "")
    spans = F.aggregate("turns", initial, accumulate_spans)["spans"]
    metadata_columns = "conversation.conv_id", "part", "n_turns", "n_copies"
    return parts.select(
        *metadata_columns, text.alias("text"), spans.alias("trained_spans")
    )
