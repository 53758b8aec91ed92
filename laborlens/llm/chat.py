"""Chat formatting: turns of a conversation become one training text with loss flags.

A declarative ``ChatTemplate`` names the strings around each turn, the roles whose
text is learned, and the allowed role order as a finite-state machine. Only
DataFrame functions are used.

Control strings never appear inside a formatted text: every ``<|`` of a role or
text gets a backslash in between (``<\\|``), and backslashes already there get one
more, so the change can be undone exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_BREAK_IN_ROLE = "<|nl|>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, learned roles, and which role may follow which.

    ``turns`` maps a state to the roles allowed next; a turn's role is the next
    state. ``start`` is the state before the first turn, and a conversation may
    end in any state of ``ends``. Markers must begin with ``<|``.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    turns: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    ends: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE_BREAK_IN_ROLE))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(LINE_BREAK_IN_ROLE), F.lit("\n")))


def _n_valid_turns(roles: Column, template: ChatTemplate) -> Column:
    """How many leading turns the state machine accepts."""
    allowed = F.array(*[F.lit(f"{state}\n{role}")
                        for state, nexts in template.turns.items() for role in nexts])
    begin = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("taken"),
                     F.lit(True).alias("ok"))

    def step(at: Column, role: Column) -> Column:
        ok = at["ok"] & F.array_contains(allowed, F.concat(at["state"], F.lit("\n"), role))
        return F.struct(role.alias("state"), (at["taken"] + ok.cast("int")).alias("taken"),
                        ok.alias("ok"))

    return F.aggregate(roles, begin, step, lambda at: at["taken"])


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: its formatted text as segments with loss flags.

    Input: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored. Turns
    are taken in order of ``turn`` (nulls first; equal turns by role, then text, each
    kept). A null role or text counts as empty. A conversation in a role order that
    the template forbids is formatted all the same and has ``valid`` false.

    Returns ``conv_id``, ``segments`` array<struct<text, loss>> whose texts in order
    make up the formatted conversation, ``n_valid_turns`` (turns before the first
    one out of order) and ``valid``.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            part(F.concat(F.lit(template.begin), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
            part(escape(t["text"]), t["role"].isin(*template.learned)),
            part(F.lit(template.end), F.lit(False)))

    taken = _n_valid_turns(F.transform("turns", lambda t: t["role"]), template)
    last = F.element_at("turns", -1)["role"]
    return (grouped
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    taken.alias("n_valid_turns"), F.size("turns").alias("n"), last.alias("last"))
            .select("conv_id", "segments", "n_valid_turns",
                    ((F.col("n_valid_turns") == F.col("n")) & F.col("last").isin(*template.ends))
                    .alias("valid")))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_texts(segments: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text as array<struct<role, text>>, exactly as they were."""
    turns = F.slice(F.split(formatted, rf"\Q{template.begin}\E"), 2, 2_000_000_000)

    def parse(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        body = F.substr(turn, F.length(head) + 2,
                        F.length(turn) - F.length(head) - F.lit(1 + len(template.end)))
        return F.struct(_unescape_role(head).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, parse)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format every conversation, read the result back, and return digests of what was read.

    ``turns_sha256`` covers role, line break, text, line break of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the learned texts; ``formatted_chars`` is
    the length of the formatted text in code points.
    """
    made = (format_conversations(conversations, template)
            .withColumn("formatted", formatted_text(F.col("segments")))
            .withColumn("loss_text", F.array_join(learned_texts(F.col("segments")), ""))
            .withColumn("read", parse_turns(F.col("formatted"), template)))
    as_read = F.array_join(F.transform(
        "read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(as_read, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_valid_turns", "valid")


def conversation_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``conversation_digests`` of the ``conversations`` table."""
    return conversation_digests(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
