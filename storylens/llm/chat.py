"""Format chat logs for training: rebuild the final messages from events, then render them.

A chat service logs what happens, not how a conversation ended: replies arrive in small pieces, users edit
what they sent, replies are generated anew.  An event belongs to a conversation and a message and has a
sequence number.  Its kind says what it does to the message:

* ``message`` opens it and tells its role; ``text`` is what it says so far;
* ``delta`` adds ``text`` to its end;
* ``edit`` replaces all of it by ``text``;
* ``regenerate`` replaces it likewise, usually by nothing, and deltas follow.

Messages stand in the order in which they were opened, so a late edit does not move one.

Rendered turns read ``### role: text</turn>`` and a line end.  Control strings inside texts are escaped,
so no text can pose as a turn, and ``turns_of`` reads the exact messages back.  A rendered conversation is a
list of segments with the flag ``loss``, which marks what a model is trained to say.

Events are folded per message before messages are gathered per conversation, so a conversation with very
many events is spread over tasks; only its final text has to fit into one row.  All expressions are built in.

Defined results: repeated events count once; events with equal numbers are taken by kind, then text; NULL
texts are empty; a message without a role, or never opened, has the role NULL, rendered as an empty one;
empty logs give no rows; other columns are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "### "
ROLE_END = ": "
TURN_END = "</turn>"
LINE_END = "\n"
# What escaped texts have in place of a backslash and of control strings; roles may hold no colon either.
ESCAPES = {"\\": "\\b", TURN: "\\t", TURN_END: "\\e"}
ROLE_ESCAPES = ESCAPES | {":": "\\c"}
# Kinds of event after which nothing of the message's earlier text is left.
FRESH = ("message", "edit", "regenerate")


def _escaped(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    for plain, code in escapes.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescaped(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    """The inverse: the backslash comes last, as every other code begins with one."""
    for plain, code in reversed(escapes.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, opened, message, role, text``: every message as its last event left it.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``.
    """
    log = F.sort_array(F.collect_set(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    held = events.groupBy("conv_id", "message").agg(
        F.coalesce(F.min(F.when(F.col("kind") == "message", F.col("seq"))), F.min("seq")).alias("opened"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"), log.alias("log"))
    # Texts before the last fresh start are gone; what follows it is joined once, however many pieces it has.
    begun = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(*FRESH), i)))
    held = held.withColumn("begun", F.coalesce(begun, F.lit(0)))
    last = F.slice("log", F.col("begun") + 1, F.size("log"))
    return held.select("conv_id", "opened", "message", "role",
                       F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``conv_id, segments``: each conversation as segments ``(text, loss)`` that joined give the formatted text.

    Only the texts of roles in ``trained`` carry ``loss``; marks and other roles do not.
    """
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    role = _escaped(F.coalesce("role", F.lit("")), ROLE_ESCAPES)
    loss = F.coalesce(F.col("role").isin(*trained), F.lit(False))
    turn = F.array(segment(F.concat(F.lit(TURN), role, F.lit(ROLE_END)), F.lit(False)),
                   segment(_escaped(F.col("text")), loss),
                   segment(F.lit(TURN_END + LINE_END), F.lit(False)))
    turns = messages.select("conv_id", F.struct("opened", "message", turn.alias("turn")).alias("t"))
    held = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return held.select("conv_id", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What a model is trained to say, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"])), "")


def turns_of(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted text; a NULL role reads back as an empty one."""
    # The last turn's end is followed by nothing, which is no turn.
    parts = F.split(text, F.lit(TURN_END + LINE_END), -1)
    parts = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substr(part, F.lit(len(TURN) + 1)), ROLE_END, 1)
        said = F.substr(part, F.length(role) + len(TURN + ROLE_END) + 1)
        return F.struct(_unescaped(role, ROLE_ESCAPES).alias("role"), _unescaped(said).alias("text"))
    return F.transform(parts, turn)
