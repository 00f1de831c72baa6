"""Chats rebuilt from an event log and formatted for training.

A log holds one row for each event: ``conv_id``, ``seq`` (order within the
conversation), ``turn``, ``role``, ``kind`` and ``text``. A message is the
fold of its events in order:

* ``delta`` appends its text, as a model streams an answer;
* ``edit`` replaces all text so far;
* ``regenerate`` discards all text so far; deltas follow.

Turns follow each other by number. A null text is empty, a null role is an
empty role, a null kind is a delta.

Template: ``[INST]role\\ntext[/INST]`` for turns to read and
``<s>role\\ntext</s>`` for turns to learn. Control strings inside a text, and
backslashes, get a backslash, so that no text can open or close a turn and
``parsed_turns`` restores every text exactly. Formatted text comes in
segments that say whether they count for the loss.

All steps are DataFrame operations. Messages are folded apart from each
other, so a long conversation meets in one task only where its output row is
put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
READ, LEARN = ("[INST]", "[/INST]"), ("<s>", "</s>")

# The second character of a control string, seen from behind its first.
_CONTROL = r"(?<=<)(?=/?s>)|(?<=\[)(?=/?INST\])"
_TURN = r"(?s)(?:\[INST\]|<s>)((?:[^\\\n]|\\.)*+)\n(.*?)(?:\[/INST\]|</s>)"


def escaped(text: Column) -> Column:
    """``text`` without control strings; see ``restored``."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"\\")


def restored(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and the final ``text`` of every message.

    What comes before the last edit or regeneration has no effect, so the
    text is that of the events from there on. The role is that of the first
    event that names one. Events that repeat a ``seq`` follow by kind and text.
    """
    event = F.struct(
        "seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role"
    )
    log = events.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(event)).alias("log"))
    restarts = F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i))
    last = F.greatest(F.coalesce(F.array_max(restarts), F.lit(0)), F.lit(0))
    valid = F.slice("log", last + 1, F.size("log"))
    texts = F.transform(valid, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    return log.select("conv_id", "turn", F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"), F.array_join(texts, "").alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments``, an array of ``text`` and ``loss``.

    The segments' texts, joined, are the formatted conversation. Text of the
    assistant is to be learned; its header and end mark are not."""
    learned = F.col("role") == LEARNED_ROLE
    mark = lambda i: F.when(learned, LEARN[i]).otherwise(READ[i])
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    role = F.regexp_replace(escaped(F.col("role")), r"\n", "\\\\\n")
    parts = F.array(
        segment(F.concat(mark(0), role, F.lit("\n")), F.lit(False)),
        segment(escaped(F.col("text")), learned),
        segment(mark(1), F.lit(False)),
    )
    turns = messages.select("conv_id", F.struct("turn", parts.alias("parts")).alias("part"))
    joined = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return joined.select("conv_id", F.flatten(F.transform("parts", lambda x: x["parts"])).alias("segments"))


def rendered(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda x: x["text"]), "")


def parsed_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of each turn, read back from a formatted conversation."""
    group = lambda i: F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(i))
    return F.zip_with(group(1), group(2), lambda role, text: F.struct(restored(role).alias("role"), restored(text).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, without escapes."""
    learned = F.filter(segments, lambda x: x["loss"])
    return F.array_join(F.transform(learned, lambda x: restored(x["text"])), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """One row for each conversation with what can be read back from its
    format: number and SHA-256 of its turns (role, line break, text, line
    break), length and SHA-256 of the text to learn, and the full length."""
    chats = format_conversations(fold_messages(events)).select("conv_id", "segments", rendered(F.col("segments")).alias("formatted"))
    chats = chats.select("conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
