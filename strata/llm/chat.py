"""Chat transcripts for training, rebuilt from event logs.

A log holds what happened in a conversation: messages, streamed deltas, edits
and regenerated answers.  Folding it gives the final messages, which are then
rendered with turn markers.  Texts cannot forge a marker: control strings in
them are escaped, and the escape can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import let

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|``, ..., so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id, position, role, text``.

    ``events`` has ``conv_id``, ``seq`` (order), ``message`` (which message
    of the conversation it is about), ``kind``, ``role`` and ``text``.  A
    ``delta`` is appended to its message; an ``edit`` or ``regenerate``
    replaces what the message said so far.  A message stands where its first
    event stands, with the role that its events name first.  Null texts are
    empty and null roles too.  Messages of one event each that repeat an id
    are all kept; events with equal ``seq`` are ordered by kind, role and text.
    """
    event = F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    replaces = lambda e: F.coalesce(e["kind"].isin("edit", "regenerate"), F.lit(False))
    last = F.array_max(F.transform("log", lambda e, i: F.when(replaces(e), i).otherwise(-1)))
    streamed = F.exists("log", lambda e: F.coalesce(e["kind"] == "delta", F.lit(False)))

    def whole(at: Column) -> Column:
        said = F.slice("log", F.greatest(at, F.lit(0)) + 1, F.size("log"))
        role = F.coalesce(F.get(F.filter("log", lambda e: e["role"] != ""), 0)["role"], F.lit(""))
        return F.array(F.struct(F.get("log", 0)["seq"].alias("position"), role.alias("role"),
                                F.array_join(F.transform(said, lambda e: e["text"]), "").alias("text")))

    single = F.transform("log", lambda e: F.struct(e["seq"].alias("position"), e["role"].alias("role"),
                                                   e["text"].alias("text")))
    messages = let(last, lambda at: F.when((at >= 0) | streamed, whole(at)).otherwise(single))
    return logs.select("conv_id", "message", F.explode(messages).alias("m")).select("conv_id", "message", "m.*")


def render(messages: DataFrame) -> DataFrame:
    """Render each conversation: ``conv_id, n_turns, formatted, loss_spans``.

    ``loss_spans`` lists the places of the assistant's texts in ``formatted``
    (start and exclusive end in code points), in order.  A conversation is one
    string and so one task's work, whatever its length.
    """
    role = F.replace(F.replace(F.col("role"), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    turn = F.struct("position", "message", "role", "text",
                    F.concat(F.lit(START), escape(role), F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    none = F.array().cast("array<struct<start:long,end:long>>")

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + F.char_length(t["head"])
        end = start + F.char_length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(t["role"] == "assistant", F.concat(state["spans"], span))
                         .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate("turns", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step,
                        lambda state: state["spans"])
    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.array_join(pieces, "").alias("formatted"), spans.alias("loss_spans"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation as ``array<struct<role,text>>``."""
    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = unescape(F.substr(head, F.lit(len(START) + 1)))
        role = F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\\\0")), F.lit("\\n"), F.lit("\n")),
                         F.lit("\\\0"), F.lit("\\"))
        return F.struct(role.alias("role"), unescape(F.substr(piece, F.char_length(head) + 2)).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, with escapes undone."""
    cut = lambda s: F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    return F.array_join(F.transform(spans, lambda s: unescape(cut(s))), "")


def digests(rendered: DataFrame) -> DataFrame:
    """Check figures read back from rendered conversations."""
    turns = F.array_join(F.transform(parse(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    back = rendered.select("conv_id", F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"),
                           F.sha2(turns, 256).alias("turns_sha256"),
                           loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                           F.char_length("formatted").cast("long").alias("formatted_chars"))
    return back.select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
