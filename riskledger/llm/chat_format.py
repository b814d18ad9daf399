"""Chat transcripts rebuilt from an event log and rendered for training.

The log holds one row per event of a conversation: a ``message`` begins a
turn, a ``delta`` appends streamed text to the current one, an ``edit``
replaces the text of an earlier one and ``regenerate`` starts the current one
over.  Events are ordered within each conversation and folded into final
messages with window functions; nothing runs in Python.

A rendered turn is ``<|turn|>ROLE<|text|>TEXT<|end|>`` and a line break.  A
backslash is put into every ``<|`` of roles and texts (``<\\|``), and one more
where backslashes stand there already, so markers never occur inside a text
and removing one backslash gives it back exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Break up every control string of ``text`` with one backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: (conv_id, message, role, text).

    ``events`` has conv_id, seq, kind, role, text and target (the number, from
    0, of the message that an edit replaces; null elsewhere).  Equal ``seq``
    values are ordered by kind, role and text.  A message keeps the role of
    its first event; null texts count as empty.  The first event of a
    conversation begins a message whatever its kind, a null or unknown kind
    counts as ``message``, and an edit of a message that never began is void.
    """
    in_order = Window.partitionBy("conv_id").orderBy("seq", "_kind", "role", "text", "target")
    of_message = Window.partitionBy("conv_id", "message")
    known = F.col("kind").isin("delta", "edit", "regenerate")
    log = events.select("conv_id", "seq", "role", F.coalesce("text", F.lit("")).alias("text"), "target", F.when(known, F.col("kind")).otherwise("message").alias("_kind"))
    log = log.withColumn("_at", F.row_number().over(in_order))
    begins = (F.col("_kind") == "message") | (F.col("_at") == 1)
    log = log.withColumn("_begins", begins).withColumn("_current", F.sum(begins.cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    log = log.withColumn("message", F.when((F.col("_kind") == "edit") & ~begins, F.coalesce("target", "_current")).otherwise(F.col("_current")))
    restart = F.max(F.when(F.col("_kind") != "delta", F.col("_at"))).over(of_message)
    log = log.withColumn("_restart", F.coalesce(restart, F.lit(0)))
    pieces = F.array_sort(F.collect_list(F.when(F.col("_at") >= F.col("_restart"), F.struct("_at", "text"))))
    messages = log.groupBy("conv_id", "message").agg(
        F.min_by("role", F.when(F.col("_begins"), F.col("_at"))).alias("role"),
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"),
        F.max("_begins").alias("_began"),
    )
    return messages.where("_began").drop("_began")


def render_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One transcript per conversation: (conv_id, formatted, loss_spans).

    ``loss_spans`` lists the (start, length) in ``formatted``, in code points,
    of each text of ``trained_role``: the loss mask of training.  A null role is
    rendered as empty.  A conversation becomes one string, so it must fit into
    one row.
    """
    so_far = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    turns = messages.select("conv_id", "message", F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("_trained"), head.alias("_head"), escape(F.coalesce("text", F.lit(""))).alias("_text"))
    turns = turns.withColumn("_turn", F.concat("_head", "_text", F.lit(END)))
    start = F.coalesce(F.sum(F.length("_turn")).over(so_far), F.lit(0)) + F.length("_head")
    turns = turns.withColumn("_start", start)
    span = F.when(F.col("_trained"), F.struct(F.col("_start").alias("start"), F.length("_text").cast("long").alias("length")))
    ordered = F.array_sort(F.collect_list(F.struct("message", "_turn")))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(ordered, lambda t: t["_turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript as an array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(F.substring(t, len(TURN) + 1, 2**31 - 1), r"<\|text\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def message_events(rows: DataFrame) -> DataFrame:
    """An event log from plain conversation rows (conv_id, turn, role, text), one message each."""
    return rows.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text", F.lit(None).cast("long").alias("target"))


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Fold an event log and render it: (conv_id, formatted, loss_spans)."""
    return render_conversations(fold_events(events), trained_role)


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """What a transcript gives when read back: turn and loss digests and lengths per conversation."""
    turns = read_turns(F.col("formatted"))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = transcripts.withColumns({"_turns": turns, "_loss": read_loss_text(F.col("formatted"), F.col("loss_spans"))})
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
