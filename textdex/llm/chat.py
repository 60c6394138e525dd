"""Training windows from chat conversations.

A conversation becomes one or more formatted texts of a limited number of
tokens. Windows end between turns. Running sums of the turns' tokens decide
where, so no step goes through a conversation turn by turn. Every window
repeats the system turn and some turns before its own as context; the loss
mask leaves these out, so each assistant turn is learnt from once.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings
inside roles and texts get a backslash after their first character (one more
if there are some already), which :func:`unescape` takes out again. That
covers these marks and the common ones of other chat templates, which a
tokenizer might take for control tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textdex.llm.tables import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: First characters of control strings, and how they may go on: <|...|>, <s>, </s>, [INST], [/INST].
FIRST, REST = r"[<\[]", r"\||/?s>|/?INST\]"
#: Turns whose tokens are added up together before the running sums.
TURNS_ADDED = 256


def escape(text: str | Column) -> Column:
    return F.regexp_replace(text, rf"({FIRST})(\\*)(?={REST})", r"$1\\$2")


def unescape(text: str | Column) -> Column:
    return F.regexp_replace(text, rf"({FIRST})\\(\\*)(?={REST})", r"$1$2")


def formatted_turn(role: str | Column, text: str | Column) -> Column:
    """A turn as windows hold it, with its marks."""
    return F.concat(F.lit(TURN), escape(role), F.lit(TEXT), escape(text), F.lit(END))


def most_tokens(role: str | Column, text: str | Column) -> Column:
    """The most tokens that a turn and its marks can take: a token of a
    byte-level vocabulary holds at least one UTF-8 byte."""
    return F.octet_length(formatted_turn(role, text)).cast("long")


def chat_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    tokens: str | None = None,
) -> DataFrame:
    """Format conversations ``(conv_id, turn, role, text)`` as windows:
    ``(conv_id, window, formatted, n_repeated, n_turns, loss)``.

    Turns go in the order of ``turn``, null last; equal numbers by role and
    text. A null role or text counts as empty. Windows of a conversation are
    numbered upwards with gaps. ``formatted`` starts with ``n_repeated`` turns
    of context, then come the window's own ``n_turns``. ``loss`` lists the
    start (from 0) and length in characters of each text to learn from: those
    of the window's own assistant turns.

    ``tokens`` names a column with the exact tokens of each
    :func:`formatted_turn`. Without it, or where it is null, every UTF-8 byte
    counts as a token. That holds for every text and byte-level vocabulary,
    but fills windows to a fraction only, so give exact counts for training.

    ``budget`` covers the system turn (a conversation's first, if its role is
    ``system``), turns before the window, and its own turns. Of those before,
    the last ``history`` tokens are repeated, and the last turn even if it is
    longer; what does not fit is left out. Only a turn that does not fit
    together with the system turn exceeds the budget. Where bytes are counted,
    so can an answer with its question and the system turn: few texts take a
    token for each byte, so the question stays.
    """
    empty = F.lit("")
    given = F.lit(None).cast("long") if tokens is None else F.col(tokens).cast("long")
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"), given.alias("tokens")
    )
    turns = turns.withColumn("tokens", F.coalesce("tokens", most_tokens("role", "text")))
    placed = stored(_running_sums(turns), "chat-turns")

    first = placed.where((F.col("place") == 0) & (F.col("role") == "system"))
    system = first.select(F.col("conv_id").alias("of"), F.col("tokens").alias("system_tokens"))
    room = F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(history + 1))
    is_system = (F.col("place") == 0) & F.col("system_tokens").isNotNull()
    start = F.col("before") - F.coalesce("system_tokens", F.lit(0))
    # A question and its answer stay together, if both fit.
    together = F.col("question") + F.col("tokens") + F.col("answer") <= F.col("room")
    end = start + F.col("tokens") + F.when(together, F.col("answer")).otherwise(0)
    start = start - F.when(together, F.col("question")).otherwise(0)
    # Of the turns that lie within one stretch of `room` tokens, all fit in a window; a turn
    # across the border of two stretches is a window between theirs.
    stretch = F.floor(start / F.col("room"))
    across = (F.floor((end - 1) / F.col("room")) > stretch).cast("long")
    own = (
        placed.join(system, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .withColumn("room", room)
        .withColumn("window", F.when(is_system, F.lit(0)).otherwise(2 * stretch + across))
        .select("conv_id", "turn", "place", "role", "text", "tokens", "before", "window", "system_tokens", "room", "answer", is_system.alias("is_system"))
    )
    free = F.lit(budget) - F.coalesce(F.max("system_tokens"), F.lit(0)) - F.sum("tokens")
    starts = own.where("not is_system").groupBy("conv_id", "window").agg(
        F.min("before").alias("window_start"), F.min("place").alias("window_place"), free.alias("free")
    )
    starts = starts.select(F.col("conv_id").alias("of"), F.col("window").alias("to"), "window_start", "window_place", "free")
    # What is repeated reaches back less than two stretches, so a turn can serve the next four windows.
    later = own.where("not is_system").withColumn("to_window", F.explode(F.sequence(F.col("window") + 1, F.col("window") + 4)))
    back = F.col("window_start") - F.col("before")
    fits = back <= F.col("free")
    is_last = F.col("place") == F.col("window_place") - 1
    asked = F.lit(tokens is None) & is_last & (F.col("answer") > 0) & (back <= F.col("room"))
    repeated = later.join(
        starts,
        F.col("conv_id").eqNullSafe(F.col("of"))
        & (F.col("to_window") == F.col("to"))
        & ((fits & ((back <= history) | is_last)) | asked),
    )
    prompts = own.where("is_system").join(starts.where("to > 0"), F.col("conv_id").eqNullSafe(F.col("of")))
    columns = ["conv_id", "window", "place", "role", "text", "own"]
    pieces = (
        own.withColumn("own", F.lit(True)).select(columns)
        .unionByName(repeated.withColumn("own", F.lit(False)).withColumn("window", F.col("to")).select(columns))
        .unionByName(prompts.withColumn("own", F.lit(False)).withColumn("window", F.col("to")).select(columns))
    )
    return _formatted(pieces)


def _running_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's ``place`` in its conversation, the tokens ``before`` it,
    and those of the ``question`` it answers or the ``answer`` it gets, 0 if
    there is none or it lies in another stretch of turns. Sums over stretches of turns come first, so that a conversation with a
    great part of all turns is spread over many tasks."""
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / TURNS_ADDED), F.lit(1 << 62)))
    sums = turns.groupBy("conv_id", "part").agg(F.sum("tokens").alias("_tokens"), F.count("*").alias("_turns"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("conv_id").alias("of"),
        F.col("part").alias("of_part"),
        F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum("_turns").over(earlier), F.lit(0)).alias("turns_before"),
    )
    inside = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    answers, asks = F.col("role") == "assistant", ~F.col("role").isin("assistant", "system")
    question = F.when(answers & F.lag(asks).over(inside), F.lag("tokens").over(inside)).otherwise(0)
    answer = F.when(asks & F.lead(answers).over(inside), F.lead("tokens").over(inside)).otherwise(0)
    before = F.coalesce(F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        turns.withColumn("_place", F.row_number().over(inside) - 1)
        .withColumn("_before", before)
        .withColumn("question", question)
        .withColumn("answer", answer)
        .join(sums, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .select(
            "conv_id", "turn", "role", "text", "tokens", "question", "answer",
            (F.col("_place") + F.col("turns_before")).alias("place"),
            (F.col("_before") + F.col("tokens_before")).alias("before"),
        )
    )


def _formatted(pieces: DataFrame) -> DataFrame:
    head = F.concat(F.lit(TURN), escape("role"), F.lit(TEXT))
    body = escape("text")
    piece = F.struct(
        "place",
        "own",
        F.concat(head, body, F.lit(END)).alias("formatted"),
        F.length(head).cast("long").alias("head"),
        F.length(body).cast("long").alias("body"),
        ((F.col("role") == "assistant") & F.col("own")).alias("learnt"),
    )
    windows = pieces.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(piece)).alias("turns"))
    # Where each learnt text starts: the sum of lengths so far, its own head added.
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + t["head"] + t["body"] + len(END)).alias("at"),
            F.when(
                t["learnt"],
                F.concat(acc["spans"], F.array(F.struct((acc["at"] + t["head"]).alias("start"), t["body"].alias("length")))),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    own = F.size(F.filter("turns", lambda t: t["own"]))
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("turns", lambda t: t["formatted"]), "").alias("formatted"),
        (F.size("turns") - own).alias("n_repeated"),
        own.alias("n_turns"),
        spans.alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Turn formatted windows into conversations again and sum them up:
    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, n_windows)``.

    ``turns_sha256`` is the digest of role, line feed, text, line feed of each
    turn, ``loss_sha256`` that of all text under the loss mask.
    """
    parts = F.slice(F.split("formatted", r"<\|turn\|>"), F.col("n_repeated") + 2, F.greatest("n_turns", F.lit(1)))
    said = F.transform(parts, lambda p: unescape(F.regexp_replace(F.regexp_replace(p, r"<\|text\|>", "\n"), r"<\|end\|>$", "\n")))
    learnt = F.transform("loss", lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    each = windows.select(
        "conv_id",
        F.struct("window", F.array_join(said, "").alias("said"), F.array_join(learnt, "").alias("learnt")).alias("w"),
        "n_turns",
        F.length("formatted").alias("chars"),
    )
    whole = each.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("w")).alias("w"),
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    said = F.array_join(F.transform("w", lambda w: w["said"]), "")
    learnt = F.array_join(F.transform("w", lambda w: w["learnt"]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
