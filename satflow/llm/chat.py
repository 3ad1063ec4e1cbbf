"""Chat transcripts with typed content parts, written as one training text.

A turn's content is a list of parts: text, image, audio or document.  Text is
kept, attachments become placeholders that count on through the conversation,
and a reference list records what each placeholder stands for and how many
tokens a model will expand it to.  Control strings inside a text are escaped
so that no text can open or close a turn, and the escape can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, TAIL = "<|im_start|>", "<|im_end|>\n"

PART = "struct<kind:string,text:string,ref:string,tokens:bigint>"

MEDIA = ("image", "audio", "document")


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: a backslash goes before the bar.

    ``<`` and ``|`` with backslashes between them get one more, so
    :func:`unescaped` always finds the original again.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(0).cast("bigint").alias("tokens")))


def _visit(part: Column, before: Column) -> Column:
    """The text that stands for ``part`` when ``before`` attachments precede it."""
    mark = F.concat(F.lit("<|"), part["kind"], F.lit("_"), (before + 1).cast("string"), F.lit("|>"))
    return F.when(part["kind"].isin(*MEDIA), mark).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))


def _media(parts: Column) -> Column:
    return F.filter(parts, lambda p: p["kind"].isin(*MEDIA))


def _joined(parts: Column) -> Column:
    """The parts with neighbouring texts made one, so that no control string can hide across two."""
    def is_text(part: Column) -> Column:
        return ~F.coalesce(part["kind"].isin(*MEDIA), F.lit(False))

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        text = F.concat(*[F.coalesce(p["text"], F.lit("")) for p in (last, part)])
        return F.when(last.isNotNull() & is_text(last) & is_text(part), F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1), text_part(text))).otherwise(F.concat(done, F.array(part)))

    return F.when(F.size(parts) < 2, parts).otherwise(
        F.aggregate(parts, F.array().cast(f"array<{PART}>"), add))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, segments, attachments``.

    ``turns`` needs ``conv_id, turn, role`` and ``parts`` (an array of
    ``kind, text, ref, tokens``).  Turns are ordered by ``turn``, then role and
    content, so ties and repeated rows have one defined order.  A null role or
    text is empty, null ``parts`` are an empty turn, an unknown kind counts as
    text, and a null ``conv_id`` is a conversation of its own.

    ``segments`` (``start, text, loss``) join to the transcript, see
    :func:`transcript`; ``loss`` marks what a model is trained to write, which
    is each assistant text without its marks.  ``attachments`` lists number,
    kind, reference and expanded tokens of each placeholder in order.

    Positions are running sums over the sorted turns, so a long conversation
    costs no more per turn than a short one.  Its turns do meet in one row.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")),
                     lambda p: p.isNotNull())
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    body = F.array_join(F.transform("parts", lambda p, i: _visit(
        p, F.col("seen") + F.size(_media(F.slice("parts", F.lit(1), i))))), "")
    told = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         _joined(parts).alias("parts"))
            .withColumns({
                "place": F.row_number().over(order),
                "seen": F.coalesce(F.sum(F.size(_media(F.col("parts")))).over(before), F.lit(0))})
            .withColumns({"head": F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit("\n")),
                          "body": body}))
    width = F.length("head") + F.length("body") + len(TAIL)
    told = told.withColumn("at", F.coalesce(F.sum(width).over(before), F.lit(0)))
    text_at = F.col("at") + F.length("head")
    told = told.select(
        "conv_id", "place", F.transform(_media(F.col("parts")), lambda m, i: F.struct(
            (F.col("seen") + i + 1).alias("number"), m["kind"].alias("kind"), m["ref"].alias("ref"),
            m["tokens"].alias("tokens"))).alias("media"),
        F.array(F.struct(F.col("at").alias("start"), F.col("head").alias("text"),
                         F.lit(False).alias("loss")),
                F.struct(text_at.alias("start"), F.col("body").alias("text"),
                         (F.col("role") == "assistant").alias("loss")),
                F.struct((text_at + F.length("body")).alias("start"), F.lit(TAIL).alias("text"),
                         F.lit(False).alias("loss"))).alias("segments"))
    chats = told.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("place", "segments", "media"))).alias("turns"))
    return chats.select("conv_id", "n_turns", F.flatten("turns.segments").alias("segments"),
                        F.flatten("turns.media").alias("attachments"))


def transcript(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """What a model is trained to write, in order and without escapes."""
    kept = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(kept, lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a transcript as ``role``, line break and text, without escapes."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: unescaped(F.substr(t, F.lit(len(OPEN) + 1))))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of each formatted conversation, read back from its transcript.

    ``turns`` has ``conv_id, turn, role, text``.
    """
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    told = chats.select("conv_id", "n_turns", transcript(F.col("segments")).alias("formatted"),
                        loss_text(F.col("segments")).alias("loss"))
    turns_read = read_turns(F.col("formatted"))
    return told.select(
        "conv_id", F.size(turns_read).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns_read, lambda t: F.concat(t, F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
