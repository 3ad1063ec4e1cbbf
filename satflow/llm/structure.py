"""Cheapest repair of the order of speakers in conversations.

A repaired conversation is empty, or an optional system turn and then pairs of
user and assistant.  Turns may be kept, given the other role, deleted or inserted,
each at its price, and an audit text names the edits in order.

The way through all edits is a shortest path whose weights are single large
whole numbers: the high digits are the price, and below them each edit has a
digit at the place where it stands in the audit, with zeros after the last.
The smallest number is thus the cheapest repair and, among equally cheap ones,
the one whose audit comes first; nothing else has to be decided.  A number is kept
as an array of 60-bit limbs under its price, and Spark compares such arrays
just as it compares whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satflow.llm.common import SPACES, let

#: The edits in the order of their letters; each one's place is its digit.
EDITS = ["", "D", "I", "K", "R"]
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
#: Prices: a deleted turn, an inserted or a re-roled one, and a truncated one that stays.
DELETED, CHANGED, CUT = 4, 3, 3
#: Digits of three bits in a limb.
DIGITS = 20


def _led_by(digit: int, price: Column | int, rest: Column) -> Column:
    """The weight of an edit followed by what ``rest`` stands for: all digits move down by one."""
    top = 3 * (DIGITS - 1)

    def limb(x: Column, i: Column) -> Column:
        above = F.when(i == 1, F.lit(digit).cast("bigint")).otherwise(F.get(rest, i - 1).bitwiseAND(7))
        return F.when(i == 0, x + price).otherwise(F.shiftright(x, 3).bitwiseOR(F.shiftleft(above, top)))

    return F.transform(rest, limb)


def _weight(price: int, digits: list[int], limbs: Column) -> Column:
    """A price and the first digits, followed by zeros."""
    first = sum(d << 3 * (DIGITS - 1 - i) for i, d in enumerate(digits))
    return F.concat(F.array(F.lit(price).cast("bigint"), F.lit(first).cast("bigint")),
                    F.array_repeat(F.lit(0).cast("bigint"), limbs - 1))


def _before(turn: Column, after: Column) -> Column:
    """Smallest weights from the turn on, by what came before it, given those from the next turn on.

    ``new``: nothing yet, ``system``, ``user`` or ``assistant``.
    """
    first = F.substring(turn["role"], 1, 1)
    cut = F.when(turn["cut"], F.lit(CUT)).otherwise(0)

    def spoken(initial: str, rest: Column) -> Column:
        """The turn stays, as it is or in the role that is due."""
        return F.when(~turn["bad"], F.when(first == initial, _led_by(KEEP, cut, rest))
                      .otherwise(_led_by(REROLE, cut + CHANGED, rest)))

    def gone(rest: Column) -> Column:
        return _led_by(DELETE, DELETED, rest)

    system = F.when(~turn["bad"] & (first == "s"), _led_by(KEEP, cut, after["system"]))

    def closed(edits: Column) -> Column:
        """With turns inserted before this one: never more than two, since a pair changes nothing."""
        one = _led_by(INSERT, CHANGED, edits["after_user"])
        return let(F.struct(one.alias("one"), _led_by(INSERT, CHANGED, edits["answer"]).alias("answer")), lambda more: let(
            F.least(more["one"], _led_by(INSERT, CHANGED, more["answer"])), lambda inserted: F.struct(
                F.least(gone(after["new"]), edits["user"], system, inserted).alias("new"),
                F.least(gone(after["system"]), edits["user"], inserted).alias("system"),
                F.least(edits["after_user"], more["answer"]).alias("user"),
                F.least(edits["answer"], more["one"]).alias("assistant"))))

    return let(spoken("u", after["user"]), lambda user: let(F.struct(
        user.alias("user"),
        F.least(gone(after["user"]), spoken("a", after["assistant"])).alias("after_user"),
        F.least(gone(after["assistant"]), user).alias("answer")), closed))


def cheapest(turns: Column) -> Column:
    """The smallest weight of a repair: its price, then the digits of its audit."""
    limbs = F.ceil((2 * F.size(turns) + 3) / DIGITS).cast("int")
    end = F.struct(_weight(0, [], limbs).alias("new"),
                   _weight(2 * CHANGED, [INSERT, INSERT], limbs).alias("system"),
                   _weight(CHANGED, [INSERT], limbs).alias("user"), _weight(0, [], limbs).alias("assistant"))
    return F.aggregate(F.reverse(turns), end, lambda after, turn: _before(turn, after))["new"]


def audit(weight: Column) -> Column:
    """The letters of the edits, in order."""
    names = F.array(*[F.lit(e) for e in EDITS])
    shifts = F.array(*[F.lit(3 * (DIGITS - 1 - i)) for i in range(DIGITS)])
    limbs = F.slice(weight, F.lit(2), F.size(weight) - 1)
    return F.array_join(F.flatten(F.transform(limbs, lambda x: F.transform(
        shifts, lambda by: F.get(names, F.call_function("shiftright", x, by).bitwiseAND(7).cast("int"))))), "")


def repaired(turns: Column, edits: Column) -> Column:
    """The turns after the edits: an array of ``role`` and ``text``."""
    empty = F.struct(F.lit(None).cast("string").alias("role"), F.lit("").alias("text"))

    def change(step: Column, i: Column) -> Column:
        turn, last = F.get(turns, i), F.right(step, F.lit(1))
        role = F.when(last == "K", turn["role"])
        own = F.when(last.isin("K", "R"), F.array(F.struct(role.alias("role"), turn["text"].alias("text"))))
        inserted = F.length(step) - F.length(F.translate(step, "I", ""))
        return F.concat(F.array_repeat(empty, inserted),
                        F.coalesce(own, F.array().cast("array<struct<role:string,text:string>>")))

    # Each step is one turn's edit with the inserts before it; the last may be inserts alone.
    steps = F.regexp_extract_all(edits, F.lit("I*[DKR]|I+$"), F.lit(0))
    return let(F.flatten(F.transform(steps, change)), lambda kept: F.transform(kept, lambda t, i: F.struct(
        F.coalesce(t["role"], F.when((i + F.when(F.substring(F.get(kept, F.lit(0))["role"], 1, 1) == "s", 1).otherwise(0)) % 2 == 0, "user")
                   .otherwise("assistant")).alias("role"), t["text"].alias("text"))))


def repair_conversations(turns: DataFrame, reported: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its faults, the cheapest repair and the repaired turns.

    ``turns`` needs ``conv_id, turn, role`` and ``text``; ``reported`` may name more
    conversations (``conv_id``) that get a row even if they have no turns.  Turns are
    taken in the order of ``turn``, nulls first, then of role and text.

    Of a turn the first fault counts: ``blank`` (white space only), ``duplicate`` (role
    and text stood earlier in the conversation) or ``truncated`` (no ``.``, ``!`` or ``?`` at the
    end).  ``gaps`` is how many numbers are missing between the first and the last
    turn, ``illegal`` how many neighbours do not follow each other rightly.  Blank
    and repeated turns have to go.  ``cost`` and ``audit`` tell the edits: Keep, Rerole,
    Delete, Insert.  ``turns`` are the turns after them.

    A null role or text is empty, so such a turn is blank or gets a new role.  A
    null ``conv_id`` is a conversation of its own.  Repeated rows are duplicates.
    All turns of a conversation meet in one row.
    """
    told = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("there"))
    if reported is not None:
        told = told.unionByName(reported.select("conv_id", F.lit(False).alias("there")).distinct(), allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy("there", "turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    pair = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    told = (told.withColumns({"place": F.row_number().over(order), "pair": F.when(F.lag("there").over(order), pair)})
            .withColumn("again", F.row_number().over(same) > 1)
            .withColumn("fault", F.when(~F.col("there"), None).when(end == "", "blank").when(F.col("again"), "duplicate")
                        .when(~end.isin(".", "!", "?"), "truncated")))
    turn = F.struct("place", "role", "text", F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("bad"),
                    F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("cut"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    chats = told.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.sort_array(F.collect_list(F.when(F.col("there"), turn))).alias("turns"))
    # A projection of its own for each step, so that none is worked out twice.
    weighed = chats.select("*", F.explode(F.array(cheapest(F.col("turns")))).alias("weight"))
    edited = weighed.select("*", F.explode(F.array(audit(F.col("weight")))).alias("audit"))
    return edited.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", F.col("weight")[0].alias("cost"),
                         "audit", repaired(F.col("turns"), F.col("audit")).alias("turns"))


def repair_digests(turns: DataFrame, reported: DataFrame | None = None) -> DataFrame:
    """Repairs with ``repaired_sha256``, a digest of the lines ``role:text``, in place of the turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns, reported).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
