"""Quality rules as weak supervision: rules vote, and their accuracies are learned.

No single rule tells good prose from junk, and demanding that a text pass all
of them throws good texts away.  Here each rule votes good, votes bad or
abstains.  Expectation-maximisation estimates, without labels, how often each
rule is right from how the rules agree, and the posterior probability that a
text is good decides.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.llm.common import SPACES, let, split_words, written
from satflow.sources.tables import table_path

SYMBOLS = "#*$%&|<>"
MARKS = string.punctuation
CAPITALS = string.ascii_uppercase + "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"

#: Measure, the value up to which a rule votes good, and from which it votes bad.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.02, 0.1),
    "word_length": ("abs(try_divide(word_chars, n_words) - 5.1)", 0.7, 1.0),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.05, 0.3),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.05, 0.3),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.05, 0.2),
    "marks": ("try_divide(n_marks, word_chars)", 0.06, 0.12),
}


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many of ``words`` lie in a window of ``width`` words found twice or more.

    Windows are compared by a 64-bit hash.  They are sorted, so the time grows
    with n log n also for a very long text; a text without repeats, the usual
    case, is not sorted at all.
    """
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(r: Column) -> Column:
            same = F.filter(r, lambda x, k: (F.get(r, k - 1)["h"].eqNullSafe(x["h"]))
                            | (F.get(r, k + 1)["h"].eqNullSafe(x["h"])))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def widths(at: Column) -> Column:
            return F.aggregate(
                F.transform(at, lambda p, k: F.least(F.lit(width), F.coalesce(
                    F.get(at, k + 1) - p, F.lit(width)))), F.lit(0), lambda a, b: a + b)

        return let(let(ranked, places), widths)

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))

    return let(let(words, windows), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))).cast("bigint")


def _only(text: Column, chars: str) -> Column:
    """``text`` reduced to ``chars``; listed one by one they make the fastest pattern."""
    return F.regexp_replace(text, f"[^{re.escape(chars)}]+", "")


def counts(text: Column) -> Column:
    """Counts over one whole text, as a struct: all that a rule can ask about.

    A null text has no words.  ``n_lines`` counts lines with a word.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    size = lambda c: F.length(c).cast("bigint")
    words = let(split_words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n"), size(F.array_join(w, "")).alias("chars"),
        repeated_window_words(w).alias("repeats")))
    lined = let(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("repeats")))
    marks = let(_only(text, MARKS + CAPITALS), lambda c: F.struct(
        size(_only(c, SYMBOLS)).alias("symbols"), size(_only(c, CAPITALS)).alias("capitals"),
        size(_only(c, MARKS)).alias("marks")))
    return let(F.struct(words.alias("w"), lined.alias("l"), marks.alias("m")), lambda x: F.struct(
        x["w"]["n"].alias("n_words"), x["w"]["chars"].alias("word_chars"),
        x["m"]["symbols"].alias("n_symbols"), x["l"]["repeats"].alias("n_dup_lines"),
        x["w"]["repeats"].alias("n_repeat_words"), x["l"]["n"].alias("n_lines"),
        x["m"]["capitals"].alias("n_capitals"), x["m"]["marks"].alias("n_marks")))


def _vote(measure: str, good: float, bad: float) -> Column:
    """1 (good), -1 (bad) or 0 (abstains, also where there is nothing to measure)."""
    value = F.expr(measure)
    return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)


def _ballot() -> Column:
    """A text's votes as places in the list of weights, three places per rule."""
    return F.array(*[F.col(rule) + (3 * i + 1) for i, rule in enumerate(RULES)])


def _chance(ballot: Column, weights: Column) -> Column:
    """Probability that a text is good; the last weight is the prior."""
    odds = F.aggregate(ballot, F.element_at(weights, -1), lambda a, k: a + F.get(weights, k))
    return 1 / (1 + F.exp(-odds))


def learn_weights(ballots: DataFrame, rounds: int = 30) -> list[float]:
    """Weights of the votes by expectation-maximisation, from one ``ballot`` per text.

    A text starts as probably good unless a rule calls it bad.  Each round then
    estimates, per rule, how often it casts each vote on good and on bad texts,
    and from that how good each text is.  Counts start at one, so every weight
    is finite.  Texts with equal votes count as one pattern, and there are at
    most three to the power of the number of rules, so all rounds run over one
    small array, inside one expression.
    """
    patterns = ballots.groupBy("ballot").agg(F.count("*").cast("double").alias("n")).agg(
        F.collect_list(F.struct("ballot", "n")).alias("patterns"))
    places = 3 * len(RULES)
    start = F.array(*[F.lit(-4.0 if k % 3 == 0 else 0.0) for k in range(places)], F.lit(2.0))

    def total(rated: Column, part: str) -> Column:
        return F.aggregate(rated, F.lit(0.0), lambda a, r: a + r[part])

    def estimate(rated: Column) -> Column:
        return let(F.struct(total(rated, "good").alias("good"), total(rated, "bad").alias("bad")),
                   lambda all_: F.concat(
            F.transform(F.sequence(F.lit(0), F.lit(places - 1)), lambda k: let(
                F.filter(rated, lambda r: F.array_contains(r["ballot"], k)), lambda cast: F.log(
                    (total(cast, "good") + 1) / (all_["good"] + 3)
                    / ((total(cast, "bad") + 1) / (all_["bad"] + 3))))),
            F.array(F.log((all_["good"] + 1) / (all_["bad"] + 1)))))

    def round_(weights: Column, _: Column) -> Column:
        return let(F.transform("patterns", lambda p: let(_chance(p["ballot"], weights), lambda c: F.struct(
            p["ballot"].alias("ballot"), (p["n"] * c).alias("good"), (p["n"] * (1 - c)).alias("bad")))),
            estimate)

    return patterns.select(F.aggregate(
        F.sequence(F.lit(1), F.lit(rounds)), start, round_).alias("weights")).first()["weights"]


def measured(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``row, counts`` of every document; ``row`` holds the columns in ``keep``.

    As a struct they cannot clash with the names used here.  Exploding a
    one-element array keeps the optimizer from measuring a text again for every
    rule that reads its counts.
    """
    return docs.select(F.struct(*keep).alias("row"), F.explode(F.array(counts(F.col("text")))).alias("counts"))


def rate_quality(told: DataFrame) -> DataFrame:
    """``row, counts, probability`` for every row of :func:`measured`.

    ``probability`` is the posterior that the text is good; a text without
    words casts no votes and gets the prior.  Weights are learned from all rows
    before the first one is rated, so ``told`` is read twice: pass a written
    table unless measuring again is cheaper than storing.  Repeated rows are
    rated alike; no rows give no rows.
    """
    votes = [
        _vote(measure.replace("n_", "counts.n_").replace("word_chars", "counts.word_chars"), good, bad)
        .alias(rule) for rule, (measure, good, bad) in RULES.items()]
    voted = told.select("row", "counts", *votes).select("row", "counts", _ballot().alias("ballot"))
    weights = F.array(*[F.lit(w) for w in learn_weights(voted)])
    return voted.select("row", "counts", _chance(F.col("ballot"), weights).alias("probability"))


def too_poor(n_words: Column, n_repeat_words: Column) -> Column:
    """True for a text that no vote can save: under 50 words, or over half of them repeated."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def _kept() -> Column:
    return ~too_poor(F.col("counts.n_words"), F.col("counts.n_repeat_words")) & (F.col("probability") >= 0.5)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is good, with all their columns."""
    return rate_quality(measured(docs, docs.columns)).where(_kept()).select("row.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, verdict and probability of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    told = written(spark, measured(docs, ["doc_id"]), "quality")
    return rate_quality(told).select(
        "row.doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols",
        "counts.n_dup_lines", "counts.n_repeat_words",
        too_poor(F.col("counts.n_words"), F.col("counts.n_repeat_words")).alias("base_failed"),
        _kept().alias("kept"), "probability")
