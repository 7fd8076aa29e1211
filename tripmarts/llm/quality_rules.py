"""Weakly supervised quality filter: rules vote, a label model weighs them.

Each rule looks at one surface statistic of a text and votes good, bad or
abstains. No rule is trusted: expectation-maximisation estimates from the
votes alone how each rule votes on good and on bad texts and how many texts
are good, and a text's posterior probability decides. A text is thus kept
although an unreliable rule objects, and dropped when a reliable one does.

Texts with the same votes have the same posterior, so the estimation runs on
the counts of vote patterns, of which there are at most 3 to the power of the
number of rules, however many texts there are.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmarts.llm.text import WORD_PATTERN, stored, words

SYMBOLS = "#*$%&|<>"
WINDOW = 3
MIN_WORDS = 50
#: Repeated windows of a text that are looked up one by one.
LOOKUP_LIMIT = 64


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words in ``WINDOW``-word windows found twice or more in ``tokens``.

    Each step is a column of its own, so Spark computes it once per text and not
    once per element of the next step. Sorting the windows' hashes shows which of
    them repeat; their places are then looked up in the list of repeats or, where
    that list is long, found by sorting the windows with their places.
    """
    def pair(left: str, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    rest = F.greatest(F.size("tokens") - WINDOW + 1, F.lit(0))
    few = F.size("repeated") <= LOOKUP_LIMIT
    looked_up = F.transform("windows", lambda h, i: F.when(F.array_contains("repeated", h), i))
    sorted_places = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    neighbours = F.transform(
        "placed",
        lambda x, k: F.when((F.get("placed", k - 1)["h"] == x["h"]) | (F.get("placed", k + 1)["h"] == x["h"]), x["i"]),
    )
    # Each repeated window adds the words up to the start of the next one, its own at most.
    covered = F.aggregate(
        F.sort_array(F.array_compact("places")),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(i - acc["last"], F.lit(WINDOW))).alias("n")),
        lambda acc: acc["n"],
    )
    return (
        df.withColumn("hashes", F.transform("tokens", lambda w: F.xxhash64(w)))
        .withColumn("windows", pair("hashes", F.slice("hashes", 2, 2**30)))
        .withColumn("windows", F.slice(pair("windows", F.slice("hashes", 3, 2**30)), F.lit(1), rest))
        .withColumn("ordered", F.sort_array("windows"))
        .withColumn("repeated", F.array_distinct(F.filter("ordered", lambda h, i: h == F.get("ordered", i + 1))))
        .withColumn("placed", F.when(~few, sorted_places))
        .withColumn("places", F.when(F.size("repeated") == 0, None).when(few, looked_up).otherwise(neighbours))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Surface statistics of every text, one row per row of ``docs``.

    doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    3-word windows found twice or more), n_lines (lines with a word), n_upper
    (capital letters A to Z) and n_signs (neither letters nor blanks). All are
    0 for null and empty texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    base = docs.select("doc_id", text.alias("text"), words(text).alias("tokens")).withColumn("lines", lines)
    return _with_repeated_words(base).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
        F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_upper"),
        F.char_length(F.regexp_replace("text", r"[\x20\x09-\x0D\p{L}]+", "")).cast("long").alias("n_signs"),
    )


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of statistics: 1 good, -1 bad, 0 abstains."""
    n_words, n_lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    symbols, repeats = F.col("n_symbols") / n_words, F.col("n_repeat_words") / n_words
    word_chars = F.greatest("word_chars", F.lit(1))
    capitals, signs = F.col("n_upper") / word_chars, F.col("n_signs") / word_chars
    copies = F.col("n_dup_lines") / n_lines
    return {
        "symbols": _vote(symbols > 0.25, symbols < 0.02),
        "repeats": _vote(repeats > 0.3, repeats < 0.1),
        "capitals": _vote(capitals > 0.4, capitals < 0.12),
        "signs": _vote(signs > 0.12, signs < 0.06),
        "line_copies": _vote(copies > 0.3, (n_lines >= 3) & (copies == 0)),
    }


#: Chance of each vote (bad, abstain, good) before any estimate, on good and on bad texts.
START = {1: {-1: 0.05, 0: 0.25, 1: 0.7}, -1: {-1: 0.4, 0: 0.3, 1: 0.3}}


def _posterior(prior: float, chances: dict[str, dict[int, dict[int, float]]]) -> Column:
    """Probability that a text with these votes is good.

    The estimates enter as arrays looked up by vote, so every step of the
    estimation runs the same compiled code.
    """
    def evidence(rule: str) -> Column:
        ratios = [log(chances[rule][1][v] / chances[rule][-1][v]) for v in (-1, 0, 1)]
        return F.get(F.array(*map(F.lit, ratios)), F.col(rule) + 1)

    odds = F.get(F.array(F.lit(log(prior / (1 - prior))), F.lit(0.0)), F.lit(0))
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, map(evidence, chances), odds)))


def fit_label_model(patterns: DataFrame, rules: list[str], steps: int = 30) -> tuple[float, dict]:
    """Share of good texts and, per rule, the chance of each vote on good and on bad texts.

    ``patterns`` has one row per combination of votes, with the number of texts
    n. Every estimate has one text of each kind added, so no chance becomes 0.
    Without any text the starting values remain.
    """
    prior, chances = 0.8, dict.fromkeys(rules, START)
    for _ in range(steps):
        scored = patterns.withColumn("good", F.col("n") * _posterior(prior, chances))
        votes = [(rule, vote) for rule in rules for vote in (-1, 0, 1)]
        seen = [F.sum(F.when(F.col(r) == v, F.col(x)).otherwise(0)).alias(f"{r}{v}{x}") for r, v in votes for x in ("good", "n")]
        row = scored.agg(F.sum("good").alias("good"), F.sum("n").alias("n"), *seen).first()
        if not row["n"]:
            break
        good, bad = row["good"], row["n"] - row["good"]
        before, prior = prior, (good + 1) / (row["n"] + 2)
        chances = {
            r: {
                1: {v: (row[f"{r}{v}good"] + 1) / (good + 3) for v in (-1, 0, 1)},
                -1: {v: (row[f"{r}{v}n"] - row[f"{r}{v}good"] + 1) / (bad + 3) for v in (-1, 0, 1)},
            }
            for r in rules
        }
        if abs(prior - before) < 1e-4:
            break
    return prior, chances


def filter_by_votes(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Quality verdict for every document.

    ``docs`` needs doc_id and text. Returns one row per row of ``docs`` with the
    statistics, base_failed (fewer than 50 words, or more than half of the
    words repeated), kept and quality (the posterior probability). Null and
    empty texts fail the base rule.
    """
    rules = rule_votes()
    rated = stored(text_statistics(docs).withColumns(rules))
    names = list(rules)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    patterns = stored(rated.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1))
    quality = _posterior(*fit_label_model(patterns, names))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (quality >= threshold)).alias("kept"), quality.alias("quality"),
    )
