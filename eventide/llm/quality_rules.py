"""Quality filter by a learned decision list over statistics of a document's text.

Sequential covering learns the list from labelled documents: it grows a conjunction of
thresholds that separates bad documents from good ones, prunes it on rows set aside, and
goes on with the bad documents that are left. The list then runs as one ordered conditional
expression. All statistics are built-in column functions over whole texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import SPACE, beside, drawn, let, packed, stored
from eventide.session import read_table

# Labelled documents from which the list is learned, at most.
SAMPLE = 10_000
# Thresholds tried for each statistic, and conditions in one rule, at most.
THRESHOLDS = 64
CONDITIONS = 4
# Share of bad documents among those a rule rejects, and the fewest it must reject, on rows set aside.
PRECISION = 0.98
SUPPORT = 3
WINDOW = 5

Rule = list[tuple[str, str, float]]  # (statistic, "<=" or ">", threshold), all of which must hold


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))))

    def covered(w: Column) -> Column:
        order = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(order, lambda o: F.sort_array(F.transform(F.filter(
            o, lambda x, k: (x["h"] == F.get(o, k - 1)["h"]) | (x["h"] == F.get(o, k + 1)["h"])), lambda x: x["i"])))
        steps = let(twice, lambda t: F.transform(
            t, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(t, k + 1) - i, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)))


def statistics(text: Column) -> Column:
    """Counts over a whole text as a struct of longs; null counts as a text without words."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.size(F.split(text, pattern, -1)) - 1
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        count(r"[#*$%&|<>]").cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(words).cast("bigint").alias("n_repeat_words"),
        count("[A-Z]").cast("bigint").alias("n_capitals"),
        count("!").cast("bigint").alias("n_exclamations"))
    return let(F.array_remove(F.split(text, SPACE + "+"), ""), counts)


def features(s: str) -> dict[str, Column]:
    """What rules can test, from the statistics in the struct column ``s``."""
    words = F.greatest(F.col(f"{s}.n_words"), F.lit(1))
    return {
        "words": F.col(f"{s}.n_words").cast("double"),
        "characters_per_word": F.col(f"{s}.word_chars") / words,
        "symbols_per_word": F.col(f"{s}.n_symbols") / words,
        "repeated_lines_per_word": F.col(f"{s}.n_dup_lines") / words,
        "repeated_share": F.col(f"{s}.n_repeat_words") / words,
        "capitals_per_character": F.col(f"{s}.n_capitals") / F.greatest(F.col(f"{s}.word_chars"), F.lit(1)),
        "exclamations_per_word": F.col(f"{s}.n_exclamations") / words,
    }


def base_failed(s: str) -> Column:
    """Too short, or over a fifth of the words in repeated windows."""
    return (F.col(f"{s}.n_words") < 10) | (100 * F.col(f"{s}.n_repeat_words") > 20 * F.col(f"{s}.n_words"))


def holds(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for name, sign, at in rule:
        out &= values[name] <= at if sign == "<=" else values[name] > at
    return out


def cover(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION) -> list[Rule]:
    """Learn an ordered list of rules that reject bad rows; rows are given in random order.

    Two thirds grow the rules, the rest prune and test them. No rows, or rows of one label,
    give an empty list.
    """
    n = len(bad)
    grow, test = np.arange(n) % 3 > 0, np.arange(n) % 3 == 0
    left, rules = np.ones(n, dtype=bool), []
    cuts = {k: np.unique(np.quantile(v, np.linspace(0, 1, THRESHOLDS))) for k, v in values.items()} if n else {}
    while (left & grow & bad).any():
        rule: Rule = []
        inside = left & grow
        while len(rule) < CONDITIONS and (inside & ~bad).any():
            p, q = (inside & bad).sum(), (inside & ~bad).sum()
            best = (0.0, None)
            for name, v in values.items():
                for at in cuts[name]:
                    for sign, m in (("<=", v <= at), (">", v > at)):
                        a, b = (inside & m & bad).sum(), (inside & m & ~bad).sum()
                        gain = a * (np.log2(a / (a + b)) - np.log2(p / (p + q))) if a else 0.0
                        best = max(best, (gain, (name, sign, float(at))), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
            inside &= holds([best[1]], values, n)

        def worth(r: Rule) -> float:
            m = left & test & holds(r, values, n)
            return ((m & bad).sum() - (m & ~bad).sum()) / max(m.sum(), 1)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=[])
        m = holds(rule, values, n) & left
        if not rule or (m & test & bad).sum() < SUPPORT or (m & bad).sum() < precision * m.sum() or (
                m & test & bad).sum() < precision * (m & test).sum():
            break
        rules.append(rule)
        left &= ~m
    return rules


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", sample: int = SAMPLE) -> list[Rule]:
    """Rules learned from at most ``sample`` labelled documents that pass the base rules."""
    known = drawn(labels.where("quality is not null").select(key, "quality").dropDuplicates([key]), key, sample)
    rows = stored(docs.select(key, F.col(text).alias("text")).join(F.broadcast(known), key).select(
        F.xxhash64(key).alias("draw"), "quality", statistics(F.col("text")).alias("s")), "statistics").where(~base_failed("s"))
    found = rows.select("draw", "quality", *(c.alias(n) for n, c in features("s").items())).collect()
    found.sort()
    names = list(features("s"))
    return cover({n: np.array([r[n] for r in found], dtype=float) for n in names}, np.array([r["quality"] == 0 for r in found], dtype=bool))


def rejecting_rule(rules: list[Rule], s: str) -> Column:
    """Number, from 1, of the first rule that rejects the row; null if none does."""
    known, out = features(s), F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        test = F.lit(True)
        for name, sign, at in rules[number - 1]:
            test &= known[name] <= at if sign == "<=" else known[name] > at
        out = F.when(test, number).otherwise(out)
    return out


def judged(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with ``s`` (statistics), ``base_failed``, ``rule`` and ``kept``.

    Null and empty texts fail the base rules. Repeated rows are judged alike.
    """
    rows = packed(docs, statistics(docs[text]).alias("s"))
    return rows.select("row", "s", base_failed("s").alias("base_failed"), rejecting_rule(rules, "s").alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text statistics and whether the learned rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn(docs, read_table(spark, data_dir, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(docs, rules).select(*beside(
        ["doc_id"], **{n: F.col(f"s.{n}") for n in names}, base_failed=F.col("base_failed"), kept=F.col("kept"), rule=F.col("rule")))
