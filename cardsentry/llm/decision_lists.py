"""Quality rules learned from labels: an ordered list of threshold conditions.

Sequential covering finds one rule for bad texts at a time: it grows a
conjunction of thresholds on text statistics over two thirds of the labelled
texts, prunes it on the rest, and goes on with the texts that no rule covers.
The list becomes one conditional SQL expression; texts that no rule covers are
kept.  Statistics, counts for learning and the verdicts are SQL expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.texts import read_documents, written
from cardsentry.session import read_table

#: Statistics that rules may use, as shares of what they count among.
STATISTICS = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "capital_share": "n_capitals / word_chars",
    "shout_share": "n_shouts / n_words",
}

THRESHOLDS, MOST_CONDITIONS, MOST_RULES = 24, 3, 8

#: A rule stays if so many of the unseen texts it covers are bad, and it covers so many texts.
PRECISION, LEAST_COVER = 0.95, 10


@dataclass(frozen=True)
class Condition:
    """A statistic at or above a threshold, or below it."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value, limit = F.col(self.statistic), F.lit(self.threshold)
        return value >= limit if self.above else value < limit


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words (between ASCII white space), characters and repetitions of each text.

    n_repeat_words: words in runs of three that the text holds more than once;
    n_dup_lines: lines with a word that equal an earlier line.  A null text
    counts as empty.  Older columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return docs.withColumns(
        {
            "n_words": F.regexp_count(whole, F.lit(r"[^ \t-\r]+")).cast("long"),
            "word_chars": (F.length(whole) - F.regexp_count(whole, F.lit(r"[ \t-\r]"))).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long"),
            "n_shouts": F.regexp_count(whole, F.lit("[!?]")).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": _repeat_words(whole).cast("long"),
        }
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is computed once for each row.

    Inside a function over array elements, a column may be put in by its own
    definition and computed for every element; a lambda's argument is not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(text: Column) -> Column:
    """How many words lie in a run of three whose hash the text holds again."""

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - 3)
        runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(3))))
        return F.when(F.size(words) >= 3, runs)

    def in_repeats(runs: Column) -> Column:
        # Equal hashes are neighbours once sorted.
        placed = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _bound(placed, count)).otherwise(0)

    def count(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda x, i: F.coalesce(F.get(ordered, i - 1)["run"] == x["run"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["run"] == x["run"], F.lit(False)),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(*(x["at"] + i for i in range(3)))))))

    words = F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0))
    return F.coalesce(_bound(_bound(words, hashes), in_repeats), F.lit(0))


def with_shares(counted: DataFrame) -> DataFrame:
    """Add the statistics that rules use; a share of nothing is 0."""
    shares = {k: F.coalesce(F.expr(f"try_divide({v.replace(' / ', ', ')})"), F.lit(0.0)) for k, v in STATISTICS.items() if "/" in v}
    return counted.withColumns(shares)


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules for bad texts from rows with the statistics, doc_id and `quality` (0 bad, 1 good).

    Every labelled row takes part.  Values are replaced by how many of a
    statistic's thresholds they reach, and each step counts rows by statistic
    and that number: a table of fixed size comes to the driver.  Without bad
    rows, or without a rule that is precise enough, the list is empty.
    """
    labelled = labelled.filter("quality in (0, 1)")
    shares = [(i + 0.5) / THRESHOLDS for i in range(THRESHOLDS)]
    kinds = labelled.groupBy("quality").agg(*(F.percentile_approx(s, shares, 2000).alias(s) for s in STATISTICS)).collect()
    cuts = {s: sorted({float(v) for kind in kinds for v in kind[s] or ()}) for s in STATISTICS}
    steps = [_cuts_reached(s, cuts[s]).alias(s) for s in STATISTICS]
    grows = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows")
    rows = written(labelled.select(*steps, grows, (F.col("quality") == 0).cast("int").alias("bad")), "labelled-statistics")
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule = _prune(rows.filter("not grows"), _grow(rows.filter("grows")))
        if not rule:
            break
        rules.append(tuple(Condition(s, above, cuts[s][step - 1]) for s, above, step in rule))
        rows = rows.filter(~_covers(rule))
    return rules


def _cuts_reached(statistic: str, cuts: list[float]) -> Column:
    if not cuts:
        return F.lit(0)
    value = F.col(statistic)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))


def _covers(rule) -> Column:
    covered = F.lit(True)
    for statistic, above, step in rule:
        covered &= F.col(statistic) >= step if above else F.col(statistic) < step
    return covered


def _grow(rows: DataFrame) -> list[tuple[str, bool, int]]:
    """Add the condition that gains most information about bad texts until all covered ones are bad."""
    rule: list[tuple[str, bool, int]] = []
    while len(rule) < MOST_CONDITIONS:
        pairs = F.explode(F.array(*(F.struct(F.lit(s).alias("s"), F.col(s).alias("step")) for s in STATISTICS)))
        counts = rows.filter(_covers(rule)).select(pairs.alias("x"), "bad").groupBy("x.s", "x.step").agg(F.sum("bad"), F.count("*"))
        by_statistic = defaultdict(list)
        for s, step, bad, n in counts.collect():
            by_statistic[s].append((step, bad, n))
        bad, total = map(sum, zip(*((b, n) for _, b, n in by_statistic["n_words"]))) if by_statistic else (0, 0)
        if not 0 < bad < total:
            break
        best = (0.0, None)
        for s, steps in by_statistic.items():
            bad_below = below = 0
            for step, b, n in sorted(steps):
                if below:
                    for above, p, m in ((True, bad - bad_below, total - below), (False, bad_below, below)):
                        if p and m >= LEAST_COVER:
                            gain = p * (math.log2(p / m) - math.log2(bad / total))
                            best = max(best, (gain, (s, above, step)), key=lambda x: x[0])
                bad_below, below = bad_below + b, below + n
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _prune(rows: DataFrame, rule: list[tuple[str, bool, int]]) -> list[tuple[str, bool, int]]:
    """The shortest beginning of the rule that is precise on unseen rows; nothing if none is."""
    if not rule:
        return []
    starts = [rule[: i + 1] for i in range(len(rule))]
    counts = [F.struct(F.sum(F.when(_covers(r), F.col("bad"))), F.count(F.when(_covers(r), 1))) for r in starts]
    for start, (bad, n) in zip(starts, rows.agg(*counts).first()):
        if n >= LEAST_COVER / 2 and bad >= PRECISION * n:
            return start
    return []


def verdict(rules: list[Rule]) -> Column:
    """The list as one conditional expression: the number of the first rule that covers a text, 0 if none does."""
    decision = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        covered = F.lit(True)
        for condition in rule:
            covered &= condition.column()
        decision = F.when(covered, number).otherwise(decision)
    return decision


def learn_from_labels(spark: SparkSession, statistics: DataFrame, data_dir: str) -> list[Rule]:
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return learn_rules(with_shares(statistics).select("doc_id", *STATISTICS).join(labels, "doc_id"))


def document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document, written once: learning and judging both read them."""
    return written(text_statistics(read_documents(spark, data_dir).select("doc_id", "text")).drop("text"), "text-statistics")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document.

    Besides the learned rules, a text fails with fewer than 50 words or with
    more than half of its words in repeated runs.
    """
    counted = document_statistics(spark, data_dir)
    rules = learn_from_labels(spark, counted, data_dir)
    judged = with_shares(counted).withColumn("rule", verdict(rules))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~failed & (F.col("rule") == 0)).alias("kept"), "rule",
    )
