"""Quality filter: a decision list learned from labelled documents.

Sequential covering, in the manner of RIPPER: a rule grows one threshold at a time by
information gain on two thirds of the labelled rows, is pruned on the rest, and the rows that it
covers leave the table before the next rule is learned. The list is applied as one Spark
conditional expression. Everything here is DataFrame operations; the driver sees only counts
per feature and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitwatch.session import shared_work_dir

_SPACE, _WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
WINDOW = 5
_QUANTILES = [0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99]


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that rules use; NULL texts count as empty.

    ``n_words`` (runs of anything but ASCII white space), ``word_chars``, ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to an earlier line),
    ``n_repeat_words`` (words inside runs of five words that occur twice or more),
    ``n_marks`` (neither letter, digit nor white space) and ``n_distinct_words``.
    Columns of these names are replaced.
    """
    text, columns = F.coalesce("text", F.lit("")), docs.columns
    # Each array is a column of its own, so that Spark computes it once.
    docs = (docs.withColumn("_words", F.filter(F.split(text, _SPACE + "+"), lambda w: w != ""))
            .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD)))
            .withColumn("_marks", F.regexp_replace(text, r"[\p{L}\p{N}\s]+", ""))
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
        lambda i: F.shiftright(F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW))), 2))
    docs = docs.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, windows))
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_marks", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(),
        "n_marks": F.length("_marks").cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_hashes")).cast("long"),
    }
    docs = docs.withColumn("_sorted", _repeats_together())
    # A filter on generated columns is applied after them. Through plain columns the optimizer would
    # push it down to the text and repeat the nested expressions above many times over.
    row = F.array(F.struct(*(value.alias(name) for name, value in counts.items())))
    return docs.select(*(c for c in columns if c not in counts), F.inline_outer(row))


def _repeats_together() -> Column:
    """Window hashes, each with its position in place of the remainder, in order: equal windows
    stand together and keep their positions. NULL for a text without repeated windows."""
    size = F.size("_windows")
    return F.when(F.size(F.array_distinct("_windows")) < size, F.sort_array(
        F.transform("_windows", lambda h, i: h - F.pmod(h, size) + i)))


def _window_of(entry: Column) -> Column:
    """The part of an entry of ``_sorted`` that equal windows share."""
    return entry - F.pmod(entry, F.size("_sorted"))


def _repeated_words() -> Column:
    """Words covered by windows that occur twice or more, each counted once."""
    repeated = F.filter("_sorted", lambda x, k: F.coalesce(
        _window_of(x) == _window_of(F.get("_sorted", k - 1)), F.lit(False)) | F.coalesce(
        _window_of(x) == _window_of(F.get("_sorted", k + 1)), F.lit(False)))
    starts = F.sort_array(F.transform(repeated, lambda x: F.pmod(x, F.size("_sorted"))))
    # A window adds the words between the last one's start and its own, five at most.
    covered = F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("at")),
        lambda sums, at: F.struct((sums["n"] + F.least(at - sums["at"], F.lit(WINDOW))).alias("n"),
                                  at.alias("at")), lambda sums: sums["n"])
    return F.coalesce(covered, F.lit(0)).cast("long")


def rule_features(statistics: DataFrame) -> DataFrame:
    """Add the shares and means on which rules set thresholds; 0 for a text without words."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return statistics.withColumns({
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "dup_lines_per_word": share("n_dup_lines", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "distinct_share": share("n_distinct_words", "n_words")})


FEATURES = ["words", "word_length", "symbol_share", "mark_share", "dup_lines_per_word",
            "repeat_share", "distinct_share"]
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks",
              "n_distinct_words"]


def base_failed() -> Column:
    """Too short, or over a fifth of the words inside repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _covers(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _information(bad: float, good: float) -> float:
    return math.log2((bad + 1e-9) / (bad + good + 1e-9))


def _passed(value: Column, thresholds: list[float]) -> Column:
    """How many thresholds ``value`` reaches."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= value))


def _best_condition(cases: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest information gain over ``cases``, from one aggregation with
    a row per feature and interval between thresholds."""
    interval = F.array(*(_passed(F.col(f), thresholds[f]) for f in FEATURES))
    rows = (cases.select("bad", F.posexplode(interval).alias("feature", "interval"))
            .groupBy("feature", "interval")
            .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect())
    best, most = None, 1e-6
    for number, feature in enumerate(FEATURES):
        own = sorted((r["interval"], r["bad"], r["good"]) for r in rows if r["feature"] == number)
        bad, good = sum(r[1] for r in own), sum(r[2] for r in own)
        for i, threshold in enumerate(thresholds[feature]):
            below = [sum(r[k] for r in own if r[0] <= i) for k in (1, 2)]
            for at_least, b, g in ((False, *below), (True, bad - below[0], good - below[1])):
                gain = b * (_information(b, g) - _information(bad, good))
                if gain > most and b + g < bad + good:
                    best, most = Condition(feature, at_least, threshold), gain
    return best


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 4,
                precision: float = 0.9) -> list[list[Condition]]:
    """Rules that reject a document, in the order in which they were learned.

    ``labelled`` has the features of ``rule_features`` and ``quality`` (0 bad, 1 good; other rows
    are left out). Learning stops at the first rule that is right for less than ``precision`` of
    the rows held back for pruning. Without bad rows the list is empty and rejects nothing.
    """
    shared_work_dir(labelled.sparkSession)
    # A row's features decide its side: repeated rows cannot stand on both.
    held_back = F.pmod(F.xxhash64(*FEATURES), F.lit(3)) == 0
    cases = (labelled.where("quality in (0, 1)")
             .select((F.col("quality") == 0).alias("bad"), held_back.alias("held_back"), *FEATURES)
             .checkpoint())
    marks = cases.groupBy("bad").agg(*(
        F.percentile_approx(f, _QUANTILES, F.lit(10000)).alias(f) for f in FEATURES)).collect()
    thresholds = {f: sorted({x for row in marks for x in row[f]}) for f in FEATURES}
    rules: list[list[Condition]] = []
    if not any(row["bad"] for row in marks):
        return rules
    while len(rules) < max_rules:
        left = cases
        for rule in rules:
            left = left.where(~_covers(rule))
        growing, rule = left.where("not held_back"), []
        while len(rule) < max_conditions:
            condition = _best_condition(growing.where(_covers(rule)), thresholds)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        starts = [_covers(rule[:n + 1]) for n in range(len(rule))]
        counts = left.where("held_back").agg(*(
            F.count_if(c & (F.col("bad") == bad)) for c in starts for bad in (True, False))).first()
        worth = [((b - g) / (b + g) if b + g else -1.0, b, -n)
                 for n, (b, g) in enumerate(zip(counts[::2], counts[1::2], strict=True))]
        value, _, last = max(worth)
        if (value + 1) / 2 < precision:
            break
        rules.append(rule[:1 - last])
    return rules


def decision(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that rejects a row, from 1; NULL if none does."""
    out = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        out = out.when(_covers(rule), number)
    return out


def judge(features: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (see ``decision``) and ``kept`` to rows with features."""
    return (features.withColumn("base_failed", base_failed()).withColumn("rule", decision(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
