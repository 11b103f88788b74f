"""Rule-based text quality: a table of thresholds, compiled into one Spark projection.

All measures are built-in column functions, so a document never leaves the JVM and
nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NO_SYMBOLS = r"[^#*$%&|<>]+"

# Function words of English, German, French and Spanish; running text is full of them.
STOP_WORDS = (
    "a and as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au aux avec dans de des du elle en est et la le les par pas pour que qui sur un une "
    "al como con del el es la las lo los no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= measure <= high``; a bound of None is open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Documents must satisfy every rule.  Measures are the keys of ``MEASURES``.
RULES = (
    Rule("mean_word_chars", low=2, high=20),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_share", low=0.02),
    Rule("dup_line_share", high=0.5),
    Rule("repeat_word_share", high=0.3),
)

MEASURES = {
    "mean_word_chars": lambda: F.try_divide("word_chars", "n_words"),
    "symbols_per_word": lambda: F.try_divide("n_symbols", "n_words"),
    "stop_word_share": lambda: F.try_divide("n_stop_words", "n_words"),
    "dup_line_share": lambda: F.try_divide("n_dup_lines", "n_lines"),
    "repeat_word_share": lambda: F.try_divide("n_repeat_words", "n_words"),
}


def passes(rules: tuple[Rule, ...]) -> Column:
    """The rules as one boolean expression; a measure without a value (no words) fails."""
    tests = []
    for rule in rules:
        value = MEASURES[rule.measure]()
        if rule.low is not None:
            tests.append(value >= rule.low)
        if rule.high is not None:
            tests.append(value <= rule.high)
    return F.coalesce(reduce(Column.__and__, tests, F.lit(True)), F.lit(False))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Windows are compared by a 64-bit hash.  Sorting them by hash puts equal ones side by
    side; their positions, sorted again, give the covered words without counting any twice.
    """
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    return F.aggregate(
        F.array(F.sort_array(windows)), F.lit(0).cast("long"),
        lambda _, ordered: F.aggregate(
            F.array(F.sort_array(F.transform(
                F.filter(ordered, lambda x, j: F.coalesce(x["h"] == F.get(ordered, j - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(ordered, j + 1)["h"], F.lit(False))),
                lambda x: x["i"]))),
            F.lit(0).cast("long"),
            lambda _, at: F.aggregate(
                F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3)))),
                F.lit(0).cast("long"), lambda total, n: total + n)))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict for each row of ``docs``.

    Words are runs of characters other than ASCII white space.  ``base_failed`` marks
    texts of under 50 words, and texts with over half their words in repeated three-word
    windows; they are never kept.  Null and empty texts have no words and fail.  Repeated
    rows are judged alike; other columns of ``docs`` are not returned.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(
        F.col(id_col), text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    # As a generator's output the measures are computed once, whatever a caller later filters by.
    measured = words.select(id_col, F.inline(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words")))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(rules)).alias("kept"), "n_lines", "n_stop_words")
