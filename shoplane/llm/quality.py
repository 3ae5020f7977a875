"""Quality rules: a table of thresholds compiled into one projection.

``measure`` counts what the rules need with built-in functions only;
``RULES`` names ratios of those counts with the range a good text keeps to;
``verdict`` compiles any such table into a single boolean column.  A text's
work is bounded by its own length: repeated 3-word windows are found by
sorting their hashes within the text, not by pairing them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.text import NOT_WHITE_SPACE, words

SYMBOLS = "#*$%&|<>"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was were which with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "como con del el en es las los más no para por que se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``part / whole`` lies between ``least`` and ``most``."""

    name: str
    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols per word", "n_symbols", "n_words", most=0.1),
    Rule("exclamation marks per word", "n_exclamations", "n_words", most=0.2),
    Rule("share of stop words", "n_stop_words", "n_words", least=0.05),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", most=0.5),
)


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Each row as the struct ``row``, with the counts that the rules use.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_exclamations``, ``n_stop_words``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (such lines equal to an earlier one) and
    ``n_repeat_words`` (words inside a 3-word window that occurs twice or more
    in the text).  A null or empty text has zeros.  The input's own columns
    stay inside ``row``, so none of their names can clash.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        F.struct("*").alias("row"),
        words(value).alias("_words"),
        F.filter(F.split(value, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE)).alias("_lines"),
        (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_count(value, F.lit("!")).cast("long").alias("n_exclamations"),
        F.length(F.regexp_replace(value, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
    )
    window = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, at: F.struct(
            F.xxhash64(word, F.get("_words", at + 1), F.get("_words", at + 2)).alias("hash"), at.alias("at")
        ),
    )
    windows = split.withColumn("_windows", F.sort_array(window))

    def repeated(entry: Column, i: Column) -> Column:
        before, after = F.get("_windows", i - 1)["hash"], F.get("_windows", i + 1)["hash"]
        return F.coalesce(entry["hash"] == before, F.lit(False)) | F.coalesce(entry["hash"] == after, F.lit(False))

    starts = windows.withColumn(
        "_starts", F.sort_array(F.transform(F.filter("_windows", repeated), lambda entry: entry["at"]))
    )
    # Each repeated window covers three words, less those that the next one covers too.
    covered = F.transform("_starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3))))
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_exclamations": F.col("n_exclamations"),
        "n_stop_words": F.size(F.filter("_words", lambda word: word.isin(STOP_WORDS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n),
    }
    # A filter on the counts stays above a generator; pushed below, it would split the text again for every word.
    return starts.select("row", F.inline(F.array(F.struct(*[count.alias(name) for name, count in counts.items()]))))


def too_poor() -> Column:
    """Under 50 words, or over half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean for a whole table of rules; a ratio over nothing counts as 0."""
    passed = F.lit(True)
    for rule in rules:
        ratio = F.coalesce(F.try_divide(F.col(rule.part).cast("double"), F.col(rule.whole)), F.lit(0.0))
        passed = passed & ratio.between(rule.least, rule.most)
    return passed


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``measure`` with the columns ``base_failed`` and ``kept``."""
    return measure(documents, text).withColumn("base_failed", too_poor()).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules)
    )
