"""Heuristic quality rules, applied as a short-circuit cascade.

Rules are plain SQL predicates that reject a text.  Their order is chosen by
measurement: on a small sample each rule's running time and rejection rate
are taken, and rules run by rejections per second, so most bad texts leave
after the first cheap test and the rest of the cascade is never evaluated
for them.  The order changes the cost only; a text is kept if no rule
rejects it.

Null texts count as empty.  Empty tables give empty results.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOL = "[#*$%&|<>]"
SPACES = "\t\n\x0b\x0c\r "
SPACE_RUN = r"[\x20\x09-\x0D]+"
# A text with fewer words, or with a larger share of its words in repeated three-word runs, fails.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
SAMPLE_ROWS = 2000


def default_rules(text: Column) -> dict[str, Column]:
    """Predicates over a text and its ``text_measures`` that are true for a text to reject."""
    return {
        "symbols": F.col("n_symbols") > 0.5 * F.col("n_words"),
        "word_length": (F.col("word_chars") > 20 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words")),
        "repeated_lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "mostly_not_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s]")) > 0.5 * F.col("word_chars"),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")) > 0.4 * F.col("n_words"),
    }


def measure_rules(sample: DataFrame, rules: Mapping[str, Column]) -> dict[str, tuple[float, float]]:
    """Seconds taken and share of rows rejected, for each rule alone on ``sample``."""
    sample = sample.cache()
    rows = max(sample.count(), 1)
    found = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.filter(rejects).count()
        found[name] = (time.perf_counter() - began, rejected / rows)
    sample.unpersist()
    return found


def passes_cascade(measured: DataFrame, text: str = "text", rules: Mapping[str, Column] | None = None,
                   sample_rows: int = SAMPLE_ROWS) -> Column:
    """True if no rule rejects the text; ``measured`` comes from ``text_measures``.

    Rules run by rejections per second on a random sample of about
    ``sample_rows`` texts, which are drawn before anything is measured.
    """
    rules = rules or default_rules(F.coalesce(F.col(text), F.lit("")))
    share = min(1.0, sample_rows / max(measured.count(), 1))
    found = measure_rules(text_measures(measured.select(text).sample(share, seed=0), text), rules)
    verdict = F
    for name in sorted(rules, key=lambda name: -found[name][1] / found[name][0]):
        verdict = verdict.when(rules[name], False)
    return verdict.otherwise(True)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words to ``docs``.

    Lines without a word do not count.  A word counts as repeated if it lies
    in a three-word run that occurs twice or more in the text.  Every run
    becomes one number, its hash followed by its position in the lowest
    ``_bits`` bits (as many as the text needs): sorting the numbers brings
    equal runs together, and the gaps between the sorted positions of
    repeated runs give the number of words they cover.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({
        "_words": F.array_remove(F.split(body, SPACE_RUN), ""),
        "_lines": F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
    }).withColumn("_bits", F.length(F.bin(F.size("_words").cast("long"))))
    starts = F.when(F.size("_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>"))
    out = out.withColumn("_runs", F.sort_array(F.transform(starts, lambda i: F.call_function(
        "shiftleft", F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")) + i)))
    run = lambda number: F.call_function("shiftright", number, F.col("_bits"))
    twice = F.filter("_runs", lambda r, k: (run(r) == run(F.get("_runs", k - 1))) | (run(r) == run(F.get("_runs", k + 1))))
    place = lambda number: number - F.call_function("shiftleft", run(number), F.col("_bits"))
    out = out.withColumn("_twice", F.sort_array(F.transform(twice, place)))
    gaps = F.transform("_twice", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_twice", k + 1) - at, F.lit(3))).cast("int"))
    return out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOL)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap).cast("long"),
    }).drop("_words", "_lines", "_bits", "_runs", "_twice")


def fails_base(n_words: str = "n_words", n_repeat_words: str = "n_repeat_words") -> Column:
    """Too short, or mostly repeated three-word runs."""
    return (F.col(n_words) < LEAST_WORDS) | (F.col(n_repeat_words) > MOST_REPEATED * F.col(n_words))
