"""Filtering documents by quality rules, the most useful rules first.

A document is rejected by the first rule that it breaks, and no later rule is
worked out for it.  The order does not change which documents stay, only how
much work it takes.  It is chosen from a sample of the corpus: each rule is timed
on it, and the rules run by the number of documents that they reject a second.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 2_000
WINDOW = 8
#: Characters that ordinary prose hardly uses.
SYMBOLS = "#*$%&|<>"
_GAP = r"[\x20\x09-\x0D]+"


def _count_of(characters: str) -> Column:
    """How many characters of a class the text has."""
    return F.length(F.regexp_replace("text", f"[^{characters}]+", ""))


def _lines() -> Column:
    return F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _repeats(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


#: What breaks each rule, from the columns ``text`` and ``words``.
RULES = {
    "symbols": lambda: 10 * _count_of(SYMBOLS) > F.size("words"),
    "capitals": lambda: 10 * _count_of("A-Z") > 4 * F.length("text"),
    "shouting": lambda: 4 * _count_of("!?") > F.size("words"),
    "word_length": lambda: ~F.length(F.array_join("words", "")).between(2 * F.size("words"), 15 * F.size("words")),
    "repeated_lines": lambda: 2 * _repeats(_lines()) > F.size(_lines()),
    "repeated_words": lambda: 20 * F.size(F.array_distinct("words")) < F.size("words"),
}


def with_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, text (null as empty) and its words, which white space separates."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.array_remove(F.split(text, _GAP), "").alias("words"))


def measure(docs: DataFrame) -> DataFrame:
    """Add word_chars, n_symbols, n_dup_lines and n_repeat_words to documents with words.

    ``n_repeat_words`` counts the words in runs of eight words that the text
    holds twice or more, the first of them included.
    """
    runs = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<long>"))
    docs = docs.withColumn("runs", runs)
    # Only a text with repeated runs pays for finding out where they are.
    placed = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.array_sort(
        F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    docs = docs.withColumn("placed", placed)
    twice = F.flatten(F.zip_with(
        "placed", F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    docs = docs.withColumn("twice", F.when(F.col("placed").isNotNull(), F.array_sort(F.array_distinct(twice))))
    steps = F.zip_with("twice", F.slice("twice", 2, F.greatest(F.size("twice"), F.lit(1))),
                       lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
    return docs.withColumns({
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": _count_of(SYMBOLS).cast("long"),
        "n_dup_lines": _repeats(_lines()).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
    }).drop("runs", "placed", "twice")


def order_rules(docs: DataFrame, rules: dict = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by how many documents of a sample they reject a second, the best first.

    ``docs`` has id, text and words.  About ``sample_rows`` documents are chosen by
    the hash of their id.  Equal rules keep their given order, as do all on an empty table.
    """
    total = docs.count()
    kept = int(min(1.0, sample_rows / max(total, 1)) * (1 << 30))
    sample = docs.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) <= kept).persist()
    sample.count()
    gain = {}
    for name, broken in rules.items():
        probe = sample.agg(F.count_if(broken()))
        probe.first()  # compiles the rule
        began = time.monotonic()
        gain[name] = probe.first()[0] / (time.monotonic() - began)
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def first_broken_rule(docs: DataFrame, rules: dict = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``broken_rule`` to documents with words: a rule that the document breaks, or null.

    Texts without words break no rule; rules that are null count as kept.
    Repeated rows are judged alike, and all columns of ``docs`` stay.
    """
    verdict = F.when(F.size("words") == 0, F.lit(None).cast("string"))
    for name in order_rules(docs, rules, sample_rows):
        verdict = verdict.when(rules[name](), F.lit(name))
    return docs.withColumn("broken_rule", verdict)
