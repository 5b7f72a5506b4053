"""Rule-based quality filter run as a short-circuit cascade.

Every rule rejects a document from one or two measures of its text.  A
rule's cost (seconds) and selectivity (share rejected) are estimated on a
bounded sample, and the rules then run in order of rejections per second,
so most bad documents are rejected before a costly measure is computed.
The order never changes which documents are kept, only the time it takes.

Null and empty texts have no words, so all their measures are 0 and they
are rejected as too short.  Repeated rows and ids are judged row by row.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.columns import WHITE_SPACE, let, words_of
from scriptorium.session import materialize
from scriptorium.sources.tables import load_table

WINDOW = 8
SAMPLE_ROWS = 2_000


def _repeated_words(words: Column) -> Column:
    """Number of words covered by WINDOW-word windows found twice or more."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1),
                           lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def repeated_starts(s: Column) -> Column:
        # In hash order, a repeated window has an equal neighbour.
        twice = F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        spans = F.transform(starts, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(spans, F.lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(ordered, repeated_starts), covered))

    return let(words, lambda w: F.when(F.size(w) <= WINDOW, F.lit(0)).otherwise(let(windows(w), count)))


def _stuttered_words(words: Column) -> Column:
    """Number of words that equal the word before."""
    return let(words, lambda w: F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False)))))


def _lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def _repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    return let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _characters(text: Column, kind: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, f"[{kind}]+", ""))


# What can be measured of a text: name -> expression over the text column.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda t: F.size(words_of(t)),
    "word_chars": lambda t: F.char_length(F.regexp_replace(t, WHITE_SPACE, "")),
    "n_symbols": lambda t: _characters(t, "#*$%&|<>"),
    "n_shouts": lambda t: F.char_length(t) - F.char_length(F.replace(t, F.lit("!"), F.lit(""))),
    "n_lines": lambda t: F.size(_lines(t)),
    "n_dup_lines": _repeated_lines,
    "n_stutters": lambda t: _stuttered_words(words_of(t)),
    "n_repeat_words": lambda t: _repeated_words(words_of(t)),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects`` holds for the named measures."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 20),
    Rule("repeats_itself", ("n_repeat_words", "n_words"), lambda repeated, words: repeated * 100 > words * 30),
    Rule("mostly_symbols", ("n_symbols", "n_words"), lambda symbols, words: symbols * 10 > words * 3),
    Rule("mostly_shouting", ("n_shouts", "n_words"), lambda shouts, words: shouts * 10 > words * 3),
    Rule("stutters", ("n_stutters", "n_words"), lambda stutters, words: stutters * 100 > words * 30),
    # Short texts may well have one line twice, so only a majority of repeated lines counts.
    Rule("repeats_lines", ("n_dup_lines", "n_lines"), lambda repeated, lines: repeated * 2 > lines),
    # Running text has 4 to 7 characters per word; tables of codes and joined-up words lie outside 3 to 10.
    Rule("odd_word_length", ("word_chars", "n_words"),
         lambda chars, words: (chars < words * 3) | (chars > words * 10)),
)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one long column per measure (replacing columns of those names)."""
    clean = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({name: make(clean).cast("long") for name, make in MEASURES.items()})


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Order rules by rejections per second, measured on about ``sample_rows`` documents."""
    rows = docs.count()
    share = min(1.0, 1.2 * sample_rows / max(rows, 1))
    sample = materialize(docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
                         .sample(share, seed=7).limit(sample_rows))
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.filter(_rejects(rule, F.col("text"))).count()
        gain[rule.name] = (rejected + 0.5) / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -gain[r.name])


def _rejects(rule: Rule, text: Column | None = None) -> Column:
    """The rule's verdict from a text, or from columns that hold its measures."""
    return rule.rejects(*[F.col(m) if text is None else MEASURES[m](text) for m in rule.measures])


def first_rejection(rules: Sequence[Rule], text: Column | None = None) -> Column:
    """Name of the first rule that rejects the row, else null.

    The branches are evaluated in turn, so a row pays only for the rules up
    to the one that rejects it.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(_rejects(rule, text), F.lit(rule.name)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, columns unchanged."""
    ordered = order_rules(docs, rules, text)
    return docs.filter(first_rejection(ordered, F.coalesce(F.col(text), F.lit(""))).isNull())


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, for reviewing the filter."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    ordered = order_rules(docs)
    judged = measure(docs).withColumn("rejected_by", first_rejection(ordered))
    base_failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stutters", "n_repeat_words",
        base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by")
