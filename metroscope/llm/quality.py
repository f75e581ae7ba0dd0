"""Rule-based quality filter for documents.

``RULES`` is a table of thresholds over measures of a text.  ``with_quality``
compiles it into one projection of built-in functions: no shuffle, no join, no
code outside the JVM, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroscope.llm.shared import WHITE_SPACE

# Frequent function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "on", "it", "this",
    "der", "die", "das", "und", "von", "zu", "mit", "sich", "ist", "nicht", "ein", "eine", "den",
    "le", "la", "les", "des", "et", "en", "un", "une", "du", "que", "est", "pour", "qui", "dans",
    "el", "los", "las", "y", "del", "se", "por", "con", "para", "su", "de", "a", "al", "no",
)


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; ``measure`` is SQL over the measured columns.

    With ``languages``, texts known to be in another language pass as well.
    """

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    languages: tuple[str, ...] = ()


RULES = (
    Rule("length", "n_words", low=50),
    Rule("repeated words", "n_repeat_words / n_words", high=0.5),
    Rule("word length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", high=0.1),
    Rule("stop words", "n_stop_words", low=2, languages=STOP_WORD_LANGUAGES),
    Rule("repeated lines", "n_dup_lines / n_lines", high=0.5),
    Rule("bullet lines", "n_bullet_lines / n_lines", high=0.9),
    Rule("cut-off lines", "n_cut_lines / n_lines", high=0.3),
)

MEASURES = {
    "n_words": "size(_words)",
    "word_chars": "length(replace(_spaced, ' ', ''))",
    "n_symbols": "length(_text) - length(translate(_text, '#*$%&|<>', ''))",
    "n_stop_words": "size(array_intersect(_words, array(" + ", ".join(f"'{w}'" for w in STOP_WORDS) + ")))",
    "n_repeat_words": "_covered",
    "n_lines": "size(_lines)",
    "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
    "n_bullet_lines": r"size(filter(_lines, l -> l rlike '^\\s*[-*•‣●]'))",
    "n_cut_lines": r"size(filter(_lines, l -> l rlike '(\\.\\.\\.|…)\\s*$'))",
}


def _repeat_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words that lie in a three-word window found twice or more.

    Each window is a 64-bit hash with its position.  Sorted, equal windows are
    neighbours; their positions, sorted again, give the words that they cover.
    """
    windows = """
        case when size(_words) < 4 then array() else
          transform(slice(_words, 1, size(_words) - 2),
                    (w, i) -> struct(xxhash64(w, _words[i + 1], _words[i + 2]) as h, i as i)) end
    """
    repeated = """
        case when size(array_distinct(_windows.h)) = size(_windows) then array() else
          sort_array(transform(
            filter(_sorted, (x, j) -> x.h <=> get(_sorted, j - 1).h or x.h <=> get(_sorted, j + 1).h), x -> x.i)) end
    """
    covered = """
        aggregate(transform(_repeated, (p, j) -> least(3, coalesce(get(_repeated, j + 1) - p, 3))), 0, (a, x) -> a + x)
    """
    return (
        df.withColumn("_windows", F.expr(windows))
        .withColumn("_sorted", F.expr("sort_array(_windows)"))
        .withColumn("_repeated", F.expr(repeated))
        .withColumn("_covered", F.expr(covered))
    )


def verdict(rules: Sequence[Rule] = RULES) -> Column:
    """One boolean expression that is true where every rule holds."""
    passed = F.lit(True)
    for rule in rules:
        value = F.coalesce(F.expr(f"try_divide({rule.measure.replace(' / ', ', ')})") if " / " in rule.measure
                           else F.expr(rule.measure), F.lit(0.0))
        holds = value.between(float(rule.low), float(rule.high))
        if rule.languages:
            holds = holds | ~F.coalesce(F.col("_lang").isin(*rule.languages), F.lit(True))
        passed = passed & holds
    return passed


def _judged(docs: DataFrame, rules: Sequence[Rule], text: str, lang: str) -> DataFrame:
    """``_row`` (the input row), the measures of its text and ``kept``."""
    split = docs.select(
        F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
        # "en-GB" is "en"
        F.regexp_extract(F.lower(F.col(lang)), "^[a-z]*", 0).alias("_lang") if lang in docs.columns else F.lit(None).cast("string").alias("_lang"),
    ).withColumn("_spaced", F.expr(f"translate(_text, '{WHITE_SPACE}', '      ')")).select(
        "_row", "_lang", "_text", "_spaced",
        F.expr("array_remove(split(_spaced, ' '), '')").alias("_words"),
        F.expr(f"filter(split(_text, '\\n'), l -> btrim(l, '{WHITE_SPACE}') != '')").alias("_lines"),
    )
    measured = _repeat_words(split)
    for name, sql in MEASURES.items():
        measured = measured.withColumn(name, F.expr(sql).cast("long"))
    return measured.withColumn("kept", verdict(rules))


def with_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text", lang: str = "lang",
) -> DataFrame:
    """``key`` of each document with its measures and ``kept``, the rules' verdict.

    One row per input row, repeated rows included.  A null or empty text has no
    words and is not kept; a null key stays null.  Of the other columns only
    ``lang`` plays a part, if there is one: rules for some languages spare others.
    """
    return _judged(docs.select(key, text, *[c for c in docs.columns if c == lang]), rules, text, lang).select(
        f"_row.{key}", *MEASURES, "kept")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with exactly their own columns."""
    # A filter on plain columns moves below the measures and repeats them many times over; one on a row number stays.
    judged = _judged(docs, rules, text, lang).select("_row", "kept", F.monotonically_increasing_id().alias("_nth"))
    return judged.where("kept and _nth >= 0").select("_row.*")
