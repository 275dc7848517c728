"""Quality rules: a threshold table compiled into one projection.

Every measure is built from Spark's own functions on the text alone, so the
rules run inside the scan's stage: no shuffle and no user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofleet.llm.columns import bind

#: Common function words of English, French, German and Spanish prose.
STOP_WORDS = (
    "a an and are as at be by for from have he her his in is it its not of on or she that the their they this to was were which will with "
    "au avec ce dans de des du elle en est et il je la le les mais ne nous par pas plus pour que qui se sur un une vous "
    "als auch auf aus bei das dem den der die ein eine er es für ich im ist mit nicht sie sind und von wie wir zu "
    "al como con del el ella en era es esta los las lo más muy no o para pero por se ser sin su sus una y"
).split()

#: How the languages of those words are named in a column ``lang``, and what stands there for an unknown one.
LISTED = "en eng english fr fra fre french de deu ger german es spa spanish".split()
UNKNOWN = ["", "und", "unk", "unknown", "mul", "zxx", "xx"]
#: What isn't a letter, and the letters that those languages use.
_LISTED_LETTERS = r"[\P{L}A-Za-zªºÀÂÄÆÇÈÉÊËÎÏÔŒÖÙÛÜŸẞÑÁÍÓÚàâäæçèéêëîïôœöùûüÿßñáíóú]+"

#: Characters that mark code, markup and table debris.
SYMBOLS = "#*$%&|<>"
_BLANKS = r"[\x20\x09-\x0D]+"
_LETTER_OR_SIGN = r"[^\x20\x09-\x0D]"


class Rule(NamedTuple):
    """Keep a text only if ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: The default threshold table. Ratios are per word or per line.
RULES = (
    Rule("mean_word_chars", 2.5, 12.0),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.06, None),
    Rule("dup_line_ratio", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window found twice or more in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    keys = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - x, F.lit(3))))
        return F.aggregate(step, F.lit(0), lambda total, x: total + x)

    def repeated(sorted_keys: Column) -> Column:
        twice = F.filter(
            sorted_keys,
            lambda s, j: (F.get(sorted_keys, j - 1)["k"] == s["k"]) | (F.get(sorted_keys, j + 1)["k"] == s["k"]),
        )
        return bind(F.sort_array(F.transform(twice, lambda s: s["i"])), covered)

    def of(k: Column) -> Column:
        placed = F.transform(k, lambda key, i: F.struct(key.alias("k"), i.alias("i")))
        return F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(bind(F.sort_array(placed), repeated))

    return F.when(F.size(words) < 3, 0).otherwise(bind(keys, of)).cast("long")


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use. A null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_LETTER_OR_SIGN))

    def of_words(words: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return bind(F.array_remove(F.split(text, _BLANKS), ""), of_words)


def _other_language(text: Column, word_chars: Column, lang: Column | None) -> Column:
    """True if the text's language has no stop words here, by its name or by one letter in a hundred."""
    letters = F.length(F.regexp_replace(text, _LISTED_LETTERS, ""))
    other = F.coalesce(100 * letters >= F.greatest(word_chars, F.lit(1)), F.lit(False))
    if lang is None:
        return other
    name = F.lower(F.trim(F.regexp_extract(F.coalesce(lang.cast("string"), F.lit("")), r"^[^-_]*", 0)))
    return ~name.isin(LISTED + UNKNOWN) | other


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` with the struct ``quality``: the counts, ``base_failed``, and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words and texts with
    more than ``max_repeat_percent`` of their words in repeated windows; the rest
    is kept if it is within every rule. All rows and columns stay; a column
    named ``quality`` is replaced. Null and empty texts fail.

    The stop-word rule holds only for texts in a language with stop words in the list.
    A column ``lang`` tells the language, as a code or an English name; letters that
    the listed languages don't use tell it too. Without ``lang``, other languages
    in the same letters, such as Finnish, can't be told from text without sense.
    """

    lang = F.col("lang") if "lang" in docs.columns else None

    def judge(q: Column) -> Column:
        words, lines = F.greatest(q["n_words"], F.lit(1)), F.greatest(q["n_lines"], F.lit(1))
        value = {
            "mean_word_chars": q["word_chars"] / words,
            "symbol_ratio": q["n_symbols"] / words,
            "stop_word_ratio": q["n_stop_words"] / words,
            "dup_line_ratio": q["n_dup_lines"] / lines,
        }
        failed = (q["n_words"] < min_words) | (100 * q["n_repeat_words"] > max_repeat_percent * q["n_words"])
        within = F.lit(True)
        for rule in rules:
            held = F.lit(True)
            if rule.low is not None:
                held &= value[rule.measure] >= rule.low
            if rule.high is not None:
                held &= value[rule.measure] <= rule.high
            if rule.measure == "stop_word_ratio":
                held |= _other_language(F.col("text"), q["word_chars"], lang)
            within &= held
        return q.withField("base_failed", failed).withField("kept", ~failed & within)

    # Bound, so that a filter on the verdict doesn't count everything once for each rule.
    return docs.withColumn("quality", bind(measures(F.col("text")), judge))
