"""Rule-based text quality, compiled into one native Spark projection.

``RULES`` is a table of measures with the range in which a text is accepted. The
measures (lengths, symbol, stop-word, letter-case and line ratios) are computed with
built-in functions only, so a scan can judge every text without a shuffle or Python.

The stop-word rule counts only for texts of at least ``STOP_WORD_TEXT`` words, as a short clean
text may have no such word, and not for texts tagged with a language outside the word list.

A null or empty text has no words: every count is 0 and the text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
NOT_BREAK = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "it", "that", "for", "on", "with", "as", "this",
    "was", "are", "be", "by", "he", "or", "from", "at", "not",
    "der", "die", "das", "und", "den", "dem", "von", "zu", "mit", "für", "auf", "ist", "im",
    "sich", "ein", "eine", "nicht", "des", "als",
    "le", "la", "les", "de", "et", "un", "une", "que", "qui", "dans", "du", "par", "sur", "pour",
    "pas", "au", "est", "avec", "en",
    "el", "los", "las", "y", "por", "con", "una", "su", "para", "es", "al", "lo", "como", "del", "no",
]

STOP_WORD_LANGUAGES = ["en", "de", "fr", "es"]
STOP_WORD_TEXT = 30

# Counted in lower case and at the start of a sentence; words in capitals are not prose.
STOP_FORMS = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]

# measure, least accepted value, largest accepted value (None: no limit on that side)
RULES = [
    ("n_words", 10, None),
    ("mean_word_length", 2.0, 15.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.06, None),
    ("duplicate_line_ratio", None, 0.4),
    ("repeated_word_percent", None, 20.0),
]


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_word_count(words: Column, width: int = REPEAT_WIDTH) -> Column:
    """Words that lie in a window of ``width`` words found at least twice in the same text."""

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(
            F.slice(starts, 2, F.size(starts)), F.slice(starts, 1, F.size(starts) - 1),
            lambda after, start: F.least(F.lit(width), after - start))
        return F.aggregate(gaps, F.lit(width), lambda total, gap: total + gap)

    def repeated_starts(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        same = lambda i, j: ordered[i]["window"] == ordered[j]["window"]
        found = F.filter(F.sequence(F.lit(0), last),
                         lambda i: ((i > 0) & same(F.greatest(i - 1, F.lit(0)), i))
                         | ((i < last) & same(F.least(i + 1, last), i)))
        return F.sort_array(F.transform(found, lambda i: ordered[i]["start"]))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("start")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            bind(F.sort_array(placed), lambda ordered: bind(repeated_starts(ordered), covered)))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*[hashes[i + k] for k in range(width)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= width, F.lit(0)).otherwise(
        bind(hashes, lambda h: bind(windows(h), count)))


def text_measures(text: Column) -> Column:
    """Struct of counts and ratios of a text; see the module's note on empty texts."""
    text = F.coalesce(text, F.lit(""))

    def measure(words: Column, lines: Column) -> Column:
        counts = F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: w.isin(STOP_FORMS))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_word_count(words).cast("long").alias("n_repeat_words"))
        return bind(counts, with_ratios)

    def with_ratios(c: Column) -> Column:
        part = lambda n, of: F.coalesce(F.try_divide(c[n], c[of]), F.lit(0.0))
        return F.struct(
            *[c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines",
                                      "n_dup_lines", "n_repeat_words")],
            part("word_chars", "n_words").alias("mean_word_length"),
            part("n_symbols", "word_chars").alias("symbol_ratio"),
            part("n_stop_words", "n_words").alias("stop_word_ratio"),
            part("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
            (100 * part("n_repeat_words", "n_words")).alias("repeated_word_percent"))

    words = F.array_remove(F.split(text, WORD_BREAK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BREAK))
    return bind(words, lambda w: bind(lines, lambda l: measure(w, l)))


def stop_words_tell(measures: Column, language: Column) -> Column:
    """True where the share of stop words says something; a text of unknown language counts as covered."""
    tag = F.lower(F.regexp_extract(F.coalesce(language, F.lit("")), "^[A-Za-z]*", 0))
    return (measures["n_words"] >= STOP_WORD_TEXT) & tag.isin(*STOP_WORD_LANGUAGES, "und", "")


def accepted(measures: Column, language: Column, rules=RULES) -> Column:
    """True where every measure of the rule table that applies to the text lies in its range."""
    verdict = F.lit(True)
    for name, least, most in rules:
        applies = stop_words_tell(measures, language) if name == "stop_word_ratio" else F.lit(True)
        if least is not None:
            verdict = verdict & (~applies | (measures[name] >= least))
        if most is not None:
            verdict = verdict & (~applies | (measures[name] <= most))
    return verdict


def keep_good_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rules=RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns.

    ``lang_col`` holds language tags such as ``en`` or ``de-AT``; it may be missing.
    """
    language = docs[lang_col] if lang_col in docs.columns else F.lit(None).cast("string")
    return docs.where(bind(text_measures(docs[text_col]), lambda m: accepted(m, language, rules)))
