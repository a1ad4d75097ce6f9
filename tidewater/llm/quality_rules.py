"""Rule-based document quality, as one projection of Spark's own functions.

``RULES`` is the threshold table: each entry names a ratio, its least and its greatest allowed
value. The table is compiled into the columns of a single ``select``, so a scan of the text is
the whole job: no shuffle and no user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: Common short words of English, French, German and Spanish; running text is full of them.
STOP_WORDS = (
    "a and be by for in is it of on or that the this to was with "
    "au ce de des dans du en est et la le les ou par pour que qui sur un une "
    "das dem den der die ein eine ist mit nicht sich und von zu "
    "con del el las lo los no para por se su y").split()

#: (ratio, least, greatest): a document is kept if every ratio lies within its bounds.
RULES = [
    ("mean_word_chars", 2.0, 14.0),
    ("symbols_per_word", 0.0, 0.25),
    ("capitals_per_char", 0.0, 0.5),
    ("stop_words_per_word", 0.02, 1.0),
    ("repeated_lines_per_line", 0.0, 0.5),
]

#: Position bits of a packed window; the hash takes the other 38 bits and is confirmed on the words.
_POSITION_BITS = 26
_POSITION = (1 << _POSITION_BITS) - 1


def _same_window(words: Column, a: Column, b: Column) -> Column:
    """Whether two packed windows are equal: hashes first, then the three words themselves."""
    same = F.shiftrightunsigned(a, _POSITION_BITS) == F.shiftrightunsigned(b, _POSITION_BITS)
    i, j = (x.bitwiseAND(F.lit(_POSITION)).cast("int") for x in (a, b))
    for k in range(3):
        same = same & (F.get(words, i + k) == F.get(words, j + k))
    return same


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document that the rules are made of, one row per input row.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words inside
    three-word windows that occur twice or more in the text. Each window becomes a long, hash
    above and position below, so equal windows are neighbours once sorted; the positions of
    those are sorted again, and each window adds the words that the next doesn't cover. That
    keeps a text of any length at n log n.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("id"), text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_SPACE)).alias("lines"))
    packed = split.withColumn("windows", F.sort_array(F.transform("words", lambda w, i: F.shiftleft(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)), _POSITION_BITS).bitwiseOR(i.cast("long")))))
    words, windows = F.col("words"), F.col("windows")
    repeated = packed.withColumn("repeats", F.sort_array(F.transform(
        F.filter(windows, lambda x, i: F.coalesce(_same_window(words, x, F.get(windows, i + 1)), F.lit(False))
                 | F.coalesce(_same_window(words, x, F.get(windows, i - 1)), F.lit(False))),
        lambda x: x.bitwiseAND(F.lit(_POSITION)))))
    repeats = F.col("repeats")
    added = F.transform(repeats, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(repeats, i + 1) - p, F.lit(3))))
    return repeated.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(added, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"))


def passes(rules: list[tuple[str, float, float]], ratios: dict[str, Column]) -> Column:
    """The threshold table as one boolean column."""
    out = F.lit(True)
    for name, least, greatest in rules:
        out = out & ratios[name].between(least, greatest)
    return out


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rules: list[tuple[str, float, float]] = RULES) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and those where over half the words lie in
    repeated windows; ``kept`` needs the base and every rule. A null or empty text has counts of
    0 and fails. Repeated rows and null ids each keep their row; an empty table gives an empty
    result; other columns of the input are ignored, whatever their names.
    """
    words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_lines"))
    ratios = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "capitals_per_char": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "stop_words_per_word": F.col("n_stop_words") / words,
        "repeated_lines_per_line": F.col("n_dup_lines") / lines,
    }
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return document_counts(docs, id_col, text_col).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(rules, ratios)).alias("kept"),
        *(c.alias(name) for name, c in ratios.items()))
