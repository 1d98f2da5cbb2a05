"""Native word statistics of whole texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """The words of ``text`` in order; null for null."""
    return F.array_remove(F.split(F.translate(text, SPACES[1:], " " * (len(SPACES) - 1)), " "), "")


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add word and repetition counts of ``text`` to every row; all are 0 for null or empty text.

    - n_words: words; word_chars: code points in words
    - n_symbols: characters of ``#*$%&|<>``
    - n_dup_lines: lines with a word that equal an earlier line of the text
    - n_repeat_words: words that lie in a window of three words found twice or more in the text

    Windows are compared by their 64-bit hashes.  Everything happens within the row, without a
    shuffle.  Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def without(chars: str) -> Column:
        return F.length(F.translate(text, chars, ""))

    docs = docs.withColumns({
        "word_chars": without(SPACES).cast("long"),
        "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
        "_lines": F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != ""),
        "_hashes": F.transform(words(text), lambda w: F.xxhash64(w)),
    })
    docs = docs.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.sort_array(F.transform(
            F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
            lambda h, i: F.struct(F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))
                                  .alias("h"), i.alias("i")))),
    }).drop("_lines", "_hashes")
    docs = docs.withColumn("_repeated", F.sort_array(F.transform(F.filter(
        "_windows", lambda w, i: (F.get("_windows", i - 1)["h"] == w["h"])
        | (F.get("_windows", i + 1)["h"] == w["h"])), lambda w: w["i"]))).drop("_windows")
    gaps = F.transform("_repeated", lambda p, i: F.least(
        F.coalesce(F.get("_repeated", i + 1) - p, F.lit(3)), F.lit(3)))
    return docs.withColumn("n_repeat_words", F.aggregate(
        gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)).drop("_repeated")
