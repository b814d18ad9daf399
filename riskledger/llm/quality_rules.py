"""Line-first quality rules: drop bad lines, then reject documents that lose too much.

Every line of a text is held against rules on punctuation, symbols, navigation
and boilerplate.  Lines that fail one are removed.  A document goes when it has
too few words, repeats itself, or keeps too small a part of its words.  All of
it is SQL expressions over one row at a time, so nothing is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Words in the windows that are searched for repeats.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Part of a document's words that must be left when its bad lines are gone.
MIN_KEPT_PERCENT = 60

#: Phrases of page furniture, found in any case.
BOILERPLATE = ["accept all cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "lorem ipsum", "privacy policy", "share on facebook", "skip to content", "terms of use"]

def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _share_of_words(line: Column, pattern: str, percent: int) -> Column:
    """Whether over ``percent`` of the words hold the pattern; words are only counted where one does."""
    return line.rlike(pattern) & (100 * F.regexp_count(line, F.lit(pattern + r"[^\x20\x09-\x0D]*")) > percent * _count_words(line))


#: What a line fails on, in the order in which the rules are tried; each takes the line.
LINE_RULES = {
    # Half of the words hold symbols that prose hardly uses.
    "symbols": lambda line: _share_of_words(line, r"[#*$%&|<>]", 50),
    # A third of the words carry signs such as !! and ?!.
    "punctuation": lambda line: _share_of_words(line, r"[!?]{2}", 33),
    # Entries divided by bars, bullets or arrows.
    "navigation": lambda line: line.rlike(r"(?:[|•·›»→](?:[\x20\x09-\x0D][^|•·›»→]*|$)){3}"),
    # A short line about the page itself.
    "boilerplate": lambda line: line.rlike("(?i)" + "|".join(BOILERPLATE)) & (_count_words(line) <= 30),
}


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def failed_rule(line: Column) -> Column:
    """The first rule that a line fails, or null for a line to keep; a line without a word fails none."""
    return F.coalesce(*[F.when(fails(line), F.lit(name)) for name, fails in LINE_RULES.items()])


def _repeated_starts(windows: Column) -> Column:
    """Where the windows start that occur more than once, in order; ``windows`` is sorted by hash."""

    def has_twin(window: Column, i: Column) -> Column:
        before, after = F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
        return before.eqNullSafe(window["hash"]) | after.eqNullSafe(window["hash"])

    return F.sort_array(F.transform(F.filter(windows, has_twin), lambda w: w["start"]))


def _covered(starts: Column) -> Column:
    """How many words the windows from ``starts`` cover together."""
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(starts, begin, lambda s, start: F.struct((s["n"] + start + WINDOW - F.greatest(s["end"], start)).alias("n"), (start + WINDOW).alias("end")), lambda s: s["n"])


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every whole text and clean it: a row per input row.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in windows of 8 that occur again in the text) are
    measured on the text as it is.  ``base_failed`` is true for under 20 words
    or over 30 % repeated ones.  ``kept_words`` counts the words of the lines
    that fail no rule, ``cleaned`` holds those lines.  ``kept`` is false where
    ``base_failed`` is true or too few words are left.

    A null text counts as empty: it has no words and is not kept.  Repeated
    rows and null ids give a row each; other columns are not looked at.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), words_of(text).alias("_words"), F.split(text, "\n").alias("_lines"))
    last = F.size("_words") - WINDOW  # the last place where a window starts
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))
    rows = rows.withColumns(
        {
            "_hashes": F.when(last < 0, F.array().cast("array<bigint>")).otherwise(hashes),
            "_worded": F.filter("_lines", lambda line: F.length(_without(line, " \t\n\x0b\f\r")) > 0),
            "_good": F.filter("_lines", lambda line: failed_rule(line).isNull()),
        }
    )
    # Most texts repeat no window, so only the others are sorted.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    sorted_windows = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    rows = rows.withColumns({"_windows": F.when(repeats, sorted_windows), "cleaned": F.array_join("_good", "\n")})
    measured = rows.select(
        F.col("_id").alias(id_col),
        F.size("_words").cast("long").alias("n_words"),
        F.length(_without(F.col("_text"), " \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(_without(F.col("_text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(_repeated_starts(F.col("_windows"))), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.when(F.size("_good") == F.size("_lines"), F.size("_words")).otherwise(_count_words(F.col("cleaned"))).cast("long").alias("kept_words"),
        "cleaned",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = 100 * F.col("kept_words") >= MIN_KEPT_PERCENT * F.col("n_words")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough)
