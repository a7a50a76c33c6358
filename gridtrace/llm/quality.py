"""Line-first quality rules.

Every line is judged on its own: how it ends, whether it looks like
navigation, whether it is known boilerplate.  Failing lines are removed, and a
document that loses too much of its text is rejected.  Clean documents keep
nearly all their lines, so they stay.

Everything is built-in column code on one row at a time: no shuffle, so a
source or a group of copies of any size does not matter.

Defined results: a NULL or empty text has no words, fails the base rules and
is rejected; repeated rows are judged alike; other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace.llm.native import let, words

# Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
# Marks that may end a sentence line, closing quotes and brackets included.
LINE_ENDS = ".!?…。:;\"'»”’)]"
# Phrases of site furniture, matched in short lines whatever their case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "cookies to", "enable javascript", "lorem ipsum", "privacy policy",
    "sign up for", "skip to content", "subscribe to", "terms of service", "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the rules; the defaults are the production values."""

    min_words: int = 50                # documents below this fail
    max_repeat_share: float = 0.5      # words in repeated 3-word windows, of all words
    short_line_words: int = 10         # a line this short must end like a sentence
    max_bars: int = 2                  # more '|' than this marks a menu or a table row
    max_symbol_share: float = 0.1      # symbols, of the line's characters
    min_distinct_share: float = 0.2    # distinct words, of the words of a line that is not short
    boilerplate_chars: int = 200       # boilerplate phrases count in lines up to this length
    max_lost_share: float = 0.5        # characters in removed lines, of all characters in lines


def repeated_window_words(tokens: Column) -> Column:
    """Words covered by 3-word windows that occur twice or more, the first occurrence included."""

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda x, j: F.coalesce(x["g"] == F.get(s, j)["g"], F.lit(False))
            return F.filter(F.transform(s, lambda x, j: F.when(same(x, j - 1) | same(x, j + 1), x["i"])),
                            lambda i: i.isNotNull())

        # Each window covers three words, less what the next repeated window covers too.
        spread = lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)
        return let(F.sort_array(let(placed, repeated)), spread)

    def windows(w: Column) -> Column:
        grams = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)))

    return let(tokens, windows).cast("long")


def line_passes(line: Column, rules: LineRules) -> Column:
    """Whether a line survives; blank lines do."""
    chars = F.length(line)
    n_symbols = chars - F.length(F.translate(line, SYMBOLS, ""))
    bars = chars - F.length(F.replace(line, F.lit("|"), F.lit("")))

    def judged(w: Column) -> Column:
        n = F.size(w)
        unfinished = (n < rules.short_line_words) & ~F.lit(LINE_ENDS).contains(F.right(F.get(w, n - 1), F.lit(1)))
        shouted = F.size(F.filter(w, lambda x: x.endswith("!!"))) * 2 > n
        droning = (n >= rules.short_line_words) & (F.size(F.array_distinct(w)) < n * rules.min_distinct_share)
        furniture = (chars <= rules.boilerplate_chars) & F.lower(line).rlike("|".join(BOILERPLATE))
        fails = unfinished | shouted | droning | furniture
        return (n == 0) | ~fails

    return F.when((bars > rules.max_bars) | (n_symbols > chars * rules.max_symbol_share), F.lit(False)).otherwise(
        let(words(line), judged))


def apply_quality_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the document counts, ``clean_text``, ``lost_share``, ``base_failed`` and ``kept``.

    ``clean_text`` is the text without its failing lines.  Columns of the same
    names in the input are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n")
    with_word = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(F.col("text")), lambda w: let(F.array_join(w, ""), lambda joined: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_window_words(w).alias("n_repeat_words"))))
    repeats = let(with_word, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    clean = F.array_join(F.filter(lines, lambda x: line_passes(x, rules)), "\n")

    c = F.col("_counts")
    out = docs.select(*[x for x in docs.columns if x not in RESULT_COLUMNS],
                      counts.alias("_counts"), repeats.alias("n_dup_lines"), clean.alias("clean_text"))
    out = out.withColumns({name: c[name] for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words")})
    all_chars = F.length(text)
    out = out.withColumns({
        "base_failed": (F.col("n_words") < rules.min_words)
        | (F.col("n_repeat_words") > F.col("n_words") * rules.max_repeat_share),
        "lost_share": F.when(all_chars > 0, (all_chars - F.length("clean_text")) / all_chars).otherwise(0.0)})
    return (out.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share))
               .drop("_counts"))


RESULT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text",
                  "base_failed", "lost_share", "kept", "_counts")
