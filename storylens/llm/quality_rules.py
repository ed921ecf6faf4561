"""Quality rules: drop documents whose characters or common words are distributed unlike their language.

Two histograms describe a document: shares of character classes, and shares of a language's commonest
words.  Both are compared with that language's reference by Jensen-Shannon distance (base 2, 0 to 1).
References are measured over all documents of the input that pass the base rules, one vote per
document.  A document's language is the one whose common words it uses most; one that uses none is
compared with every language, and the least distance counts.  Texts too short for a stable histogram pass.

Everything is built-in SQL functions over one row at a time; only the references, one row per
language, are aggregated.

Defined results: NULL, blank and very short texts fail the base rules; repeated rows get equal verdicts;
an empty table gives no rows; columns named like a result column are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.llm.common import checkpointed, count_of, packed, text_of, with_new, words_of

# The commonest function words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "nicht"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for"],
    "es": ["la", "que", "el", "y", "los", "por", "las", "con", "una", "se"],
    "fr": ["le", "les", "et", "des", "un", "du", "une", "dans", "qui", "pour"],
}
LANGUAGES = list(COMMON_WORDS)

SYMBOLS = "#*$%&|<>"
# Character classes beside letters: upper-case letters, digits, punctuation, and marks with symbols.
DIGITS = "0123456789"
PUNCTUATION = ".,;:?'\"()-"
MARKS = "!/\\@[]^_`{}~+="
WINDOW = 5


def window_hashes(words: Column) -> Column:
    """A hash of each run of five words; NULL for fewer words.

    ``words`` must be a column of the input, not an expression, since every window reads it.
    """
    after = lambda i: [F.get(words, i + k) for k in range(1, WINDOW)]
    every = F.transform(words, lambda w, i: F.xxhash64(w, *after(i)))
    return F.when(F.size(words) >= WINDOW, F.slice(every, F.lit(1), F.size(words) - (WINDOW - 1)))


def base_measures(docs: DataFrame) -> DataFrame:
    """The base counts of each text; expects and keeps ``doc`` (all input columns).

    Also keeps ``words`` and ``signs``: the text's capitals, digits and ASCII punctuation alone.
    """
    text = text_of(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc", words_of(F.col("text")).alias("words"), lines.alias("lines"),
                          F.regexp_replace(text, r"[^\p{Lu}\p{Punct}0-9]+", "").alias("signs"))
    hashed = counted.select(
        "doc", "words", "signs", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("signs"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        window_hashes(F.col("words")).alias("windows"))
    # Most texts repeat no window; only the others are sorted to find where the repeats are.
    ordered = hashed.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda k, by: F.get(F.col("windows"), k + by)["h"]
    places = ordered.withColumn("windows", F.sort_array(F.transform(
        F.filter("windows", lambda w, k: (same(k, -1) == w["h"]) | (same(k, 1) == w["h"])),
        lambda w: w["i"])))
    # A repeated window adds the words that the one before it has not covered.
    covered = F.aggregate(
        F.transform("windows", lambda p, k: F.when(k == 0, F.lit(WINDOW)).otherwise(
            F.least(F.lit(WINDOW), p - F.get(F.col("windows"), k - 1)))),
        F.lit(0), lambda total, more: total + more)
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")


def histograms(measured: DataFrame) -> DataFrame:
    """Adds ``closest`` language, ``chars`` (shares of character classes) and ``common`` (shares of its words)."""
    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    signs = F.col("signs")
    kept = [c for c in measured.columns if c not in ("words", "signs")]
    counted = measured.select(
        *kept, F.filter("words", lambda w: w.isin(*known)).alias("used"),
        F.length(signs).cast("long").alias("signs"), count_of(signs, DIGITS).alias("digits"),
        count_of(signs, PUNCTUATION).alias("punctuation"), (count_of(signs, MARKS)).alias("marks"))
    uses = lambda *words: F.size(F.filter("used", lambda u: u.isin(*words)))
    best = F.greatest(*[F.struct(uses(*words).alias("n"), F.lit(lang).alias("lang"))
                        for lang, words in COMMON_WORDS.items()])
    found = counted.withColumn("best", best)
    by_word = F.lit(None).cast("array<int>")
    for lang, words in COMMON_WORDS.items():
        rest = (F.col("n_words") - F.col("best.n")).cast("int")
        by_word = F.when(F.col("best.lang") == lang, F.array(*map(uses, words), rest)).otherwise(by_word)
    others = F.col("marks") + F.col("n_symbols")
    chars = F.array(F.col("word_chars") - F.col("signs"),
                    F.col("signs") - F.col("digits") - F.col("punctuation") - others,
                    F.col("digits"), F.col("punctuation"), others)
    return (found.select(*kept, F.when(F.col("best.n") > 0, F.col("best.lang")).alias("closest"),
                         chars.alias("chars"), by_word.alias("common"))
            .withColumns({"chars": _shares(F.col("chars")), "common": _shares(F.col("common"))}))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; all 0 when there is nothing to count."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda c: F.when(total > 0, c / total).otherwise(0.0))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence (base 2) of two arrays of shares; 0 for equal, 1 for disjoint."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2)


def language_references(described: DataFrame, min_chars: int = 200,
                        min_words: int = 40) -> dict[str, tuple]:
    """Mean character and common-word shares per language over documents long enough to count.

    One row per known language reaches the driver, whatever the input's size.
    """
    mean = lambda col, n: F.array(*[F.avg(F.col(col)[i]) for i in range(n)])
    width = len(COMMON_WORDS[LANGUAGES[0]]) + 1
    sound = described.where(~F.col("base_failed") & (F.col("word_chars") >= min_chars)
                            & (F.col("n_words") >= min_words))
    rows = sound.groupBy("closest").agg(mean("chars", 5).alias("chars"),
                                        mean("common", width).alias("common")).collect()
    return {r["closest"]: (r["chars"], r["common"]) for r in rows if r["closest"] is not None}


def assess(docs: DataFrame, max_distance: float = 0.19, min_chars: int = 400,
           min_words: int = 100) -> DataFrame:
    """``docs`` with the base counts, both distances and ``kept``.

    ``docs`` needs ``text``.  Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 10 words, or over a fifth of them in repeated windows),
    ``kept``, ``closest`` (language compared with), ``char_distance`` and ``word_distance`` (NULL when
    the text is too short for the comparison).  A document is kept when it passes the base rules and
    the distance of both histograms together, the root of their mean divergence, is within
    ``max_distance``.
    """
    rows = docs.select(packed(docs).alias("doc"), "text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    described = checkpointed(histograms(base_measures(rows).withColumn("base_failed", failed)))
    references = language_references(described, min_chars=min_chars, min_words=min_words)

    def divergence(col: str, at: int) -> Column:
        """From the closest language's reference; the least of all when no common word gives it away."""
        to = [F.when((F.col("closest") == lang) | F.col("closest").isNull(),
                     jensen_shannon(F.col(col), F.array(*[F.lit(float(x)) for x in shares[at]])))
              for lang, shares in references.items()]
        return F.array_min(F.array(*to)) if to else F.lit(None).cast("double")

    long_enough = (F.col("word_chars") >= min_chars) & (F.col("n_words") >= min_words)
    judged = described.withColumns({"by_char": F.when(long_enough, divergence("chars", 0)),
                                    "by_word": F.when(long_enough, divergence("common", 1))})
    both = F.sqrt((F.col("by_char") + F.col("by_word")) / 2)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return with_new(judged, "doc", **{n: F.col(n) for n in names},
                    kept=~F.col("base_failed") & (F.coalesce(both, F.lit(0.0)) <= max_distance),
                    closest=F.col("closest"), char_distance=F.sqrt("by_char"), word_distance=F.sqrt("by_word"))
