"""Quality rules: does a document look like text of a known language?

Two histograms of each document are compared with those of four languages by their
Jensen-Shannon distance: how its characters spread over classes (capitals, small letters,
digits, blanks, punctuation, symbols) and how its words spread over the language's most common
words. The nearest language counts. Short documents have no reliable histogram, so each
comparison has a least length, below which it lets a document pass. Two plain rules come
first: too few words, and too many words inside passages that repeat within the document.

Everything is a column expression over one document, so the rules run where the text is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.expressions import bind, text_or_empty

BLANK = r"[ \x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Shares of all characters in edited prose: of small letters, and of other classes; the rest is anything else.
SMALL_LETTERS, SMALL_SHARE = r"\p{Ll}+", 0.79
CHARACTER_CLASSES = {
    "capital": (r"\p{Lu}", 0.025),
    "digit": (r"\p{Nd}", 0.005),
    "blank": (r" \x09-\x0D", 0.155),
    "punctuation": (r"""!"'(),.:;?\-""", 0.02),
    "symbol": (r"#*$%&|<>@=+_/\\^~{}\[\]", 0.001),
}

#: Approximate shares of all words in edited prose.
COMMON_WORDS = {
    "en": {"the": 0.062, "of": 0.031, "and": 0.028, "to": 0.026, "in": 0.021, "a": 0.021, "is": 0.011, "that": 0.010},
    "de": {"der": 0.035, "die": 0.034, "und": 0.028, "in": 0.019, "den": 0.013, "von": 0.010, "zu": 0.010, "das": 0.010},
    "fr": {"de": 0.045, "la": 0.028, "le": 0.024, "et": 0.020, "les": 0.018, "des": 0.015, "en": 0.013, "du": 0.011},
    "es": {"de": 0.062, "la": 0.038, "que": 0.030, "el": 0.028, "en": 0.026, "y": 0.025, "los": 0.016, "se": 0.013},
}


@dataclass(frozen=True)
class Limits:
    """What fails a document. Distances lie between 0 and 1.

    A text without any common word is 0.291 away from the nearest language, so the limit lies below that.
    """

    least_words: int = 20
    repeated_percent: int = 30
    character_distance: float = 0.21
    character_least: int = 200
    word_distance: float = 0.285
    word_least: int = 50


def jensen_shannon(shares: list[Column], reference: list[float]) -> Column:
    """Distance (base 2) between two distributions; what each lacks to 1 is one more class."""
    pairs = [*zip(shares, reference, strict=True), (F.greatest(F.lit(0.0), 1 - sum(shares[1:], shares[0])), 1 - sum(reference))]

    def half(p: Column, middle: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)

    terms = [half(p, (p + q) / 2) + half(F.lit(q), (p + q) / 2) for p, q in pairs]
    return F.sqrt(F.greatest(F.lit(0.0), sum(terms[1:], terms[0]) / 2))


def only(text: Column, characters: str) -> Column:
    """How many of a text's characters are in a class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def repeated_words(words: Column, size: int = 8) -> Column:
    """Words inside runs of `size` words that stand in the array twice or more."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.array_join(F.slice(words, i, size), " "))

    def add(s: Column, i: Column) -> Column:
        return F.struct((i + size).alias("end"), (s.n + i + size - F.greatest(s.end, i)).alias("n"))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def same(order: Column) -> Column:
            twins = F.filter(order, lambda x, i: (x.run == F.get(order, i - 1).run) | (x.run == F.get(order, i + 1).run))
            at = F.sort_array(F.transform(twins, lambda x: x["at"]))
            start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
            return F.aggregate(at, start, add, lambda s: s.n)

        return bind(placed, same)

    none = F.lit(0).cast("long")
    return F.when(F.size(words) <= size, none).when(repeats(words, size), bind(runs, covered)).otherwise(none)


def repeats(words: Column, size: int) -> Column:
    """False only if no run of `size` words, a power of two, stands in the array twice: compares hashes of all runs."""
    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while width < size:
        hashes = bind(hashes, partial(pairs, width))
        width *= 2
    return bind(hashes, lambda h: F.size(F.array_distinct(h)) < F.size(h))


def pairs(width: int, hashes: Column) -> Column:
    """Hashes of runs twice as long; the last ones, which reach beyond the end, are cut off."""
    later = F.slice(hashes, F.lit(width + 1), F.size(hashes) - width)
    return F.zip_with(F.slice(hashes, F.lit(1), F.size(hashes) - width), later, lambda a, b: F.xxhash64(a, b))


def language_distance(words: Column, n_words: Column) -> Column:
    """Distance of the common words' shares from those of the nearest language."""
    every = sorted({word for own in COMMON_WORDS.values() for word in own})
    common = F.filter(words, lambda word: F.lower(word).isin(every))

    def share(found: Column, word: str) -> Column:
        return F.try_divide(F.size(F.filter(found, lambda x: F.lower(x) == word)), n_words)

    def least(shares: Column) -> Column:
        return F.least(*(jensen_shannon([shares[word] for word in own], list(own.values())) for own in COMMON_WORDS.values()))

    return bind(common, lambda found: bind(F.struct(*(share(found, word).alias(word) for word in every)), least))


def judge_quality(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Add a column `quality`: a struct of measures and the verdicts base_failed and kept.

    n_words counts what stands between blanks, tabs and line ends; word_chars its characters;
    n_symbols the characters #*$%&|<>; n_dup_lines lines with a word that equal an earlier
    line; n_repeat_words the words in 8-word runs that stand in the text twice or more. A NULL
    or empty text has no words and fails. Rows are judged one by one, so repeated rows get equal
    verdicts. A column of the input named quality is replaced; all others stay.
    """
    value = text_or_empty(text)
    words = F.filter(F.split(value, BLANK), lambda word: word != "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    counts = F.struct(
        bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"), language_distance(w, F.size(w)).alias("distance"))).alias("words"),
        bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        F.length(value).cast("long").alias("n_chars"),
        # most characters are small letters, so the other classes are counted in what is left without them
        bind(
            F.regexp_replace(value, SMALL_LETTERS, ""),
            lambda rest: F.struct(
                F.length(rest).cast("long").alias("not_small"),
                only(rest, SYMBOLS).alias("symbols"),
                *(only(rest, characters).alias(name) for name, (characters, _) in CHARACTER_CLASSES.items()),
            ),
        ).alias("has"),
    )

    def verdict(c: Column) -> Column:
        failed = (c.words.n < limits.least_words) | (100 * c.words.repeated > limits.repeated_percent * c.words.n)
        shares = F.struct(
            F.try_divide(c.n_chars - c.has.not_small, c.n_chars).alias("small"), *(F.try_divide(c.has[name], c.n_chars).alias(name) for name in CHARACTER_CLASSES)
        )
        expected = [SMALL_SHARE, *(share for _, share in CHARACTER_CLASSES.values())]
        spread = bind(shares, lambda own: jensen_shannon([own[name] for name in ("small", *CHARACTER_CLASSES)], expected))
        strange = (c.n_chars >= limits.character_least) & (spread > limits.character_distance)
        foreign = (c.words.n >= limits.word_least) & (c.words.distance > limits.word_distance)
        return F.struct(
            c.words.n.alias("n_words"),
            (c.n_chars - c.has.blank).alias("word_chars"),
            c.has.symbols.alias("n_symbols"),
            c.n_dup_lines.alias("n_dup_lines"),
            c.words.repeated.alias("n_repeat_words"),
            spread.alias("character_distance"),
            c.words.distance.alias("word_distance"),
            failed.alias("base_failed"),
            (~failed & ~F.coalesce(strange, F.lit(False)) & ~F.coalesce(foreign, F.lit(False))).alias("kept"),
        )

    return docs.withColumn("quality", bind(counts, verdict))
