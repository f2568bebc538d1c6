"""Find and mask personal data in texts.

A regular expression for each kind proposes spans; a check confirms them (card numbers by
their Luhn digit, bank accounts by their remainder of 97, addresses by their parts); words
close by raise a span's score. Confirmed e-mail and IP addresses, card numbers and
international phone numbers always count. Looser kinds, such as phone numbers without a
country code, count only if the words around them say what they are.

Everything is a column expression over one text. Patterns use possessive quantifiers, so
that no text, however long or odd, makes them try the same characters again and again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.expressions import bind, text_or_empty

#: Spans with a lower score don't count; context words close to a span add `BOOST`.
THRESHOLD, BOOST = 0.6, 0.3
#: Characters on either side of a span in which context words are looked for.
NEAR = 40

SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether a card number's digits, every second one doubled from the right, add up to a multiple of ten."""
    parts = F.split(F.reverse(digits(found)), "")
    # the digit sum of a doubled digit is its place in 0246813579
    value = F.transform(parts, lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d))
    total = F.aggregate(value, F.lit(0), lambda total, d: total + F.coalesce(d.try_cast("int"), F.lit(0)))
    return total % 10 == 0


def remainder_97(found: Column) -> Column:
    """Whether a bank account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(c == "", rest).when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(digits(found)).between(least, most)


def always(found: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how it looks, what confirms it, its score alone, and words that speak for it."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


_LOCAL = "A-Za-z0-9._%+-"
_PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = (
    # an address begins where its first characters do, or right after the one before it
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", always, 0.9, r"e-?mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda x: x.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"), 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda x: F.when(digit_count(13, 19)(x), luhn(x)).otherwise(False), 0.7, r"card|visa|master|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", digit_count(9, 15), 0.7, r"phone|\btel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", remainder_97, 0.8, r"iban|account|bank|konto"),
    Kind("local_phone", r"(?<![0-9+.)-])(?<!\) )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", always, 0.4, r"phone|\btel\b|telef|\bcall\b|mobile|\bfax\b"),
    Kind("credential", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,128}+(?![A-Za-z0-9])", always, 0.4, r"token|secret|passw|api.?key|credential"),
)
#: Kinds that count without context.
CERTAIN = ("email", "ip", "card", "phone")


def running_starts(lengths: Column, block: int = 256) -> Column:
    """The sum of all lengths before each one; in blocks, so that long arrays aren't copied for every element."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts"))
    outer = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<array<bigint>>").alias("blocks"))

    def one(s: Column, n: Column) -> Column:
        return F.struct((s["at"] + n).alias("at"), F.array_append(s.starts, s["at"]).alias("starts"))

    def several(s: Column, b: Column) -> Column:
        part = F.aggregate(F.slice(lengths, b * block + 1, F.lit(block)), F.struct(s["at"].alias("at"), start.starts.alias("starts")), one)
        return bind(part, lambda p: F.struct(p["at"].alias("at"), F.array_append(s.blocks, p.starts).alias("blocks")))

    return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int")), outer, several, lambda s: F.flatten(s.blocks))


def spans_of(text: Column, kind: Kind) -> Column:
    """All confirmed spans of a kind in a text, by start; positions count characters, the end is exclusive."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def placed(found: Column) -> Column:
        # what stands between the matches gives their places and their context
        return bind(F.split(text, kind.pattern, -1), lambda between: spans(found, between))

    def spans(found: Column, between: Column) -> Column:
        starts = running_starts(F.zip_with(F.slice(between, F.lit(2), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match)))

        def span(match: Column, i: Column, at: Column) -> Column:
            start = F.get(at, i) + F.length(F.get(between, F.lit(0)))
            near = F.lower(F.concat_ws(" ", F.substring(F.get(between, i), -NEAR, NEAR), F.substring(F.get(between, i + 1), 1, NEAR)))
            score = F.lit(kind.score) + F.when(near.rlike(kind.context), BOOST).otherwise(0.0)
            keep = kind.confirmed(match) & (score >= THRESHOLD)
            return F.when(keep, F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), F.least(score, F.lit(1.0)).alias("score")))

        return bind(starts, lambda at: F.filter(F.transform(found, lambda match, i: span(match, i, at)), lambda x: x.isNotNull()))

    return bind(found, lambda found: F.when(F.size(found) == 0, F.array()).otherwise(placed(found)).cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a column `spans`: kind, start, end and score of every span, by kind as in KINDS, then by start.

    Spans of different kinds can overlap. A NULL or empty text has none. Repeated rows get
    equal spans. A column of the input named spans is replaced; all others stay.
    """
    value = text_or_empty(text)
    return docs.withColumn("spans", F.concat(*(spans_of(value, kind) for kind in KINDS)))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one mask."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def piece(start: Column, stop: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (stop - start).cast("int"))

    def step(state: Column, s: Column) -> Column:
        after = F.concat(state.parts, F.array(piece(state["at"], s.start), F.concat(F.lit("["), F.upper(s.kind), F.lit("]"))))
        return F.struct(F.greatest(state["at"], s.end).alias("at"), F.when(s.start < state["at"], state.parts).otherwise(after).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state.parts, ""), piece(state["at"], F.length(text).cast("long")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, begin, step, finish))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in a text column by its kind in brackets; a NULL text stays NULL."""
    columns = docs.columns
    found = find_personal_data(docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(f"`{text}`").alias("value")), "value")
    clean = F.when(F.col("value").isNotNull(), masked(F.col("value"), F.col("spans")))
    return found.select(*((clean if c == text else F.col(f"row.`{c}`")).alias(c) for c in columns))
