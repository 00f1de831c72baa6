"""Personal data in texts: pattern, checksum, context.

Regular expressions propose spans. Validators confirm them: value ranges for
addresses, digit counts for phone numbers, Luhn for cards, mod-97 for bank
accounts. Each kind starts with a score that tells how sure a confirmed span
is; a whole word such as "phone" shortly before it raises the score. Spans that
reach ``THRESHOLD`` are returned.

Everything is a column expression. Offsets count code points; the end is
exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _small_parts(hit: Column) -> Column:
    return hit.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")


def _luhn(hit: Column) -> Column:
    return F.call_function("luhn_check", _digits(hit))


def _phone_length(hit: Column) -> Column:
    return F.length(_digits(hit)).between(9, 15)


def _mod_97(hit: Column) -> Column:
    """Letters count as 10 to 35, the first four characters move to the end."""
    compact = F.regexp_replace(hit, " ", "")
    turned = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    step = lambda rest, c: F.pmod(rest * F.when(value(c) > 9, 100).otherwise(10) + value(c), F.lit(97))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


@dataclass(frozen=True)
class Kind:
    """``hint`` is a cheap pattern that every text with a span matches."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# Possessive and anchored so that long runs are read once; the leftmost
# matches, one after the other, are those of the plain patterns
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card  [0-9]([ -]?[0-9])+ with 12 to 19 digits in all
#   phone \+[0-9][ ().0-9-]+[0-9]
_GAP = r"[\x20-]"

# Countries by the length of their account numbers. Words and numbers that
# follow one look like more of it, so only the length tells where it ends.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items()
)
# Numbers of other countries count if they are written without blanks.
_IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS}|[A-Z0-9]{{15,34}}+)(?![A-Za-z0-9])"

KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda hit: F.lit(True), 0.9, "e?mail|contact"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.6, "address|host|server"),
    Kind("card", rf"[0-9](?:{_GAP}?[0-9]){{11}}",
         rf"(?<![0-9])(?<![0-9]{_GAP})[0-9](?:{_GAP}?[0-9]){{11,18}}+(?!{_GAP}?[0-9])", _luhn, 0.7, "card|visa|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length, 0.7, "(?:tele|cell)?phone|call|mobile|fax"),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", _IBAN, _mod_97, 0.9, "iban|account|bank"),
    Kind("local_phone", r"[0-9]{3}[-.\x20][0-9]{4}",
         r"(?<![0-9+.-])(?<!\+[0-9]\x20)\(?[0-9]{3}\)?[-.\x20][0-9]{3}[-.\x20][0-9]{4}(?![0-9-])",
         lambda hit: F.lit(True), 0.3, "(?:tele|cell)?phone|call|mobile|fax"),
)


def _found(text: Column, kind: Kind, rank: int) -> Column:
    """The confirmed spans of one kind. The text between the matches gives
    their places: each match starts where the gap before it ends. ``tail`` is
    the end of the text so far, earlier matches included."""
    zipped = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit")
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(SPANS).alias("spans"))
    last = lambda *parts: F.right(F.concat(*parts), F.lit(CONTEXT_CHARS))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        before = last(done["tail"], last(x["gap"]))
        near = F.lower(before).rlike(rf"\b(?:{kind.context})s?\b")
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
            F.least(score, F.lit(1.0)).alias("score"),
        )
        good = x["hit"].isNotNull() & kind.valid(x["hit"]) & (score >= THRESHOLD)
        spans = F.when(good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), last(before, F.coalesce(x["hit"], F.lit(""))).alias("tail"), spans.alias("spans"))

    return F.when(text.rlike(kind.hint), F.aggregate(zipped, start, step, lambda done: done["spans"])).otherwise(F.array().cast(SPANS))


def personal_spans(text: Column) -> Column:
    """All spans of a text, by start and then by the order of ``KINDS``."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[_found(text, kind, rank) for rank, kind in enumerate(KINDS)]))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, as [EMAIL].

    Of spans that overlap, the first names the whole stretch."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"),
        )

    whole = lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, whole)).otherwise(text)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``, one row for each row of ``docs``."""
    return docs.select(key, personal_spans(F.col(text)).alias("spans"))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null stays null."""
    return docs.withColumn(text, redacted(F.col(text), personal_spans(F.col(text))))
