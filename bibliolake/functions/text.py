"""Column expressions for cleaning bibliographic text.

Every function here takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they run inside whole-stage code generation
on the executors and never call into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that every exported record id carries before its digits.
EID_PREFIX = "2-s2.0-"
# A valid record id: the prefix followed by one or more ASCII digits. Patterns
# end in \z, for $ would let a final line break pass.
VALID_EID_PATTERN = r"^2-s2\.0-([0-9]+)\z"
# Lower-case spellings that tag an affiliation as belonging to the home country.
HOME_COUNTRY_KEYWORDS = ("morocco", "maroc")
HOME_COUNTRY = "Morocco"

# Every run of characters that is not a Unicode letter, digit or underscore.
_NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# Every run of commas and Unicode whitespace.
_COMMA_SPACE_RUN = r"(?U)[,\s]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Punctuation runs become one space, then trim and lower-case.

    Accents, digits and ``_`` stay. This is the form in which city and
    university aliases are looked up.
    """
    return F.lower(F.trim(F.regexp_replace(_col(c), _NON_WORD_RUN, " ")))


def normalize_commas(c: Column | str) -> Column:
    """Commas become spaces, whitespace runs collapse, then trim and lower-case.

    Brackets, apostrophes and other punctuation stay; school aliases are
    matched against this form.
    """
    return F.lower(F.trim(F.regexp_replace(_col(c), _COMMA_SPACE_RUN, " ")))


def tag_country(
    c: Column | str,
    keywords: Iterable[str] = HOME_COUNTRY_KEYWORDS,
    label: str = HOME_COUNTRY,
) -> Column:
    """``label`` when the lower-cased text contains any keyword, else null."""
    low = F.lower(_col(c))
    hit = None
    for k in keywords:
        cond = low.contains(k)
        hit = cond if hit is None else (hit | cond)
    return F.when(hit, F.lit(label))


def strip_quotes(c: Column | str) -> Column:
    """Deletes every double quote."""
    return F.translate(_col(c), '"', "")


def strip_chars(c: Column | str, chars: str) -> Column:
    """Deletes every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def one_line(c: Column | str) -> Column:
    """Turns every carriage return and line feed into a space."""
    return F.translate(_col(c), "\r\n", "  ")


def valid_eid(c: Column | str = "eid") -> Column:
    """True when the trimmed value is the record prefix followed by digits only."""
    return F.coalesce(F.trim(_col(c)).rlike(VALID_EID_PATTERN), F.lit(False))


def doc_id(c: Column | str = "eid") -> Column:
    """The digits after the record prefix, leading zeros kept; null when invalid."""
    t = F.trim(_col(c))
    return F.when(t.rlike(VALID_EID_PATTERN), F.regexp_extract(t, VALID_EID_PATTERN, 1))


def strip_prefix(c: Column | str, prefix: str = EID_PREFIX) -> Column:
    """Removes a leading ``prefix``; other values pass unchanged."""
    col = _col(c)
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def eid_problem(c: Column | str = "eid") -> Column:
    """Why an id cannot give a document id: ``null``, ``bad_prefix``, ``non_digit``.

    Null for valid ids.
    """
    col = _col(c)
    t = F.trim(col)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(~t.startswith(EID_PREFIX), F.lit("bad_prefix"))
        .when(~t.rlike(VALID_EID_PATTERN), F.lit("non_digit"))
    )


def digits_only(c: Column | str) -> Column:
    """True when the untrimmed value is one or more ASCII digits."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def year_int(c: Column | str = "year") -> Column:
    """Trimmed year as an integer; null unless it is digits only."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def to_int(c: Column | str, dtype: str = "int") -> Column:
    """Digits-only text as an integer type, else null (no sign, no padding)."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast(dtype))


def decimal_comma(c: Column | str, dtype: str | None = "decimal(18,3)") -> Column:
    """Reads a decimal comma as a point; with ``dtype`` also casts, bad text giving null."""
    fixed = F.translate(_col(c), ",", ".")
    return fixed if dtype is None else fixed.try_cast(dtype)


def first_item(c: Column | str, sep: str = ",") -> Column:
    """First item of a ``sep``-joined list, untrimmed."""
    return F.substring_index(_col(c), sep, 1)


def split_items(c: Column | str, sep: str = ";") -> Column:
    """Items of a delimited list, trimmed, empties dropped; empty array for null."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), sep)
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")


def keyword_items(*cols: Column | str) -> Column:
    """Distinct lower-cased keywords of ``;``-joined keyword columns."""
    arrays = [F.transform(split_items(c), lambda x: F.lower(x)) for c in cols]
    return F.array_distinct(F.flatten(F.array(*arrays)))


def normalize_issn(c: Column | str) -> Column:
    """ISSN without hyphens and spaces, upper-cased; leading zeros stay."""
    return F.upper(F.translate(_col(c), "- ", ""))


# A final ``(digits)`` that ends an author entry.
_AUTHOR_ID_SUFFIX = r"\(([0-9]+)\)\z"


def author_id(entry: Column | str) -> Column:
    """Digits in the final ``(digits)`` of an already trimmed entry, else null."""
    e = _col(entry)
    return F.when(e.rlike(_AUTHOR_ID_SUFFIX), F.regexp_extract(e, _AUTHOR_ID_SUFFIX, 1))


def author_name(entry: Column | str) -> Column:
    """Text before the final ``(digits)`` (whole entry if none), commas removed,
    whitespace runs made one space, trimmed."""
    before = F.regexp_replace(_col(entry), _AUTHOR_ID_SUFFIX, "")
    return F.trim(F.regexp_replace(F.translate(before, ",", ""), r"\s+", " "))
