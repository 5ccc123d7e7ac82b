"""Column expressions that clean and key the raw catalog text.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the cleaning runs inside whole-stage codegen on the
executors. Java regular expressions are ASCII-only unless ``(?U)`` is set,
and even then ``\\s`` lacks the separators U+001C-U+001F that Python's
``str.strip`` removes, so white space is always spelled ``[\\s\\x1c-\\x1f]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace sees it.
WS = r"[\s\x1c-\x1f]"

# The same 29 characters listed out, for the linear-time trim.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Country labels that mean "made in Taiwan"; anything else non-null is imported.
DOMESTIC_COUNTRIES = ("TW", "TAIWAN", "ROC", "R.O.C.", "台灣", "臺灣")

# Separators between license numbers in a recall line (full-width comma is not one).
LICENSE_LIST_SEPARATORS = "、,;；"

# ASCII and curly double quotes dropped from product names before matching.
NAME_QUOTES = "\"“”"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim,
    linear in the string, unlike an anchored regular expression)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Strip, and turn an empty result into null."""
    return F.nullif(strip(c), F.lit(""))


def catalog_text(c: Column | str) -> Column:
    """Normalize ingredient, dosage form or ATC text.

    Strip, blank to null, full-width semicolon and comma to ASCII, each run of
    white space to one space, upper case.
    """
    t = F.translate(blank_to_null(c), "；，", ";,")
    return F.upper(F.regexp_replace(t, rf"(?U){WS}+", " "))


def strength_text(c: Column | str) -> Column:
    """Normalize a strength so equal strengths compare equal.

    On top of :func:`catalog_text`: full-width full stop to ``.``, no space
    between a digit and a following unit letter or ``%``, no space around a
    ``/`` between units, and zeros that lead a digit run at a word boundary are
    dropped. The last rule also fires after a decimal point (``0.05`` becomes
    ``0.5``); :func:`strength_text_decimal_safe` avoids that.
    """
    t = F.translate(catalog_text(c), "．", ".")
    t = F.regexp_replace(t, r"(?U)(?<=\d)" + WS + r"+(?=[A-Z%])", "")
    t = F.regexp_replace(t, r"(?U)(?<=[A-Z%])" + WS + r"*/" + WS + r"*(?=[A-Z])", "/")
    return F.regexp_replace(t, r"(?U)\b0+(\d)", "$1")


def strength_text_decimal_safe(c: Column | str) -> Column:
    """Like :func:`strength_text`, but never strips zeros after ``.`` or ``,``."""
    t = F.translate(catalog_text(c), "．", ".")
    t = F.regexp_replace(t, r"(?U)(?<=\d)" + WS + r"+(?=[A-Z%])", "")
    t = F.regexp_replace(t, r"(?U)(?<=[A-Z%])" + WS + r"*/" + WS + r"*(?=[A-Z])", "/")
    return F.regexp_replace(t, r"(?U)(?<![.,\d])\b0+(\d)", "$1")


def true_strength(c: Column | str) -> Column:
    """A strength in which equal decimal numbers are spelled alike.

    As :func:`strength_text_decimal_safe`, and zeros that end a decimal fraction
    are dropped, with the point if nothing follows it: ``5.00 mg`` is ``5MG``,
    ``0.050MG`` is ``0.05MG``.
    """
    t = F.regexp_replace(strength_text_decimal_safe(c), r"(?U)(\.\d*[^\D0])0+(?!\d)", "$1")
    return F.regexp_replace(t, r"(?U)\.0+(?!\d)", "")


def supplier_label(c: Column | str) -> Column:
    """Strip, upper-case, blank to null; inner white space is kept."""
    return F.upper(blank_to_null(c))


def is_domestic(country_label: Column | str) -> Column:
    """True for a domestic country label, false for another, null for null."""
    c = _col(country_label)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c.isin(*DOMESTIC_COUNTRIES))


def is_imported(country_label: Column | str) -> Column:
    """Non-null and not domestic; null counts as not imported."""
    c = _col(country_label)
    return c.isNotNull() & ~c.isin(*DOMESTIC_COUNTRIES)


def license_key(c: Column | str) -> Column:
    """Five-digit license key: every Unicode decimal digit joined, last five kept.

    Null when fewer than five digits exist. The series prefix of a license
    number is deliberately ignored, so different licenses can share a key.
    """
    digits = F.regexp_replace(_col(c), r"(?U)\D+", "")
    return F.nullif(F.regexp_extract(digits, ".{5}$", 0), F.lit(""))


def license_key_expr(x: Column) -> Column:
    """:func:`license_key` for a lambda variable inside ``transform``."""
    digits = F.regexp_replace(x, r"(?U)\D+", "")
    return F.when(F.length(digits) >= 5, F.substring(digits, -5, 5))


def url_lic_id(url: Column | str) -> Column:
    """Percent-decoded value of the first non-empty ``licId`` query parameter.

    The name is case-sensitive (``licid`` is not it); the URL is stripped first;
    the query ends at ``#``. A ``%`` that begins no escape stays as it is. Null
    when absent or blank once decoded.
    """
    raw = F.regexp_extract(strip(url), r"^[^?#]*\?(?:[^&#]*&)*?licId=([^&#]+)", 1)
    value = F.try_url_decode(F.regexp_replace(raw, r"%(?![0-9A-Fa-f]{2})", "%25"))
    return F.when(strip(value) != "", value)


def license_key_list(c: Column | str) -> Column:
    """Array of five-digit keys in a license list, order and repeats kept."""
    tokens = F.split(strip(c), rf"(?U)(?:[{LICENSE_LIST_SEPARATORS}]|{WS})+")
    keys = F.transform(tokens, license_key_expr)
    return F.coalesce(F.filter(keys, lambda k: k.isNotNull()), F.array().cast("array<string>"))


def match_name(c: Column | str) -> Column:
    """Name used to match a recall to products.

    Strip, blank to null, drop ASCII and curly double quotes (other quote marks
    stay), drop all white space, upper-case.
    """
    t = F.translate(blank_to_null(c), NAME_QUOTES, "")
    return F.upper(F.regexp_replace(t, rf"(?U){WS}+", ""))


def severity_flag(level: Column | str) -> Column:
    """A recall level is severe when, cleaned like a match name, it starts
    with ``1`` or contains ``第一級``. Null or blank is not severe."""
    t = match_name(level)
    return F.coalesce(t.startswith("1") | t.contains("第一級"), F.lit(False))


def number(c: Column | str) -> Column:
    """A string read as a double; non-numbers and NaN become null."""
    d = _col(c).try_cast("double")
    return F.when(~F.isnan(d), d)
