"""Parsing landed text into numbers, booleans and instants.

All parsers are total: text that does not match gives null (``try_*``
functions, ANSI mode safe) unless a strict variant is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from civitas.functions.text import WHITE_SPACE, _col, normalize_text

DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

_ISO_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
)
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2}))?\z"
_DAY_FIRST = r"^(\d{1,2})([/.-])(\d{1,2})[/.-](\d{4}|\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2}))?\z"
_MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2}))?\z"
_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_iso_instant(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp (the same instant, independent of the
    session time zone).  Date, ``T`` or one space, ``HH:MM:SS``, optional
    fraction, optional ``Z`` or ``+HH:MM``/``-HH:MM``; no offset means UTC.
    Any other form, null or blank gives null."""
    c = _col(c)
    day = F.regexp_extract(c, _ISO_INSTANT, 1)
    clock = F.regexp_extract(c, _ISO_INSTANT, 2)
    frac = F.regexp_extract(c, _ISO_INSTANT, 3)
    offset = F.regexp_extract(c, _ISO_INSTANT, 4)
    micros = F.rpad(F.substring(F.substring(frac, 2, 64), 1, 6), 6, "0")
    offset = F.when(offset.isin("", "Z"), F.lit("+00:00")).otherwise(offset)
    text = F.concat(day, F.lit("T"), clock, F.lit("."), micros, offset)
    return F.when(
        c.rlike(_ISO_INSTANT), F.try_to_timestamp(text, F.lit(_UTC_FORMAT))
    )


def _utc_timestamp(y: Column, m: Column, d: Column, hh: Column, mi: Column, ss: Column) -> Column:
    text = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.000000+00:00",
        y.cast("int"), m.cast("int"), d.cast("int"),
        F.coalesce(hh.cast("int"), F.lit(0)),
        F.coalesce(mi.cast("int"), F.lit(0)),
        F.coalesce(ss.cast("int"), F.lit(0)),
    )
    return F.try_to_timestamp(text, F.lit(_UTC_FORMAT))


def _group(t: Column, pattern: str, i: int) -> Column:
    g = F.regexp_extract(t, pattern, i)
    return F.nullif(g, F.lit(""))


def _year(text: Column) -> Column:
    return F.when(F.length(text) == 2, F.concat(F.lit("20"), text)).otherwise(text)


def parse_dayfirst_date(c: Column | str) -> Column:
    """Dates as written in registries, to a UTC timestamp (midnight when no
    time is given).

    After ``normalize_text`` the forms are tried in order and the first that
    gives a real calendar date wins: ISO ``YYYY-MM-DD`` with optional
    ``HH:MM:SS``; day-first ``DD/MM/YYYY`` with ``/``, ``-`` or ``.`` and a 4-
    or 2-digit year (``yy`` is ``20yy``); month-first with ``/``.
    """
    t = normalize_text(c)
    iso = F.when(
        t.rlike(_ISO_DATE),
        _utc_timestamp(
            _group(t, _ISO_DATE, 1), _group(t, _ISO_DATE, 2), _group(t, _ISO_DATE, 3),
            _group(t, _ISO_DATE, 4), _group(t, _ISO_DATE, 5), _group(t, _ISO_DATE, 6),
        ),
    )
    day_first = F.when(
        t.rlike(_DAY_FIRST),
        _utc_timestamp(
            _year(_group(t, _DAY_FIRST, 4)), _group(t, _DAY_FIRST, 3), _group(t, _DAY_FIRST, 1),
            _group(t, _DAY_FIRST, 5), _group(t, _DAY_FIRST, 6), _group(t, _DAY_FIRST, 7),
        ),
    )
    month_first = F.when(
        t.rlike(_MONTH_FIRST),
        _utc_timestamp(
            _year(_group(t, _MONTH_FIRST, 3)), _group(t, _MONTH_FIRST, 1), _group(t, _MONTH_FIRST, 2),
            _group(t, _MONTH_FIRST, 4), _group(t, _MONTH_FIRST, 5), _group(t, _MONTH_FIRST, 6),
        ),
    )
    return F.coalesce(iso, day_first, month_first)


def locale_number_text(c: Column | str) -> Column:
    """Italian-formatted amount to plain decimal text: ``€``, ``%`` and white
    space removed; only when a comma remains, dots dropped and the comma made
    a point."""
    t = F.regexp_replace(_col(c), "[€%]|" + WHITE_SPACE, "")
    return F.when(
        t.contains(","), F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
    ).otherwise(t)


def parse_locale_number(c: Column | str, strict: bool = False) -> Column:
    """``'€ 1.234,56'`` -> 1234.56, ``'1.234'`` -> 1.234, ``'12,5%'`` -> 12.5.

    Text that is not a number gives null, or fails the query when ``strict``.
    """
    c = _col(c)
    text = locale_number_text(c)
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    if strict:
        return F.when(
            c.isNotNull() & value.isNull(),
            F.raise_error(F.concat(F.lit("not a number: "), c)).cast("double"),
        ).otherwise(value)
    return value


def locale_number_valid(c: Column | str) -> Column:
    return F.coalesce(locale_number_text(c).rlike(DECIMAL_TEXT), F.lit(False))


TRUE_WORDS = ("s", "si", "sì", "true")
FALSE_WORDS = ("n", "no", "false")


def parse_flag(c: Column | str, true_words=TRUE_WORDS, false_words=FALSE_WORDS) -> Column:
    """Yes/no text to a boolean after ``normalize_text``, ignoring case;
    anything else gives null."""
    t = F.lower(normalize_text(c))
    return F.when(t.isin(*true_words), F.lit(True)).when(
        t.isin(*false_words), F.lit(False)
    )


def utc_day(ts: Column | str) -> Column:
    """``YYYY-MM-DD`` of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int")).cast("string")


def utc_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of an instant in UTC, whatever the session time zone."""
    return F.substring(utc_day(ts), 1, 7)
