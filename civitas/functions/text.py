"""Text canonicalisation as Spark column expressions.

Unicode NFKC runs inside the JVM through ICU4J (bundled with Spark), called
only for values that contain non-ASCII characters.  Values that are already
canonical -- printable ASCII words separated by single spaces -- take a fast
path of one regex test and are returned as they are.

``reflect`` is evaluated without code generation and is marked
non-deterministic, so Catalyst neither fuses it into whole-stage codegen nor
pushes filters through the projection that holds it.  Keep text
normalisation in its own projection (as ``civitas.operators.registry`` does)
and the stages that read its output stay in generated code.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import filterfalse

from pyspark.sql import Column, functions as F

# Python's str.isspace() set: Unicode White_Space plus the four ASCII
# information separators U+001C..U+001F.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_ASCII = r"[^\x00-\x7F]"
# Already canonical text: printable ASCII words separated by single spaces.
CANONICAL_ASCII = r"^[\x21-\x7E]+(?: [\x21-\x7E]+)*\z"
# Separator punctuation that name standardisation turns into spaces.
NAME_SEPARATORS = r"[.,;:_/\\-]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC of ``c`` (ICU ``Normalizer.compose`` in compatibility
    mode); ASCII values are returned unchanged without the call."""
    c = _col(c).cast("string")
    icu = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(True))
    return F.when(c.rlike(NON_ASCII), icu).otherwise(c)


def fold_space(c: Column | str) -> Column:
    """Every white-space run to one space, trimmed; blank gives null."""
    collapsed = F.regexp_replace(_col(c), WHITE_SPACE + "+", " ")
    return F.nullif(F.trim(collapsed), F.lit(""))


def normalize_text(c: Column | str) -> Column:
    """NFKC, every white-space run to one space, trimmed; blank gives null."""
    c = _col(c).cast("string")
    return F.when(c.rlike(CANONICAL_ASCII), c).otherwise(fold_space(nfkc(c)))


def standardize_text(text: Column | str) -> Column:
    """``standardize_name`` of text already in ``normalize_text`` form."""
    spaced = F.regexp_replace(F.upper(_col(text)), NAME_SEPARATORS, " ")
    return F.trim(F.regexp_replace(spaced, WHITE_SPACE + "+", " "))


def standardize_name(c: Column | str) -> Column:
    """Upper-case matching form of a name.

    ``normalize_text``, full Unicode upper case, runs of ``. , ; : _ / \\ -``
    to a space, spaces collapsed and trimmed.  Accents and apostrophes stay;
    a value made only of separators gives ``''`` rather than null.
    """
    return standardize_text(normalize_text(c))


def strip_code(text: Column | str) -> Column:
    """Code text (already in ``normalize_text`` form) without one trailing
    ``.0`` and without white space."""
    text = _col(text)
    dropped = F.when(text.endswith(".0"), text.substr(F.lit(1), F.length(text) - 2)).otherwise(text)
    # Normalised text holds no white space other than single spaces.
    return F.translate(dropped, " ", "")


def zero_fill(code: Column | str, width: int) -> Column:
    """``str.zfill``: left-pad with zeros to ``width``, zeros after a leading
    sign, never truncating.  Pass a column (it is referenced several times)."""
    code = _col(code)
    signed = code.startswith("+") | code.startswith("-")
    sign = F.when(signed, F.substring(code, 1, 1)).otherwise(F.lit(""))
    body = F.when(signed, F.substring(code, 2, 1 << 30)).otherwise(code)
    padded = F.concat(sign, F.lpad(body, F.lit(width) - F.length(sign), "0"))
    return F.when(F.length(code) >= width, code).otherwise(padded)


def normalize_code(c: Column | str, width: int | None = None) -> Column:
    """Canonical code: ``normalize_text``, one trailing ``.0`` dropped, no white
    space, then zero-filled to ``width`` like ``str.zfill`` (zeros go after a
    leading sign, longer values are never truncated).

    For large tables stage it as ``strip_code`` then ``zero_fill`` in two
    projections (see ``civitas.operators.registry``) so the stripped text is
    computed once."""
    text = strip_code(normalize_text(c))
    return zero_fill(text, width) if width else text


def normalize_header(name: str) -> str:
    """Snake-case ASCII form of a column header (driver-side, per header).

    Its runs of ASCII letters and digits, joined by ``_``, once compatible
    characters are decomposed and their combining marks are gone.
    """
    letters = filterfalse(unicodedata.combining, unicodedata.normalize("NFKD", name))
    return "_".join(re.findall("[A-Za-z0-9]+", "".join(letters))).lower()
