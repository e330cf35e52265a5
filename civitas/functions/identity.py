"""Deterministic row identifiers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from civitas.functions.text import _col, normalize_text


def stable_id(namespace: str, *values: Column | str, length: int = 20) -> Column:
    """``<namespace>_`` plus the first ``length`` hex digits of the SHA-256 of
    ``namespace|v1|v2|...`` in UTF-8.

    Each value is taken in its ``normalize_text`` form with null as ``''``; the
    separator is not escaped.  The id depends only on the values, never on row
    order or partitioning.
    """
    parts = [F.coalesce(normalize_text(_col(v)), F.lit("")) for v in values]
    digest = F.sha2(F.concat_ws("|", F.lit(namespace), *parts), 256)
    return F.concat(F.lit(namespace + "_"), F.substring(digest, 1, length))
