"""Rule-based classification expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from civitas.functions.text import _col, normalize_text

# Territorial level of a public body: ordered substring rules over the
# lower-cased "type name" text, first match wins (level, keywords).
LEVEL_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("citta_metropolitana", ("città metropolitana", "citta metropolitana")),
    ("comunale", ("comune", "municipal")),
    ("provinciale", ("provincia",)),
    ("regionale", ("regione", "regionale")),
    ("nazionale", ("ministero", "agenzia nazionale", "presidenza del consiglio")),
)
UNCLASSIFIED = "non_classificato"
OTHER_LEVEL = "altro"

# Sample-size rule for regional statistics.
MIN_OBSERVATIONS = 30
MIN_COVERAGE = 0.80


def level_text(type_text: Column | str, name_text: Column | str) -> Column:
    """The text the level rules read: non-null normalised type and name
    joined by one space, lower-cased."""
    return F.lower(F.concat_ws(" ", _col(type_text), _col(name_text)))


def level_of_text(
    text: Column | str, rules: Sequence[tuple[str, Sequence[str]]] = LEVEL_RULES
) -> Column:
    """Level from ``level_text``: ordered substring rules, first match wins."""
    text = _col(text)
    expr = F.when(text == "", F.lit(UNCLASSIFIED))
    for level, keywords in rules:
        cond = None
        for kw in keywords:
            hit = text.contains(kw)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(OTHER_LEVEL))


def territorial_level(
    authority_type: Column | str,
    authority_name: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = LEVEL_RULES,
) -> Column:
    """Administrative level from type and name by ordered keyword rules.

    The non-null ``normalize_text`` forms are joined with one space and
    lower-cased; empty text is ``non_classificato``, no match ``altro``.
    """
    return level_of_text(
        level_text(normalize_text(authority_type), normalize_text(authority_name)), rules
    )


def digital_address(
    mails: Sequence[Column], kinds: Sequence[Column], normalized: bool = False
) -> Column:
    """Certified address among mail slots: the first slot with a non-blank
    mail whose kind contains ``pec`` in any case, else the first non-blank mail.
    Pass ``F.lit(None)`` for absent slots, and ``normalized=True`` when mails
    and kinds are already in ``normalize_text`` form."""
    slots = list(mails) if normalized else [normalize_text(m) for m in mails]
    kind_texts = list(kinds) if normalized else [normalize_text(k) for k in kinds]
    pec = [F.coalesce(F.lower(k).contains("pec"), F.lit(False)) for k in kind_texts]
    certified = [F.when(p, m) for m, p in zip(slots, pec)]
    return F.coalesce(*certified, *slots)


def sufficiency_flag(
    observation_count: Column | str,
    coverage_rate: Column | str,
    min_observations: int = MIN_OBSERVATIONS,
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """``insufficient_observations`` below ``min_observations``; else
    ``limited_coverage`` when coverage is null or below ``min_coverage``; else
    ``sufficient``."""
    n, cov = _col(observation_count), _col(coverage_rate)
    return (
        F.when(n < min_observations, F.lit("insufficient_observations"))
        .when(cov.isNull() | (cov < min_coverage), F.lit("limited_coverage"))
        .otherwise(F.lit("sufficient"))
    )


def safe_share(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio as a double; null when the denominator is zero or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
