"""Legal acts and provisions: obligation flags for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civitas.functions.flags import OBLIGATION_PATTERNS, REVIEW_FLAG, flag_names, obligation_flag_columns
from civitas.operators.registry import require_columns
from civitas.functions import normalize_text, safe_share


def flag_provisions(provisions: DataFrame, patterns=OBLIGATION_PATTERNS) -> DataFrame:
    """Add one boolean ``candidate_<name>`` per pattern and
    ``candidate_for_review``, the OR of every ``candidate_*`` column
    (pre-existing ones included).  Fails when ``provision_text`` is absent."""
    require_columns(provisions, ["provision_text"], "legal_provisions")
    flags = obligation_flag_columns("provision_text", patterns)
    review = flags.pop(REVIEW_FLAG)
    flagged = provisions.withColumns(flags)
    candidates = [c for c in flagged.columns if c.startswith("candidate_") and c != REVIEW_FLAG]
    review = F.lit(False)
    for c in candidates:
        review = review | F.coalesce(F.col(c).cast("boolean"), F.lit(False))
    return flagged.withColumn(REVIEW_FLAG, review)


def obligation_flags(provisions: DataFrame, patterns=OBLIGATION_PATTERNS) -> DataFrame:
    """One row per distinct ``provision_id`` with the ten flags.

    Flags are computed on the raw text, then only the id and the booleans are
    aggregated, so repeated long texts are never shuffled.
    """
    names = flag_names(patterns)
    flagged = flag_provisions(provisions.select("provision_id", "provision_text"), patterns)
    return flagged.groupBy("provision_id").agg(*[F.max(n).alias(n) for n in names])


def flag_totals(provisions: DataFrame, patterns=OBLIGATION_PATTERNS) -> DataFrame:
    """True count of every flag over all rows, zeros included (ten rows)."""
    names = flag_names(patterns)
    flagged = flag_provisions(provisions.select("provision_text"), patterns)
    totals = flagged.agg(*[F.count_if(F.col(n)).alias(n) for n in names])
    pairs = F.array(*[F.struct(F.lit(n).alias("flag"), F.col(n).alias("true_count")) for n in names])
    return totals.select(F.inline(pairs)).select(
        "flag", F.col("true_count").cast("bigint").alias("true_count")
    )


def provision_flags_by_act(
    provisions: DataFrame, acts: DataFrame, patterns=OBLIGATION_PATTERNS
) -> DataFrame:
    """Per act with provisions: distinct provisions, how many are flagged for
    review, their share, and the act title (null for unlisted acts)."""
    flags = flag_provisions(provisions.select("provision_id", "act_id", "provision_text"), patterns)
    per_provision = flags.groupBy("act_id", "provision_id").agg(
        F.max(REVIEW_FLAG).alias("_flagged")
    )
    per_act = per_provision.groupBy("act_id").agg(
        F.count(F.lit(1)).alias("provisions"),
        F.count_if("_flagged").alias("flagged"),
    )
    titles = acts.select("act_id", "title").dropDuplicates(["act_id"])
    return per_act.join(titles, "act_id", "left").select(
        "act_id",
        F.col("title").alias("act_title"),
        F.col("provisions").cast("bigint"),
        F.col("flagged").cast("bigint"),
        safe_share("flagged", "provisions").alias("flagged_share"),
    )


def _sentences(provisions: DataFrame) -> DataFrame:
    """(act_id, provision_id, sentence, digest) of every sentence, in lower case and with single spaces.
    A full stop ends a sentence if a space or nothing follows."""
    parts = F.split(F.lower(normalize_text("provision_text")), r"\.(?= |\z)")
    found = provisions.select("act_id", "provision_id", F.explode(parts).alias("sentence"))
    found = found.withColumn("sentence", F.trim("sentence")).where("sentence <> ''")
    return found.withColumn("digest", F.unhex(F.sha2("sentence", 256)))


def repeated_obligations(provisions: DataFrame, patterns=OBLIGATION_PATTERNS) -> DataFrame:
    """Obligations that stand word for word in two acts or more: the sentence, how many acts
    and provisions hold it, and which kinds of obligation it is.

    Sentences are counted by their digests.  Only digests found in several acts fetch
    their sentence, once each, and only these sentences are searched for obligations.
    """
    sentences = _sentences(provisions)
    places = sentences.select("digest", "act_id", "provision_id").distinct()
    by_act = places.groupBy("digest", "act_id").agg(F.count("*").alias("provisions"))
    counts = by_act.groupBy("digest").agg(F.count("act_id").alias("acts"), F.sum("provisions").alias("provisions"))
    texts = sentences.groupBy("digest").agg(F.first("sentence").alias("sentence"))
    repeated = counts.where("acts > 1").join(texts, "digest")
    flags = obligation_flag_columns("sentence", patterns)
    review = flags.pop(REVIEW_FLAG)
    kinds = F.array(*[F.when(flag, F.lit(name.removeprefix("candidate_"))) for name, flag in flags.items()])
    return repeated.where(review).select("sentence", "acts", "provisions", F.sort_array(F.array_compact(kinds)).alias("kinds"))
