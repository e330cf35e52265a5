"""Rules for the quality of a text, and of the host that it comes from.

A document fails on its own when it has too few words or repeats itself too much.
The failures are then counted per host.  Small hosts say little, so each host's
rate is drawn towards the rate of all hosts by a beta prior, whose two parameters
are fitted to the mean and the spread of the hosts' rates.  All documents of a host
whose rate stays high go with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civitas.session import cut_lineage

WINDOW = 8
_WHITE = r"[ \t\n\x0B\f\r]+"


def rule_measures(documents: DataFrame) -> DataFrame:
    """The documents' own columns ``doc_id`` and ``source`` with n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A null text counts as empty.  ``n_repeat_words`` counts the words in windows of
    eight words that stand in the text twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    measured = documents.select(
        "doc_id",
        "source",
        F.array_remove(F.split(text, _WHITE), "").alias("words"),
        (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    measured = measured.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashes.alias("hashes"),
    )
    # Hashes of 1, 2, 4 and then 8 words: each step joins neighbours.
    measured = measured.withColumn("windows", F.when(F.col("n_words") > WINDOW, F.col("hashes"))).drop("hashes")
    for step in (1, 2, 4):
        shifted = F.slice("windows", step + 1, F.size("windows"))
        joined = F.zip_with("windows", shifted, lambda a, b: F.xxhash64(a, b))
        measured = measured.withColumn("windows", F.slice(joined, 1, F.size("windows") - step))
    # Only texts that repeat a window pay for sorting their windows.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    measured = measured.withColumn("placed", F.when(repeats, placed)).drop("windows")
    last = F.size("placed") - 1
    twice = F.filter(
        "placed",
        lambda x, k: ((k > 0) & (F.get("placed", F.greatest(k - 1, F.lit(0)))["h"] == x["h"]))
        | ((k < last) & (F.get("placed", F.least(k + 1, last))["h"] == x["h"])),
    )
    measured = measured.withColumn("at", F.array_sort(F.transform(twice, lambda x: x["i"]))).drop("placed")
    covered = F.aggregate(
        F.transform("at", lambda i, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), i - F.get("at", k - 1)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    measured = measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("at")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def host_rates(measured: DataFrame) -> DataFrame:
    """(source, failure_rate): each host's share of failed documents, shrunk
    towards the rate of all hosts.  Documents without a host belong to none."""
    counts = measured.where("source is not null").groupBy("source")
    counts = counts.agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    fit = counts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"),
    )
    # The variance between hosts is what their rates vary beyond chance.
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - chance * F.col("noise"), chance / 1000)
    strength = F.when(chance > 0, F.greatest(chance / between - 1, F.lit(1.0))).otherwise(1.0)
    prior = fit.select("mean", strength.alias("strength"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return counts.join(F.broadcast(prior)).select("source", shrunk.alias("failure_rate"))


def judge(documents: DataFrame, most: float = 0.5) -> DataFrame:
    """The measures of ``rule_measures`` without ``source``, the host's
    ``failure_rate`` and ``kept``: the document didn't fail, nor did its host,
    whose shrunk failure rate is at most ``most``.  Without a host, only the
    document's own rules count."""
    measured = cut_lineage(rule_measures(documents))
    judged = measured.join(host_rates(measured), "source", "left")
    kept = ~F.col("base_failed") & (F.coalesce("failure_rate", F.lit(0.0)) <= most)
    return judged.withColumn("kept", kept).drop("source")
