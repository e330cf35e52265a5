"""Cut an ordered table into ranges of about equal weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

DRAWN = 4


def splitters(rows: DataFrame, key: Column, weight: Column, ranges: int) -> list[bytes]:
    """Ascending keys that part ``rows`` into ``ranges`` ranges; a range starts with its splitter.

    ``DRAWN`` keys a range are drawn by the hash of the row, heavier rows more often, so a
    repeated run finds the same ones.  The result goes to the driver and on to all tasks: its size is
    ``ranges`` times that of a key, and both are for the caller to bound.
    """
    if ranges < 2:
        return []
    hashed = F.pmod(F.xxhash64(*rows.columns), F.lit(2**40)) + 0.5
    race = -F.log(hashed / 2**40) / F.greatest(weight, F.lit(1))
    drawn = rows.select(key.alias("key"), race.alias("race")).orderBy("race", "key").limit(ranges * DRAWN)
    keys = sorted(bytes(r.key) for r in drawn.select("key").collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []
