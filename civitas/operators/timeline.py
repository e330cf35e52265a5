"""What is in force over time, from the starts and ends of dated things.

Each thing adds its start and its end as events, and running sums over a calendar
without gaps tell how many are in force in each period.  Events are summed before
anything is spread over periods, so neither the number of periods that a thing
lasts nor a key with very many things matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from civitas.functions import parse_dayfirst_date

_DAY_MICROS = 86_400_000_000


def running_totals(
    events: DataFrame, calendars: DataFrame, keys: Sequence[str], period: str, amounts: Sequence[str]
) -> DataFrame:
    """A row for each key and period with the sums of ``amounts`` up to it.

    ``events`` has the keys, the whole-number ``period`` of each event and its amounts;
    ``calendars`` has one row for each key with ``first`` and ``last``, its periods,
    and may carry other columns.  Adds ``<amount>`` (the period's own sum) and
    ``<amount>_so_far``.
    """
    sums = events.groupBy(*keys, period).agg(*[F.sum(a).cast("bigint").alias(a) for a in amounts])
    periods = calendars.withColumn(period, F.explode(F.sequence("first", "last"))).drop("first", "last")
    filled = periods.join(sums, [*keys, period], "left").fillna(0, list(amounts))
    until = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumns({f"{a}_so_far": F.sum(a).over(until) for a in amounts})


def _events(rows: DataFrame, key: str, period: str, *moves: dict[str, Column]) -> DataFrame:
    """Each row's moves as events of their own; one without a period never happens."""
    moved = [F.struct(*[value.alias(name) for name, value in move.items()]) for move in moves]
    return rows.select(key, F.inline(F.array(*moved))).where(F.col(period).isNotNull())


def _month(instant: str) -> Column:
    """The UTC month of an instant as a whole number, twelve to a year."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_DAY_MICROS)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def regional_trend(versions: DataFrame, regions: DataFrame) -> DataFrame:
    """Per month and listed region: bodies in the registry at the month's end, the share of
    them with a digital address, and how both moved since the month before.

    ``versions`` are those of ``registry_history``.  Months run from the first version to the
    last one, also where nothing happened or a region has no body.
    """
    known = versions.select(
        F.substring("municipality_code", 1, 2).alias("region_code"),
        _month("valid_from").alias("starts"),
        _month("valid_to").alias("ends"),
        F.col("digital_address").isNotNull().cast("int").alias("digital"),
    )
    events = _events(
        known, "region_code", "period",
        {"period": F.col("starts"), "bodies": F.lit(1), "with_address": F.col("digital")},
        {"period": F.col("ends"), "bodies": F.lit(-1), "with_address": -F.col("digital")},
    )
    span = known.agg(F.struct(F.min("starts").alias("first"), F.max("starts").alias("last")).alias("span")).scalar()
    calendars = regions.select("region_code", "region_name", span.alias("span")).select(
        "region_code", "region_name", "span.first", "span.last"
    )
    totals = running_totals(events, calendars, ["region_code"], "period", ["bodies", "with_address"])
    bodies = F.col("bodies_so_far")
    share = F.try_divide(F.col("with_address_so_far").cast("double"), bodies)
    month = F.format_string("%04d-%02d", F.floor(F.col("period") / 12), F.col("period") % 12 + 1)
    before = Window.partitionBy("region_code").orderBy("month")
    found = totals.select(
        month.alias("month"), "region_code", "region_name", bodies.alias("authorities"), share.alias("digital_address_share")
    )
    return found.withColumns(
        {
            "authorities_change": F.col("authorities") - F.lag("authorities").over(before),
            "share_change": F.col("digital_address_share") - F.lag("digital_address_share").over(before),
        }
    )


def legal_change_history(provisions: DataFrame) -> DataFrame:
    """Per act and year: provisions that start, that end, and that are in force at its end.

    Years run without gaps from an act's first start to its last start or end.
    Repeated rows count once; provisions without a readable start, or that end before
    they start, are left out.
    """
    dates = provisions.select(
        "act_id",
        "provision_id",
        F.to_date(parse_dayfirst_date("valid_from")).alias("start"),
        F.to_date(parse_dayfirst_date("valid_to")).alias("end"),
    )
    dated = dates.where("start is not null and (end is null or end >= start)").dropDuplicates(["act_id", "provision_id"])
    years = dated.select("act_id", F.year("start").alias("start"), F.year("end").alias("end"))
    events = _events(
        years, "act_id", "year",
        {"year": F.col("start"), "started": F.lit(1), "ended": F.lit(0)},
        {"year": F.col("end"), "started": F.lit(0), "ended": F.lit(1)},
    )
    calendars = years.groupBy("act_id").agg(
        F.min("start").alias("first"), F.greatest(F.max("start"), F.max("end")).alias("last")
    )
    totals = running_totals(events, calendars, ["act_id"], "year", ["started", "ended"])
    in_force = (F.col("started_so_far") - F.col("ended_so_far")).alias("in_force")
    return totals.select("act_id", "year", "started", "ended", in_force)
