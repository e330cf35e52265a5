"""Record linkage: authority codes that are probably the same body.

Codes are linked through shared identifiers (tax code, digital address).  Every
code that has an identifier is linked with the smallest code that has it, so a
widely shared identifier adds one link per code, never one per pair of codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civitas.operators.components import connected_components


def _identifier(prefix: str, value: Column) -> Column:
    v = F.nullif(F.lower(F.trim(value)), F.lit(""))
    return F.when(v.isNotNull(), F.concat(F.lit(prefix), v))


def shared_identifiers(authorities: DataFrame) -> DataFrame:
    """(authority_code, first_code): each code beside the smallest code that shares
    one of its identifiers.  Null and blank identifiers are shared with nobody."""
    identifiers = F.array_compact(
        F.array(_identifier("tax:", F.col("tax_code")), _identifier("pec:", F.col("digital_address")))
    )
    ids = authorities.where("authority_code is not null").select("authority_code", F.explode(identifiers).alias("link_key"))
    ids = ids.distinct()
    first = ids.groupBy("link_key").agg(F.min("authority_code").alias("first_code"))
    return ids.join(first, "link_key").select("authority_code", "first_code")


def body_link_groups(authorities: DataFrame) -> DataFrame:
    """Codes in a component of two or more codes, with the component's
    smallest code as ``group_id`` and its size."""
    components = connected_components(shared_identifiers(authorities)).toDF("authority_code", "group_id")
    sizes = components.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "group_id").select("authority_code", "group_id", "group_size")
