"""Column expressions. Each takes and returns a ``pyspark.sql.Column``."""

from civitas.functions.text import (
    nfkc,
    normalize_text,
    standardize_name,
    normalize_code,
    normalize_header,
)
from civitas.functions.identity import stable_id
from civitas.functions.parsing import (
    parse_locale_number,
    parse_dayfirst_date,
    parse_iso_instant,
    parse_flag,
    utc_day,
)
from civitas.functions.classify import (
    territorial_level,
    digital_address,
    sufficiency_flag,
    safe_share,
)

__all__ = [
    "nfkc",
    "normalize_text",
    "standardize_name",
    "normalize_code",
    "normalize_header",
    "stable_id",
    "parse_locale_number",
    "parse_dayfirst_date",
    "parse_iso_instant",
    "parse_flag",
    "utc_day",
    "territorial_level",
    "digital_address",
    "sufficiency_flag",
    "safe_share",
]
