"""Column expressions shared by the jobs. All run inside the JVM."""

from velomart.functions.geo import with_point
from velomart.functions.keys import date_key, surrogate_key
from velomart.functions.labels import display_default, display_name
from velomart.functions.parse import parse_date, parse_timestamp
from velomart.functions.ratio import safe_ratio
from velomart.functions.xml import survey_fields

__all__ = [
    "date_key",
    "with_point",
    "display_default",
    "display_name",
    "parse_date",
    "parse_timestamp",
    "safe_ratio",
    "surrogate_key",
    "survey_fields",
]
