"""Column expressions used by the arrivals jobs; all run inside Spark's generated code."""

from martkit.functions.codes import (
    NOT_REPORTED,
    TRAVEL_MODES,
    VISA_CATEGORIES,
    code_text,
    decode,
    integer_part,
    travel_mode,
    visa_category,
)
from martkit.functions.dates import (
    SAS_EPOCH,
    calendar_columns,
    day_of_week,
    day_to_date,
    iso_week,
    sas_date,
    sas_day,
    sas_day_number,
)

__all__ = [
    "NOT_REPORTED",
    "SAS_EPOCH",
    "TRAVEL_MODES",
    "VISA_CATEGORIES",
    "calendar_columns",
    "code_text",
    "day_of_week",
    "day_to_date",
    "decode",
    "integer_part",
    "iso_week",
    "sas_date",
    "sas_day",
    "sas_day_number",
    "travel_mode",
    "visa_category",
]
