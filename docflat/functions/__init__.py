"""Column functions: every one is a native Spark expression, so it stays inside code generation."""

from docflat.functions.dates import (
    age_years,
    epoch_millis_to_date,
    epoch_millis_to_dates,
    utc_date,
)
from docflat.functions.address import split_address_unit
from docflat.functions.json import struct_to_json
from docflat.functions.registry import register_functions

__all__ = [
    "age_years", "epoch_millis_to_date", "epoch_millis_to_dates", "utc_date",
     "split_address_unit",
    "struct_to_json", "register_functions",
]
