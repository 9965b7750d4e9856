"""Column expressions for string identifiers and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattfold.functions.temporal import time_slot, utc_day
from wattfold.settings import HOUR


def meter_id(number: Column) -> Column:
    """Format a meter ID as `M` plus the number, zero-padded to four digits without truncation."""
    return F.when(number.isNotNull(), F.format_string("M%04d", number.cast("long")))


def surrogate_key(hour: Column | str, city: Column | str) -> Column:
    """Build the surrogate key for an hour and city, e.g. `2025-10-22 09:00:00+00|Some City`."""
    hour_str = F.lpad(F.pmod(time_slot(hour, HOUR), 24).cast("string"), 2, "0")
    return F.concat(
        utc_day(hour).cast("string"), F.lit(" "), hour_str, F.lit(":00:00+00|"), city
    )
