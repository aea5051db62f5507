"""Date and time arithmetic on `timestamp_ntz` columns.

`date_trunc`, `timestampdiff` and `unix_micros` use the session time zone, so they shift timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    trunc,
    unix_date,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def year_start(year: int) -> Column:
    """Return midnight on 1 January as a literal, which allows predicate pushdown."""
    return lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def is_in_year(time: Column, year: int) -> Column:
    """Check whether `time` is in `year`. Unlike `year(time) = ...`, a range can be pushed down."""
    return (time >= year_start(year)) & (time < year_start(year + 1))


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(time: Column) -> Column:
    return micros_between(year_start(1970), time)


def hour_start(time: Column) -> Column:
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(time))


def week_number(time: Column) -> Column:
    """Return the Monday-based week index since 5 January 1970, which does not reset each year."""
    return floor((unix_date(time.cast("date")) - 4) / 7)


def month_start(time: Column) -> Column:
    return trunc(time.cast("date"), "month")
