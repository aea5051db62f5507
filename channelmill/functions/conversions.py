"""Parse raw strings into warehouse types. Malformed input becomes null and never fails a job.

Spark's casts accept more formats than the warehouse allows ('2022-1-1', a tab before a number),
so each parser validates its input against a regex before casting.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    try_add,
    try_multiply,
    when,
)

COUNTER_PATTERN = r"^ *([+-]?[0-9]+) *\z"

# Group 1 captures the local date and time. A UTC offset is only valid after a time component,
# and year 0000 is rejected.
TIME_PATTERN = (
    r"^ *((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?|(?= *\z)))"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})? *\z"
)

# The supported ISO 8601 duration format and the seconds per unit for each capture group.
# ZERO_DURATION, which the API returns for live streams, is the only value allowed to omit "T".
DURATION_PATTERN = (
    r"^P(?:([0-9]+)W)?(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"
)
DURATION_UNIT_SECONDS = (604800, 86400, 3600, 60, 1)
ZERO_DURATION = "P0D"


def parse_counter(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring surrounding spaces."""
    return regexp_extract(text, COUNTER_PATTERN, 1).try_cast("bigint")


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime as `timestamp_ntz`. Any UTC offset is dropped, not applied."""
    return regexp_extract(text, TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_duration(text: Column) -> Column:
    """Parse the longest prefix matching P[nW][nD]T[nH][nM][nS] as seconds, or null on overflow."""
    component_seconds = []
    for group_index, unit_seconds in enumerate(DURATION_UNIT_SECONDS, start=1):
        # A missing unit extracts as '', so prepend a zero to parse it as 0. Overflow yields null.
        digits = concat(lit("0"), regexp_extract(text, DURATION_PATTERN, group_index))
        component_seconds.append(
            try_multiply(digits.try_cast("bigint"), lit(unit_seconds))
        )
    return when(text == ZERO_DURATION, 0).when(
        text.rlike(DURATION_PATTERN), reduce(try_add, component_seconds)
    )
