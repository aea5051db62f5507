"""Raw API responses in the landing zone: JSON Lines written by fetchers, a folder per endpoint."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from channelmill.sources import files
from channelmill.sources.endpoints import PAGE_KEY, Endpoint
from channelmill.sources.tables import create_empty_df

REQUIRED_ENVELOPE_FIELDS = [*PAGE_KEY, "fetched_at", "landed_at"]

# By default, Spark writes timestamps with only millisecond precision and accepts non-standard JSON.
WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def as_landed_line() -> Column:
    """Serialize a response table row as a JSON line that round-trips without loss."""
    return to_json(struct("*"), WRITE_OPTIONS)


def read_landed_lines(
    spark: SparkSession, folder: str, endpoint: Endpoint
) -> DataFrame:
    """Read each line in `folder` as a response, or as `corrupt_line` with all other columns null.

    A line is corrupt unless it is exactly one JSON object that matches the endpoint's schema and
    has all required envelope fields. Partially parsed values from corrupt lines are discarded.
    Returns an empty DataFrame if the folder does not exist yet.
    """
    # Spark ignores trailing content after the first JSON value, which would silently drop a second
    # response on the same line. The appended checksum is read back only if the line is one value.
    checksum = xxhash64("value")
    wrapped = concat(lit('{"line":'), "value", lit(',"seal":'), checksum, lit("}"))
    schema = f"line struct<{endpoint.schema}>, seal bigint, unparsed string"
    is_valid = isnull("parsed.unparsed") & col("parsed.seal").eqNullSafe(checksum)
    for name in REQUIRED_ENVELOPE_FIELDS:
        is_valid &= isnotnull(f"parsed.line.{name}")
    lines = create_empty_df(spark, "value string")
    if files.exists(spark, folder):
        lines = spark.read.text(folder, recursiveFileLookup=True)
    return (
        lines.withColumn("parsed", from_json(wrapped, schema, READ_OPTIONS))
        .select(
            when(is_valid, col("parsed.line")).alias("line"),
            when(~is_valid, col("value")).alias("corrupt_line"),
        )
        .select("line.*", "corrupt_line")
    )
