"""Cast raw records to warehouse types and assign a reject reason to invalid ones."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from channelmill.entities import MAX_LABEL_LENGTH, Entity, FieldKind
from channelmill.functions.conversions import parse_counter, parse_duration, parse_time
from channelmill.sources.catalog import ORIGIN_FIELDS

PARSERS = {
    FieldKind.COUNTER: parse_counter,
    FieldKind.TIME: parse_time,
    FieldKind.DURATION: parse_duration,
}


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions, lit(False))


def has_long_label(entity: Entity) -> Column:
    return _any_of(
        length(name) > MAX_LABEL_LENGTH for name in entity.fields_of(FieldKind.LABEL)
    )


def origin_struct(records: DataFrame) -> Column:
    """Build the `origin` lineage struct, using null for origin columns missing from `records`."""
    existing_columns = set(records.columns)
    field_exprs = (
        name if name in existing_columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in ORIGIN_FIELDS.items()
    )
    return expr(f"struct({', '.join(field_exprs)})").alias("origin")


def as_json(fields: Iterable[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return expr(
        f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"
    )


def validate_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Cast the entity's fields to their warehouse types and validate each record.

    Adds `origin`; `reject_reason`, the first rule that the record fails or null if it is valid;
    and, for rejected records only, `raw_record`. Other columns pass through.
    """
    typed_names = {
        name: f"typed_{name}" for name, kind in entity.fields.items() if kind in PARSERS
    }
    typed_records = records.withColumns(
        {
            alias: PARSERS[entity.fields[name]](col(name))
            for name, alias in typed_names.items()
        }
    )

    def has_malformed_field(kind: FieldKind) -> Column:
        names = entity.fields_of(kind)
        return _any_of(isnotnull(name) & isnull(typed_names[name]) for name in names)

    has_invalid_duration = _any_of(
        isnull(typed_names[name]) for name in entity.fields_of(FieldKind.DURATION)
    )
    reject_reason = (
        when(has_invalid_duration, "bad_duration")
        .when(isnull(entity.key), "null_key")
        .when(has_long_label(entity), "too_long")
        .when(has_malformed_field(FieldKind.COUNTER), "bad_integer")
        .when(has_malformed_field(FieldKind.TIME), "bad_timestamp")
    )
    # The explode blocks predicate pushdown. A filter on a plain column would be pushed down with
    # every conversion inlined, producing a generated method too large for the JVM to compile.
    return typed_records.withColumn(
        "reject_reason", explode(array(reject_reason))
    ).select(
        *(col(typed_names.get(name, name)).alias(name) for name in records.columns),
        origin_struct(records),
        "reject_reason",
        when(isnotnull("reject_reason"), as_json(entity.fields)).alias("raw_record"),
    )


def select_valid(validated_records: DataFrame) -> DataFrame:
    """Return the valid records from the output of `validate_records`."""
    return validated_records.where("reject_reason IS NULL").drop(
        "reject_reason", "raw_record"
    )


def select_rejects(validated_records: DataFrame, entity: Entity) -> DataFrame:
    """Return the rejected records from the output of `validate_records` as rejects table rows."""
    return validated_records.where("reject_reason IS NOT NULL").select(
        lit(entity.table).alias("table_name"),
        "origin",
        col(entity.key).alias("record_key"),
        "reject_reason",
        "raw_record",
    )


def get_valid_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the records that pass validation, cast to their warehouse types."""
    return select_valid(validate_records(records, entity))
