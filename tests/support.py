"""Test helpers for building small tables, comparing results and injecting failures."""

import math
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from channelmill.entities import ENTITIES, FIELD_KINDS, Entity, FieldKind
from channelmill.sources import files
from channelmill.sources.catalog import DOCUMENTS, EXPORTS, REQUESTS, Catalog
from channelmill.sources.endpoints import CHANNEL_ENDPOINT, ENDPOINTS, Endpoint
from channelmill.sources.tables import ParquetTable

BASE_TIMESTAMP = datetime(2025, 1, 6, 12)

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
_ARROW_TYPES = {
    "string": TEXT,
    "bigint": LONG,
    "timestamp_ntz": TIME,
    "array<string>": pa.list_(TEXT),
}
_DEFAULT_RAW_VALUES = {
    FieldKind.COUNTER: "1",
    FieldKind.TIME: "2022-05-01",
    FieldKind.DURATION: "PT1M",
    FieldKind.TAGS: [],
}


def unflatten_dict(values: Mapping[str, object]) -> dict:
    """Convert a mapping keyed by dotted paths into nested dictionaries."""
    nested: dict = {}
    for path, value in values.items():
        *parents, leaf = path.split(".")
        node = nested
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return nested


def _build_struct_type(fields: Mapping) -> pa.DataType:
    return pa.struct(
        {
            n: _build_struct_type(t) if isinstance(t, dict) else t
            for n, t in fields.items()
        }
    )


def _get_raw_types(field_names: Iterable[str]) -> dict[str, pa.DataType]:
    return {name: _ARROW_TYPES[FIELD_KINDS[name].raw_type] for name in field_names}


def _get_response_schema(endpoint: Endpoint) -> dict[str, pa.DataType]:
    item_type = _build_struct_type(
        unflatten_dict(
            dict(zip(endpoint.paths.values(), _get_raw_types(endpoint.paths).values()))
        )
    )
    return {
        **{
            "batch_id": LONG,
            "request_id": TEXT,
            "page_no": pa.int32(),
            "page_token": TEXT,
        },
        **{"error": TEXT, "fetched_at": TIME, "landed_at": TIME},
        "response": pa.struct({"nextPageToken": TEXT, "items": pa.list_(item_type)}),
    }


INPUT_SCHEMAS = {
    REQUESTS: {
        **{"request_no": LONG, "batch_id": LONG, "requested_at": TIME},
        **{"kind": TEXT, "channel_id": TEXT, "channel_name": TEXT},
    },
    DOCUMENTS: {
        **{"doc_no": LONG, "batch_id": LONG, "source_channel_id": TEXT},
        **{
            entity.section: pa.list_(_build_struct_type(_get_raw_types(entity.fields)))
            for entity in ENTITIES
        },
        "channel_information": pa.list_(
            _build_struct_type(_get_raw_types(["channel_id", *CHANNEL_ENDPOINT.paths]))
        ),
    },
    EXPORTS: {"line_no": LONG, "batch_id": LONG, "line_text": TEXT},
    **{endpoint.table: _get_response_schema(endpoint) for endpoint in ENDPOINTS},
    **{
        entity.table: {
            name: _ARROW_TYPES[kind.table_type] for name, kind in entity.fields.items()
        }
        for entity in ENTITIES
    },
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as a Parquet file; omitted tables are empty and omitted columns null."""
    assert set(tables) <= set(INPUT_SCHEMAS)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def record(entity: Entity, key: str | None, **overrides: object) -> dict:
    """Build a raw record from valid defaults and the given field overrides."""
    defaults = {
        name: _DEFAULT_RAW_VALUES.get(kind, name)
        for name, kind in entity.fields.items()
    }
    return {**defaults, entity.key: key, **overrides}


def item(endpoint: Endpoint, **overrides: object) -> dict:
    """Build a complete response item from defaults and the given field overrides."""
    assert set(overrides) <= set(endpoint.paths)
    defaults = {
        name: _DEFAULT_RAW_VALUES.get(FIELD_KINDS[name], name)
        for name in endpoint.paths
    }
    return unflatten_dict(
        {
            endpoint.paths[name]: value
            for name, value in {**defaults, **overrides}.items()
        }
    )


def response(
    request_id: str,
    items: list | None,
    next_token: str | None = None,
    **overrides: object,
) -> dict:
    """Build a successful first page for batch 1, with the given envelope column overrides."""
    defaults = {
        "batch_id": 1,
        "page_no": 0,
        "fetched_at": BASE_TIMESTAMP,
        "landed_at": BASE_TIMESTAMP,
    }
    body = {"nextPageToken": next_token, "items": items}
    return {**defaults, "request_id": request_id, "response": body, **overrides}


def create_df(spark: SparkSession, **columns: pa.Array | list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""

    def sort_key(value: object) -> tuple:
        return value is not None, (
            repr(value) if isinstance(value, list | dict) else value
        )

    return sorted(collect_rows(df), key=lambda row: [sort_key(value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, comparing doubles to nine digits."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = sorted(_to_tuples(actual), key=_non_float_sort_key)
    expected_rows = sorted(_to_tuples(expected), key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(actual: Catalog, expected: Catalog, *table_names: str) -> None:
    for name in table_names:
        actual_rows, expected_rows = (
            collect_sorted_rows(catalog.read(name, missing_ok=True))
            for catalog in (actual, expected)
        )
        assert actual_rows == expected_rows, name


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counting_rows_read(spark: SparkSession, table_name: str) -> Iterator[Accumulator]:
    """Yield an accumulator counting rows read via `rows_of` from any table with this name."""
    original_rows_of = ParquetTable.rows_of
    n_rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row() -> bool:
        n_rows_read.add(1)
        return True

    def counted_rows_of(table: ParquetTable, writes: list[str]) -> DataFrame:
        df = original_rows_of(table, writes)
        is_target_table = Path(table.location).stem == table_name
        return df.where(count_row.asNondeterministic()()) if is_target_table else df

    with patch.object(ParquetTable, "rows_of", counted_rows_of):
        yield n_rows_read


class Stop(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_before_publishing(
    table_name: str, after_writes: int = 0
) -> Iterator[None]:
    """Simulate a crash after a write's data files are complete but before its commit marker exists."""
    original_touch = files.touch
    write_counter = count()

    def touch_or_crash(spark: SparkSession, location: str) -> None:
        if (
            Path(location).parents[1].stem == table_name
            and next(write_counter) >= after_writes
        ):
            raise Stop(location)
        original_touch(spark, location)

    with patch.object(files, "touch", touch_or_crash):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()

    def drop_shuffle_output() -> None:
        """Drop output with exponential backoff, so that jobs finish even on slow machines."""
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            tracker.removeOutputsOnExecutor(executor_id)
            delay_seconds *= 1.15

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
