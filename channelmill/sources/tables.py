"""Parquet tables with atomic writes that never delete existing files."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from channelmill.sources import files


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.sql(f"SELECT inline(array(CAST(NULL AS struct<{schema}>))) LIMIT 0")


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string."""
    return ", ".join(map(" ".join, df.dtypes))


@dataclass(frozen=True)
class ParquetTable:
    """A single-writer Parquet table with a declared schema.

    Spark's native append exposes files one at a time, and after a crash it also commits the failed
    job's leftover output. To avoid this, each write goes to its own directory and becomes visible
    only once a commit marker is created in `_published`. The current snapshot is the last committed
    overwrite plus all later appends. No atomic directory rename is required, so this also works on
    object stores.

    A location that contains plain Parquet files is treated as a read-only table.
    """

    spark: SparkSession
    location: str
    schema: str
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def folders(self) -> list[str]:
        """Return the current snapshot's paths for any Parquet reader, or [] if no table exists."""
        paths = [
            f"{self.location}/{write_id}"
            for write_id in _active_writes(self._published())
        ]
        return paths or ([self.location] if self._is_plain() else [])

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read the current snapshot; later writes are not visible in the result.

        A missing table raises `FileNotFoundError`, or reads as empty if `missing_ok` is set.
        """
        write_ids = _active_writes(self._published())
        if not write_ids and self._is_plain():
            return self.spark.read.schema(self.schema).parquet(self.location)
        if write_ids or missing_ok:
            return self.rows_of(write_ids)
        raise FileNotFoundError(f"no table at {self.location}")

    def rows_of(self, write_ids: Sequence[str]) -> DataFrame:
        if not write_ids:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        df = reader.parquet(*(f"{self.location}/{write_id}" for write_id in write_ids))
        return df.selectExpr(
            *(f"`{name}`" for name in _parse_column_types(self.schema))
        )

    def watch(self) -> DataFrame:
        """Return a stream of table changes, which `rows_announced` resolves to rows.

        The stream contains write IDs as they are committed, or the data rows for plain Parquet.
        """
        if self._is_plain():
            return self.spark.readStream.schema(self.schema).parquet(self.location)
        files.make_folder(self.spark, self._markers)
        return self.spark.readStream.text(self._markers)

    def rows_announced(self, changes_df: DataFrame) -> DataFrame:
        """Return the new rows for one micro-batch of `watch`.

        A new stream starts from the current snapshot. After that it receives only appends, since
        an overwrite rewrites rows the stream has already processed.
        """
        if self._is_plain():
            return changes_df
        write_ids = sorted(write_id for (write_id,) in changes_df.collect())
        if write_ids and write_ids[0].startswith(_write_prefix(0)):
            return self.rows_of(_active_writes(write_ids))
        return self.rows_of(
            [write_id for write_id in write_ids if "-append-" in write_id]
        )

    def append(self, df: DataFrame) -> str:
        """Append rows, creating the table if needed, and return the write ID."""
        write_id = self.stage(df)
        self.publish(write_id)
        return write_id

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table. Idempotent for non-null keys."""
        existing_keys_df = self.read(missing_ok=True).select(*key_columns)
        self.append(df.join(existing_keys_df, list(key_columns), "left_anti"))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self.publish(self.stage(df, "replace"))

    def create(self) -> None:
        """Create an empty table if none exists, leaving any existing rows unchanged."""
        if not self.folders():
            self.replace(create_empty_df(self.spark, self.schema))

    def consolidate(self) -> None:
        """Compact many small writes into one, relying on the scan to coalesce small files."""
        if len(self.folders()) > 1:
            self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes.

        They are safe to delete once no job is running and all streams have caught up.
        """
        names = files.list_folder(self.spark, self.location)
        write_paths = {
            f"{self.location}/{name}" for name in names if name.startswith("write=")
        }
        return [] if self._is_plain() else sorted(write_paths - set(self.folders()))

    def stage(self, df: DataFrame, mode: str = "append") -> str:
        """Write rows that stay invisible until `publish`, filling missing columns with null."""
        if self._is_plain():
            raise ValueError(
                f"{self.location} is read-only plain Parquet; write to a copy"
            )
        input_columns = set(df.columns)
        aligned_df = df.selectExpr(
            *(
                (
                    f"`{name}`"
                    if name in input_columns
                    else f"CAST(NULL AS {data_type}) AS `{name}`"
                )
                for name, data_type in _parse_column_types(self.schema).items()
            )
        )
        write_id = (
            f"{_write_prefix(len(self._published()))}{mode}-{uuid.uuid4().hex[:12]}"
        )
        files.make_folder(self.spark, self._markers)
        writer = aligned_df.write.options(**self.options).partitionBy(
            *self.partition_by
        )
        writer.parquet(f"{self.location}/{write_id}")
        return write_id

    def publish(self, write_id: str) -> None:
        files.touch(self.spark, f"{self._markers}/{write_id}")

    @property
    def _markers(self) -> str:
        return f"{self.location}/_published"

    def _published(self) -> list[str]:
        names = files.list_folder(self.spark, self._markers)
        return [name for name in names if name.startswith("write=")]

    def _is_plain(self) -> bool:
        has_markers = files.exists(self.spark, self._markers)
        return not has_markers and files.has_content(self.spark, self.location)


@cache
def _parse_column_types(schema: str) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(schema)
    }


def _write_prefix(version: int) -> str:
    return f"write={version:08d}-"


def _active_writes(write_ids: list[str]) -> list[str]:
    """Return the last overwrite, if any, and all subsequent appends."""
    replace_indices = (
        i for i, write_id in enumerate(write_ids) if "-replace-" in write_id
    )
    return write_ids[max(replace_indices, default=0) :]
