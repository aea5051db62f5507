"""Table names and schemas, and a catalog for accessing the tables under one location."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from channelmill.entities import ENTITIES
from channelmill.session import map_concurrently
from channelmill.sources.endpoints import ENDPOINTS, Endpoint, Responses
from channelmill.sources.scratch import create_scratch_folder
from channelmill.sources.tables import ParquetTable

REQUESTS = "job_requests"
FAILED_REQUESTS = "failed_requests"
HARVEST_QUEUE = "harvest_queue"
DOCUMENTS = "channel_documents"
EXPORTS = "document_exports"
WAREHOUSE_TABLES = tuple(entity.table for entity in ENTITIES)

# Lineage of a loaded or rejected record: its position in the source document or response.
ORIGIN_FIELDS = {
    "batch_id": "bigint",
    "doc_no": "bigint",
    "request_id": "string",
    "page_no": "int",
    "pos": "int",
}
_ORIGIN_TYPE = "struct<{}>".format(", ".join(map(" ".join, ORIGIN_FIELDS.items())))

# A document is normally one row. An oversized document is split into continuation rows with the
# same doc_no, where `continues_at` holds the offset at which each section resumes.
DOCUMENT_HEADER_FIELDS = {
    "doc_no": "bigint",
    "batch_id": "bigint",
    "source_channel_id": "string",
    "continues_at": "struct<{}>".format(
        ", ".join(f"{e.section} int" for e in ENTITIES)
    ),
}

# `export_line` is set for rows that were imported, not harvested.
_DOCUMENT_SCHEMA = ", ".join(
    [
        "doc_no bigint, batch_id bigint, source_channel_id string",
        *(f"{entity.section} array<{entity.record_type}>" for entity in ENTITIES),
        f"continues_at {DOCUMENT_HEADER_FIELDS['continues_at']}",
        "export_line struct<batch_id bigint, line_no bigint, digest bigint>",
    ]
)

_REJECT_SCHEMA = (
    f"table_name string, origin {_ORIGIN_TYPE}, record_key string, reject_reason string, "
    "raw_record string"
)


def rejects_table_name(name: str) -> str:
    """Return the name of the table of records rejected when loading into or reading from `name`."""
    return f"rejected_{name}"


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for the corrupt input lines of `name`."""
    return f"quarantined_{name}"


SCHEMAS = {
    REQUESTS: (
        "request_no bigint, batch_id bigint, requested_at timestamp_ntz, kind string, "
        "channel_id string, channel_name string"
    ),
    FAILED_REQUESTS: "batch_id bigint, channel_id string, reason string",
    HARVEST_QUEUE: (
        "channel_id string, request_no bigint, batch_id bigint, requested_at timestamp_ntz"
    ),
    DOCUMENTS: _DOCUMENT_SCHEMA,
    EXPORTS: "line_no bigint, batch_id bigint, line_text string",
    quarantine_table_name(EXPORTS): "line_no bigint, batch_id bigint, line_text string",
    **{
        quarantine_table_name(endpoint.table): "line_text string"
        for endpoint in ENDPOINTS
    },
    **{endpoint.table: endpoint.schema for endpoint in ENDPOINTS},
    **{
        entity.table: f"{entity.table_schema}, origin {_ORIGIN_TYPE}"
        for entity in ENTITIES
    },
    **{
        rejects_table_name(source.table): _REJECT_SCHEMA
        for source in (*ENDPOINTS, *ENTITIES)
    },
}

# Partition responses by batch so that a harvest scans only the requested batches.
_PARTITIONS = {endpoint.table: ["batch_id"] for endpoint in ENDPOINTS}

# Documents can be megabytes each. Readers decode thousands of rows at once, up to a whole row
# group, so row groups are kept small and their size is checked more often than every 100 rows.
_WRITE_OPTIONS = {
    DOCUMENTS: {
        "parquet.block.size": str(32 * 2**20),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "20",
    }
}


@dataclass(frozen=True)
class Catalog:
    """A set of tables under one location, each stored at `<location>/<name>.parquet`.

    Landed responses, the document store and the warehouse are all catalogs. They can share a
    location or each have their own.
    """

    spark: SparkSession
    location: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Catalog":
        """Create an empty catalog in the shared folder, deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "catalog"))

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.location}/{name}.parquet",
            SCHEMAS[name],
            _PARTITIONS.get(name, ()),
            _WRITE_OPTIONS.get(name, {}),
        )

    def read(self, name: str, missing_ok: bool = False) -> DataFrame:
        return self.table(name).read(missing_ok)

    def responses(self, endpoints: Iterable[Endpoint] = ENDPOINTS) -> Responses:
        return {endpoint: self.read(endpoint.table) for endpoint in endpoints}

    def record_rejects(self, name: str, rejects: DataFrame) -> None:
        """Append `rejects` to the rejects table of `name`, skipping those already recorded."""
        # Rejects are rare, so rebalance to avoid writing one small file per scan task.
        rebalanced = rejects.hint("rebalance")
        self.table(rejects_table_name(name)).append_new(
            rebalanced, ["origin", "raw_record"]
        )

    def copy_to(self, target: "Catalog", *names: str) -> "Catalog":
        """Overwrite the named tables in `target` with this catalog's rows and return `target`.

        The `origin` column is not copied, so in the target it is set only on rows loaded later.
        """

        def copy_table(name: str) -> None:
            target.table(name).replace(self.read(name).drop("origin"))

        map_concurrently(self.spark, copy_table, names)
        return target

    def working_copy(self, *names: str) -> "Catalog":
        """Return a temporary copy of the named tables, so a dry run leaves the originals intact."""
        return self.copy_to(Catalog.temporary(self.spark), *names)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read the named tables under `location`, in the order given."""
    return [Catalog(spark, location).read(name) for name in names]
