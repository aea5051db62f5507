"""Temporary views over the stored tables, for ad-hoc Spark SQL."""

from channelmill.entities import ENTITIES
from channelmill.operators.documents import document_sizes, explode_section
from channelmill.sources.catalog import DOCUMENTS, SCHEMAS, Catalog


def register_views(catalog: Catalog) -> list[str]:
    """Register each existing table as a temporary view of the same name and return the view names.

    A document can be too large for a single row, so the documents view has one row per document
    with its section sizes, and each section's records are exposed as a separate view.
    """
    views = {
        name: catalog.read(name) for name in SCHEMAS if catalog.table(name).folders()
    }
    if DOCUMENTS in views:
        documents = views[DOCUMENTS]
        views[DOCUMENTS] = document_sizes(documents)
        views |= {
            entity.section: explode_section(documents, entity) for entity in ENTITIES
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
