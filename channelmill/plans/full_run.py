"""End-to-end pipeline: harvest channels, migrate them to the warehouse and summarize them."""

from pyspark.sql import DataFrame

from channelmill.analytics.channels import build_channel_overview
from channelmill.plans.harvest import harvest
from channelmill.plans.migrate import migrate
from channelmill.sources.catalog import WAREHOUSE_TABLES, Catalog
from channelmill.sources.endpoints import Responses


def harvest_and_answer(
    requests: DataFrame, responses: Responses, store: Catalog, warehouse: Catalog
) -> DataFrame:
    """Harvest the requests, migrate all documents and return an overview of each loaded channel."""
    harvest(requests, responses, store)
    migrate(store, warehouse)
    return build_channel_overview(*map(warehouse.read, WAREHOUSE_TABLES))
