"""User requests: channel ids to harvest and channel names to migrate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from channelmill.operators.documents import stored_channel_ids


def filter_harvest_requests(requests: DataFrame) -> DataFrame:
    """Return harvest requests with a non-null id. Ids are not normalized and may be empty."""
    return requests.where("kind = 'harvest' AND channel_id IS NOT NULL")


def get_names_to_migrate(requests: DataFrame) -> DataFrame:
    """Return the distinct `channel_name` values requested for migration."""
    migration_requests = requests.where("kind = 'migrate' AND channel_name IS NOT NULL")
    return migration_requests.select("channel_name").distinct()


def with_known_flag(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Add a `known` flag that is true if the row's `channel_id` exists in a stored document."""
    known_ids = stored_channel_ids(documents).withColumn("known", lit(True))
    return df.join(known_ids, "channel_id", "left").fillna({"known": False})


def summarize_requested_channels(
    requests: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count harvest requests per channel and flag the channels that are already stored."""
    request_counts = (
        filter_harvest_requests(requests)
        .groupBy("channel_id")
        .agg(count("*").alias("n_requests"))
    )
    return with_known_flag(request_counts, documents)
