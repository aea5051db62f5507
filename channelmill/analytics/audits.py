"""Warehouse reconciliation: migration backlog, stale values, orphan records and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from channelmill.analytics.joins import with_comment_count
from channelmill.entities import (
    COMMENTS,
    ENTITIES,
    ENTITIES_BY_NOUN,
    PLAYLISTS,
    VIDEOS,
    Entity,
)
from channelmill.functions.numbers import safe_divide
from channelmill.operators.documents import explode_section
from channelmill.operators.frames import union_all
from channelmill.operators.groups import first_per_key
from channelmill.operators.validation import get_valid_records


def compute_migration_backlog(
    documents: DataFrame,
    channels: DataFrame,
    playlists: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
) -> DataFrame:
    """Count the distinct keys a migration would insert, per harvested channel and entity."""
    backlog = (
        documents.where("source_channel_id IS NOT NULL AND continues_at IS NULL")
        .groupBy("source_channel_id")
        .agg(count("*").alias("n_documents"), F.max("batch_id").alias("last_batch_id"))
    )
    tables = (channels, playlists, videos, comments)
    for (entity_name, entity), target_df in zip(ENTITIES_BY_NOUN.items(), tables):
        pending = (
            get_valid_records(explode_section(documents, entity), entity)
            .join(target_df.select(entity.key), entity.key, "left_anti")
            .groupBy("source_channel_id")
            .agg(count_distinct(entity.key).alias(f"pending_{entity_name}"))
        )
        backlog = backlog.join(pending, "source_channel_id", "left")
    return backlog.fillna(0)


def audit_stale_columns(documents: DataFrame, *tables: DataFrame) -> DataFrame:
    """Count, per warehouse column, the values that differ from their key's latest valid record.

    Loads are insert-only, so this measures how far the warehouse has drifted from the source.
    `tables` must be channels, playlists, videos and comments, in that order. Only rows with a
    valid source record are compared; `n_compared` is the number of such rows.
    """

    def count_stale_values(entity: Entity, target_df: DataFrame) -> DataFrame:
        valid_df = get_valid_records(explode_section(documents, entity), entity)
        latest_first = [desc("batch_id"), desc("doc_no"), desc("pos")]
        latest_df = first_per_key(valid_df, [entity.key], latest_first)
        columns = [name for name in entity.fields if name != entity.key]
        return (
            target_df.alias("old")
            .join(latest_df.alias("new"), entity.key)
            .selectExpr(
                f"'{entity.table}' AS table_name",
                "count(*) AS n_compared",
                *(
                    f"count_if(NOT old.{name} <=> new.{name}) AS {name}"
                    for name in columns
                ),
            )
            .unpivot(["table_name", "n_compared"], columns, "column_name", "n_stale")
            .select("table_name", "column_name", "n_compared", "n_stale")
        )

    return union_all(map(count_stale_values, ENTITIES, tables))


def find_orphan_records(
    channels: DataFrame, playlists: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Find rows whose foreign keys do not resolve to a stored channel.

    Inner joins silently drop these rows. The `problem` column gives the reason for each.
    """

    def find_orphans(
        df: DataFrame, entity: Entity, parent_df: DataFrame, parent_key: str
    ) -> DataFrame:
        problem = (
            when(isnull(parent_key), "null_parent")
            .when(isnull("is_sound"), "missing_parent")
            .otherwise("orphan_parent")
        )
        return (
            df.join(parent_df.select(parent_key, "is_sound"), parent_key, "left")
            .where("is_sound IS NOT TRUE")
            .select(
                lit(entity.table).alias("table_name"),
                col(entity.key).alias("record_key"),
                col(parent_key).alias("parent_id"),
                problem.alias("problem"),
            )
        )

    stored_channels = channels.select("channel_id", lit(True).alias("is_sound"))
    stored_videos = videos.join(stored_channels, "channel_id", "left").fillna(
        {"is_sound": False}
    )
    return union_all(
        [
            find_orphans(playlists, PLAYLISTS, stored_channels, "channel_id"),
            find_orphans(videos, VIDEOS, stored_channels, "channel_id"),
            find_orphans(comments, COMMENTS, stored_videos, "video_id"),
        ]
    )


def compute_harvest_coverage(
    comments: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compare each channel's API-reported video and comment counts with the stored counts."""
    video_totals = (
        with_comment_count(videos, comments)
        .groupBy("channel_id")
        .agg(
            count("*").alias("stored_videos"),
            F.sum("comment_count").alias("reported_comments"),
            F.sum("n_comments").alias("stored_comments"),
            count_if(col("n_comments") < col("comment_count")).alias("n_short_videos"),
        )
    )
    return (
        channels.join(video_totals, "channel_id", "left")
        .fillna(0, video_totals.columns)
        .select(
            "channel_id",
            col("total_videos").alias("reported_videos"),
            "stored_videos",
            (col("total_videos") - col("stored_videos")).alias("missing_videos"),
            "reported_comments",
            "stored_comments",
            "n_short_videos",
            safe_divide(col("stored_comments"), col("reported_comments")).alias(
                "comment_coverage"
            ),
        )
    )
