"""The player table maintained while game feeds arrive as a stream.

Per game only the earliest readable fetch counts, whatever order the feeds
arrive in: the stream keeps that fetch's players in the state store. Every batch
runs the batch extraction over the kept fetches and publishes the complete table
as a new version, so the final table equals the batch result. Read it with
`sources.versions.read_published`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchlake.operators.relational import broadcast_within, materialize
from pitchlake.plans.feeds import extract_players
from pitchlake.sources.feeds import GAME_DATA_SCHEMA, readable_feeds
from pitchlake.sources.versions import PublishedTable

# Largest static game-id table broadcast to the stream's tasks.
MAX_STATIC_ROWS = 5_000_000

FEED_SCHEMA = T.StructType([
    T.StructField("game_pk", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def start_player_stream(
    spark: SparkSession,
    feeds_dir: str,
    game_ids: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the player stream over landed feed files; `game_ids` (column game_id) is static."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    feeds = readable_feeds(reader.parquet(feeds_dir))
    # The static game ids are stored and counted once; broadcast only when small.
    known_games = broadcast_within(
        materialize(game_ids.select(F.col("game_id").cast("long").alias("game_pk")).distinct()), MAX_STATIC_ROWS
    )
    known = feeds.join(known_games, "game_pk", "left_semi")
    players = F.from_json("game_data", GAME_DATA_SCHEMA)["players"]
    fetches = known.select("game_pk", "fetched_at", F.struct(players.alias("players")).alias("doc"))
    # Within a struct, an unknown time orders first, as in the batch; by itself it would be passed over.
    time = F.struct("fetched_at")
    kept = fetches.groupBy("game_pk").agg(F.min(time)["fetched_at"].alias("fetched_at"), F.min_by("doc", time).alias("doc"))
    games = kept.select(F.col("game_pk").alias("game_id"), "fetched_at", "doc")

    table = PublishedTable(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(extract_players(batch), batch_id)

    w = games.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()
