"""Players, venues, venue seasons and reported weather from game feeds.

Each document is exploded once; the first sighting of a player or venue (the
lowest game id) wins, chosen by a partial-and-final `min_by` aggregate so a
player seen in thousands of games is combined map-side. Upserts append only
unseen keys to the stored tables, so applying the same feeds twice
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.cleaning import encode_category, height_to_inches, int_or_null
from pitchlake.operators.relational import first_per_key, insert_if_absent, key_set_difference, materialize, update_from
from pitchlake.schemas import (
    PLAYER_BATS_CODES,
    PLAYER_COLUMNS,
    PLAYER_THROWS_CODES,
    STADIUM_COLUMNS,
    STADIUM_SEASON_COLUMNS,
)
from pitchlake.sources.keyed_table import KeyedTable


def player_sightings(docs: DataFrame) -> DataFrame:
    """One row per player entry of each document, with `reject_reason` NULL when usable."""
    p = F.col("p")
    rows = docs.select("game_id", "fetched_at", F.explode(F.map_values("doc.players")).alias("p"))
    height = height_to_inches(p["height"])
    reason = F.when(p["id"].isNull(), F.lit("no_id")).when(height.isNull(), F.lit("height"))
    return rows.select(
        "game_id",
        "fetched_at",
        p["id"].alias("player_id"),
        p["nameFirstLast"].alias("name"),
        F.try_to_date(p["birthDate"], "yyyy-MM-dd").alias("birth_date"),
        height.alias("height"),
        p["weight"].alias("weight"),
        p["birthCountry"].alias("birth_country"),
        p["birthCity"].alias("birth_city"),
        int_or_null(p["primaryPosition"]["code"]).alias("position"),
        F.try_to_date(p["debutDate"], "yyyy-MM-dd").alias("debut_date"),
        F.try_to_date(p["lastPlayedDate"], "yyyy-MM-dd").alias("last_played_date"),
        p["active"].alias("active"),
        encode_category(p["batSide"]["code"], PLAYER_BATS_CODES, 2).alias("bats"),
        encode_category(p["pitchHand"]["description"], PLAYER_THROWS_CODES, 2).alias("throws"),
        p["strikeZoneTop"].alias("sz_top"),
        p["strikeZoneBottom"].alias("sz_bot"),
        reason.alias("reject_reason"),
    )


def player_rejects(docs: DataFrame) -> DataFrame:
    """Sightings that cannot become player rows: game id, player id and reason."""
    return player_sightings(docs).where(F.col("reject_reason").isNotNull()).select(
        "game_id", "player_id", F.col("reject_reason").alias("reason")
    )


def extract_players(docs: DataFrame) -> DataFrame:
    """One row per player: 15 attributes from the usable sighting in the lowest game id."""
    ok = player_sightings(docs).where(F.col("reject_reason").isNull()).drop("reject_reason")
    return first_per_key(ok, ["player_id"], ["game_id", "fetched_at"]).select(*PLAYER_COLUMNS)


def _venues(docs: DataFrame) -> DataFrame:
    return docs.select("game_id", "fetched_at", F.col("doc.venue").alias("v")).where(F.col("v.id").isNotNull())


def extract_stadiums(docs: DataFrame) -> DataFrame:
    """One row per venue: 15 attributes from its sighting in the lowest game id."""
    v = F.col("v")
    loc = v["location"]
    rows = _venues(docs).select(
        "game_id",
        "fetched_at",
        v["id"].alias("stadium_id"),
        v["name"].alias("name"),
        loc["address1"].alias("address"),
        loc["city"].alias("city"),
        loc["state"].alias("state"),
        loc["stateAbbrev"].alias("state_abbrev"),
        loc["postalCode"].alias("postal_code"),
        loc["country"].alias("country"),
        loc["defaultCoordinates"]["latitude"].alias("latitude"),
        loc["defaultCoordinates"]["longitude"].alias("longitude"),
        loc["azimuthAngle"].alias("azimuth"),
        loc["elevation"].alias("elevation"),
        v["timeZone"]["offset"].alias("tz_offset"),
        v["timeZone"]["tz"].alias("tz"),
        v["active"].alias("active"),
    )
    return first_per_key(rows, ["stadium_id"], ["game_id", "fetched_at"]).select(*STADIUM_COLUMNS)


def extract_stadium_seasons(docs: DataFrame) -> DataFrame:
    """Per venue and season: capacity, surface, roof and fences from the lowest game id.

    The left- and right-centre fences fall back to the left and right
    distances when absent or null.
    """
    f = F.col("v")["fieldInfo"]
    rows = _venues(docs).select(
        "game_id",
        "fetched_at",
        F.col("v.id").alias("stadium_id"),
        F.col("v.season").try_cast("int").alias("season_year"),
        f["capacity"].alias("capacity"),
        f["turfType"].alias("turf_type"),
        f["roofType"].alias("roof_type"),
        f["leftLine"].alias("dist_to_l"),
        F.coalesce(f["leftCenter"], f["left"]).alias("dist_to_lc"),
        f["center"].alias("dist_to_c"),
        F.coalesce(f["rightCenter"], f["right"]).alias("dist_to_rc"),
        f["rightLine"].alias("dist_to_r"),
    ).where(F.col("season_year").isNotNull())
    return first_per_key(rows, ["stadium_id", "season_year"], ["game_id", "fetched_at"]).select(*STADIUM_SEASON_COLUMNS)


def extract_feed_weather(docs: DataFrame) -> DataFrame:
    """Every field of each document's weather object with its text value."""
    return docs.select("game_id", F.explode("doc.weather").alias("field", "value")).select(
        F.col("game_id").cast("long").alias("game_id"), "field", "value"
    )


def upsert_players(folder: str, new_docs: DataFrame) -> int:
    """Append players of the new feeds whose id isn't in the player table at `folder`; return how many."""
    return insert_if_absent(folder, extract_players(new_docs), ["player_id"], ["player_id"])


def upsert_stadiums(folder: str, new_docs: DataFrame) -> int:
    """Append venues of the new feeds that aren't in the stadium table at `folder`; return how many."""
    return insert_if_absent(folder, extract_stadiums(new_docs), ["stadium_id"], ["stadium_id"])


def upsert_stadium_seasons(folder: str, new_docs: DataFrame) -> int:
    """Append (venue, season) pairs of the new feeds that aren't in the table at `folder`; return how many."""
    keys = ["stadium_id", "season_year"]
    return insert_if_absent(folder, extract_stadium_seasons(new_docs), keys, keys)


BATTER_SCHEMA = "batter_id int, batter_name string"


def correct_batter_names(batters: KeyedTable, players: DataFrame) -> DataFrame:
    """Give stored batters the names that the feeds' players have, and return the whole table with `changed`.

    A player's name counts as it is, also when it is NULL. Batters who aren't among the players keep their row, and
    players who aren't batters are not added. Only parts of the table with a changed name are written.
    """
    names = players.select(F.col("player_id").alias("batter_id"), "name")
    before = batters.read().withColumn("old", F.col("batter_name"))
    updated = update_from(before, names, ["batter_id"], {"batter_name": "name"}, ["name"])
    updated = materialize(updated.select("batter_id", "batter_name", (~F.col("batter_name").eqNullSafe(F.col("old"))).alias("changed")))
    batters.put(updated.where("changed"))
    return updated


def games_missing_feeds(game_ids: DataFrame, feed_game_ids: DataFrame) -> DataFrame:
    """Ids in exactly one of: games ('no_feed') and games with a readable feed ('no_game')."""
    a = game_ids.select(F.col("game_id").cast("long").alias("game_id"))
    b = feed_game_ids.select(F.col("game_pk").cast("long").alias("game_id"))
    return key_set_difference(a, b, "game_id", "no_feed", "no_game")
