"""Weather for every game from the station nearest its home park.

Parks are matched to their ten nearest stations by an exact grid search
(no cross join); the first of those ten whose hourly record covers the whole
pitch history is the park's station. The game's weather is that station's
first reading between midnight and noon of the game date. Hourly readings
are narrowed to the chosen stations before they are reduced per station and
day, so the hourly table is scanned once and only its relevant rows shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.cleaning import nan_to_null
from pitchlake.operators.relational import bounded_broadcast, key_set_difference
from pitchlake.operators.spatial import nearest_k
from pitchlake.schemas import WEATHER_MEASURES

CANDIDATES = 10
# A station must have hourly data from before COVERAGE_START until after COVERAGE_END.
COVERAGE_START = dt.date(2008, 1, 1)
COVERAGE_END = dt.date(2024, 1, 1)
# Readings from midnight to this hour (inclusive) count as the game day's morning.
MORNING_LAST_HOUR = 12


def stadium_locations(team: DataFrame, sites: DataFrame) -> DataFrame:
    """Each team's park coordinates, matched on the team code."""
    return team.join(sites.select("abbrev", "lat", "long"), "abbrev").select("team_id", "lat", "long")


def team_site_mismatch(team: DataFrame, sites: DataFrame) -> DataFrame:
    """Codes among the teams or among the park sites but not both."""
    return key_set_difference(team, sites, "abbrev", "team_only", "site_only")


def station_candidates(sites: DataFrame, stations: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """The k nearest stations of every park site by haversine distance (ties by station id)."""
    return nearest_k(sites, "abbrev", "lat", "long", stations, "station_id", "latitude", "longitude", k)


def covered_stations(stations: DataFrame, start: dt.date = COVERAGE_START, end: dt.date = COVERAGE_END) -> DataFrame:
    """Stations whose hourly record strictly encloses [start, end]."""
    return stations.where((F.col("hourly_start") < F.lit(start)) & (F.col("hourly_end") > F.lit(end))).select(
        "station_id", "hourly_start", "hourly_end"
    )


def nearest_weather_station(team: DataFrame, sites: DataFrame, stations: DataFrame) -> DataFrame:
    """Per team with a park: the best-ranked covered station among the park's ten nearest."""
    cands = station_candidates(sites, stations)
    covered = covered_stations(stations).select("station_id")
    best = (
        cands.join(covered, "station_id", "left_semi")
        .groupBy("abbrev")
        .agg(F.min_by(F.struct("station_id", "distance_km"), F.col("rank")).alias("_best"))
    )
    located = team.join(sites.select("abbrev"), "abbrev", "left_semi")
    return located.join(best, "abbrev", "left").select(
        "team_id", F.col("_best.station_id").alias("station_id"), F.col("_best.distance_km").alias("distance_km")
    )


def morning_first_observation(hours: DataFrame) -> DataFrame:
    """Per station and day, the first reading from 00:00 to 12:00 inclusive; NaN measures become NULL."""
    day = F.to_date("obs_time")
    noon = F.col("obs_time") <= F.timestamp_add("HOUR", F.lit(MORNING_LAST_HOUR), day.cast("timestamp_ntz"))
    morning = hours.where(noon).select("station_id", day.alias("day"), "obs_time", *WEATHER_MEASURES)
    # Readings repeating a station and hour are copies, so each measure can be
    # taken by its own min_by: fixed-width values make this a hash aggregate.
    first = morning.groupBy("station_id", "day").agg(
        F.min("obs_time").alias("obs_time"), *[F.min_by(m, "obs_time").alias(m) for m in WEATHER_MEASURES]
    )
    return first.select("station_id", "day", "obs_time", *[nan_to_null(m).alias(m) for m in WEATHER_MEASURES])


# Chosen stations are broadcast up to this number.
MAX_STATIONS = 1_000_000
# A reading counts as weather at game time up to this many hours after the start.
GAME_HOURS = 12


def game_weather(game: DataFrame, station_of_team: DataFrame, hours: DataFrame) -> DataFrame:
    """Every game with its home park station's first morning reading on the game date."""
    stations = station_of_team.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    relevant = hours.join(bounded_broadcast(stations, MAX_STATIONS), "station_id", "left_semi")
    morning = morning_first_observation(relevant)
    with_station = game.join(
        station_of_team.select(F.col("team_id").alias("home_team_id"), "station_id"), "home_team_id", "left"
    )
    return with_station.join(
        morning.withColumnRenamed("day", "game_date"), ["station_id", "game_date"], "left"
    ).select("game_id", "station_id", "obs_time", *WEATHER_MEASURES)


def game_time_weather(game: DataFrame, station_of_team: DataFrame, hours: DataFrame, starts: DataFrame) -> DataFrame:
    """Every game with its home park station's first reading from the scheduled start to twelve hours later.

    Games meet readings by station and day (the day of the start and, past
    midnight, the next), so each game is compared with two days of readings at
    most. Measures are NULL when the start, the station or a reading is missing.
    """
    start = starts.groupBy(F.col("game_pk").alias("game_id")).agg(F.min("start_time").alias("start_time"))
    stations = station_of_team.select(F.col("team_id").alias("home_team_id"), "station_id")
    games = game.join(start, "game_id", "left").join(stations, "home_team_id", "left").select("game_id", "start_time", "station_id")

    until = F.timestamp_add("HOUR", F.lit(GAME_HOURS), F.col("start_time"))
    days = F.array_distinct(F.array(F.to_date("start_time"), F.to_date(until)))
    wanted = games.where(F.col("station_id").isNotNull()).select("*", until.alias("_until"), F.explode(days).alias("_day"))
    chosen = bounded_broadcast(stations.select("station_id").where(F.col("station_id").isNotNull()).distinct(), MAX_STATIONS)
    readings = hours.join(chosen, "station_id", "left_semi").withColumn("_day", F.to_date("obs_time"))
    near = wanted.join(readings, ["station_id", "_day"]).where(F.col("obs_time").between(F.col("start_time"), F.col("_until")))
    first = near.groupBy("game_id").agg(
        F.min("obs_time").alias("obs_time"), *[F.min_by(m, "obs_time").alias(m) for m in WEATHER_MEASURES]
    )
    return games.join(first, "game_id", "left").select(
        "game_id", "start_time", "station_id", "obs_time", *[nan_to_null(m).alias(m) for m in WEATHER_MEASURES]
    )


def game_park_wind(weather: DataFrame, venue_of_game: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Wind at game time along and across the line from home plate to centre field.

    `wdir` is where the wind comes from and `azimuth` where centre field lies,
    both in degrees clockwise from north. `wind_out` is positive when blowing
    towards centre field, `wind_across` when blowing from left to right field.
    """
    parks = venue_of_game.select("game_id", "venue_id").join(
        stadiums.select(F.col("stadium_id").alias("venue_id"), "azimuth"), "venue_id", "left"
    )
    angle = F.radians(F.col("wdir") - F.col("azimuth"))
    return weather.join(parks, "game_id", "left").select(
        "game_id", "venue_id", "azimuth",
        (-F.col("wspd") * F.cos(angle)).alias("wind_out"),
        (-F.col("wspd") * F.sin(angle)).alias("wind_across"),
    )
