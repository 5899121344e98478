"""Ready-to-run jobs: each takes a SparkSession and a data folder holding the
stored tables (`<name>.parquet`) and returns the job's result DataFrame.

These are the entry points a scheduler calls. They read whole tables; the few
jobs that need a parameter (one pitcher, one at-bat, one team) choose it from
the data as described in their docstrings.

Analyses take `schema_dir`, the folder of a star schema stored by `build_star_schema`
or `incremental_star_load`. They then read it instead of building the schema from staging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.cleaning import clean_int
from pitchlake.plans import (
    analysis,
    feeds,
    features,
    game_model,
    odds,
    pitching,
    players,
    staging,
    stored_schema,
    warehouse,
    weather,
)
from pitchlake.sources import feeds as feed_source
from pitchlake.sources import landing
from pitchlake.sources.workspace import fresh_dir
from pitchlake.operators.relational import materialize
from pitchlake.schemas import FACT_KEY, FACT_REPORT_COLUMNS
from pitchlake.sources.tables import read_table, spread_small_scan

# The backfill range of the pitch history: days after BACKFILL_AFTER through BACKFILL_THROUGH.
BACKFILL_AFTER = dt.date(2008, 3, 24)
BACKFILL_THROUGH = dt.date(2023, 11, 25)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_pitches")


def _warehouse(
    spark: SparkSession, data_dir: str, zones: bool = False, names: bool = False, whole_rows: bool = False, schema_dir: str | None = None
) -> warehouse.Warehouse | stored_schema.StoredStarSchema:
    """The star schema over the stored staging table, or the one stored at `schema_dir`, which needs no staging.

    `whole_rows` is for jobs that parse and store every fact column: their
    scan is spread over all cores when the table has fewer splits than cores.
    Jobs that read a few columns skip that, as the extra shuffle would cost
    more than the parsing it spreads.
    """
    if schema_dir is not None:
        return stored_schema.StoredStarSchema(spark, schema_dir)
    raw = _raw(spark, data_dir)
    return warehouse.Warehouse(
        spread_small_scan(raw) if whole_rows else raw,
        team_zones=read_table(spark, data_dir, "team_zones") if zones else None,
        player_names=read_table(spark, data_dir, "player_names") if names else None,
    )


# ---- staging -------------------------------------------------------------

def _store(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a table to `out_dir`, or to a new folder under the shared checkpoint folder, and read it back."""
    target = out_dir or fresh_dir(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def quarantine_bad_raw_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staging rows that cannot be loaded, written to a table of their own."""
    return _store(staging.quarantine_bad_raw_rows(_raw(spark, data_dir)), "quarantine", out_dir)


def profile_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.profile_empty_columns(_raw(spark, data_dir))


def raw_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.raw_value_domains(_raw(spark, data_dir))


def duplicate_pitch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.duplicate_pitch_keys(_raw(spark, data_dir))


def repull_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which staging columns the source revises when a day is loaded again."""
    return staging.repull_revisions(_raw(spark, data_dir))


def count_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.count_pitchers(_raw(spark, data_dir))


def approx_count_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.approx_count_pitchers(_raw(spark, data_dir))


def approx_count_at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.approx_count_at_bats(_raw(spark, data_dir))


def backfill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.backfill_calendar(_raw(spark, data_dir), BACKFILL_AFTER, BACKFILL_THROUGH)


def pitcher_hand_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.pitcher_hand_conflicts(_raw(spark, data_dir))


# ---- star schema ---------------------------------------------------------

def build_code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_code_dimensions(_raw(spark, data_dir))


def build_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir, zones=True).team


def build_pitcher(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).pitcher


def build_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).game


def build_pitch_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pitch fact's report columns (the stored fact keeps all 68)."""
    return _warehouse(spark, data_dir).fact.select(*FACT_REPORT_COLUMNS)


def pitch_fact_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the whole pitch fact by season with each pitch's game date; a season filter reads that season's files only."""
    ws = _warehouse(spark, data_dir)
    target = out_dir or fresh_dir(spark, "pitch-by-season")
    # Rebalancing gives each season few files and splits a season that is too large for one task.
    ws.dated_fact.hint("rebalance", F.col("season")).write.partitionBy("season").parquet(target)
    shown = list(FACT_REPORT_COLUMNS)
    return spark.read.parquet(target).select(*shown[:3], "game_date", "season", *shown[3:])


def build_batter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir, names=True).batter


def hoist_game_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).game_typed


def flag_valid_games(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return warehouse.flag_valid_games(ws.game, ws.fact)


def star_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of a freshly built star schema.

    Each table is built once and written to the shared checkpoint folder, so
    the two dozen checks read stored tables instead of rebuilding them.
    """
    ws = _warehouse(spark, data_dir, zones=True, names=True, whole_rows=True)
    fact = materialize(ws.fact.select(*warehouse.CHECKED_FACT_COLUMNS))
    return warehouse.star_schema_violations(
        materialize(ws.game_typed), fact, ws.team, materialize(ws.pitcher),
        materialize(warehouse.build_batter(fact, ws.player_names)), ws.dimensions,
    )


def build_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole star schema (to a new folder under the shared checkpoint folder by default).

    Rows that cannot be loaded go to its `quarantine` table. Returns rows per
    written table of the schema and any failed check.
    """
    target = out_dir or fresh_dir(spark, "star-schema")
    quarantine_bad_raw_rows(spark, data_dir, f"{target}/quarantine")
    return warehouse.write_star_schema(_warehouse(spark, data_dir, zones=True, names=True, whole_rows=True), target)


def stored_pitch_details(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """Every pitch in words, answered from the stored star schema at `schema_dir`; without one, a schema is stored first."""
    if schema_dir is None:
        schema_dir = fresh_dir(spark, "star-schema")
        build_star_schema(spark, data_dir, schema_dir)
    return stored_schema.pitch_details(stored_schema.StoredStarSchema(spark, schema_dir))


def incremental_star_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load staging season by season into a stored star schema and report the rows that each season added."""
    return stored_schema.load_by_season(
        _raw(spark, data_dir), out_dir or fresh_dir(spark, "star-schema"),
        read_table(spark, data_dir, "team_zones"), read_table(spark, data_dir, "player_names"),
    )


def reconcile_star_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact and the quarantined rows, and account per game for every staging row; fails if any is lost."""
    target = out_dir or fresh_dir(spark, "load")
    quarantined = quarantine_bad_raw_rows(spark, data_dir, f"{target}/quarantine")
    fact = _store(_warehouse(spark, data_dir, whole_rows=True).whole_fact, "pitch", f"{target}/pitch")
    report = materialize(staging.reconcile_load(_raw(spark, data_dir), quarantined, fact))
    lost = report.where("staged <> quarantined + repeats + loaded").count()
    if lost:
        raise RuntimeError(f"the load at {target} doesn't account for every staged row of {lost} games")
    return report


def backfill_daily_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the backfill range of staging as one headed CSV file per day."""
    target = out_dir or fresh_dir(spark, "daily-files")
    return landing.write_daily_csv(_raw(spark, data_dir), target, BACKFILL_AFTER, BACKFILL_THROUGH)


# ---- features ------------------------------------------------------------

def team_rest_travel(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    ws = _warehouse(spark, data_dir, zones=True, schema_dir=schema_dir)
    return features.team_rest_travel(ws.game, ws.team)


def team_miles_travelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles each team travelled to each of its games, for models of fatigue."""
    ws = _warehouse(spark, data_dir, zones=True)
    return features.team_miles_travelled(ws.game, weather.stadium_locations(ws.team, read_table(spark, data_dir, "stadium_sites")))


def home_game_gaps(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    return features.home_game_gaps(_warehouse(spark, data_dir, schema_dir=schema_dir).game)


def busiest_home_team(game: DataFrame, team: DataFrame) -> str | None:
    """The team code with the most home games (ties: the smaller code)."""
    row = (
        game.groupBy("home_team_id").count()
        .join(team.select(F.col("team_id").alias("home_team_id"), "abbrev"), "home_team_id")
        .orderBy(F.col("count").desc(), F.col("abbrev"))
        .select("abbrev")
        .first()
    )
    return None if row is None else row[0]


def home_team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home-game log of the team with the most home games."""
    ws = _warehouse(spark, data_dir)
    code = busiest_home_team(ws.game, ws.team_ids)
    return features.home_team_game_log(ws.game, ws.team_ids, code if code is not None else "")


def doubleheaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.doubleheaders(_warehouse(spark, data_dir).game)


def games_per_season(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return features.games_per_season(ws.game_typed, ws.dictionary("game_type"))


# ---- analysis ------------------------------------------------------------

def outcome_frequencies(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return analysis.outcome_frequencies(ws.fact, ws.dictionary("play_event"))


def count_typed_pitches(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    return analysis.count_typed_pitches(_warehouse(spark, data_dir, schema_dir=schema_dir).fact)


def count_at_bats(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    return analysis.count_at_bats(_warehouse(spark, data_dir, schema_dir=schema_dir).fact_without_codes)


def busiest_pitcher(raw: DataFrame) -> int | None:
    """The pitcher id with the most loadable staged pitches (ties: the smaller id)."""
    row = (
        staging.passing_rows(raw)
        .groupBy(clean_int("pitcher").alias("pitcher_id"))
        .count()
        .orderBy(F.col("count").desc(), F.col("pitcher_id"))
        .first()
    )
    return None if row is None else row["pitcher_id"]


def pitch_sequence(spark: SparkSession, data_dir: str, schema_dir: str | None = None, pitcher_id: int | None = None) -> DataFrame:
    """The pitch sequence of one pitcher, by default the busiest.

    On a stored schema, row groups without the pitcher are skipped. From staging, rows are narrowed to
    that pitcher before the de-duplication shuffle; the dictionaries still come from the whole table.
    """
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    if schema_dir is not None:
        if pitcher_id is None:
            busiest = ws.fact.groupBy("pitcher_id").count().orderBy(F.desc("count"), "pitcher_id").first()
            pitcher_id = busiest["pitcher_id"] if busiest else -1
        return analysis.pitch_sequence(ws.fact, pitcher_id)
    pid = busiest_pitcher(ws.raw) if pitcher_id is None else pitcher_id
    mine = ws.raw.where(clean_int("pitcher") == F.lit(pid))
    fact = warehouse.build_pitch_fact(mine, ws.dimensions)
    return analysis.pitch_sequence(fact, pid if pid is not None else -1)


def _typed_pitch_columns(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """The typed pitches' sequence columns, written once to the shared checkpoint folder.

    The two-phase numbering reads its input twice (block totals, then rows);
    reading a stored narrow table twice is cheaper than de-duplicating the
    staging rows twice.
    """
    fact = _warehouse(spark, data_dir, schema_dir=schema_dir).fact
    return materialize(
        analysis.typed_pitches(fact).select(
            "pitcher_id", "game_id", "at_bat_number", "pitch_number", "pitch_type_id", "release_speed"
        )
    )


def pitcher_pitch_sequences(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    return analysis.pitcher_pitch_sequences(_typed_pitch_columns(spark, data_dir, schema_dir))


def longest_at_bat(raw: DataFrame) -> tuple[int, int] | None:
    """(game id, at-bat number) of the at-bat with the most distinct pitches (ties: smallest)."""
    ok = staging.passing_rows(raw).select(
        clean_int("game_pk").alias("game_id"), clean_int("at_bat_number").alias("at_bat_number"),
        clean_int("pitch_number").alias("pitch_number"),
    ).distinct()
    row = (
        ok.groupBy("game_id", "at_bat_number").count()
        .orderBy(F.col("count").desc(), F.col("game_id"), F.col("at_bat_number"))
        .first()
    )
    return None if row is None else (row["game_id"], row["at_bat_number"])


def at_bat_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pitches of the longest at-bat; staged rows are narrowed to it before de-duplication."""
    ws = _warehouse(spark, data_dir)
    pick = longest_at_bat(ws.raw) or (-1, -1)
    mine = ws.raw.where((clean_int("game_pk") == F.lit(pick[0])) & (clean_int("at_bat_number") == F.lit(pick[1])))
    fact = warehouse.build_pitch_fact(mine, ws.dimensions)
    return analysis.at_bat_pitches(fact, *pick)


def pitch_running_average(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    return analysis.pitch_running_average(_typed_pitch_columns(spark, data_dir, schema_dir))


def audit_missing_batter_names(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    ws = _warehouse(spark, data_dir, names=True, schema_dir=schema_dir)
    return analysis.audit_missing_batter_names(ws.fact, ws.batter)


def audit_missing_pitcher_names(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return analysis.audit_missing_pitcher_names(ws.fact, ws.pitcher)


def run_expectancy(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """Average runs still to come in a half-inning by outs and occupied bases."""
    return analysis.run_expectancy(_warehouse(spark, data_dir, schema_dir=schema_dir).fact_without_codes)


def batter_hot_zones(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """Each batter's pitches and hits per zone over the five games before each game."""
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return analysis.batter_hot_zones(ws.fact, ws.game, ws.dictionary("play_event"))


def pitch_type_matchups(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """What each pitcher throws against how each batter faced by them fares with it."""
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return analysis.pitch_type_matchups(ws.fact, ws.dimensions)


def home_run_aftermath(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """What the next two batters do after a home run, answered from the stored star schema; without one, a schema is stored first."""
    if schema_dir is None:
        schema_dir = fresh_dir(spark, "star-schema")
        build_star_schema(spark, data_dir, schema_dir)
    schema = stored_schema.StoredStarSchema(spark, schema_dir)
    return analysis.home_run_aftermath(schema.fact, schema.dictionary("play_event"))


def orphan_catchers(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    # One pass over the fact gives both id sets; the batter table holds the fact's batters.
    ids = materialize(_warehouse(spark, data_dir, schema_dir=schema_dir).fact_without_codes.select("batter_id", "fielder_2_1").distinct())
    return analysis.orphan_catchers(ids, ids.select("batter_id").where(F.col("batter_id").isNotNull()).distinct())


def player_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.player_name_conflicts(read_table(spark, data_dir, "player_names"))


# ---- game feeds ----------------------------------------------------------

def _game_ids(raw: DataFrame) -> DataFrame:
    """Ids of the game table: every loadable staged game."""
    return staging.passing_rows(raw).select(clean_int("game_pk").alias("game_id")).distinct()


def _feeds(spark: SparkSession, data_dir: str, feeds_dir: str | None = None) -> DataFrame:
    """The landed feeds, or those stored at `feeds_dir` by `store_game_feeds`."""
    return read_table(spark, data_dir, "game_feeds") if feeds_dir is None else spark.read.parquet(feeds_dir)


def _docs(spark: SparkSession, data_dir: str, *parts: str, feeds_dir: str | None = None) -> DataFrame:
    """One document per known game with the named parts, or all."""
    parts = parts or tuple(feed_source.GAME_DATA_SCHEMA.names)
    return feed_source.parse_game_feeds(_feeds(spark, data_dir, feeds_dir), _game_ids(_raw(spark, data_dir)), parts)


def store_game_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Parse all landed feeds once for the jobs that take `feeds_dir`, and return the folder they are stored in."""
    target = out_dir or fresh_dir(spark, "game-feeds")
    feed_source.store_feeds(read_table(spark, data_dir, "game_feeds"), target)
    return target


def parse_game_feeds(spark: SparkSession, data_dir: str, rejects_dir: str | None = None, feeds_dir: str | None = None) -> DataFrame:
    """A summary of each kept feed document; unreadable rows are written to a rejects table."""
    feeds_dir = feeds_dir or store_game_feeds(spark, data_dir)
    _store(feed_source.feed_rejects(_feeds(spark, data_dir, feeds_dir)), "feed-rejects", rejects_dir)
    return feed_source.feed_summary(_docs(spark, data_dir, feeds_dir=feeds_dir))


def extract_players(spark: SparkSession, data_dir: str, rejects_dir: str | None = None, feeds_dir: str | None = None) -> DataFrame:
    """One row per player; sightings that can't become players are written to a rejects table."""
    docs = materialize(_docs(spark, data_dir, "players", feeds_dir=feeds_dir))
    _store(feeds.player_rejects(docs), "player-rejects", rejects_dir)
    return feeds.extract_players(docs)


def extract_stadiums(spark: SparkSession, data_dir: str, feeds_dir: str | None = None) -> DataFrame:
    return feeds.extract_stadiums(_docs(spark, data_dir, "venue", feeds_dir=feeds_dir))


def extract_stadium_seasons(spark: SparkSession, data_dir: str, feeds_dir: str | None = None) -> DataFrame:
    return feeds.extract_stadium_seasons(_docs(spark, data_dir, "venue", feeds_dir=feeds_dir))


def extract_feed_weather(spark: SparkSession, data_dir: str, feeds_dir: str | None = None) -> DataFrame:
    return feeds.extract_feed_weather(_docs(spark, data_dir, "weather", feeds_dir=feeds_dir))


def games_missing_feeds(spark: SparkSession, data_dir: str, feeds_dir: str | None = None) -> DataFrame:
    readable = feed_source.readable_feeds(_feeds(spark, data_dir, feeds_dir))
    return feeds.games_missing_feeds(_game_ids(_raw(spark, data_dir)), readable)


# ---- weather -------------------------------------------------------------

def stadium_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _warehouse(spark, data_dir, zones=True)
    return weather.stadium_locations(ws.team, read_table(spark, data_dir, "stadium_sites"))


def team_site_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _warehouse(spark, data_dir)
    return weather.team_site_mismatch(ws.team_ids, read_table(spark, data_dir, "stadium_sites"))


def station_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_candidates(
        read_table(spark, data_dir, "stadium_sites"), read_table(spark, data_dir, "weather_stations")
    )


def covered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.covered_stations(read_table(spark, data_dir, "weather_stations"))


def nearest_weather_station(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _warehouse(spark, data_dir, zones=True)
    return weather.nearest_weather_station(
        ws.team, read_table(spark, data_dir, "stadium_sites"), read_table(spark, data_dir, "weather_stations")
    )


def morning_first_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.morning_first_observation(read_table(spark, data_dir, "station_hours"))


def game_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _warehouse(spark, data_dir, zones=True)
    stations = weather.nearest_weather_station(
        ws.team, read_table(spark, data_dir, "stadium_sites"), read_table(spark, data_dir, "weather_stations")
    )
    return weather.game_weather(ws.game, stations, read_table(spark, data_dir, "station_hours"))


def game_time_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather in the hours after each game's scheduled start."""
    ws = _warehouse(spark, data_dir, zones=True)
    stations = weather.nearest_weather_station(
        ws.team, read_table(spark, data_dir, "stadium_sites"), read_table(spark, data_dir, "weather_stations")
    )
    hours, starts = read_table(spark, data_dir, "station_hours"), read_table(spark, data_dir, "game_starts")
    return weather.game_time_weather(ws.game, stations, hours, starts)


def _park_wind(spark: SparkSession, data_dir: str, at_start: DataFrame) -> DataFrame:
    docs = materialize(_docs(spark, data_dir, "venue"))
    venues = docs.select("game_id", F.col("doc.venue.id").alias("venue_id"))
    return weather.game_park_wind(at_start, venues, feeds.extract_stadiums(docs))


def game_park_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind at game time along and across the field."""
    return _park_wind(spark, data_dir, game_time_weather(spark, data_dir))


# ---- odds ----------------------------------------------------------------

def consolidate_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.consolidate_odds(read_table(spark, data_dir, "odds_lines"))


def odds_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.odds_files_by_name(read_table(spark, data_dir, "odds_lines"))


def game_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betting odds with the games they were offered for."""
    ws = _warehouse(spark, data_dir)
    return odds.game_odds(odds_files_by_name(spark, data_dir), ws.game, ws.team_ids, read_table(spark, data_dir, "odds_team_codes"))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed rows that cannot be read, with the reason."""
    return feed_source.feed_rejects(read_table(spark, data_dir, "game_feeds"))


def player_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player sightings of kept feeds that cannot become player rows, with the reason."""
    return feeds.player_rejects(_docs(spark, data_dir, "players"))


def pitcher_game_summary(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    return analysis.pitcher_game_summary(_warehouse(spark, data_dir, schema_dir=schema_dir).fact)


# ---- models of pitches and games -----------------------------------------

def pitch_training_set(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """Every typed pitch with what was known before it, to train models of pitch types and outcomes."""
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return pitching.pitch_training_set(ws.fact, ws.game, ws.pitcher, ws.dictionary("pitch_type"))


def pitch_mix_by_count(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """How likely each pitcher is to throw each type of pitch in each count."""
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return pitching.pitch_mix_by_count(ws.fact, ws.game, ws.dictionary("pitch_type"))


def starting_pitcher_form(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """Each game's starting pitchers with their rest and recent record."""
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return pitching.starting_pitcher_form(ws.fact, ws.game, ws.dictionary("play_event"))


def active_players_by_month(spark: SparkSession, data_dir: str, schema_dir: str | None = None, sketch_dir: str | None = None) -> DataFrame:
    """About how many players appeared in the year up to each month; the monthly sketches are stored for other spans."""
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return players.active_players(_store(players.players_per_month(ws.fact_without_codes, ws.game), "monthly-players", sketch_dir))


def player_game_context(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """Age, birthdays and games in the town of birth for every player and game."""
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    docs = materialize(_docs(spark, data_dir, "players", "venue"))
    venues = docs.select("game_id", F.col("doc.venue.id").alias("venue_id"))
    return players.player_game_context(ws.fact_without_codes, ws.game, feeds.extract_players(docs), venues, feeds.extract_stadiums(docs))


def game_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game with its result and everything known before it."""
    ws = _warehouse(spark, data_dir, zones=True)
    parts = ["inning_topbot", "pitcher_id", "home_score", "away_score", "post_home_score", "post_away_score"]
    game, fact = materialize(ws.game), materialize(ws.fact_without_codes.select(*FACT_KEY, *parts))
    parks = weather.stadium_locations(ws.team, read_table(spark, data_dir, "stadium_sites"))
    at_start = materialize(game_time_weather(spark, data_dir))
    return game_model.game_model_table(
        game, fact, pitching.starting_pitchers(fact), features.team_rest_travel(game, ws.team), features.team_miles_travelled(game, parks),
        at_start, _park_wind(spark, data_dir, at_start), game_odds(spark, data_dir))


def odds_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the betting odds foretold each season's games: the mark that a model has to beat."""
    ws = _warehouse(spark, data_dir)
    return game_model.odds_benchmark(ws.game, ws.fact_without_codes, game_odds(spark, data_dir))


def team_win_chances(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """The home team's chance to win between any two teams, from how they score inning by inning."""
    ws = _warehouse(spark, data_dir, schema_dir=schema_dir)
    return game_model.team_win_chances(ws.fact_without_codes, ws.game)
