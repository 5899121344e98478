"""Games as a model sees them: results, what was known before, how well the odds foretold them, and chances from scoring alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.relational import any_per_key, materialize

INNINGS = 9


def game_runs(fact: DataFrame) -> DataFrame:
    """Each side's runs in a game: the largest score that any of its pitches shows."""
    return fact.groupBy("game_id").agg(
        F.max(F.greatest("home_score", "post_home_score")).cast("int").alias("home_runs"),
        F.max(F.greatest("away_score", "post_away_score")).cast("int").alias("away_runs"))


def first_odds(game_odds: DataFrame) -> DataFrame:
    """One offer per game: the first by file name and line."""
    offer = F.struct("home_odds", "away_odds", "total_close")
    first = game_odds.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(F.min_by(offer, F.struct("file_name", "line_no")).alias("offer"))
    return first.select("game_id", "offer.*")


def game_model_table(game: DataFrame, fact: DataFrame, starters: DataFrame, rest: DataFrame, miles: DataFrame,
                     weather: DataFrame, wind: DataFrame, odds: DataFrame) -> DataFrame:
    """One row per game: its result, and each side's rest, travel and starting pitcher, the weather, the wind and the odds.

    All parts have one row per game, or per game and team. What a part doesn't know is NULL.
    """
    travel = any_per_key(rest.select("game_id", "team_id", "days_break", "tz_change").join(
        miles.select("game_id", "team_id", "miles"), ["game_id", "team_id"], "left"), ["game_id", "team_id"])
    rows = game.select("game_id", "game_date", "home_team_id", "away_team_id").join(game_runs(fact), "game_id", "left")
    for side in ("home", "away"):
        theirs = travel.select("game_id", F.col("team_id").alias(f"{side}_team_id"), *[F.col(c).alias(f"{side}_{c}") for c in ("days_break", "tz_change", "miles")])
        starter = starters.where(F.col("home") == F.lit(side == "home")).select("game_id", F.col("pitcher_id").alias(f"{side}_pitcher_id"))
        rows = rows.join(theirs, ["game_id", f"{side}_team_id"], "left").join(starter, "game_id", "left")
    rows = rows.join(weather.select("game_id", "temp", "rhum", "prcp"), "game_id", "left")
    rows = rows.join(wind.select("game_id", F.round("wind_out", 3).alias("wind_out")), "game_id", "left").join(first_odds(odds), "game_id", "left")
    return rows.select(
        "game_id", "game_date", "home_team_id", "away_team_id", "home_runs", "away_runs", "home_pitcher_id", "away_pitcher_id",
        "home_days_break", "away_days_break", "home_tz_change", "away_tz_change", "home_miles", "away_miles",
        "temp", "rhum", "prcp", "wind_out", "home_odds", "away_odds", "total_close")


def chance_of_odds(odds: Column) -> Column:
    """The chance behind American odds: -150 stands for 0.6, +150 for 0.4."""
    return F.when(odds < 0, -odds / (100 - odds)).otherwise(F.lit(100.0) / (100 + odds))


def odds_benchmark(game: DataFrame, fact: DataFrame, odds: DataFrame) -> DataFrame:
    """Per season, how well the odds foretold who wins and how many runs fall.

    Games without a winner or without both sides' odds are left out.
    """
    home, away = chance_of_odds(F.col("home_odds")), chance_of_odds(F.col("away_odds"))
    decided = game.join(game_runs(fact), "game_id").where("home_runs <> away_runs").join(first_odds(odds), "game_id")
    rows = decided.where("home_odds is not null and away_odds is not null").select(
        F.year("game_date").alias("season"), (F.col("home_runs") > F.col("away_runs")).cast("int").alias("won"),
        (home / (home + away)).alias("chance"), (F.col("home_runs") + F.col("away_runs") - F.col("total_close")).alias("over"))
    return rows.groupBy("season").agg(
        F.count("*").alias("games"), F.sum("won").cast("long").alias("home_wins"), F.sum("chance").alias("expected_home_wins"),
        F.avg((F.col("chance") - F.col("won")) ** 2).alias("brier"), F.count_if(F.col("over") > 0).alias("overs"),
        F.count_if(F.col("over") < 0).alias("unders"), F.count_if(F.col("over") == 0).alias("pushes"))


def _sum_of(a: Column, b: Column) -> Column:
    """The distribution of the sum of two independent numbers, each given as the chances of 0, 1, 2, ..."""
    zero, one = F.lit(0), F.lit(1)
    return F.transform(F.sequence(zero, F.size(a) + F.size(b) - 2), lambda total: F.aggregate(
        F.sequence(F.greatest(zero, total - F.size(b) + one), F.least(total, F.size(a) - one)), F.lit(0.0),
        lambda chance, i: chance + F.get(a, i) * F.get(b, total - i)))


def _ahead(a: Column, b: Column) -> Column:
    """The chance that the first number is larger."""
    return F.aggregate(F.sequence(F.lit(0), F.size(a) - 1), F.lit(0.0),
                       lambda chance, i: chance + F.get(a, i) * F.aggregate(F.slice(b, F.lit(1), i), F.lit(0.0), lambda s, x: s + x))


def runs_per_inning(fact: DataFrame, game: DataFrame) -> DataFrame:
    """Per team, the chances of scoring 0, 1, 2, ... runs in an inning, from all half-innings it batted."""
    away = F.coalesce(F.col("inning_topbot") == 1, F.lit(False))
    score = F.when(away, F.col("away_score")).otherwise(F.col("home_score"))
    after = F.when(away, F.col("post_away_score")).otherwise(F.col("post_home_score"))
    halves = fact.groupBy("game_id", "inning", "inning_topbot").agg((F.max(F.greatest(score, after)) - F.min(score)).cast("int").alias("runs"))
    team = F.when(away, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("team_id")
    counts = halves.where("runs is not null").join(game, "game_id").groupBy(team, "runs").agg(F.count("*").alias("n"))
    found = counts.groupBy("team_id").agg(F.map_from_entries(F.collect_list(F.struct("runs", "n"))).alias("n"), F.max("runs").alias("most"), F.sum("n").alias("all"))
    chances = F.transform(F.sequence(F.lit(0), F.col("most")), lambda runs: F.coalesce(F.try_element_at("n", runs), F.lit(0)) / F.col("all"))
    return found.select("team_id", chances.alias("inning"))


def team_win_chances(fact: DataFrame, game: DataFrame) -> DataFrame:
    """The home team's chance to win between any two teams, if each scores in every inning as it does on the whole.

    Chances are worked out exactly from the distributions of runs: nine innings
    each, then single ones until a side is ahead. The table has a row per ordered
    pair of teams; a team is described by one small array.
    """
    innings = materialize(runs_per_inning(fact, game))
    totals = innings.withColumn("total", F.col("inning"))
    for _ in range(INNINGS - 1):
        totals = totals.withColumn("total", _sum_of(F.col("total"), F.col("inning")))
    expected = F.aggregate(F.sequence(F.lit(0), F.size("inning") - 1), F.lit(0.0), lambda s, i: s + i * F.get("inning", i)) * INNINGS
    teams = materialize(totals.withColumn("runs", expected))
    sides = [teams.select(*[F.col(c).alias(f"{side}_{c}") for c in ("team_id", "inning", "total", "runs")]) for side in ("home", "away")]
    pairs = sides[0].join(sides[1], F.col("home_team_id") != F.col("away_team_id"))
    win, lose = _ahead(F.col("home_total"), F.col("away_total")), _ahead(F.col("away_total"), F.col("home_total"))
    later_win, later_lose = _ahead(F.col("home_inning"), F.col("away_inning")), _ahead(F.col("away_inning"), F.col("home_inning"))
    rows = pairs.select("*", win.alias("win"), lose.alias("lose"), later_win.alias("later_win"), later_lose.alias("later_lose"))
    ends = F.col("later_win") + F.col("later_lose")
    chance = F.col("win") + (1 - F.col("win") - F.col("lose")) * F.col("later_win") / F.nullif(ends, F.lit(0.0))
    return rows.select("home_team_id", "away_team_id", chance.alias("home_win_chance"), "home_runs", "away_runs")
