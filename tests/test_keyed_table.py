"""Tables updated part by part: new values, untouched files, and updates that change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.plans.features import REST_TRAVEL_SCHEMA, add_late_games, team_rest_travel
from pitchlake.plans.feeds import BATTER_SCHEMA, correct_batter_names
from pitchlake.sources.keyed_table import KeyedTable


def files(table):
    return set(table.read().inputFiles())


def test_names_change_only_in_parts_with_a_correction(spark, scratch):
    batters = KeyedTable(spark, scratch, BATTER_SCHEMA, ["batter_id"], parts=16)
    assert batters.read().collect() == []
    batters.put(spark.createDataFrame([(i, f"player {i}") for i in range(200)] + [(900, None)], BATTER_SCHEMA))
    before = files(batters)
    # 5 loses the name, 900 gains one, 6 stays, 7777 isn't a batter
    players = spark.createDataFrame([(5, None), (900, "Ann"), (6, "player 6"), (7777, "nobody")], "player_id int, name string")
    result = {r.batter_id: (r.batter_name, r.changed) for r in correct_batter_names(batters, players).collect()}
    assert len(result) == 201 and {i for i, (_, changed) in result.items() if changed} == {5, 900}
    assert {r.batter_id: r.batter_name for r in batters.read().collect()} == {i: name for i, (name, _) in result.items()}
    assert result[5] == (None, True) and result[900] == ("Ann", True) and result[6] == ("player 6", False)
    after = files(batters)
    assert 1 <= len({f.rpartition("/")[0] for f in after - before}) <= 2 and len(after & before) >= 10
    assert not any(r.changed for r in correct_batter_names(batters, players).collect())
    assert files(batters) == after


def test_late_games_change_their_teams_only(spark, scratch):
    day = lambda n: dt.date(2020, 4, 1) + dt.timedelta(days=n)
    rows = [(i, day(i), 1 + i % 2, 3 + i % 2) for i in range(40)] + [(100 + i, day(3 * i), 8, 7) for i in range(10)]
    games = spark.createDataFrame(rows, "game_id int, game_date date, home_team_id int, away_team_id int")
    team = spark.createDataFrame([(t, f"T{t}", t % 4) for t in range(1, 10)], "team_id int, abbrev string, time_zone int")
    is_late = F.col("game_id").isin(4, 20)
    stored = KeyedTable(spark, scratch, REST_TRAVEL_SCHEMA, ["game_id", "team_id"], ["team_id"])
    stored.put(team_rest_travel(games.where(~is_late), team))
    of_others = lambda: {r[0] for r in stored.read().where("team_id in (7, 8)").select(F.input_file_name()).distinct().collect()}
    before = of_others()
    changed = add_late_games(stored, games.where(~is_late), games.where(is_late), team).collect()
    # both teams of each late game, and the next game of each
    assert sorted((r.game_id, r.late, r.days_break, r.old_days_break) for r in changed) == sorted(
        [(4, True, 2, None), (6, False, 2, 4), (20, True, 2, None), (22, False, 2, 4)] * 2)
    assert sorted(map(tuple, stored.read().collect())) == sorted(map(tuple, team_rest_travel(games, team).collect()))
    now = files(stored)
    assert add_late_games(stored, games.where(~is_late), games.where(is_late), team).collect() == []
    assert files(stored) == now and of_others() == before
