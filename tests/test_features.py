"""Schedule features on a hand-built schedule, including a doubleheader and a new season."""

import datetime as dt

from pitchlake.plans import features


def test_rest_and_travel_follow_the_home_park_zone(spark):
    # Team 1 is in zone 0 and team 2 in zone 3; games 11 and 12 are a doubleheader.
    game = spark.createDataFrame([
        (10, dt.date(2022, 9, 28), 1, 2), (11, dt.date(2022, 10, 1), 2, 1),
        (12, dt.date(2022, 10, 1), 2, 1), (13, dt.date(2023, 4, 1), 1, 2),
    ], "game_id int, game_date date, home_team_id int, away_team_id int")
    team = spark.createDataFrame([(1, "AAA", 0), (2, "BBB", 3)], "team_id int, abbrev string, time_zone int")
    out = features.team_rest_travel(game, team)
    got = {(r.game_id, r.team_id): (r.days_break, r.tz_change) for r in out.collect()}
    for team_id in (1, 2):
        assert [got[(g, team_id)] for g in (10, 11, 12, 13)] == [(999, 999), (3, 3), (0, 0), (182, -3)]

    gaps = {r.game_id: r.days_since_home for r in features.home_game_gaps(game).collect()}
    assert gaps == {10: 999, 11: 999, 12: 0, 13: 185}

    log = features.home_team_game_log(game, team, "BBB").collect()
    assert [(r.seq, r.game_id, r.gap) for r in log] == [(1, 11, None), (2, 12, 0)]
    assert features.home_team_game_log(game, team, "ZZZ").count() == 0

    double = features.doubleheaders(game).collect()
    assert sorted((r.team_id, r.games, r.first_game_id) for r in double) == [(1, 2, 11), (2, 2, 11)]
