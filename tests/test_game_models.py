"""Learnt and estimated results: pitch mixes, active players and chances to win."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from pitchlake import jobs
from pitchlake.plans import game_model, pitching, players


def test_months_without_games(spark):
    fact = spark.createDataFrame([(1, 7, 8), (1, 7, 9), (2, 8, 7)], "game_id int, pitcher_id int, batter_id int")
    game = spark.createDataFrame([(1, dt.date(2020, 1, 31)), (2, dt.date(2020, 6, 1))], "game_id int, game_date date")
    found = players.active_players(players.players_per_month(fact, game), months=2)
    assert [r["players"] for r in found.orderBy("month").collect()] == [3, 3, 0, 0, 0, 2]


def test_pitch_mix_foretells_the_latest_season(spark, data_root):
    folder = f"{data_root}/sf0.1"
    mix = {tuple(r)[:5]: r["chance"] for r in jobs.pitch_mix_by_count(spark, folder).collect()}
    sums = Counter()
    for cell, chance in mix.items():
        assert chance > 0
        sums[cell[:4]] += chance
    assert all(math.isclose(s, 1, abs_tol=1e-9) for s in sums.values())
    thrown = [(r["game_date"].year, r["pitcher_id"], r["balls"], r["strikes"], r["stand"], r["pitch_type"]) for r in jobs.pitch_training_set(spark, folder).select(
        "game_date", "pitcher_id", "balls", "strikes", "stand", "pitch_type").where("stand is not null and balls between 0 and 3 and strikes between 0 and 2").collect()]
    latest, types = max(t[0] for t in thrown), len({t[5] for t in thrown})
    of_type, in_all = Counter((t[1], t[5]) for t in thrown if t[0] < latest), Counter(t[1] for t in thrown if t[0] < latest)
    held_out = [t for t in thrown if t[0] == latest]
    learnt = -np.mean([math.log(mix[t[1:]]) for t in held_out])
    plain = -np.mean([math.log((of_type[t[1], t[5]] + 1) / (in_all[t[1]] + types)) for t in held_out])
    assert learnt <= 1.02 * plain


def test_pitch_mix_learns_the_count(spark):
    """Always type 1 with three balls, always type 2 without; the latest season says otherwise and is not learnt from."""
    rows = [(1, 5, 3, 0, 0, 1)] * 1000 + [(1, 5, 0, 0, 0, 2)] * 1000 + [(2, 5, 3, 0, 0, 2)] * 3000
    fact = spark.createDataFrame(rows, "game_id int, pitcher_id int, balls int, strikes int, stand int, pitch_type_id int")
    game = spark.createDataFrame([(1, dt.date(2019, 5, 1)), (2, dt.date(2020, 5, 1))], "game_id int, game_date date")
    types = spark.createDataFrame([(1, "FF"), (2, "CU")], "id int, value string")
    found = {(r["balls"], r["pitch_type"]): r["chance"] for r in pitching.pitch_mix_by_count(fact, game, types).collect()}
    assert len(found) == 4 and found[3, "FF"] > 0.9 and found[0, "CU"] > 0.9


def test_chances_to_win(spark):
    """Two teams that score in some innings, and two that never do, so that their games never end."""
    runs = {1: [0, 0, 1, 2], 2: [0, 3], 3: [0], 4: [0, 0]}
    fact = [(team, inning, 0, 5, 5.0 + r, 0, 0) for team, innings in runs.items() for inning, r in enumerate(innings, 1)]
    schema = "game_id int, inning int, inning_topbot int, home_score int, post_home_score double, away_score int, post_away_score int"
    game = spark.createDataFrame([(t, t, 9) for t in runs], "game_id int, home_team_id int, away_team_id int")
    found = {(r["home_team_id"], r["away_team_id"]): r for r in game_model.team_win_chances(spark.createDataFrame(fact, schema), game).collect()}
    assert len(found) == 12 and found[3, 4]["home_win_chance"] is None
    one = {t: np.bincount(r, minlength=4) / len(r) for t, r in runs.items()}
    nine = {t: np.array([1.0]) for t in runs}
    for t in runs:
        for _ in range(9):
            nine[t] = np.convolve(nine[t], one[t])
    ahead = lambda a, b: np.tril(np.outer(a, b), -1).sum()
    for (a, b), row in found.items():
        assert row["home_runs"] == pytest.approx(9 * np.mean(runs[a]))
        if {a, b} != {3, 4}:
            tie = 1 - ahead(nine[a], nine[b]) - ahead(nine[b], nine[a])
            later = ahead(one[a], one[b]) / (ahead(one[a], one[b]) + ahead(one[b], one[a]))
            assert row["home_win_chance"] == pytest.approx(ahead(nine[a], nine[b]) + tie * later)
            assert row["home_win_chance"] + found[b, a]["home_win_chance"] == pytest.approx(1)
