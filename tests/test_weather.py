"""Morning readings and station coverage on hand-built rows."""

import datetime as dt

import pytest

from pitchlake.plans import weather

MEASURES = "temp double, dwpt double, rhum double, prcp double, snow double, wdir double, wspd double, wpgt double, pres double, tsun double, coco double"


def reading(station, ts, temp):
    return (station, ts, temp) + (1.0,) * 10


def test_morning_window_edges(spark):
    d = dt.datetime(2020, 5, 1)
    hours = spark.createDataFrame([
        reading("a", d, 10.0), reading("a", d.replace(hour=1), 11.0),
        reading("b", d.replace(hour=12), float("nan")), reading("b", d.replace(hour=12), float("nan")),
        reading("c", d.replace(hour=13), 13.0),
    ], f"station_id string, obs_time timestamp_ntz, {MEASURES}")
    got = {(r.station_id, r.obs_time.hour, r.temp) for r in weather.morning_first_observation(hours).collect()}
    assert got == {("a", 0, 10.0), ("b", 12, None)}


def test_coverage_is_strict(spark):
    stations = spark.createDataFrame([
        ("on_start", dt.date(2008, 1, 1), dt.date(2025, 1, 1)),
        ("covered", dt.date(2007, 12, 31), dt.date(2024, 1, 2)),
        ("no_dates", None, None),
    ], "station_id string, hourly_start date, hourly_end date")
    assert [r.station_id for r in weather.covered_stations(stations).collect()] == ["covered"]


def test_only_the_ten_nearest_are_tried(spark):
    sites = spark.createDataFrame([("Park", "Team", "AAA", 40.0, -100.0)], "venue string, team string, abbrev string, lat double, long double")
    rows = []
    for i in range(11):
        start = dt.date(2000, 1, 1) if i == 10 else dt.date(2015, 1, 1)
        rows.append((f"s{i:02d}", 40.0 + 0.01 * (i + 1), -100.0, start, dt.date(2025, 1, 1)))
    stations = spark.createDataFrame(rows, "station_id string, latitude double, longitude double, hourly_start date, hourly_end date")
    team = spark.createDataFrame([(1, "AAA"), (2, "BBB")], "team_id int, abbrev string")
    got = [(r.team_id, r.station_id) for r in weather.nearest_weather_station(team, sites, stations).collect()]
    assert got == [(1, None)]


def test_weather_from_the_start_of_the_game(spark):
    """The first reading from the start to twelve hours later, also past midnight; repeats count once."""
    at = dt.datetime
    day = dt.date(2020, 5, 1)
    game = spark.createDataFrame([(g, day, 2 if g == 5 else 1, 2) for g in range(1, 7)], "game_id int, game_date date, home_team_id int, away_team_id int")
    starts = [(1, at(2020, 5, 1, 19, 10)), (2, at(2020, 5, 1, 13)), (3, at(2020, 5, 1, 22, 30)), (4, None), (5, at(2020, 5, 1, 13)), (7, at(2020, 5, 1, 13))]
    readings = [at(2020, 5, 1, 13), at(2020, 5, 1, 19), at(2020, 5, 1, 20), at(2020, 5, 1, 20), at(2020, 5, 2, 10, 30), at(2020, 5, 2, 11)]
    hours = spark.createDataFrame([("s", t, float("nan"), *[float(t.hour)] * 10) for t in readings], f"station_id string, obs_time timestamp_ntz, {MEASURES}")
    stations = spark.createDataFrame([(1, "s"), (2, None)], "team_id int, station_id string")
    found = weather.game_time_weather(game, stations, hours, spark.createDataFrame(starts, "game_pk long, start_time timestamp_ntz"))
    got = {r["game_id"]: (r["obs_time"], r["temp"], r["pres"]) for r in found.collect()}
    none = (None, None, None)
    assert got == {1: (at(2020, 5, 1, 20), None, 20.0), 2: (at(2020, 5, 1, 13), None, 13.0), 3: (at(2020, 5, 2, 10, 30), None, 10.0), 4: none, 5: none, 6: none}


def test_wind_relative_to_the_park(spark):
    games = spark.createDataFrame([(1, 180.0, 10.0), (2, 270.0, 10.0), (3, None, 10.0)], "game_id int, wdir double, wspd double")
    venues = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "game_id long, venue_id int")
    found = weather.game_park_wind(games, venues, spark.createDataFrame([(7, 0.0)], "stadium_id int, azimuth double"))
    got = {r["game_id"]: (r["wind_out"], r["wind_across"]) for r in found.collect()}
    assert got[1] == pytest.approx((10, 0)) and got[2] == pytest.approx((0, 10)) and got[3] == (None, None)
