"""Game-feed parsing on made-up documents: unreadable bodies, missing keys, repeated sightings."""

import datetime as dt
import json

import pytest

from pitchlake import jobs


def player(pid, height, **extra):
    body = {"id": pid, "nameFirstLast": f"P {pid}", "height": height, "weight": 200,
            "primaryPosition": {"code": "1"}, "batSide": {"code": "S"}, "pitchHand": {"description": "Left"}}
    body.update(extra)
    return body


def venue(vid, season, **field):
    return {"id": vid, "season": season, "name": f"V{vid}", "location": {"defaultCoordinates": {"latitude": 1.5, "longitude": 2.5}},
            "fieldInfo": {"left": 370, **field}}


def doc(game_pk, players, v, weather=None):
    gd = {"players": {f"ID{p['id']}": p for p in players}, "venue": v}
    if weather is not None:
        gd["weather"] = weather
    return json.dumps({"gamePk": game_pk, "gameData": gd})


def feed_frame(spark):
    t = dt.datetime(2020, 1, 1)
    # Made up for the test: feed bodies, one truncated and one with a quoted game number.
    rows = [
        (5, t, doc(5, [player(1, "6' 2\""), player(2, None)], venue(7, "2019", leftCenter=385), {"temp": "80"})),
        (5, t + dt.timedelta(hours=1), doc(5, [player(1, "5' 1\"")], venue(7, "2019"))),
        (3, t, doc(3, [player(1, "5\\' 11\""), player(4, "6' 0\"", primaryPosition={"code": "Y"})], venue(7, "2019", leftCenter=None), {})),
        (9, t, doc(9, [player(4, "6' 1\"")], venue(7, "2020"))),
        (6, t, '{"gamePk": 6, "gameData": {"players": {'),
        (8, t, '{"gamePk": "8", "gameData": {}}'),
        (11, t, doc(12, [], venue(8, "2020"))),
    ]
    return spark.createDataFrame(rows, "game_pk bigint, fetched_at timestamp_ntz, body string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_feeds_give_equal_results(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stored = jobs.store_game_feeds(spark, data_dir)
    for job in (jobs.extract_players, jobs.extract_stadiums, jobs.extract_stadium_seasons, jobs.extract_feed_weather, jobs.games_missing_feeds):
        landed, parsed = job(spark, data_dir), job(spark, data_dir, feeds_dir=stored)
        assert landed.schema.simpleString() == parsed.schema.simpleString()
        assert sorted(map(str, landed.collect())) == sorted(map(str, parsed.collect())), job.__name__
