"""Loading odds files from a folder. The teams and odds here are made up for the test."""

import datetime as dt
from pathlib import Path

from pitchlake.plans import odds


def test_files_load_by_header_name(spark, tmp_path):
    long_name = "A, " + "x" * 50_000
    files = {
        "a b.csv": f'\n \nHome Team,Away Team,Home Team Odds,Away Team Odds,Total at Close,Game Date\n"{long_name}","The ""B""",+150,-170,8.5,2020-04-01\n\n',
        "other.csv": "Game Date,Away Team,Home Team,Home Team Odds,Away Team Odds\n4/2/2020,B,A,even,1.5\n4/2/2020,B,A,even,1.5\n2020-13-01,B,,,\n",
        "header.csv": "Game Date,Home Team\n", "empty.csv": "", "notes.txt": "Game Date\n2020-01-01\n",
    }
    for name, text in files.items():
        Path(tmp_path, name).write_text(text)
    found = odds.load_odds_folder(spark, str(tmp_path), str(tmp_path / "stored"))
    second = ("other.csv", dt.date(2020, 4, 2), "A", "B", None, None, None)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a b.csv", dt.date(2020, 4, 1), long_name, 'The "B"', 150, -170, 8.5),
        second, second, ("other.csv", None, None, "B", None, None, None),
    ], key=str)


def test_odds_without_a_game_stay(spark):
    schema = "file_name string, line_no int, game_date string, home_team string, away_team string, home_team_odds string, away_team_odds string, total_at_close string"
    rows = [("f", 2, "2020-04-01", "Ays", "Bees", "+110", "-120", "9"), ("f", 3, "2020-04-01", "The Ays", "Bees", "", None, "x"),
            ("f", 4, "2020-04-02", "Ays", "Bees", "1", "2", "3"), ("f", 5, None, "Ays", None, "1", "2", "3")]
    day = dt.date(2020, 4, 1)
    game = spark.createDataFrame([(1, day, 1, 2), (2, day, 1, 2), (3, day, 2, 1)], "game_id int, game_date date, home_team_id int, away_team_id int")
    team = spark.createDataFrame([(1, "A"), (2, "B")], "team_id int, abbrev string")
    names = spark.createDataFrame([("Ays", "A"), ("Ays", "A"), ("The Ays", "A"), ("Ays", "OLD"), ("Bees", "B")], "team_name string, abbrev string")
    found = odds.game_odds(spark.createDataFrame(rows, schema), game, team, names)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("f", 2, 1, 110, -120, 9.0), ("f", 2, 2, 110, -120, 9.0), ("f", 3, 1, None, None, None), ("f", 3, 2, None, None, None),
        ("f", 4, None, 1, 2, 3.0), ("f", 5, None, 1, 2, 3.0),
    ]
