"""Reference SQL (DuckDB dialect) stating what each plan returns, used to test the plans.

Each query's file is appended to the shared star-schema definitions, and,
for weather, odds and feed queries, to that family's shared definitions.
`{name}` in a file stands for another query's whole result.
The SQL brute-forces what the Spark plans compute at scale (for example it
ranks every park-station pair), so it is only meant for small test tables.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
PRELUDE = "star_schema_views"
FAMILIES = {
    "nearest_station_views": (
        "nearest_weather_station", "morning_first_observation", "game_weather", "game_time_weather", "game_park_wind",
    ),
    "game_time_views": ("game_time_weather", "game_park_wind"),
    "odds_views": ("odds_files_by_name", "consolidate_odds", "game_odds"),
    "feed_views": (
        "parse_game_feeds", "extract_players", "extract_stadiums", "extract_stadium_seasons",
        "extract_feed_weather", "games_missing_feeds", "game_park_wind",
    ),
    "game_results_views": ("odds_benchmark", "game_model_table"),
}
SHARED = {PRELUDE, *FAMILIES}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def query_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def reference_sql(name: str) -> str:
    """The complete reference query for `name`."""
    parts = [_read(PRELUDE)]
    for family, members in FAMILIES.items():
        if name in members:
            parts.append(_read(family))
    parts.append(_read(name))
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"({reference_sql(other[1])})", "\n".join(parts))
