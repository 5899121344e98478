"""The star schema: code dictionaries, team, pitcher, game, batter and the pitch fact.

Staging text becomes typed tables. Only rows that pass the quarantine load;
repeated pitch keys (days loaded twice) keep one whole copy; categories are
encoded with fixed code tables and looked up in dictionaries numbered in
value order, so ids are reproducible whatever order the days arrived in.

Dictionaries and the team table are small by nature (tens of codes), but
their size comes from the data. They are therefore written to the shared
checkpoint folder first and counted, and only then hinted for broadcast when
within MAX_BROADCAST_ROWS; above it the lookups are shuffle joins. Deciding
before the fact's plan starts matters: left to adaptive execution, the fact
side would already be shuffled for a sort-merge join by the time the small
side's size was known.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.cleaning import (
    by_lambda,
    clean_double,
    clean_int,
    encode_category,
    missing_to_null,
    nan_to_null,
    parse_iso_date,
)
from pitchlake.operators import quality
from pitchlake.operators.relational import (
    any_per_key,
    append_rows,
    assign_surrogate_keys,
    bounded_broadcast,
    broadcast_within,
    first_per_key,
    materialize,
)
from pitchlake.plans.staging import passing_rows
from pitchlake.schemas import (
    CODE_DIMENSIONS,
    ENCODINGS,
    FACT_COLUMNS,
    FACT_DICTIONARIES,
    FACT_KEY,
    FACT_REQUIRED,
    FACT_SPEC,
    GAME_REQUIRED,
    RAW_KEY,
    TIME_ZONE_CODES,
)

# Largest dictionary or team table that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000
# Most repeated pitch keys (one long each) that are; with more, all rows are shuffled for the de-duplication.
MAX_REPEATED_KEYS = 4_000_000

TEAM_CODES = "team"

# The fact column read by a lambda function for the sake of all others. Jobs that need few columns hardly ever read it.
LAMBDA_COLUMN = "of_fielding_alignment"

# Write options of the stored fact: row groups without a wanted pitcher or batter are skipped.
PLAYER_FILTERS = {f"parquet.bloom.filter.enabled#{c}": "true" for c in ("pitcher_id", "batter_id")}


def build_code_dimensions(raw: DataFrame, include_teams: bool = False) -> DataFrame:
    """(dimension, id, value) for the four code dictionaries, ids 1.. in ascending value order.

    One scan unpivots the source columns; the distinct values are combined
    map-side, so only each task's distinct codes are shuffled. With
    `include_teams`, team codes seen at home or away form a fifth dimension
    named "team", numbered by the same rule as team ids. The text `NaN` is a
    missing code in the dictionaries, but may be a team's code.
    """
    sources = list(CODE_DIMENSIONS)
    if include_teams:
        sources += [(TEAM_CODES, "home_team"), (TEAM_CODES, "away_team")]
    pairs = ", ".join(f"'{dim}', `{src}`" for dim, src in sources)
    long = raw.selectExpr(f"stack({len(sources)}, {pairs}) AS (dimension, value)")
    named = (F.col("value") != "NaN") | (F.col("dimension") == TEAM_CODES)
    values = long.where(F.col("value").isNotNull() & named).distinct()
    w = Window.partitionBy("dimension").orderBy("value")
    return values.select("dimension", F.row_number().over(w).cast("int").alias("id"), "value")


def extend_code_dimension(stored: DataFrame, batch: DataFrame, source_col: str) -> DataFrame:
    """Stored (id, value) rows unchanged plus the batch's unseen codes, numbered after the largest id."""
    values = batch.select(missing_to_null(source_col).alias("value"))
    return assign_surrogate_keys(values, "value", "id", existing=stored.select("id", "value"))


def attach_time_zones(team_ids: DataFrame, team_zones: DataFrame) -> DataFrame:
    """(team_id, abbrev) plus the zone code of the abbrev's team_zones row; 0 when absent or unknown."""
    zones = team_zones.select("abbrev", encode_category("zone", TIME_ZONE_CODES, 0).alias("_zone"))
    return team_ids.join(zones, "abbrev", "left").select(
        "team_id", "abbrev", F.coalesce(F.col("_zone"), F.lit(0)).cast("int").alias("time_zone")
    )


def build_pitcher(raw: DataFrame) -> DataFrame:
    """One row per pitcher: name and hand from the pitcher's first loadable staged pitch.

    Pitches are first hash-aggregated to one row per pitcher, spelling and
    game; choosing among texts sorts, so it works on that smaller table.
    """
    rows = passing_rows(raw).select(
        clean_int("pitcher").alias("pitcher_id"),
        missing_to_null("player_name").alias("name"),
        F.when(F.col("p_throws") == "R", F.lit(0)).otherwise(F.lit(1)).alias("throws"),
        clean_int("game_pk").alias("_g"),
        pair_order(clean_int("at_bat_number"), clean_int("pitch_number")).alias("_order"),
    )
    games = rows.groupBy("pitcher_id", "name", "throws", "_g").agg(F.min("_order").alias("_order"))
    first = first_per_key(games, ["pitcher_id"], ["_g", "_order"])
    return first.select("pitcher_id", "name", "throws")


def pair_order(major: Column, minor: Column) -> Column:
    """One long that orders like the pair (major, minor) of ints: major * 2^32 + (minor + 2^31)."""
    return major.cast("long") * F.lit(1 << 32) + (minor.cast("long") + F.lit(1 << 31))


def build_game_rows(raw: DataFrame, team: DataFrame, dimensions: DataFrame) -> DataFrame:
    """One row per game from its loadable staged row with the smallest (at-bat, pitch).

    Team codes and the game type are turned into ids on every row first
    (broadcast lookups), so the per-game choice is a hash aggregate of
    fixed-width `min_by` values on one packed order key, not a sort. Copies of
    the first pitch key are copies of the same pitch, so any copy serves. Games
    whose first row lacks a team are left out; the foreign-key checks report their pitches.
    """
    rows = passing_rows(raw).select(
        clean_int("game_pk").alias("game_id"),
        parse_iso_date("game_date").alias("game_date"),
        F.col("home_team"),
        F.col("away_team"),
        missing_to_null("game_type").alias("game_type"),
        pair_order(clean_int("at_bat_number"), clean_int("pitch_number")).alias("_order"),
    )
    home = team.select(F.col("abbrev").alias("home_team"), F.col("team_id").alias("home_team_id"))
    away = team.select(F.col("abbrev").alias("away_team"), F.col("team_id").alias("away_team_id"))
    types = dimensions.where(F.col("dimension") == "game_type").select(
        F.col("value").alias("game_type"), F.col("id").alias("game_type_id")
    )
    ids = rows.join(home, "home_team", "left").join(away, "away_team", "left").join(types, "game_type", "left")
    payload = ["game_date", "home_team_id", "away_team_id", "game_type_id"]
    games = ids.groupBy("game_id").agg(*[F.min_by(c, "_order").alias(c) for c in payload])
    return games.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())


def typed_pitch_rows(raw: DataFrame) -> DataFrame:
    """Loadable staged rows parsed into fact columns, with the three dictionary texts kept aside."""
    rows = passing_rows(raw)
    exprs: list[Column] = []
    for name, src, rule in FACT_SPEC:
        if rule == "int":
            exprs.append(clean_int(src).alias(name))
        elif rule == "double":
            exprs.append(clean_double(src).alias(name))
        elif rule == "code":
            encode = partial(encode_category, mapping=ENCODINGS[name])
            exprs.append((by_lambda(src, lambda c: encode(c)) if name == LAMBDA_COLUMN else encode(src)).alias(name))
        elif rule == "dict":
            exprs.append(F.col(src).alias(f"_text_{name}"))
    return rows.select(*exprs)


def build_pitch_fact(raw: DataFrame, dimensions: DataFrame | None) -> DataFrame:
    """The 68-column pitch fact, one row per pitch key; without `dimensions`, it has no dictionary ids.

    Parsing and the dictionary lookups (broadcast when the dictionaries are
    small) run in the scan stage; the only shuffle is the de-duplication on
    the pitch key, which keeps one whole copy of each key. Every column is
    numeric by then, so the de-duplication is a hash aggregate, not a sort.
    """
    return any_per_key(_fact_rows(raw, dimensions), FACT_KEY)


def _fact_rows(raw: DataFrame, dimensions: DataFrame | None) -> DataFrame:
    """A fact row for each loadable staged row, repeated keys included."""
    rows = typed_pitch_rows(raw)
    if dimensions is None:
        return rows.select(*[c for c in FACT_COLUMNS if c not in FACT_DICTIONARIES])
    for fact_col, dim in FACT_DICTIONARIES.items():
        lookup = dimensions.where(F.col("dimension") == dim).select(
            F.col("value").alias(f"_text_{fact_col}"), F.col("id").alias(fact_col)
        )
        rows = rows.join(lookup, f"_text_{fact_col}", "left")
    return rows.select(*FACT_COLUMNS)


def build_whole_fact(raw: DataFrame, dimensions: DataFrame) -> DataFrame:
    """The rows of `build_pitch_fact`, for jobs that store all columns: only copies of repeated keys are shuffled.

    A first pass over the key columns finds the keys that occur more than once.
    Keys are compared by hash there, so the copies set aside are de-duplicated by the key itself.
    """
    keyed = raw.withColumn("_key", F.xxhash64(*[clean_int(c) for c in RAW_KEY]))
    repeated = materialize(keyed.groupBy("_key").count().where("count > 1").select("_key"))
    found = repeated.count()
    if found > MAX_REPEATED_KEYS:
        return build_pitch_fact(raw, dimensions)
    if not found:
        return _fact_rows(raw, dimensions)
    copies = materialize(keyed.join(F.broadcast(repeated), "_key", "left_semi").drop("_key"))
    single = keyed.join(F.broadcast(repeated), "_key", "left_anti").drop("_key")
    return _fact_rows(single, dimensions).unionByName(build_pitch_fact(copies, dimensions))


def build_batter(fact: DataFrame, player_names: DataFrame) -> DataFrame:
    """Distinct batters of the fact with a name from the player list (any listing of the id)."""
    batters = fact.select("batter_id").where(F.col("batter_id").isNotNull()).distinct()
    names = (
        player_names.groupBy(F.col("player_id").try_cast("int").alias("batter_id"))
        .agg(F.first("player_name", ignorenulls=False).alias("batter_name"))
    )
    return batters.join(names, "batter_id", "left").select("batter_id", "batter_name")


def hoist_game_type(game_rows: DataFrame) -> DataFrame:
    """Games with the dictionary id of their game type; the fact carries none."""
    return game_rows.select("game_id", "game_date", "home_team_id", "away_team_id", "game_type_id")


def flag_valid_games(game: DataFrame, fact: DataFrame) -> DataFrame:
    """is_valid: the game has pitches and every one has a pitch type; never NULL."""
    per_game = fact.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("pitch_type_id").isNull()).alias("_untyped")
    )
    return game.join(per_game, "game_id", "left").select(
        "game_id", F.coalesce((F.col("_n") > 0) & (F.col("_untyped") == 0), F.lit(False)).alias("is_valid")
    )


# The fact columns that the schema checks read.
CHECKED_FACT_COLUMNS = list(dict.fromkeys([*FACT_REQUIRED, *FACT_KEY, "pitcher_id", "batter_id", *FACT_DICTIONARIES]))


def star_schema_violations(
    game: DataFrame, fact: DataFrame, team: DataFrame, pitcher: DataFrame, batter: DataFrame, dims: DataFrame
) -> DataFrame:
    """NOT NULL, unique and foreign-key checks over the built star schema; a clean schema gives no rows.

    `game` carries game_type_id; `dims` is the (dimension, id, value) table.
    """
    checks = [
        quality.check_not_null(game, "game", GAME_REQUIRED),
        quality.check_not_null(fact, "pitch", FACT_REQUIRED),
        quality.check_unique(game, "game", ["game_id"]),
        quality.check_unique(team, "team", ["team_id"]),
        quality.check_unique(team, "team", ["abbrev"]),
        quality.check_unique(pitcher, "pitcher", ["pitcher_id"]),
        quality.check_unique(batter, "batter", ["batter_id"]),
        quality.check_unique(fact, "pitch", list(FACT_KEY)),
    ]
    dictionaries = dims.where(F.col("dimension").isin(*[dim for dim, _ in CODE_DIMENSIONS]))
    checks.append(quality.check_unique_per_group(dictionaries, "dimension", ["id"]))
    checks.append(quality.check_unique_per_group(dictionaries, "dimension", ["value"]))
    fact_references = [("game_id", game, "game_id"), ("pitcher_id", pitcher, "pitcher_id"), ("batter_id", batter, "batter_id")]
    fact_references += [(col, dims.where(F.col("dimension") == dim), "id") for col, dim in FACT_DICTIONARIES.items()]
    checks.append(quality.check_foreign_keys(fact, "pitch", fact_references))
    checks.append(quality.check_foreign_keys(game, "game", [
        ("home_team_id", team, "team_id"),
        ("away_team_id", team, "team_id"),
        ("game_type_id", dims.where(F.col("dimension") == "game_type"), "id"),
    ]))
    return quality.union_checks(fact.sparkSession, checks)


class Warehouse:
    """Builds the star schema from staging once per job and shares its parts.

    Dictionaries and teams are materialised and size-checked (see the module
    notes); the fact, games and pitchers stay lazy plans, so each query
    prunes the columns it needs.
    """

    def __init__(self, raw: DataFrame, team_zones: DataFrame | None = None, player_names: DataFrame | None = None):
        self.raw = raw
        self.team_zones = team_zones
        self.player_names = player_names

    @cached_property
    def _codes(self) -> tuple[DataFrame, bool]:
        """All code dictionaries plus team codes, materialised once; and whether it may be broadcast."""
        codes = materialize(build_code_dimensions(self.raw, include_teams=True))
        return codes, codes.count() <= MAX_BROADCAST_ROWS

    def _small(self, df: DataFrame) -> DataFrame:
        """Broadcast-hint a table derived from the codes when the codes passed the size check."""
        return F.broadcast(df) if self._codes[1] else df

    @cached_property
    def dimensions(self) -> DataFrame:
        """(dimension, id, value) of the dictionaries (and team codes, dimension "team")."""
        return self._small(self._codes[0])

    def dictionary(self, name: str) -> DataFrame:
        return self._small(self._codes[0].where(F.col("dimension") == name).select("id", "value"))

    @cached_property
    def team_ids(self) -> DataFrame:
        """Team ids and codes only; needs no time zones."""
        codes = self._codes[0].where(F.col("dimension") == TEAM_CODES)
        return self._small(codes.select(F.col("id").alias("team_id"), F.col("value").alias("abbrev")))

    @cached_property
    def team(self) -> DataFrame:
        if self.team_zones is None:
            raise ValueError("the team table needs the team_zones table")
        # One row per team code (zone codes are unique), so it is as small as team_ids.
        return self._small(attach_time_zones(self.team_ids, self.team_zones))

    @cached_property
    def pitcher(self) -> DataFrame:
        return build_pitcher(self.raw)

    @cached_property
    def game_rows(self) -> DataFrame:
        return build_game_rows(self.raw, self.team_ids, self.dimensions)

    @cached_property
    def game(self) -> DataFrame:
        return self.game_rows.select("game_id", "game_date", "home_team_id", "away_team_id")

    @cached_property
    def game_typed(self) -> DataFrame:
        return hoist_game_type(self.game_rows)

    @cached_property
    def fact(self) -> DataFrame:
        return build_pitch_fact(self.raw, self.dimensions)

    @cached_property
    def whole_fact(self) -> DataFrame:
        """The fact for jobs that store all its columns."""
        return build_whole_fact(self.raw, self.dimensions)

    @cached_property
    def dated_fact(self) -> DataFrame:
        """The whole fact with the date and season of each pitch's game."""
        dates = bounded_broadcast(self.game.select("game_id", "game_date"), MAX_BROADCAST_ROWS)
        return self.whole_fact.join(dates, "game_id").withColumn("season", F.year("game_date"))

    @cached_property
    def fact_without_codes(self) -> DataFrame:
        """The fact for questions that need no dictionary id, so no dictionary is built."""
        return build_pitch_fact(self.raw, None)

    @cached_property
    def batter(self) -> DataFrame:
        if self.player_names is None:
            raise ValueError("the batter table needs the player_names table")
        return build_batter(self.fact_without_codes, self.player_names)


def unseen_pitches(batch: DataFrame, dimensions: DataFrame, stored: DataFrame, games: DataFrame) -> DataFrame:
    """Fact rows of a staging batch whose pitch key is not stored; `games` holds the batch's game ids.

    Only pitches of games that have stored pitches are compared with them. Those of all other games need no join.
    """
    known = materialize(stored.select("game_id").distinct().join(games.select("game_id"), "game_id", "left_semi"))
    if known.isEmpty():
        return build_whole_fact(batch, dimensions)
    known = broadcast_within(known, MAX_BROADCAST_ROWS)
    of_game = batch.withColumn("game_id", clean_int("game_pk"))
    loaded_again = build_pitch_fact(of_game.join(known, "game_id", "left_semi").drop("game_id"), dimensions)
    stored_keys = stored.select(*FACT_KEY).join(known, "game_id", "left_semi")
    unseen = loaded_again.join(stored_keys, list(FACT_KEY), "left_anti").select(*FACT_COLUMNS)
    return build_whole_fact(of_game.join(known, "game_id", "left_anti").drop("game_id"), dimensions).unionByName(unseen)


def merge_pitch_fact(spark: SparkSession, folder: str, batch_raw: DataFrame, dimensions: DataFrame) -> int:
    """Append the batch's pitches whose key isn't stored to the fact at `folder`, and return how many they are.

    Stored files are only read. The batch is built with the same dictionaries; merging it twice adds nothing.
    """
    stored = spark.read.parquet(folder)
    games = bounded_broadcast(passing_rows(batch_raw).select(clean_int("game_pk").alias("game_id")).distinct(), MAX_BROADCAST_ROWS)
    return append_rows(folder, unseen_pitches(batch_raw, dimensions, stored, games), **PLAYER_FILTERS)


# Measures once read from staging without the missing-value guard.
NAN_PATCHED_MEASURES = ("release_spin_rate", "spin_axis", "release_extension")


def repair_nan_measures(fact: DataFrame, columns=NAN_PATCHED_MEASURES) -> DataFrame:
    """The same rows with floating NaN in the given measures set to NULL; row count unchanged."""
    return fact.withColumns({c: nan_to_null(c) for c in columns})


def write_star_schema(ws: Warehouse, out_dir: str) -> DataFrame:
    """Write dictionaries, team, pitcher, the fact, batter and game (with is_valid and game_type_id).

    Each table goes to `out_dir/<table>`, which must not exist yet; batter and game validity are built
    from the written fact, and the key and foreign-key checks then run over
    the written tables. Returns (table_name, rows) per table, with any
    violations found (check_name, column_name, violations) beside it.
    """
    spark = ws.raw.sparkSession
    written: dict[str, str] = {}

    def put(name: str, df: DataFrame, **options: str) -> None:
        df.write.options(**options).parquet(f"{out_dir}/{name}")
        written[name] = f"{out_dir}/{name}"

    for dim, _ in CODE_DIMENSIONS:
        label = "code" if dim == "pitch_type" else "description"
        put(dim, ws.dictionary(dim).select(F.col("id").alias(f"{dim}_id"), F.col("value").alias(label)))
    put("team", ws.team)
    put("pitcher", ws.pitcher)
    # Sorted within each file by the pitch key, so row-group statistics let a
    # game or at-bat lookup skip most of the fact; no extra shuffle is added.
    # A player's pitches lie in many places, where Bloom filters help instead.
    put("pitch", ws.whole_fact.sortWithinPartitions(*FACT_KEY), **PLAYER_FILTERS)
    fact = spark.read.parquet(written["pitch"])
    put("batter", build_batter(fact, ws.player_names))
    # Stored first, since games are read from staging and used twice.
    games = materialize(ws.game_typed)
    valid = flag_valid_games(games, fact)
    put("game", games.join(valid, "game_id", "left").select(
        "game_id", "game_date", "home_team_id", "away_team_id", "is_valid", "game_type_id"
    ))
    violations = star_schema_violations(
        spark.read.parquet(written["game"]), fact, spark.read.parquet(written["team"]),
        spark.read.parquet(written["pitcher"]), spark.read.parquet(written["batter"]), ws.dimensions,
    )
    summary = None
    for n, p in written.items():
        part = spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary.join(violations, "table_name", "left").select(
        "table_name", "rows", "check_name", "column_name", "violations"
    )
