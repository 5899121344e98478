"""End-to-end jobs over the pitch tables: staging checks, the star schema,
features, game feeds, weather and odds. Each function takes DataFrames and
returns a DataFrame plan; `pitchlake.jobs` wires them to stored tables."""
