"""pitchlake: a Spark-native pipeline for pitch-by-pitch baseball data.

Daily pitch files land as text, are cleaned into a checked star schema, and
are enriched with players and venues from game feeds, weather from nearby
stations, and betting odds. Every job is a DataFrame plan over Parquet tables,
so Catalyst and adaptive execution choose how to run it on a cluster.
"""

__version__ = "0.1.0"
