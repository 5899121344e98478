"""Structured Streaming jobs: landing-file ingest, the pitch fact, outcome
counts and the player table, each restartable from its checkpoint."""
