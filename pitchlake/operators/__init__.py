"""Generic DataFrame operators: relational, window, quality and spatial.

They take column names as arguments, so the same operator serves the pitch
fact, the game table and any other table with the same shape.
"""
