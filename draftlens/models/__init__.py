"""Rating and prediction models trained on the participant fact table.

Spark aggregates the facts. Models that are then solved with NumPy receive only per-champion aggregates, so the solver's
input size depends on the champion roster rather than on the number of players or matches.
"""
