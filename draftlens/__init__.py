"""Champion statistics from ranked match data, built on Spark DataFrames."""

from draftlens.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
