"""Column expressions for player and match ids."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, sha2, substring


def present(identifier: Column | str) -> Column:
    """Normalize empty ids to null. Upstream services use both for a missing id."""
    return nullif(identifier, lit(""))


def short_digest(identifier: Column | str) -> Column:
    """Return the first 8 hex digits of the id's SHA-256, to identify a player in logs without exposing the id."""
    return substring(sha2(identifier, 256), 1, 8)
