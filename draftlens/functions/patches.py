"""Patch extraction and ordering. A patch is the major.minor prefix of a game version, such as `14.7`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct, substring_index, when

_UNKNOWN_PATCH = "0.0"
_NUMERIC_PATCH = r"^[0-9]{1,9}\.[0-9]{1,9}\z"


def patch_of(version: Column) -> Column:
    """Extract the patch from a game version: `14.7.596.9818` gives `14.7`, and null gives `0.0`."""
    return substring_index(coalesce(version, lit(_UNKNOWN_PATCH)), ".", 2)


def release_order(patch: Column) -> Column:
    """Build a (major, minor, patch) sort key that orders `14.10` after `14.9`; null unless the patch is two numbers."""
    return when(
        patch.rlike(_NUMERIC_PATCH),
        struct(
            substring_index(patch, ".", 1).try_cast("int").alias("major"),
            substring_index(patch, ".", -1).try_cast("int").alias("minor"),
            patch.alias("patch"),
        ),
    )
