"""Extract tracked players from ladder pages and resolve their permanent ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    isnotnull,
    lit,
    when,
)

from draftlens.functions.ids import present, short_digest
from draftlens.settings import DEFAULTS, Settings

# Sources of a player's permanent id, in order of precedence.
ORIGINS = ("inline", "cache", "lookup")
# The tier assigned to players who are not in any tracked tier.
UNTRACKED = "UNTRACKED"


def filter_tracked_tiers(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter entries to the tracked tiers, defaulting a null `tier` to `request_tier`."""
    tracked = pages.filter(col("request_tier").isin(*settings.tiers))
    return tracked.withColumn("tier", coalesce("tier", "request_tier"))


def assemble_pages(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each tracked tier's entries from page 1 to its first partial or missing page. Later pages are stale."""
    entries = filter_tracked_tiers(pages, settings).filter("page >= 1")
    # Each entry also emits zero-count rows for page 1 and the next page, so that a missing page shows up as empty.
    counts = entries.selectExpr(
        "request_tier", "stack(3, page + 0L, 1, page + 1L, 0, 1L, 0) AS (page, entries)"
    )
    last_pages = (
        counts.groupBy("request_tier", "page")
        .agg(F.sum("entries").alias("entries"))
        .filter(col("entries") < settings.page_size)
        .groupBy("request_tier")
        .agg(F.min("page").alias("last_page"))
    )
    # Safe to broadcast: there is at most one row per configured tier.
    return (
        entries.join(broadcast(last_pages), "request_tier")
        .filter("page <= last_page")
        .select(*pages.columns)
    )


def with_player_key(entries: DataFrame) -> DataFrame:
    """Add `player_key`: the entry's summoner id, falling back to its puuid, or null if both are missing."""
    return entries.withColumn(
        "player_key", coalesce(present("summoner_id"), present("puuid"))
    )


def resolve_identities(
    entries: DataFrame,
    cache: DataFrame,
    directory: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per player key with its resolved `puuid`, that id's `origin`, a `player_tag` and its `standing`.

    The puuid is the minimum value from the first source in `ORIGINS` that has one. The three sources are unioned and
    aggregated rather than joined, so hot keys are pre-aggregated before the only shuffle. `standing` is the 1-based
    rank of the highest tracked tier that lists the player.
    """
    standing = (
        array_position(lit(list(settings.tiers)), col("request_tier"))
        .cast("int")
        .alias("standing")
    )
    candidates = with_player_key(entries).select(
        "player_key", standing, present("puuid").alias("inline")
    )
    for origin, id_mapping in (("cache", cache), ("lookup", directory)):
        source_candidates = id_mapping.select(
            col("summoner_id").alias("player_key"), present("puuid").alias(origin)
        )
        candidates = candidates.unionByName(source_candidates, allowMissingColumns=True)
    players = (
        candidates.filter("player_key IS NOT NULL")
        .groupBy("player_key")
        .agg(*(F.min(name).alias(name) for name in ("standing", *ORIGINS)))
        .filter("standing IS NOT NULL")
    )
    puuid = coalesce(*ORIGINS)
    origin = coalesce(
        *(when(isnotnull(name), name) for name in ORIGINS), lit("unresolved")
    )
    return players.select(
        "player_key",
        puuid.alias("puuid"),
        origin.alias("origin"),
        short_digest(puuid).alias("player_tag"),
        "standing",
    )


def tracked_players(identities: DataFrame) -> DataFrame:
    """Return the distinct permanent ids of the resolved players."""
    return identities.filter("puuid IS NOT NULL").select("puuid").distinct()


def get_pairs_to_cache(identities: DataFrame) -> DataFrame:
    """Return the (summoner_id, puuid) pairs that required a directory lookup and should be cached."""
    return identities.filter("origin = 'lookup'").selectExpr(
        "player_key AS summoner_id", "puuid"
    )


def player_tiers(identities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per tracked puuid with the highest `tier` that lists it."""
    best_tier = element_at(lit(list(settings.tiers)), F.min("standing"))
    return (
        identities.filter("puuid IS NOT NULL")
        .groupBy("puuid")
        .agg(best_tier.alias("tier"))
    )
