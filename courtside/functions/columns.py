"""Column expressions shared by the operators: seeds, matchup ids, venues, probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A well-formed seed: region letter, two digits, optional play-in marker (``W01``, ``Z16b``).
SEED_PATTERN = r"^([A-Za-z])([0-9]{2})([ab]?)$"

#: Venues a game row may carry, from the winner's side.
VENUES = ("H", "A", "N")


def seed_region(seed: Column) -> Column:
    """Region letter of a well-formed seed, else null."""
    return F.when(seed.rlike(SEED_PATTERN), F.regexp_extract(seed, SEED_PATTERN, 1))


def seed_number(seed: Column) -> Column:
    """Seed number (characters two and three) of a well-formed seed, else null."""
    return F.when(seed.rlike(SEED_PATTERN), F.regexp_extract(seed, SEED_PATTERN, 2).cast("int"))


def seed_play_in(seed: Column) -> Column:
    """Play-in marker ``a`` or ``b`` of a well-formed seed, else null."""
    marker = F.regexp_extract(seed, SEED_PATTERN, 3)
    return F.when(seed.rlike(SEED_PATTERN) & (marker != ""), marker)


def seed_leading_number(seed: Column) -> Column:
    """The first run of digits in a seed as an integer (``W16a`` gives 16), else null."""
    digits = F.regexp_extract(seed, r"([0-9]+)", 1)
    return F.when(digits != "", digits.cast("int"))


def normalize_venue(venue: Column) -> Column:
    """Trim and upper-case a venue; anything but H, A or N becomes null (neutral downstream)."""
    cleaned = F.upper(F.trim(venue))
    return F.when(cleaned.isin(*VENUES), cleaned)


def opposite_venue(venue: Column) -> Column:
    """The other side's venue: H and A swap, N stays, null stays null."""
    return F.when(venue == "H", F.lit("A")).when(venue == "A", F.lit("H")).otherwise(venue)


def matchup_id(season: Column, team_a: Column, team_b: Column) -> Column:
    """Text key ``season_teamA_teamB``; null when any part is null."""
    return F.when(
        season.isNotNull() & team_a.isNotNull() & team_b.isNotNull(),
        F.concat_ws("_", season.cast("string"), team_a.cast("string"), team_b.cast("string")),
    )


def matchup_part(matchup: Column, index: int, dtype: str) -> Column:
    """Part ``index`` (0-based) of an underscore id as an integer, null if absent or not integral."""
    parts = F.split(matchup, "_")
    part = F.when(F.size(parts) == 3, F.get(parts, index))
    return F.when(part.rlike(r"^-?[0-9]+$"), part.try_cast(dtype))


def season_region_name(code: Column, w: Column, x: Column, y: Column, z: Column) -> Column:
    """Display name of region letter ``code`` from a league-season's four region columns."""
    return (
        F.when(code == "W", w).when(code == "X", x).when(code == "Y", y).when(code == "Z", z)
    )


def clip(p: Column, eps: float) -> Column:
    """Clip a probability to ``[eps, 1 - eps]``, keeping nulls null."""
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))


def seed_gap_probability(seed_a: Column, seed_b: Column, slope: float = 0.15) -> Column:
    """Logistic baseline in the seed gap: ``1 / (1 + exp(-slope (seed_b - seed_a)))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-slope) * (seed_b - seed_a).cast("double")))


def oriented_probability(team1: Column, team2: Column, stored_p: Column) -> Column:
    """P(team1 wins) from a probability stored for (lesser id, greater id)."""
    return F.when(team1 < team2, stored_p).otherwise(F.lit(1.0) - stored_p)
