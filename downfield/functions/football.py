"""Play-level predicates and flags of the football model.

They are defined once here and used by the fact table and every aggregate,
so a change of definition reaches all of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_two_point() -> Column:
    """True unless the play is a two-point try; a NULL try flag counts as 0."""
    return F.coalesce(F.col("two_point_attempt"), F.lit(0)) == 0


def is_scrimmage() -> Column:
    """A pass or run that counted and was not a two-point try (may be NULL-free)."""
    return F.col("play_type").isin("pass", "run") & not_two_point()


def scrimmage_flag() -> Column:
    """``is_scrimmage_play``: 1 for a scrimmage play, else 0, never NULL."""
    return F.when(is_scrimmage(), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def explosive_flag() -> Column:
    """``is_explosive``: 20+ yards on a dropback or 10+ on a designed run.

    Only plays known to be no scrimmage plays are ruled out; an unknown
    ``play_type`` still counts. The yards needed follow from ``pass`` and ``rush``
    alone.
    """
    known_not_scrimmage = F.coalesce(~is_scrimmage(), F.lit(False))
    gain = (
        ((F.col("pass") == 1) & (F.col("yards_gained") >= 20))
        | ((F.col("rush") == 1) & (F.col("yards_gained") >= 10))
    )
    return (
        F.when(known_not_scrimmage, F.lit(0))
        .when(gain, F.lit(1))
        .otherwise(F.lit(0))
        .cast("tinyint")
    )


def passer_play() -> Column:
    """Plays credited to the passer: passes (sacks included) and spikes."""
    return (
        F.col("play_type").isin("pass", "qb_spike")
        & not_two_point()
        & F.col("passer_player_id").isNotNull()
    )


def rusher_play() -> Column:
    """Plays credited to the rusher: runs (scrambles included) and kneels."""
    return (
        F.col("play_type").isin("run", "qb_kneel")
        & not_two_point()
        & F.col("rusher_player_id").isNotNull()
    )


def target_play() -> Column:
    """Plays credited to the intended receiver: passes that were not sacks.

    A NULL ``sack`` is not a target.
    """
    return (
        (F.col("play_type") == "pass")
        & not_two_point()
        & (F.col("sack") == 0)
        & F.col("receiver_player_id").isNotNull()
    )


def completion_play() -> Column:
    """Completed passes that were not two-point tries, with a passer."""
    return (
        (F.col("play_type") == "pass")
        & (F.col("complete_pass") == 1)
        & not_two_point()
        & F.col("passer_player_id").isNotNull()
    )
