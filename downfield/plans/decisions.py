"""Fourth downs: what each choice was worth by earlier seasons, against what the team chose."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHOICES = ["go", "punt", "field_goal"]

# Yards to go and to the goal line are learned on a grid of whole yards from 0 to this.
YARDS = 100

# Weight, in plays, of having no effect of distance at all, and of the straight line
# against what nearby situations gave.
SLOPE_PRIOR = 5.0
NEARBY_PRIOR = 200.0

# Standard deviations of "nearby", in yards to go and yards to the goal line.
NEARBY = (1.5, 6.0)


def _expected(cells: pd.DataFrame) -> pd.DataFrame:
    """A choice's expected EPA for every situation of the grid, from its plays summed per situation.

    A straight line in both distances, corrected by what plays in nearby situations
    gave beyond it; where a choice was hardly ever made the line alone remains.
    """
    choice = cells["choice"].iloc[0]
    at = cells[["togo", "yardline"]].to_numpy(int)
    plays, epa = cells["plays"].to_numpy(float), cells["epa"].to_numpy(float)
    middle = plays @ at / plays.sum()
    spread = np.sqrt(plays @ (at - middle) ** 2 / plays.sum())
    spread[spread == 0] = 1.0
    place = (at - middle) / spread
    mean = epa.sum() / plays.sum()
    slopes = np.linalg.solve(
        place.T @ (place * plays[:, None]) + SLOPE_PRIOR * np.eye(2), place.T @ (epa - mean * plays)
    )
    rows = YARDS + 1 if choice != "field_goal" else 1
    grid = np.stack(np.meshgrid(np.arange(rows), np.arange(YARDS + 1), indexing="ij"), axis=-1)
    line = mean + (grid - middle) / spread @ slopes

    count, beyond = np.zeros(line.shape), np.zeros(line.shape)
    count[at[:, 0], at[:, 1]] = plays
    beyond[at[:, 0], at[:, 1]] = epa - plays * line[at[:, 0], at[:, 1]]
    near = [
        np.exp(-0.5 * ((np.arange(n)[:, None] - np.arange(n)) / width) ** 2)
        for n, width in zip(line.shape, NEARBY, strict=True)
    ]
    value = line + near[0] @ beyond @ near[1] / (near[0] @ count @ near[1] + NEARBY_PRIOR)
    return pd.DataFrame({
        "choice": choice, "togo": grid[..., 0].ravel(), "yardline": grid[..., 1].ravel(), "value": value.ravel()
    })


def fourth_down_decisions(fact_play: DataFrame, season: int) -> DataFrame:
    """Each fourth down of ``season``: the EPA to expect of going for it, punting and kicking.

    All three are learned from earlier seasons only: going and punting by both
    distances on fourth downs, kicking by the distance to the goal line on any down.
    A choice never made before is NULL. Plays are summed per situation on the grid,
    so a choice is fitted from about ten thousand sums at most, whatever the number of plays.
    """
    choice = (
        F.when(F.col("play_type").isin("run", "pass"), "go")
        .when(F.col("play_type").isin("punt", "field_goal"), F.col("play_type"))
    )

    def yards(name: str):
        return F.greatest(F.lit(0), F.least(F.lit(YARDS), F.col(name).cast("int")))

    plays = fact_play.withColumns({"choice": choice, "togo": yards("ydstogo"), "yardline": yards("yardline_100")})
    kick = F.col("choice") == "field_goal"
    known = F.col("yardline_100").isNotNull() & (kick | ((F.col("down") == 4) & F.col("ydstogo").isNotNull()))
    cells = (
        plays.where((F.col("season") < season) & (F.abs("epa") < float("inf")) & F.col("choice").isNotNull() & known)
        .withColumn("togo", F.when(kick, 0).otherwise(F.col("togo")))
        .groupBy("choice", "togo", "yardline")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("epa").alias("epa"))
    )
    learned = cells.groupBy("choice").applyInPandas(_expected, "choice string, togo int, yardline int, value double")
    learned = learned.checkpoint(eager=True)

    judged = plays.where(
        (F.col("season") == season) & (F.col("down") == 4) & F.col("choice").isNotNull()
        & F.col("ydstogo").isNotNull() & F.col("yardline_100").isNotNull()
    )

    def with_value(rows: DataFrame, name: str) -> DataFrame:
        keys = ["yardline"] if name == "field_goal" else ["togo", "yardline"]
        values = learned.where(F.col("choice") == name).select(*keys, F.col("value").alias(f"epa_{name}"))
        return rows.join(F.broadcast(values), keys, "left")  # one row per situation of the grid

    judged = reduce(with_value, CHOICES, judged)
    best = F.greatest(*[F.col(f"epa_{c}") for c in CHOICES])
    of_choice = F.coalesce(*[F.when(F.col("choice") == c, F.col(f"epa_{c}")) for c in CHOICES])
    return judged.select(
        "game_id", "play_id", F.col("posteam_team_id").alias("team_id"),
        F.col("ydstogo").cast("int").alias("ydstogo"), F.col("yardline_100").cast("int").alias("yardline_100"),
        "choice", *[f"epa_{c}" for c in CHOICES],
        F.coalesce(*[F.when(F.col(f"epa_{c}") == best, c) for c in CHOICES]).alias("best_choice"),
        (best - of_choice).alias("epa_lost"),
    )
