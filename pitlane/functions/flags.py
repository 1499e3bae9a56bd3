"""Outcome flags of a session result; a NULL input gives a NULL flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outcome_flags(df: DataFrame, position: str = "position",
                  points: str = "points") -> DataFrame:
    """Add ``is_win``, ``is_podium`` and ``has_points``."""
    pos = F.col(position)
    return df.withColumns({
        "is_win": pos == 1,
        "is_podium": pos.between(1, 3),
        "has_points": F.col(points) > 0,
    })
