"""Match outcomes and league points derived from scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.defaults import AWAY_WIN, DRAW, HOME_WIN


def outcome_label(
    home: Column,
    away: Column,
    labels: tuple[str, str, str] = (HOME_WIN, DRAW, AWAY_WIN),
) -> Column:
    """Label a score as a home win, a draw or an away win. A null score counts as a draw."""
    home_win, draw, away_win = labels
    return F.when(home > away, home_win).when(away > home, away_win).otherwise(draw)


def league_points(scored: Column, conceded: Column) -> Column:
    """Return 3 points for a win, 1 for a draw and 0 for a loss."""
    return F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)
