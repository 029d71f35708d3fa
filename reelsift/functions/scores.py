"""Engagement scores derived from a film's rating and vote count percentile ranks."""

from pyspark.sql import Column


def love_score(rating_pct: Column, votes_pct: Column) -> Column:
    """Multiply the rating and vote percentiles; high only for well-rated, popular films."""
    return rating_pct * votes_pct


def cult_factor(rating_pct: Column, votes_pct: Column) -> Column:
    """Return rating minus vote percentile; positive when rating ranks higher than popularity."""
    return rating_pct - votes_pct
