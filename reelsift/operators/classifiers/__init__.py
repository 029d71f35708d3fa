"""Five classifiers with a common interface for cross-validation and model comparison."""

__all__ = []
