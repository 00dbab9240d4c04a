"""Spark pipelines for athlete features, medal models and betting odds, from a lake or a stream."""

__version__ = "0.1.0"
