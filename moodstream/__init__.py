"""Clean, classify and count short social media posts in batch and streaming jobs on Apache Spark."""

from moodstream.functions.tokens import Cleaner
from moodstream.models.linear import LinearModel

__all__ = ["Cleaner", "LinearModel"]
