"""Column expressions shared by the operators."""

from tagpulse.functions.tags import tag_array, tag_count
from tagpulse.functions.timecols import epoch_seconds, from_epoch_seconds

__all__ = ["tag_array", "tag_count", "epoch_seconds", "from_epoch_seconds"]
