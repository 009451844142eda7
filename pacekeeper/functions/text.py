"""Build join keys from text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_LENGTH = 64


def compact_key(text: Column) -> Column:
    """Return a bounded-length join key: the text itself if short, otherwise its SHA-256 digest."""
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))
