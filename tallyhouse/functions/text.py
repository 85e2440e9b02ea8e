"""String column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrimmed_length(text: Column) -> Column:
    """Return the length in code points excluding trailing spaces, which is how column length limits are measured."""
    return F.length(F.rtrim(text))


def initial_upper(text: Column) -> Column:
    """Return the first character in upper case, or an empty string for empty text."""
    return F.upper(F.substring(text, 1, 1))
