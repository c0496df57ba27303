"""Split string columns into arrays."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName


def split_literal(text: ColumnOrName, separator: str = " ") -> Column:
    """Split on a literal separator. Empty tokens are kept, so rejoining restores the input."""
    return F.split(text, re.escape(separator))


def split_distinct(text: ColumnOrName, separator: str) -> Column:
    """Return the distinct non-empty tokens of a delimited string, such as ``Drama|Crime|``."""
    return F.array_distinct(F.array_remove(split_literal(text, separator), ""))
