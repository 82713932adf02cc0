"""String helpers with the split semantics the word jobs use.

The word jobs split with a single-character separator, keep empty tokens between
and before separators, and drop empty tokens at the end.  Spark's ``split``
keeps trailing empties, so trailing separators are stripped first, and a
non-empty value made only of separators gives no token at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(col: Column | str, sep: str = " ") -> Column:
    """array<string> of tokens of ``col`` split at every ``sep`` character.

    ``' a  b  '`` gives ``['', 'a', '', 'b']``; ``''`` gives ``['']``; a value of
    only separators gives ``[]``.  A null input gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    esc = re.escape(sep)
    stripped = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return (F.when(c.isNull(), F.lit(None))
             .when((F.length(c) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, esc, -1)))


def tokens_with_pos(df, text_col: str, sep: str = " ", word: str = "word", pos: str = "pos"):
    """One row per token with its 0-based position; other columns are kept."""
    others = [c for c in df.columns if c != text_col]
    return df.select(*others, F.posexplode(split_tokens(text_col, sep)).alias(pos, word))


def csv_field(col: Column) -> Column:
    """Decimal text of a value, or the empty string for null (no quoting)."""
    return F.coalesce(col.cast("string"), F.lit(""))


def java_string(col: Column) -> Column:
    """Decimal or raw text of a value, or ``'null'`` as Java string concatenation prints it."""
    return F.coalesce(col.cast("string"), F.lit("null"))
