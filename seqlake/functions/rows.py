"""Row selection that keeps derived columns computed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, without re-deriving the condition.

    A plain ``where`` on a column that a long projection derives is pushed below that
    projection with the whole derivation inlined, so each row is parsed once for the filter
    and again for the output. Emitting each row as a zero- or one-element array keeps the
    projection whole: the condition is read from its result.
    """
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    chosen = F.when(F.coalesce(condition, F.lit(False)), F.array(row)).otherwise(F.array())
    return df.select(F.inline(chosen)).toDF(*cols)
