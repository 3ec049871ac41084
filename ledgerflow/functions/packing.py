"""Many text columns as one string, so that a shuffle carries and sorts rows of little more than their text.

Packed strings compare like the columns one after another, a NULL below every
text.  U+0000 ends each column and U+0001 starts a text that is not NULL; both
are escaped inside texts, which keeps the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END, _MARK = "\u0000", "\u0001"
_ESCAPED_END, _ESCAPED_MARK = "\u0001\u0001", "\u0001\u0002"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def pack(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``df`` with the string ``columns`` replaced by the one column ``name``."""
    texts = [F.coalesce(F.concat(F.lit(_MARK), _replace(_replace(F.col(c), _MARK, _ESCAPED_MARK), _END, _ESCAPED_END)),
                        F.lit("")) for c in columns]
    return df.select(*[c for c in df.columns if c not in columns], F.concat_ws(_END, *texts).alias(name))


def unpack(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``df`` with the ``columns`` that were packed into ``name``."""
    others = [c for c in df.columns if c != name]
    # Spark moves no filter below an explode, so a string is split once, however often its texts are used.
    parts = df.select(*others, F.explode(F.array(F.split(name, _END))).alias(name))
    texts = [F.get(name, F.lit(i)) for i in range(len(columns))]
    return parts.select(*others, *[
        F.when(text != "", _replace(_replace(F.substring(text, 2, 2**31 - 1), _ESCAPED_END, _END), _ESCAPED_MARK, _MARK))
        .alias(c) for text, c in zip(texts, columns)])
