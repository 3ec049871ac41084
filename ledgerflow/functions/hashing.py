"""Checksums, evidence hashes and HMAC signatures as native Spark expressions.

SHA-256 is Spark's ``sha2``; HMAC-SHA256 is composed from two ``sha2`` calls
over the key pads (RFC 2104), so signing and verifying whole certificate
tables runs in the JVM without a Python UDF.  The pads are literals of the
plan: treat a plan that signs as secret as the key itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.parse import col_or

# Separator between hashed fields (ASCII unit separator) and the stand-in
# written for a NULL field (the NUL character), so NULL and '' hash apart.
UNIT_SEPARATOR = "\u001f"
NULL_MARK = "\u0000"

_BLOCK = 64  # SHA-256 block size in bytes


def content_hash(cols: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 of the fields joined by U+001F, NULL written as U+0000."""
    parts = [F.coalesce(col_or(c).cast("string"), F.lit(NULL_MARK)) for c in cols]
    return F.sha2(F.concat_ws(UNIT_SEPARATOR, *parts), 256)


def hmac_sha256_hex(message: Column, key: bytes) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``message`` under ``key``."""
    if isinstance(key, str):
        key = key.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)


def json_double(c: str | Column) -> Column:
    """A double as JSON text the way Python writes it: 100.0, 98.7, 0.9333.

    Java's shortest round-trip text equals Python's ``repr`` for plain
    magnitudes (1e-4 <= |x| < 1e16); scores and rates always fall there.
    """
    return col_or(c).cast("double").cast("string")


def json_string(c: str | Column) -> Column:
    """A JSON string literal of an identifier-like text (backslash and quote escaped)."""
    s = F.replace(F.replace(col_or(c), F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), s, F.lit('"'))


def sorted_json(pairs: Sequence[tuple[str, Column]]) -> Column:
    """JSON object text with keys sorted, ', ' and ': ' separators (Python ``json.dumps`` style).

    Values must already be JSON text (see ``json_double`` / ``json_string``).
    """
    items = []
    for i, (k, v) in enumerate(sorted(pairs, key=lambda kv: kv[0])):
        items.append(F.lit(("" if i == 0 else ", ") + '"' + k + '": '))
        items.append(v)
    return F.concat(F.lit("{"), *items, F.lit("}"))
