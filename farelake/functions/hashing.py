"""Row identifiers: content hashes for loads and surrogate keys for the warehouse."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double needs at most 340 decimal places.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def joined_text(columns: Sequence[Column | str], separator: str = "") -> Column:
    """Concatenate string columns, treating nulls as empty strings."""
    return F.concat_ws(
        separator, *(F.coalesce(column, F.lit("")) for column in columns)
    )


def row_hash(
    columns: Sequence[Column | str],
    separator: str = "",
    form: Literal["hex", "HEX", "bytes"] = "hex",
) -> Column:
    """Return the MD5 of ``joined_text`` as lowercase hex, uppercase hex or 16 bytes.

    Without a separator, distinct rows can collide: locations (12, 34) and (123, 4) hash the same.
    The loads keep that format so their ids stay compatible with existing tables;
    new keys should use ``surrogate_key_sql``.
    """
    digest = F.md5(joined_text(columns, separator))
    if form == "hex":
        return digest
    return F.upper(digest) if form == "HEX" else F.unhex(digest)


def format_plain_number(number: Column) -> Column:
    """Format a double in its shortest form without scientific notation: ``7``, ``0.5``, ``10000000``."""
    return F.call_function("format_number", number + 0.0, F.lit(_FULL_PRECISION_FORMAT))


def surrogate_key_sql(columns: Sequence[str], doubles: Collection[str] = ()) -> str:
    """Build a SQL expression for a 32-digit hex surrogate key, for use in views.

    Keys match exactly when all columns are null-safe equal. Negative zero is normalized to zero in ``doubles``.
    String values must not contain ``|`` (the separator) or equal ``~`` (the null placeholder).
    """
    normalized_exprs = (
        f"{column} + 0D" if column in doubles else column for column in columns
    )
    concat_args = ", ".join(
        f"coalesce(cast({expr} AS STRING), '~')" for expr in normalized_exprs
    )
    return f"md5(concat_ws('|', {concat_args}))"
