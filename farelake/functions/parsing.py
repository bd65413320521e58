"""Parse raw strings into typed values. Invalid values become null.

Spark's built-in casts accept formats that are invalid in trip files (``1e3``, ``NaN``, ``2019-1-5``),
so each cast is guarded by a regex.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that upstream sources use for missing values.
NULL_TOKENS = ("NA", "N/A", "null")

# Numbers may have surrounding spaces and a sign. The lookahead rejects values that would overflow a double.
DECIMAL_PATTERN = r"^ *+[+-]?(?!0*+[0-9]{309})(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
INTEGRAL_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.0*+|\.0++) *+\z"
TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Additional formats found in exports: scientific notation, fractional seconds and ISO 8601 timestamps.
SCIENTIFIC_NOTATION_PATTERN = r"^[+-]?[0-9]++\.?[0-9]*+[eE][+-]?[0-9]{1,3}\z"
EXPORTED_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"

# Matches the common case: a line containing only numbers, timestamps and Y/N flags.
PLAIN_LINE_PATTERN = r"^[0-9,.: YN-]{0,300}+\z"


def parse(
    text: Column, data_type: str, *, lenient: bool = False, plain: Column | None = None
) -> Column:
    """Parse a string as ``data_type``. Decimals are rounded to their scale, half away from zero.

    With ``lenient``, integers may have a decimal point (``1.0``), but ``1.5`` is still null.
    ``plain`` optionally flags rows whose source line matches ``PLAIN_LINE_PATTERN``. Numeric casts are safe
    on those characters, so one regex match per line replaces one per field.
    """
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(data_type))
    is_integer = data_type in ("int", "bigint")
    is_well_formed = text.rlike(INTEGER_PATTERN if is_integer else DECIMAL_PATTERN)
    number = F.when(
        is_well_formed if plain is None else plain | is_well_formed,
        text.try_cast(data_type),
    )
    if lenient and is_integer:
        fallback = F.when(
            text.rlike(INTEGRAL_DECIMAL_PATTERN),
            text.try_cast("decimal(20,0)").try_cast(data_type),
        )
        return F.coalesce(number, fallback)
    return number


def parse_exported(
    text: Column, data_type: str, *, plain: Column | None = None
) -> Column:
    """Apply a lenient ``parse`` that also accepts scientific notation, fractional seconds and ISO 8601."""
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        return F.when(text.rlike(EXPORTED_TIMESTAMP_PATTERN), text.try_cast(data_type))
    if data_type in ("int", "bigint"):
        number = text.try_cast("decimal(38,18)")
        value = F.when(number % 1 == 0, number.try_cast(data_type))
    else:
        value = F.when(
            F.abs(text.try_cast("double")) < float("inf"), text.try_cast(data_type)
        )
    return F.coalesce(
        parse(text, data_type, lenient=True, plain=plain),
        F.when(text.rlike(SCIENTIFIC_NOTATION_PATTERN), value),
    )


def parse_columns(
    column_types: Mapping[str, str],
    *,
    lenient: bool = False,
    plain: Column | None = None,
) -> list[Column]:
    """Apply ``parse`` to each string column in ``column_types``, preserving column names."""
    return project_without_codegen(
        {
            name: parse(F.col(name), dtype, lenient=lenient, plain=plain)
            for name, dtype in column_types.items()
        }
    )


def project_without_codegen(exprs: Mapping[str, Column]) -> list[Column]:
    """Return aliased columns for a projection of expensive expressions, bypassing whole-stage codegen.

    Whole-stage codegen would inline them into one method too large for the JVM to JIT-compile,
    halving throughput. A projection that contains a lambda is split into small methods instead.
    """
    first, *rest = exprs.values()
    wrapped_exprs = [F.transform(F.array(first), lambda x: x)[0], *rest]
    return [expr.alias(name) for name, expr in zip(exprs, wrapped_exprs)]


def null_if_missing(text: Column) -> Column:
    """Replace any of the ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))
