"""Declarative data quality tests, evaluated as Spark queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.dedup import count_by_key, find_duplicate_keys
from farelake.operators.frames import union_all

# Row-level violation entries are tagged with the expectation's index. These tags mark key and row count entries.
_KEY_ENTRY_TAG = -1
_COUNT_ENTRY_TAG = -2


@dataclass(frozen=True)
class NotNull:
    """Counts one failure per row in which the column is null."""

    column: str
    name = "not_null"

    def broken(self) -> Column:
        return F.col(self.column).isNull()

    def failures(self, is_violation: Column) -> Column:
        """Aggregate grouped entries into a failure count. ``is_violation`` selects this expectation's entries."""
        return _count_rows_where(is_violation)


@dataclass(frozen=True)
class AcceptedValues:
    """Counts one failure per distinct value not in ``values``. Nulls pass."""

    column: str
    values: tuple
    name = "accepted_values"

    def broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def failures(self, is_violation: Column) -> Column:
        return F.count_if(is_violation)


@dataclass(frozen=True)
class Unique:
    """Counts one failure per duplicated value. Nulls pass."""

    column: str
    name = "unique"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def offenders(
        self,
        df: DataFrame,
        group_by: Sequence[str] = (),
        or_where: Column | bool = False,
    ) -> DataFrame:
        """Return values that are duplicated within a ``group_by`` group or match ``or_where``, counted in ``copies``."""
        filtered = df.filter(F.col(self.column).isNotNull() | or_where)
        return find_duplicate_keys(
            filtered, [self.column, *group_by], or_where=or_where
        )


@dataclass(frozen=True)
class UniqueCombination:
    """Counts one failure per duplicated combination of values. Nulls compare equal."""

    columns: tuple[str, ...]
    name = "unique_combination"

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    def offenders(
        self,
        df: DataFrame,
        group_by: Sequence[str] = (),
        or_where: Column | bool = False,
    ) -> DataFrame:
        return find_duplicate_keys(df, [*self.columns, *group_by], or_where=or_where)


RowExpectation = NotNull | AcceptedValues
KeyExpectation = Unique | UniqueCombination
Expectation = RowExpectation | KeyExpectation


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))


def _result_struct(expectation: Expectation, failures: Column) -> Column:
    return F.struct(
        F.lit(expectation.name).alias("test_name"),
        F.lit(expectation.column).alias("column_name"),
        failures.alias("failures"),
    )


def _violates_any(expectations: Sequence[RowExpectation]) -> Column:
    return reduce(
        or_, (expectation.broken() for expectation in expectations), F.lit(False)
    )


def _build_count_entries(
    df: DataFrame,
    key_columns: Sequence[str],
    row_checks: Sequence[RowExpectation],
    count_rows: bool,
) -> DataFrame:
    """Explode each row into entries to count: one for its key, and one per expectation that it violates.

    Violation entries have a null key, so partial aggregation combines them before the shuffle. They carry
    the expectation's index as ``entry_number`` and, for ``AcceptedValues``, the unexpected value.
    With ``count_rows``, every row also gets a null-key entry for the total row count.
    """
    tag = F.col("entry_number")

    def build_value_column(index: int, check: AcceptedValues) -> Column:
        """Fill other entries with a constant instead of null, because Spark's fast hash map rejects null keys."""
        placeholder = F.lit(next(iter(check.values), None)).try_cast(
            df.schema[check.column].dataType
        )
        return (
            F.when(tag == index, F.col(check.column))
            .otherwise(placeholder)
            .alias(f"entry_value_{index}")
        )

    base_tags = [
        F.lit(tag_value)
        for tag_value, enabled in (
            (_KEY_ENTRY_TAG, key_columns),
            (_COUNT_ENTRY_TAG, count_rows),
        )
        if enabled
    ]
    if not base_tags:
        df = df.filter(_violates_any(row_checks))
    violation_tags = (
        F.when(check.broken(), index) for index, check in enumerate(row_checks)
    )
    tags = F.when(
        _violates_any(row_checks), F.array(*base_tags, *violation_tags)
    ).otherwise(F.array(*base_tags))
    entries = df.withColumn("entry_number", F.explode(tags)).filter(tag.isNotNull())
    return entries.select(
        *(
            F.when(tag == _KEY_ENTRY_TAG, F.col(column)).alias(column)
            for column in key_columns
        ),
        tag,
        *(
            build_value_column(index, check)
            for index, check in enumerate(row_checks)
            if isinstance(check, AcceptedValues)
        ),
    )


def _evaluate_single_scan(
    df: DataFrame,
    key_check: KeyExpectation | None,
    row_checks: Sequence[RowExpectation],
    count_rows: bool,
) -> DataFrame:
    """Return one row with the ``outcomes`` of the expectations and, if requested, the ``row_count``."""
    key_columns = key_check.columns if key_check else ()
    tag = F.col("entry_number")
    entries = _build_count_entries(df, key_columns, row_checks, count_rows)
    group_columns = entries.drop(*key_columns).columns
    counts = (
        key_check.offenders(entries, group_columns, tag != _KEY_ENTRY_TAG)
        if key_check
        else count_by_key(entries, group_columns)
    )
    outcomes = (
        [_result_struct(key_check, F.count_if(tag == _KEY_ENTRY_TAG))]
        if key_check
        else []
    )
    outcomes += [
        _result_struct(check, check.failures(tag == index))
        for index, check in enumerate(row_checks)
    ]
    row_count = (
        [_count_rows_where(tag == _COUNT_ENTRY_TAG).alias("row_count")]
        if count_rows
        else []
    )
    return counts.agg(F.array(*outcomes).alias("outcomes"), *row_count)


def evaluate_expectations(
    df: DataFrame, expectations: Sequence[Expectation], count_rows: bool = False
) -> DataFrame:
    """Return one row per expectation, with ``test_name``, ``column_name``, ``failures`` and ``passed``.

    All row-level expectations and one key expectation share a single scan and shuffle. Each additional key
    expectation needs its own. With ``count_rows``, the same scan adds the ``row_count`` of ``df`` to each result.
    """
    row_checks = [check for check in expectations if isinstance(check, RowExpectation)]
    *extra_key_checks, key_check = [
        check for check in expectations if isinstance(check, KeyExpectation)
    ] or [None]
    scans = [
        _evaluate_single_scan(df, check, [], count_rows) for check in extra_key_checks
    ]
    scans.append(_evaluate_single_scan(df, key_check, row_checks, count_rows))
    results = union_all(scans).select(F.inline("outcomes"), "*").drop("outcomes")
    return results.withColumn("passed", F.col("failures") == 0)


def find_null_rows(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return the rows that violate a ``NotNull`` expectation, once per failing ``column_name``."""
    not_null_checks = [check for check in expectations if isinstance(check, NotNull)]
    null_columns = F.array_compact(
        F.array(*(F.when(check.broken(), check.column) for check in not_null_checks))
    )
    return df.filter(_violates_any(not_null_checks)).select(
        F.explode(null_columns).alias("column_name"), "*"
    )


def find_unexpected_values(
    df: DataFrame, expectations: Sequence[Expectation], count_column: str
) -> DataFrame:
    """Count the rows for each ``column_name`` and ``bad_value`` that violates an ``AcceptedValues`` expectation."""
    value_checks = [
        check for check in expectations if isinstance(check, AcceptedValues)
    ]
    bad_values = (
        F.when(check.broken(), F.col(check.column).cast("string")).alias(check.column)
        for check in value_checks
    )
    violations = (
        df.filter(_violates_any(value_checks))
        .select(*bad_values)
        .unpivot([], None, "column_name", "bad_value")
    )
    return count_by_key(violations.dropna(), ["column_name", "bad_value"], count_column)


class DataTestError(Exception):
    """Raised when data violates an expectation that a job depends on."""


def require_passed(results: DataFrame) -> None:
    """Raise ``DataTestError`` if any result of ``evaluate_expectations`` is a failure."""
    if failed := results.filter(~F.col("passed")).drop("passed").collect():
        raise DataTestError("; ".join(str(result.asDict()) for result in failed))
