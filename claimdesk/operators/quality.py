"""Data quality checks. All checks on a table are evaluated together in a single pass."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
)

from claimdesk.functions.numbers import (
    as_column,
    floor_divide,
    clip_lower,
    bit_mask,
    sum_or_zero,
)
from claimdesk.operators.instants import build_minute_bitmaps

log = logging.getLogger(__name__)

PASSED = "passed"
NOTED = "noted"
REPAIRED = "repaired"
FAILED = "failed"
_LOG_LEVELS = {
    PASSED: logging.INFO,
    NOTED: logging.WARNING,
    REPAIRED: logging.WARNING,
    FAILED: logging.ERROR,
}
_IDS_PER_BUCKET = 64


@dataclass(frozen=True)
class Check:
    """A numeric aggregate, the predicate it must satisfy, and the status to report if it doesn't."""

    name: str
    measure: Column
    accepts: Callable[[Column], Column]
    otherwise: str = FAILED

    def outcome(self, observed: Column) -> list[Column]:
        """Build the ``check_name``, ``observed`` and ``status`` columns for an observed value."""
        status = when(self.accepts(observed), PASSED).otherwise(self.otherwise)
        return [
            lit(self.name).alias("check_name"),
            observed.alias("observed"),
            status.alias("status"),
        ]


@dataclass(frozen=True)
class Outcome:
    """The result of one check on one table."""

    table_name: str
    check_name: str
    observed: int | float | None
    status: str

    def __str__(self) -> str:
        observed = "no value" if self.observed is None else self.observed
        return f"table {self.table_name}: check {self.check_name} {self.status} (observed {observed})"


class QualityError(ValueError):
    """Raised when at least one check fails. The message lists each failed check and its table."""

    def __init__(self, failures: Sequence[Outcome]):
        super().__init__("; ".join(map(str, failures)))
        self.failures = list(failures)


def non_empty(may_be_empty: bool = False) -> Check:
    """Check that there is at least one row; only warn if ``may_be_empty`` is set. Reports the row count."""
    return Check(
        "non_empty",
        count("*"),
        lambda n_rows: n_rows > 0,
        NOTED if may_be_empty else FAILED,
    )


def row_count(expected: int) -> Check:
    """Check that the row count equals ``expected``, e.g. after a rewrite that must not drop or add rows."""
    return Check("row_count", count("*"), lambda n_rows: n_rows == expected)


def unique_key(*key: str) -> Check:
    """Check that the key is unique, treating nulls as equal. Reports the number of duplicates."""
    return Check(
        "unique_key",
        count("*") - count_distinct_keys(*key),
        lambda n_duplicates: n_duplicates == 0,
    )


def not_null(column: str) -> Check:
    """Check that the column has no nulls. Reports the null count."""
    return Check("not_null", count("*") - count(column), lambda n_nulls: n_nulls == 0)


def minimum(column: Column | str, above: float) -> Check:
    """Check that all values are strictly above a bound. Reports the minimum; fails if there are no values."""
    return Check("min", F.min(column), lambda min_value: min_value > above)


def maximum(column: Column | str, below: float) -> Check:
    """Check that all values are strictly below a bound. Reports the maximum; fails if there are no values."""
    return Check("max", F.max(column), lambda max_value: max_value < below)


def ordered_range(low: str, high: str) -> Check:
    """Check that ``low`` never exceeds ``high``. Reports how many rows ``repair_range`` changes; never fails."""
    return Check(
        "range",
        count_if(is_reversed(low, high)),
        lambda n_reversed: n_reversed == 0,
        otherwise=REPAIRED,
    )


def count_distinct_keys(*key: str) -> Column:
    """Return an aggregate expression that counts distinct keys, treating null as a regular value."""
    if len(key) > 1:
        return count_distinct(struct(*key))
    # A plain column shuffles faster than a struct, but count_distinct ignores its nulls.
    return count_distinct(key[0]) + least(count("*") - count(key[0]), lit(1))


def id_buckets(df: DataFrame, key: str) -> DataFrame:
    """Aggregate integer ids into buckets of 64 consecutive values, for ``id_checks``.

    Each task encodes a bucket's ids as a 64-bit bitmap, so only partial aggregates are shuffled. Wider bitmaps
    would force each task to sort all its rows. Each bucket has a row count (``rows``), a distinct id count
    (``ids``, with null counted as one id), and its ``lowest`` and ``highest`` id.
    """
    n_distinct = bit_count(bit_or(bit_mask(pmod(key, _IDS_PER_BUCKET))))
    return df.groupBy(floor_divide(key, _IDS_PER_BUCKET)).agg(
        count("*").alias("rows"),
        greatest(n_distinct, lit(1)).alias("ids"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
    )


def timestamp_buckets(df: DataFrame, key: str) -> DataFrame:
    """Count ``rows`` and distinct timestamps (``ids``) per minute, for ``id_checks``. Null counts as one value."""
    return build_minute_bitmaps(df, key).select(
        "rows", bit_count("seconds").alias("ids")
    )


def unique_ids() -> Check:
    """Return the ``unique_key`` check for the output of ``id_buckets`` or ``timestamp_buckets``."""
    return replace(unique_key("ids"), measure=sum_or_zero("rows") - sum_or_zero("ids"))


def id_checks(may_be_empty: bool = False) -> list[Check]:
    """Return the ``non_empty`` and ``unique_key`` checks for the output of ``id_buckets`` or ``timestamp_buckets``."""
    return [replace(non_empty(may_be_empty), measure=sum_or_zero("rows")), unique_ids()]


def is_reversed(low: Column | str, high: Column | str) -> Column:
    """Return whether ``low`` exceeds ``high``, or false if either is null. NaN is greater than any number."""
    return coalesce(as_column(low) > as_column(high), lit(False))


def repair_range(df: DataFrame, low: str, high: str) -> DataFrame:
    """Set ``high`` to ``low`` where the bounds are reversed. Nulls are preserved."""
    return df.withColumn(high, clip_lower(high, low))


def build_check_report(
    df: DataFrame, table_name: str, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Build a lazy report with the fields of ``Outcome`` and one row per check (and per ``by`` group)."""
    metrics = df.groupBy(*by).agg(
        array(*(check.measure for check in checks)).alias("measures")
    )
    outcomes = [
        struct(*check.outcome(get("measures", i))) for i, check in enumerate(checks)
    ]
    return metrics.select(
        *by, lit(table_name).alias("table_name"), inline(array(*outcomes))
    )


def log_outcome(outcome: Outcome) -> None:
    """Log an outcome at the log level for its status."""
    log.log(_LOG_LEVELS[outcome.status], "%s", outcome)


def log_report(report: DataFrame) -> list[Outcome]:
    """Collect a report from ``build_check_report``, then log and return its outcomes."""
    outcomes = [
        Outcome(row.table_name, row.check_name, row.observed, row.status)
        for row in report.collect()
    ]
    for outcome in outcomes:
        log_outcome(outcome)
    return outcomes


def raise_on_failure(outcomes: Iterable[Outcome]) -> None:
    """Raise ``QualityError`` if any of the outcomes is a failure."""
    failures = [outcome for outcome in outcomes if outcome.status == FAILED]
    if failures:
        raise QualityError(failures)


def enforce(
    df: DataFrame, table_name: str, checks: Sequence[Check]
) -> dict[str, int | float | None]:
    """Run and log checks, raise ``QualityError`` if any fails, and return the observed values by check name."""
    outcomes = log_report(build_check_report(df, table_name, checks)) if checks else []
    raise_on_failure(outcomes)
    return {outcome.check_name: outcome.observed for outcome in outcomes}


def observe(df: DataFrame, observation: Observation, check: Check) -> DataFrame:
    """Attach a check as an observed metric, so it is evaluated during the write without an extra pass.

    Use the count for logging only: rows may be counted twice if Spark retries a stage.
    """
    return df.observe(observation, *check.outcome(check.measure))


def log_observed(observation: Observation, table_name: str) -> None:
    """Log the outcome of a check attached with ``observe``. Call this after the write has completed."""
    log_outcome(Outcome(table_name, **observation.get))
