"""Time-based and deterministic random splits for model validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import ColumnOrName, ColumnNames, to_column, names
from riskframe.functions.periods import add_months_to_period

HOLDOUT_SHARE = 0.25
_HASH_RANGE = 2**32


def holdout_flag(
    row_key: ColumnNames, seed: int, share: float = HOLDOUT_SHARE
) -> Column:
    """Flag a random ``share`` of rows by hashing the seed and key, so row order and task retries have no effect."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), *map(to_column, names(row_key))), F.lit(_HASH_RANGE)
    )
    return hash_bucket < int(share * _HASH_RANGE)


def split_seed(split_number: int) -> int:
    """Return the seed for a split number: 10, 20, ..."""
    return 10 * split_number


def repeated_holdout(
    df: DataFrame, row_key: ColumnNames, n_splits: int = 5, share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Add the flags ``holdout_1`` to ``holdout_<n_splits>``. They are independent samples, not disjoint folds."""
    return df.withColumns(
        {
            f"holdout_{k}": holdout_flag(row_key, split_seed(k), share)
            for k in range(1, n_splits + 1)
        }
    )


@dataclass(frozen=True)
class PeriodRange:
    """An inclusive range of months from ``first`` to ``last``. The range is empty if its bounds are None."""

    first: int | None
    last: int | None

    def contains(self, period: ColumnOrName) -> Column:
        """Return whether ``period`` is in the range. The result is never null."""
        return F.coalesce(
            to_column(period).between(F.lit(self.first), F.lit(self.last)), F.lit(False)
        )


def _default_test_ranges() -> dict[str, tuple[int, int | None]]:
    return {
        "test1": (1, 2),
        "test2": (3, 4),
        "test3": (5, 6),
        "test_all": (1, 6),
        "recent": (1, None),
    }


@dataclass(frozen=True)
class TimeSplit:
    """An out-of-time split whose training range ends ``months_held_back`` months before the latest period.

    ``tests`` gives each test range as month offsets from the anchor, which is the training cutoff or the latest
    period. An end offset of None extends to the latest period. Test ranges may overlap.
    """

    first_period: int = 201401
    months_held_back: int = 18
    tests: Mapping[str, tuple[int, int | None]] = field(
        default_factory=_default_test_ranges
    )
    anchor: Literal["cutoff", "latest"] = "cutoff"

    def ranges(self, latest_period: int | None) -> dict[str, PeriodRange]:
        """Return the period ranges for ``train`` and each test set. All are empty if ``latest_period`` is None."""
        if latest_period is None:
            return dict.fromkeys(["train", *self.tests], PeriodRange(None, None))
        cutoff = add_months_to_period(latest_period, -self.months_held_back)
        anchor = cutoff if self.anchor == "cutoff" else latest_period
        ranges = {"train": PeriodRange(self.first_period, cutoff)}
        for name, (start_offset, end_offset) in self.tests.items():
            end_period = (
                latest_period
                if end_offset is None
                else add_months_to_period(anchor, end_offset)
            )
            ranges[name] = PeriodRange(
                add_months_to_period(anchor, start_offset), end_period
            )
        return ranges

    def flag(self, df: DataFrame, period_col: str) -> DataFrame:
        """Add an ``in_train`` flag and an ``in_<test>`` flag for each test set."""
        ranges = self.ranges(get_latest_period(df, period_col))
        return df.withColumns(
            {
                f"in_{name}": period_range.contains(period_col)
                for name, period_range in ranges.items()
            }
        )


def get_latest_period(df: DataFrame, period_col: str) -> int | None:
    """Return the maximum of ``period_col``, or None if it has no non-null values."""
    return df.agg(F.max(to_column(period_col))).first()[0]
