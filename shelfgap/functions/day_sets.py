"""Sets of calendar days encoded as bigint bitmasks.

The calendar is split into blocks of 63 days (nine weeks, which leaves the sign bit clear), with
one bit per day. Grouping by ``block_index`` and aggregating with ``collect`` deduplicates days
before the shuffle and shuffles one fixed-width row for up to 63 days, whereas a distinct count or
a per-day grouping would shuffle one row per day.

With ``every=7`` a block holds 63 dates spaced a week apart, which suits grouping by weekday.
These sets can be combined and counted, but not decoded back into dates.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_DAYS = 63
_ALL_DAYS_MASK = 2**BLOCK_DAYS - 1


def block_index(day: Column | str, every: int = 1) -> Column:
    """Return the index of the block that contains ``day``."""
    epoch_day = F.unix_date(day)
    period_idx = F.floor(epoch_day / (BLOCK_DAYS * every)).cast("int")
    return (
        period_idx
        if every == 1
        else period_idx * every + F.pmod(epoch_day, F.lit(every))
    )


def collect(
    day: Column | str, condition: Column | None = None, every: int = 1
) -> Column:
    """Aggregate a group into the set of days on which any row meets ``condition``."""
    position = F.pmod(F.floor(F.unix_date(day) / every).cast("int"), F.lit(BLOCK_DAYS))
    day_bit = _shift_left(1, position)
    return F.bit_or(
        F.zeroifnull(day_bit if condition is None else F.when(condition, day_bit))
    )


def intersect(first: Column, second: Column) -> Column:
    """Return the days that are in both sets."""
    return first.bitwiseAND(second)


def union(first: Column, *others: Column) -> Column:
    """Return the days that are in any of the sets."""
    return first.bitwiseOR(union(*others)) if others else first


def difference(days: Column, *others: Column) -> Column:
    """Return the days in ``days`` that are in none of the other sets."""
    return days.bitwiseAND(F.bitwise_not(union(*others)))


def size(days: Column | str) -> Column:
    """Return the number of days in the set."""
    return F.bit_count(days).cast("bigint")


def explode_sets(named_sets: Mapping[str, Column]) -> Column:
    """Return a generator expression that unpivots the sets into one (name, days) row each."""
    stack_args = (
        arg for name, days in named_sets.items() for arg in (F.lit(name), days)
    )
    return F.stack(F.lit(len(named_sets)), *stack_args)


def since(start: Column | str, block_idx: Column) -> Column:
    """Return the set of the block's days that are on or after ``start``."""
    offset = F.greatest(F.unix_date(start) - block_idx * BLOCK_DAYS, F.lit(0))
    mask = intersect(_shift_left(-1, offset), F.lit(_ALL_DAYS_MASK))
    return F.when(offset < BLOCK_DAYS, mask).otherwise(0)


def earliest_date(days: Column, block_idx: Column) -> Column:
    """Return the earliest date in the set, or null if it is empty."""
    return F.when(
        days != 0, _date_at_position(block_idx, F.bit_count(difference(days - 1, days)))
    )


def to_dates(days: Column, block_idx: Column) -> Column:
    """Decode the set into an array of dates."""
    return F.transform(
        _set_bit_positions(days),
        lambda position: _date_at_position(block_idx, position),
    )


def edges(days: Column, block_idx: Column) -> Column:
    """Return an array of (day, step) marking the boundaries of each run of consecutive days.

    The step is +1 on the first day of a run and -1 on the day after its last.
    """
    transitions = days.bitwiseXOR(F.shiftleft(days, 1))
    return F.transform(
        _set_bit_positions(transitions),
        lambda position: F.struct(
            _date_at_position(block_idx, position).alias("day"),
            (2 * F.bit_get(days, position) - 1).alias("step"),
        ),
    )


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), num_bits)


def _date_at_position(block_idx: Column, position: Column) -> Column:
    return F.date_from_unix_date(block_idx * BLOCK_DAYS + position)


def _set_bit_positions(bits: Column) -> Column:
    positions = F.sequence(F.lit(0), F.lit(BLOCK_DAYS))
    return F.filter(positions, lambda position: F.bit_get(bits, position) == 1)
