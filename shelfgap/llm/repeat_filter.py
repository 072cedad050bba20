"""A Bloom filter of the keys that a table may hold more than once, in built-in functions only.

A key picks one block, and in it one counter in each of four lanes. A lane is a bigint of fifteen
4-bit counters, so filling the filter is a plain sum, which every task takes over its own rows
first. A counter that reaches two becomes a set bit, and a block of counters one bigint of bits. A
repeated key finds all its four bits set. Of the others about one in a hundred does.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.sources.scratch import release_staged, stage

# The most blocks that are broadcast, at 16 bytes each.
MAX_BLOCKS = 1 << 22

_KEYS_PER_BLOCK = 4
_LANES = range(4)
_COUNTERS, _MAX_COUNT = 15, 15
_LOWEST_BITS = int("0001" * _COUNTERS, 2)


class RepeatFilter:
    """The filter of the column ``key`` of a table that has about ``n_rows``.

    Only blocks that can hold a repeated key are kept. If they are more than ``max_blocks``, they
    are folded onto that many. More keys then pass by chance, but a repeated one is never missed.
    """

    def __init__(
        self, rows: DataFrame, key: str, n_rows: int, max_blocks: int = MAX_BLOCKS
    ):
        self._key = key
        self._block = F.pmod(F.xxhash64(key), F.lit(n_rows // _KEYS_PER_BLOCK + 1))
        self._blocks = stage(self._fill(rows), "repeat-filter")
        if self._blocks.count() > max_blocks:
            self._fold(max_blocks)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose key is surely not repeated, and the others. No row is shuffled."""
        own = reduce(
            Column.bitwiseOR, (F.shiftleft(self._one_in(lane), lane) for lane in _LANES)
        )
        probed = rows.join(
            F.broadcast(self._blocks), self._block == F.col("block"), "left"
        )
        may_repeat = F.col("bits").bitwiseAND(own).eqNullSafe(own)
        return tuple(
            probed.filter(side).drop("block", "bits")
            for side in (~may_repeat, may_repeat)
        )

    def _one_in(self, lane: int) -> Column:
        """A count of one in the key's counter of this lane."""
        counter = F.pmod(F.xxhash64(self._key, F.lit(lane)), F.lit(_COUNTERS)).cast(
            "int"
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), 4 * counter)

    def _fill(self, rows: DataFrame) -> DataFrame:
        def reached_two(lane: int) -> Column:
            counts = F.try_sum(self._one_in(lane))
            high_bits = reduce(
                Column.bitwiseOR, (F.shiftright(counts, bit) for bit in (1, 2, 3))
            )
            # With more rows than a counter can count, all counters are taken as reached.
            is_exact = F.count("*") <= _MAX_COUNT
            return F.when(is_exact, high_bits.bitwiseAND(_LOWEST_BITS)).otherwise(
                _LOWEST_BITS
            )

        lanes = [F.shiftleft(reached_two(lane), lane) for lane in _LANES]
        bits = F.when(F.least(*lanes) > 0, reduce(Column.bitwiseOR, lanes))
        return rows.groupBy(self._block.alias("block")).agg(bits.alias("bits")).dropna()

    def _fold(self, n_blocks: int) -> None:
        unfolded = self._blocks
        onto = unfolded.groupBy((F.col("block") % n_blocks).alias("block"))
        self._blocks = stage(onto.agg(F.bit_or("bits").alias("bits")), "repeat-filter")
        self._block %= n_blocks
        release_staged(unfolded)
