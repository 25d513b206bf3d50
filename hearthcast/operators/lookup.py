"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from hearthcast.storage import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
SALT_BUCKETS = 64


class Lookup:
    """A lookup table with one row per join key. It is materialized once, and its size estimated in the same pass."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        observation = Observation()
        size = F.sum(octet_length(to_json(struct("*"))))
        self.keys = list(keys)
        self.rows = materialize(df.observe(observation, size.alias("n_bytes")))
        self.n_bytes = observation.get["n_bytes"] or 0

    def attach(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table.

        A small lookup is broadcast to avoid shuffling ``df``. Otherwise the join is salted to spread
        hot keys across tasks. The salt comes from ``spread_by``, a column that must vary within a key.
        """
        if self.n_bytes <= BROADCAST_LIMIT_BYTES:
            return df.join(broadcast(self.rows), self.keys, how)
        salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS)))
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def with_count_below(
    df: DataFrame, name: str, sorted_array: str, value: str, max_length: int
) -> DataFrame:
    """Add column ``name`` with the number of elements in the ascending ``sorted_array`` less than ``value``.

    Uses a binary search, unrolled for up to ``max_length`` elements so that it runs as generated code.
    """
    result = df.withColumn(name, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        next_count = f"if(get({sorted_array}, {name} + {step - 1}) < {value}, {name} + {step}, {name})"
        result = result.withColumn(name, expr(next_count))
    return result
