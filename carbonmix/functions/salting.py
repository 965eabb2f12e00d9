"""Salted joins for skewed keys.

Adaptive query execution splits a hot key only when neither side of the join is an aggregate. Here each row gets one
of 64 salts from a hash of its id, and the other side is replicated once per salt that its key actually uses. A hot
key is spread over 64 tasks, while the replicated side never has more rows than the skewed side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    explode,
    lit,
    pmod,
    sequence,
)

_N_SALTS = 64


def collect_salt_bitmask(id_column: str) -> Column:
    """Aggregate the salts used by a key's rows into a bitmask column named `salts`."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), _salt(id_column))
    ).alias("salts")


def salted_join(
    df: DataFrame, id_column: str, per_key_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to `per_key_df`, which has one row per key and the `collect_salt_bitmask` of the rows to match."""
    replicated_df = per_key_df.withColumn(
        "salt", explode(sequence(lit(0), lit(_N_SALTS - 1)))
    )
    pruned_df = replicated_df.filter(bit_get("salts", "salt") == 1).drop("salts")
    return (
        df.withColumn("salt", _salt(id_column))
        .join(pruned_df, [*keys, "salt"], how)
        .drop("salt")
    )


def _salt(id_column: str) -> Column:
    return pmod(F.hash(id_column), _N_SALTS)
