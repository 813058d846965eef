"""New ids in place of old ones, which only a secret can lead back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
HALF = 0xFFFFFFFF


def with_new_ids(df: DataFrame, column: str, secret: str) -> DataFrame:
    """``df`` with each value of the BIGINT ``column`` replaced by another BIGINT.

    Equal values stay equal in all tables that use the same secret, and different ones stay
    different: the two halves of a number are mixed in turn with a keyed hash of the other half,
    which can be undone step by step. NULL stays NULL.

    The secret comes as a row of its own. Literals would show up in plans, and so in Spark's logs.
    """
    key = F.broadcast(df.sparkSession.createDataFrame([(secret,)], "_secret string"))
    high, low = "_high", "_low"
    rows = df.join(key, how="cross").withColumns({
        high: F.shiftrightunsigned(F.col(column), 32), low: F.col(column).bitwiseAND(HALF)})

    def mixed(half: str, number: int) -> Column:
        digest = F.sha2(F.concat_ws(":", "_secret", F.lit(number), F.col(half)), 256)
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")

    for number in range(ROUNDS):
        rows = rows.withColumns({high: F.col(low), low: F.col(high).bitwiseXOR(mixed(low, number))})
    new = F.shiftleft(high, 32).bitwiseOR(F.col(low))
    return rows.withColumn(column, new).select(*df.columns)
