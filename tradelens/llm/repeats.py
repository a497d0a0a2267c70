"""A filter for keys that occur more than once, small enough to go to every task.

Most keys of a corpus occur once. Leaving these out where they are made spares
their shuffle. The filter never leaves out a repeated key. It lets some others
pass, more of them the more keys repeat, so exact counts must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

BITS = 1 << 26


def repeated_keys(keys: DataFrame) -> np.ndarray:
    """The filter for the values of the column ``key`` (long)."""
    repeated = keys.groupBy("key").count().where("count > 1")
    words = repeated.selectExpr(f"shiftright(key & {BITS - 1}, 6) as place", "shiftleft(1L, cast(key & 63 as int)) as bit")
    rows = words.groupBy("place").agg({"bit": "bit_or"}).toDF("place", "bits").toArrow()  # BITS / 64 rows at most
    found = np.zeros(BITS // 64, np.int64)
    found[rows.column("place").to_numpy()] = rows.column("bits").to_numpy()
    return found


def maybe_repeated(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key passes the filter."""
    return (found[(keys & (BITS - 1)) >> 6] >> (keys & 63)) & 1 == 1
