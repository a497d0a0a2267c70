"""Text normalisation that Spark's built-in functions do not offer."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise_channel_name(name: str | None) -> str:
    """One spelling per shipping channel: NFC, no white space, lower case.

    Null, or a name that is empty once white space is removed, becomes 'unknown'.
    """
    import re
    import unicodedata

    if name is None:
        return "unknown"
    key = re.sub(r"[ \t\n\r\f\v]+", "", unicodedata.normalize("NFC", name)).lower()
    return key or "unknown"


def channel_key(names: Column) -> Column:
    """Vectorised :func:`normalise_channel_name` over a string column (Arrow batches).

    The function shipped to Python workers is built here and carries its own
    logic, so workers need no copy of this package.
    """

    def normalise(batch: pd.Series) -> pd.Series:
        import re
        import unicodedata

        space = re.compile(r"[ \t\n\r\f\v]+")

        def one(v):
            if v is None or (isinstance(v, float) and pd.isna(v)):
                return "unknown"
            return space.sub("", unicodedata.normalize("NFC", v)).lower() or "unknown"

        return batch.map(one)

    return F.pandas_udf(normalise, T.StringType())(names)
