"""Keys that tell rows apart whose ids repeat or are null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["__row_1", "__row_2"]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with 128 bits of hashes of each whole row in the columns ``ROW_KEY``.

    Only rows that are equal in all columns (maps aside, which have no hash) share a key, so it does not matter which
    of them a decision meets.  The key is the same whenever the table is read again, in whatever order.
    """
    columns = [F.lit(0), *(F.struct(F.col(f"`{f.name}`").isNull(), f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString())]
    return docs.withColumns({name: F.xxhash64(F.lit(k), *columns) for k, name in enumerate(ROW_KEY)})
