"""Column-subset upsert into the indicator table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.schemas import INDICATOR_COLUMNS

KEY = ["symbol", "date"]
TABLE_COLUMNS = KEY + INDICATOR_COLUMNS + ["calculated_at"]


def merge_indicators(target: DataFrame, update: DataFrame, columns: list[str], now,
                     with_touched: bool = False) -> DataFrame:
    """Merge ``columns`` of ``update`` (one row per key) into the indicator table.

    A target row whose key matches takes those columns, NULLs included, and
    ``calculated_at = now``; its other indicators are kept. Every target row of a
    repeated key is updated. Update keys absent from the target are added with
    the other indicators NULL. Nothing is deleted. As with the bar upsert, a left
    join plus an anti join lets adaptive execution split hot keys and broadcast a
    small update.
    """
    now_col = F.lit(now).cast("timestamp")
    u = update.select(*KEY, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    marked = target.join(u, KEY, "left")
    hit = F.col("_hit").isNotNull()
    cols = []
    for c in TABLE_COLUMNS:
        if c in columns:
            cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "calculated_at":
            cols.append(F.when(hit, now_col).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = marked.select(*cols, hit.alias("_touched"))
    target_keys = target.select(*KEY).distinct()
    new_keys = update.join(target_keys, KEY, "left_anti")
    inserted = new_keys.select(
        *KEY,
        *[(F.col(c) if c in columns else F.lit(None).cast("double")).alias(c) for c in INDICATOR_COLUMNS],
        now_col.alias("calculated_at"), F.lit(True).alias("_touched"))
    out = updated.unionByName(inserted)
    return out if with_touched else out.drop("_touched")
