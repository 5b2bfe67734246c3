"""Running totals along an order, without one task that holds a whole group.

A window over a group sorts all of it in one task.  Here the rows are first cut into ranges
of (group, order) of about equal size, so a large group or a narrow band of values spreads
over many ranges.  Each range adds up its own rows; the totals of the earlier ranges of its
group, one row for each range, are joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaguecast.session import materialize


def running_totals(rows: DataFrame, groups: Sequence[str], order: str,
                   sums: Sequence[str]) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each column named in ``sums``.

    ``<name>_before`` is the column's sum over the group's rows with a smaller ``order``, and
    ``<name>_total`` its sum over the whole group.  ``order`` is unique within a group.  Rows
    with a null in ``groups`` are left out.
    """
    # The ranges are cut by a sample, so they are stored once instead of being drawn again.
    ranges = materialize(rows.repartitionByRange(*groups, order)
                         .withColumn("_range", F.spark_partition_id()))
    earlier = (Window.partitionBy(*groups).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*groups)
    offsets = (ranges.groupBy(*groups, "_range").agg(*[F.sum(c).alias(c) for c in sums])
               .select(*groups, "_range",
                       *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_offset")
                         for c in sums],
                       *[F.sum(c).over(whole).alias(f"{c}_total") for c in sums]))
    within = (Window.partitionBy(*groups, "_range").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return ranges.join(offsets, [*groups, "_range"]).select(
        *rows.columns,
        *[(F.col(f"_{c}_offset") + F.coalesce(F.sum(c).over(within), F.lit(0)))
          .alias(f"{c}_before") for c in sums],
        *[f"{c}_total" for c in sums])
