"""What infestation costs: the next harvest of infested lots beside that of clean ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaguecast.functions.columns import nan_to_null
from plaguecast.functions.text import with_normalized

_HARVEST = ("lote", "zafra")


def lot_harvests(production: DataFrame) -> DataFrame:
    """Mean sugar in tonnes a hectare, mean area and variety code of each lot's harvest season.

    Repeated rows count once, rows without a sugar yield not at all.
    """
    doubles = [name for name, kind in production.dtypes if kind == "double"]
    rows = production.withColumns({name: nan_to_null(name) for name in doubles}).withColumn(
        "sugar_t_ha", F.col("toneladas_cana_ha") * F.col("rendimiento_kg_azucar_t") / F.lit(1000.0))
    usable = rows.where("lote IS NOT NULL AND zafra IS NOT NULL AND sugar_t_ha IS NOT NULL")
    return with_normalized(usable, "variedad", "variety").distinct().groupBy(*_HARVEST).agg(
        F.avg("sugar_t_ha").alias("sugar_t_ha"), F.avg("area").alias("area_ha"), F.min("variety").alias("variety"))


def harvest_losses(spine: DataFrame, production: DataFrame) -> DataFrame:
    """Sugar lost to infestation for each year and variety.

    A lot-year with a usable label is compared by the harvest that follows its rainy season.
    The loss a hectare is the difference between the means of clean and infested lots; it is
    null where one side has no harvest.  Lots without a variety form a group of their own.
    """
    year = F.col("target_rainy_year")
    lots = spine.where("target_trainable").select(
        "target_rainy_year", F.col("productivity_lot_key").alias("lote"),
        F.concat_ws("-", year.cast("string"), (year + F.lit(1)).cast("string")).alias("zafra"),
        (F.col("target_plague_gt_050_clean") == F.lit(1)).alias("infested"))

    def of(side: Column, value: str) -> Column:
        return F.when(side, F.col(value))

    infested = F.col("infested")
    sides = lots.join(lot_harvests(production), list(_HARVEST)).groupBy("target_rainy_year", "variety").agg(
        F.count_if(infested).alias("infested_lots"), F.count_if(~infested).alias("clean_lots"),
        F.avg(of(infested, "sugar_t_ha")).alias("infested_sugar_t_ha"),
        F.avg(of(~infested, "sugar_t_ha")).alias("clean_sugar_t_ha"),
        F.sum(of(infested, "area_ha")).alias("infested_area_ha"))
    loss = F.col("clean_sugar_t_ha") - F.col("infested_sugar_t_ha")
    return sides.select(
        "target_rainy_year", "variety", "infested_lots", "clean_lots", "infested_sugar_t_ha", "clean_sugar_t_ha",
        loss.alias("loss_t_ha"), "infested_area_ha", (loss * F.col("infested_area_ha")).alias("lost_sugar_t"))
