import os

from pyspark.sql import functions as F

from plaguecast import jobs
from plaguecast.sources.tables import read_table


def test_approximate_distinct_counts_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    approx = {r["ingenio"]: r for r in jobs.approx_mill_lot_counts(spark, root).collect()}
    exact = (read_table(spark, root, "pest_samples").groupBy("ingenio")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("environmental_lot_key").alias("lots"),
                  F.count_distinct("codigo_finca").alias("farms")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[r["ingenio"]]
        assert a["rows"] == r["rows"]
        for got, want in ((a["approx_distinct_lots"], r["lots"]),
                          (a["approx_distinct_farms"], r["farms"])):
            assert abs(got - want) <= max(0.05 * want, 2)


def test_key_overlap_laws(spark, small_root):
    for r in jobs.lot_key_overlap(spark, small_root).collect():
        assert r["left_keys"] == r["exact_matches"] + r["left_only"]
        assert r["right_keys"] == r["exact_matches"] + r["right_only"]
