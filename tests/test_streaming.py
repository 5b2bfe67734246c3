import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plaguecast.plans.spine import label_spine
from plaguecast.sources.field_samples import INTEGER_PATTERN, typed_columns
from plaguecast.sources.tables import read_table, table_path
from plaguecast.streaming.field_samples import accepted_rows, process_batch, run_ingestion
from plaguecast.streaming.spine import latest_spine, run_spine_stream
from tests.compare import assert_same_rows


def _split_parquet(src: str, folder: str, pieces: int) -> list[str]:
    """Copy a table into ``pieces`` files written one after another (arrival order)."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        part = table.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _expected_accepted(spark, root):
    """Brute force: walk the delivery in table order and accept greedily."""
    loaded = read_table(spark, root, "pest_samples")
    batch = pq.read_table(table_path(root, "pest_sample_batch")).to_pandas()
    sdf = spark.createDataFrame(batch.reset_index().rename(columns={"index": "_i"}))
    _, problems = typed_columns(sdf, loaded.schema)
    bad = {r["_i"] for r in sdf.select("_i", F.array_compact(F.array(*problems)).alias("p"))
           .collect() if r["p"]}
    rids = {r[0].strip().lower() for r in loaded.select("record_id").collect()}
    srcs = {(r[0], r[1], r[2]) for r in
            loaded.select("source_file", "source_sheet", "source_row").collect()}
    out = []
    for i, row in batch.iterrows():
        rid = (row["record_id"] or "").strip()
        text_row = (row["source_row"] or "").strip()
        import re
        if i in bad or not rid or not re.match(INTEGER_PATTERN, text_row):
            continue
        key = (row["source_file"], row["source_sheet"], int(text_row))
        if rid.lower() in rids or key in srcs:
            continue
        rids.add(rid.lower())
        srcs.add(key)
        out.append((rid, key[0], key[1], key[2]))
    import pandas as pd
    return pd.DataFrame(out, columns=["record_id", "source_file", "source_sheet", "source_row"])


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_stream_matches_sequential_rule_across_restart(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    loaded = read_table(spark, root, "pest_samples")
    batch_schema = read_table(spark, root, "pest_sample_batch").schema
    src = tmp_path / "deliveries"
    files = _split_parquet(table_path(root, "pest_sample_batch"), str(src / "all"), 3)
    live = src / "live"
    live.mkdir(parents=True)
    work = tmp_path / "work"
    # First run sees only the first delivery, then stops.
    os.rename(files[0], live / os.path.basename(files[0]))
    q = run_ingestion(spark, str(live), batch_schema, loaded, str(work / "t"), str(work / "q"),
                      str(work / "c"))
    q.awaitTermination()
    for f in files[1:]:
        time.sleep(0.01)
        os.rename(f, live / os.path.basename(f))
    q = run_ingestion(spark, str(live), batch_schema, loaded, str(work / "t"), str(work / "q"),
                      str(work / "c"))
    q.awaitTermination()
    got = accepted_rows(spark, str(work / "t"), loaded.schema).select(
        F.trim("record_id").alias("record_id"), "source_file", "source_sheet",
        F.col("source_row").cast("int").alias("source_row")).toPandas()
    assert_same_rows(got, _expected_accepted(spark, root))


def test_replayed_batch_writes_nothing_twice(spark, small_root, tmp_path):
    loaded = read_table(spark, small_root, "pest_samples")
    batch = read_table(spark, small_root, "pest_sample_batch")
    for _ in range(2):
        process_batch(spark, batch, 0, loaded.schema, loaded, str(tmp_path / "t"),
                      str(tmp_path / "q"))
    rows = accepted_rows(spark, str(tmp_path / "t"), loaded.schema)
    assert rows.count() == rows.select(F.lower("record_id")).distinct().count() > 0


def test_stream_spine_equals_batch_spine_with_late_years(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    samples = read_table(spark, root, "pest_samples")
    # Later years arrive first; an early lot-year gets its rows last, after a restart.
    pdf = samples.orderBy(F.col("fecha").desc_nulls_first(), "record_id").toPandas()
    live = tmp_path / "samples"
    live.mkdir()
    half = len(pdf) // 2
    import pyarrow as pa
    for i, part in enumerate((pdf.iloc[:half], pdf.iloc[half:])):
        path = live / f"part-{i}.parquet"
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False).cast(
            pa.schema(pq.read_schema(table_path(root, "pest_samples")))), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        q = run_spine_stream(spark, str(live), samples.schema, str(tmp_path / "spine"),
                             str(tmp_path / "ckpt"))
        q.awaitTermination()
    got = latest_spine(spark, str(tmp_path / "spine")).toPandas()
    want = label_spine(samples).toPandas()
    assert_same_rows(got, want)


def test_quarantine_keeps_every_rejected_row_with_its_problem(spark, small_root, tmp_path):
    from plaguecast.sources.publish import read_appended
    loaded = read_table(spark, small_root, "pest_samples")
    batch = read_table(spark, small_root, "pest_sample_batch")
    process_batch(spark, batch, 0, loaded.schema, loaded, str(tmp_path / "t"),
                  str(tmp_path / "q"))
    accepted = accepted_rows(spark, str(tmp_path / "t"), loaded.schema).count()
    quarantined = read_appended(spark, str(tmp_path / "q"))
    assert accepted + quarantined.count() == batch.count()
    problems = [r["problem"] for r in quarantined.select("problem").collect()]
    assert all(problems)
    assert any("bad_value" in p for p in problems) and "duplicate_key" in problems
