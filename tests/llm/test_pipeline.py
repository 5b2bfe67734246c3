from collections import Counter

import pytest

import corpus_pipeline

_SCHEMA = "doc_id long, text string, lang string, source string, tokens string, topic double"


@pytest.fixture
def labels_dir(spark, tmp_path):
    """A folder of tables with made-up labels for some of the documents."""
    labels = [(k, int(k % 3 > 0), 0) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


# Made-up documents whose extra columns have names that the stages use themselves.
_ROWS = {
    "odd": [(1, "One text. " * 9, "en", "a", "x", 1.5), (2, "One text. " * 9, "en", "b", "y", None),
            (3, None, None, None, None, None), (4, "", "en", "a", "z", 2.0), (4, "", "en", "a", "z", 2.0),
            (None, "Text without a number.", "de", "a", "w", 3.0), (5, "long " * 60_000, "fr", "c", "v", 4.0)],
    "one": [(7, "A single document.", "en", "a", "x", 1.0)],
    "none": [],
}


@pytest.mark.parametrize("name", _ROWS)
def test_every_stage_keeps_rows_of_its_input_unchanged(spark, labels_dir, name):
    docs = spark.createDataFrame(_ROWS[name], _SCHEMA)
    before = Counter(map(tuple, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, labels_dir)
        assert kept.columns == docs.columns
        assert Counter(map(tuple, kept.collect())) <= before
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, labels_dir).collect()
    assert len(encoded) == len(_ROWS[name]) and all(row.decodes for row in encoded)


def test_one_row_of_each_text_stays(spark, labels_dir):
    docs = spark.createDataFrame(_ROWS["odd"], _SCHEMA)
    kept = [row.text or "" for row in corpus_pipeline.without_exact_copies(spark, docs, labels_dir).collect()]
    assert sorted(kept) == sorted({row[1] or "" for row in _ROWS["odd"]})


def test_the_whole_pipeline_from_a_folder(spark, labels_dir):
    spark.createDataFrame(_ROWS["odd"], _SCHEMA).write.parquet(f"{labels_dir}/documents.parquet")
    assert all(row.decodes for row in corpus_pipeline.run(spark, labels_dir).collect())
