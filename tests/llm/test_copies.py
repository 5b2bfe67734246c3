import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plaguecast.operators.components import components
from plaguecast.llm.exact_copies import chunk_fingerprint, combined, exact_copies, fingerprint
from plaguecast.llm.near_copies import close_fingerprints, near_copies
from plaguecast.llm.repeats import _SUFFIXES, _group_bits, _suffixes, without_repeats


def test_fingerprints_of_parts_combine():
    text = random.Random(1).randbytes(200_000)
    for cut in (0, 1, 65_536, 70_001):
        left, right = fingerprint(text[:cut]), fingerprint(text[cut:])
        parts = [(value >> 31, value & (1 << 31) - 1) for value in (left, right)]
        total = combined(*parts, len(text) - cut)
        assert total[0] << 31 | total[1] == fingerprint(text)
    assert chunk_fingerprint(b"\0") != chunk_fingerprint(b"\0\0")


def test_exact_copies_keep_one_row_of_each_text(odd_docs, no_docs):
    rows = exact_copies(odd_docs).collect()
    texts = Counter(r.text or "" for r in odd_docs.collect())
    assert len(rows) == sum(texts.values()) and sum(r.kept for r in rows) == len(texts)
    assert {r.keep_id for r in rows if r.doc_id in (2, 4)} == {4}
    assert {(r.keep_id, r.group_size) for r in rows if r.doc_id in (7, 9)} == {(9, 2)}
    assert exact_copies(no_docs).count() == 0


def test_tasks_compute_each_fingerprint_in_one_python_step(odd_docs, capsys):
    exact_copies(odd_docs).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "pythonUDF" in line]


def _linked(prints: list[int]) -> dict[int, int]:
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_close_fingerprints_against_all_pairs(spark):
    # Made-up fingerprints: chains and clusters of near values among far ones.
    draw, prints = random.Random(5), set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(draw.randint(1, 14)):
            prints.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    roots = _linked(sorted(prints))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r.root for r in components(close_fingerprints(frame, 2)).collect()}
    assert {p: found.get(p, p) for p in prints} == roots and len(set(roots.values())) < len(prints)
    with pytest.raises(ValueError):
        close_fingerprints(frame, 3)


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = {(r.doc_id, r.fingerprint): r.component_id for r in near_copies(odd_docs).collect()}
    assert {group for (_, print_), group in rows.items() if print_ == "0" * 16} == {7}
    assert near_copies(no_docs).count() == 0


@pytest.mark.parametrize("length", [3, 5])
def test_repeats_against_a_set_of_seen_windows(spark, length):
    # Made-up texts over few words, so that passages repeat often.
    draw = random.Random(length)
    texts = {k: " ".join(draw.choices("abcd", k=draw.randint(0, 60))) for k in draw.sample(range(999), 80)}
    seen, expected = set(), {}
    for k in sorted(texts):
        words = texts[k].split()
        gone = set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start:start + length])
            gone |= set(range(start, start + length)) if window in seen else set()
            seen.add(window)
        expected[k] = " ".join(w for n, w in enumerate(words) if n not in gone)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.kept_text for r in without_repeats(docs, length).collect()} == expected


def test_repeated_rows_are_no_repeats_of_themselves(odd_docs, no_docs):
    rows = without_repeats(odd_docs, 2).collect()
    assert len(rows) == odd_docs.count() and all(r.n_removed == 0 for r in rows if r.doc_id in (2, 5))
    assert [r.n_removed for r in rows if r.doc_id == 4] == [4]
    assert without_repeats(no_docs).count() == 0


@pytest.mark.parametrize("partitions", [1, 3])
def test_rows_that_share_an_id_or_have_none_keep_their_texts(spark, partitions):
    # Made-up texts: a repeated row, and rows without an id of which two share a passage.
    rows = [(5, "a b c d e"), (5, "a b c d e"), (6, "x a b c y"), (None, "k l m n o"), (None, "p k l m q"),
            (None, "r s t u v"), (None, "r s t w w"), (7, "r s t"), (8, "f g h i"), (8, "f g h i"), (3, "g h i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).coalesce(partitions)
    kept = Counter((r.doc_id, r.kept_text) for r in without_repeats(docs, 3).collect())
    assert kept == Counter([(5, "a b c d e"), (5, "a b c d e"), (6, "x y"), (None, "k l m n o"), (None, "p q"),
                            (None, "r s t u v"), (None, "r s t w w"), (7, ""), (8, "f"), (8, "f"), (3, "g h i")])


def test_suffixes_of_one_partition_are_split_by_the_size_of_the_corpus(spark):
    # Made-up numbers as words, about 40 MB in one partition.
    docs = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS owner", "id AS print", "concat_ws(' ', transform(sequence(1, 1200), k -> xxhash64(id, k) % 10000000000)) AS text")
    groups = docs.mapInArrow(_suffixes(20, _group_bits(docs)), _SUFFIXES).groupBy("part").agg(
        F.sum(F.octet_length("keys") / 8).alias("keys")).collect()
    assert len(groups) == 4 and sum(g["keys"] for g in groups) == 3000 * 1181
    assert max(g["keys"] for g in groups) < 3000 * 1181 * 0.26
