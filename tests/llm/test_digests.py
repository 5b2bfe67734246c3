import hashlib
import random

import pytest

from plaguecast.llm.digests import compared_with_edits, digest, likeness


def _expected(texts: dict[int | None, str]) -> dict:
    """The edited text's checksum and both likenesses of every document, one after the other."""
    ids = sorted(texts, key=lambda k: (k is None, -(k or 0)))
    rows = {}
    for k, following in zip(ids, [*ids[1:], *ids[:1]]):
        text, after = texts[k] or "", texts[following] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        prints = [digest(value.encode()) for value in (text, edited, after)]
        rows[k] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), prints[0], prints[1],
                   likeness(prints[:1], prints[1:2])[0], likeness(prints[:1], prints[2:])[0])
    return rows


# Made-up texts under ids that doubles can and cannot tell apart.
@pytest.mark.parametrize("first_id", [0, -20, 2**54, 2**63 - 60])
def test_next_documents_and_edits_against_a_loop(spark, first_id):
    draw = random.Random(first_id)
    texts = {first_id + k: "".join(draw.choices("abcdé 😀\n", k=draw.randint(0, 90))) for k in draw.sample(range(60), 40)}
    texts |= {None: "without an id", first_id: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in compared_with_edits(docs).collect()}
    assert found == _expected(texts)


@pytest.mark.parametrize("rows", [[(3, "one text")], [(3, "one text")] * 5, [(None, "no id")], [(None, None)] * 3,
                                  [(1, "same"), (2, "same")]])
def test_one_document_and_repeated_rows(spark, rows):
    found = compared_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and all(r.near_edited > 0.9 and r.near_next == 1 for r in found)
