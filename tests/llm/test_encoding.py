import gc
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plaguecast.llm.bpe import Codec, decoded, encoded, round_trip, sufficient_lookahead

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    with open(PATH, encoding="utf-8") as file:
        return Codec(file.read())


def test_same_ids_and_text_as_the_tokenizers_library(codec):
    library, draw = Tokenizer.from_file(PATH), random.Random(3)
    signs = [*"aab  \n\t'stlmdvre01.,!-=_é ñ中\x1c\x85\xa0😀", "<|endoftext|>", "'ll", "    "]
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids, dtype=np.int32)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("part", ["a", "-", "he", "thein", " ", "é", "ssss!"])
def test_long_pieces_are_streamed_exactly(codec, part):
    text = part * 9001
    assert codec.encode(text).tolist() == Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids


def test_lookahead_follows_chains_of_merges():
    # a=0 b=1 c=2: ab, then (c, ab) can be undone only by what follows "c".
    assert sufficient_lookahead([(0, 1, 3)], [1, 1, 1, 2]) == 1
    assert sufficient_lookahead([(0, 1, 3), (2, 0, 4)], [1, 1, 1, 2, 2]) == 2


def test_columns_round_trip(spark, odd_docs, no_docs):
    rows = decoded(spark, encoded(spark, odd_docs, PATH), PATH).collect()
    assert len(rows) == odd_docs.count() and all(r.decoded_text == (r.text or "") for r in rows)
    assert encoded(spark, no_docs, PATH).count() == 0


def test_workers_keep_no_vocabulary_after_a_task(spark, odd_docs):
    def kept(batches):
        gc.collect()
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"kept": [sum(isinstance(each, Codec) for each in gc.get_objects())]})

    assert round_trip(spark, odd_docs, PATH).where("size(token_ids) > 0").count() > 0
    assert {row.kept for row in spark.range(0, 8, 1, 8).mapInArrow(kept, "kept long").collect()} == {0}
