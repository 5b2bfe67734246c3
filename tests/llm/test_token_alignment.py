import hashlib
import os
import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from plaguecast.llm import token_alignment
from plaguecast.llm.bpe import byte_letters
from plaguecast.llm.token_alignment import Aligner, aligned_documents, pairs_in_groups, token_groups

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _by_loops(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Counts and groups of every text, from the tokenizers' own libraries and plain loops."""
    first, second = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    letters, links, groups = byte_letters(), {}, {}
    for key, text in texts.items():
        encoded = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(k, bytes(map(letters.__getitem__, first.id_to_token(k)))) for k in encoded.ids]
        b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode())
             for k in second.encode(text or "") for p in [second.id_to_piece(k)]]
        links[key], groups[key] = [], []
        if not text or b"".join(p for _, p in b) != f" {text}".encode():
            continue
        spans = []
        for tokens in (a, b):
            at, spans_of = 0, []
            for k, part in tokens:
                spans_of.append((k, at, at + len(part)))
                at += len(part)
            spans.append(spans_of)
        links[key] = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
        start = 0
        for end in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
            groups[key].append([[k for k, s, e in side if start <= s and e <= end] for side in spans])
            start = end
    count = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (_, y), times in count.items():
        most[y] = max(most[y], times)
    return {key: (sum(len(g[0]) for g in groups[key]), sum(len(g[1]) for g in groups[key]), len(groups[key]), len(found),
                  sum(len(g[0]) * len(g[1]) for g in groups[key]), sum(count[pair] == most[pair[1]] for pair in found),
                  sum(count[pair] for pair in found),
                  ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[key]))
            for key, found in links.items()}


def test_links_groups_and_counts_against_loops(spark):
    draw = random.Random(12)
    parts = ["the", " quick", "tion", "été", " ", "  ", "\n", "<|endoftext|>", "<s>", "中文", "\U0001f600", "12", "'s", "ing", "xq", "."]
    texts = {k: "".join(draw.choices(parts, k=draw.randint(0, 40))) for k in range(150)}
    texts |= {200: None, 201: "", 202: "a▁b", 203: " ", 204: "\x00\x1f "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    expected = _by_loops(texts)
    found = {row.doc_id: tuple(row)[1:] for row in aligned_documents(docs, FIRST, SECOND).collect()}
    assert found == {k: (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[0] else "") for k, row in expected.items()}
    written = docs.select("doc_id", token_groups(docs, FIRST, SECOND).alias("groups")).collect()
    assert {row.doc_id: row.groups for row in written} == {k: row[-1] for k, row in expected.items()}


def test_odd_rows(odd_docs, no_docs):
    rows = aligned_documents(odd_docs, FIRST, SECOND).collect()
    assert len(rows) == odd_docs.count() and all((row.n_a > 0) == (row.groups_sha256 != "") for row in rows)
    assert aligned_documents(no_docs, FIRST, SECOND).count() == 0


@pytest.mark.parametrize("widest", [0, 6, 1 << 12])
def test_pairs_in_groups_against_all_pairs(widest):
    draw = np.random.default_rng(3)
    a, b = (np.repeat(np.arange(3000), draw.integers(1, 5, 3000)) for _ in range(2))
    assert pairs_in_groups(a, b, widest) == sum(int((b == group).sum()) for group in a)


def test_short_texts_share_their_products(monkeypatch):
    aligner, draw = Aligner(Path(FIRST).read_text(encoding="utf-8"), Path(SECOND).read_bytes()), random.Random(7)
    texts = [None, "", "a\u2581b", *("".join(draw.choices(["the", " quick", "été", "  ", "xq", "."], k=5)) for _ in range(300)), None]
    alone = {k: found for k, text in enumerate(texts) if (found := aligner.align([text]))}
    products = Mock(wraps=token_alignment.row_products)
    monkeypatch.setattr(token_alignment, "row_products", products)
    together = aligner.align(texts)
    assert products.call_count == 2
    assert together.texts.tolist() == list(alone)
    assert together.counts.tolist() == [found.counts[0].tolist() for found in alone.values()]
    assert aligner.written(together) == [aligner.written(found)[0] for found in alone.values()]
    assert aligner.align([None, ""]) is None
