"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the bytes of a text, the first by byte-level merges, the second by a
sentence-piece model.  The tokens of each are the rows of a sparse matrix over bytes, in
compressed rows.  Row by row, the product of one matrix with the other's transpose lists the
tokens that overlap (Gustavson's method); the same product over groups, the stretches between
offsets where tokens of both end, counts the pairs that share a group.

Short texts are aligned together, laid end to end: both tokenizers end a token where a text
ends, so no group or link reaches into the next one.

How often two ids are linked in the whole corpus is added up by Spark.  Documents travel in
blocks, and a block asks for the counts of its distinct pairs only once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaguecast.llm.arrays import blocks, packed, unpacked
from plaguecast.llm.bpe import byte_letters
from plaguecast.llm.storage import stored

#: How byte-level tokenizers split a text before merging.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK = 8 << 20
_AT_ONCE = 1 << 16
_STRETCH = 1 << 12
_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, n_best long, "
            "count_sum long, groups_sha256 string")


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row k has columns[starts[k]:starts[k + 1]].

    Tables of strings have the same form, with letters in place of columns.
    """

    starts: np.ndarray
    columns: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def picked(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Columns of the given rows, one row after the other, and the size of each."""
        starts = self.starts[rows]
        sizes = self.starts[rows + 1] - starts
        ends = np.cumsum(sizes)
        return self.columns[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)], sizes


def strings(values: list[bytes]) -> Rows:
    """A table of strings, one in each row."""
    return Rows(np.cumsum([0, *map(len, values)]), np.frombuffer(b"".join(values), dtype=np.uint8))


def tokens_by_byte(ends: np.ndarray) -> Rows:
    """The bytes of each token, given where tokens end."""
    return Rows(np.append(0, ends), np.arange(ends[-1]))


def bytes_by_token(ends: np.ndarray) -> Rows:
    """The token of each byte: the transpose of :func:`tokens_by_byte`."""
    return Rows(np.arange(ends[-1] + 1), np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)))


def row_products(left: Rows, right: Rows) -> Rows:
    """Where the product of two matrices is not zero, each row merged from rows of ``right``.

    Within a row of ``left``, the rows of ``right`` it selects must not step back in columns.
    """
    columns, sizes = right.picked(left.columns)
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), left.sizes()), sizes)
    new = np.append(True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))
    return Rows(np.append(0, np.cumsum(np.bincount(rows[new], minlength=len(left.starts) - 1))), columns[new])


def pairs_in_groups(group_of_a: np.ndarray, group_of_b: np.ndarray, widest: int = 1 << 12,
                    starts: Sequence[int] = (0,)) -> np.ndarray:
    """Pairs of tokens in one group: the product of one side's tokens by group with the other's transpose.

    Returns a count for each text, given the first group of each in ``starts``.
    The product is formed for a stretch of rows at a time.  A group of more than ``widest`` pairs,
    as in long runs of one letter, is a full block of the product and counted by its two sides.
    """
    sizes_b = np.bincount(group_of_b)
    pairs = np.bincount(group_of_a) * sizes_b
    rows = group_of_a[pairs[group_of_a] <= widest]
    pairs[pairs <= widest] = 0
    by_group = Rows(np.append(0, np.cumsum(sizes_b)), np.arange(len(group_of_b)))
    for k in range(0, len(rows), _STRETCH):
        part = rows[k:k + _STRETCH]
        np.add.at(pairs, part, row_products(Rows(np.arange(len(part) + 1), part), by_group).sizes())
    return np.add.reduceat(pairs, starts)


class Alignment(NamedTuple):
    """Tokens of texts laid end to end by both tokenizers, with their links as indexes of tokens.

    ``texts`` are the places of the texts that have tokens, ``counts`` has a row for each of them.
    """

    texts: np.ndarray
    a: np.ndarray
    b: np.ndarray
    group_of_a: np.ndarray
    group_of_b: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray


class Aligner:
    """Two tokenizers: a byte-level one as JSON text and a sentence-piece model as bytes."""

    def __init__(self, definition: str, model: bytes):
        tokenizer = json.loads(definition)
        letters, special = byte_letters(), {token["content"] for token in tokenizer["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): k
                 for token, k in tokenizer["model"]["vocab"].items() if token not in special}
        self._first = tiktoken.Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self._second = pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        token_of = {k: token for token, k in ranks.items()}
        self._bytes = (strings([token_of.get(k, b"") for k in range(max(token_of) + 1)]),
                       strings([bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
                                else pieces.id_to_piece(k).replace("▁", " ").encode() for k in range(len(pieces))]))
        self.width = len(pieces)
        # Each id as text, before a further token of its group and at the end of its side.
        self._written = strings([b"%d%c" % (k, sign) for table, signs in zip(self._bytes, (b",|", b",;"))
                                 for k in range(len(table.starts) - 1) for sign in signs])

    def _tokens(self, text: str | None) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and sizes of a text's tokens on each side; none without text or if tokens do not give back its bytes."""
        if not text:
            return []
        whole, sides = f" {text}", []
        for ids, table in zip((np.array(self._first.encode_ordinary(whole)), self._second.encode(text, return_type="numpy")),
                              self._bytes):
            joined, sizes = table.picked(ids)
            if joined.tobytes() != whole.encode():
                return []
            sides.append((ids, sizes))
        return sides

    def align(self, texts: list[str | None]) -> Alignment | None:
        """Tokens and links of texts; None if no text has tokens."""
        found = {k: sides for k, text in enumerate(texts) if (sides := self._tokens(text))}
        if not found:
            return None
        (a, ends_a, last_a), (b, ends_b, last_b) = (
            (np.concatenate([ids for ids, _ in side]).astype(np.int64), np.cumsum(np.concatenate([sizes for _, sizes in side])),
             np.cumsum([len(ids) for ids, _ in side])) for side in zip(*found.values()))
        ended = np.zeros(ends_a[-1] + 1, dtype=np.int8)
        ended[ends_a] += 1
        ended[ends_b] += 1
        closed = np.cumsum(ended == 2)  # groups that end at or before each offset
        of_a, of_b = closed[ends_a - 1], closed[ends_b - 1]
        overlap = row_products(tokens_by_byte(ends_a), bytes_by_token(ends_b))
        groups = of_a[last_a - 1] + 1
        counts = [np.diff(last, prepend=0) for last in (last_a, last_b, groups, overlap.starts[last_a])]
        return Alignment(np.array(list(found)), a, b, of_a, of_b, (np.repeat(np.arange(len(a)), overlap.sizes()), overlap.columns),
                         np.stack([*counts, pairs_in_groups(of_a, of_b, starts=groups - counts[2])], axis=1))

    def written(self, found: Alignment) -> list[bytes]:
        """Groups of ids of each text that has tokens: ``a1,a2|b1;a3|b2,b3``."""
        rows = np.empty(len(found.a) + len(found.b), dtype=np.int64)
        last_a, last_b = (np.append(of[1:] != of[:-1], True) for of in (found.group_of_a, found.group_of_b))
        before_a, before_b = (np.cumsum(np.bincount(of)) for of in (found.group_of_b, found.group_of_a))
        rows[np.arange(len(found.a)) + np.append(0, before_a)[found.group_of_a]] = 2 * found.a + last_a
        rows[np.arange(len(found.b)) + before_b[found.group_of_b]] = 2 * (len(self._bytes[0].starts) - 1 + found.b) + last_b
        ends = np.cumsum(found.counts[:, 0] + found.counts[:, 1]).tolist()
        return [b"".join(self._written.picked(rows[k:min(k + _STRETCH, end)])[0].tobytes()
                         for k in range(start, end, _STRETCH))[:-1] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _shared_tokenizers(docs: DataFrame, tokenizer: str, pieces: str):
    with open(tokenizer, encoding="utf-8") as first, open(pieces, "rb") as second:
        return docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))


def token_groups(docs: DataFrame, tokenizer: str, pieces: str) -> Column:
    """Groups of token ids of column ``text``, written as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    shared = _shared_tokenizers(docs, tokenizer, pieces)

    @F.arrow_udf("string")
    def groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(*shared.value)
        for texts in batches:
            found = (aligner.align([text.as_py()]) for text in texts)
            yield pa.array([aligner.written(each)[0].decode() if each else "" for each in found], pa.string())

    return groups(F.col("text"))


def _aligned_block(aligner: Aligner, batch: pa.RecordBatch) -> dict:
    """Counts of each document of a block, its links as places in a list of distinct pairs, and that list."""
    counts, sums = np.zeros((batch.num_rows, len(_COUNTS)), dtype=np.int64), [""] * batch.num_rows
    codes, first = [], 0
    for part in blocks([batch], _AT_ONCE):
        if found := aligner.align(part.column("text").to_pylist()):
            i, j = found.links
            codes.append(found.a[i] * aligner.width + found.b[j])
            rows = first + found.texts
            counts[rows] = found.counts
            for k, written in zip(rows, aligner.written(found)):
                sums[k] = hashlib.sha256(written).hexdigest()
        first += part.num_rows
    places, pairs = pd.factorize(np.concatenate([np.zeros(0, dtype=np.int64), *codes]))
    return {"doc_ids": batch.column("doc_id").to_pylist(), "counts": packed(counts), "sums": sums,
            "links": pa.compress(packed(places.astype(np.int32)), codec="zstd", asbytes=True), "n_links": len(places),
            "pairs": pairs, "times": np.bincount(places, minlength=len(pairs))}


def aligned_documents(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Align the tokens of every text and weigh its links by their counts in the whole corpus.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file, ``pieces`` that of a
    sentence-piece model, on this machine.  Special tokens written in a text are plain text.
    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping
    tokens), n_shared (pairs of tokens in one group), n_best (links whose pair of ids is the
    most frequent of its second id, ties included), count_sum (corpus counts of all links) and
    groups_sha256.  Texts that are null, empty or not given back by either tokenizer have no
    tokens: zeros and an empty string.
    """
    shared = _shared_tokenizers(docs, tokenizer, pieces)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for k, batch in enumerate(blocks(batches, _BLOCK)):
            yield pa.RecordBatch.from_pylist([{"block": first + k, **_aligned_block(aligner, batch)}], schema=pa.schema(
                {"block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "counts": pa.binary(),
                 "sums": pa.list_(pa.string()), "links": pa.binary(), "n_links": pa.int64(),
                 "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}))

    aligned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align, "block long, doc_ids array<long>, counts binary, sums array<string>, links binary, n_links long, "
               "pairs array<long>, times array<long>"), "aligned-blocks")
    asked = aligned.select(F.col("block").alias("asking"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "of")).select(
        "asking", "place", F.col("of.pairs").alias("pair"), F.col("of.times").alias("times"))
    counts = asked.groupBy("pair").agg(F.sum("times").alias("count"))
    second = F.col("pair") % F.lit(sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size())
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))  # one row for each id at most
    weighed = counts.withColumn("second", second).join(F.broadcast(most), "second").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.select("asking", "place", "pair").join(weighed, "pair").select("asking", "place", "count", "best")
    return aligned.select("block", "doc_ids", "counts", "sums", "links", "n_links").groupBy("block").cogroup(
        answers.groupBy("asking")).applyInArrow(_weighed_block, _ALIGNED)


def _weighed_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Documents of a block with the corpus counts of their links."""
    row = block.drop_columns(["counts", "links"]).to_pylist()[0]
    counts = unpacked(block["counts"][0].as_py(), np.int64).reshape(-1, len(_COUNTS))
    links = unpacked(pa.decompress(block["links"][0].as_py(), 4 * row["n_links"], codec="zstd", asbytes=True), np.int32)
    ends = np.append(0, np.cumsum(counts[:, _COUNTS.index("n_links")]))
    totals, places = {}, np.array(answers["place"])
    for name, answer in (("n_best", "best"), ("count_sum", "count")):
        of_pair = np.zeros(len(places), dtype=np.int64)
        of_pair[places] = np.array(answers[answer])
        totals[name] = np.diff(np.append(0, np.cumsum(of_pair[links]))[ends])
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), **dict(zip(_COUNTS, counts.T)), **totals,
                     "groups_sha256": pa.array(row["sums"], pa.string())})
