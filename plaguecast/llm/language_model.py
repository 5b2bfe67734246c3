"""Bigram scores from a log-frequency Bloom filter.

Documents are packed once into blocks: the block's distinct word hashes, and each document
as positions in that list.  Counting and scoring then exchange one entry for each distinct
word of a block, however common the word is.

Word counts are exact.  Bigram counts are quantised on a logarithmic scale; a bigram of
level n is entered in the filter n times, once for each level up to its own, and read by
probing the levels until one is missing.  The filter grows with the corpus.  It is broadcast
in parts of at most ``part_bytes``; each part is probed in its own pass, so no worker holds
more than one part, and a larger corpus takes more passes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaguecast.llm.arrays import blocks, group_edges, mixed, packed, text_bytes, unpacked, words
from plaguecast.llm.storage import stored

_END = np.uint64(1)  # stands for the end of a text in word lists, and for what precedes the first word
_BITS = 10  # of the filter for each entered level
_PROBES = 5
_LEVELS = 63  # no count is above the last level
_PROBED_AT_ONCE = 1 << 16
#: Weight of the word distribution behind a history seen n times: the larger of a constant and
#: a power of n, as frequent words have ever more different followers.
_LEAST_WEIGHT, _WEIGHT_POWER = 20.0, 0.9

_BLOCK = ("block string, doc_ids array<long>, learned array<boolean>, sizes array<int>, "
          "words binary, tokens array<int>")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about 4 MB of text, from rows of doc_id, text and learned."""
    for block in blocks(batches, 4 << 20):
        hashes = [np.append(words(text.lower())[2], _END) for text in text_bytes(block.column("text"))]
        distinct, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        columns = [[uuid.uuid4().hex], [block.column("doc_id").to_pylist()],
                   [block.column("learned").to_pylist()], [[len(h) for h in hashes]], [packed(distinct)]]
        kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary()]
        lists = pa.ListArray.from_arrays(pa.array([0, len(tokens)], pa.int32()), pa.array(tokens, pa.int32()))
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), lists],
                                         names=["block", "doc_ids", "learned", "sizes", "words", "tokens"])


def _opened(batch: pa.RecordBatch | pa.Table, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, tokens, and for each token its document and whether that was learned from."""
    sizes = np.array(batch["sizes"][row].as_py())
    learned = np.array(batch["learned"][row].as_py(), dtype=bool)
    tokens = batch["tokens"][row].values.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return unpacked(batch["words"][row].as_py(), np.uint64), tokens, owner, learned[owner]


def _bigrams(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; an end precedes the first word of a text."""
    current = hashes[tokens]
    before = np.concatenate([[_END], current[:-1]])
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + current)


def _ask(groups: int):
    """The distinct words of each block with their learned counts, dealt to groups by hash."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes, tokens, _, learned = _opened(batch, row)
                counts = np.bincount(tokens[learned], minlength=len(hashes)).astype(np.uint32)
                yield _dealt(batch["block"][row].as_py(), hashes, counts, groups)

    return ask


def _dealt(block: str, ordered: np.ndarray, counts: np.ndarray, groups: int) -> pa.RecordBatch:
    edges = group_edges(ordered, groups)
    parts = [(g, a, b) for g, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(parts), pa.string()), pa.array([p[0] for p in parts], pa.int32()),
         pa.array([packed(ordered[a:b]) for _, a, b in parts], pa.binary()),
         pa.array([packed(counts[a:b]) for _, a, b in parts], pa.binary())],
        names=["block", "part", "hashes", "counts"])


_DEALT = "block string, part int, hashes binary, counts binary"


def _answer(group: pa.Table) -> pa.Table:
    """Total learned count of each word, for every block that asked, and totals of the group."""
    hashes = [unpacked(h.as_py(), np.uint64) for h in group["hashes"]]
    counts = [unpacked(c.as_py(), np.uint32) for c in group["counts"]]
    distinct, index = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(index, np.concatenate(counts)).astype(np.int64)
    replies = np.split(totals[index], np.cumsum([len(h) for h in hashes])[:-1])
    size = len(replies)
    return pa.table({"block": group["block"], "part": group["part"],
                     "counts": pa.array(map(packed, replies), pa.binary()),
                     "all_tokens": pa.array([int(totals.sum())] + [0] * (size - 1), pa.int64()),
                     "all_words": pa.array([int((totals > 0).sum())] + [0] * (size - 1), pa.int64())})


def _learned_bigrams(groups: int):
    """Counts of each block's distinct learned bigrams, dealt to groups by hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes, tokens, _, learned = _opened(batch, row)
                distinct, counts = np.unique(_bigrams(hashes, tokens)[learned], return_counts=True)
                dealt = _dealt("", distinct, counts.astype(np.uint32), groups)
                # Within a group, 32 bits tell bigrams apart as well as the filter itself does.
                short = [packed(unpacked(h.as_py(), np.uint64).astype(np.uint32)) for h in dealt["hashes"]]
                yield dealt.set_column(2, "hashes", pa.array(short, pa.binary()))

    return count


def _places(keys: np.ndarray, level: int, probe: int, bits: np.ndarray) -> np.ndarray:
    """Bit numbers of one probe of 32-bit keys at one level, in filters of ``bits`` bits."""
    salt = np.uint64((level * _PROBES + probe + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    return ((mixed(keys.astype(np.uint64) + salt) >> np.uint64(32)) * bits) >> np.uint64(32)


def _levels_of(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Level of each bigram, where level n is read as a count of 2 ** (n - 1).

    Counts between two powers of two fall to either by a hash of the bigram, more often to the
    nearer one, so that readings are right on average and those of one history add up to its count.
    """
    below = np.log2(counts).astype(np.int64)
    surplus = counts / 2.0 ** below - 1
    return 1 + below + (mixed(keys.astype(np.uint64) + _END) / 2.0 ** 64 < surplus)


def _filter(group: pa.Table) -> pa.Table:
    """The Bloom filter of one group's bigrams, entered once for each level of their counts."""
    keys, index = np.unique(np.concatenate([unpacked(h.as_py(), np.uint32) for h in group["hashes"]]),
                            return_inverse=True)
    counts = np.bincount(index, np.concatenate([unpacked(c.as_py(), np.uint32) for c in group["counts"]]))
    levels = _levels_of(keys, counts)
    size = np.uint64(-(-int(levels.sum()) * _BITS // 8) * 8)
    bits = np.zeros(int(size), dtype=bool)
    for level in range(1, int(levels.max()) + 1):
        for probe in range(_PROBES):
            bits[_places(keys[levels >= level], level, probe, size)] = True
    return pa.table({"part": group["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


@dataclass(frozen=True)
class BigramFilter:
    """The Bloom filters of some groups, one behind the other; size 0 for absent groups."""

    bits: bytes
    offsets: np.ndarray
    sizes: np.ndarray

    def levels(self, bigrams: np.ndarray) -> np.ndarray:
        """Level of each bigram; 0 where it is missing."""
        return np.concatenate([self._levels(bigrams[k:k + _PROBED_AT_ONCE])
                               for k in range(0, len(bigrams), _PROBED_AT_ONCE)])

    def _levels(self, bigrams: np.ndarray) -> np.ndarray:
        data, groups = np.frombuffer(self.bits, dtype=np.uint8), len(self.sizes)
        limits = np.array([g * 2**64 // groups for g in range(groups)], dtype=np.uint64)
        group = np.searchsorted(limits, bigrams, side="right") - 1
        sizes, offsets = self.sizes[group], self.offsets[group]
        keys, levels = bigrams.astype(np.uint32), np.zeros(len(bigrams), dtype=np.uint8)
        alive = np.flatnonzero(sizes)
        for level in range(1, _LEVELS + 1):
            for probe in range(_PROBES):
                place = _places(keys[alive], level, probe, sizes[alive]) + offsets[alive]
                shift = (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)
                alive = alive[data[place >> np.uint64(3)] >> shift & 1 == 1]
            levels[alive] = level
            if not len(alive):
                break
        return levels


def _joined(filters: DataFrame, parts: list[int], groups: int) -> BigramFilter:
    """Bring some groups' filters together; their size is bounded by the caller."""
    rows = filters.where(F.col("part").isin(parts)).orderBy("part").collect()
    sizes, offsets = np.zeros(groups, dtype=np.uint64), np.zeros(groups, dtype=np.uint64)
    lengths = np.array([8 * len(row.bits) for row in rows], dtype=np.uint64)
    held = [row.part for row in rows]
    sizes[held], offsets[held] = lengths, np.cumsum(lengths) - lengths
    return BigramFilter(b"".join(row.bits for row in rows), offsets, sizes)


def language_scores(docs: DataFrame, part_bytes: int = 256 << 20) -> DataFrame:
    """Score whole texts by a model of the documents whose column ``learned`` is true.

    A-Z are lower-cased; a text's tokens are its words and one end.  Returns doc_id, n_tokens,
    n_known (tokens that occur in the learned documents), train_tokens, base_score and score:
    the log10 probability under smoothed word counts, and under the model, which gives each
    text an even chance to follow the bigram counts or the word counts alone.  Null texts
    count as empty, a null ``learned`` as false.  Every row is scored, repeated ones alike.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce("learned", F.lit(False)).alias("learned"))
    groups = 4 * max(1, rows.rdd.getNumPartitions())
    packs = stored(rows.mapInArrow(_pack, _BLOCK), "word-blocks")
    replies = stored(packs.select("block", "learned", "sizes", "words", "tokens").mapInArrow(
        _ask(groups), _DEALT).groupBy("part").applyInArrow(
        _answer, "block string, part int, counts binary, all_tokens long, all_words long"), "word-counts")
    total = replies.agg(F.coalesce(F.sum("all_tokens"), F.lit(0)).alias("tokens"),
                        F.coalesce(F.sum("all_words"), F.lit(0)).alias("words")).first()
    filters = stored(packs.select("learned", "sizes", "words", "tokens").withColumn("block", F.lit("")).mapInArrow(
        _learned_bigrams(groups), _DEALT).groupBy("part").applyInArrow(
        _filter, "part int, bits binary"), "bigram-filters")

    answers = replies.select("block", "part", F.col("counts").alias("data"), F.lit(False).alias("bigrams"))
    for parts in _bounded(filters, part_bytes):
        shared = spark.sparkContext.broadcast(_joined(filters, parts, groups))
        answers = answers.unionByName(packs.select("block", "learned", "sizes", "words", "tokens").mapInArrow(
            _probe(shared), "block string, part int, data binary, bigrams boolean"))
    return packs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(total.tokens, total.words),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _bounded(filters: DataFrame, part_bytes: int) -> list[list[int]]:
    """Groups of the filter, put together up to ``part_bytes``."""
    parts, size = [], part_bytes
    for row in filters.select("part", F.octet_length("bits").alias("size")).orderBy("part").collect():
        if size + row.size > part_bytes:
            parts.append([])
            size = 0
        parts[-1].append(row.part)
        size += row.size
    return parts


def _probe(shared):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes, tokens, _, _ = _opened(batch, row)
                levels = shared.value.levels(_bigrams(hashes, tokens))
                yield pa.RecordBatch.from_arrays(
                    [batch["block"].slice(row, 1), pa.array([0], pa.int32()),
                     pa.array([levels.tobytes()], pa.binary()), pa.array([True])],
                    names=["block", "part", "data", "bigrams"])

    return probe


def _next_word_chance(levels: np.ndarray, history: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Chance of words after histories of known counts, smoothed by the words' own chances ``single``."""
    pairs = np.where(levels > 0, 2.0 ** (levels - 1), 0.0)
    weight = np.maximum(_LEAST_WEIGHT, history ** _WEIGHT_POWER)
    return (np.minimum(pairs, history) + weight * single) / (history + weight)


def _score(all_tokens: int, all_words: int):
    """Combine a block with the counts of its words and the levels of its bigrams."""
    def score(pack: pa.Table, answers: pa.Table) -> pa.Table:
        _, tokens, owner, _ = _opened(pack, 0)
        rows = sorted(answers.to_pylist(), key=lambda row: row["part"])
        counts = np.concatenate([unpacked(r["data"], np.int64) for r in rows if not r["bigrams"]])[tokens]
        levels = np.zeros(len(tokens), dtype=np.int64)
        for row in rows:
            if row["bigrams"]:
                levels += np.frombuffer(row["data"], dtype=np.uint8)
        single = (counts + 1) / (all_tokens + all_words + 1)
        ends = np.flatnonzero(np.diff(owner, append=-1))
        history = np.concatenate([[0], counts[:-1]])
        history[np.concatenate([[0], ends[:-1] + 1])] = counts[ends[0]]  # a text begins as often as one ends
        chance = _next_word_chance(levels, history, single)
        size = len(ends)
        by_word = np.bincount(owner, np.log10(single), size)
        by_pair = np.bincount(owner, np.log10(chance), size)
        either = np.maximum(by_word, by_pair) + np.log10(1 + 10.0 ** -np.abs(by_word - by_pair))
        return pa.table({
            "doc_id": pa.array(pack["doc_ids"][0].as_py(), pa.int64()),
            "n_tokens": pa.array(np.bincount(owner, minlength=size).astype(np.int64)),
            "n_known": pa.array(np.bincount(owner, counts > 0, size).astype(np.int64)),
            "train_tokens": pa.array([all_tokens] * size, pa.int64()),
            "base_score": pa.array(by_word), "score": pa.array(either - np.log10(2))})

    return score
