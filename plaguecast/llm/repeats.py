"""Removal of passages that occur earlier in a corpus, by prefix-partitioned suffixes.

Every word of a document begins a suffix of the corpus.  A repeated passage of ``length``
words is an internal node at that depth of the corpus's suffix tree.  Deeper nodes only
extend such passages, so suffixes are cut at this depth and stand as 64-bit keys of their
first ``length`` words.  Leading bits of the keys split the suffixes into groups; there are as
many groups as the corpus needs for each to fit in a task's memory.  Sorting a group brings the
suffixes below one node together.  Each input block sends on only its first suffix below a
node: a passage in very many documents reaches its group once for each block.

Suffixes are ordered by doc_id and first word.  Rows are told apart by doc_id and text, so
equal rows are cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaguecast.llm.arrays import blocks, in_parts, packed, text_bytes, unpacked, windows, words

_LEAST = -(1 << 63)  # stands for a null doc_id, before all others
_SUFFIXES = ("part int, block string, home boolean, keys binary, order binary, "
             "ids binary, sizes binary, prints binary, repeated binary, tied binary, leaders binary")
_HOME = ("ids", "sizes", "prints", "tied", "leaders")  # what only the last step needs of a block
_FOUND = f"block string, {', '.join(f'{name} binary' for name in _HOME)}, places binary"
_RUNS = "owner long, print long, runs array<int>"
_ROWS = 64  # groups that a block is sent to at a time
_BLOCK = 16 << 20  # bytes of text whose suffixes a task holds at once, in a block or in a group


def _group_bits(texts: DataFrame) -> int:
    """How many leading bits of the keys split the suffixes of ``texts`` into groups of a block's size."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return (size // _BLOCK).bit_length()


def _suffixes(length: int, bits: int):
    """Keys of all windows of a block, dealt to groups by their leading bits."""
    schema = pa.schema([("part", pa.int32()), ("block", pa.string()), ("home", pa.bool_()),
                        *((name, pa.binary()) for name in ("keys", "order", *_HOME[:3], "repeated", *_HOME[3:]))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK):
            ids = block.column("owner").to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            texts = text_bytes(block.column("text"))
            keys = [windows(words(texts[k])[2], length) for k in order]
            sizes, ids = np.array([len(k) for k in keys], dtype=np.int32), ids[order]
            prints = block.column("print").to_numpy(zero_copy_only=False)[order]
            every = np.concatenate(keys)
            if (ids[1:] == ids[:-1]).any():
                owner, starts = _owners(np.arange(len(every)), sizes)
                by_key = np.lexsort((starts, ids[owner], every))
            else:
                by_key = np.argsort(every, kind="stable")
            first = np.diff(every[by_key], prepend=~every[by_key[:1]]) != 0
            rest = by_key[~first]
            leaders = by_key[first][np.cumsum(first)[~first] - 1]
            (owner, starts), (lead, lead_starts) = _owners(rest, sizes), _owners(leaders, sizes)
            tie = (ids[owner] == ids[lead]) & (starts == lead_starts)  # not later than the first
            of_block = {"ids": ids, "sizes": sizes, "prints": prints, "repeated": np.sort(rest[~tie]).astype(np.uint32),
                        "tied": rest[tie].astype(np.uint32), "leaders": leaders[tie].astype(np.uint32)}
            places = np.sort(by_key[first])
            groups = (every[places] >> np.uint64(32) >> np.uint64(32 - bits)).astype(np.min_scalar_type((1 << bits) - 1))
            places = places[np.argsort(groups, kind="stable")]
            edges = np.append(0, np.cumsum(np.bincount(groups, minlength=1 << bits)))
            name = sha256(ids.tobytes() + prints.tobytes()).hexdigest()
            home = int(name[:8], 16) % (1 << bits)  # the group that passes on what is known here already
            owner, starts = _owners(places, sizes)
            keys, rows = every[places] & np.uint64((1 << 64 - bits) - 1), []
            for part, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
                if b > a or part == home:
                    row = {"part": part, "block": name, "home": part == home, "keys": packed(keys[a:b]),
                           "order": _order(ids[owner[a:b]], places[a:b], starts[a:b])}
                    rows.append(row | {name: packed(values) for name, values in of_block.items()} if part == home else row)
                if len(rows) == _ROWS or rows and part == len(edges) - 2:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows = []

    return split


def _owners(places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the first word of windows that are numbered through a block."""
    ends = np.cumsum(sizes, dtype=np.int64)
    owner = np.searchsorted(ends, places, side="right")
    return owner, (places - ends[owner] + sizes[owner]).astype(np.int32)


def _order(ids: np.ndarray, places: np.ndarray, starts: np.ndarray) -> bytes:
    """The doc_ids, ascending places and first words of windows, compressed as steps."""
    steps = packed(_steps(ids)) + packed(_steps(places).astype(np.uint32)) + packed(starts)
    return pa.compress(steps, codec="zstd", asbytes=True)


def _ordered(order: bytes, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The doc_ids, places and first words of ``count`` windows."""
    steps = pa.decompress(order, 16 * count, codec="zstd", asbytes=True)
    ids, places, starts = steps[:8 * count], steps[8 * count:12 * count], steps[12 * count:]
    return np.cumsum(unpacked(ids, np.int64)), _places(places), unpacked(starts, np.int32)


def _steps(values: np.ndarray) -> np.ndarray:
    return np.append(values[:1], values[1:] - values[:-1])


def _places(steps: bytes) -> np.ndarray:
    return np.cumsum(unpacked(steps, np.uint32), dtype=np.uint32)


def _repeats(group: pa.Table) -> pa.Table:
    """Windows of one group whose words also begin earlier, one row for each block."""
    rows = group.select(["keys", "order", "repeated"]).to_pylist()
    parts = [unpacked(row["keys"], np.uint64) for row in rows]
    cuts = np.cumsum([0, *map(len, parts)])
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    shared = np.sort(order[np.append(same, False) | np.insert(same, 0, False)]) if len(keys) else order
    within = np.searchsorted(shared, cuts)
    ids, places, starts = (np.concatenate(side) for side in zip(*(
        [side[shared[a:b] - cut] for side in _ordered(row["order"], len(part))]
        for row, part, cut, a, b in zip(rows, parts, cuts, within, within[1:]))))
    order = np.lexsort((starts, ids, keys[shared]))
    ordered = keys[shared][order]
    begins = np.diff(ordered, prepend=~ordered[:1]) != 0
    first = order[np.flatnonzero(begins)[np.cumsum(begins) - 1]] if len(order) else order
    later = np.zeros(len(shared), dtype=bool)
    later[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    found = [np.append(places[a:b][later[a:b]], unpacked(row["repeated"] or b"", np.uint32))
             for row, a, b in zip(rows, within, within[1:])]
    return pa.table({"block": group["block"], **{name: group[name] for name in _HOME},
                     "places": pa.array([packed(_steps(np.sort(f))) for f in found], pa.binary())})


def _runs(block: pa.Table) -> pa.Table:
    """Repeated windows of one block by row, as runs of first words: begin, end, begin, end."""
    rows = block.to_pylist()
    home = next(row for row in rows if row["ids"] is not None)
    places = np.concatenate([_places(row["places"]) for row in rows])
    tied = unpacked(home["tied"], np.uint32)[np.isin(unpacked(home["leaders"], np.uint32), places)]
    places = np.unique(np.append(places, tied)).astype(np.int64)
    owner, starts = _owners(places, unpacked(home["sizes"], np.int32))
    begins = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != 1))
    ends = np.append(begins[1:], len(starts))[:len(begins)] - 1
    runs = np.stack([starts[begins], starts[ends] + 1], axis=1).reshape(-1)
    cuts = np.flatnonzero(np.diff(owner[begins], prepend=-1))
    lists = pa.ListArray.from_arrays(pa.array(2 * np.append(cuts, len(begins)).astype(np.int32)),
                                     pa.array(runs, pa.int32()))
    of = owner[begins][cuts]
    return pa.table({"owner": pa.array(unpacked(home["ids"], np.int64)[of], pa.int64()),
                     "print": pa.array(unpacked(home["prints"], np.int64)[of], pa.int64()), "runs": lists})


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Drop every word in a run of ``length`` words that also begins earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before it in the same document.
    Returns doc_id, n_words, n_removed and kept_text, the other words joined by one space.
    Null texts have no words; a null doc_id comes before all others.  Rows that share a
    doc_id, or have none, are ordered by the passage's first word alone: where that is the
    same, no copy is earlier and all stay, so a repeated row is no repeat of itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumns(
        {"owner": F.coalesce("doc_id", F.lit(_LEAST)), "print": F.xxhash64("text")})
    runs = texts.select("owner", "print", "text").mapInArrow(
        _suffixes(length, _group_bits(texts)), _SUFFIXES).groupBy("part").applyInArrow(_repeats, _FOUND).groupBy(
        "block").applyInArrow(_runs, _RUNS).groupBy("owner", "print").agg(
        F.first("runs").alias("runs"))  # equal rows have equal runs

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, found in in_parts(batches):
            rows = [_kept(text, runs, length) for text, runs in zip(text_bytes(column), found)]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())],
                names=["n_words", "n_removed", "kept_text"])

    kept = F.arrow_udf(cut, "n_words long, n_removed long, kept_text string")
    return texts.join(runs, ["owner", "print"], "left").select(
        "doc_id", kept("text", "runs").alias("kept")).select("doc_id", "kept.*")


def _kept(text: bytes, runs: pa.ListScalar, length: int) -> tuple[int, int, bytes]:
    parts = text.split()
    if not runs.is_valid:
        return len(parts), 0, b" ".join(parts)
    stays = np.ones(len(parts), dtype=bool)
    for begin, end in runs.values.to_numpy(zero_copy_only=False).reshape(-1, 2):
        stays[begin:end + length - 1] = False
    return len(parts), int(len(parts) - stays.sum()), b" ".join(compress(parts, stays))
