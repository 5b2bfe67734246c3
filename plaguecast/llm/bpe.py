"""Byte-pair encoding and decoding of whole texts with a public tokenizer's merge list.

The encoder is a transducer with bounded lookahead.  Text to the right of a position can
change the tokens to its left only through a chain of merges of rising rank, each crossing
one more token.  The longest such chain in the merge list is its *sufficient lookahead*:
tokens that end at least that many bytes before the end of what has been read are final.
Long pieces are therefore read in windows and their tokens emitted as soon as they are
final; memory does not grow with the length of a piece.  The decoder turns token ids to
bytes and bytes to text block by block, and carries unfinished characters over.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaguecast.llm.arrays import in_parts

_BLANK = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A blank and the run of other characters behind it, or blanks alone.  The pieces that may
#: be merged never cross these chunks.
_CHUNKS = re.compile(rf" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
#: The split pattern of byte-level tokenizers, within a chunk.
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_BLANK}\p{{L}}\p{{N}}]+|[{_BLANK}]+")
_REMEMBERED = 1 << 17
_DECODED_AT_ONCE = 1 << 16


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: list[int]) -> int:
    """Bytes that must follow a token's end before no further text can change the token.

    ``merges`` lists (left, right, merged) ids by rank and ``sizes`` the bytes of each id.
    A merge extends a chain of earlier merges whose left part begins its own right part.
    """
    begins: dict[int, int] = {}  # id -> the id that it begins with
    reach: dict[int, int] = {}  # left part -> bytes that the longest chain so far changes
    for left, right, merged in merges:
        begins.setdefault(merged, left)
        longest, part = 0, right
        while part is not None:
            longest = max(longest, reach.get(part, 0))
            part = begins.get(part)
        reach[left] = max(reach.get(left, 0), longest + sizes[left])
    return max(reach.values(), default=0)


class Codec:
    """Encoder and decoder of one merge list, given as the text of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        letters, model = byte_letters(), tokenizer["model"]
        ids = model["vocab"]
        self.bytes_of = {k: bytes(letters[c] for c in token) for token, k in ids.items()}
        self.first = {self.bytes_of[k][0]: k for k in ids.values() if len(self.bytes_of[k]) == 1}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.made = [c for _, _, c in merges]
        self.ranks = [{} for _ in range(max(ids.values()) + 1)]  # left id -> right id -> rank
        for rank, (a, b, _) in enumerate(merges):
            self.ranks[a][b] = rank
        sizes = [len(self.bytes_of.get(k, b"")) for k in range(max(ids.values()) + 1)]
        self.lookahead = sufficient_lookahead(merges, sizes)
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.bytes_of |= {k: content.encode() for content, k in self.special.items()}
        longest = sorted(map(re.escape, self.special), key=len, reverse=True)
        self._specials = re.compile(f"({'|'.join(longest)})") if longest else None
        self._chunks = _Memory(self._chunk)

    def merged(self, piece: bytes) -> list[int]:
        """Tokens of a whole piece: merge the pair of lowest rank, leftmost first."""
        ids = list(map(self.first.__getitem__, piece))
        ranks, none = self.ranks, len(self.made)
        pairs = [ranks[a].get(b, none) for a, b in zip(ids, ids[1:])]
        while pairs and (best := min(pairs)) < none:
            k = pairs.index(best)
            ids[k] = token = self.made[best]
            del ids[k + 1], pairs[k]
            if k:
                pairs[k - 1] = ranks[ids[k - 1]].get(token, none)
            if k < len(pairs):
                pairs[k] = ranks[token].get(ids[k + 1], none)
        return ids

    def stream(self, piece: bytes) -> Iterator[int]:
        """Tokens of a piece of any length, emitted once no later byte can change them."""
        start, step = 0, 2 * self.lookahead + 256
        while start < len(piece):
            ids = self.merged(piece[start:start + step])
            last = start + step >= len(piece)
            final = len(piece) if last else start + step - self.lookahead
            for token in ids:
                end = start + len(self.bytes_of[token])
                if end > final:
                    break
                start = end
                yield token

    def _chunk(self, chunk: str) -> bytes:
        pieces = [chunk] if chunk[1:].isalpha() and chunk[0] == " " else _PIECES.findall(chunk)
        if len(pieces) > 1:
            return b"".join([self._chunks[piece] for piece in pieces])
        piece = chunk.encode()
        return array("i", self.merged(piece) if len(piece) <= self.lookahead else self.stream(piece)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the strings of special tokens become those tokens."""
        parts = self._specials.split(text) if self._specials else [text]
        ids = [np.int32(self.special[part]).tobytes() if k % 2 else
               b"".join(map(self._chunks.__getitem__, _CHUNKS.findall(part)))
               for k, part in enumerate(parts)]
        return np.frombuffer(b"".join(ids), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, special tokens included; impossible bytes become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [state.decode(b"".join(map(self.bytes_of.__getitem__,
                                           ids[k:k + _DECODED_AT_ONCE].tolist())))
                 for k in range(0, len(ids), _DECODED_AT_ONCE)]
        return "".join([*parts, state.decode(b"", final=True)])


class _Memory(dict):
    """Results of a function by argument: the latest, for short arguments, in two generations."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function, self._older = function, {}

    def __missing__(self, key: str):
        value = self._older.get(key)
        if value is None:
            value = self._function(key)
        if len(key) <= 64:
            if len(self) >= _REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value


def encoded(spark: SparkSession, docs: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """Add the token ids of column ``text``; null counts as the empty text, without tokens.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file on this machine.  A
    column named as ``ids`` is replaced; all others stay as they are.
    """
    definition = _definition(spark, tokenizer)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(definition.value)  # for one task: workers live on and would keep its memory
        for texts in batches:
            yield _lists([codec.encode(text.as_py() or "") for text in texts])

    return docs.withColumn(ids, encode(F.col("text")))


def decoded(spark: SparkSession, docs: DataFrame, tokenizer: str, ids: str = "token_ids",
            text: str = "decoded_text") -> DataFrame:
    """Add the text of the token ids in column ``ids``; null counts as no tokens."""
    definition = _definition(spark, tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(definition.value)
        for lists in batches:
            filled = lists.fill_null([]) if lists.null_count else lists
            values = filled.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *filled.value_lengths().to_pylist()])
            yield pa.array([codec.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return docs.withColumn(text, decode(F.col(ids)))


def round_trip(spark: SparkSession, docs: DataFrame, tokenizer: str, ids: str = "token_ids",
               text: str = "decoded_text") -> DataFrame:
    """Add the token ids of column ``text`` and the text that they decode to.

    The result is that of :func:`encoded` and :func:`decoded`; both run in the same Python
    worker with one codec, so that each task holds the vocabulary and its memory once.
    """
    definition = _definition(spark, tokenizer)

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(definition.value)
        for texts in in_parts(batches):
            rows = [codec.encode(value.as_py() or "") for value in texts]
            yield pa.StructArray.from_arrays(
                [_lists(rows), pa.array(map(codec.decode, rows), pa.string())], names=["ids", "text"])

    result = docs.withColumn("round trip", both(F.col("text")))
    return result.withColumns({ids: F.col("round trip.ids"), text: F.col("round trip.text")}).drop("round trip")


def _definition(spark: SparkSession, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))
