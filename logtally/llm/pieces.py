"""SentencePiece encoding that knows which bytes of the original text every piece covers.

A text is first normalised: from left to right, the longest prefix that the
model's compiled character map knows is replaced, and for every character
written the place it came from is noted. Spaces then become the visible mark
``MARK``. The result is cut before every mark, since no piece reaches over one,
and each cut is merged pair by pair, best piece first. Characters without a
piece of their own become one piece for each byte.

Edge cases: null and empty texts have no pieces, and decode to an empty text;
a very long text takes time in proportion to its length. Models of another kind
than BPE with byte fallback, or with pieces that users defined, are refused.
"""

from __future__ import annotations

import codecs
import math
import re
import struct
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MARK = "▁"
#: Cuts remembered by one worker (some 80 MB at most), and the longest that are.
REMEMBERED, LONGEST = 250_000, 64
#: Bytes of text, or pieces, that a worker turns into one batch of rows.
PORTION = 1 << 21

_NORMAL, _BYTE = 1, 6
_LENGTH_BITS = 32


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at : at + size]
        at += size


def _character_map(compiled: bytes) -> dict[str, str]:
    """All replacements of a compiled character map: a double-array trie, then the texts it points to."""
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts = compiled[4 + size :]

    labels, ends = units & 0x800000FF, units & 256
    children = (units >> 10) << ((units & 512) >> 6)
    letters = np.arange(1, 256)

    found = {}
    open_nodes = [(b"", children[0])]
    while open_nodes:
        prefix, base = open_nodes.pop()
        places = base ^ letters
        places = places[places < len(units)]
        for place in places[labels[places] == places ^ base].tolist():
            key, below = prefix + bytes([place ^ base]), place ^ children[place]
            if ends[place]:
                start = units[below] & 0x7FFFFFFF
                found[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
            open_nodes.append((key, below))
    return found


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


class Model:
    """What a model file says: pieces with scores, the character map, how to treat spaces."""

    def __init__(self, content: bytes) -> None:
        trainer, normalizer, pieces = {}, {}, []
        for field, value in _fields(content):
            if field == 1:
                pieces.append(dict(_fields(value)))
            elif field in (2, 3):
                (trainer if field == 2 else normalizer).update(_fields(value))
        kinds = [piece.get(3, _NORMAL) for piece in pieces]
        if trainer.get(3) != 2 or not trainer.get(35) or not set(kinds) <= {1, 2, 3, 6}:
            raise ValueError("the model must be BPE with byte fallback and without user-defined pieces")
        texts = [piece[1].decode() for piece in pieces]
        self.ids = {text: i for i, text in enumerate(texts) if kinds[i] == _NORMAL}
        self.costs = {text: -struct.unpack("<f", pieces[i][2])[0] for text, i in self.ids.items()}
        self.byte_ids = {int(text[1:-1], 16): i for i, text in enumerate(texts) if kinds[i] == _BYTE}
        spelled = {i: text.replace(MARK, " ").encode() for text, i in self.ids.items()}
        spelled |= {i: bytes([byte]) for byte, i in self.byte_ids.items()}
        self.spelled = [spelled.get(i, b"") for i in range(len(texts))]
        self.replacements = _character_map(normalizer.get(2, b""))
        self.add_prefix = bool(normalizer.get(3, 1))
        self.squeeze = bool(normalizer.get(4, 1))
        self.crossing = any(MARK in text.lstrip(MARK) for text in self.ids)
        self.remembered = _Remembered(self)
        self._prepare()

    def _prepare(self) -> None:
        lengths: dict[str, set[int]] = {}
        for text in self.replacements:
            lengths.setdefault(text[0], set()).add(len(text))
        self.lengths = {first: sorted(sizes, reverse=True) for first, sizes in lengths.items()}
        self.first = re.compile("[" + "".join(map(re.escape, lengths)) + "]") if lengths else None

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text the pieces spell, and for each of its characters and its end the byte it came from."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        starts = np.concatenate([[0], np.cumsum(widths)])
        if self.first:
            text, places = self._replace(text)
            starts = starts[places]
        if self.squeeze:
            kept = np.frombuffer(text.encode("utf-32-le"), np.uint32) != 32
            kept[1:] |= kept[:-1]
            last = len(text.rstrip(" "))
            kept[last:] = False
            text = re.sub(" +", " ", text.strip(" "))
            starts = np.append(starts[:-1][kept], starts[last])
        text = text.replace(" ", MARK)
        if text and self.add_prefix:
            text, starts = MARK + text, np.concatenate([starts[:1], starts])
        return text, starts

    def _replace(self, text: str) -> tuple[str, np.ndarray]:
        out, places, done = [], [], 0
        while match := self.first.search(text, done):
            start = match.start()
            out.append(text[done:start])
            places.append(np.arange(done, start))
            tried = (text[start : start + size] for size in self.lengths[match[0]])
            prefix = next((prefix for prefix in tried if prefix in self.replacements), match[0])
            written = self.replacements.get(prefix, prefix)
            out.append(written)
            places.append(np.full(len(written), start))
            done = start + len(prefix)
        out.append(text[done:])
        places.append(np.arange(done, len(text) + 1))
        return "".join(out), np.concatenate(places).astype(np.int64)

    def _merge(self, text: str) -> list[str]:
        """The pieces of a normalised text: neighbours merge, best piece first, then the leftmost."""
        if len(text) > LONGEST:
            return self._merge_long(text)
        parts, cost = list(text), self.costs.get
        costs = [cost(text[at : at + 2], math.inf) for at in range(len(text) - 1)]
        while costs and (least := min(costs)) < math.inf:
            at = costs.index(least)
            parts[at] += parts.pop(at + 1)
            del costs[at]
            if at < len(costs):
                costs[at] = cost(parts[at] + parts[at + 1], math.inf)
            if at:
                costs[at - 1] = cost(parts[at - 1] + parts[at], math.inf)
        return parts

    def _merge_long(self, text: str) -> list[str]:
        """The same with a heap of neighbours, whose time hardly grows faster than the text."""
        parts, costs = list(text), self.costs
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def consider(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                merged = parts[left] + parts[after[left]]
                if merged in costs:
                    heappush(waiting, (costs[merged], left, merged))

        for left in range(len(parts)):
            consider(left)
        while waiting:
            _, left, merged = heappop(waiting)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != merged:
                continue
            parts[left], parts[right] = merged, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            consider(before[left])
            consider(left)
        return [part for part in parts if part]

    def numbers(self, cut: str) -> tuple[int, ...]:
        """Ids of a cut's pieces, with the characters each covers in the upper bits."""
        out = []
        for piece in self._merge(cut):
            number = self.ids.get(piece)
            if number is not None:
                out.append(number | len(piece) << _LENGTH_BITS)
            else:
                # The last byte stands for the character.
                out += [self.byte_ids[byte] for byte in piece.encode()]
                out[-1] |= len(piece) << _LENGTH_BITS
        return tuple(out)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text's pieces, and the bytes between them: piece ``i`` covers ``i`` to ``i + 1``."""
        normal, starts = self.normalise(text)
        cuts = [normal] if self.crossing else re.findall(f"{MARK}+[^{MARK}]*|[^{MARK}]+", normal)
        both = np.fromiter(chain.from_iterable(map(self.remembered.__getitem__, cuts)), np.int64)
        ends = np.cumsum(both >> _LENGTH_BITS)
        return (both & 0xFFFFFFFF).astype(np.int32), starts[np.append(0, ends)].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids spell; bytes that are no character become U+FFFD."""
        codecs.register_error("each-byte", _each_byte)
        spelled = b"".join(map(self.spelled.__getitem__, ids.tolist()))
        text = spelled.decode("utf-8", "each-byte")
        return text[1:] if text[:1] == " " and (self.add_prefix or self.squeeze) else text


class _Remembered(dict[str, tuple[int, ...]]):
    """What ``Model.numbers`` gives for short cuts, worked out when first asked for."""

    def __init__(self, model: Model) -> None:
        self.model = model

    def __missing__(self, cut: str) -> tuple[int, ...]:
        found = self.model.numbers(cut)
        if len(cut) <= LONGEST:
            if len(self) >= REMEMBERED:
                for old in list(islice(self, REMEMBERED // 2)):
                    del self[old]
            self[cut] = found
        return found


_loaded: dict[bytes, Model] = {}


def _load(content: bytes) -> Model:
    """The model, built once in each worker."""
    if content not in _loaded:
        _loaded.clear()
        _loaded[content] = Model(content)
    return _loaded[content]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(part) for part in parts], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(parts))


def _portions(sizes: Iterable[int]) -> Iterator[slice]:
    """Neighbouring rows that together reach ``PORTION``; a larger row stands alone or ends its portion."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= PORTION:
            yield slice(start, end)
            start, total = end, 0
    if end > start:
        yield slice(start, end)


def encode(docs: DataFrame, content: bytes) -> DataFrame:
    """``doc_id``, the ``ids`` of the text's pieces, and ``offsets``, the bytes between them.

    ``content`` is the model file. Piece ``i`` covers the UTF-8 bytes of the text
    from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(content)
        for batch in batches:
            texts = batch.column("text")
            for rows in _portions(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                size = rows.stop - rows.start
                found = [model.encode(text or "") for text in texts.slice(rows.start, size).to_pylist()]
                yield pa.record_batch(
                    [batch.column("doc_id").slice(rows.start, size), *(_lists(list(parts)) for parts in zip(*found))],
                    names=["doc_id", "ids", "offsets"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, ids array<int>, offsets array<int>"
    )


def decode(encoded: DataFrame, content: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` spell; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(content)
        for batch in batches:
            ids = batch.column("ids")
            for rows in _portions(pc.fill_null(pc.list_value_length(ids), 0).to_pylist()):
                part = batch.slice(rows.start, rows.stop - rows.start)
                texts = [
                    model.decode(row.values.to_numpy()) if row.is_valid else "" for row in part.column("ids")
                ]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", StringType())]))
