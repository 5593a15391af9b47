"""Encode texts with a sentence piece model, with the bytes of the source that each piece stands for.

The normaliser walks through a text and replaces at each place the longest
prefix that the model's compiled character map knows.  It notes where in the
source each byte of its output came from, so every piece can be traced to a
span of the original text.  Pieces are merged within chunks that no piece of
the vocabulary crosses, and each distinct chunk is merged once.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cdrlake.llm.text import with_text_columns

#: Distinct chunks whose pieces one Python worker keeps at a time.
CACHED_CHUNKS = 500_000

#: Characters from which a chunk's pairs are kept in a queue instead of a list.
LONG_CHUNK = 100

#: How the model writes a space.
SPACE = "▁"

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

_SIGNS = "\x00-\x09\x0b-\x1f!-@\\[-`{-\xbf -⯿　-〿"
#: Ways to cut a text into chunks, from fine to none; spaces go with what follows them.
CHUNKS = (rf" *[^{_SIGNS} \n]+| *[{_SIGNS}]+| +|\n", r" *[^ \n]+| +|\n", r"(?s).+")


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield tag >> 3, data[at:at + size]
            at += size


class CharacterMap:
    """The compiled map of a normaliser: a double-array trie of prefixes, and what they become."""

    def __init__(self, blob: bytes) -> None:
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.outputs = blob[4 + size:]

    @staticmethod
    def _step(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def replace(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the longest known prefix at a place, else of the one character there."""
        first = data[at]
        size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
        found = size, data[at:at + size]
        if self.units:
            node = self._step(self.units[0])
            for end in range(at, len(data)):
                node ^= data[end]
                unit = self.units[node]
                if unit & 0x800000FF != data[end]:
                    break
                node ^= self._step(unit)
                if unit >> 8 & 1:
                    begin = self.units[node] & 0x7FFFFFFF
                    found = end + 1 - at, self.outputs[begin:self.outputs.index(0, begin)]
        return found


class PieceEncoder:
    """Pieces of whole texts under one model of the BPE kind that spells unknown characters in bytes."""

    def __init__(self, model: bytes) -> None:
        pieces, options, trainer = [], {}, {}
        for field, value in message_fields(model):
            if field == 1:
                pieces.append(dict(message_fields(value)))
            elif field == 2:
                trainer |= dict(message_fields(value))
            elif field == 3:
                options |= dict(message_fields(value))
        texts = [piece[1].decode().replace(SPACE, " ") for piece in pieces]
        kinds = [piece.get(3, NORMAL) for piece in pieces]
        if trainer.get(3, 1) != 2 or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE} or kinds.count(BYTE) != 256:
            raise ValueError("the model must be of the BPE kind, with byte pieces and no pieces given by the user")
        self.map = CharacterMap(options.get(2, b""))
        self.prefixed, self.collapses = bool(options.get(3, 1)), bool(options.get(4, 1))
        normal = [i for i, kind in enumerate(kinds) if kind == NORMAL]
        self.ids = {texts[i]: i for i in normal}
        self.costs = {texts[i]: -struct.unpack("<f", pieces[i].get(2, bytes(4)))[0] for i in normal}
        self.bytes = {int(texts[i][3:5], 16): i for i, kind in enumerate(kinds) if kind == BYTE}
        #: What each id decodes to.
        self.spelled = [{NORMAL: text.encode(), UNKNOWN: " ⁇ ".encode(), CONTROL: b""}.get(kind, b"") for text, kind in zip(texts, kinds)]
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.sizes = np.fromiter(map(len, self.spelled), np.int64, len(texts))
        self.chunks = next(cut for cut in map(re.compile, CHUNKS) if all(len(cut.findall(texts[i])) == 1 for i in normal))
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in the source.

        Where the map is empty and spaces are kept, only the space in front is new.
        """
        prefix = " " if self.prefixed and text else ""
        if not self.map.units and not self.collapses and SPACE not in text:
            source = np.arange(len(text.encode()) + 1)
            return prefix + text, np.append(0, source) if prefix else source
        data, made, source, at = text.encode(), bytearray(), [], 0
        spaced = self.collapses  # the source's own SPACE signs are written like spaces, but not dropped as surplus ones
        while at < len(data):
            size, new = self.map.replace(data, at)
            if spaced:
                new = new.lstrip(b" ")
            if new:
                if prefix and not made:
                    new = b" " + new
                written = new.replace(SPACE.encode(), b" ")
                made += written
                source += [at] * len(written)
                spaced = self.collapses and new[-1:] == b" "
            at += size
        end = len(data)
        while self.collapses and made and made[-1] == 32:
            made.pop()
            end = source.pop()
        return made.decode(), np.array([*source, end])

    def merged(self, chunk: str) -> list[int]:
        """Ids of a chunk: the best known pair of neighbours is joined first, the leftmost among equals."""
        found = []
        for part in (self._joined if len(chunk) < LONG_CHUNK else self._joined_by_queue)(chunk):
            if part in self.ids:
                found.append(self.ids[part])
            else:
                found += [self.bytes[byte] for byte in (SPACE if part == " " else part).encode()]
        return found

    def _joined(self, chunk: str) -> list[str]:
        cost, never = self.costs.get, float("inf")
        parts, costs = list(chunk), [cost(chunk[i:i + 2], never) for i in range(len(chunk) - 1)]
        while costs and (least := min(costs)) < never:
            i = costs.index(least)
            parts[i] += parts.pop(i + 1)
            del costs[i]
            if i < len(costs):
                costs[i] = cost(parts[i] + parts[i + 1], never)
            if i:
                costs[i - 1] = cost(parts[i - 1] + parts[i], never)
        return parts

    def _joined_by_queue(self, chunk: str) -> Iterator[str]:
        """The same for long chunks, whose work must not grow with the square of their length."""
        costs, parts, n = self.costs, list(chunk), len(chunk)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(costs[pair], i, pair) for i in range(n - 1) if (pair := chunk[i:i + 2]) in costs]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = right[i]
            if j == n or not parts[i] or parts[i] + parts[j] != pair:
                continue  # one of the two has been joined with another
            parts[i], parts[j] = pair, ""
            after = right[i] = right[j]
            if after < n:
                left[after] = i
            for first, second in ((left[i], i), (i, after)):
                if first >= 0 and second < n and (longer := parts[first] + parts[second]) in costs:
                    heapq.heappush(queue, (costs[longer], first, longer))
        return filter(None, parts)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text, and where in its bytes each piece starts and the last one ends."""
        normal, source = self.normalise(text)
        chunks = self.chunks.findall(normal)
        new = set(chunks).difference(self.known)
        if len(self.known) + len(new) > CACHED_CHUNKS:
            self.known.clear()
            new = set(chunks)
        for chunk in new:
            self.known[chunk] = array("i", self.merged(chunk)).tobytes()
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32)
        return ids, source[np.append(0, np.cumsum(self.sizes[ids]))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the pieces, without the space that the encoder puts in front."""
        parts = list(map(self.spelled.__getitem__, ids.tolist()))
        for k, part in enumerate(parts if self.prefixed or self.collapses else []):
            parts[k] = part.removeprefix(b" ")
            if parts[k] or not self.collapses:
                break
        return b"".join(parts).decode(errors="replace")


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with ``piece_ids``, ``piece_starts`` and ``decoded``, replacing columns of these names.

    ``model`` is the content of a model file.  ``piece_starts`` has the place of
    each piece in the text's bytes and, last, the end of the text that was read.
    A missing or empty text has no pieces.
    """
    def encoder():
        pieces = PieceEncoder(model)

        def encode(texts: list[str]) -> list[pa.Array]:
            found = [pieces.encode(text) for text in texts]
            return [pa.array([ids for ids, _ in found], pa.list_(pa.int32())),
                    pa.array([starts.astype(np.int32) for _, starts in found], pa.list_(pa.int32())),
                    pa.array([pieces.decode(ids) for ids, _ in found], pa.string())]
        return encode

    return with_text_columns(documents, {"piece_ids": "array<int>", "piece_starts": "array<int>", "decoded": "string"}, encoder)


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens, and the checksums of the ids (in decimal, joined by commas) and of the decoded text."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def encoder():
        pieces = PieceEncoder(model)
        decimal = [str(i) for i in range(len(pieces.spelled))]

        def encode(texts: list[str]) -> list[pa.Array]:
            found = [pieces.encode(text)[0] for text in texts]
            return [pa.array(map(len, found), pa.int64()),
                    pa.array([digest(",".join(map(decimal.__getitem__, ids.tolist()))) for ids in found], pa.string()),
                    pa.array([digest(pieces.decode(ids)) for ids in found], pa.string())]
        return encode

    return with_text_columns(documents.select("doc_id", "text"), {
        "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, encoder).drop("text")
