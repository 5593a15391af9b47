"""Encode texts as BPE tokens and decode them, from a public tokenizer file.

The distinct words of a batch go into a trie.  The encoding of a prefix is the
encoding of a shorter prefix plus one last token, so one walk over the trie
finds the last token of every prefix once, however many words share it.  Each
task reads the vocabulary itself and no rows are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import re
import string
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cdrlake.llm.text import with_text_columns

#: Distinct words whose tokens one Python worker keeps at a time.
CACHED_WORDS = 300_000


class WordEncoder:
    """Tokens of single words under the merges of one vocabulary.

    Words and tokens are held as plain strings in which ``END`` stands for the
    end-of-word suffix.  It belongs to the character before it.
    """

    END = "\0"

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str) -> None:
        def plain(token: str) -> str:
            ends = suffix and token.endswith(suffix) and token != suffix
            return token[:-len(suffix)] + self.END if ends else token

        self.end = self.END if suffix else ""
        self.ids = {plain(token): i for token, i in vocabulary.items()}
        self.ranks: dict[tuple[str, str], int] = {}
        self.made_from: dict[str, tuple[str, str]] = {}
        for rank, merge in enumerate(merges):
            left, right = map(plain, merge.split(" ") if isinstance(merge, str) else merge)
            self.ranks[left, right] = rank
            self.made_from.setdefault(left + right, (left, right))
        # How long a token that ends in these two characters can be.
        self.reach: dict[str, int] = {}
        for token in self.ids:
            self.reach[token[-2:]] = max(self.reach.get(token[-2:], 0), len(token))
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that lie at the left (0) or right (1) end of ``token`` while it is merged.

        Smallest first, each with the rank of the merge that takes it in.
        """
        parts = self.edges.get((token, side))
        if parts is None:
            parts, part, rank = [], token, float("inf")
            while True:
                parts.append((part, rank))
                halves = self.made_from.get(part)
                if halves is None:
                    break
                part, rank = halves[side], self.ranks[halves]
            parts.reverse()
            self.edges[token, side] = parts
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether two tokens can be neighbours: no merge ever crosses the border between them.

        Merges happen in order of rank, and the leftmost first among equals.
        """
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= CACHED_WORDS:
                self.fits.clear()
            before, after, i, j, known = self.edge(left, 1), self.edge(right, 0), 0, 0, True
            while known:
                (a, taken_a), (b, taken_b) = before[i], after[j]
                across = self.ranks.get((a, b))
                if across is not None and across < taken_a and across <= taken_b:
                    known = False
                elif taken_a == taken_b == float("inf"):
                    break
                elif taken_a <= taken_b:
                    i += 1
                else:
                    j += 1
            self.fits[left, right] = known
        return known

    def encode(self, words: set[str]) -> dict[str, list[int]]:
        """Token ids of each word.

        Sorted words visit the trie depth first: ``last`` holds the last token
        of each prefix on the way to the present node, and a word starts from
        the prefix that it shares with the one before it.
        """
        found: dict[str, list[int]] = {}
        path, last = "", []
        for word in sorted(words):
            full = word + self.end
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(word)):
                last.append(self._last_token(full, end, last))
            # The last character and the end of the word are one step.
            del last[len(word) - 1:]
            token, end, ids = self._last_token(full, len(full), last), len(full), []
            while True:
                ids.append(self.ids[token])
                end -= len(token)
                if not end:
                    break
                token = last[end - 1]
            ids.reverse()
            found[word] = ids
            path = word[:-1]
        return found

    def _last_token(self, word: str, end: int, last: list[str]) -> str:
        for start in range(max(0, end - self.reach.get(word[max(0, end - 2):end], 1)), end):
            token = word[start:end]
            if token in self.ids and (not start or self.fit(last[start - 1], token)):
                return token
        raise ValueError(f"the vocabulary lacks {word[end - 1]!r}")


class TextEncoder:
    """Token ids of whole texts for a vocabulary whose words never span white space."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        self.normalize, self.pieces = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.words = WordEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.known: dict[str, bytes] = {}
        # Most chunks are ASCII letters between signs.  They need no library call if the tokenizer parts them there.
        # An apostrophe can start a word, and a special token begins with one of the signs left out.
        signs = "".join(re.escape(c) for c in string.punctuation if c != "'" and c not in {t[0] for t in self.special})
        expected = self._split("-(aB),") == ["-(", "ab", "),"]
        self.plain = re.compile(f"([{signs}]*)([A-Za-z]+)([{signs}]*)" if expected else r"(?!)").fullmatch

    def _split(self, chunk: str) -> list:
        """The words of a chunk between spaces, and the ids of special tokens in it."""
        found: list = []
        for piece in self.at_special.split(chunk) if self.at_special else [chunk]:
            if piece in self.special:
                found.append(self.special[piece])
            elif piece:
                found += [word for word, _ in self.pieces.pre_tokenize_str(self.normalize.normalize_str(piece))]
        return found

    def _learn(self, chunks: set[str]) -> None:
        """Find the ids of chunks between spaces, all their distinct words in one trie."""
        parts = {}
        for chunk in chunks:
            plain = self.plain(chunk)
            parts[chunk] = [word for word in (plain[1], plain[2].lower(), plain[3]) if word] if plain else self._split(chunk)
        ids = self.words.encode({word for own in parts.values() for word in own if isinstance(word, str)})
        for chunk, own in parts.items():
            flat = ids[own[0]] if len(own) == 1 and own[0] in ids else [
                i for word in own for i in (ids[word] if isinstance(word, str) else (word,))]
            self.known[chunk] = struct.pack(f"<{len(flat)}I", *flat)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each, lowest byte first."""
        # Split twice: the chunks of many texts at once would take several times the memory of the texts.
        split = lambda text: text.replace("\n", " ").split(" ")
        chunks: set[str] = set()
        for text in texts:
            chunks.update(split(text))
        new = chunks.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = chunks
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, split(text))) for text in texts]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded``, replacing columns of these names.

    ``definition`` is the text of a tokenizer file of the BPE kind whose words
    end in a suffix.  A missing or empty text has no tokens.
    """
    return _with_tokens(documents, definition, {"token_ids": "array<int>", "decoded": "string"}, lambda ids, decoded: [
        pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())), pa.array(decoded, pa.string())])


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_tokens, and the checksums of the ids (four bytes each, lowest first) and of the decoded text."""
    return _with_tokens(documents.select("doc_id", "text"), definition, {
        "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, lambda ids, decoded: [
            pa.array([len(x) // 4 for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string())]).drop("text")


def _with_tokens(documents: DataFrame, definition: str, added: dict[str, str],
                 columns: Callable[[list[bytes], list[str]], list[pa.Array]]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def start():
        encoder = TextEncoder(shared.value)

        def encode(texts: list[str]) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return columns(ids, [encoder.decode(x) for x in ids])
        return encode

    return with_text_columns(documents, added, start)
