"""Byte-pair encoding by dynamic programming over the prefixes of each word.

Every prefix of a word has one encoding, so it has one last token.  That token
is the only vocabulary entry ending there that may follow the last token of the
prefix before it.  An automaton with suffix links over the vocabulary lists the
entries ending at each position, a test on the merge rules picks the right one,
and following the last tokens backwards gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketscout.llm.text import FOLD

#: Pieces of text whose ids a worker remembers in each of two halves.
REMEMBERED = 300_000

_LATEST = 1 << 62

#: Stands for the last token where a word starts.
_START = (-1, 0)
#: A character that no token has, as those stand for bytes and last bytes.
_BETWEEN = chr(512)

#: Lower-case letters in UTF-8 that normalisation leaves as they are.
_LATIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: ASCII characters that are no letters.
_MARKS = bytes(b for b in range(128) if not chr(b).isalpha())


def _byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies, with that byte.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes with a ``tokenizers`` file of the kind "BPE with word ends".

    Supports its NFC and lower-case normalisers, one split pattern, byte-level
    symbols and an end-of-word suffix, and refuses files that ask for more.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if (
            model["type"] != "BPE"
            or not model["end_of_word_suffix"]
            or model["byte_fallback"] or model["ignore_merges"] or model["unk_token"]
            or steps != ["NFC", "Replace", "Lowercase"]
            or (split["type"], split["behavior"], split["invert"]) != ("Split", "Removed", True)
            or (level["type"], level["add_prefix_space"], level["use_regex"]) != ("ByteLevel", False, False)
        ):
            raise ValueError(f"{path} isn't a byte-level BPE file with word ends")
        # White space as the pattern's own engine has it, without the separators U+001C to U+001F.
        pattern = split["pattern"]["Regex"].replace(r"^\s", r"^\p{White_Space}")
        self._words = regex.compile(pattern)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

        self.tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        symbols, end = _byte_symbols(), model["end_of_word_suffix"]

        def plain(token: str) -> str:
            """A character below 256 for each byte, 256 more for one that ends a word."""
            last = token.endswith(end) and token != end
            codes = [symbols[c] for c in (token[: -len(end)] if last else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + 256 * last)

        ids = model["vocab"]
        self._made = dict.fromkeys(ids.values(), -1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            whole = ids[a + b]
            self._merges[ids[a], ids[b]] = rank
            if whole not in self._parts:
                self._made[whole], self._parts[whole] = rank, (ids[a], ids[b])
        self._endings = ahocorasick.Automaton()
        for token, i in ids.items():
            # An entry that its own merges never reach can't be anyone's last token.
            if i not in self._parts or self._may_meet(*self._parts[i], self._made[i]):
                text = plain(token)
                self._endings.add_word(text, (i, len(text)))
        self._endings.make_automaton()
        self._meets = lru_cache(400_000)(self._may_meet)

    def _may_meet(self, left: int, right: int, until: int = _LATEST) -> bool:
        """Whether no merge joins across the border of two tokens before merge ``until``.

        Undoes the merges that made both tokens, latest first.  At each step the
        pair at the border must not merge before the merge just undone; of equal
        merges the left one happens first.
        """
        made, parts, merges = self._made, self._parts, self._merges
        while True:
            if merges.get((left, right), _LATEST) < until:
                return False
            if made[left] > made[right]:
                until, left = made[left], parts[left][1]
            elif made[right] >= 0:
                until, right = made[right] + 1, parts[right][0]
            else:
                return True

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of pieces of the split pattern.

        The automaton reads all of them in one pass, with a character between
        them that no token has.
        """
        text = _BETWEEN.join([w[:-1].decode("latin-1") + chr(w[-1] + 256) for w in words])
        # The last token of each prefix and its length; none yet where it is None.
        meets, last = self._meets, [None] * (len(text) + 1)
        ends, at = [], 0
        for word in words:
            last[at] = _START
            ends.append(at + len(word))
            at += len(word) + 1
        for end, match in self._endings.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - match[1]]
                if before is _START or (before is not None and meets(before[0], match[0])):
                    last[end] = match
        found = []
        for at in ends:
            ids = []
            while (match := last[at]) is not _START:
                ids.append(match[0])
                at -= match[1]
            found.append(ids[::-1])
        return found

    def pieces(self, text: str) -> list[bytes]:
        """The pieces of the split pattern and special tokens that a text without white space consists of."""
        found: list[bytes] = []
        for n, part in enumerate(self._specials.split(text)):
            if n % 2:
                found.append(part.encode())
            elif part:
                # Each character by itself: a capital sigma has one lower-case form here.
                folded = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += [word.encode() for word in self._words.findall(folded)]
        return found

    def decode(self, ids: list[int]) -> str:
        """The tokens with a space between them, which is how files without a decoder read."""
        return " ".join(self.tokens[i] for i in ids)


@lru_cache(4)
def load_encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


class _Remembered:
    """Encodes chunks between white space, which no token reaches across, and remembers their pieces.

    Words with punctuation are put together from both each time: there are many
    more of them than of words.  Full, the memory becomes the older half, and
    what is asked for again moves over from there.
    """

    def __init__(self, encoder: BytePairEncoder):
        self._encoder = encoder
        self._special = {text.encode(): _packed([i]) for text, i in encoder.special.items()}
        self._recent, self._older = dict(self._special), {}

    def ids(self, chunks: list[bytes]) -> bytes:
        """The ids of all chunks together, as little-endian unsigned 32-bit numbers."""
        if len(self._recent) >= REMEMBERED:
            self._older, self._recent = self._recent, dict(self._special)
        known, pairs = self._recent, {}
        words, others = set(), set()
        for chunk in set(chunks).difference(known):
            word = chunk.rstrip(_MARKS)
            # No piece has letters and what follows them, nor does an ASCII character combine with them.
            if not (word.isalpha() and word.islower() or _LATIN.fullmatch(word)):
                others.add(chunk)
                continue
            words.add(word)
            if len(word) < len(chunk):
                pairs[chunk] = word, chunk[len(word) :]
        others.update({marks for _, marks in pairs.values()}.difference(known))
        pieces = {chunk: self._encoder.pieces(chunk.decode()) for chunk in others if not self._recalls(chunk)}
        self._learn(words.union(*pieces.values()))
        for chunk, parts in pieces.items():
            known[chunk] = b"".join([known[part] for part in parts])
        whole = {chunk: known[word] + known[marks] for chunk, (word, marks) in pairs.items()}
        return b"".join([whole[c] if c in whole else known[c] for c in chunks])

    def _recalls(self, chunk: bytes) -> bool:
        """Whether the chunk is remembered, if need be after moving it over."""
        if chunk not in self._recent and chunk in self._older:
            self._recent[chunk] = self._older[chunk]
        return chunk in self._recent

    def _learn(self, pieces: set[bytes]) -> None:
        new = [piece for piece in pieces if not self._recalls(piece)]
        self._recent.update(zip(new, map(_packed, self._encoder.encode_words(new)), strict=True))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _chunks(text: bytes) -> list[bytes]:
    """The text between white space, for fewer different chunks in lower case.

    Texts with special tokens or with combining accents (U+0300 to U+037F) stay
    as they are, as lower case comes after both.
    """
    as_it_is = b"<|" in text or b"\xcc" in text or b"\xcd" in text
    return (text if as_it_is else text.translate(FOLD)).split()


@lru_cache(4)
def _remembered(path: str) -> _Remembered:
    return _Remembered(load_encoder(path))


@lru_cache(4)
def _written_tokens(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal and its token, both with a space after them."""
    tokens = load_encoder(path).tokens
    every = range(max(tokens) + 1)
    return (
        np.array([b"%d " % i for i in every], dtype=object),
        np.array([tokens.get(i, "").encode() + b" " for i in every], dtype=object),
    )


def encode_bytes(path: str, text: bytes) -> bytes:
    """The ids of a whole UTF-8 text as little-endian unsigned 32-bit numbers."""
    return _remembered(path).ids(_chunks(text))


def written(path: str, ids: np.ndarray) -> tuple[bytes, bytes]:
    """Ids in decimal with single spaces, and the UTF-8 text they decode to."""
    decimal, tokens = _written_tokens(path)
    return b"".join(decimal[ids])[:-1], b"".join(tokens[ids])[:-1]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(text: Column, vocabulary: str) -> Column:
    """Spark column: the ids of each text.  Null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.frombuffer(encode_bytes(vocabulary, t), dtype="<u4").astype("int32"))

    return encoded(F.coalesce(text, F.lit("")).cast("binary"))


def ids_and_text(ids: Column, vocabulary: str) -> Column:
    """Spark column: ids in decimal (``ids``) and the text they decode to (``text``), null for null."""

    @F.pandas_udf("ids string, text string")
    def both(rows: pd.Series) -> pd.DataFrame:
        pairs = [(None, None) if r is None else map(bytes.decode, written(vocabulary, r)) for r in rows]
        return pd.DataFrame(pairs, columns=["ids", "text"], dtype="object")

    return both(ids)


def token_digests(ids: Column, vocabulary: str) -> Column:
    """Spark column: the length of ids, and SHA-256 of what :func:`ids_and_text` gives, for comparing encoders."""

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(rows: pd.Series) -> pd.DataFrame:
        made = [(len(r), *(hashlib.sha256(w).hexdigest() for w in written(vocabulary, r))) for r in rows]
        return pd.DataFrame(made, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(ids)
