"""Token ids of public tokenizers, with each distinct chunk of text encoded once per worker."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

MOST_CHUNKS = 500_000  # of a worker's table, after which it starts anew

# Characters that the tokenizers' patterns call white space.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SPACED_WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

# How the tokenizers of lower-cased words cut a text, as their files spell it.
PARTS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for lower-cased words of ASCII characters and Latin letters, which normalizing changes in no other way.
LATIN = "a-zß-öø-įı-ſ"
LATIN_PART = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LATIN}]+|[0-9]|[^{LATIN}0-9]+")
LATIN_WORD = re.compile(r"(?:(?!<\|)[!-~À-ÖØ-öø-įı-ſ])*")  # names of special tokens start with <|

# Byte-level tokenizers write a byte that is no visible Latin-1 character as a letter from U+0100 on.
HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 0x100 + place for place, byte in enumerate(HIDDEN_BYTES)}

_tables: dict[bytes, ChunkTable] = {}


class ChunkTable(dict):
    """Place of each distinct chunk; its ids are ``ids[ends[place]:ends[place + 1]]``.

    ``split`` must cut a text only where no token can lie across the cut, so
    that the chunks' ids, one after the other, are those of the whole text.
    """

    def __init__(self, tokenizer: str, split: Callable[[str], list[str]], special: bool):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = not special
        self.split = split
        self._start()

    def _start(self) -> None:
        self.clear()
        self.ids, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = place = len(self)
        return place

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (and the last one's end)."""
        if len(self) > MOST_CHUNKS:
            self._start()
        known = len(self)
        at, counts = self.places(texts)
        if len(self) > known:
            new = self.new_ids(list(islice(self, known, None)))
            sizes = np.fromiter(map(len, new), np.int64, len(new)) // self.ids.itemsize
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(new), np.int32)])
        sizes = self.ends[at + 1] - self.ends[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.ends[at] - upto[:-1], sizes) + np.arange(upto[-1])], upto[counts]

    def places(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Places of all texts' chunks in a row, and where each text's chunks start (and the last one's end)."""
        places, counts = [], [0]
        for text in texts:
            places.extend(map(self.__getitem__, self.split(text or "")))
            counts.append(len(places))
        return np.array(places, dtype=np.int64), np.array(counts)

    def new_ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as 32-bit numbers."""
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]


class WordTable(ChunkTable):
    """Chunks are words, cut at ASCII white space.

    Arrow finds the distinct words of a batch.  Where the tokenizer cuts words
    into parts as PARTS_PATTERN says, new Latin words are put together from
    their parts, which are far fewer than words with their punctuation.
    """

    def __init__(self, tokenizer: str):
        self.parts = _Parts(Tokenizer.from_str(tokenizer).model)
        super().__init__(tokenizer, str.split, special=True)
        self.has_parts = _cuts_lower_cased_parts(json.loads(tokenizer))

    def _start(self) -> None:
        super()._start()
        self.parts.clear()

    def places(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(pc.fill_null(pa.array(texts, pa.large_string()), ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))
        counts = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        return places[coded.indices.to_numpy()], counts

    def new_ids(self, chunks: list[str]) -> list[bytes]:
        if not self.has_parts:
            return super().new_ids(chunks)
        others = [chunk for chunk in chunks if not LATIN_WORD.fullmatch(chunk)]
        whole = dict(zip(others, super().new_ids(others), strict=True))
        return [whole[chunk] if chunk in whole else b"".join(map(self.parts.__getitem__, LATIN_PART.findall(chunk.lower())))
                for chunk in chunks]


class _Parts(dict):
    """Ids of each part of a word, as 32-bit numbers."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, part: str) -> bytes:
        spelt = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
        self[part] = ids = array("i", [token.id for token in self.model.tokenize(spelt)]).tobytes()
        return ids


def _cuts_lower_cased_parts(settings: dict) -> bool:
    """Whether a tokenizer's file says that it lower-cases texts, cuts them by PARTS_PATTERN and spells parts in bytes."""
    normalizer, cutter = settings["normalizer"] or {}, settings["pre_tokenizer"] or {}
    steps = [step["type"] for step in normalizer.get("normalizers", [])]
    cuts = cutter.get("pretokenizers", [])
    return (steps == ["NFC", "Replace", "Lowercase"] and normalizer["normalizers"][1]["pattern"] == {"Regex": "\\s+"}
            and [cut["type"] for cut in cuts] == ["Split", "ByteLevel"] and cuts[0]["pattern"] == {"Regex": PARTS_PATTERN}
            and cuts[0]["invert"] and cuts[0]["behavior"] == "Removed"
            and not cuts[1]["add_prefix_space"] and not cuts[1]["use_regex"]
            and all(token["content"].startswith("<|") for token in settings["added_tokens"]))


def _table(tokenizer: str, make: Callable[[str], ChunkTable]) -> ChunkTable:
    """The table of a tokenizer in this Python worker; it lives on between tasks."""
    key = hashlib.sha256(tokenizer.encode()).digest()
    if key not in _tables:
        _tables[key] = make(tokenizer)
    return _tables[key]


def word_table(tokenizer: str) -> ChunkTable:
    """For tokenizers that drop white space: chunks are words, cut at ASCII white space.

    Names of special tokens in a text become these tokens, as the tokenizer does by default.
    """
    return _table(tokenizer, WordTable)


def spaced_word_table(tokenizer: str) -> ChunkTable:
    """For byte-level tokenizers, whose tokens may start with a space: a chunk is a word with the white space before it.

    Names of special tokens in a text are ordinary text.
    """
    return _table(tokenizer, lambda content: ChunkTable(content, SPACED_WORD.findall, special=False))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file, which tasks get along with their code; by default from TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
