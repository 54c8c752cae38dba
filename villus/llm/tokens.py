"""Token ids of whole text columns, each distinct chunk of text encoded once.

A tokenizer never merges across certain places, so the chunks between them have
the same ids wherever they stand.  Texts repeat most of their chunks, which
makes looking them up several times faster than encoding every text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from villus.llm.texts import ascii_lower_table

CACHED_CHUNKS = 500_000  # a worker forgets all chunks beyond this number
CACHED_EXACT_CHUNKS = 200_000  # the same for exact ids, which a worker needs from two vocabularies at once

# Chunks of these letters alone (a-z, and those of Latin-1) are one unit to a byte-level tokenizer.
PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
ASCII_LETTERS = np.zeros(256, bool)
ASCII_LETTERS[65:91] = ASCII_LETTERS[97:123] = True
ENDS_WORD = np.zeros(256, bool)  # punctuation that no tokenizer here joins with a letter before it
ENDS_WORD[np.frombuffer(b'.,;:!?)"', np.uint8)] = True

# Neighbours of a single space that are surely not blank: for characters beyond ASCII,
# before it by their last byte, behind it by their first.
NOT_BLANK_BEFORE = np.ones(256, bool)
NOT_BLANK_BEFORE[:33] = NOT_BLANK_BEFORE[127] = False
NOT_BLANK_BEFORE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
NOT_BLANK_BEHIND = np.ones(256, bool)
NOT_BLANK_BEHIND[:33] = NOT_BLANK_BEHIND[127] = False
NOT_BLANK_BEHIND[[0xC2, 0xE1, 0xE2, 0xE3]] = False

Encoder = Callable[[list[bytes]], list[list[int]]]


class Chunks(NamedTuple):
    code: np.ndarray  # position in `distinct` of each chunk
    start: np.ndarray  # where each chunk starts in the block
    text: np.ndarray  # which text of the block it belongs to
    distinct: list[bytes]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cut(data: np.ndarray, starts: np.ndarray, begins: np.ndarray, kept: np.ndarray | None = None) -> Chunks:
    """Chunks of the `kept` bytes, one from each place in `begins` to the next."""
    start = np.flatnonzero(begins)
    text = np.searchsorted(starts, start, "right") - 1
    if kept is not None:
        data, begins = data[kept], begins[kept]
    offsets = np.append(np.flatnonzero(begins), len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    coded = pa.Array.from_buffers(pa.large_binary(), len(text), buffers).dictionary_encode()
    _, places, values = coded.dictionary.buffers()
    values, places = values.to_pybytes() if values else b"", np.frombuffer(places, np.int64)[: len(coded.dictionary) + 1].tolist()
    return Chunks(coded.indices.to_numpy(), start, text, [values[a:b] for a, b in zip(places[:-1], places[1:], strict=True)])


def _behind_words(data: np.ndarray) -> np.ndarray:
    """Whether each byte is punctuation right behind a letter of ASCII or Latin-1."""
    found = np.zeros(len(data), bool)
    at = np.flatnonzero(ENDS_WORD[data])
    last, lead = data[at - 1], data[at - 2]  # a text's first chunk starts with it anyway
    found[at[ASCII_LETTERS[last] | ((lead == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7))]] = True
    return found


def words_without_case(data: np.ndarray, starts: np.ndarray) -> Chunks:
    """Chunks for a tokenizer that drops case and blanks: no spaces or line feeds, A-Z in lower case."""
    if not np.any((data[:-1] == 60) & (data[1:] == 124)):  # special tokens, <|...|>, keep their case
        data = ascii_lower_table()[data]
    kept = (data != 32) & (data != 10)
    begins = kept.copy()
    begins[1:] &= ~kept[:-1]
    begins |= _behind_words(data)
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = kept[edges]
    return _cut(data, starts, begins, kept)


def from_single_spaces(data: np.ndarray, starts: np.ndarray, behind_words: bool) -> Chunks:
    """All of each text, cut before every space between two characters that aren't blank.

    With `behind_words` also between a letter and punctuation behind it.
    """
    begins = _behind_words(data) if behind_words else np.zeros(len(data), bool)
    begins[1:-1] |= (data[1:-1] == 32) & NOT_BLANK_BEFORE[data[:-2]] & NOT_BLANK_BEHIND[data[2:]]
    begins[starts[:-1][starts[:-1] < len(data)]] = True
    return _cut(data, starts, begins)


def gather(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows `codes` of a ragged array one after another, and the length of each."""
    lengths = np.diff(offsets)[codes]
    begins = np.cumsum(lengths) - lengths
    return values[np.repeat(offsets[codes] - begins, lengths) + np.arange(lengths.sum())], lengths


class ChunkIds:
    """Ids of chunks as `encode` gives them, remembered from call to call.

    With `spelled`, the bytes of each id, a chunk that its ids don't spell has none.
    """

    def __init__(self, encode: Encoder, spelled: list[bytes] | None = None):
        self.encode = encode
        self.spelled = spelled
        self.most = CACHED_CHUNKS if spelled is None else CACHED_EXACT_CHUNKS
        self.known: dict[bytes, bytes] = {}

    def __call__(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in one array, and where each chunk's start."""
        found = list(map(self.known.get, chunks))
        if None in found:
            if len(self.known) > self.most:
                self.known.clear()
            new = [i for i, ids in enumerate(found) if ids is None]
            spelled = self.spelled
            for i, ids in zip(new, self.encode([chunks[i] for i in new]), strict=True):
                if spelled and b"".join([spelled[x] for x in ids]) != chunks[i]:
                    ids = []
                found[i] = self.known[chunks[i]] = array("i", ids).tobytes()
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        return np.frombuffer(b"".join(found), np.int32), offsets


def _byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """What each token of a byte-level tokenizers file (.json) or a sentencepiece model stands for."""
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        byte_of, found = {symbol: byte for byte, symbol in _byte_symbols().items()}, Tokenizer.from_file(path)
        entries = (found.id_to_token(i) for i in range(found.get_vocab_size()))
        return [bytes(byte_of[c] for c in entry) for entry in entries]
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]


@lru_cache(maxsize=4)
def byte_level_ids(path: str, lower: bool = False, exact: bool = False) -> ChunkIds:
    """Chunk ids by a byte-level tokenizers file; `lower` if it drops case.

    With `exact` special tokens in a text are plain text, and ids must spell their chunk.

    Plain words skip the steps that would leave them as they are.  One copy
    serves all tasks of a worker.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = exact
    model, symbols = tokenizer.model, _byte_symbols()

    def encode(chunks: list[bytes]) -> list[list[int]]:
        ids: list = [None] * len(chunks)
        rest = []
        for i, chunk in enumerate(chunks):
            if PLAIN_WORD.fullmatch(chunk):
                if lower:
                    chunk = chunk.decode().lower().encode()
                ids[i] = [token.id for token in model.tokenize(chunk.decode("latin-1").translate(symbols))]
            else:
                rest.append(i)
        found = tokenizer.encode_batch_fast([chunks[i].decode("utf-8", "replace") for i in rest], add_special_tokens=False)
        for i, encoded in zip(rest, found, strict=True):
            ids[i] = encoded.ids
        return ids

    return ChunkIds(encode, token_bytes(path) if exact else None)


@lru_cache(maxsize=2)
def piece_ids(path: str) -> ChunkIds:
    """Chunk ids by a sentencepiece model that puts a space before each text.

    Chunks start with that space; one that its ids don't spell has none.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return ChunkIds(
        lambda chunks: model.encode([chunk[1:].decode("utf-8", "replace") for chunk in chunks], num_threads=1), token_bytes(path)
    )
