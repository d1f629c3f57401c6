"""Token ids of text columns, from a tokenizer file of the tokenizers library.

Byte-level tokenizers part a text into pieces before they merge bytes, and some
borders are plain to see: a single space between two visible characters starts
a piece, a letter never joins a full stop or comma, and a lone line break
stands by itself.  Texts are cut at those borders, each distinct piece is
encoded once by the library, and numpy lays the ids out in text order.  The ids
equal those of encoding the whole text, at a fraction of the work.  Tokenizers
of other kinds encode whole texts.  The string of a special token in a text
becomes that token, as the library has it by default.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tickerlens.llm.buffers import ranges

TOKENIZER_FILE = "byte_bpe_50k.json"

# Pieces a worker remembers before it starts afresh: bounds its memory.
REMEMBERED_PIECES = 400_000


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def share_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file as a broadcast string, so that executors need no local copy of it."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def vocabulary_size(tokenizer_json: str) -> int:
    """One more than the greatest id the tokenizer can give."""
    spec = json.loads(tokenizer_json)
    ids = list(spec["model"]["vocab"].values()) + [t["id"] for t in spec.get("added_tokens") or []]
    return max(ids) + 1


# Byte-level vocabularies write each byte as one character: itself where it is
# printable in Latin-1, else the next free character from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(_PRINTABLE))}

_SPACE = chr(BYTE_CHARACTERS[0x20])

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_STOP = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))


def _stays_whole(token: dict) -> bool:
    """Whether no cut can part an added token's string or take away white space that belongs to it."""
    text = token["content"]
    return not (token.get("lstrip") or token.get("rstrip") or text.isalpha() or any(c.isspace() or c in ".,;:!?" for c in text))


@functools.lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks with the pieces it knows."""
    return TextEncoder(tokenizer_json)


class TextEncoder:
    """Encodes batches of UTF-8 texts."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            spec.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
            and all(map(_stays_whole, spec.get("added_tokens") or []))
        )
        self._forget()

    def _forget(self):
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offsets that part them."""
        if not self.by_piece:
            texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))
            return flat, np.concatenate([[0], np.cumsum(counts)])
        cuts = self._cuts(data, offsets)
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        slot = self._slots(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        counts = np.diff(self.begins)[slot]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ranges(self.begins[slot], counts)], ends[np.searchsorted(cuts, offsets)]

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin, every text's start and end included."""
        if not len(data):
            return np.unique(offsets)
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        ascii_visible = (data > 0x20) & (data < 0x7F)
        # Characters of two bytes are visible unless they start with C2; texts are not cut beside longer ones.
        opens = ascii_visible | ((data > 0xC2) & (data < 0xE0))
        closes = ascii_visible.copy()
        closes[1:] |= (data[1:] >= 0x80) & (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
        alone = np.flatnonzero(closes[:-2] & opens[2:] & ((data[1:-1] == 0x20) | (data[1:-1] == 0x0A))) + 1
        begins[alone] = True
        begins[alone[data[alone] == 0x0A] + 1] = True
        stops = np.flatnonzero(_STOP[data[2:]]) + 2
        last, lead = data[stops - 1], data[stops - 2]
        # After C3 come accented letters, but for the signs of multiplication and division.
        begins[stops[_LETTER[last] | ((lead == 0xC3) & (last != 0x97) & (last != 0xB7))]] = True
        return np.flatnonzero(begins)

    def _slots(self, pieces: list[str]) -> np.ndarray:
        """Where each piece's ids are kept, after encoding those not yet known."""
        if len(self.slots) > REMEMBERED_PIECES:
            self._forget()
        new = [p for p in pieces if p not in self.slots]
        if new:
            found = [self._piece(p) for p in new]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new)), strict=True))
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, flat])
        return np.fromiter(map(self.slots.__getitem__, pieces), np.int64, len(pieces))

    def _piece(self, piece: str) -> list[int]:
        if piece.removeprefix(" ").isalpha():  # one word, which the splitting rule leaves whole
            if piece.isascii():
                written = piece.replace(" ", _SPACE)
            else:
                written = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            return [t.id for t in self.model.tokenize(written)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids
