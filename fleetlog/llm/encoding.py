"""Byte-level BPE encoding and decoding with a published vocabulary.

A space before a character that is no white space always opens a new match of the vocabulary's split
pattern. Texts are cut there, and a task encodes each distinct piece once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.words import text_blocks

VOCABULARY = "byte_bpe_50k.json"
#: Pieces whose ids a task remembers, and their characters; when full, it starts anew.
REMEMBERED, REMEMBERED_CHARACTERS = 200_000, 1 << 23
_PIECE_START = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?:\s|$)")
#: New pieces are encoded in texts of so many, as a call for each of them would cost more than its work.
TOGETHER = 4096


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _ids(encoding) -> bytes:
    return np.array(encoding.ids, "<u4").tobytes()


class ByteBpe:
    """Texts to ids and back, with the vocabulary file in ``folder``; special tokens are ordinary text."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
        self.tokenizer.encode_special_tokens = True
        byte_of = byte_characters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        self.token_sizes = np.array([len(t) for t in self.token_bytes])
        self.known: dict[str, bytes] = {}
        self.known_characters = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # Where every space starts a piece, the plain split is the same and much faster.
        pieces = [_PIECE_START.split(text) if _OTHER_SPACE.search(text) else text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED or self.known_characters > REMEMBERED_CHARACTERS:
            self.known, self.known_characters = {}, 0
        # All pieces but a text's first one had a space before them.
        firsts = list({text[0] for text in pieces})
        first_ids = {p: _ids(e) for p, e in zip(firsts, self.tokenizer.encode_batch_fast(firsts, add_special_tokens=False))}
        new = list({piece for text in pieces for piece in text[1:]}.difference(self.known))
        for i in range(0, len(new), TOGETHER):
            self._learn(new[i:i + TOGETHER])
        return [first_ids[first] + b"".join(map(self.known.__getitem__, rest)) for first, *rest in pieces]

    def _learn(self, pieces: list[str]) -> None:
        """Encode the pieces as one text and cut its ids where the bytes of the pieces end."""
        found = self.tokenizer.encode_batch_fast([" " + " ".join(pieces)], add_special_tokens=False)[0]
        data = _ids(found)
        token_ends = np.cumsum(self.token_sizes[np.frombuffer(data, "<u4")])
        piece_ends = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
        cuts = (np.searchsorted(token_ends, piece_ends) + 1) * 4
        self.known_characters += sum(map(len, pieces))
        start = 0
        for piece, end in zip(pieces, cuts.tolist()):
            self.known[piece] = data[start:end]
            start = end

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; a character may be split over several tokens."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def character_offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end character of each token; tokens that share a character both span it."""
        data = np.frombuffer(self.decode(ids), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)  # of each byte, from 1
        ends = np.cumsum(self.token_sizes[ids])
        return character[ends - self.token_sizes[ids]] - 1, character[ends - 1]


@cache
def load(folder: str) -> ByteBpe:
    """One tokenizer for each Python worker."""
    return ByteBpe(folder)


_DECODED = "doc_id long, n_tokens long, ids_sha256 string, decoded binary"


def _encode(batches: Iterator[pa.RecordBatch], folder: str, with_offsets: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            part = batch.slice(block.rows.start, len(block.offsets) - 1)
            ids = load(folder).encode([t or "" for t in part["text"].to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
            columns = {"doc_id": part["doc_id"], "input_ids": pa.ListArray.from_arrays(offsets, values)}
            if with_offsets:
                spans = [load(folder).character_offsets(np.frombuffer(x, "<u4")) for x in ids]
                spans = pa.StructArray.from_arrays([pa.array(np.concatenate(side)) for side in zip(*spans)], names=["start", "end"])
                columns["offsets"] = pa.ListArray.from_arrays(offsets, spans)
            yield pa.RecordBatch.from_pydict(columns)


def _decode(batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [x.values.to_numpy() for x in batch["input_ids"]]
        kept = [batch["input_ids"]] * with_ids
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()),
             pa.array([sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
             pa.array([load(folder).decode(x) for x in ids], pa.binary()), *kept],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded", *["input_ids"] * with_ids])


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_offsets: bool = False) -> DataFrame:
    """``input_ids`` (array of int) of every row of ``docs`` (doc_id, text); a null text has none.

    ``with_offsets`` adds ``offsets``, the first (``start``) and past-the-end character (``end``) of each token.
    ``tokenizer_dir`` is a folder that every executor has; by default the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = "doc_id long, input_ids array<int>" + ", offsets array<struct<start: int, end: int>>" * with_offsets
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _encode(batches, folder, with_offsets), schema)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and ``decoded`` bytes of every row."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoded.mapInArrow(lambda batches: _decode(batches, folder), _DECODED)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The ids of every row of ``docs`` and what they decode to: :func:`decode_documents` with ``input_ids`` beside it.

    Both steps run in the same worker, so that a task holds one tokenizer and the ids don't leave it in between.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _decode(_encode(batches, folder), folder, with_ids=True), f"{_DECODED}, input_ids array<int>")


def encoded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids of every document and of the bytes that they decode to."""
    decoded = encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
