"""SentencePiece encoding and decoding through a table of distinct chunks.

In a piece model whose pieces never run across a white-space marker, merges stay inside one marked
word.  A text is therefore cut into chunks (markers and the word after them, or a line feed), each distinct
chunk is segmented once by the library, and its ids are put back wherever the chunk stands.  Results equal
the library's own on the whole text.

Null texts count as empty.  Rows that repeat are encoded like any others; an empty table gives an
empty result.  Extra columns pass through unless an output column replaces them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
#: Bytes of distinct chunks and their ids that a Python worker remembers before it starts its table anew,
#: and what an entry takes beside its own characters and ids.
TABLE_BYTES, ENTRY_BYTES = 96 << 20, 200

_CHUNKS = re.compile(f"\n|{MARKER}*[^{MARKER}\n]+|{MARKER}+")


def default_model() -> str:
    """The BPE piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class ChunkEncoder:
    """Encodes and decodes texts with one piece model, segmenting each distinct chunk once."""

    def __init__(self, model: bytes, table_bytes: int = TABLE_BYTES):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.table_bytes, self.held = table_bytes, 0
        self.table: dict[str, bytes] = {}
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("pieces of this model cross white-space markers, so chunks can't be encoded alone")
        if any("\n" in p for p in pieces):
            raise ValueError("pieces of this model hold line feeds, so lines can't be encoded alone")
        self.line_feed = self.library.encode("\n")[-1]
        self.first, self.last = self.library.bos_id(), self.library.eos_id()

    def _segment(self, chunks: set[str]) -> None:
        """Put the ids of new chunks into the table.

        One call of the library encodes them all, each on a line of its own: a line feed is never
        part of a longer piece, so it shows where the ids of a chunk end."""
        if self.held >= self.table_bytes:
            self.table.clear()
            self.held = 0
        new = [c for c in chunks if c not in self.table]
        if new:
            ids = np.array(self.library.encode("\n" + "\n".join(new)), "<u4")
            ends = [*np.flatnonzero(ids == self.line_feed).tolist(), len(ids)]
            self.table.update((c, ids[a + 1 : b].tobytes()) for c, a, b in zip(new, ends, ends[1:], strict=False))
            self.held += ENTRY_BYTES * len(new) + sum(map(len, new)) + ids.nbytes

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` with begin and end, as little-endian unsigned 32-bit integers."""
        ends = np.asarray([self.first, self.last], "<u4").tobytes()
        if not text:
            return ends
        chunks = _CHUNKS.findall(MARKER + text.replace(" ", MARKER))
        self._segment({*chunks} - {"\n"})
        self.table["\n"] = np.asarray([self.line_feed], "<u4").tobytes()
        return b"".join([ends[:4], *map(self.table.__getitem__, chunks), ends[4:]])

    def decode(self, ids: bytes) -> str:
        """The text that the library decodes from ``ids``."""
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


def encode_pieces(docs: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (array of int, begin and end included) for every whole text."""
    encode = lambda coder, x: np.frombuffer(coder.encode(x or ""), "<i4")
    return docs.withColumn("ids", _with_encoder(docs[text], model, encode, "array<int>", pa.list_(pa.int32())))


def decode_pieces(encoded: DataFrame, ids: str = "ids", model: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded`` (string), the text that its ids stand for (null: empty)."""
    decode = lambda coder, x: coder.decode(np.asarray(x or [], "<u4").tobytes())
    return encoded.withColumn("decoded", _with_encoder(encoded[ids], model, decode, "string", pa.string()))


def piece_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", model: str | None = None) -> DataFrame:
    """Per text its number of ids and SHA-256 digests of the ids and of the text decoded from them.

    The ids themselves stay inside the task, so corpora can be compared between tokenizer versions
    without storing them."""

    def digests(coder: ChunkEncoder, value: str | None) -> dict[str, int | str]:
        ids = coder.encode(value or "")
        decoded = coder.decode(ids).encode()
        return {"n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(), "decoded_sha256": hashlib.sha256(decoded).hexdigest()}

    kind = pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})
    found = _with_encoder(docs[text], model, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", kind)
    return docs.select(docs[doc_id].alias("doc_id"), found.alias("_found")).select("doc_id", "_found.*")


def _with_encoder(column: Column, model: str | None, apply: Callable, returns: str, kind: pa.DataType) -> Column:
    """``apply(encoder, value)`` for every value of a column; one encoder serves a whole task."""
    with open(model or default_model(), "rb") as file:
        proto = file.read()

    @F.arrow_udf(returns)
    def mapped(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = ChunkEncoder(proto)
        for array in values:
            yield pa.array([apply(coder, x) for x in array.to_pylist()], kind)

    return mapped(column)
