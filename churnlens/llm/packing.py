"""Packing documents into training sequences along a space-filling curve.

A document's token counts, hashed and projected to three dimensions, place it in
a cube, and the Hilbert curve through the cube turns the place into one number.
Documents that use like tokens lie close on the curve. They are range-sorted by
it and laid end to end, and the line is cut every ``length`` tokens. So a
sequence holds related documents, and only the last one needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.ranking import ranked_scan
from churnlens.llm.tokens import WordTokenizer
from churnlens.session import checkpoint_dir

DIMENSIONS, DEPTH, HASHED = 3, 10, 256
_OUTPUT_BYTES = 8 << 20
_tokenizers: dict[str, WordTokenizer] = {}


def hilbert_index(points: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Place on the Hilbert curve of integer points (n, d) below 2**depth.

    Gray-code form of the curve after J. Skilling, Programming the Hilbert curve (2004).
    """
    x = points.astype(np.int64).copy()
    dims = x.shape[1]
    for level in range(depth - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for d in range(dims):
            turned = (x[:, d] & bit) > 0
            swap = np.where(turned, 0, (x[:, 0] ^ x[:, d]) & below)
            x[:, 0] ^= np.where(turned, below, swap)
            x[:, d] ^= swap
    for d in range(1, dims):
        x[:, d] ^= x[:, d - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(depth - 1, 0, -1):
        flip ^= np.where(x[:, -1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip[:, None]
    place = np.zeros(len(x), np.int64)
    for level in range(depth - 1, -1, -1):
        for d in range(dims):
            place = place << 1 | (x[:, d] >> level & 1)
    return place


def curve_places(ids: list[np.ndarray], seed: int = 42) -> np.ndarray:
    """Hilbert place of each document from its token ids."""
    plane = np.random.default_rng(seed).standard_normal((HASHED, DIMENSIONS))
    counts = np.array([np.bincount(i % HASHED, minlength=HASHED) for i in ids], float).reshape(-1, HASHED)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    side = 1 << DEPTH
    return hilbert_index(np.clip(((counts @ plane) / 6 + 0.5) * side, 0, side - 1).astype(np.int64))


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def _tokenise(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pack = _tokenizer(tokenizer).encode_all, zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            encoded = encode(batch.column(1))
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [i + end for i in encoded[at : at + 512]]
                places = curve_places([np.frombuffer(i, "<u4") for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(places), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(map(pack, ids), pa.binary())],
                    names=["id", "place", "tokens", "packed"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, place long, tokens long, packed binary")


def _cutter(length: int):
    names = ["id", "start", "length", "tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, rows, held = zstandard.ZstdDecompressor().decompress, [], 0
        schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])
        for batch in batches:
            for doc, tokens, begin, packed in zip(*(c.to_pylist() for c in batch.columns)):
                ids, at = unpack(packed), 0
                while at < tokens:
                    sequence, offset = divmod(begin + at, length)
                    take = min(length - offset, tokens - at)
                    rows.append((doc, at, take, tokens, sequence, offset, ids[4 * at : 4 * (at + take)]))
                    at, held = at + take, held + 4 * take
                if held > _OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: (id, start, length, tokens, sequence_id, offset, ids).

    ``tokenizer`` is the path of a byte-level BPE in a ``tokenizers`` JSON file
    that executors can read. A document is its ids and then ``end_id``; null and
    empty texts are ``end_id`` alone. ``ids`` are the piece's ids as
    little-endian unsigned 32-bit numbers, ``start`` the document's ids before
    it, ``offset`` its place in the sequence. All sequences are full but the
    last. Repeated rows and rows without an id are packed like any other; an
    empty table gives no pieces.
    """
    checkpoint_dir(docs.sparkSession)
    rows = _tokenise(docs, tokenizer, end_id, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    line = ranked_scan(rows.select("row", "place", "tokens"), [F.col("place"), F.xxhash64("row"), F.col("row")],
                       sums={"line_end": F.col("tokens")}, size_col=None)
    begins = line.select(F.col("row"), (F.col("line_end") - F.col("tokens")).alias("begin"))
    placed = rows.select("row", "id", "tokens", "packed").join(begins, "row").select("id", "tokens", "begin", "packed")
    pieces = placed.mapInArrow(_cutter(length), "id long, start long, length long, tokens long, sequence_id long, offset long, ids binary")
    return pieces.withColumnRenamed("id", id_col)
