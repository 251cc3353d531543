"""Token ids as Parquet files in document order.

Every document is one row: its ids as a list column, and beside it the columns
that say where they lie in the whole stream.  Files are range-partitioned and
sorted by document id.  Row groups and pages are small and carry page indexes,
ids are dictionary-encoded and counters delta-encoded, so a reader can take a few
documents, or only the counters, without touching the rest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderclock.llm.shared import once

class Encoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct word of a batch once.

    Such tokenizers never join a word to what stands before the single space in
    front of it, so a text may be cut there and its pieces encoded on their own.  Many also keep
    letters apart from the marks behind them and from a line break before them.
    Pieces are encoded many at a time, with tabs between them.  With
    ``special_tokens``, texts that hold the string of one are encoded in one piece.
    """

    MARKS = np.isin(np.arange(256), list(b".,:;!?)"))
    LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))

    def __init__(self, tokenizer: str, special_tokens: bool = False) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = not special_tokens
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content.encode() for token in added] if special_tokens else []
        self.tab, = self._ids(["\t"])[0]
        self.known: dict[str, bytes] = {}
        whole, *parts = self._ids(["a.\nb\tc", "a", ".\n", "b", "\t", "c"])
        self.letters_apart = np.array_equal(whole, np.concatenate(parts))

    def _ids(self, pieces: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32)
                for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pieces begin: at every text, and at single spaces between characters that are surely no white space."""
        at = np.flatnonzero(data[2:-1] == 32) + 2
        before, last, after = data[at - 2], data[at - 1], data[at + 1]
        # two-byte characters from U+00C0 on are no white space; some of those with these first bytes are
        solid = np.where(last < 128, last > 32, (before >= 0xC3) & (before < 0xE0))
        solid &= (after > 32) & ~np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3])
        at = at[solid]
        if self.letters_apart:
            letter = self.LETTERS[data]
            marks = np.flatnonzero(self.MARKS[data[1:]] & letter[:-1]) + 1
            lines = np.flatnonzero((data[1:-1] == 10) & letter[2:] & (data[:-2] > 32) & (data[:-2] < 128)) + 2
            at = np.sort(np.concatenate([at, marks, lines]), kind="stable")
        if self.special:
            body = data.tobytes()
            whole = [t for token in self.special if token in body
                     for t, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if body.find(token, a, b) >= 0]
            at = at[~np.isin(np.searchsorted(bounds, at, side="right") - 1, whole)] if whole else at
        cuts = np.sort(np.concatenate([bounds[:-1], at]), kind="stable")
        return cuts[np.diff(cuts, prepend=-1) > 0]

    def _learn(self, pieces: list[str], at_once: int = 200) -> None:
        """Encode pieces that are not known yet.  Sorted ones go faster, as they share their first tokens."""
        def joins(piece: str) -> bool:
            begins = piece[0] == " " and not piece[1:2].isspace() or self.letters_apart and not piece[0].isspace()
            return begins and not piece[-1].isspace() and "\t" not in piece

        pieces.sort()
        alike = list(filter(joins, pieces))
        for start in range(0, len(alike), at_once):
            part = alike[start:start + at_once]
            ids, = self._ids(["\t".join(part) + "\t"])
            body, begin = ids.tobytes(), 0
            for piece, end in zip(part, (4 * np.flatnonzero(ids == self.tab)).tolist(), strict=True):
                self.known[piece] = body[begin:end]
                begin = end + 4
        other = [piece for piece in pieces if piece not in self.known]
        self.known.update((piece, ids.tobytes()) for piece, ids in zip(other, self._ids(other)))

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' ids in a row, and how many each has; they are remembered for the next batch."""
        self._learn([piece for piece in pieces if piece not in self.known])
        found = list(map(self.known.__getitem__, pieces))
        if len(self.known) > 700_000:
            self.known = dict(zip(pieces, found))
        return np.frombuffer(b"".join(found), np.uint32), np.array(list(map(len, found)), np.int64) // 4

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``end_id``, and how many each has."""
        texts = pc.fill_null(texts, "")
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        starts = self._cuts(data, bounds)
        starts = starts[starts < len(data)]
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)),
                                             pa.py_buffer(data)).dictionary_encode()
        flat, counts = self._encode_pieces(pieces.dictionary.to_pylist())
        flat, counts = np.append(flat, np.uint32(end_id)), np.append(counts, 1)
        # the end id is one more piece, behind the last piece of every text
        used = np.insert(pieces.indices.to_numpy(), np.searchsorted(starts, bounds[1:]), len(counts) - 1)
        size = counts[used]
        ids = _ranges(flat, (np.cumsum(counts) - counts)[used], size)
        ends = np.cumsum(size)[np.flatnonzero(used == len(counts) - 1)]
        return ids, np.diff(ends, prepend=0)


def _ranges(values: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` from each ``begin`` on, one after the other."""
    place = np.cumsum(counts) - counts
    return values[np.repeat(begin - place, counts) + np.arange(int(counts.sum()))]


def _stretches(batches: Iterator[pa.RecordBatch], most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``most`` bytes of text, or a single longer text."""
    held, size = [], 0
    for batch in batches:
        length = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = length[start - 1] if start else 0
            stop = max(int(np.searchsorted(length, before + most - size, side="right")), start + (not held))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(length[stop - 1] - before)
            if stop < len(batch):
                yield pa.concat_batches(held)
                held, size = [], 0
            start = stop
    if held:
        yield pa.concat_batches(held)


def _encode(key: tuple, shipped, end_id: int, special_tokens: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once(key, lambda: Encoder(shipped.value, special_tokens))
        shard, position = TaskContext.get().partitionId(), 0
        for part in _stretches(batches):
            found, count = encoder.encode(part.column(1), end_id)
            ends = np.cumsum(count)
            ids = pa.Array.from_buffers(pa.int32(), len(found), [None, pa.py_buffer(found.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.full(len(part), shard, np.int32)), pa.array(position + ends - count),
                 pa.array(count), pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), ids)],
                names=["id", "shard", "position", "n_tokens", "ids"])
            position += len(found)
    return run


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0, special_tokens: bool = False,
                      row_group: int = 16 << 20, page: int = 64 << 10) -> None:
    """Encode every whole text, end each document with ``end_id`` and write the files.

    Null and empty texts hold the end id alone; rows without an id come first.
    Strings of special tokens are ordinary text, unless ``special_tokens`` is set:
    then each becomes its token, as the tokenizer does by default.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    key = (hashlib.sha1(tokenizer.encode()).hexdigest(), special_tokens)
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    tokens = ordered.mapInArrow(_encode(key, shipped, end_id, special_tokens),
                                "id long, shard int, position long, n_tokens long, ids array<int>")
    (tokens.write.option("parquet.block.size", row_group).option("parquet.page.size", page)
     .option("parquet.writer.version", "v2").option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, start, n_tokens, ids)``; ``start`` counts the ids of all documents before this one."""
    tokens = spark.read.schema("id long, shard int, position long, n_tokens long, ids array<int>").parquet(folder)
    # one row per file, so the running sum over them stays small whatever the corpus
    shards = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("held")).select(
        "shard", (F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("before"))
    return tokens.join(F.broadcast(shards), "shard").select(
        "id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)``: the CRC-32 of each document's ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            bounds = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["id", "start", "n_tokens", "ids_crc32"])
    return tokens.select("id", "start", "n_tokens", "ids").mapInArrow(
        run, "id long, start long, n_tokens long, ids_crc32 long")
