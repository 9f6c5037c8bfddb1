"""Packing tokenised documents into training sequences of fixed capacity.

Documents are tokenised where they lie; only lengths travel.  A document longer
than a sequence is cut into full sequences, with the shorter remainder first.
Pieces are dealt evenly into shards of bounded size, and each shard is packed
by best-fit decreasing: the longest piece first, each into the fullest open
sequence that still has room, found in a segment tree over remaining
capacities.  A shard leaves at most a few sequences partly empty.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.llm.texts import SLICE_BYTES, RollingHash, Texts, documents, mix, text_slices
from sluice.session import checkpoint_root, text_batches
from sluice.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 0
SHARD_PIECES = 50_000
TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _chunk_starts(texts: Texts) -> np.ndarray:
    """Byte offsets at which byte-level BPE always starts a new token: text starts, and single spaces inside prose.

    A space qualifies between two characters that cannot be white space: ASCII
    marks, letters and digits, or two-byte letters.
    """
    data = texts.data
    visible = (data > 32) & (data < 127)
    two_byte = (data >= 0xC3) & (data <= 0xDF)
    ends = visible.copy()
    ends[1:] |= two_byte[:-1]
    begins = visible | two_byte
    split = np.zeros(len(data), dtype=bool)
    split[1:-1] = (data[1:-1] == 32) & ends[:-2] & begins[2:]
    split[texts.bounds[:-1][texts.bounds[:-1] < len(data)]] = True
    return np.flatnonzero(split)


class ChunkTokenizer:
    """Token ids of whole texts, encoding each different chunk of text once.

    Chunks are words with their leading space.  Most hold no other white space
    and are encoded together from the vocabulary's rank file, if it lies beside
    the tokenizer's; their ids part where a token starts with a space.  ``limit``
    bounds the chunks remembered; beyond it the memory starts anew.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._ranked = None
        ranks = os.path.splitext(path)[0] + ".tiktoken"
        if os.path.exists(ranks):
            import tiktoken
            with open(ranks, "rb") as lines:
                tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            self._ranked = tiktoken.Encoding("chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
            self._after_space = np.zeros(max(tokens.values()) + 1, dtype=bool)
            self._after_space[[rank for token, rank in tokens.items() if token[:1] == b" "]] = True
        self._limit = limit
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the chunks with the place of each one's ids: arrays take a tenth of a dictionary's memory.
        self._hashes = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int64)
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Remember new chunks, given by rising hash."""
        place = np.searchsorted(self._hashes, hashes)
        self._slots = np.insert(self._slots, place, np.arange(len(self._slots), len(self._slots) + len(hashes)))
        self._hashes = np.insert(self._hashes, place, hashes)
        self._offsets = np.concatenate([self._offsets, self._offsets[-1] + np.cumsum(lengths, dtype=np.int64)])
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each chunk is or would be among those remembered, and whether it is."""
        place = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        within = place < len(self._hashes)
        known[within] = self._hashes[place[within]] == hashes[within]
        return place, known

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        spaces = np.concatenate([[0], np.cumsum(data <= 32)])
        plain = (data[starts] == 32) & (spaces[ends] - spaces[starts] == 1) & (ends - starts > 1) & (self._ranked is not None)
        special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        plain &= np.searchsorted(special, starts) == np.searchsorted(special, ends)
        raw = data.tobytes()
        if plain.any():
            joined = b"".join([raw[a:b] for a, b in zip(starts[plain].tolist(), ends[plain].tolist(), strict=True)])
            ids = np.array(self._ranked.encode_ordinary(joined.decode("utf-8", "replace")), np.int64)
            first = np.flatnonzero(self._after_space[ids])
            self._add(hashes[plain], ids, np.diff(np.append(first, len(ids))))
        odd = np.flatnonzero(~plain)
        if len(odd):
            chunks = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[odd].tolist(), ends[odd].tolist(), strict=True)]
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
            self._add(hashes[odd], np.fromiter(chain.from_iterable(encoded), np.int64), np.array([len(ids) for ids in encoded]))

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the number per text."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        if len(self._slots) > self._limit:
            self._forget()
        starts = _chunk_starts(texts)
        ends = np.append(starts[1:], len(texts.data))
        hashes = mix(RollingHash(texts.data)(starts, ends) + (ends - starts).astype(np.uint64))
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = first[~self._find(different)[1]]
        if len(new):
            self._learn(texts.data, hashes[new], starts[new], ends[new])
        slots = self._slots[self._find(different)[0]][which]
        lengths = self._offsets[slots + 1] - self._offsets[slots]
        before = np.cumsum(lengths) - lengths
        ids = self._ids[np.repeat(self._offsets[slots] - before, lengths) + np.arange(int(lengths.sum()))]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        bounds = totals[np.searchsorted(starts, texts.bounds)]
        return ids, np.diff(bounds)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's tokens and a closing id 0, cut into pieces of at most ``capacity``.

    ``start`` counts the document's ids before the piece and ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers; ``with_ids`` adds the ids.
    A null text is empty and still yields its closing id.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ChunkTokenizer(path)
        for rows, texts in text_slices(batches, limit=2 * SLICE_BYTES):
            ids, counts = encode(texts)
            out: dict[str, list] = {name: [] for name in ("row", "piece", "start", "length", "ids_crc32", "token_ids")}
            for row, own in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
                own = np.append(own, np.uint32(END_OF_TEXT)).astype("<u4")
                edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    data = own[a:b]
                    values = (row, piece, a, b - a, zlib.crc32(data), data if with_ids else None)
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
            which, ids_out = out.pop("row"), out.pop("token_ids")
            columns = {"doc_id": rows.column("doc_id").take(pa.array(which)), "piece": pa.array(out.pop("piece"), pa.int32()),
                       **{name: pa.array(values, pa.int64()) for name, values in out.items()}}
            if with_ids:
                columns["token_ids"] = pa.array(ids_out, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", token_ids array<int>" if with_ids else "")
    return documents(docs).mapInArrow(cut, schema)


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that says which capacities occur."""

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._occurs = [0] * (2 * self._size)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        node = room + self._size
        while node and not self._occurs[node]:
            self._occurs[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least room of at least ``length``, with that room."""
        occurs, node = self._occurs, length + self._size
        while not occurs[node]:
            # Up while a right child or without a neighbour to the right, then into it.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._size:
            node = 2 * node if occurs[2 * node] else 2 * node + 1
        room = node - self._size
        sequence = self._open[room].pop()
        if not self._open[room]:
            occurs[node] = 0
            node >>= 1
            while node and not (occurs[2 * node] or occurs[2 * node + 1]):
                occurs[node] = 0
                node >>= 1
        return sequence, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_sequences, used = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_sequences.take_tightest(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequences[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            open_sequences.add(found[0], found[1] - length)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``; other columns are kept."""
    checkpoint_root(pieces.sparkSession)
    with text_batches(pieces.sparkSession):
        pieces = pieces.checkpoint()
    shards = max(1, -(-pieces.count() // shard_pieces))
    schema = StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        number = shard.pop("shard").iloc[0]
        sequences, offsets = best_fit_decreasing(shard["length"].to_numpy(), capacity)
        return shard.assign(sequence_id=sequences * shards + number, offset=offsets)
    return pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))).groupBy("shard").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies: ``sequence_id`` and ``offset``, gapless from 0.

    Empty and null texts take one token each, ties are placed in input order,
    and repeated rows are packed as often as they occur.
    """
    return pack(token_pieces(docs, tokenizer, capacity, with_ids), capacity)


def packed_documents_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
