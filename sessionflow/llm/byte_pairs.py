"""Byte-level BPE encoding and decoding of text columns.

The encoder never runs the merge loop over a text. Bytes are mapped to the
characters of the same number (Latin-1), so that a pyahocorasick trie can tell the
longest vocabulary entry that starts at a byte. The encoder walks from left to right, stepping back to a shorter entry whenever two neighbours
could not both survive the merges. Whether two neighbours are compatible depends
only on the pair, so the answers are remembered. Each byte is ruled out at most
once, which keeps the walk linear in the length of the piece, and the result is
exactly that of merging by rank.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from sessionflow.llm.columns import Remembered, with_python_columns

#: How a text is split before each piece is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded pieces that one worker remembers before it starts afresh.
REMEMBERED_PIECES = 150_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def tokens_by_rank(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id; ids without an entry are empty."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class BytePairCodec:
    """Encodes single pieces with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick

        self.ranks, self.tokens = ranks, tokens_by_rank(ranks)
        self.halves: dict[int, tuple[int, int]] = {}
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.entries: dict[str, int] = {}  # those that merging can produce, as Latin-1 text
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            parts = self._merge_below(token, rank)
            if len(parts) <= 2:
                entry = token.decode("latin-1")
                self.entries[entry] = rank
                self.trie.add_word(entry, rank)
                if len(parts) == 2:
                    self.halves[rank] = (ranks[parts[0]], ranks[parts[1]])
        self.lengths = [len(token) for token in self.tokens]
        self.widest = max(self.lengths, default=0)
        # The longest entry that each path of the trie starts with.
        self.longest: dict[str, int] = {"": -1}
        for entry in sorted(self.entries, key=len):
            for size in range(1, len(entry) + 1):
                if entry[:size] not in self.longest:
                    self.longest[entry[:size]] = self.entries.get(entry[:size], self.longest[entry[: size - 1]])
        self.shorter = [-1] * len(self.tokens)
        for entry, rank in self.entries.items():
            self.shorter[rank] = self.longest[entry[:-1]]
        self.compatible = lru_cache(REMEMBERED_PIECES)(self._compatible)

    def _merge_below(self, token: bytes, limit: int) -> list[bytes]:
        """``token`` merged by rank, with the entries below ``limit`` only."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two.

        Undoes the merges of either side from the latest to the earliest and
        looks for a merge across the border that would have come first.
        """
        limit = len(self.tokens)
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < limit:
                return False
            if left not in self.halves and right not in self.halves:
                return True
            if right not in self.halves or (left > right and left in self.halves):
                limit, left = left, self.halves[left][1]
            else:
                limit, right = right + 1, self.halves[right][0]

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece, as merging by rank gives them; a piece that is an entry is one id."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        text, size, widest = piece.decode("latin-1"), len(piece), self.widest
        longest, path, lengths, compatible = self.longest, self.trie.longest_prefix, self.lengths, self.compatible
        dead_ends: set[int] = set()
        ids: list[int] = []
        at, token = 0, longest[text[: path(text[:widest])]]
        while at < size:
            end = at + lengths[token]
            if end not in dead_ends and (not ids or compatible(ids[-1], token)):
                ids.append(token)
                at = end
                rest = text[at : at + widest]
                token = longest[rest[: path(rest)]]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:  # nothing fits here: no valid encoding ends at this byte
                dead_ends.add(at)
                token = ids.pop()
                at -= lengths[token]
        return tuple(ids)


class _Ambiguous(Exception):
    """White space next to white space: only the split pattern tells where pieces end."""


class TextEncoder:
    """Encodes whole texts, remembering the ids of words as the bytes of an int32 array.

    A piece never runs from a character into a following space, so a text can be
    cut before single spaces and around single newlines, and each word looked up.
    Texts with longer runs of white space go through the pattern as a whole.
    """

    def __init__(self, codec: BytePairCodec, pattern: str):
        import regex

        self.codec, self.find = codec, regex.compile(pattern).findall
        self.by_words = pattern == SPLIT_PATTERN
        self.pieces = Remembered(self._ids, REMEMBERED_PIECES)
        self.spaced = Remembered(lambda word: self._word(word, " "), 2 * REMEMBERED_PIECES)
        self.bare = Remembered(lambda word: self._word(word, ""), REMEMBERED_PIECES // 4)
        self.newline = self._ids("\n") if b"\n" in codec.ranks else None

    def _ids(self, piece: str) -> bytes:
        return array("i", self.codec.encode_piece(piece.encode("utf-8"))).tobytes()

    def _word(self, word: str, space: str) -> bytes:
        """Ids of a word with the space before it, if any."""
        if word.isalpha():
            return self._ids(space + word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Ambiguous
        if word[-1] in ".,;:!?" and word[:-1].isalpha():
            return (self.spaced if space else self.bare)[word[:-1]] + self.pieces[word[-1]]
        return b"".join(map(self._piece, self.find(space + word)))

    def _piece(self, piece: str) -> bytes:
        return self.pieces[piece] if len(piece) < 64 else self._ids(piece)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encode_to_bytes(text), np.int32)

    def encode_to_bytes(self, text: str) -> bytes:
        """The ids of ``text`` as the bytes of an int32 array."""
        try:
            if self.by_words and text and self.newline is not None:
                parts: list[bytes] = []
                for line in text.split("\n"):
                    first, *rest = line.split(" ")
                    parts += (self.bare[first], *map(self.spaced.__getitem__, rest), self.newline)
                return b"".join(parts[:-1])
        except _Ambiguous:
            pass
        return b"".join(map(self._piece, self.find(text)))


@cache
def _codec(data: bytes) -> BytePairCodec:
    """The codec of a rank file's content, built once per worker."""
    return BytePairCodec(parse_ranks(data))


def read_ranks(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder`` (default: ``$TOKENIZER_DIR``), read where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def _offsets(lengths: list[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def join_tokens(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes behind each list of ids, where ``tokens`` has those of every id."""
    # Tokens that are taken in order lie one after the other: only the borders between lists are left to find.
    taken = tokens.take(lists.flatten())
    starts = np.frombuffer(taken.buffers()[1], np.int32) if len(taken) else np.zeros(1, np.int32)
    ends = pa.array(starts[_offsets(lists.value_lengths().fill_null(0).to_numpy())])
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, ends.buffers()[1], taken.buffers()[2]])


def encode(df: DataFrame, rank_data: bytes, text: str = "text", to: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with the token ids of each whole text in the array column ``to``.

    ``rank_data`` is the content of a rank file (under 1 MB for 50,000 entries);
    it travels to the workers as a broadcast. Null and empty texts have no ids.
    A column that is already called ``to`` is replaced; all others stay.
    """
    ranks = df.sparkSession.sparkContext.broadcast(rank_data)

    def make():
        encoder = TextEncoder(_codec(ranks.value), pattern)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = [encoder.encode_to_bytes(t or "") for t in texts.to_pylist()]
            values = np.frombuffer(b"".join(ids), np.int32)
            return [pa.ListArray.from_arrays(pa.array(_offsets([len(x) // values.itemsize for x in ids])), pa.array(values))]

        return compute

    return with_python_columns(df, [text], [StructField(to, ArrayType(IntegerType()))], make)


def decode(df: DataFrame, rank_data: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``df`` with the bytes behind the array column ``ids`` in the binary column ``to``.

    Null and empty arrays give empty bytes. A token can hold part of a
    character, so the result is bytes; those of an encoded text are its UTF-8.
    """
    ranks = df.sparkSession.sparkContext.broadcast(rank_data)

    def make():
        tokens = pa.array(tokens_by_rank(parse_ranks(ranks.value)), pa.binary())
        return lambda lists: [join_tokens(lists, tokens)]

    return with_python_columns(df, [ids], [StructField(to, BinaryType())], make)


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; token counts with digests of the ids and of the decoded bytes."""
    ranks = read_ranks()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, ranks).select("doc_id", "token_ids")
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
