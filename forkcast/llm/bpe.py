"""Byte-level BPE: texts to token ids and back.

A text is split into words first, and words met before are known.  A minimal
perfect hash resolves the new ones that are tokens themselves, all at once; the
others are put together from their bytes: linked tokens, of which a heap gives
the pair that was learned first, for many words at a time.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How texts are split before BPE, with the letters, numbers and white space of Unicode to fill in.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
ASCII_SPLIT = SPLIT.format(L="A-Za-z", N="0-9", S=r"\t-\r ")
RANKS = "byte_bpe_50k.tiktoken"
BATCH_CHARS = 4_000_000
# Words of so many characters in all are known before they are forgotten.
REMEMBERED_CHARS = 4_000_000
DECODED_ROWS = 500
PLACE_BITS = 40
PLACES = (1 << PLACE_BITS) - 1
# Words of up to so many bytes are put together at a time, and so many of them.
SHORT = 64
TOGETHER = 50_000
ID_BITS = 31
NO_TOKEN = (1 << ID_BITS) - 1
NONE = 2**63 - 1


def class_ranges(property_name: str) -> str:
    """The characters with a Unicode property, as ranges for ``re``.  Python and
    tiktoken know different versions of Unicode; these are tiktoken's."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = tiktoken.Encoding("bytes", pat_str=property_name, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    codes = np.array([ord(c) for c in bytes(single.encode_ordinary(every)).decode()])
    breaks = np.flatnonzero(np.diff(codes) > 1)
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[np.r_[0, breaks + 1]], codes[np.r_[breaks, -1]]))


def split_pattern() -> str:
    """``SPLIT`` for ``re``."""
    return SPLIT.format(L=class_ranges(r"\p{L}"), N=class_ranges(r"\p{N}"), S=class_ranges(r"\s"))


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids: one token a line, in base64."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def joining_pairs(ranks: dict[bytes, int]) -> np.ndarray:
    """All pairs of tokens that make a token together, in order, and the ids of
    those tokens.  The last pair is none, and greater than any other."""
    pairs = sorted((ranks[token[:i]] << ID_BITS | ranks[token[i:]], rank) for token, rank in ranks.items()
                   for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
    return np.array([*pairs, (NONE, NONE)]).T.copy()


class PerfectHash:
    """Numbers n different 64-bit keys from 0 to n-1, without storing the keys.

    On each level the keys left go to random places.  Those that are alone
    there stay, and the others go on to the next level.  A key's number is the
    count of taken places before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left = [], keys
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append(alone)
            left = left[~alone[places]]
        taken = np.concatenate([np.zeros(1, bool), *self.levels])
        self.before = np.cumsum(taken)[:-1] if self.levels else np.zeros(0, int)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 2**64 - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)).astype(np.int64) % size

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of the keys.  A key that isn't among the n gets any number, or -1."""
        found, open_, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, taken in enumerate(self.levels):
            places = self._places(keys[open_], level, len(taken))
            here = taken[places]
            found[open_[here]] = self.before[first + places[here]]
            open_, first = open_[~here], first + len(taken)
        return found


def _keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def numbered(split: list[list[str]]) -> tuple[np.ndarray, list[str]]:
    """The different words of some lists of words, and which of them each word is."""
    numbers = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64), list(numbers)


def spread(lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Where the items of the words ``which`` lie, in turn, if those of word 0,
    1, ... lie one behind the other and word i has ``lengths[i]``."""
    n = lengths[which]
    return np.repeat((np.cumsum(lengths) - lengths)[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())


class ByteBpe:
    """Encodes by the ids of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, pairs: np.ndarray):
        self.ranks, self.words, self.ascii_words = ranks, re.compile(pattern).findall, re.compile(ASCII_SPLIT).findall
        tokens, keys = list(ranks), _keys(list(ranks))
        self.whole = PerfectHash(keys)
        # Token and id at the number that the perfect hash gives to the token.
        order = np.argsort(self.whole.numbers(keys))
        self.tokens, self.ids = [tokens[i] for i in order], [ranks[tokens[i]] for i in order]
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])
        self.pairs, self.joined = pairs
        self.forget()

    def forget(self) -> None:
        """Start without known words."""
        self.numbers, self.known_chars = defaultdict(count().__next__), 0
        self.known_ids, self.known_lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def merged(self, word: bytes) -> list[int]:
        """The ids of one word.  Of all neighbours that make a token together,
        those with the lowest id are joined first, the leftmost of equal ones."""
        rank_of, n = self.ranks.get, len(word)
        # Where the token that begins at a byte ends, and where the one before it begins.
        end, before = list(range(1, n + 1)), list(range(-1, n))
        # Rank and place of each token with the one after it, as one number; none where they don't join.
        pair = [None if (rank := rank_of(word[i:i + 2])) is None else rank << PLACE_BITS | i for i in range(n - 1)] + [None]
        heap = [p for p in pair if p is not None]
        heapify(heap)
        while heap:
            first = heappop(heap)
            start = first & PLACES
            if pair[start] != first:
                continue  # one of the two has been joined to another token
            middle = end[start]
            stop = end[start] = end[middle]
            end[middle] = pair[middle] = pair[start] = None
            if stop < n:
                before[stop] = start
                if (rank := rank_of(word[start:end[stop]])) is not None:
                    pair[start] = rank << PLACE_BITS | start
                    heappush(heap, pair[start])
            if start:
                left = before[start]
                if (rank := rank_of(word[left:stop])) is None:
                    pair[left] = None
                else:
                    pair[left] = rank << PLACE_BITS | left
                    heappush(heap, pair[left])
        ids, start = [], 0
        while start < n:
            ids.append(rank_of(word[start:end[start]]))
            start = end[start]
        return ids

    def merged_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many short words, one word behind the other, and how many
        each word has.  They are joined as in ``merged``, but the heap holds the
        ids to make, and each is made in all words at once."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Each word has its bytes' places and one more, which joins nothing; so has the place before the first word.
        last = np.r_[0, np.cumsum(lengths + 1)]
        token = np.full(last[-1] + 1, NO_TOKEN, np.int64)
        inner = np.ones(len(token), bool)
        inner[last] = False
        token[inner] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.cumsum(~inner)
        end, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        pair = np.full(len(token), NONE)
        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def look_up(places: np.ndarray) -> None:
            """Find what the tokens at some places make with the ones after them."""
            keys = token[places] << ID_BITS | token[end[places]]
            at = np.searchsorted(self.pairs, keys)
            join = self.pairs[at] == keys
            pair[places] = NONE
            places, made = places[join], self.joined[at[join]]
            pair[places] = made
            order = made.argsort()
            made, places = made[order], places[order]
            start = 0
            for stop in [*((made[1:] != made[:-1]).nonzero()[0] + 1).tolist(), len(made)] if len(made) else []:
                rank = int(made[start])
                if rank not in waiting:
                    waiting[rank] = []
                    heappush(heap, rank)
                waiting[rank].append(places[start:stop])
                start = stop

        look_up(np.flatnonzero(inner))
        while heap:
            rank = heappop(heap)
            places = np.concatenate(waiting.pop(rank))
            places = places[pair[places] == rank]  # without those joined to another token
            if not len(places):
                continue
            # One a word: what it makes with its neighbours may come before the next.
            places.sort()
            of = word[places]
            again = of[1:] == of[:-1]
            if again.any():
                waiting[rank] = [places[1:][again]]
                heappush(heap, rank)
                places = places[np.r_[True, ~again]]
            middle = end[places]
            stop = end[places] = end[middle]
            token[places], token[middle], pair[middle], before[stop] = rank, NO_TOKEN, NONE, places
            look_up(np.concatenate([places, before[places]]))
        left = token != NO_TOKEN
        return token[left], np.bincount(word[left] - 1, minlength=len(words))

    def word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, one word behind the other, and how many each word has."""
        numbers = self.whole.numbers(_keys(words)).tolist()
        ids, lengths, short = [], np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        for i, (word, number) in enumerate(zip(words, numbers)):
            if number >= 0 and self.tokens[number] == word:
                ids.append(self.ids[number])
                lengths[i] = 1
            elif len(word) <= SHORT:
                short[i] = True
            else:
                merged = self.merged(word)
                ids += merged
                lengths[i] = len(merged)
        places = np.flatnonzero(short)
        parts = []
        for start in range(0, len(places), TOGETHER):
            part = places[start:start + TOGETHER]
            made, lengths[part] = self.merged_together([words[i] for i in part.tolist()])
            parts.append(made)
        flat, of_short = np.empty(lengths.sum(), np.int32), np.repeat(short, lengths)
        flat[~of_short] = ids
        if parts:
            flat[of_short] = np.concatenate(parts)
        return flat, lengths

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The token ids of each text; none for null."""
        split = [(self.ascii_words if text.isascii() else self.words)(text) if text else [] for text in texts]
        if self.known_chars > REMEMBERED_CHARS:
            self.forget()
        known = len(self.numbers)
        which = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        words = list(islice(self.numbers, known, None))
        self.known_chars += sum(map(len, words))
        ids, sizes = self.word_ids([word.encode() for word in words])
        flat = self.known_ids = np.r_[self.known_ids, ids]
        lengths = self.known_lengths = np.r_[self.known_lengths, sizes]
        ends = np.r_[0, np.cumsum(lengths[which])][np.cumsum([0, *map(len, split)])]
        return pa.ListArray.from_arrays(ends.astype(np.int32), flat[spread(lengths, which)])


def text_runs(texts: Iterable[str | None], chars: int = BATCH_CHARS) -> Iterator[list[str | None]]:
    """Cut a batch of texts into lists of about ``chars`` characters, or of one longer text."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text or "") > chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text or "")
    if run:
        yield run


def _with(rows: DataFrame, name: str, kind: T.DataType, add: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, pa.Array]]]) -> DataFrame:
    """Add a column, or replace one, by a function that gives parts of the batches with its values for each."""
    others = rows.drop(name).columns

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in add(parts):
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in others), values], [*others, name])

    return rows.mapInArrow(batches, rows.drop(name).schema.add(name, kind))


def with_token_ids(documents: DataFrame, ranks: dict[bytes, int], name: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array, in place of a column of that
    name if there is one; null and empty texts have none."""
    pattern, pairs = split_pattern(), joining_pairs(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        bpe = ByteBpe(ranks, pattern, pairs)
        for batch in batches:
            start = 0
            for run in text_runs(batch["text"].to_pylist()):
                yield batch.slice(start, len(run)), bpe.encode(run)
                start += len(run)
    return _with(documents, name, T.ArrayType(T.IntegerType()), encoded)


def with_decoded(tokens: DataFrame, ranks: dict[bytes, int], name: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for, in place of a column of that name
    if there is one; null for null.  All ids must be in the vocabulary."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        known, of_known = pa.array(ranks.values(), pa.int32()), pa.array(ranks, pa.binary())
        for rows in (batch.slice(start, DECODED_ROWS) for batch in batches for start in range(0, len(batch), DECODED_ROWS)):
            ids = rows["ids"]
            places = pc.index_in(ids.flatten(), known)
            if places.null_count:
                raise KeyError("an id is not in the vocabulary")
            ends = pa.array(np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]), pa.int32())
            yield rows, pc.binary_join(pa.ListArray.from_arrays(ends, of_known.take(places), mask=ids.is_null()), b"")
    return _with(tokens, name, T.BinaryType(), decoded)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    both = with_decoded(with_token_ids(documents, ranks).select("doc_id", "ids"), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
