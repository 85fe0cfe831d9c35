"""Aligning the tokens of two tokenizers over the same texts.

Where a token of each ends at the same byte, the text can be cut.  These cuts
are found by divide and conquer: bisecting finds the common end nearest to
the middle of a stretch, both sides of it are searched in the same way, and a
stretch without a common end inside is one group of tokens.

Neither tokenizer joins a word to the blank that follows it, so a word has the
same tokens wherever it stands, and every different word of a batch is aligned
once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.bpe import numbered, spread, text_runs
from forkcast.session import Scratch, checkpointed

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANK = "▁"
# A word with the blanks and other white space before it.
WORD = re.compile(r" [^ ]*(?:(?<!\S) [^ ]*)*")
WORDS_AT_ONCE = 2_000
BATCH_CHARS = 8_000_000
COMMON_PAIRS = 2_000_000


def byte_of_sign() -> dict[str, int]:
    """The signs that stand for bytes in byte-level vocabularies: printable ones
    for themselves, the others for the signs from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def common_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Mark the token ends in ``a`` that are in ``b``, both in ascending order.
    The ends at ``last`` are known to be; stretches go from ``first`` to there.

    All stretches of one depth are searched together."""
    common = np.zeros(len(a), bool)
    common[last] = True
    low, high = first, last
    while len(low := low[inside := low < high]):
        high = high[inside]
        middle = (low + high) // 2
        found, left, away = np.full(len(low), -1), np.arange(len(low)), 0
        while len(left):
            for step in {-away, away}:
                place = middle[left] + step
                inner = (place >= low[left]) & (place < high[left])
                ends = a[place[inner]]
                hit = b[np.searchsorted(b, ends)] == ends
                found[left[inner][hit]] = place[inner][hit]
            away += 1
            inner = (middle[left] - away >= low[left]) | (middle[left] + away < high[left])
            left = left[(found[left] < 0) & inner]
        cut = found >= 0
        common[found[cut]] = True
        low, high = np.concatenate([low[cut], found[cut] + 1]), np.concatenate([found[cut], high[cut]])
    return common


class Tokenizers:
    """A byte-level BPE vocabulary (A) and a piece model with byte fallback (B)."""

    def __init__(self, vocabulary: dict[str, int], model: bytes):
        """``vocabulary`` has the tokens as the JSON files of tokenizers write
        them, with ids in the order in which they were learned."""
        signs = byte_of_sign()
        ranks = {bytes(map(signs.__getitem__, token)): i for token, i in vocabulary.items()}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("the piece model joins words to the blanks after them")
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.a_lengths = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_lengths[list(self.a_bytes)] = [len(token) for token in self.a_bytes.values()]
        self.b_lengths = np.array([len(token) for token in self.b_bytes])
        # Every id as text, with the sign that may follow it.
        self.signs = np.array([[f"{i}{sign}" for i in range(max(len(self.a_lengths), len(pieces)))] for sign in ",|;"], object)

    def ids(self, text: str) -> tuple[list[int], list[int]] | None:
        """The tokens of a text that begins with a blank, or nothing if the bytes of either differ from it."""
        # B adds a blank of its own, but none to an empty text.
        a, b = self.a.encode_ordinary(text), self.b.encode(text[1:]) or [self.b.piece_to_id(BLANK)]
        same = b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == text.encode()
        return (a, b) if same else None


class AlignedTexts:
    """The tokens, groups and links of some texts.

    ``pairs`` has the links of all different words, A's id in the upper and B's
    in the lower 32 bits, and ``link_word`` their words.  ``which`` names the
    words of all texts in turn.
    """

    def __init__(self, texts: list[str | None], tokenizers: Tokenizers):
        split = [WORD.findall(" " + text) if text and BLANK not in text else [] for text in texts]
        which, words = numbered(split)
        # White space at the end of a text would join the next word, so these words are encoded alone.
        open_words = {some[-1] for some in split if some and some[-1][-1].isspace()}
        alone = np.fromiter(map(open_words.__contains__, words), bool, len(words))
        order = np.argsort(alone, kind="stable")
        which, words = np.argsort(order)[which], [words[i] for i in order.tolist()]
        n = len(words) - int(alone.sum())
        stretches = [words[i:min(i + WORDS_AT_ONCE, n)] for i in range(0, n, WORDS_AT_ONCE)] + [[word] for word in words[n:]]
        tokens = [tokenizers.ids("".join(stretch)) for stretch in stretches]
        if None in tokens:
            odd = {word for stretch, ids in zip(stretches, tokens) if ids is None for word in stretch if tokenizers.ids(word) is None}
            self.__init__([None if odd.intersection(s) else text for s, text in zip(split, texts)], tokenizers)
            return
        self.signs, self.which, self.last = tokenizers.signs, which, np.cumsum([0, *map(len, split)])
        self.a, self.b = (np.fromiter(chain.from_iterable(ids[side] for ids in tokens), np.int64) for side in (0, 1))
        a_ends, b_ends = np.cumsum(tokenizers.a_lengths[self.a]), np.cumsum(tokenizers.b_lengths[self.b])
        word_ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)))
        a_last = np.searchsorted(a_ends, word_ends)
        self.a_cut = common_ends(a_ends, b_ends, np.r_[0, a_last + 1][:-1], a_last)
        self.b_cut = np.zeros(len(b_ends), bool)
        self.b_cut[np.searchsorted(b_ends, a_ends[self.a_cut])] = True
        # Two tokens overlap where the one that ends first ends.
        link_ends = np.union1d(a_ends, b_ends)
        self.pairs = self.a[np.searchsorted(a_ends, link_ends)] << 32 | self.b[np.searchsorted(b_ends, link_ends)]
        self.a_word, self.b_word, self.link_word = (np.searchsorted(word_ends, ends) for ends in (a_ends, b_ends, link_ends))
        self.n_words = len(words)

    def per_text(self, word: np.ndarray, amount: np.ndarray | None = None) -> np.ndarray:
        """How many tokens or links (or how much of an ``amount``) each text has, from the word of each."""
        of_word = np.zeros(self.n_words, np.int64)
        np.add.at(of_word, word, 1 if amount is None else amount)
        return np.diff(np.r_[0, np.cumsum(of_word[self.which])][self.last])

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs of linked ids, and how many links have them."""
        pairs, at = np.unique(self.pairs, return_inverse=True)
        return pairs, np.bincount(at, np.bincount(self.which, minlength=self.n_words)[self.link_word], len(pairs)).astype(np.int64)

    def groups(self) -> Iterable[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: A's and B's ids in order."""
        group = np.concatenate([2 * (np.cumsum(self.a_cut) - self.a_cut), 2 * (np.cumsum(self.b_cut) - self.b_cut) + 1])
        sign = np.concatenate([np.where(self.a_cut, 1, 0), np.where(self.b_cut, 2, 0)])
        signs = self.signs[sign, np.concatenate([self.a, self.b])][np.argsort(group, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(self.a_word, minlength=self.n_words) + np.bincount(self.b_word, minlength=self.n_words)).tolist()
        words = np.fromiter(("".join(signs[i:j]) for i, j in zip([0, *ends], ends)), object, self.n_words)
        return ("".join(words[self.which[i:j]])[:-1] for i, j in zip(self.last, self.last[1:]))


def read_tokenizers(folder: str) -> tuple[dict[str, int], bytes]:
    """Vocabulary A and model B of a folder."""
    with open(os.path.join(folder, A_FILE), encoding="utf-8") as a, open(os.path.join(folder, B_FILE), "rb") as b:
        return json.load(a)["model"]["vocab"], b.read()


def aligned_tokens(documents: DataFrame, vocabulary: dict[str, int], model: bytes, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """For each row of ``documents``: ``doc_id``, the numbers of tokens ``n_a``,
    ``n_b``, of ``n_groups`` and ``n_links``, the ``groups`` as text,
    ``n_best`` and ``count_sum``.

    Tokens that share a byte are linked.  The count of two ids says how many
    links of all documents join them; ``count_sum`` adds it up over the links
    of a document, and ``n_best`` counts the links with the highest count of
    their B id.  Texts that are null, empty or not given back byte by byte by
    both tokenizers have no tokens: zeros and an empty text.

    The counts of the ``common_pairs`` most frequent pairs go to all tasks;
    links of rarer ones are joined to theirs.
    """
    spark = documents.sparkSession
    context, texts, id_type = spark.sparkContext, documents.select("doc_id", "text"), documents.schema["doc_id"].dataType.simpleString()
    shared = context.broadcast((vocabulary, model))

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, AlignedTexts]]:
        tokenizers = Tokenizers(*shared.value)
        for batch in batches:
            start = 0
            for run in text_runs(batch["text"].to_pylist(), BATCH_CHARS):
                yield batch["doc_id"].slice(start, len(run)), AlignedTexts(run, tokenizers)
                start += len(run)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, aligned in batches_of(batches):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, aligned.pair_counts())), ["pair", "n"])

    with Scratch(spark, "token_pairs") as scratch:
        counts = scratch.keep(texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
        b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
        highest = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("highest"))
        pairs = scratch.keep(counts.join(highest, b_id == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))
        complete = pairs.count() <= common_pairs
        common = (pairs if complete else pairs.orderBy(F.desc("n"), "pair").limit(common_pairs)).toArrow().sort_by("pair")
        known = context.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])

        def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair, n, best = known.value
            for ids, aligned in batches_of(batches):
                at = np.minimum(np.searchsorted(pair, aligned.pairs), max(len(pair) - 1, 0))
                found = pair[at] == aligned.pairs if len(pair) else np.zeros(len(at), bool)
                per_text, link = aligned.per_text, aligned.link_word
                rare = aligned.link_word[~found]
                lengths = np.bincount(rare, minlength=aligned.n_words)
                others = pa.ListArray.from_arrays(np.r_[0, np.cumsum(per_text(rare))].astype(np.int32), aligned.pairs[~found][spread(lengths, aligned.which)])
                yield pa.RecordBatch.from_arrays([
                    ids, *map(pa.array, (per_text(aligned.a_word), per_text(aligned.b_word), per_text(aligned.a_word[aligned.a_cut]), per_text(link),
                                         aligned.groups(), per_text(link[found], best[at[found]]), per_text(link[found], n[at[found]]))), others], names)

        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum", "others"]
        schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long, others array<long>"
        out = texts.mapInArrow(report, schema)
        if complete:
            return out.drop("others")
        out = scratch.keep(out.withColumn("row", F.monotonically_increasing_id()))
        more = (out.select("row", F.explode("others").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("links"))
                .join(pairs, "pair").groupBy("row").agg(F.sum(F.col("links") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("links"))).alias("more_best")))
        return checkpointed(out.join(more, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))})
            .select(*names[:-1]))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = aligned_tokens(documents, *read_tokenizers(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
