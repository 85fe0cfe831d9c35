"""Token ids, aligned tokens and spelling variants against plain versions, on
small rows made up for these tests: nulls, empty and long texts, repeated rows,
empty tables and extra columns whose names an operator might use itself."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from forkcast.llm import alignment, bpe, spelling

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
RND = random.Random(5)
ODD = [None, "", " ", "  \n x  ", "x" * 20_000, "a'ss don't 12ab \r\n\x1c\x85 z ", "<|endoftext|> hi <s>", "a ▁ b", "\0", "ﬁ É é", "日本語 です。", "no no no", "no no no",
       *("".join(RND.choice(" \n\t'sxreélö9٣中😀　\x1c.\0") for _ in range(RND.randint(1, 40))) for _ in range(300))]
SCHEMA = "doc_id long, text string, ids int, pair long, row string, n int, groups string"


def documents(spark, texts):
    return spark.createDataFrame([(i // 2, t, 1, 2, "r", 3, "g") for i, t in enumerate(texts)], SCHEMA)


# ------------------------------------------------------------------ byte BPE

def test_perfect_hash_numbers_all_keys():
    keys = bpe._keys([str(i).encode() for i in range(5000)])
    assert sorted(bpe.PerfectHash(keys).numbers(keys)) == list(range(5000))
    assert bpe.PerfectHash(keys[:0]).numbers(keys[:3]).tolist() == [-1] * 3


def test_ids_are_those_of_the_library(spark):
    ranks = bpe.read_ranks(os.path.join(FOLDER, bpe.RANKS))
    library = tiktoken.Encoding("test", pat_str=alignment.SPLIT, mergeable_ranks=ranks, special_tokens={})
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    got = bpe.with_decoded(bpe.with_token_ids(documents(spark, [*ODD, every]), ranks), ranks, "row").collect()
    assert len(got) == len(ODD) + 1
    for r in got:
        assert r.ids == library.encode_ordinary(r.text or ""), repr(r.text)[:80]
        assert bytes(r.row) == (r.text or "").encode() and (r.pair, r.n) == (2, 3)
    assert bpe.with_token_ids(documents(spark, []), ranks).count() == 0


def test_words_put_together_at_a_time_are_those_put_together_alone(monkeypatch):
    ranks = bpe.read_ranks(os.path.join(FOLDER, bpe.RANKS))
    encoder = bpe.ByteBpe(ranks, bpe.split_pattern(), bpe.joining_pairs(ranks))
    words = ["".join(RND.choice("aabnst'é日0 -") for _ in range(RND.randint(1, 30))).encode()[:bpe.SHORT] for _ in range(3000)]
    words += [b"a" * n for n in range(1, bpe.SHORT + 1)]
    alone = [encoder.merged(word) for word in words]
    ids, lengths = encoder.merged_together(words)
    assert lengths.tolist() == [len(ids) for ids in alone] and ids.tolist() == sum(alone, [])
    monkeypatch.setattr(bpe, "TOGETHER", 7)
    ids, lengths = encoder.word_ids([*words, b"ab" * 500])
    assert ids.tolist() == sum([*alone, encoder.merged(b"ab" * 500)], []) and len(lengths) == len(words) + 1


def test_each_word_is_put_together_once_until_forgotten(monkeypatch):
    ranks = bpe.read_ranks(os.path.join(FOLDER, bpe.RANKS))
    encoder = bpe.ByteBpe(ranks, bpe.split_pattern(), bpe.joining_pairs(ranks))
    asked, word_ids = [], encoder.word_ids
    monkeypatch.setattr(encoder, "word_ids", lambda words: asked.append(words) or word_ids(words))
    first = encoder.encode(["qzxv wkjq", None, "qzxv"]).to_pylist()
    assert encoder.encode(["qzxv wkjq", "", "qzxv"]).to_pylist() == first and asked == [[b"qzxv", b" wkjq"], []]
    monkeypatch.setattr(bpe, "REMEMBERED_CHARS", 3)
    assert encoder.encode(["qzxv"]).to_pylist() == first[2:] and asked[2:] == [[b"qzxv"]]


def test_null_and_empty_ids_are_decoded(spark, monkeypatch):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [1, 0, 1])], "doc_id long, ids array<int>").coalesce(1)
    monkeypatch.setattr(bpe, "DECODED_ROWS", 2)
    got = {r.doc_id: r.decoded for r in bpe.with_decoded(rows, {b"a": 0, b"bc": 1}).collect()}
    assert got == {1: None, 2: b"", 3: b"bcabc"}
    assert bpe.with_decoded(rows.where("doc_id < 3"), {b"a": 0}).count() == 2


def test_batches_are_cut_between_texts():
    texts = ["a" * 5, None, "b" * 9, "", "c", "d" * 30]
    runs = list(bpe.text_runs(texts, 10))
    assert sum(runs, []) == texts and [len(r) for r in runs] == [2, 3, 1]


# ----------------------------------------------------------------- alignment

def aligned_plainly(text, a, b, sizes_a, sizes_b):
    """Groups and links of one text, found by walking over both lists of tokens."""
    ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    whole = (" " + text).encode() if text else b""
    if b"".join(map(sizes_a.__getitem__, ids[0])) != whole or b"".join(map(sizes_b.__getitem__, ids[1])) != whole:
        return [], []
    groups, links, i, j, end_a, end_b = [([], [])], [], 0, 0, 0, 0
    while i < len(ids[0]) or j < len(ids[1]):
        if end_a == end_b:
            groups.append(([ids[0][i]], [ids[1][j]]))
            end_a, end_b, i, j = end_a + len(sizes_a[ids[0][i]]), end_b + len(sizes_b[ids[1][j]]), i + 1, j + 1
        elif end_a < end_b:
            groups[-1][0].append(ids[0][i])
            end_a, i = end_a + len(sizes_a[ids[0][i]]), i + 1
        else:
            groups[-1][1].append(ids[1][j])
            end_b, j = end_b + len(sizes_b[ids[1][j]]), j + 1
        links.append((ids[0][i - 1], ids[1][j - 1]))
    return groups[1:], links


@pytest.mark.parametrize("common_pairs", [0, 50, 1_000_000])
def test_alignment_equals_a_walk_over_the_tokens(spark, common_pairs):
    vocabulary, model = alignment.read_tokenizers(FOLDER)
    both = alignment.Tokenizers(vocabulary, model)
    a = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, alignment.A_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [aligned_plainly(t, a, b, both.a_bytes, both.b_bytes) for t in ODD]
    counts = Counter(link for _, links in plain for link in links)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    join = lambda ids: ",".join(map(str, ids))
    want = [(i // 2, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links), ";".join(f"{join(x)}|{join(y)}" for x, y in groups),
             sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links)) for i, (groups, links) in enumerate(plain)]
    got = alignment.aligned_tokens(documents(spark, ODD), vocabulary, model, common_pairs)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_alignment_of_an_empty_table(spark):
    assert alignment.aligned_tokens(documents(spark, []), *alignment.read_tokenizers(FOLDER)).count() == 0


# ------------------------------------------------------------------ spelling

def mistakes(a, b):
    """Whether one added, missing or replaced sign makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def test_spelling_forms_miss_no_pair(spark):
    rnd = random.Random(3)
    words = {"".join(rnd.choice("abeé") for _ in range(rnd.randint(1, 6))) for _ in range(700)} | {"", "x" * 3000, "x" * 3001, "x" * 2999 + "y"}
    counts = {w: rnd.choice([5, 6, 25, 30, 150, 800, 10**10]) for w in words}
    near = {w: [v for v in words if mistakes(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if counts[f] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling.spelling_forms(spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, near int"))
    assert {tuple(r) for r in got.collect()} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_letter_runs_and_their_counts(spark):
    texts = [None, "", "Über-GRÖSSE abc", "İstanbul ÀÉ", "abc Abc 12abc"]
    rows = documents(spark, texts).select(spelling.letter_runs(F.col("text"), 2).alias("runs"))
    assert [r.runs for r in rows.collect()] == [[], [], ["Über", "grÖsse", "abc"], ["stanbul", "ÀÉ"], ["abc"] * 3]
    words = rows.select(F.explode("runs").alias("word"))
    assert [tuple(r) for r in spelling.word_counts(words, 3, 2).collect()] == [("abc", 4)]
