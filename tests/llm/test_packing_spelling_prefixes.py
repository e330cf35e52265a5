"""Packing, spelling variants and the prefix tree of conversations, against plain
statements of their results on small made-up tables with nulls, repeats and ties."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.llm import packing, prefixes, ranges, spelling

POWERS = [2**k for k in range(13)]


def library_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def made_up_text(draw, words):
    parts = ["Ash", "birch", "élan", "x" * 70, "<|endoftext|>", "<|ENDOFTEXT|>", "东京", "\n", "\t ", "don't", "3.14", "a b"]
    return " ".join(draw.choice(parts) + str(draw.randrange(50)) * draw.randrange(2) for _ in range(words))


@pytest.mark.parametrize("group", [8, 4096])
def test_every_id_is_packed_once_with_little_padding(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "PIECES", group)
    draw = random.Random(3)
    texts = [None, "", " \n ", *(made_up_text(draw, n) for n in [1, 5, 60, 60, 900, 5000]), *(made_up_text(draw, 40) for _ in range(40))]
    texts += [texts[4]] * 2
    rows = [(i, text, 7, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, ids string").repartition(3)
    found = packing.pack(docs, length=1024).collect()

    documents, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(found, key=lambda r: r.start):
        assert len(documents[row.doc_id]) == row.start and len(row.ids) == 4 * row.length > 0
        documents[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id].append((row.offset, row.length))
    assert dict(documents) == {i: ids + [2] for i, ids in enumerate(library_ids(texts))}
    assert all(row.doc_tokens == len(documents[row.doc_id]) for row in found)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end in POWERS[:11] or 1024 - packing.GAP < end < 1024


def test_packing_keeps_repeated_and_missing_document_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, None)], "doc_id long, text string")
    found = packing.pack(docs).collect()
    assert Counter((r.doc_id, r.doc_tokens) for r in found if r.start == 0) == {(1, 3): 2, (1, 2): 1, (None, 2): 1, (None, 1): 1}
    assert packing.pack(docs.limit(0)).collect() == []


def test_first_fit_matches_a_scan_of_all_bins():
    draw = random.Random(1)
    for _ in range(200):
        sizes = sorted((draw.randint(1, 20) for _ in range(draw.randint(0, 40))), reverse=True)
        bins = []
        for i, size in enumerate(sizes):
            fitting = next((b for b in bins if sum(sizes[j] for j in b) + size <= 20), None)
            if fitting is None:
                bins.append(fitting := [])
            fitting.append(i)
        assert packing.first_fit(sizes, 20) == bins


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def stated_forms(counts, least_chars, times=10):
    counts = {w: n for w, n in counts.items() if len(w) >= least_chars and n >= 2}
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: x if x and counts[x] >= times * counts[w] else None for w, x in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_word_index_finds_each_pair_once():
    draw = random.Random(1)
    for _ in range(150):
        letters = "abc"[: draw.randint(1, 3)]
        words = sorted({"".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(draw.randint(1, 50))})
        found = []
        for side in (0, 1):
            index = spelling.WordIndex([spelling._halves(w)[side][0] for w in words])
            pairs = index.near(*zip(*[spelling._halves(w)[side] for w in words]), later=side == 0)
            found += [(words[i], words[j]) for i, j in zip(*pairs)]
        assert sorted(found) == [(a, b) for a in words for b in words if one_letter_apart(a, b)]


@pytest.mark.parametrize("size", [5, 50_000])
def test_spelling_forms_match_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(spelling, "RANGE_WORDS", size)
    draw = random.Random(2)
    counts = {"".join(draw.choices("abà", k=draw.randint(3, 6))): draw.choice([1, 2, 3, 30, 400, 5000]) for _ in range(150)}
    counts |= {"préfixe": 400, "prefixe": 40, "prefixes": 4, "prefixez": 4, "x" * 300: 2, "x" * 301: 30}
    table = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = table.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n_near"))
    nulls = spark.createDataFrame([(None, 1)] * 3, words.schema)
    found = spelling.spelling_forms(words.union(nulls), least_chars=3).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == stated_forms(counts, 3)


def test_spelling_forms_of_landed_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id < 60")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]{7,}", r.text or ""))
    found = spelling.spelling_forms(spelling.words_of(docs, 7))
    assert {tuple(r) for r in found.collect()} == stated_forms(counts, 7)
    assert spelling.spelling_forms(spelling.words_of(docs.limit(0))).collect() == []


def stated_tree(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        saved[path] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    children = Counter(path[:-1] for path in members if path)
    ends = {p: ",".join(str(c) for c in m if len(conversations[c]) == len(p)) for p, m in members.items()}
    return Counter(
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, m in members.items()
    )


@pytest.mark.parametrize("parts", [1, 2, 40])
def test_prefix_tree_matches_a_tree_of_all_openings(spark, parts):
    draw = random.Random(parts)
    hot = [("user", "hello"), ("bot", "hé"), ("user", "")]  # made-up turns that many conversations share
    conversations = {c: hot[: draw.randint(0, 3)] + [("user", draw.choice("abc") * 3) for _ in range(draw.randint(0, 3))] for c in range(-5, 200)}
    conversations |= {c: hot for c in range(300, 500)} | {900: hot * 30, 901: hot * 30 + [("bot", "end")]}
    rows = [(c, None if t == 0 else t, role, text or None, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", None))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefixes.prefix_tree(turns, ids, ranges=parts).collect()
    assert Counter(tuple(r) for r in found) == stated_tree(conversations)


def test_prefix_tree_of_no_conversation(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_tree(turns).collect() == []


def test_splitters_part_rows_into_even_ranges(spark):
    rows = spark.range(20_000).select(F.lpad("id", 6, "0").cast("binary").alias("key"))
    found = ranges.splitters(rows, F.col("key"), F.lit(1), 20)
    assert found == sorted(set(found)) and len(found) == 19
    widths = np.diff([0, *map(int, found), 20_000])
    assert widths.max() < 5_000
