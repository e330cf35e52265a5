"""The corpus operators against plain statements of what they do, on small tables
with nulls, empty and repeated texts and columns of clashing names."""

import hashlib
import math
import os
import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from civitas.llm import codec, languages, leaks, likelihood, lines, near_copies, privacy, quality, repeats
from civitas.session import cut_lineage

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew alder beech".split()
SCHEMA = "doc_id long, text string, lang string, source string, score double, n long"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 120)
    texts = [
        long, long, long.replace("oak", "elm", 1), prose(2, 60) + "\n" + long[:300], prose(3, 80), "", None, "one",
        "!!! 123 ???", prose(4, 9) + "\n" + prose(4, 9), "è" * 150, "abc" * 100, prose(5, 3000),
    ]
    rows = [(i, t, "xy"[i % 2] if i % 5 else None, None if i == 4 else f"s{i % 3}", 0.5, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(spark, docs):
    """The same rows, some of them twice, and rows without an id or with another text under an id."""
    more = [(None, "no id at all", None, None, None, None), (4, "another text", None, None, None, None)]
    return docs.union(docs.where("doc_id < 3")).union(spark.createDataFrame(more, SCHEMA))


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize("sign", [1, -1])
def test_a_repeat_leaves_its_task_as_one_span(sign):
    text, ids = prose(7, 60), list(range(9))
    batch = pa.RecordBatch.from_pydict({"doc_id": ids, "text": [text] * 9})
    anchors = pa.Table.from_batches(repeats._anchor_rows(100)([batch])).to_pylist()
    places = [[sign * r["place"] for r in anchors if r["doc_id"] == i] for i in ids]
    marked = batch.append_column("places", pa.array(places))
    rows = pa.Table.from_batches(repeats._run_rows(100, 8)([marked])).to_pylist()
    spans = [(r["doc_id"], r["start"], r["windows"]) for r in rows if r["shared"] is None]
    assert sorted(spans) == [(i, 0, len(text) - 99) for i in ids[1:]]


@pytest.mark.parametrize("hot", [2, 20_000])
def test_repeats_match_a_set_of_all_windows(docs, hot):
    seen, expected = set(), {}
    for doc, text in sorted(texts_of(docs).items()):
        data, gone = text.encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        spans = sum(i - 1 not in gone for i in gone)
        expected[doc] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    found = repeats.remove_repeats(docs, hot=hot).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_merged_runs_are_sorted_and_know_their_common_prefixes():
    draw = random.Random(5)
    for _ in range(200):
        runs = [sorted(bytes(draw.choices(b"ab", k=draw.randint(1, 6))) for _ in range(draw.randint(1, 5))) for _ in range(draw.randint(1, 6))]
        shared = lambda run: [len(os.path.commonprefix([a, b])) for a, b in zip([b"", *run], run)]
        found = list(repeats.merged([(shared(r), [x[n:] for x, n in zip(r, shared(r))]) for r in runs]))
        merged = [runs[r][i] for r, i, _ in found]
        assert merged == sorted(x for r in runs for x in r)
        assert [n for _, _, n in found] == shared(merged)


def test_near_copies_match_all_pairs(docs):
    sets = {}
    for doc, text in texts_of(docs).items():
        words = text.encode().lower().split()
        sets[doc] = set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = near_copies.near_copies(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_crowded_buckets_lose_no_link(spark):
    """Copies of one text with one to nine changed words: many overlap by a little less than the limit."""
    draw, base, texts = random.Random(4), prose(6, 90).split(), []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(90), 1 + i % 9):
            words[at] = f"new{draw.randrange(10**6)}"
        texts.append(words)
    sets = [set(zip(t, t[1:], t[2:])) for t in texts]
    group = list(range(150))
    for a, b in combinations(range(150), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < 130
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_copies.near_copies(docs, words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_slices_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(near_copies, "SLICE", 10)
    texts = ["a b c", None, "", "d" * 25, "e f", "g", "h i j k l m"]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(7), "text": texts})
    cut = list(near_copies._slices([batch, batch.slice(7)]))
    assert [x for part in cut for x in part.column("text").to_pylist()] == texts and len(cut) > 3
    sets = [s.tolist() for part in cut for s in near_copies.shingle_sets(part.column("text"), 2)]
    assert sets == [s.tolist() for s in near_copies.shingle_sets(batch.column("text"), 2)]


def test_sketches_never_differ_more_than_their_sets():
    draw = np.random.default_rng(5)
    items = draw.integers(0, 2**63, 4000).astype(np.uint64)
    sets = [np.sort(draw.choice(items, n, replace=False)) for n in (0, 1, 50, 300, 3000, 3900)]
    found = near_copies.sketches(sets)
    for a, b in combinations(range(len(sets)), 2):
        bits = int(np.bitwise_count(found[a] ^ found[b]).sum())
        assert bits <= len(np.setxor1d(sets[a], sets[b])) and (bits > 0)


def test_signatures_estimate_the_overlap():
    draw = np.random.default_rng(3)
    items = draw.integers(0, 2**63, 1500).astype(np.uint64)
    a, b = near_copies.signatures([np.sort(items[:1000]), np.sort(items[500:])])
    assert abs((a == b).mean() - 1 / 3) < 0.15


def test_codec_agrees_with_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(codec.tokenizer_file(None))
    extra = docs.sparkSession.createDataFrame([(50, "a<|endoftext|>b c é ÀÉ \x85x it's 42nd")], "doc_id long, text string")
    texts = docs.select("doc_id", "text").union(extra)
    for row in codec.decode(codec.encode(texts)).join(texts.withColumnRenamed("text", "raw"), "doc_id").collect():
        ids = library.encode(row.raw or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_token_counts_are_cached(docs, tmp_path):
    first = codec.count_tokens(docs, cache=str(tmp_path / "c")).collect()
    rows = lambda: docs.sparkSession.read.parquet(str(tmp_path / "c")).count()
    before = rows()
    assert before == len(set(texts_of(docs).values()))
    assert sorted(codec.count_tokens(docs, cache=str(tmp_path / "c")).collect()) == sorted(first)
    assert rows() == before


def test_lattice_sums_all_segmentations():
    scores = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "": -5.0}
    lattice = likelihood.Lattice(scores)
    ways = [("▁", "a", "b"), ("▁a", "b"), ("▁", "ab")]
    expected = math.log(sum(math.exp(sum(scores[p] for p in way)) for way in ways))
    assert lattice.likelihoods([b"ab"])[0] == pytest.approx(expected)
    assert lattice.likelihoods(["é".encode()])[0] == pytest.approx(-11)
    assert lattice.expected([b"ab"]).sum() == pytest.approx(
        sum(len(w) * math.exp(sum(scores[p] for p in w) - expected) for w in ways)
    )


def test_likelihood_counts_match(docs):
    texts = {d: [*t.encode().lower().split(), b"\n"] for d, t in texts_of(docs).items()}
    counts = Counter(w for d, words in texts.items() if d % 4 for w in words)
    total = sum(counts.values())
    for row in likelihood.score_texts(docs, F.col("doc_id") % 4 == 0).collect():
        words = texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert row.base_score == pytest.approx(base) and -math.inf < row.score < 0


def test_repeated_lines_go_and_the_first_stays(spark):
    line = prose(8, 60)
    rows = [(1, f"top\n{line}\n"), (2, line.upper() + "!"), (3, line.replace("oakoak", "oakelm")), (4, "top\n" + prose(9, 60)), (5, None)]
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (rows[0][1], 0) and found[2] == ("", 1) and found[4] == (prose(9, 60), 1) and found[5] == ("", 0)


def test_quality_measures(docs):
    for row in quality.judge(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = (row.text or "").split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_small_hosts_are_drawn_to_the_mean(spark):
    rows = [("big", i % 10 == 0) for i in range(200)] + [("bad", i % 10 != 0) for i in range(200)] + [("one", True)]
    rates = {r.source: r.failure_rate for r in quality.host_rates(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert rates["big"] < 0.15 and rates["bad"] > 0.85 and rates["one"] < 0.95


def test_language_of_held_out_texts(spark):
    sounds = {"aa": "la mo ri sa to ne".split(), "bb": "kra stu vlo grim dok zug".split()}
    text = lambda lang, i: " ".join(map("".join, np.random.default_rng(i).choice(sounds[lang], (40, 2))))
    rows = [(i, text(lang, i), lang) for i in range(120) for lang in sounds]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34", "bb")], "doc_id long, text string, lang string")
    found = languages.identify(table, table.where("doc_id < 60")).where("doc_id >= 60").collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found if r.doc_id < 900)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}


def test_leaks_are_found_and_clean_texts_left(spark):
    items = [(i, prose(100 + i, 30), None if i else "forty two") for i in range(12)]
    changed = items[3][1].split()
    changed[5] = changed[20] = "other"
    rows = [(i, prose(i, 300)) for i in range(60)] + [
        (100, prose(70, 50) + " " + items[2][1] + " " + prose(71, 50)), (101, " ".join(changed)), (102, None),
        (103, " ".join(items[0][1].split()[::1][:20]) + " forty two"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, "2"), (101, "3"), (103, "0")}


def test_all_documents_shape_the_space_of_passages(spark, monkeypatch):
    fitted, fit = [], leaks.latent_space
    monkeypatch.setattr(leaks, "latent_space", lambda docs, *rest: fitted.append(docs.count()) or fit(docs, *rest))
    docs = spark.range(7000).select(F.col("id").alias("doc_id"), F.concat(F.lit("one two w"), F.col("id") % 90).alias("text"))
    benchmark = spark.createDataFrame([(1, "w1 w2 w3 w4 w5 one")], "item_id long, text string")
    assert leaks.find_leaks(docs, benchmark).count() == 0 and fitted == [7000]


def test_surrogates_are_consistent_and_distinct(spark):
    # All people, numbers and addresses here are made up for the test.
    rows = [(i, f"Write to user{i}@mail.example.com or call +1 (743) 555-{i:04}, from 10.1.2.{i}.") for i in range(40)]
    rows += [(90, "Mr John Smith rang +1 743 555 0007; USER3@mail.example.com knows Mrs Ann Lee and Mr John Smith"), (91, None), (92, "clean")]
    found = {r.doc_id: r for r in privacy.replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert found[91].text is None and found[92].text == "clean" and found[90].n_replaced == 5
    mails = [found[i].text.split()[2] for i in range(40)]
    assert len(set(mails)) == 40 and mails[3] in found[90].text
    digits = lambda text: "".join(c for c in text if c.isdigit())
    assert digits(found[7].text.split(" call ")[1].split(",")[0]) in digits(found[90].text)
    assert found[90].text.count(found[90].text.split(" rang")[0]) == 2 and "Smith" not in found[90].text


def test_secrets_go_whatever_their_case(spark):
    # These secrets are made up for the test.
    secrets = ["9233A8EC" * 4, "9233a8ec" * 4, "9A33a8eC" * 8]
    rows = [(i, f"token = {x};") for i, x in enumerate(secrets)] + [(9, "number " + "1234567890" * 4)]
    found = {r.doc_id: r for r in privacy.replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert all(found[i].n_replaced == 1 and x not in found[i].text for i, x in enumerate(secrets))
    assert found[9].text == rows[-1][1]


def test_later_mentions_get_the_same_name(spark):
    # The persons, number and secret are made up for the test.
    secret = "9a3f" * 50
    texts = [
        "Mr John Smith rang. Later John Smith and Mr Smith left; Smith's dog stayed. The End.",
        "John Smith and Smith without a title.", f"call +17435550007 or use {secret} now",
    ]
    rows = privacy.replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    found = {r.doc_id: r for r in rows}
    given, family = found[0].text.split()[1:3]
    assert found[0].text == texts[0].replace("John", given).replace("Smith", family) and "Smith" not in found[0].text
    assert found[1].text == texts[1] and found[1].n_replaced == 0 and found[2].n_replaced == 2
    assert "7435550007" not in found[2].text and secret not in found[2].text and len(found[2].text) == len(texts[2])


def test_there_are_surrogates_for_any_number_of_names(spark, monkeypatch):
    monkeypatch.setattr(privacy, "SYLLABLES", {"latin": ["ba"] * 15 + ["zo"], "cyrillic": ["ба"] * 16})
    names = spark.range(60).selectExpr("'name' as kind", "'he' as gender", "concat('person', id) as identity")
    found = [r.surrogate for r in privacy.surrogates(names, "key").collect()]
    assert len(found) == len(set(found)) == 60


def test_operators_take_odd_and_empty_tables(odd_docs):
    benchmark = odd_docs.selectExpr("doc_id as item_id", "text").where("doc_id = 5 or doc_id is null")
    operators = [
        repeats.remove_repeats, near_copies.near_copies, codec.encode, codec.count_tokens, lines.remove_repeated_lines,
        quality.judge, languages.identify, lambda d: leaks.find_leaks(d, benchmark), lambda d: privacy.replace_private_data(d, "k"),
        lambda d: likelihood.score_texts(d, F.lit(False)),
    ]
    rows = odd_docs.count()
    ids = odd_docs.where("doc_id is not null").select("doc_id").distinct().count()
    counts = [f(odd_docs).count() for f in operators]
    assert counts[0] == counts[4] == counts[1] == ids
    assert [counts[i] for i in (2, 3, 5, 6, 8, 9)] == [rows] * 6
    assert [f(odd_docs.limit(0)).count() for f in operators] == [0] * len(operators)


def test_a_line_of_any_length_is_compared(spark):
    long = prose(7, 40_000)
    rows = list(enumerate((long, long.replace("oak", "elm", 1), prose(8, 40_000))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = lines._lines(docs)
    keys = found.join(lines._members(found, 0.8), "node").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    keys = {r.doc_id: set(r["keys"]) for r in keys.collect()}
    assert len(keys[0] & keys[1]) > 0.9 * len(keys[0]) > 10 * len(keys[0] & keys[2])
    assert {r.doc_id: r.n_removed for r in lines.remove_repeated_lines(docs).collect()} == {0: 0, 1: 1, 2: 0}


def word_changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_all_similar_lines_are_found(spark):
    draw, texts = random.Random(5), []
    for seed in range(40):
        line = prose(100 + seed, draw.randint(6, 40)).split()
        changed = list(line)
        for _ in range(len(line) // 5):
            at = draw.randrange(len(changed))
            changed[at : at + draw.randint(0, 1)] = [prose(draw.random(), 1)] * draw.randint(0, 1)
        texts += [line, changed]
    draw.shuffle(texts)
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 5 * word_changes(texts[i], texts[j]) <= max(len(texts[i]), len(texts[j])):
            group = [group[i] if g == group[j] else g for g in group]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_removed} == {i for i, g in enumerate(group) if g in group[:i]}
    assert len(set(group)) <= 40


def test_plans_do_not_spell_out_how_common_word_pairs_are(spark, docs):
    found = lines._lines(docs).where("plain <> ''")
    plan = lines._members(found, 0.8)._jdf.queryExecution().toString()
    assert len(plan) < 100_000, len(plan)


def test_word_pairs_of_all_lines_are_counted(spark):
    rows = spark.range(50_000).selectExpr("xxhash64(id) as node", "concat('w', id, ' ', repeat('x', 2000)) as plain")
    assert max(lines._ranks(rows)) == int(1 + 2 * np.log2(50_000))


def test_many_copies_of_a_line_are_written_without_their_text(spark):
    line = prose(8, 60)
    docs = spark.range(2000).selectExpr("id as doc_id", f"'{line}\nMenu' as text")
    found = lines._texts_once(lines._lines(docs))
    texts = found.groupBy("long").agg(F.count("*").alias("n"), F.count("plain").alias("n_texts"))
    texts = {r.long: (r.n, r.n_texts) for r in texts.collect()}
    assert texts[False] == (2000, 0) and texts[True][0] == 2000 and 1 <= texts[True][1] <= lines.COPIES
    assert lines.remove_repeated_lines(docs).where("n_removed = 2").count() == 1999


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in map(str, disk.getAllFiles().mkString("\n").split("\n")) if "/shuffle_" in f}
    before = shuffled()
    counts = cut_lineage(spark.range(1000).groupBy(F.xxhash64("id").alias("key")).count())
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.count() == 1000


def test_numbers_and_vowel_signs_tell_lines_apart(spark):
    rows = [
        "north 12 east 3.5 south 7 west 40", "north 13 east 35 south 8 west 41", "north 12 east 3.5 south 7 west 40",
        "की की की की की की", "कु कु कु कु कु कु",
    ]
    found = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_removed} == {2}


def test_short_lines_and_scripts_without_spaces(spark):
    chinese = "今天早上我们一起去河边的公园散步"
    rows = ["Menu\n\n}", "Menu\nmenu\n\n}\n]", chinese, chinese.replace("河", "湖"), "昨天晚上他独自坐在家里读了很久的书"]
    found = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: rows[0], 1: "menu\n\n]", 2: chinese, 3: "", 4: rows[4]}


def test_languages_are_learned_from_texts_repeated_many_times(spark):
    repeated = {"aa": "kala maja suvi talv ", "bb": "wrtz plgh xvnk bcdf "}  # made-up words of made-up languages
    rows = spark.createDataFrame([(text * 5, lang) for lang, text in repeated.items()], "text string, lang string")
    copies = rows.crossJoin(spark.range(3000)).select("text", "lang")
    new = spark.createDataFrame([("maja kala suvi",), ("plgh bcdf wrtz",)], "text string")
    assert [r.lang_pred for r in languages.identify(new, copies).collect()] == ["aa", "bb"]
