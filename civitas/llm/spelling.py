"""Group spelling variants: words one letter apart, and the usual form of each.

If two words differ by one letter, the half of one of them before the difference, or the
half behind it, stands unchanged in the other.  So each word is looked up twice: its first half
must match exactly and its second half may hold the difference, and the other way
round.  The vocabulary, sorted by word and by reversed word, is cut into ranges of bounded size, and each
range gets an FM-index: from the rank interval of all words with the exact half, letters
are added one at a time, and every interval left at a word's end is a variant.  A word is
sent to the ranges that may hold its exact half, as a rule to one of each order.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from civitas.llm.ranges import splitters
from civitas.session import cut_lineage

LEAST_CHARS = 7
#: Words in a range (on average), words looked up at once, and letters of a splitter.
RANGE_WORDS = 50_000
LOOKED_UP = 20_000
SPLITTER_CHARS = 64


def words_of(documents: DataFrame, least: int = 1) -> DataFrame:
    """(doc_id, word) of every run of at least ``least`` Latin letters, A-Z read as a-z."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all("text", F.lit(rf"([A-Za-zÀ-ÿ]{{{least},}})"), F.lit(1))
    found = documents.select("doc_id", F.explode(runs).alias("word"))
    lower = F.translate("word", capitals, capitals.lower())
    return found.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")))


def _spread(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of the intervals that start at ``low``, with its interval's number."""
    of = np.repeat(np.arange(len(low)), size)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + low[of]


class WordIndex:
    """An FM-index over words with a delimiter around each, read from their first letters on.

    The indexed text holds the words backwards, so that adding a letter behind what has been read
    is a backward step: intervals of suffix ranks [low, high) become those of one letter more.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(w[::-1] for w in words) + "\0").encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(text, return_inverse=True)
        n = self.size = len(text)
        self.words = np.cumsum(text == 0) - 1
        rank, known = text.astype(np.int64), 1
        while True:
            after = np.append(rank[known:] + 1, np.zeros(min(known, n), np.int64))[:n]
            pairs = rank * (n + 1) + after
            suffixes = np.argsort(pairs, kind="stable")
            new = np.append(False, np.diff(pairs[suffixes]) != 0)
            rank = np.empty(n, np.int64)
            rank[suffixes] = np.cumsum(new)
            known *= 2
            if rank[suffixes[-1]] == n - 1:
                break
        self.suffixes, self.before = suffixes, text[suffixes - 1].astype(np.int64)
        places = self.before * n + np.arange(n)
        order = np.argsort(places, kind="stable")
        self.places = places[order]
        self.stepped = np.empty(n, np.int64)
        self.stepped[order] = np.arange(n)
        same = np.append(False, np.diff(self.before[order]) == 0)
        self.last_same = np.full(n, -1)
        self.last_same[order[same]] = order[np.flatnonzero(same) - 1]

    def step(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with ``letter`` (its number, or -1 for a strange one) added."""
        at = low.clip(max=self.size - 1)
        new_low = self.stepped[at]
        new_high = new_low + ((self.before[at] == letter) & (low < high))
        wide = np.flatnonzero(high - low > 1)
        key = letter[wide] * self.size
        new_low[wide] = np.searchsorted(self.places, key + low[wide])
        new_high[wide] = np.searchsorted(self.places, key + high[wide]) * (letter[wide] >= 0)
        return new_low, new_high

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct letters that can be added to each interval, with its number."""
        size, all_letters = high - low, len(self.letters) - 1
        few = size <= all_letters
        of, place = _spread(low[few], size[few])
        first = self.last_same[place] < low[few][of]
        few_of, letter = np.flatnonzero(few)[of[first]], self.before[place[first]]
        many_of, any_letter = _spread(np.ones((~few).sum(), np.int64), np.full((~few).sum(), all_letters))
        found = np.append(few_of, np.flatnonzero(~few)[many_of]), np.append(letter, any_letter)
        return tuple(x[found[1] > 0] for x in found)

    def near(self, words: list[str], exact: list[int], later: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in ``words`` and in the index that differ by one letter
        behind the first ``exact`` letters.

        Where several places of one change give the same word ("too" and "to"), the last
        one counts (``later``) or the first one, so that each pair is found once and two searches from both
        ends share no pair.
        """
        sizes, exact = np.array([len(w) for w in words]), np.array(exact)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        found = np.searchsorted(self.letters, codes).clip(max=len(self.letters) - 1)
        letters = np.append(np.where(self.letters[found] == codes, found, -1), -1)
        starts = np.cumsum(sizes) - sizes
        at = lambda q, i: np.where((i >= 0) & (i < sizes[q]), letters[(starts[q] + i).clip(0, len(codes))], -2)

        def alive(q, low, high):
            keep = low < high
            return q[keep], low[keep], high[keep]

        q = np.arange(len(words))
        same = q, np.zeros(len(q), np.int64), np.full(len(q), self.words[-1] + 1)
        changed, pairs = tuple(np.empty((3, 0), np.int64)), []
        for i in range(max(sizes, default=0) + 2):
            q, low, high = same
            behind = i >= exact[q] + (not later)
            free = (i >= exact[q]) & (i <= sizes[q])
            of, letter = self.next_letters(low[free], high[free])
            of = np.flatnonzero(free)[of]
            added = q[of], *self.step(low[of], high[of], letter)
            now, before = at(q, i), at(q, i - 1)
            inserted = behind[of] & (letter != (now if later else before)[of])
            replaced = (i < sizes[q[of]]) & (letter != now[of])
            lost = free & (i < sizes[q]) & (now != (at(q, i + 1) if later else before))

            q, low, high = (np.concatenate(x) for x in zip(changed, [x[inserted] for x in added]))
            ends = i == sizes[q]
            if ends.any():
                word = self.step(low[ends], high[ends], np.zeros(ends.sum(), np.int64))
                of, low_end, _ = alive(q[ends], *word)
                pairs.append((of, self.words[self.suffixes[low_end]]))
            moved = alive(q[~ends], *self.step(low[~ends], high[~ends], at(q[~ends], i)))
            changed = tuple(np.concatenate(x) for x in zip(moved, [x[replaced] for x in added], [x[lost] for x in same]))
            q, low, high = same
            on = i < sizes[q]
            same = alive(q[on], *self.step(low[on], high[on], at(q[on], i)))
            if not len(same[0]) and not len(changed[0]):
                break
        return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2


def _halves(word: str) -> tuple[tuple[str, int], tuple[str, int]]:
    """The word and the letters that must match, from its start and from its end."""
    return (word, len(word) // 2), (word[::-1], len(word) - len(word) // 2)


def _dealt(borders: list[list[bytes]]):
    """Send each word to the range that holds it and to those that may hold variants."""

    def rows(batches):
        for batch in batches:
            out = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                for side, (read, exact) in enumerate(_halves(word)):
                    home = bisect_right(borders[side], read.encode())
                    half = read[:exact].encode()
                    first, last = bisect_right(borders[side], half), bisect_left(borders[side], half + b"\xff")
                    out.append((2 * home + side, False, word, n))
                    out += [(2 * r + side, True, word, n) for r in range(first, last + 1)]
            kinds = pa.int64(), pa.bool_(), pa.string(), pa.int64()
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["range", "asks", "word", "n"])

    return rows


def _blocks(batches):
    """Batches cut where the range or the kind of row changes, and to a bounded size."""
    for batch in batches:
        keys = 2 * batch.column("range").to_numpy() + batch.column("asks").to_numpy(zero_copy_only=False)
        for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(keys)) + 1):
            for low in range(0, len(part), LOOKED_UP):
                rows = part[low : low + LOOKED_UP]
                found = batch.slice(rows[0], len(rows))
                yield (int(keys[rows[0]]) >> 1, bool(keys[rows[0]] & 1)), found.column("word").to_pylist(), found.column("n").to_numpy()


def _looked_up(batches):
    """The number of variants of each word in a range, and the most frequent one."""
    held = None
    for (number, asks), blocks in groupby(_blocks(batches), key=lambda block: block[0]):
        side = number % 2
        if not asks:
            blocks = list(blocks)
            known = [word for _, words, _ in blocks for word in words]
            counts = np.concatenate([n for *_, n in blocks])
            order = np.empty(len(known), np.int64)
            order[sorted(range(len(known)), key=known.__getitem__)] = np.arange(len(known))
            index, held = WordIndex([_halves(word)[side][0] for word in known]), number
            continue
        if held != number:  # only the first range can be empty
            index, held, counts, order, known = WordIndex([""]), number, *(np.zeros(1, np.int64),) * 2, [""]
        for _, words, n in blocks:
            of, near = index.near(*zip(*[_halves(word)[side] for word in words]), later=side == 0)
            best = np.lexsort((order[near], -counts[near], of))
            first = best[np.append(True, np.diff(of[best]) != 0)] if len(best) else best
            forms, most = [None] * len(words), [None] * len(words)
            for q, w in zip(of[first].tolist(), near[first].tolist()):
                forms[q], most[q] = known[w], int(counts[w])
            columns = [pa.array(words), pa.array(n), pa.array(np.bincount(of, minlength=len(words))), pa.array(forms, pa.string()), pa.array(most, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "n_near", "form", "form_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n) of a table of distinct words and their counts n: how
    many others differ from the word by one inserted, lost or replaced letter, and the
    most frequent of them (of equal ones the smallest).  Words have two letters or more."""
    spark = vocabulary.sparkSession
    ranges = 1 + vocabulary.count() // RANGE_WORDS
    borders = []
    for read in (F.col("word"), F.reverse("word")):
        borders.append(splitters(vocabulary, F.substring(read, 1, SPLITTER_CHARS).cast("binary"), F.lit(1), ranges))
    dealt = vocabulary.mapInArrow(_dealt(borders), "range long, asks boolean, word string, n long")
    parts = max(2 * ranges, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_words = dealt.repartition(parts, "range").sortWithinPartitions("range", "asks")
    found = sorted_words.mapInArrow(_looked_up, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    grouped = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return grouped.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def spelling_forms(words: DataFrame, least_chars: int = LEAST_CHARS, least: int = 2, times: int = 10) -> DataFrame:
    """The variants of each word, its usual form, and the form that this leads to in the end.

    ``words`` has a row with a ``word`` for each occurrence; case and accents count.  Words
    of at least ``least_chars`` characters and ``least`` occurrences are returned once each:
    word, form (its most frequent near word, if ``times`` as frequent; else null), root
    (the last form that following forms leads to, the word itself if it has none), n, n_near and
    form_n.  Equally frequent near words: the smallest in code-point order.  Null and shorter words are
    left out, other columns are not looked at, and an empty table gives no rows.
    """
    if least_chars < 2 or times < 2:
        raise ValueError("words need two letters or more, and usual forms twice the count or more")
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = cut_lineage(counted.where((F.length("word") >= least_chars) & (F.col("n") >= least)))
    usual = F.col("form_n") >= times * F.col("n")
    near = near_words(vocabulary)
    near = cut_lineage(near.withColumns({"form": F.when(usual, F.col("form")), "form_n": F.when(usual, F.col("form_n"))}))
    links = near.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``times`` as frequent as the one before, which bounds the way to a root.
    steps, most = 1, near.agg(F.max("form_n")).first()[0] or 0
    while most >= least * times ** (steps + 1):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        steps *= 2
    found = near.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
