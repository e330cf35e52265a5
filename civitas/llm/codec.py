"""Encode texts to token ids and back, exactly as the tokenizer's library does.

Texts are cut into chunks where a rolling hash of the last bytes says so; equal
passages thus fall into equal chunks wherever they stand.  A task encodes each distinct
word once and puts each chunk's ids together once from those of its words.  A cut may
split a word; its ends from both chunks are then joined and looked up as one word.
Tokenizers that drop white space never join
bytes across it, so the ids then agree with those of the whole text; for any other
kind of tokenizer ``encoder`` raises an error.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from civitas.llm.texts import mixed, text_bytes
from civitas.session import work_dir

CHUNK = 256
REMEMBERED = 400_000
ROWS = 500


def tokenizer_file(path: str | None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places to cut: behind 16 bytes whose hash is a multiple of ``CHUNK``."""
    h, size, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < 16:
        h = h[:-size] * np.uint64(factor) + h[size:]
        factor, size = factor * factor % 2**64, 2 * size
    return np.flatnonzero(mixed(h) % np.uint64(CHUNK) == 0) + 16


def word_tokenizer(path: str):
    """A function from texts to their ids, each text's as bytes: little-endian unsigned
    32-bit integers.  The ids of a text are those of its words in a row."""
    tokenizer = _tokenizer(path)
    ids = lambda texts: [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    probe = ids(["a b\n c", "a", "b", "c"])
    if probe[0] != b"".join(probe[1:]):
        raise ValueError("this tokenizer keeps white space, so texts can't be encoded word by word")
    return ids


def encoder(path: str):
    """A function from a column of texts to their ids, each text's as bytes."""
    ids = word_tokenizer(path)
    words: dict[bytes, bytes] = {}
    chunks: dict[bytes, tuple[bytes, bytes, bytes]] = {}

    def learn(text: bytes) -> None:
        new = list(set(text.split()).difference(words))
        if len(words) + len(new) > REMEMBERED:
            words.clear()
            new = list(set(text.split()))
        words.update(zip(new, ids([w.decode() for w in new])))

    def encoded(chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """The word that goes on from the chunk before, the ids of the whole words,
        and the word that goes on behind; None if there is no white space."""
        found = chunks.get(chunk)
        if not found:
            parts = chunk.split()
            if parts and len(parts[0]) == len(chunk):
                return None
            first = parts.pop(0) if parts and not chunk[:1].isspace() else b""
            last = parts.pop() if parts and not chunk[-1:].isspace() else b""
            if len(chunks) >= REMEMBERED:
                chunks.clear()
            found = chunks[chunk] = first, b"".join([words[w] for w in parts]), last
        return found

    def encode(column: pa.Array) -> list[bytes]:
        data, offsets = text_bytes(column)
        ends = np.union1d(chunk_ends(data), offsets[1:])
        whole, bounds = data.tobytes(), np.searchsorted(ends, offsets, side="right").tolist()
        offsets, ends, texts = offsets.tolist(), ends.tolist(), []
        learn(b"\n".join(whole[a:b] for a, b in zip(offsets, offsets[1:])))
        for low, first, last in zip(offsets, bounds, bounds[1:]):
            out, word = [], b""
            for high in ends[first:last]:
                found = encoded(whole[low:high])
                low, chunk = high, whole[low:high]
                if found is None:
                    word += chunk
                    continue
                word += found[0]
                if word:
                    out.append(words[word])
                out.append(found[1])
                word = found[2]
            if word:
                out.append(words[word])
            texts.append(b"".join(out))
        return texts

    return encode


def _encoded_rows(path: str, column: str):
    def rows(batches):
        encode = encoder(path)
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                part = batch.slice(low, ROWS)
                ids = pa.array(encode(part.column(column)), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return rows


def encode(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids) of every row; ``ids`` holds little-endian unsigned 32-bit
    integers.  A null text counts as empty and has no ids.  Ids of documents may be
    null or repeated: every row stands for itself."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_encoded_rows(tokenizer_file(tokenizer), "text"), "doc_id long, ids binary")


def _decoded_rows(path: str):
    def rows(batches):
        tokenizer = _tokenizer(path)
        decode = lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
        if tokenizer.decoder is None:
            pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
            decode = lambda ids: " ".join([pieces[i] for i in ids])
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                part = batch.slice(low, ROWS)
                texts = [decode(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids, text) of rows as ``encode`` returns them; null ids give an empty text."""
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(_decoded_rows(tokenizer_file(tokenizer)), "doc_id long, ids binary, text string")


def _counted_rows(path: str):
    def rows(batches):
        encode = encoder(path)
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                part = batch.slice(low, ROWS)
                counts = pa.array([len(ids) // 4 for ids in encode(part.column("text"))], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("digest"), counts], ["digest", "n_tokens"])

    return rows


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema("digest binary, n_tokens long").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "digest binary, n_tokens long")


def count_tokens(documents: DataFrame, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, from a cache of counts.

    The cache is a folder of Parquet files.  A count is kept under a digest of the
    tokenizer's file and of the text with its white space evened out, which these
    tokenizers don't see.  Only texts that the cache lacks are encoded, each once, and
    their counts are appended.  Without ``cache`` a new folder is used.  A null text
    counts as empty; every row stands for itself, whatever its id.
    """
    spark, path = documents.sparkSession, tokenizer_file(tokenizer)
    cache = cache or work_dir(spark, "token-counts")
    with open(path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    even = F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    docs = docs.withColumn("digest", F.unhex(F.sha2(F.concat(F.lit(version), even), 256)))
    misses = docs.join(_stored(spark, cache), "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    misses.mapInArrow(_counted_rows(path), "digest binary, n_tokens long").write.mode("append").parquet(cache)
    counts = _stored(spark, cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = docs.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
