"""Benchmark items inside documents, found by winnowing.

A window is a run of words of an item. Of the shorter runs inside it, the one with
the least hash is its fingerprint. That choice depends on the window's words alone,
so wherever a document repeats a window, it has the same fingerprint. Documents keep
only windows whose fingerprint some item has; these are joined with the items' by
fingerprint and by the hash of the whole window, which extends a match to its full
length. Windows that touch make a span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crashlens.llm.words import chunks, mix, numbered, split_words
from crashlens.sources.tables import stored

WINDOW_WORDS, GRAM_WORDS = 10, 5
#: Bits of the table of fingerprints that every task gets (8 MB), and of one row of it.
TABLE_BITS, ROW_BITS = 26, 15

_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a space for all ASCII characters but letters and digits."""
    raw = texts.cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    content = raw.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes().translate(_PLAIN)
    ends = (offsets - offsets[0]).astype(np.int32)
    return pa.StringArray.from_buffers(len(raw), pa.py_buffer(ends.tobytes()), pa.py_buffer(content))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, given the words' hashes."""
    n = max(len(words) - size + 1, 0)
    found = np.zeros(n, np.uint64)
    for k in range(size):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return mix(found)


def fingerprinted(words: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every window of ``size`` words: its fingerprint and its own hash."""
    windows, grams = run_hashes(words, size), run_hashes(words, min(gram, size))
    least = grams[:len(windows)]
    for k in range(1, size - min(gram, size) + 1):
        least = np.minimum(least, grams[k:k + len(windows)])
    return least, windows


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(plain(pc.fill_null(texts, "")))
    codes, hashes = numbered(words)
    return hashes[codes], offsets


def _of_items(size: int, gram: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, offsets = _hashed(batch.column("text"))
            for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                if b > a:
                    length = min(size, int(b - a))
                    least, windows = fingerprinted(words[a:b], length, gram)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column("item")[i], len(windows)), pa.repeat(pa.scalar(length, pa.int32()), len(windows)),
                         pa.array(least.view(np.int64)), pa.array(windows.view(np.int64))],
                        ["item", "length", "fingerprint", "window"])
    return run


def _of_documents(lengths: list[int], gram: int, table):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        for batch in chunks(batches):
            words, offsets = _hashed(batch.column("text"))
            left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
            found = []
            for length in lengths:
                least, windows = fingerprinted(words, length, gram)
                place = least >> np.uint64(64 - TABLE_BITS)
                at = np.flatnonzero((known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
                at = at[left[at] >= length]
                found.append((at, np.full(len(at), length), least[at].view(np.int64), windows[at].view(np.int64)))
            at, length, least, windows = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            order = np.argsort(at, kind="stable")
            at = at[order]
            of = np.searchsorted(offsets, at, "right") - 1
            parts = [(at - offsets[of]).astype(np.int32), length[order].astype(np.int32), least[order], windows[order]]
            struct = pa.StructArray.from_arrays([pa.array(x) for x in parts], ["start", "length", "fingerprint", "window"])
            ends = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(ends, struct)],
                ["doc_id", "n_words", "windows"])
    return run


def fingerprint_table(windows: DataFrame) -> np.ndarray:
    """A bit for the first bits of every fingerprint; its size is fixed, however many there are."""
    place = F.shiftrightunsigned("fingerprint", 64 - TABLE_BITS)
    rows = (windows.groupBy(F.shiftright(place, ROW_BITS).alias("row"))
            .agg(F.bitmap_construct_agg(place % (1 << ROW_BITS)).alias("bits")).collect())
    table = np.zeros((1 << (TABLE_BITS - ROW_BITS), 1 << (ROW_BITS - 3)), np.uint8)
    for row, bits in rows:
        table[row] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text",
                      window_words: int = WINDOW_WORDS, gram_words: int = GRAM_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, items, spans.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. ``items`` lists the ids, as sorted strings, of the items of which
    the text repeats ``window_words`` consecutive words; an item with fewer words
    must occur as a whole. ``spans`` has the repeated stretches (first_word, n_words),
    which don't overlap, and ``n_hit`` counts their words. NULL and empty texts have
    no words. Each row is judged alone, also if ids repeat or are NULL. Items that
    share an id are one; those with a NULL id are found, but not listed.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    windows = stored(items.mapInArrow(_of_items(window_words, gram_words),
                                      "item string, length int, fingerprint long, window long"), "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most window_words
    table = spark.sparkContext.broadcast(fingerprint_table(windows))
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    found = read.mapInArrow(_of_documents(lengths, gram_words, table), f"doc_id {kind}, n_words long, "
                            "windows array<struct<start:int,length:int,fingerprint:long,window:long>>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "document-windows")

    keys = ["fingerprint", "window", "length"]
    hits = stored(found.select("row", F.inline("windows")).join(windows.select(*keys).distinct(), keys, "left_semi"),
                  "benchmark-hits")
    named = (hits.select("row", *keys).distinct().join(windows.where("item IS NOT NULL").distinct(), keys)
             .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    inside = W.partitionBy("row").orderBy("start", "length")
    reached = F.max(F.col("start") + F.col("length")).over(inside.rowsBetween(W.unboundedPreceding, -1))
    spans = (hits.withColumn("begins", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
             .withColumn("span", F.sum("begins").over(inside.rowsBetween(W.unboundedPreceding, 0)))
             .groupBy("row", "span").agg(F.min("start").alias("first_word"), F.max(F.col("start") + F.col("length")).alias("end"))
             .groupBy("row").agg(F.sum(F.col("end") - F.col("first_word")).alias("n_hit"),
                                 F.sort_array(F.collect_list(F.struct("first_word", (F.col("end") - F.col("first_word")).alias("n_words")))).alias("spans")))
    return (found.select("row", "doc_id", "n_words").join(spans, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<first_word:int,n_words:int>>")).alias("spans")))
