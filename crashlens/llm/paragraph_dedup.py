"""Passages that repeat across documents, found by sentences and by runs of words.

A paragraph here is a sentence, with the very short ones before it. Each has a hash
of its words and MinHash keys of its word shingles. Paragraphs whose keys occur in
no other document drop out first. Of the rest, those that share a key and may be
alike are compared by the exact Jaccard similarity of their shingles, and connected
ones form a class.

A copied passage may begin and end inside sentences, have none at all, or have a
changed word. So texts also have anchors: shingles chosen by their hash alone, at
least one in every run of a passage's length, and the same ones wherever the run
stands. Around shared anchors and paragraphs, every short run of words is looked up
in the other documents. Shared runs and paragraphs that touch make a passage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import math
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crashlens.llm.key_ranges import LOOKUP_BYTES, cuts, from_planes, pack, planes, ranges_for, unpack
from crashlens.llm.near_dedup import SHINGLE_WORDS, THRESHOLD, jaccard, pairs_across_classes
from crashlens.llm.tables import in_buckets, interim, texts_of
from crashlens.llm.words import chunks, mix, numbered, shingles, split_words
from crashlens.operators.components import connected_components
from crashlens.sources.tables import stored

#: Sentences with fewer words belong to the next one in their line.
SHORT_SENTENCE = 5
#: A repeated passage has at least so many words.
PASSAGE_WORDS = 25
#: Shorter runs of equal words are found only as part of a paragraph.
RUN_WORDS = 8
#: So many words may be changed between two parts of one passage.
CHANGED_WORDS = 2
#: Of the pairs at the threshold, so many share a band.
RECALL = 0.9999

#: Keys that only tell what may be shared are cut to 48 bits.
SHORT_KEY = np.uint64(0xFFFFFFFFFFFF0000)

#: Places in a chunk's texts with their keys: first ``n`` paragraphs with a row of keys each, then places with one key.
_PLACES = "chunk string, n long, n_keys long, doc_ids binary, starts binary, sizes binary, keys binary"
_PARTS = pa.schema([("chunk", pa.string()), ("n", pa.int64()), ("n_keys", pa.int64()), ("doc_ids", pa.binary()),
                    ("starts", pa.binary()), ("sizes", pa.binary()), ("keys", pa.binary()),
                    ("hash", pa.int64()), ("words", pa.string())])


def bands_for(threshold: float, recall: float, rows: int = 1) -> int:
    """The fewest bands by which a pair at the threshold is found with the given probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows) - 1e-9)


class LineWords(NamedTuple):
    """The words of some texts, split and hashed once for all that is looked for in them."""

    hashes: np.ndarray
    #: Whether a word ends a sentence.
    final: np.ndarray
    #: Where each line begins, and each line's text.
    offsets: np.ndarray
    line_owner: np.ndarray
    #: Where each text begins.
    text_offsets: np.ndarray


def line_words(texts: pa.Array) -> LineWords:
    lines = pc.split_pattern(texts, "\n")
    per_text = pc.list_value_length(lines).to_numpy()
    words, offsets = split_words(lines.flatten())
    coded = words.dictionary_encode()
    codes, hashes = numbered(coded)
    final = pc.match_substring_regex(coded.dictionary, r"[.!?][\"')\]]*$").to_numpy(zero_copy_only=False)
    return LineWords(hashes[codes], final[codes], offsets, np.repeat(np.arange(len(texts)), per_text),
                     offsets[np.concatenate([[0], np.cumsum(per_text)])])


def paragraphs(texts: pa.Array, keys: int, words: LineWords | None = None) -> tuple[np.ndarray, ...]:
    """Of each paragraph: its text's number, its first word there, its words, and a row of keys.

    The first key is a hash of all words, the others are MinHashes of the shingles.
    ``words`` are those of the texts, if they are split already.
    """
    w, final, offsets, line_owner, text_offsets = words or line_words(texts)
    if not len(w):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, keys), np.uint64)
    line_ends = np.zeros(len(w), bool)
    line_ends[np.unique(offsets[1:][np.diff(offsets) > 0]) - 1] = True
    stops = np.flatnonzero(final | line_ends) + 1
    long = np.diff(stops, prepend=0) >= SHORT_SENTENCE
    stops = stops[long | line_ends[stops - 1]]
    starts = np.concatenate([[0], stops[:-1]])
    owner = line_owner[np.searchsorted(offsets, starts, "right") - 1]

    place = np.arange(len(w)) - np.repeat(starts, stops - starts)
    rows = [np.add.reduceat(mix(w + mix(place.astype(np.uint64))), starts)]
    found, of = shingles(w, np.append(starts, len(w)), SHINGLE_WORDS)
    heads = np.searchsorted(of, np.arange(len(starts)))
    rows += [mix(np.minimum.reduceat(mix(found ^ mix(np.uint64([k]))), heads) + np.uint64(k)) for k in range(1, keys)]
    return owner, starts - text_offsets[owner], stops - starts, np.stack(rows, 1)


def word_runs(hashes: np.ndarray, offsets: np.ndarray, size: int,
              wanted: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside a text that begins at a ``wanted`` word: its hash, and its first word among all words."""
    at = np.flatnonzero((np.arange(len(hashes)) + size <= np.repeat(offsets[1:], np.diff(offsets))) & wanted)
    found = np.zeros(len(at), np.uint64)
    for k in range(size):
        found = mix(found * np.uint64(31) + hashes[at + k] + np.uint64(k + 1))
    return found, at


def _over_neighbours(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    reached = 1
    while reached < width:
        further = min(reached, width - reached)
        values, reached = pick(values[:-further], values[further:]), reached + further
    return values


def anchors(found: np.ndarray, width: int) -> np.ndarray:
    """Which hashes are the least among some ``width`` neighbours."""
    if len(found) < width:
        return np.zeros(len(found), bool)
    beyond = np.zeros(width - 1, np.uint64)
    least = np.concatenate([beyond, _over_neighbours(np.minimum, found, width), beyond])
    return _over_neighbours(np.maximum, least, width) == found


def _places(n: int, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    row = [uuid.uuid4().hex, n, len(keys), planes(ids), planes(starts.astype(np.int32)),
           planes(sizes.astype(np.int32)), planes(keys)]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                      [f.split()[0] for f in _PLACES.split(", ")])


def _listed(keys: int, passage_words: int):
    size = min(SHINGLE_WORDS, passage_words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=LOOKUP_BYTES):
            ids = batch.column("doc_id").to_numpy()
            words = line_words(batch.column("text"))
            owner, starts, sizes, found = paragraphs(batch.column("text"), keys, words)
            found[:, 1:] &= SHORT_KEY
            offsets = words.text_offsets
            runs, at = word_runs(words.hashes, offsets, size)
            chosen = anchors(runs, passage_words - size + 1)
            runs, at = runs[chosen], at[chosen]
            of = np.searchsorted(offsets, at, "right") - 1
            yield _places(len(owner), ids[np.concatenate([owner, of])], np.concatenate([starts, at - offsets[of]]),
                          np.concatenate([sizes, np.full(len(at), size)]),
                          np.concatenate([found.reshape(-1), runs & SHORT_KEY]))
    return run


def _with_columns(columns: list[pa.Array], names: list[str]) -> pa.RecordBatch:
    """Rows of either kind that texts are read for; what a kind doesn't have is NULL."""
    given = dict(zip(names, columns))
    return pa.RecordBatch.from_arrays([given.get(f.name, pa.nulls(len(columns[0]), f.type)) for f in _PARTS], schema=_PARTS)


def _joined(words: pa.Array, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words from each ``first`` one to before each ``end`` as one text, as far as there are words."""
    first, end = np.minimum(first, len(words)), np.minimum(end, len(words))
    ends = np.concatenate([[0], np.cumsum(end - first)])
    places = np.arange(ends[-1]) + np.repeat(first - ends[:-1], end - first)
    return pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), words.take(pa.array(places))), " ")


def _read_parts(size: int):
    """Of texts with their ``parts``: the word runs inside those without a hash, and the words of those with one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=LOOKUP_BYTES):
            parts = batch.column("parts")
            first, end = (parts.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
            text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(parts).to_numpy())
            hashes = parts.flatten().field(2)
            named = hashes.is_valid().to_numpy(zero_copy_only=False)
            words, offsets = split_words(batch.column("text"))
            if named.any():
                written = _joined(words, *(offsets[text[named]] + x[named] for x in (first, end)))
                yield _with_columns([pa.array([uuid.uuid4().hex] * len(written)), hashes.drop_null(), written],
                                    ["chunk", "hash", "words"])
            first, end, text = (x[~named] for x in (first, end, text))
            if not len(text):
                continue
            change = np.zeros(offsets[-1] + 1, np.int64)
            np.add.at(change, np.minimum(offsets[text] + first, offsets[text + 1]), 1)
            np.add.at(change, np.minimum(offsets[text] + end, offsets[text + 1]), -1)
            codes, distinct = numbered(words)
            found, at = word_runs(distinct[codes], offsets, size, np.cumsum(change)[:-1] > 0)
            of = np.searchsorted(offsets, at, "right") - 1
            runs = _places(0, batch.column("doc_id").to_numpy()[of], at - offsets[of], np.full(len(at), size), found)
            yield _with_columns(runs.columns, runs.schema.names)
    return run


def _distinct_keys(row: dict) -> tuple[np.ndarray, ...]:
    """A chunk's distinct keys, whether each occurs in two of its documents, and the least of these."""
    ids, keys = from_planes(row["doc_ids"], np.int64), from_planes(row["keys"], np.uint64)
    distinct, places = np.unique(keys, return_inverse=True)
    n = row["n"]
    ids = np.concatenate([np.repeat(ids[:n], (len(keys) - len(ids) + n) // max(n, 1)), ids[n:]])
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, places, ids)
    several = np.zeros(len(distinct), bool)
    several[places[least[places] != ids]] = True
    return distinct, several, least


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _questions(ranges: int, named: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            distinct, several, least = _distinct_keys(row)
            parts = cuts(distinct, ranges)
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _, _ in parts], pa.int32()), pa.array([row["chunk"]] * len(parts)),
                 pa.array([pack(distinct[a:b]) for _, a, b in parts], pa.binary()),
                 pa.array([np.packbits(several[a:b]).tobytes() for _, a, b in parts], pa.binary()),
                 pa.array([planes(least[a:b]) if named else b"" for _, a, b in parts], pa.binary())],
                ["part", "chunk", "keys", "several", "least"])
    return run


def _answers(named: bool):
    """For each chunk and key of one range: whether it may occur in several documents.

    If ``named``, this is certain, and the least of the documents is given.
    """
    def run(table: pa.Table) -> pa.Table:
        keys = [unpack(k) for k in table["keys"].to_pylist()]
        several = np.concatenate([np.unpackbits(np.frombuffer(s, np.uint8), count=len(k))
                                  for s, k in zip(table["several"].to_pylist(), keys)])
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        first = [b""] * len(keys)
        if named:
            ids = np.concatenate([from_planes(x, np.int64) for x in table["least"].to_pylist()])
            least = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(least, places, ids)
            shared = np.bincount(places, several + (ids != least[places]), len(distinct)) > 0
            first = [planes(x) for x in np.split(least[places], ends)]
        else:
            shared = np.bincount(places) + np.bincount(places, several) > 1
        return pa.table({"part": table["part"], "chunk": table["chunk"],
                         "shared": pa.array([np.packbits(s).tobytes() for s in np.split(shared[places], ends)], pa.binary()),
                         "first": pa.array(first, pa.binary()), "n": pa.array([len(k) for k in keys], pa.int64())})
    return run


def _answered(listed: DataFrame, named: bool) -> DataFrame:
    """The chunks with what all chunks together say about their keys."""
    ranges = ranges_for(listed.agg(F.sum("n_keys")).first()[0] or 0)
    answers = (listed.select("chunk", "n", "doc_ids", "keys")
               .mapInArrow(_questions(ranges, named), "part int, chunk string, keys binary, several binary, least binary")
               .groupBy("part").applyInArrow(_answers(named), "part int, chunk string, shared binary, first binary, n long")
               .groupBy("chunk").agg(F.collect_list(F.struct("part", "shared", "first", "n")).alias("answers")))
    return listed.join(answers, "chunk")


def _told(row: dict) -> tuple[np.ndarray, ...]:
    """Of every place: document, first word and words; of every key: whether it is shared, and its least document if known."""
    _, places = np.unique(from_planes(row["keys"], np.uint64), return_inverse=True)
    answers = sorted(row["answers"], key=lambda a: a["part"])
    shared = np.concatenate([np.unpackbits(np.frombuffer(a["shared"], np.uint8), count=a["n"]).astype(bool) for a in answers])
    first = np.concatenate([from_planes(a["first"], np.int64) for a in answers])
    return (*(from_planes(row[c], t) for c, t in (("doc_ids", np.int64), ("starts", np.int32), ("sizes", np.int32))),
            shared[places], first[places] if len(first) else first)


def _merged(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places that touch as one: the order of the places, where each joint one begins in it, document, start and end."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    apart = np.cumsum(np.diff(ids, prepend=ids[:1]) != 0) << 32
    reached = np.maximum.accumulate(ends + apart)
    heads = np.flatnonzero(np.concatenate([np.ones(min(len(ids), 1), bool), (starts + apart)[1:] > reached[:-1]]))
    lasts = np.append(heads[1:], len(ids))[:len(heads)] - 1
    return order, heads, ids[heads], starts[heads], (reached - apart)[lasts]


def _shared_places(reach: int):
    """Paragraphs that may be shared, and (without hash) the areas within reach of a shared place."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, starts, sizes, shared, _ = _told(row)
            n = row["n"]
            in_units = len(shared) - len(ids) + n
            use = np.concatenate([shared[:in_units].reshape(n, -1).any(1) if n else np.zeros(0, bool), shared[in_units:]])
            keys = from_planes(row["keys"], np.int64)[:in_units].reshape(n, -1 if n else 1)[use[:n]]
            _, _, of, first, end = _merged(ids[use], np.maximum(starts[use] - reach, 0), starts[use] + sizes[use] + reach)
            bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * (keys.shape[1] - 1), keys[:, 1:].reshape(-1))
            units = [*(pa.array(x[:n][use[:n]]) for x in (ids, starts, sizes)), pa.array(keys[:, 0]), bands]
            areas = [pa.array(of), pa.array(first.astype(np.int32)), pa.array((end - first).astype(np.int32)),
                     pa.nulls(len(of), pa.int64()), pa.nulls(len(of), bands.type)]
            for columns in (units, areas):
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "words", "hash", "bands"])
    return run


def _shared_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        ids, starts, sizes, shared, least = _told(row)
        if shared.any():
            order, heads, of, first, end = _merged(ids[shared], starts[shared], starts[shared] + sizes[shared])
            yield pa.RecordBatch.from_arrays(
                [pa.array(of), pa.array(first.astype(np.int32)), pa.array((end - first).astype(np.int32)),
                 pa.array(np.minimum.reduceat(least[shared][order], heads))], ["doc_id", "start", "words", "first_doc"])


def paragraph_pairs(found: DataFrame) -> DataFrame:
    """Pairs (a, b) of the hashes of paragraphs that share a band; b is the band's shortest one.

    ``found`` has words, hash and bands of each paragraph.
    """
    # Copies drop out while a paragraph is one row, not one for each of its bands.
    banded = found.select("hash", "words", "bands").distinct().select("hash", "words", F.explode("bands").alias("band"))
    least = F.struct("words", "hash")
    leaders = (banded.groupBy("band").agg(F.min(least).alias("led"), F.max(least).alias("other")).where("led < other")
               .select("band", F.col("led.hash").alias("b")))
    return stored(banded.join(leaders, "band").where("hash <> b").select(F.col("hash").alias("a"), "b").distinct(),
                  "paragraph-pairs")


def _pairs_beside_leaders(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) of paragraphs that have two leaders in common; b is the least one that has them.

    Near copies share most of their bands and so their leaders. A large group of them that is unlike its leaders
    is linked by these few pairs instead of by all of its own.
    """
    leaders = pairs.groupBy("a").agg(F.collect_set("b").alias("led"))
    both = (leaders.select("a", "led", F.explode("led").alias("x")).select("a", "x", F.explode("led").alias("y"))
            .where("x < y"))
    least = both.groupBy("x", "y").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    return both.join(least, ["x", "y"]).where("a <> b").select("a", "b").distinct()


def alike_paragraphs(pairs: DataFrame, written: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Classes (node, component) of the hashes of paragraphs that are alike, but not equal.

    ``written`` has each hash as doc_id with the paragraph's text. A frequent phrase
    brings unlike paragraphs into one band; links among them are found by the
    rarest shingles that they share.
    """
    alike = F.col("similarity") >= threshold
    tried = stored(pairs.unionByName(_pairs_beside_leaders(pairs)).distinct(), "tried-paragraph-pairs")
    links = stored(jaccard(tried, written).where(alike).select("a", "b"), "paragraph-links")
    left = pairs_across_classes(pairs, connected_components(links), written, SHINGLE_WORDS, threshold)
    more = jaccard(stored(left, "open-paragraph-pairs"), written).where(alike).select("a", "b")
    return connected_components(links.unionByName(more))


def _read_once(texts: DataFrame, areas: DataFrame, found: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """The word runs inside the areas, and one text of each paragraph in the pairs, from one pass over the texts."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct()
    samples = (found.join(wanted, "hash", "left_semi").groupBy("hash")
               .agg(F.min(F.struct("doc_id", "start", "words")).alias("at")).select("hash", "at.*"))
    parts = (areas.select("doc_id", "start", "words", "hash").unionByName(samples)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("words")).alias("end"), "hash"))
                                    .alias("parts")))
    columns = f"{_PLACES}, hash long, words string"
    return in_buckets(texts.join(parts, "doc_id").mapInArrow(_read_parts(size), columns), "chunk", "text-parts")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      passage_words: int = PASSAGE_WORDS, threshold: float = THRESHOLD,
                      recall: float = RECALL) -> DataFrame:
    """One row per repeated passage of each document: doc_id, first_word, n_words, first_doc, kept.

    ``first_word`` counts a text's words from 0. ``first_doc`` is the least id
    among the documents that share a part of the passage; there the passage
    is kept, elsewhere it may be removed. Documents without such a passage don't
    appear, nor does what repeats inside one document only. Rows that share an id
    are one document. NULL texts are empty; rows with a NULL id are left out.
    """
    texts = texts_of(docs, id_col, text_col).where("doc_id IS NOT NULL")
    with interim(texts.mapInArrow(_listed(1 + bands_for(threshold, recall), passage_words), _PLACES),
                 "paragraphs", "chunk") as listed:
        places = stored(_answered(listed, False).mapInArrow(
            _shared_places(passage_words), "doc_id long, start int, words int, hash long, bands array<long>"), "shared-paragraphs")
    found = places.where("hash IS NOT NULL")
    pairs = paragraph_pairs(found)
    read = _read_once(texts, places.where("hash IS NULL"), found, pairs, min(RUN_WORDS, passage_words))
    runs = (_answered(read.where("hash IS NULL").drop("hash", "words"), True)
            .mapInArrow(_shared_runs, "doc_id long, start int, words int, first_doc long"))
    written = read.where("hash IS NOT NULL").select(F.col("hash").alias("doc_id"), F.col("words").alias("text"))
    classes = alike_paragraphs(pairs, written, threshold)
    placed = (found.select("doc_id", "start", "words", "hash").join(classes, found["hash"] == classes["node"], "left")
              .select("doc_id", "start", "words", F.coalesce("component", "hash").alias("class")))
    placed = stored(placed, "paragraph-classes")
    repeated = (placed.groupBy("class").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                .where("first_doc < last_doc"))
    parts = (placed.join(repeated, "class").select("doc_id", "start", "words", "first_doc").unionByName(runs)
             .withColumn("end", F.col("start") + F.col("words")))
    inside = W.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(inside.rowsBetween(W.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > before + CHANGED_WORDS).cast("int"), F.lit(1))
    return (parts.withColumn("begins", begins)
            .withColumn("passage", F.sum("begins").over(inside.rowsBetween(W.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("first_word"), (F.max("end") - F.min("start")).cast("long").alias("n_words"),
                 F.min("first_doc").alias("first_doc"))
            .where(F.col("n_words") >= passage_words)
            .select("doc_id", "first_word", "n_words", "first_doc", (F.col("doc_id") == F.col("first_doc")).alias("kept")))
