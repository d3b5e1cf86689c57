"""Near duplicates of whole documents by ProbMinHash signatures.

A document is a set of word shingles weighted by how often they occur in it. In
every register of a signature, shingles arrive in a random process whose rate is
their weight, and the first arrival stays; arrivals later than all registers'
first ones end the search early. Two signatures agree in a register with the
probability Jaccard similarity of the two weighted sets.

Bands of registers propose pairs. In each band the members are compared with one
leader instead of with each other, and every proposed pair is checked by the
exact Jaccard similarity of the two shingle sets.

Members of one band may be alike without being like their leader. Two alike texts
differ in few shingles, so they share one of these few and one more that are rarest
in each. Only texts of different classes that share such a shingle are compared, and
no link is lost. Each is first linked to one text that has the same rare shingle, so a
large group of copies never makes all of its pairs. A short sketch of each text's
shingles rules out most of the remaining pairs before their texts are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import interim, texts_of
from crashlens.llm.words import chunks, mix, shingle_counts, step
from crashlens.operators.components import connected_components
from crashlens.operators.sets import join_group_values
from crashlens.sources.tables import stored

SHINGLE_WORDS, THRESHOLD = 5, 0.8
#: At a similarity of 0.8 a pair shares a band with probability 1 - (1 - 0.8 ** 5) ** 20 = 0.9996
#: if shingles occur equally often in both, and 0.999 if one text repeats half of them 20 times.
BANDS, BAND_ROWS = 20, 5
#: 64-bit words in the sketch of a text's shingles.
SKETCH_WORDS = 8


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray,
               n_sets: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures of ``n_sets`` weighted sets, given as parallel arrays.

    The registers of an empty set hold 0.
    """
    first = np.full(n_sets * registers, np.inf)
    holder = np.zeros(n_sets * registers, np.uint64)
    latest = np.full(n_sets, np.inf)
    state, time = elements.copy(), np.zeros(len(elements))
    while len(elements):
        state = step(state)
        time = time - np.log1p((state >> np.uint64(11)) * -(2.0 ** -53)) / weights
        early = time < latest[owner]
        elements, weights, owner, state, time = (x[early] for x in (elements, weights, owner, state, time))
        slot = owner * registers + (mix(state ^ np.uint64(0xD6E8FEB86659FD93)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        holder[slot[won]] = elements[won]
        latest = first.reshape(n_sets, registers).max(1)
    return holder.reshape(n_sets, registers)


def band_keys(shingle_words: int, bands: int, rows: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = batch.column("text")
            found, owner, counts = shingle_counts(texts, shingle_words)
            # Strongly damped counts keep the estimate close to the plain Jaccard similarity, by which pairs are checked.
            held = signatures(found, 1 + np.log(counts) / 10, owner, len(texts), bands * rows)
            keys = np.arange(bands, dtype=np.uint64)[None, :].repeat(len(texts), 0)
            for r in range(rows):
                keys = mix(keys * np.uint64(31) + held[:, r::rows] + np.uint64(1))
            sizes = np.where(np.bincount(owner, minlength=len(texts)) > 0, bands, 0)
            flat = keys[sizes > 0].reshape(-1).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            digest = [xxhash.xxh3_128_digest(t) for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digest, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                ["doc_id", "digest", "bands"])
    return run


def _similarity(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text_a"):
            sides = []
            for column in ("text_a", "text_b"):
                found, owner, _ = shingle_counts(batch.column(column), shingle_words)
                sides.append((mix(found + mix(owner.astype(np.uint64))), owner))
            (a, of_a), (b, of_b) = sides
            n = batch.num_rows
            both = np.bincount(of_a[np.isin(a, b)], minlength=n)
            either = np.bincount(of_a, minlength=n) + np.bincount(of_b, minlength=n) - both
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(both / np.maximum(either, 1))],
                ["a", "b", "similarity"])
    return run


def used_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts that the pairs name."""
    # Written first: the join is then planned by its real size, and if that is small no text moves.
    used = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    return stored(texts.join(used, "doc_id", "left_semi"), "pair-texts")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))


def jaccard(pairs: DataFrame, texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The exact Jaccard similarity of the shingle sets of each pair (a, b) of doc_ids."""
    return _with_texts(pairs, texts).mapInArrow(_similarity(shingle_words), "a long, b long, similarity double")


def _sets(shingle_words: int, threshold: float):
    """Each text's shingles, how many of the rarest may be the only ones that it shares with an alike text, and a sketch.

    A text of n shingles has at least threshold * n in common with one that is alike. In
    any order of all shingles, the first ones of both texts then meet if each has one more
    than it may lack.

    ``sketch`` tells for each of its bits whether an odd number of shingles fall on it.
    Two texts differ in at least as many shingles as their sketches in bits.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            n = batch.num_rows
            found, owner, _ = shingle_counts(batch.column("text"), shingle_words)
            sizes = np.bincount(owner, minlength=n)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            # Rows that share an id may have different texts, so a set is named by both.
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found))])
            names = mix(mix(sums[ends[1:]] - sums[ends[:-1]]) + batch.column("doc_id").to_numpy().view(np.uint64))
            bits = 64 * SKETCH_WORDS
            fallen = np.bincount(owner * bits + (found % np.uint64(bits)).astype(np.int64), minlength=n * bits)
            sketches = np.packbits((fallen & 1).astype(np.uint8)).view(np.int64)
            first = sizes - np.ceil(threshold * sizes - 1e-6).astype(np.int64) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), batch.column("doc_id"), batch.column("class"), pa.array(sizes), pa.array(first),
                 pa.ListArray.from_arrays(np.arange(0, len(sketches) + 1, SKETCH_WORDS, dtype=np.int32), sketches),
                 pa.ListArray.from_arrays(ends.astype(np.int32), found.view(np.int64))],
                ["name", "doc_id", "class", "size", "first", "sketch", "shingles"])
    return run


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each set, one per row; those that only one class has come first and are left out."""
    listed = sets.select("name", "class", F.explode("shingles").alias("shingle"))
    shared = (listed.groupBy("shingle").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.count("*").alias("n"))
              .where("x < y").select("shingle", "n"))
    rarest = (listed.join(shared, "shingle").groupBy("name")
              .agg(F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("shared")))
    left = (F.col("first") - F.col("size") + F.size("shared")).cast("int")
    return (sets.drop("shingles").join(rarest, "name").where(left > 0)
            .select("doc_id", "class", "size", "sketch", F.explode(F.slice("shared", F.lit(1), left)["shingle"]).alias("shingle")))


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    """Each member of a band with the member that shares most bands with others."""
    shared = members.groupBy("doc_id").agg(F.sum("n").alias("shared"))
    led = (members.join(shared, "doc_id").groupBy("band")
           .agg(F.max(F.struct("shared", (-F.col("doc_id")).alias("least"))).alias("top")))
    return (members.join(led, "band")
            .select(F.col("doc_id").alias("a"), (-F.col("top.least")).alias("b")).where("a <> b").distinct())


def pairs_across_classes(tried: DataFrame, classes: DataFrame, texts: DataFrame,
                          shingle_words: int, threshold: float) -> DataFrame:
    """Pairs of texts in different classes that may be alike, enough to link all that are.

    ``tried`` has the pairs of a member (a) and its leader (b). Only members whose
    leader has members of several classes are looked at.
    """
    def placed(pairs: DataFrame, column: str, name: str) -> DataFrame:
        return (pairs.join(classes.select(F.col("node").alias(column), "component"), column, "left")
                .withColumn(name, F.coalesce("component", column)).drop("component"))

    led = placed(placed(tried.select("a", "b"), "a", "class"), "b", "of_leader")
    led = stored(led.select("a", "b", "class", (F.col("class") != F.col("of_leader")).alias("apart")), "led-classes")
    mixed = led.groupBy("b").agg(F.count("*").alias("n"), F.max("apart").alias("any")).where("n > 1 AND any")
    members = led.join(mixed.select("b"), "b", "left_semi").select(F.col("a").alias("doc_id"), "class").distinct()
    with interim(texts.join(members, "doc_id").mapInArrow(
            _sets(shingle_words, threshold), "name long, doc_id long, class long, size long, first long, "
            "sketch array<long>, shingles array<long>"), "shingle-sets") as sets:
        found = stored(_rare_shingles(sets), "rare-shingles")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("shingle", F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("class", "size", "sketch")))

    unlike = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS))
    most = (1 - threshold) / (1 + threshold) * (F.col("size_a") + F.col("size_b")) + 1e-6

    def near(rows: DataFrame, others: DataFrame, apart: str) -> DataFrame:
        return (side(rows, "a").join(side(others, "b"), "shingle").where(apart).where(unlike <= most)
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "class_a", "class_b").distinct())

    # Drawn by chance, so that a leader most likely belongs to the largest group of copies.
    drawn = F.min(F.struct(F.xxhash64("doc_id").alias("draw"), "doc_id", "class", "size", "sketch"))
    leaders = found.groupBy("shingle").agg(drawn.alias("led")).select("shingle", "led.*")
    beside = stored(near(found, leaders, "class_a <> class_b"), "pairs-by-shingle")
    links = stored(jaccard(beside.select("a", "b").distinct(), texts, shingle_words)
                   .where(F.col("similarity") >= threshold).select("a", "b").distinct(), "links-by-shingle")
    joined = connected_components(beside.join(links, ["a", "b"]).select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    found = (found.join(joined, found["class"] == joined["node"], "left")
             .withColumn("class", F.coalesce("component", "class")).drop("node", "component"))
    return links.unionByName(near(found, found, "class_a < class_b").select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, kept.

    Documents are in one class when a chain of pairs links them whose shingle
    sets have at least the given Jaccard similarity, or whose texts are equal.
    The class is named by its least id, and that document is kept. Rows that
    share an id are one document. A NULL text is empty; texts without words are
    alike only when equal. Rows with a NULL id can't be linked: each stays, with
    NULL as its class and a class size of 1.
    """
    texts = texts_of(docs, id_col, text_col)
    named = texts.where("doc_id IS NOT NULL")
    signed = stored(named.mapInArrow(band_keys(shingle_words, bands, band_rows),
                                     "doc_id long, digest binary, bands array<long>"), "signatures")
    # One row of each text goes on; the others are linked to it.
    texts_once = stored(signed.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first"),
                                                     F.count("*").alias("n")).select("digest", "first.*", "n"), "distinct-texts")
    repeated = texts_once.where("n > 1").select("digest", F.col("doc_id").alias("same"), "n")
    copies = (join_group_values(signed.select("doc_id", "digest"), repeated, ["digest"], "n")
              .select("doc_id", "same").where("doc_id <> same"))
    banded = texts_once.select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band"), "band-members")

    alike = F.col("similarity") >= threshold
    pairs = stored(_pairs_with_leaders(members), "led-pairs")
    paired = used_texts(pairs, named)
    tried = stored(jaccard(pairs, paired, shingle_words), "led-links")
    links = tried.where(alike).select("a", "b").distinct()
    left = pairs_across_classes(tried, connected_components(links), paired, shingle_words, threshold)
    left = stored(left.join(tried.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                            ["a", "b"], "left_anti"), "open-pairs")
    more = jaccard(left, used_texts(left, paired), shingle_words).where(alike).select("a", "b")

    edges = links.unionByName(more).unionByName(copies.select(F.col("doc_id").alias("a"), F.col("same").alias("b")))
    classes = connected_components(edges)
    placed = (signed.select("doc_id").distinct()
              .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("doc_id", F.coalesce("component", "doc_id").alias("class_id")))
    placed = stored(placed, "near-classes")
    sizes = stored(placed.groupBy("class_id").agg(F.count("*").alias("class_size")), "class-sizes")
    unnamed = texts.where("doc_id IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"))
    return (join_group_values(placed, sizes, ["class_id"], "class_size")
            .select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))
            .unionByName(unnamed))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input rows with one document left of each class, with all their columns."""
    gone = near_duplicates(docs, id_col, text_col, **options).where("NOT kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
