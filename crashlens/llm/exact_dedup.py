"""Exact duplicates by naming blocks of text with integers.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks
are sorted and numbered; then the distinct pairs of neighbouring numbers are
sorted and numbered, and so on, until one number is left for each text. Two
texts get the same number exactly when they are equal.

Blocks are looked up by a 128-bit key instead of by their bytes, so the text is
shuffled once. The key is first shown to tell all distinct blocks of this very
input apart; otherwise another seed is taken. Equality is therefore exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import texts_of
from crashlens.operators.sets import join_group_values
from crashlens.sources.tables import stored

BLOCK_BYTES = 16384


def _blocks(block_bytes: int) -> Column:
    content = F.col("text").cast("binary")
    last = F.greatest(F.floor((F.octet_length("text") - 1) / block_bytes), F.lit(0))
    return F.transform(F.sequence(F.lit(0).cast("long"), last.cast("long")),
                       lambda i: F.substring(content, (i * block_bytes + 1).cast("int"), F.lit(block_bytes)))


def _key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"),
                    F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(distinct: DataFrame, columns: list[str], purpose: str) -> DataFrame:
    """Distinct rows in sorted order with an integer ``name`` each, as written."""
    return stored(distinct.sort(*columns).withColumn("name", F.monotonically_increasing_id()), purpose)


def _block_names(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """A name for the key of each distinct block, and the seed of the keys."""
    seed = 0
    while True:
        distinct = texts.select(F.explode(_blocks(block_bytes)).alias("block")).distinct()
        keys = stored(distinct.select(_key(F.col("block"), seed).alias("key")).select("key.*"), "block-keys")
        if keys.count() == keys.distinct().count():
            return _numbered(keys, ["a", "b"], "block-names"), seed
        seed += 1


def name_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: row_id, doc_id, text_sha256 and the text's identity (level, name)."""
    texts = texts_of(docs, id_col, text_col)
    names, seed = _block_names(texts, block_bytes)
    rows = stored(texts.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(block_bytes), lambda b: _key(b, seed)).alias("keys")), "text-keys")
    found = (rows.select("row_id", F.size("keys").alias("left"), F.posexplode("keys").alias("pos", "key"))
             .select("row_id", "left", "pos", "key.*")
             .join(names, ["a", "b"]).select("row_id", "left", "pos", "name"))
    level, named = 0, []
    while True:
        found = stored(found, "names")
        named.append(found.where("left = 1").select("row_id", F.lit(level).alias("level"), "name"))
        rest = found.where("left > 1")
        if rest.isEmpty():
            break
        even = F.col("pos") % 2 == 0
        pairs = (rest.groupBy("row_id", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.max("left").alias("left"),
                      F.max(F.when(even, F.col("name"))).alias("first"),
                      F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("second")))
        pairs = stored(pairs.withColumn("left", F.ceil(F.col("left") / 2).cast("int")), "pairs")
        names = _numbered(pairs.select("first", "second").distinct(), ["first", "second"], "pair-names")
        found = pairs.join(names, ["first", "second"]).select("row_id", "left", "pos", "name")
        level += 1
    identity = named[0]
    for more in named[1:]:
        identity = identity.unionByName(more)
    return rows.select("row_id", "doc_id", "text_sha256").join(identity, "row_id")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays; of repeated rows with that
    id exactly one stays. A NULL text equals an empty one. A NULL id is smaller
    than any other, so such a row stays only when its text has no other id
    (keep_id is then NULL). An empty table gives an empty result.
    """
    named = stored(name_texts(docs, id_col, text_col, block_bytes), "named-texts")
    groups = stored(named.groupBy("level", "name")
                    .agg(F.max(F.struct("doc_id", "row_id")).alias("keeper"), F.count("*").alias("group_size")), "text-groups")
    return (join_group_values(named, groups, ["level", "name"], "group_size")
            .select("doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
                    (F.col("row_id") == F.col("keeper.row_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that stay, with all their columns.

    Ids may repeat: a row goes when its id and text were dropped, and repeated
    rows with one id and text are reduced to one of them.
    """
    found = stored(exact_duplicates(docs, id_col, text_col), "exact-duplicates")
    stay = found.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    gone = (found.where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
            .distinct())
    repeated = gone.join(stay, gone["_id"].eqNullSafe(stay["_id"]) & (gone["_sha"] == stay["_sha"]), "left_semi")
    once = not repeated.isEmpty()
    gone = gone.join(stay, gone["_id"].eqNullSafe(stay["_id"]) & (gone["_sha"] == stay["_sha"]), "left_anti")
    sha = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    marked = docs.withColumn("_text_sha", sha)
    same = marked[id_col].cast("long").eqNullSafe(gone["_id"]) & (marked["_text_sha"] == gone["_sha"])
    left = marked.join(gone, same, "left_anti")
    if once:
        left = left.dropDuplicates([id_col, "_text_sha"])
    return left.select(*docs.columns)
