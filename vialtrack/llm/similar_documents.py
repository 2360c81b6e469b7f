"""Grouping documents by the word shingles they share.

Documents with the same set of shingles are one from the start.  The others meet
in cells: two documents that share at least three quarters of their shingles
also share the lowest of them under several of many hash orders.  Within a cell,
signature trees find the similar pairs and each is checked on the sets
themselves.  A link at the very threshold is missed with a chance of one in ten
billion, closer documents with far less.

A cell of any size is worked on in blocks.  First every block is joined with
the cell's leading document in it, which already unites copies; only documents
that this leaves outside are then compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.llm.components import connected_components
from vialtrack.llm.signature_tree import SimilarSets
from vialtrack.llm.staging import ship_package, staged
from vialtrack.llm.word_hashes import distinct, mix, slices, text_shingles

PERCENT = 75
#: Pairs of hash orders.  Documents meet if both orders of a pair have the same lowest shingle.
PAIRS = 28
#: Shingles of the documents in a block, about.
BLOCK = 2_000_000

_ORDERS = np.random.default_rng(11).integers(1, 2**63, 2 * PAIRS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(column: pa.Array) -> list[np.ndarray]:
    hashes, starts = text_shingles(column)
    return [distinct(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]


def profiles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set in two numbers, and the ``keys`` of its cells."""
    ship_package(docs.sparkSession)

    def measure(batches):
        for batch in batches:
            for rows in slices(batch):
                sets = _shingle_sets(rows.column("text"))
                sizes = np.array([len(s) for s in sets], np.int64)
                digests, keys = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), PAIRS), np.uint64)
                full = np.flatnonzero(sizes)
                if len(full):
                    every = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    digests[0, full] = np.add.reduceat(every, starts)
                    digests[1, full] = np.add.reduceat(mix(every ^ np.uint64(0x5851F42D4C957F2D)), starts)
                    for k in range(PAIRS):
                        a, b = (np.minimum.reduceat(every * order, starts) for order in _ORDERS[2 * k : 2 * k + 2])
                        keys[full, k] = mix(a + np.uint64(k)) ^ b
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, PAIRS, 0))]).astype(np.int32)),
                    pa.array(keys[full].ravel().view(np.int64)),
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), lists],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "keys"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(measure, "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int], list[np.ndarray]]]:
    """Ids, sides and shingle sets of each cell, from rows sorted by cell."""
    cell, ids, sides, sets = None, [], [], []
    for batch in batches:
        for rows in slices(batch):
            found = zip(rows.column("cell").to_pylist(), rows.column("doc").to_pylist(), rows.column("side").to_pylist(), _shingle_sets(rows.column("text")))
            for key, doc, side, shingles in found:
                if key != cell:
                    if ids:
                        yield ids, sides, sets
                    cell, ids, sides, sets = key, [], [], []
                if len(shingles):
                    ids.append(doc)
                    sides.append(side)
                    sets.append(shingles)
    if ids:
        yield ids, sides, sets


def _links(cells: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) found in cells of ``cell``, ``doc``, ``side`` and ``text``.

    Side 0 is compared with side 1 where there are both, and with itself otherwise.
    """

    def search(batches):
        for ids, sides, sets in _groups(batches):
            side = np.array(sides)
            left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            if len(ids) > 1 and len(left):
                found = SimilarSets(sets, percent).join(left, right if len(right) else None)
                a, b = ([ids[pair[k]] for pair in found] for k in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    placed = cells.repartition("cell").sortWithinPartitions("cell").select("cell", "doc", "side", "text")
    return placed.mapInArrow(search, "a long, b long")


def similar_groups(docs: DataFrame, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if ``percent`` of all the five-word shingles of
    both are in both.  ``component_id`` is the lowest ``doc_id`` that links
    lead to.  A null text or one without words has no shingles and no links; a
    text of fewer than five words has its whole sequence as one shingle.  Rows
    with the same ``doc_id`` count as one document that has the links of all.
    """
    profile = staged(profiles(docs), "profiles")
    sets = ["n_shingles", "digest_a", "digest_b"]
    equal = staged(profile.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("doc")), "equal-sets")

    # Who meets whom: each cell is named after its lowest document.
    first = profile.join(equal.select(*sets, F.col("doc").alias("doc_id")), [*sets, "doc_id"], "left_semi")
    keyed = staged(first.select(F.col("doc_id").alias("doc"), "n_shingles", F.explode("keys").alias("key")), "cell-keys")
    # Aggregates are written before they are joined: Spark splits a very large cell among tasks only then.
    shared = staged(keyed.groupBy("key").agg(F.min("doc").alias("leader"), F.max("doc").alias("last")).where("leader < last"), "shared-keys")
    members = staged(keyed.join(shared, "key").select("leader", "doc", "n_shingles").distinct(), "members")
    members = members.join(_blocks(members, block, "blocks"), "leader")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = members.withColumn("block", F.explode(F.when(F.col("doc") == F.col("leader"), every).otherwise(F.array(own))))
    cells = placed.select("doc", F.lit(0).alias("side"), F.struct("leader", "block").alias("at"))
    links = staged(_links(_with_texts(cells, texts), percent), "similar")

    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(_links(_with_texts(_unfinished(large, connected_components(links), block), texts), percent))
    groups = connected_components(links).withColumnsRenamed({"id": "doc", "component": "lowest"})
    named = equal.join(groups, "doc", "left").select(*sets, F.coalesce("lowest", "doc").alias("component"))
    found = profile.join(named, sets, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return found


def _blocks(members: DataFrame, block: int, name: str) -> DataFrame:
    """Into how many blocks each cell's documents go."""
    return staged(members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias(name)), "cell-sizes")


def _with_texts(cells: DataFrame, texts: DataFrame) -> DataFrame:
    # Merging shuffles both sides by document at any size; the number of cells has no bound that would allow a broadcast.
    return cells.join(texts.hint("merge"), "doc").select(F.xxhash64("at").alias("cell"), "doc", "side", "text")


def _unfinished(members: DataFrame, groups: DataFrame, block: int) -> DataFrame:
    """Cells that compare the documents not yet united with their leader with all others, block by block."""
    group = groups.withColumnsRenamed({"id": "doc", "component": "lowest"})
    known = members.join(group, "doc", "left").withColumn("lowest", F.coalesce("lowest", "doc"))
    leaders = staged(known.where("doc = leader").select("leader", F.col("lowest").alias("leading")), "leaders")
    outside = staged(known.join(leaders, "leader").where("lowest <> leading").select("leader", "doc", "n_shingles", "blocks"), "outside")
    sizes = _blocks(outside, block, "rows")

    def spread(rows: DataFrame, side: int, blocks: str, others: str) -> DataFrame:
        own = F.pmod(F.xxhash64("doc"), F.col(blocks)).cast("int")
        at = F.struct("leader", own.alias("row"), "other") if side == 0 else F.struct("leader", F.col("other").alias("row"), own.alias("other"))
        return rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(others) - 1))).select("doc", F.lit(side).alias("side"), at.alias("at"))

    return spread(outside.join(sizes, "leader"), 0, "rows", "blocks").union(spread(members.join(sizes, "leader"), 1, "blocks", "rows"))


def distinct_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of similar ones, that with the lowest id.

    Of rows with the same ``doc_id`` one is left.  Rows without a ``doc_id`` are
    not compared and all stay.
    """
    named = docs.where("doc_id is not null")
    groups = similar_groups(named, percent).where("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    kept = named.join(groups, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similar_groups(spark.read.parquet(f"{source}/documents.parquet"))
