"""Near-duplicate documents by bottom-k sketches.

A document is the set of its distinct five-word shingles. One hash function
maps shingles to 64-bit values; the ``SKETCH`` smallest values are its sketch.

1. Documents with equal sets form a class and continue as one representative,
   so a group of exact copies of any size costs one row afterwards.
2. Inverted lists of retained values bring together representatives. Two
   documents at the threshold share at least ``OVERLAP`` sketch values, so it
   is enough to list each document's rarest values (all but ``OVERLAP - 1``):
   any such pair still meets, and passages that many documents share drop out.
3. Short lists give pairs. In a long list every member is paired only with the
   list's most typical member. Members whose pair fails are compared with the
   whole list inside tasks, in blocks, and report one link per group found.
4. The sketch of a pair's union estimates its similarity and drops hopeless
   pairs; exact Jaccard similarity on the full sets confirms the rest.
5. Connected components over confirmed links give each document's group.

The chance that a pair at similarity 0.75 shares fewer than 12 of 32 sketch
values is about three in a million, and smaller above. Shingles are compared
as 64-bit hashes, sets by a 128-bit sum of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.llm.wordstream import ascii_words, hash_words, mix, word_blocks
from dealsift.operators.clusters import components_of_pairs
from dealsift.session import ensure_checkpoint_dir

WORDS_PER_SHINGLE = 5
SIMILARITY_PERCENT = 75
SKETCH = 32
OVERLAP = 12
# Lists up to this length give all their pairs; longer ones go through a centre.
SHORT_LIST = 64
# Members compared with each other at a time inside a long list.
LIST_BLOCK = 2048
# Frequent values whose counts are sent to the tasks; any number gives the same
# links, more of them only shorten the lists.
FREQUENT_VALUES = 50_000

_STEPS = (np.arange(1, WORDS_PER_SHINGLE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: Iterator[str | None], k: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``k`` words (five at
    most), as signed integers. A text of fewer words is one shingle; one without
    words has none."""
    for block in word_blocks(texts, ascii_words):
        hashes = hash_words(block.words)[block.ids]
        n = len(hashes)
        windows = np.zeros(max(n - k + 1, 0), np.uint64)
        for j in range(k if n >= k else 0):
            windows += mix(hashes[j:n - k + 1 + j] * _STEPS[j])
        windows = mix(windows).view(np.int64)
        for start, end in zip(block.starts[:-1], block.starts[1:]):
            if end - start >= k:
                yield np.unique(windows[start:end - k + 1])
            elif end > start:
                part = mix(hashes[start:end] * _STEPS[:end - start])
                yield mix(part.sum(keepdims=True) + np.uint64(end - start)).view(np.int64)
            else:
                yield np.empty(0, np.int64)


def list_array(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = list(shingle_sets(batch["text"].to_pylist()))
        sums = np.array([(s.sum(), mix(s.view(np.uint64)).sum().view(np.int64)) for s in sets], np.int64)
        yield pa.record_batch({
            "id": batch["id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "sum_a": sums[:, 0], "sum_b": sums[:, 1], "sketch": list_array([s[:SKETCH] for s in sets]),
        })


def full_sets(source: DataFrame, k: int = WORDS_PER_SHINGLE) -> DataFrame:
    """``source(id, text)`` -> ``id`` and its distinct ``shingles``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.record_batch({"id": batch["id"], "shingles": list_array(list(shingle_sets(batch["text"].to_pylist(), k)))})

    return source.mapInArrow(sets, "id long, shingles array<long>")


def _listed_values(frequent: np.ndarray, counts: np.ndarray):
    """Rows (value, id, n, typical): the rarest sketch values of each document.
    ``typical`` is high for documents made of what many others hold too."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch["id"].to_numpy(zero_copy_only=False), batch["n_shingles"].to_numpy()
            sketches = batch["sketch"]
            values, starts = sketches.flatten().to_numpy(), np.asarray(sketches.offsets)
            starts = starts - starts[0]
            at = np.minimum(np.searchsorted(frequent, values), max(len(frequent) - 1, 0))
            often = np.where(frequent[at] == values, counts[at], 0) if len(frequent) else np.zeros(len(values), np.int64)
            keep, owner, typical = [], [], []
            for i, (start, end) in enumerate(zip(starts[:-1], starts[1:])):
                n = end - start
                shared = OVERLAP if n == SKETCH else -(-2 * n // 3)
                order = np.lexsort((values[start:end], often[start:end]))[:n - shared + 1]
                keep.append(start + order)
                owner.append(np.full(len(order), i))
                typical.append(int(often[start:end].sum()))
            if keep:
                keep, owner = np.concatenate(keep), np.concatenate(owner)
                yield pa.record_batch({
                    "value": values[keep], "id": ids[owner], "n": sizes[owner], "typical": np.array(typical)[owner],
                })

    return rows


def similar(shared, size_a, size_b, percent: int = SIMILARITY_PERCENT):
    """Whether sets of these sizes with ``shared`` common members are linked."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _compare_block(members: pa.Table, strays: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) between the strays and the members of one block of a list:
    for each stray one link into every group known so far, not every pair."""
    if not members.num_rows or not strays.num_rows:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    sets = members["shingles"].combine_chunks()
    values, starts = sets.flatten().to_numpy(), np.asarray(sets.offsets)
    starts = starts - starts[0]
    ids, sizes = members["id"].to_numpy(), np.diff(starts)
    codes, values = np.unique(values, return_inverse=True)
    # Members linked with the list's centre are one group, others stand alone.
    group = np.where(members["stray"].to_numpy(zero_copy_only=False), np.arange(1, len(ids) + 1), 0)
    place = {x: i for i, x in enumerate(ids.tolist())}
    a, b = [], []
    for stray, shingles in zip(strays["id_"].to_pylist(), strays["own"]):
        own = shingles.values.to_numpy()
        mark = np.isin(codes, own, assume_unique=True)
        shared = np.add.reduceat(mark[values], starts[:-1], dtype=np.int64)
        linked = np.flatnonzero(similar(shared, sizes, len(own), percent) & (ids != stray))
        if stray in place:
            linked = linked[group[linked] != group[place[stray]]]
        found, first = np.unique(group[linked], return_index=True)
        a += [stray] * len(found)
        b += ids[linked[first]].tolist()
        if stray in place and len(found):
            joined = np.append(found, group[place[stray]])
            group[np.isin(group, joined)] = joined.min()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_of_long_lists(lists: DataFrame, stars: DataFrame, full: DataFrame) -> DataFrame:
    """Links of members that are not similar to the centre of their long list."""
    linked = stars.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                          .alias("l")).select(F.col("l.a").alias("id"), F.col("l.b").alias("centre"), F.lit(False).alias("stray"))
    members = (
        lists.where(F.col("length") > SHORT_LIST).join(linked, ["id", "centre"], "left")
        .select("value", "id", "length", (F.coalesce("stray", F.lit(True)) & (F.col("id") != F.col("centre"))).alias("stray"))
    )
    return links_of_strays(members, full, SIMILARITY_PERCENT)


def links_of_strays(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` of the strays among ``members(value, id, length, stray)``
    with the other members of their lists (``value``, with ``length`` members);
    members that are no strays are known to be one group. ``full(id, shingles)``
    holds the sets.

    Strays of a list meet all its members block by block, so no task holds a
    whole list."""
    counts = members.where("stray").groupBy("value").agg(F.count(F.lit(1)).alias("strays"))
    members = members.join(counts, "value").select(
        "value", "id", "stray",
        F.ceil(F.col("length") / LIST_BLOCK).cast("int").alias("blocks"),
        F.ceil(F.col("strays") / LIST_BLOCK).cast("int").alias("stray_blocks"),
    ).checkpoint()
    spot = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    blocks = members.withColumn("i", spot(F.col("blocks"))).withColumn("j", every(F.col("stray_blocks")))
    strays = members.where("stray").withColumn("j", spot(F.col("stray_blocks"))).withColumn("i", every(F.col("blocks")))
    keys = ["value", "i", "j"]
    return (
        blocks.join(full, "id").select(*keys, "id", "stray", "shingles").groupBy(*keys)
        .cogroup(strays.join(full, "id").select(*keys, "id", "shingles").toDF("v", "bi", "bj", "id_", "own").groupBy("v", "bi", "bj"))
        .applyInArrow(lambda members, strays: _compare_block(members, strays, percent), "a long, b long")
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text, ...)`` -> one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest linked doc_id) and ``kept``.

    Null or wordless texts have no shingles and are linked with nothing. Rows
    without a doc_id get the component of equal texts, null if there is none,
    and are kept only then. Repeated rows of one doc_id get equal results; if
    their texts differ, each text links the document. Other columns are
    ignored."""
    ensure_checkpoint_dir(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketched = source.mapInArrow(
        _sketches, "id long, n_shingles long, sum_a long, sum_b long, sketch array<long>"
    ).checkpoint()
    same = ["sum_a", "sum_b", "n_shingles"]
    classes = (
        sketched.where("id is not null and n_shingles > 0").groupBy(*same)
        .agg(F.min("id").alias("rep"), F.any_value("sketch").alias("sketch"))
        .checkpoint()
    )
    reps = classes.select(F.col("rep").alias("id"), "n_shingles", "sketch")

    often = (
        reps.select(F.explode("sketch").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        .where("n >= 16").orderBy(F.desc("n"), "value").limit(FREQUENT_VALUES).orderBy("value").collect()
    )
    listed = reps.mapInArrow(
        _listed_values(np.array([r.value for r in often], np.int64), np.array([r.n for r in often], np.int64)),
        "value long, id long, n long, typical long",
    )
    centres = listed.groupBy("value").agg(
        F.count(F.lit(1)).alias("length"), F.max(F.struct("typical", "id")).alias("centre")
    ).where("length > 1").select("value", "length", F.col("centre.id").alias("centre"))
    lists = listed.join(centres, "value").select("value", "id", "n", "length", "centre").checkpoint()

    short = lists.where(F.col("length") <= SHORT_LIST).select("value", "id", "n")
    pairs = short.alias("x").join(short.alias("y"), "value").where(
        (F.col("x.id") < F.col("y.id"))
        & (100 * F.least("x.n", "y.n") >= SIMILARITY_PERCENT * F.greatest("x.n", "y.n"))
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    stars = lists.where((F.col("length") > SHORT_LIST) & (F.col("id") != F.col("centre"))).select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
    side = lambda x: reps.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    hopeful = (
        pairs.unionByName(stars).distinct().join(side("a"), "a").join(side("b"), "b")
        .where(SKETCH * F.size(common) >= OVERLAP * F.size(union)).select("a", "b").checkpoint()
    )

    needed = hopeful.select(F.explode(F.array("a", "b")).alias("id")).unionByName(
        lists.where(F.col("length") > SHORT_LIST).select("id")).distinct()
    full = full_sets(source.join(needed, "id", "left_semi")).distinct().checkpoint()
    side = lambda x: full.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
    links = hopeful.join(side("a"), "a").join(side("b"), "b").where(
        similar(F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b"))
    ).select("a", "b").checkpoint()
    links = links.unionByName(_links_of_long_lists(lists, links, full))

    component = components_of_pairs(links)
    classes = classes.join(component, classes["rep"] == component["node"], "left").select(
        *same, F.coalesce("component", "rep").alias("component_id"))
    grouped = sketched.where("n_shingles > 0").join(classes, same, "left").select("id", "n_shingles", "component_id")
    alone = sketched.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
