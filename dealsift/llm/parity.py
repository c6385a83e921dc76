"""Documents whose sets of shingles are alike, joined by parity sketches.

A document is the set of its distinct four-word shingles. Hashing deals shingles
to parts, and in each part every shingle flips one bit of a 64-bit sketch. A
shingle that only one of two documents has changes one bit, so the number of bits
in which two sketches differ (their Hamming distance) is never more than the
number of shingles in which the documents differ.

1. Documents with equal sets form a class and go on as one representative.
2. Similar documents have similar sizes, which bound the number of differences.
   Sizes form bands, each with more parts than differences can touch, so two
   similar documents agree in a whole part: its sketch is a join key. In long
   documents several differences fall in the same part, and fewer parts do: the
   chance that none stays untouched is below ``e ** -UNTOUCHED``.
3. Every member of a list (one key) is checked against the list's head, first by
   the Hamming distance of whole sketches, then by exact similarity.
4. Members still apart from others in their list are compared with those, in
   pairs or, for long lists, in blocks inside tasks. Members already connected are
   never compared again, so a large group of copies costs about one check a
   member.
5. Connected components over the links give each document's group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift.llm.neardup import full_sets, links_of_strays, list_array, shingle_sets, similar, small_batches
from dealsift.llm.wordstream import mix
from dealsift.operators.clusters import components_of_pairs
from dealsift.operators.lookup import look_up
from dealsift.session import ensure_checkpoint_dir

WORDS_PER_SHINGLE = 4
SIMILARITY_PERCENT = 85
# Expected number of parts without a difference in long documents.
UNTOUCHED = 20
# Lists up to this length give pairs of members that are still apart.
SHORT_LIST = 64
# Words of 64 bits in a document's whole sketch.
SKETCH_WORDS = 8


def size_bands() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size of each band, its number of parts, and how many of a
    document's parts become keys. Smaller sets than the first band's have no
    similar set but equal ones."""
    spare = 100 - SIMILARITY_PERCENT
    edges, parts, keys = [-(-SIMILARITY_PERCENT // spare)], [], []
    while edges[-1] < 1 << 31:
        edges.append(-(-edges[-1] * 5 // 4))
        # A similar partner of the smaller document differs in at most this many.
        differences = spare * (edges[-1] - 1) // SIMILARITY_PERCENT
        wanted = np.arange(1, differences + 2) if differences < 10_000 else np.arange(1, 10_000)
        enough = wanted[wanted * np.exp(-differences / wanted) >= UNTOUCHED]
        if len(enough) and enough[0] <= differences:
            parts.append(int(enough[0]))
            keys.append(parts[-1])
        else:
            # At least 1 + extra parts agree, so the extra least telling ones of a
            # document can be left out.
            extra = differences // 8
            parts.append(differences + 1 + extra)
            keys.append(differences + 1)
    return np.array(edges), np.array(parts), np.array(keys)


EDGES, PARTS, KEYS = size_bands()


def part_keys(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The join keys of each sorted set of signed hashes."""
    sizes = np.array([len(s) for s in sets], np.int64)
    own = np.searchsorted(EDGES, sizes, "right") - 1
    # The smaller document's band counts, so a set is also in that of its smallest partner.
    lower = np.searchsorted(EDGES, -(-sizes * SIMILARITY_PERCENT // 100), "right") - 1
    found = [[] for _ in sets]
    for band, rows in ((own, np.flatnonzero(own >= 0)), (lower, np.flatnonzero((lower >= 0) & (lower < own)))):
        if not len(rows):
            continue
        values = np.concatenate([sets[i] for i in rows]).view(np.uint64) ^ np.uint64(1 << 63)
        owner = np.repeat(np.arange(len(rows)), sizes[rows])
        parts, wanted = PARTS[band[rows]], KEYS[band[rows]]
        part = ((values >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        start = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        sketch = np.bitwise_xor.reduceat(np.uint64(1) << (values & np.uint64(63)), start)
        start, sketch = start[sketch > 0], sketch[sketch > 0]
        owner, part = owner[start], part[start]
        # Parts that say nothing are keys only where a document has too few others.
        for i in np.flatnonzero(np.bincount(owner, minlength=len(rows)) < wanted):
            said = part[owner == i]
            silent = np.setdiff1d(np.arange(parts[i]), said)[:wanted[i] - len(said)]
            owner, part = np.append(owner, np.full(len(silent), i)), np.append(part, silent)
            sketch = np.append(sketch, np.zeros(len(silent), np.uint64))
        place = mix((band[rows][owner] << 32 | part).astype(np.uint64) + np.uint64(1))
        key = mix(sketch ^ place)
        order = np.lexsort((key, -np.bitwise_count(sketch).astype(np.int64), owner))
        owner = owner[order]
        nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
        order = order[nth < wanted[owner]]
        counts = np.bincount(owner[nth < wanted[owner]], minlength=len(rows))
        for i, keys in zip(rows, np.split(key[order].view(np.int64), np.cumsum(counts)[:-1])):
            found[i].append(keys)
    return [np.concatenate(x) if x else np.empty(0, np.int64) for x in found]


def whole_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One sketch of ``SKETCH_WORDS`` words for each set."""
    out = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        values = np.concatenate([sets[i] for i in full]).view(np.uint64)
        starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        word, bit = values >> np.uint64(6) & np.uint64(SKETCH_WORDS - 1), np.uint64(1) << (values & np.uint64(63))
        for k in range(SKETCH_WORDS):
            out[full, k] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), starts)
    return out.view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = list(shingle_sets(batch["text"].to_pylist(), WORDS_PER_SHINGLE))
        sums = np.array([(s.sum(), mix(s.view(np.uint64)).sum().view(np.int64)) for s in sets], np.int64)
        yield pa.record_batch({
            "id": batch["id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "sum_a": sums[:, 0], "sum_b": sums[:, 1],
            "sketch": list_array(list(whole_sketches(sets))), "keys": list_array(part_keys(sets)),
        })


def _distance(a: Column, b: Column) -> Column:
    """Number of bits in which two sketches differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def _sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Stored ``pairs(a, b)`` with the columns of ``table`` for both, named
    ``..._a`` and ``..._b``. Many pairs may have the same ``b``."""
    side = lambda x: table.select(F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in table.columns if c != "id"])
    return look_up(pairs, side("b"), "b").join(side("a"), "a")


def _hopeful(pairs: DataFrame, reps: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches do not rule out that they are similar."""
    both = _sides(pairs.distinct().checkpoint(), reps.select("id", "n_shingles", "sketch"))
    least = (100 + SIMILARITY_PERCENT) * _distance(F.col("sketch_a"), F.col("sketch_b"))
    return both.where(least <= (100 - SIMILARITY_PERCENT) * (F.col("n_shingles_a") + F.col("n_shingles_b"))).select(
        "a", "b").checkpoint()


def _links(hopeful: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return _sides(hopeful, full).where(
        similar(shared, F.size("shingles_a"), F.size("shingles_b"), SIMILARITY_PERCENT)).select("a", "b").checkpoint()


def similar_documents(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text, ...)`` -> one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id`` (smallest doc_id reachable by links,
    itself included).

    Null or wordless texts have no shingles and are linked with nothing. Rows
    without a doc_id get the component of equal texts, null if there is none.
    Repeated rows of one doc_id get equal results; if their texts differ, each
    text links the document. Other columns are ignored."""
    ensure_checkpoint_dir(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketched = source.mapInArrow(
        _sketched, "id long, n_shingles long, sum_a long, sum_b long, sketch array<long>, keys array<long>").checkpoint()
    same = ["sum_a", "sum_b", "n_shingles"]
    reps = sketched.where("id is not null and n_shingles > 0").groupBy(*same).agg(
        F.min("id").alias("id"), F.any_value("sketch").alias("sketch"), F.any_value("keys").alias("keys")).checkpoint()

    listed = reps.select("id", F.explode("keys").alias("key"))
    heads = listed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("id"), "id"))["id"].alias("head")).where("n > 1").checkpoint()
    lists = look_up(listed, heads, "key", sizes=heads).checkpoint()
    checked = _hopeful(lists.where("id != head").select(F.col("id").alias("a"), F.col("head").alias("b")), reps)
    full = full_sets(source.join(checked.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"),
                     WORDS_PER_SHINGLE).distinct().checkpoint()
    links = _links(checked, full)

    # Lists whose members are not all connected yet; of two members both are checked.
    group = components_of_pairs(links).select(F.col("node").alias("id"), "component")
    grouped = lists.where("n > 2").join(group, "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
    apart = grouped.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.when(F.col("id") == F.col("head"), F.col("component"))).alias("main"),
    ).where("low != high").select("key", "n", "main").checkpoint()
    grouped = look_up(grouped.select("key", "id", "head", "component"), apart, "key", sizes=apart).checkpoint()
    few = grouped.where(F.col("n") <= SHORT_LIST)
    pairs = few.alias("x").join(few.alias("y"), "key").where(
        (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
        & (F.col("x.id") != F.col("x.head")) & (F.col("y.id") != F.col("y.head"))
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    more = _hopeful(pairs, reps)
    many = grouped.where(F.col("n") > SHORT_LIST).select(
        F.col("key").alias("value"), "id", F.col("n").alias("length"), (F.col("component") != F.col("main")).alias("stray")).checkpoint()
    needed = more.select(F.explode(F.array("a", "b")).alias("id")).unionByName(many.select("id")).distinct()
    full = full_sets(source.join(needed, "id", "left_semi"), WORDS_PER_SHINGLE).distinct().checkpoint()
    links = links.unionByName(_links(more, full)).unionByName(links_of_strays(many, full, SIMILARITY_PERCENT))

    component = components_of_pairs(links)
    classes = reps.select(*same, "id").join(component, F.col("id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    grouped = sketched.where("n_shingles > 0").join(classes, same, "left").select("id", "n_shingles", "component_id")
    alone = sketched.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).withColumnRenamed("id", "doc_id")
