"""Groups of near-duplicate documents from bottom-k sketches.

A document is the set of its word shingles.  One hash function gives every
shingle a value, and a document's sketch keeps the lowest ones.  The lists of
documents under each retained value (inverted lists) show which sketches
overlap, the sketch of two documents' union estimates their similarity, and
the full sets decide.

Nothing here grows with the square of a group.  Documents with equal sets
count once.  Each list first compares its documents with one leader only.
Lists whose documents are then still in different groups lose every document
with too few shingles in other groups to be linked there, so common passages
alone cost no comparison.  The short ones left mostly hold the same few
documents again and again, so those with one smallest key become one list.
The rest is compared in cells of bounded size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftstats.llm.arrow_text import byte_bounded, flat_bytes, mix, span_hashes, word_hashes, words
from riftstats.operators.graph import connected_components
from riftstats.sources.store import cut_lineage, storage_root

BATCH_BYTES = 2 << 20
SHINGLE_WORDS = 5
#: Values in a sketch, and how many of them two linked documents share at least: 36 are
#: expected at the lowest similarity that links, less 8 standard deviations.  A pair at
#: just that similarity shares fewer with a chance of 6 in 10**14.
SKETCH, SHARED = 48, 12
#: Up to this size every document that may be linked also fits in a sketch, so what both share is known exactly.
WHOLE = SKETCH * 3 // 4
#: The same margin for the similarity estimated from a sketch.
LEAST_ESTIMATE = 0.46
#: Documents compared with one copy of a leader, and documents in one side of a cell.
LEADER_ROWS, CELL_ROWS = 2000, 1024
#: Lists of up to this many documents are compared together with others of the same smallest key.
SHORT_LIST = 256
#: Bits for each wanted key in the bitmap that picks documents, and bits at most (16 MB).
KEY_BITS, MOST_BITS = 16, 1 << 27


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer words than a shingle is one shingle; one without words is none.
    """
    data, offsets = flat_bytes(column)
    first, end, rows = words(data, offsets)
    names = word_hashes(data, first, end, lower=True)
    at = np.arange(len(names))
    stop = np.repeat(rows[1:], np.diff(rows))
    whole = at + SHINGLE_WORDS <= stop
    hashes = span_hashes(names, at, np.minimum(at + SHINGLE_WORDS, stop))
    return [np.unique(hashes[a:b][whole[a:b]]) if b - a >= SHINGLE_WORDS else hashes[a : min(a + 1, b)] for a, b in zip(rows[:-1], rows[1:], strict=True)]


def linked(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` elements are at least 75 % similar."""
    return (100 * common >= 75 * (a + b - common)) & (common > 0)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``key``, ``n`` (set size), ``a`` and ``b`` (the set's fingerprint) and ``sketch`` of each ``key`` and ``body``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            sets = shingle_sets(batch.column("body"))
            a = np.array([np.add.reduce(mix(s)) for s in sets], dtype=np.uint64).view(np.int64)
            b = np.array([np.bitwise_xor.reduce(s * np.uint64(0x9E3779B97F4A7C15)) for s in sets], dtype=np.uint64).view(np.int64)
            low = [s[:SKETCH] for s in sets]
            ends = np.cumsum([0, *map(len, low)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([*low, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(a), pa.array(b), lists],
                                             names=["key", "n", "a", "b", "sketch"])

    return documents.mapInArrow(sketch, "key long, n long, a long, b long, sketch array<long>")


def overlapping(distinct: DataFrame) -> DataFrame:
    """``value`` and ``key``: inverted lists in which any two linked documents meet.

    Linked documents share many retained values.  So each document can leave
    out its most frequent ones and still meets the other in a rarer one, and
    common passages alone bring no documents together.
    """
    held = distinct.select("key", "n", F.explode("sketch").alias("value"))
    lists = held.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    shared = held.join(lists, "value").groupBy("key", "n").agg(F.collect_list(F.struct("documents", "value")).alias("values"))
    needed = F.when(F.col("n") <= WHOLE, F.ceil(F.col("n") * 0.75)).otherwise(SHARED)
    rarest = shared.withColumn("spare", F.size("values") - needed + 1).where("spare > 0")
    return rarest.select("key", F.explode(F.slice(F.array_sort("values"), F.lit(1), F.col("spare").cast("int"))).alias("v")).select("key", "v.value")


def likely(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose similarity, estimated from the sketch of their union, may link them."""
    sketches = distinct.groupBy("key").agg(F.collect_list("sketch").alias("s")).where(F.size("s") == 1).select("key", F.col("s")[0].alias("s"))
    both = pairs.join(sketches.select(F.col("key").alias("a"), F.col("s").alias("sa")), "a", "left").join(
        sketches.select(F.col("key").alias("b"), F.col("s").alias("sb")), "b", "left")
    # Hashes are unsigned, so the lowest of them are not the lowest signed numbers.
    union = F.slice(F.array_sort(F.transform(F.array_union("sa", "sb"), lambda x: F.struct((x < 0).alias("high"), x.alias("x")))), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sa", "sb"), F.transform(union, lambda v: v["x"])))
    # A key with several texts has no single sketch; its pairs are left to the full sets.
    return both.where(F.coalesce(common / F.size(union) >= LEAST_ESTIMATE, F.lit(True))).select("a", "b")


def written(rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the shared folder, whose real size then decides how Spark joins it."""
    path = f"{storage_root(rows.sparkSession)}/near-duplicates-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``documents`` joined to the table ``wanted`` by ``key``.

    A small bitmap of the wanted keys first drops nearly all other documents,
    so that their texts are not shuffled.
    """
    bits = min(MOST_BITS, KEY_BITS * wanted.count() + 1)
    place = F.pmod(F.xxhash64("key"), F.lit(bits))
    number, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = wanted.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(position).alias("map"))
    byte = F.conv(F.hex(F.substring("map", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (position % 8).cast("int")) == 1
    near = documents.join(F.broadcast(maps), number == F.col("number")).where(marked).select(*documents.columns)
    return near.join(wanted, "key")


def links_to_leaders(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a`` (leader), ``b`` whose full sets are similar enough."""
    sizes = pairs.groupBy("a").agg(F.count("*").alias("n")).withColumn("parts", F.ceil(F.col("n") / LEADER_ROWS).cast("int"))
    follow = pairs.join(sizes, "a").select(F.col("b").alias("key"), F.struct("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part")).alias("to"))
    lead = sizes.select(F.col("a").alias("key"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).select("key", F.struct(F.col("key").alias("a"), "part").alias("to"))
    wanted = written(follow.unionByName(lead).groupBy("key").agg(F.collect_list("to").alias("to")))
    rows = with_texts(documents, wanted).select("key", "body", F.explode("to").alias("to")).select("to.a", "to.part", "key", "body")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, []
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            a, b, found = np.asarray(batch.column("a")), np.asarray(batch.column("key")), []
            group = list(zip(a.tolist(), batch.column("part").to_pylist(), strict=True))
            for i, mine in enumerate(shingle_sets(batch.column("body"))):
                if group[i] != leader:
                    leader, own = group[i], []
                if a[i] == b[i]:
                    own.append(mine)
                elif any(linked(np.isin(mine, s, assume_unique=True).sum(), len(mine), len(s)) for s in own):
                    found.append(i)
            yield pa.RecordBatch.from_arrays([pa.array(a[found]), pa.array(b[found])], names=["a", "b"])

    ordered = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("key"))
    return ordered.mapInArrow(compare, "a long, b long")


def undecided(lists: DataFrame) -> DataFrame:
    """The lists (``value``, ``key``, ``component``) whose documents are in different groups; of equal lists, one.

    ``size`` and ``leader`` are the number of documents in the list and the smallest key.
    """
    members = [F.count("*").alias("size"), F.min("key").alias("leader"), F.bit_xor(F.xxhash64("key")).alias("x"), F.bit_xor(F.xxhash64("key", F.lit(1))).alias("y")]
    apart = lists.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"), *members).where("low < high")
    return lists.join(apart.groupBy("size", "x", "y").agg(F.min("value").alias("value"), F.min("leader").alias("leader")).select("value", "size", "leader"), "value")


def merged(lists: DataFrame) -> DataFrame:
    """Undecided lists with all short ones under one leader as one list, so that their documents meet once."""
    value = F.when(F.col("size") <= SHORT_LIST, F.col("leader")).otherwise(F.col("value"))
    return lists.select(value.alias("value"), "key", "component").distinct()


def linkable(documents: DataFrame, open_lists: DataFrame, sizes: DataFrame) -> DataFrame:
    """The undecided lists, without documents that cannot be linked to another group.

    A linked document shares at least 75 % of its own shingles with the other.
    So one with fewer shingles that also occur in another group is settled.
    ``documents`` has ``key``, ``component`` and ``body`` of the documents in
    the lists, ``sizes`` has ``key`` and ``n``, the size of a set.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            sets = shingle_sets(batch.column("body"))
            row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), batch.column("component").take(pa.array(row)),
                                              pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))], names=["key", "component", "shingle"])

    held = documents.select("key", "component", "body").mapInArrow(shingles, "key long, component long, shingle long")
    apart = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    shared = held.join(apart, "shingle", "left_semi").groupBy("key").agg(F.count("*").alias("shared"))
    # Of several texts under one key, the shortest decides, with the shingles of all.
    least = sizes.where("n > 0").groupBy("key").agg(F.min("n").alias("n"))
    return undecided(open_lists.select("value", "key", "component").join(shared.join(least, "key").where("100 * shared >= 75 * n").select("key"), "key"))


def links_between_groups(documents: DataFrame, open_lists: DataFrame) -> DataFrame:
    """Pairs of groups ``a``, ``b`` with a link, from ``value``, ``key`` and ``component`` of undecided lists."""
    sizes = open_lists.groupBy("value").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("sides"))
    side = F.pmod(F.xxhash64("key"), "sides").cast("int")
    cells = open_lists.join(sizes, "value").select("key", "value", "component", side.alias("own"), F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other"))
    cells = cells.select("key", F.struct("value", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "component").alias("to"))
    wanted = written(cells.groupBy("key").agg(F.collect_list("to").alias("to")))
    rows = with_texts(documents, wanted).select("body", F.explode("to").alias("to")).select("to.*", "body")

    def links(cell: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        group, sets = np.array([c for c, _ in cell]), [s for _, s in cell]
        sizes = np.array([len(s) for s in sets])
        _, term, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, term = np.repeat(np.arange(len(sets)), sizes)[count[term] > 1], term[count[term] > 1]
        _, term = np.unique(term, return_inverse=True)
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(term, kind="stable")
        row, term = row[order], term[order]
        for start in range(0, int(term[-1]) + 1 if len(term) else 0, 4096):
            part = slice(*np.searchsorted(term, [start, start + 4096]))
            present = np.zeros((len(sets), 4096), np.float32)
            present[row[part], term[part] - start] = 1
            common += present @ present.T
        i, j = np.nonzero(linked(common, sizes[:, None], sizes[None, :]) & (group[:, None] < group[None, :]))
        found = np.unique(np.stack([group[i], group[j]]), axis=1)
        return found[0], found[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("value", "x", "y")), strict=True))
            for key, component, own in zip(keys, batch.column("component").to_pylist(), shingle_sets(batch.column("body")), strict=True):
                if key != cell:
                    if len(held) > 1:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in links(held)], names=["a", "b"])
                    cell, held = key, []
                held.append((component, own))
        if len(held) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links(held)], names=["a", "b"])

    return rows.repartition("value", "x", "y").sortWithinPartitions("value", "x", "y").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    A-Z count as a-z.  Two documents are linked if their sets share at least
    75 % of their union; a component holds all documents reachable over links,
    and is named by its smallest key, whose row is kept.  A null text, or one
    without words, has no shingles and is linked with nothing.  Rows that
    share a key count as one document.  A row with a null key is kept, in no
    component.  Other columns are not read.
    """
    rows = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("body"))
    sketched = cut_lineage(sketch_documents(rows))
    usable = sketched.where("key is not null and n > 0")
    distinct = usable.groupBy("a", "b").agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    meeting = cut_lineage(overlapping(distinct))
    leaders = meeting.groupBy("value").agg(F.min("key").alias("a"), F.max("key").alias("last")).where("a < last").drop("last")
    pairs = meeting.join(leaders, "value").select("a", F.col("key").alias("b")).where("a < b").distinct()
    texts = rows.where("key is not null")
    links = cut_lineage(links_to_leaders(texts, cut_lineage(likely(pairs, distinct))))

    classes = usable.groupBy("a", "b").agg(F.min("key").alias("first"))
    placed = sketched.select("key", "n", "a", "b").join(classes, ["a", "b"], "left")
    # A key with several texts joins the groups of all of them.
    several = placed.groupBy("key").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high").select("key")
    links = links.unionByName(placed.join(several, "key").select(F.col("first").alias("a"), F.col("key").alias("b")))
    groups = connected_components(links, "a", "b")
    grouped = meeting.join(groups, meeting["key"] == groups["node"], "left").select("value", "key", F.coalesce("component", "key").alias("component"))
    open_lists = cut_lineage(undecided(grouped))
    if not open_lists.isEmpty():
        texts = written(with_texts(texts, written(open_lists.select("key", "component").distinct())))
        open_lists = cut_lineage(merged(linkable(texts, open_lists, sketched.select("key", "n"))))
    if not open_lists.isEmpty():
        further = links_between_groups(texts, open_lists)
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(further), "a", "b")
    found = placed.join(groups, placed["first"] == groups["node"], "left")
    component = F.when((F.col("n") > 0) & F.col("key").isNotNull(), F.coalesce("component", "first")).otherwise(F.col("key"))
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
