"""Group documents whose sets of word n-grams are nearly equal.

A grouped prefix join. The n-grams of all documents share one order, rarest
first: a table of bounded size holds the most frequent ones, and hashed counts
tell the others apart as far as they can. Two sets that are similar enough must
share an n-gram among the first few of each, their prefixes:

1. Equal sets become one node. Nodes with equal prefixes and sizes become one
   group, and only groups enter the index of prefix n-grams.
2. Groups that meet under an n-gram are expanded to their nodes. Pairs are
   dropped if their sizes, their bit sketches or the places of the n-gram in
   both prefixes prove them too different.
3. What is left is compared exactly, from the texts.

A large family of copies would give very many pairs. So each n-gram first
passes on just enough pairs to connect its candidates, closest first. Only
candidates that the exact comparison leaves in separate groups are then
compared in full, so no link that would join two groups is missed.

Candidates of a frequent n-gram are dealt into blocks of bounded size. A few of
them join every block, so that blocks get connected too. The full comparison
then takes pairs of blocks, each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.llm import hashing
from playlytics.llm.components import components
from playlytics.llm.repeats import NO_ID, document_key
from playlytics.llm.tables import documents, written

#: Counters for how common n-grams are, and how many of them travel in a row.
COUNTERS = 1 << 20
BLOCK = 1 << 12
#: So many of the most frequent n-grams are counted by themselves, in parts.
FREQUENT = 1 << 16
FREQUENT_PARTS = 1 << 8
#: Levels of frequent n-grams start here. From this count on, they may have very
#: many candidates.
FREQUENT_LEVEL = 32
MANY = 1 << 10
#: Bits of the sketch that tells how much two sets differ at least.
SKETCH_BITS = 1024
#: Bitmaps, of 32,768 bits each, that mark which texts a comparison needs.
BITMAPS = 1024
#: N-grams with up to so many candidates are worked on together, for speed.
FEW = 16
#: About so many candidates of one n-gram are compared at a time.
BLOCK_ROWS = 512
#: So many candidates of a frequent n-gram join each of its blocks.
ENVOYS = 8

_SET = "doc LONG, version LONG, n LONG, mark LONG, mark2 LONG, prefix ARRAY<LONG>, sketch BINARY"
_PAIR = "a STRUCT<doc: LONG, version: LONG>, b STRUCT<doc: LONG, version: LONG>"


def similar_groups(docs: DataFrame, n: int = 3, percent: int = 90,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add each document's number of distinct n-grams and its group.

    Words are separated by ASCII blanks, A-Z compare as a-z. Two documents are
    linked if their sets of ``n`` consecutive words have at least ``percent``
    percent of their union in common. A text of fewer words is one n-gram as a
    whole; an empty or null text has none and is linked with nothing.

    Adds ``n_grams`` and ``group``, the first document (``doc, version``: id and
    hash of the text) that links lead to, itself included; input columns of
    these names are replaced. Documents with a null id come last and have the
    largest possible id in ``group``. Rows equal in id and text are one document.
    """
    docs = docs.drop("n_grams", "group")
    texts = docs.select(*document_key(id_column, text_column), F.col(text_column).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(_levels(texts, n))
    sets = written(texts.mapInArrow(_sets(n, percent, levels), _SET), "n-gram-sets")
    nodes = written(
        sets.where("n > 0").groupBy("mark", "mark2")
        .agg(F.min(F.struct("doc", "version", "n", "prefix", "sketch")).alias("first"))
        .select("mark", "mark2", F.struct("first.doc", "first.version").alias("node"), "first.n", "first.prefix", "first.sketch")
        .withColumn("bundle", F.xxhash64("n", "prefix")),
        "n-gram-nodes",
    )
    links = _links(texts, nodes, n, percent)
    roots = components(links)
    rooted = written(
        nodes.join(roots, "node", "left").select("mark", "mark2", F.coalesce("root", "node").alias("root")), "n-gram-roots")
    grouped = sets.select("doc", "version", "n", "mark", "mark2").join(rooted, ["mark", "mark2"], "left").select(
        "doc", "version", F.col("n").alias("n_grams"),
        F.coalesce("root", F.struct("doc", "version")).alias("group")).dropDuplicates(["doc", "version"])
    doc, version = document_key(id_column, text_column)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), doc, version)
    return whole.join(grouped, ["doc", "version"]).select("row.*", "n_grams", "group")


def _links(texts: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """Enough of the links between nodes to connect every group."""
    bundles = nodes.groupBy("bundle").agg(F.first("prefix").alias("prefix"), F.first("n").alias("n"), F.count("*").alias("members"))
    index = bundles.select("bundle", "n", F.posexplode("prefix").alias("place", "gram")).withColumn("ahead", F.col("n") - F.col("place"))
    # Similar sets have similar sizes. In order of size, a group that is too far
    # from both its neighbours is too far from all others under this n-gram.
    # Frequent n-grams keep all their groups, which spares sorting them in one task.
    often = F.shiftrightunsigned("gram", 58) >= FREQUENT_LEVEL + MANY.bit_length()
    by_size = Window.partitionBy("gram", F.when(often, F.col("bundle"))).orderBy("n")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    shared = (
        index.withColumn("near", (100 * smaller >= percent * F.col("n")) | (100 * F.col("n") >= percent * larger))
        .where(F.col("near") | often).select("gram", "bundle", "ahead")
        .unionByName(bundles.where("members > 1").select(F.col("bundle").alias("gram"), "bundle", F.col("n").alias("ahead")))
    )
    met = written(shared.join(nodes.select("bundle", "node", "n", "sketch"), "bundle").drop("bundle"), "n-gram-candidates")
    likely = written(_dealt(_in_blocks(met)).mapInArrow(_candidates(percent, True), _PAIR).distinct(), "n-gram-pairs")
    sure = written(_compared(texts, likely, n, percent), "n-gram-links")
    roots = components(sure)
    parted = met.join(roots, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root")
    rest = written(
        _dealt(_in_block_pairs(parted)).mapInArrow(_candidates(percent, False), _PAIR).distinct()
        .join(likely, ["a", "b"], "left_anti"), "n-gram-pairs")
    return sure.unionByName(_compared(texts, rest, n, percent))


def _dealt(candidates: DataFrame) -> DataFrame:
    return candidates.repartition("gram").sortWithinPartitions("gram")


def _in_blocks(met: DataFrame) -> DataFrame:
    """Candidates to connect, where ``gram`` names a block of a frequent n-gram."""
    large = written(
        met.groupBy("gram").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1"), "n-gram-blocks")
    columns = ["node", "n", "ahead", "sketch"]
    own = met.join(large, "gram", "left").withColumn("block", F.pmod(F.xxhash64("gram", "node"), "blocks"))
    envoys = (
        met.join(large, "gram").groupBy("gram", "blocks", F.pmod(F.xxhash64("node"), F.lit(ENVOYS)).alias("envoy"))
        .agg(F.min(F.struct(*columns)).alias("row"))
        .select("gram", "row.*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    )
    gram = F.when(F.col("block").isNull(), F.col("gram")).otherwise(F.xxhash64("gram", "block"))
    rows = own.select("gram", *columns, "block").unionByName(envoys)
    return rows.select(gram.alias("gram"), *columns, F.col("node").alias("part"), F.lit(0).alias("side"))


def _in_block_pairs(parted: DataFrame) -> DataFrame:
    """Candidates of n-grams whose candidates are still in several parts.

    For a frequent n-gram, ``gram`` names a pair of blocks: one (``side`` 1) of
    all its candidates, one (``side`` 2) of those outside its largest part. Every
    two candidates in different parts meet in such a pair.
    """
    apart = written(
        parted.groupBy("gram", "part").agg(F.count("*").alias("rows"))
        .groupBy("gram").agg(F.sum("rows").alias("rows"), F.max(F.struct("rows", "part")).alias("main"))
        .where("rows > main.rows")
        .select("gram", F.col("main.part").alias("main"), F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"),
                F.ceil((F.col("rows") - F.col("main.rows")) / BLOCK_ROWS).alias("others")),
        "n-gram-blocks")

    def pairs(side: int, count: str, gram) -> F.Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1),
                           lambda i: F.struct(F.lit(side).alias("side"), gram(i).alias("gram")))

    block, other = (F.pmod(F.xxhash64("node"), x) for x in ("blocks", "others"))
    every = pairs(1, "others", lambda i: F.xxhash64("gram", block, i))
    outside = pairs(2, "blocks", lambda i: F.xxhash64("gram", i, other))
    whole = F.array(F.struct(F.lit(0).alias("side"), F.col("gram").alias("gram")))
    places = F.when(F.col("blocks") == 1, whole).when(F.col("part") == F.col("main"), every).otherwise(F.concat(every, outside))
    return parted.join(apart, "gram").select("node", "n", "ahead", "sketch", "part", F.inline(places))


def _gram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as sorted hashes."""
    for _, data, bounds in hashing.slices(column):
        codes, bounds = hashing.word_codes(data, bounds, lower=True)
        spans = hashing.Spans(codes)
        grams = spans.grams(n)
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low >= n:
                yield np.unique(grams[low : high - n + 1])
            else:
                yield spans.hash(np.array([low]), np.array([high])) if high > low else grams[:0]


def _joined(sets: Iterator[np.ndarray], least: int = COUNTERS) -> Iterator[np.ndarray]:
    """The same values in fewer, longer arrays."""
    held, size = [], 0
    for values in sets:
        held.append(values)
        size += len(values)
        if size >= least:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _levels(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How common n-grams are, by powers of two: a level for each remainder of
    their hashes, then the frequent n-grams and the levels of these.

    N-grams that share a counter can't be told apart, and a frequent one that is
    spread thinly may be missing. That costs some speed but no result.
    """

    def count(batches):
        total, often = np.zeros(COUNTERS, np.int64), (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for batch in batches:
            for grams in _joined(_gram_sets(batch.column("text"), n)):
                total += np.bincount(grams & np.uint64(COUNTERS - 1), minlength=COUNTERS)
                grams, counts = np.unique(grams, return_counts=True)
                several = counts > 1
                often = _most_frequent([often, (grams[several], counts[several])], FREQUENT)
        parts = (often[0] >> np.uint64(20)) % np.uint64(FREQUENT_PARTS)
        yield _blocks(dict(enumerate(total.reshape(-1, BLOCK))), {i: [x[parts == i] for x in often] for i in range(FREQUENT_PARTS)})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        often: dict[int, list] = {}
        for batch in batches:
            for part, block, grams, counts in zip(*(batch.column(x) for x in ("part", "block", "grams", "counts"))):
                grams, counts = (np.frombuffer(x.as_buffer(), kind) for x, kind in ((grams, np.uint64), (counts, np.int64)))
                if part.is_valid:
                    often.setdefault(part.as_py(), []).append((grams, counts))
                else:
                    total[block.as_py()] = total.get(block.as_py(), 0) + counts
        yield _blocks(total, {i: _most_frequent(x, FREQUENT // FREQUENT_PARTS) for i, x in often.items()})

    schema = "part INT, block INT, grams BINARY, counts BINARY"
    total, often = np.zeros(COUNTERS, np.int64), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    # Bounded by the number of counters and of frequent n-grams.
    for row in texts.select("text").mapInArrow(count, schema).repartition("part", "block").mapInArrow(add, schema).collect():
        counts = np.frombuffer(row.counts, np.int64)
        if row.part is None:
            total[row.block * BLOCK : (row.block + 1) * BLOCK] = counts
        else:
            often.append((np.frombuffer(row.grams, np.uint64), counts))
    grams, counts = _most_frequent(often, FREQUENT)
    np.subtract.at(total, grams & np.uint64(COUNTERS - 1), counts)
    # What all counters have in common comes from n-grams that occur about once.
    return _level(np.maximum(0, total - np.median(total))), grams, _level(counts) + np.uint64(FREQUENT_LEVEL)


def _level(counts: np.ndarray) -> np.ndarray:
    return np.minimum(FREQUENT_LEVEL - 1, np.ceil(np.log2(counts + 1))).astype(np.uint64)


def _most_frequent(counted: list[tuple[np.ndarray, np.ndarray]], most: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams with the highest sums of counts, in order of their hashes."""
    grams, of = np.unique(np.concatenate([x for x, _ in counted]), return_inverse=True)
    counts = np.bincount(of, np.concatenate([x for _, x in counted]), len(grams)).astype(np.int64)
    keep = np.sort(np.argsort(-counts, kind="stable")[:most])
    return grams[keep], counts[keep]


def _blocks(counters: dict[int, np.ndarray], often: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    rows = [(None, i, b"", x.tobytes()) for i, x in counters.items()]
    rows += [(i, None, grams.tobytes(), counts.tobytes()) for i, (grams, counts) in often.items()]
    kinds = {"part": pa.int32(), "block": pa.int32(), "grams": pa.binary(), "counts": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def _sets(n: int, percent: int, levels):
    """Texts to sizes, hashes, prefixes and sketches of their n-gram sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, often, often_level = levels.value
        for batch in batches:
            sizes, marks, marks2, prefixes, sketches = [], [], [], [], []
            for grams in _gram_sets(batch.column("text"), n):
                level = common[grams & np.uint64(COUNTERS - 1)]
                if len(often):
                    at = np.minimum(np.searchsorted(often, grams), len(often) - 1)
                    level = np.where(often[at] == grams, often_level[at], level)
                ordered = np.sort(level << np.uint64(58) | grams >> np.uint64(6))
                sizes.append(len(grams))
                marks.append(hashing.mix(grams).sum(dtype=np.uint64))
                marks2.append(hashing.mix(~grams).sum(dtype=np.uint64))
                prefixes.append(ordered[: len(grams) + percent * len(grams) // -100 + 1] if len(grams) else ordered)
                odd = np.bincount(ordered & np.uint64(SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1 if len(grams) else np.zeros(SKETCH_BITS, int)
                sketches.append(np.packbits(odd.astype(bool)).tobytes())
            lengths = np.r_[0, np.cumsum([len(x) for x in prefixes])].astype(np.int32)
            prefix = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("version"), pa.array(sizes, pa.int64()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (marks, marks2)),
                 pa.ListArray.from_arrays(lengths, prefix), pa.array(sketches, pa.binary())],
                names=["doc", "version", "n", "mark", "mark2", "prefix", "sketch"])

    return run


def _candidates(percent: int, connect: bool):
    """Rows in order of ``gram`` to pairs of nodes in different parts that may
    be similar enough: just enough to connect them, or all. Rows with a ``side``
    are paired with those of the other side only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = batch.column("gram").to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(gram, gram[-1]))
            if rest and (cut or gram[0] != rest[-1].column("gram")[-1].as_py()):
                yield from pairs(rest + [batch.slice(0, cut)])
                rest = []
            elif cut:
                yield from pairs([batch.slice(0, cut)])
            rest.append(batch.slice(cut))
        if rest:
            yield from pairs(rest)

    def pairs(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        gram, side, n, ahead = (table[x].to_numpy() for x in ("gram", "side", "n", "ahead"))
        node, part = (
            np.stack([table[x].combine_chunks().field(y).to_numpy(zero_copy_only=False) for y in ("doc", "version")], 1)
            for x in ("node", "part"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
        rows = n, ahead, sketch
        firsts = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
        sizes = np.diff(np.r_[firsts, len(gram)])
        found = [few(rows, part, np.repeat(np.where(sizes <= FEW, firsts + sizes, 0), sizes))]
        for first, size in zip(firsts[sizes > FEW], sizes[sizes > FEW]):
            of = np.unique(part[first : first + size], axis=0, return_inverse=True)[1].reshape(-1)
            sides = side[first : first + size]
            for i in range(1, size):
                others = np.flatnonzero((of[:i] != of[i]) & ((sides[:i] != sides[i]) | (sides[i] == 0)))
                ok, apart = near(rows, first + others, first + i)
                others, apart = others[ok], apart[ok]
                if connect:
                    while len(others):
                        j = others[np.argmin(apart)]
                        found.append(np.array([[first + j, first + i]]))
                        of[: i + 1][of[: i + 1] == of[j]] = of[i]
                        left = of[others] != of[i]
                        others, apart = others[left], apart[left]
                elif len(others):
                    found.append(np.stack([first + others, np.full(len(others), first + i)], 1))
            if not connect and sum(map(len, found)) > BLOCK_ROWS**2:
                yield ends(node, found)
                found = []
        if found:
            yield ends(node, found)

    def ends(node, found) -> pa.RecordBatch:
        a, b = np.concatenate(found).T
        swap = (node[a, 0] > node[b, 0]) | ((node[a, 0] == node[b, 0]) & (node[a, 1] > node[b, 1]))
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        both = np.unique(np.concatenate([node[a], node[b]], 1), axis=0) if len(a) else np.zeros((0, 4), np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.StructArray.from_arrays([pa.array(both[:, k].copy()), pa.array(both[:, k + 1].copy())], ["doc", "version"]) for k in (0, 2)],
            names=["a", "b"])

    def few(rows, part, ends):
        """Pairs of rows that share an n-gram, given where its rows end. To
        connect them, each row is paired with the closest one before it; what
        that leaves apart is compared in full later."""
        found, i = [np.zeros((0, 2), np.int64)], np.arange(len(part))
        closest, least = np.zeros(len(part), np.int64), np.full(len(part), SKETCH_BITS + 1)
        for step in range(1, FEW):
            i = i[i + step < ends[i]]
            ok, apart = near(rows, i, i + step)
            ok &= (part[i] != part[i + step]).any(1)
            if connect:
                ok &= apart < least[i + step]
                closest[i[ok] + step], least[i[ok] + step] = i[ok], apart[ok]
            else:
                found.append(np.stack([i[ok], i[ok] + step], 1))
        if connect:
            later = np.flatnonzero(least <= SKETCH_BITS)
            found.append(np.stack([closest[later], later], 1))
        return np.concatenate(found)

    def near(rows, i, j):
        """Whether two sets may be similar enough; differing bits.

        All they have in common comes from their first common n-gram on, where
        each set has just ``ahead`` n-grams left.
        """
        n, ahead, sketch = rows
        both = n[i] + n[j]
        apart = np.bitwise_count(sketch[i] ^ sketch[j]).sum(1, dtype=np.int64)
        common = -(-percent * both // (100 + percent))
        alike = (apart <= both - 2 * common) & (np.minimum(ahead[i], ahead[j]) >= common)
        return alike & (100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])), apart

    return run


def _needed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of all documents in ``pairs``, so that few others are shuffled.

    Bitmaps of at most 4 MB in all mark the hashes of these documents. A text
    whose hash is marked for another one stays too, which does no harm.
    """
    hashed = F.xxhash64("doc", "version")
    at = {"_map": F.pmod(hashed, F.lit(BITMAPS)), "_bit": F.pmod(F.shiftright(hashed, 32), F.lit(1 << 15))}
    ends = pairs.select(F.inline(F.array("a", "b"))).withColumns(at)
    marks = ends.groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substr("_marks", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumns(at).join(F.broadcast(marks), "_map").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    return written(marked.select(*texts.columns), "n-gram-texts")


def _compared(texts: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_gram_sets(batch.column("text_a"), n), _gram_sets(batch.column("text_b"), n)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _needed(texts, pairs)
    for side in ("a", "b"):
        ends = texts.select(F.struct("doc", "version").alias(side), F.col("text").alias(f"text_{side}"))
        pairs = pairs.join(ends, side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, _PAIR)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the size of its set of three-word n-grams and the smallest
    id among the documents that links of 90 percent similarity lead to."""
    return similar_groups(documents(spark, tables_dir)).select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.nullif("group.doc", F.lit(NO_ID)).alias("component_id"))
