"""Near-duplicate documents from weighted min-hashes made by throwing darts.

Every element of a set owns a strip as wide as its weight.  Hashing throws the
same darts at an element wherever it occurs; a dart counts if it lands within
the weight, and each coordinate of the signature keeps its earliest dart.  Two
sets agree in a coordinate with the probability of their weighted Jaccard
similarity.  Bands of coordinates find candidates, whose word shingles are then
compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.components import connected_components
from cardsentry.llm.texts import WordHashes, lower_words, mixed, read_documents, text_blocks, written

WORDS = 5
SIMILARITY = 0.8

#: Two sets at 0.8 share none of 32 bands of 6 coordinates once in 17,000 times.
BANDS, BAND_ROWS = 32, 6

#: In buckets of up to so many sets all pairs are compared.
SMALL_BUCKET = 8

#: Sets, and bytes of their shingles, in a block of a large bucket's members.
BLOCK_SETS, BLOCK_BYTES = 512, 4 << 20

#: Bits of the largest bitmap that is broadcast: 32 MB.
MOST_BITS = 1 << 28

#: Shingles that two blocks are compared by at once.
COLUMNS = 4096

_EMPTY = np.uint64(2**64 - 1)
_POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]
_hashes = WordHashes()


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """The signature of each weighted set, `size` coordinates wide.

    Row i says that set `owner[i]` holds the hashed `element[i]` once, with that
    weight.  Sets without weight keep the largest value in every coordinate.
    """
    signature = np.full((sets, size), _EMPTY)
    total = np.bincount(owner, weight, sets)
    # So many darts hit every coordinate of most sets; the others get twice as many.
    reach = size * (math.log(size) + 2) / np.maximum(total, 1e-12)
    open_sets = total > 0
    while open_sets.any():
        rows = open_sets[owner]
        _throw(signature, owner[rows], element[rows], weight[rows], reach)
        open_sets &= (signature == _EMPTY).any(axis=1)
        reach = np.where(open_sets, 2 * reach, reach)
    return signature


def _throw(signature, owner, element, weight, reach) -> None:
    """Darts of all unit cells, weight by time, that an element's strip touches until `reach`."""
    wide, late = np.ceil(weight).astype(np.int64), np.ceil(reach[owner]).astype(np.int64)
    cells = wide * late
    row = np.repeat(np.arange(len(owner)), cells)
    cell = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
    time, across = np.divmod(cell, wide[row])
    seed = mixed(element[row] + across.astype(np.uint64) * _ODD[0] + time.astype(np.uint64) * _ODD[1])
    darts = np.searchsorted(_POISSON, (seed >> np.uint64(11)) * 2.0**-53)
    at = np.repeat(np.arange(len(row)), darts)
    number = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mixed(seed[at] + (number.astype(np.uint64) + np.uint64(1)) * _ODD[2])
    when = mixed(dart + _ODD[3]) >> np.uint64(20)
    row, time, across = row[at], time[at], across[at]
    hit = (across + (dart >> np.uint64(40)) * 2.0**-24 < weight[row]) & (time + when * 2.0**-44 < reach[owner[row]])
    size = np.uint64(signature.shape[1])
    place = owner[row[hit]] * int(size) + ((dart[hit] & np.uint64(0xFFFFFFFF)) % size).astype(np.int64)
    np.minimum.at(signature.reshape(-1), place, (time[hit].astype(np.uint64) << np.uint64(44)) | when[hit])


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; a shorter text is one run."""
    words = _hashes.of(lower_words(text))
    if not len(words):
        return words
    run = min(WORDS, len(words))
    joined = words[: len(words) - run + 1].copy()
    for i in range(1, run):
        joined = joined * _ODD[0] + words[i : len(words) - run + 1 + i]
    return np.unique(mixed(joined))


def _sketches(texts: list[str]) -> list[tuple[int, int, np.ndarray]]:
    """(key of the shingle set, band keys) of each text."""
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    element = np.concatenate(sets)
    signature = dart_signatures(np.repeat(np.arange(len(sets)), sizes), element, np.ones(len(element)), len(sets), BANDS * BAND_ROWS)
    band = np.arange(BANDS, dtype=np.uint64)[None].repeat(len(sets), 0)
    for i in range(BAND_ROWS):
        band = mixed(band * _ODD[0] + signature[:, i::BAND_ROWS])
    keys = [int((mixed(s).sum(dtype=np.uint64) ^ np.uint64(len(s))).view(np.int64)) for s in sets]
    return [(k, b.view(np.int64) if n else b[:0].view(np.int64)) for k, n, b in zip(keys, sizes, band)]


def _sketch_column(text: str) -> Column:
    kind = pa.struct([("set_key", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for block in text_blocks(texts):
            for i in range(0, len(block), 128):
                rows += _sketches(block[i : i + 128])
        return pa.array([dict(zip(("set_key", "bands"), r)) for r in rows], kind)

    return F.arrow_udf(sketch, "set_key long, bands array<long>")(F.col(text))


def _shingle_column(text: str) -> Column:
    """The shingles' upper 32 bits: enough to compare two texts, and half the bytes."""

    def pack(texts: pa.Array) -> pa.Array:
        packed = ((shingles(t) >> np.uint64(32)).astype(np.uint32).tobytes() for block in text_blocks(texts) for t in block)
        return pa.array(packed, pa.binary())

    return F.arrow_udf(pack, "binary")(F.col(text))


def _jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
        both = np.concatenate([x, y])
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / max(len(both) - common, 1))
    return pa.array(out, pa.float64())


def _identity(key: str = "doc_id", text: str = "text") -> Column:
    """Names a row by its id and text, as rows from several sources may share an id."""
    return F.xxhash64(F.col(key), F.col(key).isNull(), F.coalesce(text, F.lit("")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, identity, class_id, keeper and class_size of every document.

    Documents are linked when the Jaccard similarity of their distinct runs of
    five words (white space between words, A-Z as a-z) is 0.8 or more; a class
    is what links join.  Its id is the smallest doc_id in it.  Texts with the
    same runs are one set from the start.  Texts without a word, null ones too,
    are copies of each other.  Repeated rows each get a row.  `identity` is a
    hash of the doc_id and the text; `keeper` is that of the class's first row.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(
        docs.select("doc_id", _identity().alias("identity"), _sketch_column("text").alias("s")).select("doc_id", "identity", "s.*"),
        "sketches",
    )
    sets = written(
        sketches.groupBy("set_key").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "identity")).alias("first"),
            F.count("*").alias("rows"),
            F.first("bands").alias("bands"),
        ),
        "shingle-sets",
    )
    links = _links(docs, sets)
    joined = sets.drop("bands").join(connected_components(links), F.col("set_key") == F.col("node"), "left")
    joined = joined.withColumn("root", F.coalesce("component", "set_key"))
    classes = joined.groupBy("root").agg(F.min("first").alias("first"), F.sum("rows").alias("class_size"))
    classes = classes.select("root", F.col("first.doc_id").alias("class_id"), F.col("first.identity").alias("keeper"), "class_size")
    of_set = written(joined.select("set_key", "root").join(classes, "root").drop("root"), "classes")
    return sketches.select("doc_id", "identity", "set_key").join(of_set, "set_key").drop("set_key")


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of shingle sets whose components are the classes of near duplicates.

    In small buckets all pairs are compared.  In a large one every set is
    compared with the bucket's hub, the set that most others share buckets with,
    as an original does among its copies.  Sets that this leaves apart from the
    hub's class are compared with all other members, in blocks.
    """
    members = sets.select("set_key", F.explode("bands").alias("bucket"))
    counts = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("set_key").alias("a"), F.max("set_key").alias("b"))
    counts = written(counts.filter("n > 1"), "buckets")
    shared = written(members.join(counts.filter("n > 2").select("bucket", "n"), "bucket"), "bucket-members")
    small = shared.filter(F.col("n") <= SMALL_BUCKET).groupBy("bucket").agg(F.collect_list("set_key").alias("all"))
    small = small.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b"))
    groups = _hub_groups(shared.filter(F.col("n") > SMALL_BUCKET))
    pairs = counts.filter("n = 2").select("a", "b").unionByName(small)
    pairs = pairs.unionByName(groups.select(F.col("hub").alias("a"), F.col("set_key").alias("b"))).filter("a != b")
    pairs = written(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    compared = _packed_shingles(docs, sets, pairs)
    links = _similar(pairs, compared)
    if groups.isEmpty():
        return links
    classes = connected_components(links)
    of_hub = classes.select(F.col("node").alias("hub"), F.col("component").alias("hub_class"))
    placed = groups.join(classes.withColumnRenamed("node", "set_key"), "set_key", "left").join(of_hub, "hub", "left")
    apart = F.coalesce("component", "set_key") != F.coalesce("hub_class", "hub")
    placed = written(placed.select("hub", "set_key", apart.alias("apart")), "placed-members")
    return classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(_links_in_blocks(placed, compared))


def _hub_groups(large: DataFrame) -> DataFrame:
    """(hub, set_key): the members of all large buckets that have the same hub."""
    weights = large.groupBy("set_key").agg(F.sum("n").alias("weight"))
    heaviest = F.max(F.struct("weight", "set_key"))["set_key"]
    hubs = written(large.join(weights, "set_key").groupBy("bucket").agg(heaviest.alias("hub")), "hubs")
    return written(large.join(hubs, "bucket").select("hub", "set_key").distinct(), "hub-groups")


def _packed_shingles(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """(set_key, shingles) of every set in a pair, taken from one of its texts again."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().join(sets, "set_key")
    wanted = written(wanted.select("set_key", "first.identity"), "compared-sets")
    texts = _likely_in(docs.select(_identity().alias("identity"), "text"), wanted).join(wanted, "identity")
    packed = written(texts.select("set_key", _shingle_column("text").alias("shingles")), "compared-shingles")
    if packed.count() > wanted.count():  # repeated rows bring their text again
        packed = written(packed.dropDuplicates(["set_key"]), "compared-once")
    return packed


def _likely_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose identity is in `wanted`, and a few others: most texts then need no shuffle.

    Each wanted identity sets a bit of a bitmap with 16 bits for each of them, up
    to MOST_BITS; only the bitmap is broadcast.  Beyond that more others stay.
    """
    bits = min(MOST_BITS, 1 << max(15, (16 * wanted.count()).bit_length()))
    at = F.pmod("identity", F.lit(bits)) + 1  # bitmap positions count from 1
    part, place = F.bitmap_bucket_number(at), F.bitmap_bit_position(at)
    bitmap = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return rows.join(F.broadcast(bitmap), part == F.col("_part")).filter(is_set).drop("_part", "_bitmap")


def _similar(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingles are similar enough."""
    left = packed.select(F.col("set_key").alias("a"), F.col("shingles").alias("in_a"))
    right = packed.select(F.col("set_key").alias("b"), F.col("shingles").alias("in_b"))
    alike = F.arrow_udf(_jaccard, "double")(F.col("in_a"), F.col("in_b"))
    return written(pairs.join(left, "a").join(right, "b").filter(alike >= SIMILARITY).select("a", "b"), "links")


def _links_in_blocks(placed: DataFrame, packed: DataFrame) -> DataFrame:
    """Links between the members `apart` from their hub's class and all members of its group.

    Both are dealt into blocks of bounded size; a pair of blocks is one piece of
    work and gives at most one link for each of its sets.
    """

    def blocks(size: Column) -> Column:
        return F.greatest(F.ceil(F.sum(size) / BLOCK_BYTES), F.ceil(F.count(size) / BLOCK_SETS)).cast("int")

    def in_block(n: str) -> Column:
        return F.pmod(F.xxhash64("set_key"), F.col(n)).cast("int")

    size = packed.select("set_key", F.octet_length("shingles").alias("size"))
    sizes = placed.join(size, "set_key").groupBy("hub")
    sizes = sizes.agg(blocks(F.col("size")).alias("blocks"), blocks(F.when(F.col("apart"), F.col("size"))).alias("apart_blocks"))
    sizes = written(sizes.filter("apart_blocks > 0"), "group-sizes")
    members = placed.join(sizes, "hub").join(packed, "set_key")
    block = F.collect_list(F.struct("set_key", "shingles"))
    theirs = members.groupBy("hub", in_block("blocks").alias("block")).agg(block.alias("theirs"))
    own = members.filter("apart").groupBy("hub", "blocks", in_block("apart_blocks").alias("own_block")).agg(block.alias("own"))
    own = own.select("hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "own")

    def link(batches):
        for batch in batches:
            for own, theirs in zip(batch["own"], batch["theirs"]):
                a, b = _join_similar(*_unpacked(own), *_unpacked(theirs))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return written(own.join(theirs, ["hub", "block"]).select("own", "theirs").mapInArrow(link, "a long, b long"), "block-links")


def _unpacked(block: pa.ListScalar) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, packed = block.values.field("set_key"), block.values.field("shingles")
    return keys.to_numpy(), [np.frombuffer(x.as_py(), np.uint32) for x in packed]


def _join_similar(a_keys, a_sets, b_keys, b_sets) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what chains of similar sets between two blocks join: each set with one of its chain."""
    near = _similarities(a_sets, b_sets) >= SIMILARITY
    keys = np.concatenate([a_keys, b_keys])
    last = len(keys)
    a, b = np.arange(len(a_keys)), np.arange(len(a_keys), last)
    while True:
        next_b = np.minimum(b, np.where(near, a[:, None], last).min(axis=0))
        next_a = np.minimum(a, np.where(near, next_b[None], last).min(axis=1))
        if (next_a == a).all() and (next_b == b).all():
            break
        a, b = next_a, next_b
    chain = keys[np.concatenate([a, b])]
    return keys[keys != chain], chain[keys != chain]


def _similarities(a_sets: list[np.ndarray], b_sets: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each set in one list with each in the other."""
    sizes = [np.fromiter(map(len, sets), np.int64, len(sets)) for sets in (a_sets, b_sets)]
    flat = [np.concatenate(sets) for sets in (a_sets, b_sets)]
    both = np.intersect1d(*flat)
    places = []
    for elements, n in zip(flat, sizes):
        column = np.minimum(np.searchsorted(both, elements), max(len(both) - 1, 0))
        held = both[column] == elements if len(both) else np.zeros(len(elements), bool)
        row, column = np.repeat(np.arange(len(n)), n)[held], column[held]
        order = np.argsort(column, kind="stable")
        places.append((row[order], column[order]))
    common = np.zeros((len(a_sets), len(b_sets)), np.float32)
    for begin in range(0, len(both), COLUMNS):
        holds = []
        for (row, column), n in zip(places, sizes):
            x, y = np.searchsorted(column, [begin, begin + COLUMNS])
            table = np.zeros((len(n), COLUMNS), np.float32)
            table[row[x:y], column[x:y] - begin] = 1
            holds.append(table)
        common += holds[0] @ holds[1].T
    return common / np.maximum(sizes[0][:, None] + sizes[1][None] - common, 1)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each class of near duplicates, that of its smallest doc_id."""
    classes = near_duplicate_classes(docs)
    kept = written(classes.filter("identity = keeper").select("identity").distinct(), "kept")
    rest = docs.withColumn("_identity", _identity()).join(
        kept.withColumnRenamed("identity", "_identity"), "_identity", "left_semi"
    )
    repeated = docs.groupBy(_identity()).count().filter("count > 1")
    return (rest if repeated.isEmpty() else rest.dropDuplicates(["_identity"])).drop("_identity")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(read_documents(spark, data_dir)).select("doc_id", "class_id", "class_size")
