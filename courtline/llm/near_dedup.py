"""Near-duplicate documents by SetSketch registers, with every link confirmed on full sets.

A document is the set of its word shingles. For each register, the smallest hash of the set becomes an
exponential variable, and the register keeps its order of magnitude to a fixed base, truncated to a byte.
Registers of a union are the maxima of those of its parts, and similar sets agree in many of them.

1. Documents with the same set form a class, and only classes are compared.
2. Bands of registers are hashed to buckets. In each bucket all classes are compared with one hub. The joint
   likelihood of both register rows estimates the similarity, and plausible links give clusters.
3. Classes unlike their hub can still be alike, or like a class that the hub links. So they are compared with all others
   in the bucket, in tiles: first by parity bits, which bound the number of shingles that only one set has, then as above.
   A bucket of more than a tile is that of a large family of texts, such as all pages of one template. It is first split by
   registers in which a class exceeds the hub. Those stem from its own words, so only classes with common words of their
   own meet again, and work grows with the family, not with its square.
4. A cluster is cut in tiles of bounded size. Each tile, with some pivots that all tiles of the cluster share, is
   compared exactly on full sets. Most members are joined by this.
5. Members outside the cluster's main group are compared exactly with all its tiles, so no link inside a cluster is lost.

No step collects a whole bucket, cluster or component, or lists all pairs of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import join_group_totals, row_key, salt, write_shared
from courtline.llm.words import Texts, mix, small_pieces, text_bytes

#: Register rows: bands times registers in a band. At a similarity of 0.8, two sets share no band once in 500,000 pairs.
BANDS, BAND_WIDTH = 32, 5
REGISTERS = BANDS * BAND_WIDTH

#: Base and rate of the registers: sets of 1 to 10 million shingles fit in a byte.
BASE, RATE = 1.09, 20.0

#: Estimated similarity from which two classes may be linked: over four standard errors below 0.8.
PLAUSIBLE = 0.65

#: Parity bits of a set, in words of 64.
PARITY_WORDS = 16

#: Classes of a bucket that are compared in one group, and tested links that give one task, on average.
BUCKET_TILE, TASK_LINKS = 2048, 500

#: Keys by which a crowded bucket is split, and registers in each. Two sets at a similarity of 0.8 whose family shares two
#: thirds of the words meet under some key of one hub in 99.9 % of cases, and they mostly have several hubs.
SPLITS, SPLIT_WIDTH = 24, 2

#: Members of a tile, and shared pivots of a cluster.
TILE, PIVOTS = 256, 32

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in order, and how many each text has.

    A text with fewer words than a shingle has its whole word sequence as one; one without words, none.
    """
    joined = Texts(texts)
    starts, ends, doc = joined.words()
    words, count = joined.hashes(starts, ends), np.bincount(doc, minlength=len(texts))
    short = np.minimum(count, size)
    hashes = mix(words + np.uint64(1))
    for k in range(1, size):
        more = np.arange(len(words)) + k < len(words)
        same = np.zeros(len(words), bool)
        same[more] = doc[np.flatnonzero(more) + k] == doc[more]
        hashes[same] = mix(hashes[same] * np.uint64(31) + words[np.flatnonzero(same) + k])
    place = np.arange(len(words)) - (np.cumsum(count) - count)[doc]
    whole = place + short[doc] <= count[doc]
    hashes, doc = hashes[whole], doc[whole]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.bincount(doc[new], minlength=len(texts))


def registers(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The register row of each non-empty set."""
    first = np.cumsum(sizes) - sizes
    least = np.empty((len(sizes), REGISTERS))
    for k, factor in enumerate(_FACTORS):
        least[:, k] = np.minimum.reduceat(hashes * factor, first)
    exponential = -np.log1p(-np.minimum((least + 0.5) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def parities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, whether an odd number of its shingles fall on each bit."""
    spread = mix(hashes + np.uint64(3))
    bits = np.zeros((len(sizes), PARITY_WORDS), np.uint64)
    word = (spread >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(bits, (np.repeat(np.arange(len(sizes)), sizes), word.astype(np.int64)), np.uint64(1) << (spread & np.uint64(63)))
    return bits


def most_odd_bits(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many parity bits may differ between two sets of this similarity and sum of sizes.

    Each shingle that only one set has flips one bit. Flips of many shingles meet, so their expected
    number, with six standard errors added, is the closer bound for large sets.
    """
    single, bits = sizes * (100 - percent) / (100 + percent), 64 * PARITY_WORDS
    return np.minimum(single, bits / 2 * (1 - (1 - 2 / bits) ** single) + 3 * bits**0.5)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which the registers of both sets are most likely."""
    up, down = (a > b).sum(1), (a < b).sum(1)
    u = size_a / (size_a + size_b)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))
    for j in np.linspace(0, 1, 101):
        p, q = (-np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - (1 - u) * j, 1 - u - u * j))
        likely = up * np.log(p) + down * np.log(q) + (a.shape[1] - up - down) * np.log(np.maximum(1 - p - q, 1e-9))
        likely[np.minimum(u, 1 - u) < j * np.maximum(u, 1 - u) - 1e-9] = -np.inf  # sizes rule this similarity out
        found, best = np.where(likely > best, j, found), np.maximum(likely, best)
    return found


def own_keys(rows: np.ndarray, hubs: np.ndarray) -> np.ndarray:
    """Keys of each register row, made of registers that are above those of its hub."""
    above, rng = rows > hubs, np.random.default_rng(11)
    keys = np.repeat(np.arange(SPLITS, dtype=np.uint64)[None], len(rows), 0)
    for k in range(SPLITS):
        for _ in range(SPLIT_WIDTH):
            order = rng.permutation(rows.shape[1])
            first = order[above[:, order].argmax(1)]  # the same for all sets without such a register
            keys[:, k] = mix(keys[:, k] * np.uint64(31) + first.astype(np.uint64) * np.uint64(256) + rows[np.arange(len(rows)), first])
    return keys


def bucket_links(sketches: np.ndarray, sizes: np.ndarray, strangers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Stars that connect the classes of a bucket as all plausible links of its ``strangers`` do."""
    rows, parity, root = sketches[:, :REGISTERS], np.ascontiguousarray(sketches[:, REGISTERS:]).view(np.uint64), np.arange(len(sizes))
    for k in strangers:
        odd = np.bitwise_count(parity ^ parity[k]).sum(1, dtype=np.int64)
        near = np.flatnonzero((odd <= most_odd_bits(sizes + sizes[k], percent)) & (root != root[k]))
        if len(near):
            near = near[estimate(rows[near], np.repeat(rows[k : k + 1], len(near), 0), sizes[near], np.repeat(sizes[k], len(near))) >= PLAUSIBLE]
        if len(near):
            joined = np.unique(root[np.append(near, k)])
            root[np.isin(root, joined)] = joined[0]
    return [(int(r), k) for k, r in enumerate(root) if r != k]


def exact_links(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """For sets that links of this similarity connect: the first of them, paired with each other one.

    Such stars connect the same sets as the links themselves, but no chain has to be followed later.
    """
    first, root = np.cumsum(sizes) - sizes, np.arange(len(sizes))
    values, inside = np.unique(hashes, return_inverse=True)
    for k in range(len(sizes) - 1):
        own = np.zeros(len(values), bool)
        own[inside[first[k] : first[k] + sizes[k]]] = True
        shared = np.add.reduceat(own[inside], first, dtype=np.int64)
        near = np.unique(root[100 * shared >= percent * (sizes + sizes[k] - shared)])
        root[np.isin(root, near)] = near[0]
    return [(int(r), k) for k, r in enumerate(root) if r != k]


def components(links: DataFrame) -> DataFrame:
    """``member`` and ``root``, the smallest member that links ``a`` - ``b`` lead to.

    Every round passes roots along the links and then jumps to the root's root; each is written to the
    shared folder. Rounds grow with the logarithm of a component's width.
    """
    both = write_shared(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = write_shared(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("member"), F.least("a", "b").alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("member").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        moved = roots.join(near, F.col("member") == F.col("a")).select("member", "root", F.least("root", "near").alias("new"))
        above = roots.select(F.col("member").alias("new"), F.col("root").alias("top"))
        after = write_shared(moved.join(above, "new").select("member", F.least("new", "top").alias("next"), "root"), "roots")
        changed = after.where("next != root").limit(1).count()
        roots = after.select("member", F.col("next").alias("root"))
        if not changed:
            return roots


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document: key, set size, set digest, registers and bucket of each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            hashes, sizes = shingle_sets(text_bytes(piece, "text"), size)
            full = np.flatnonzero(sizes)
            first = (np.cumsum(sizes) - sizes)[full]
            rows = registers(hashes, sizes[full]) if len(full) else np.zeros((0, REGISTERS), np.uint8)
            digest = np.zeros((len(sizes), 2), np.uint64)
            if len(full):
                digest[full, 0] = np.add.reduceat(mix(hashes), first)
                digest[full, 1] = np.add.reduceat(mix(hashes + np.uint64(7)), first)
            buckets = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(full), 0)
            for k in range(BAND_WIDTH):
                buckets = mix(buckets * np.uint64(257) + rows[:, k::BAND_WIDTH])
            rows = np.hstack([rows, parities(hashes, sizes[full]).view(np.uint8)])
            sketch, bands = [None] * len(sizes), [None] * len(sizes)
            for at, row, own in zip(full, rows, buckets.view(np.int64), strict=True):
                sketch[at], bands[at] = row.tobytes(), own
            yield pa.RecordBatch.from_arrays([
                piece.column(0), piece.column(1), pa.array(sizes), pa.array([d.tobytes() for d in digest], pa.binary()),
                pa.array(sketch, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
            ], ["doc_id", "text_hash", "n_shingles", "set", "sketch", "buckets"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set binary, sketch binary, buckets array<long>")


def _sketches(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Registers and parity bits, one row per class."""
    return np.frombuffer(b"".join(batch[column].to_pylist()), np.uint8).reshape(batch.num_rows, -1)


def _crowds(rows: DataFrame) -> DataFrame:
    """Members of buckets in which some class is unlike its hub, with their numbers."""
    totals = {"members": (F.count("*"), "sum"), "strangers": (F.count_if("stranger"), "sum")}
    return join_group_totals(rows, "bucket", "set", totals).where("members > 1 and strangers > 0")


def _split_by_own_registers(crowded: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of crowded buckets in smaller ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = own_keys(*(_sketches(batch, c)[:, :REGISTERS] for c in ("sketch", "hub_sketch")))
                keys = mix(keys + batch["place"].to_numpy().view(np.uint64)[:, None])
                rows = pa.array(np.repeat(np.arange(batch.num_rows), SPLITS))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), batch["set"].take(rows), batch["stranger"].take(rows)], ["bucket", "set", "stranger"])

    pairs = crowded.groupBy("set", "hub").agg(F.max("stranger").alias("stranger"), F.xxhash64("hub").alias("place"))
    sketched = pairs.join(classes.select("set", "sketch"), "set").join(classes.select(F.col("set").alias("hub"), F.col("sketch").alias("hub_sketch")), "hub")
    return sketched.select("set", "stranger", "place", "sketch", "hub_sketch").mapInArrow(run, "bucket long, set binary, stranger boolean")


def _stranger_links(tested: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Plausible links of classes that are unlike the hub of a bucket with the others in it."""
    found = _crowds(tested.select(F.explode("buckets").alias("bucket"), F.col("a").alias("set"), F.col("b").alias("hub"), (~F.col("near")).alias("stranger")))
    crowded = write_shared(found.where(F.col("members") > BUCKET_TILE).select("set", "hub", "stranger"), "crowded-buckets")
    members = found.where(F.col("members") <= BUCKET_TILE).drop("hub")
    if not crowded.isEmpty():
        members = members.unionByName(_crowds(_split_by_own_registers(crowded, classes)))
    tiles, parts = (F.ceil(F.col(n) / BUCKET_TILE).cast("int") for n in ("members", "strangers"))
    tile, part = F.pmod(F.xxhash64("set"), tiles).cast("int"), F.pmod(F.xxhash64("set", F.lit(1)), parts).cast("int")
    # Every class meets all parts of the strangers, and every stranger all tiles.
    own = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.struct(tile.alias("tile"), p.alias("part")))
    others = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(t.alias("tile"), part.alias("part")))
    places = F.when(F.col("stranger"), F.array_union(own, others)).otherwise(own)
    placed = members.select("set", "stranger", "bucket", F.explode(places).alias("place")).select(
        "set", "stranger", F.xxhash64("bucket", "place.tile", "place.part").alias("group")
    )
    tasks = tested.count() // TASK_LINKS + 1

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("set", "ascending")])
        ids, group, sizes = table["set"].to_pylist(), table["group"].to_numpy(), table["n_shingles"].to_numpy()
        sketches, stranger = _sketches(table, "sketch"), table["stranger"].to_numpy()
        edges, links = np.flatnonzero(np.diff(group)) + 1, []
        for first, end in zip([0, *edges], [*edges, len(group)], strict=True):
            found = bucket_links(sketches[first:end], sizes[first:end], np.flatnonzero(stranger[first:end]), percent)
            links += [(ids[first + k], ids[first + r]) for r, k in found]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    return placed.join(classes.select("set", "sketch", "n_shingles"), "set").withColumn("task", F.pmod("group", F.lit(tasks))).groupBy(
        "task"
    ).applyInArrow(run, "a binary, b binary")


def _plausible_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share a bucket, as far as needed to connect all that their sketches make plausible."""
    hubs = join_group_totals(
        classes.select("set", F.explode("buckets").alias("bucket")), "bucket", "set", {"hub": (F.min("set"), "min")}
    ).where("set != hub").groupBy(F.col("set").alias("a"), F.col("hub").alias("b")).agg(F.collect_list("bucket").alias("buckets"))
    sides = [classes.select(F.col("set").alias(s), F.col("sketch").alias(f"sketch_{s}"), F.col("n_shingles").alias(f"n_{s}")) for s in "ab"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_sketches(batch, f"sketch_{s}")[:, :REGISTERS] for s in "ab")
                near = estimate(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()) >= PLAUSIBLE
                yield pa.record_batch({"a": batch["a"], "b": batch["b"], "near": near, "buckets": batch["buckets"]})

    tested = write_shared(hubs.join(sides[0], "a").join(sides[1], "b").mapInArrow(run, "a binary, b binary, near boolean, buckets array<long>"), "hub-tests")
    near = tested.where("near").select("a", "b").unionByName(_stranger_links(tested, classes, percent))
    # A class has few hubs. Tying all of them to the smallest connects the same with far fewer links.
    stars = write_shared(near.groupBy("a").agg(F.min("b").alias("b"), F.collect_set("b").alias("hubs")), "hubs")
    return stars.select("a", "b").unionByName(stars.select(F.explode("hubs").alias("a"), "b").where("a != b").distinct())


def _link_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Exact links inside each (cluster, tile, part) group of sets."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("set")
        ids = table["set"].to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        links = exact_links(np.concatenate(sets), np.array([len(s) for s in sets]), percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.binary()), "b": pa.array([ids[j] for _, j in links], pa.binary())})

    return rows.groupBy("cluster", "tile", "part").applyInArrow(run, "a binary, b binary")


def _confirmed_links(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """All links of plausible clusters that hold on full sets, as far as needed to connect them."""
    clusters = components(_plausible_links(classes, percent)).withColumnsRenamed({"member": "set", "root": "cluster"})
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    members = join_group_totals(clusters, "cluster", "set", {"members": (F.count("*"), "sum")})
    members = members.withColumn("tile", F.pmod(F.xxhash64("set"), tiles).cast("int"))

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            hashes, sizes = shingle_sets(text_bytes(piece, "text"), size)
            sets = [s.tobytes() for s in np.split(hashes, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([*piece.columns[:4], pa.array(sets, pa.binary())], ["set", "cluster", "members", "tile", "shingles"])

    wanted = members.join(classes.select("set", "key"), "set")
    texts = docs.select(F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).alias("key"), "text")
    sets = write_shared(
        wanted.join(texts, "key").select("set", "cluster", "members", "tile", "text")
        .mapInArrow(spell_out, "set binary, cluster binary, members long, tile int, shingles binary").dropDuplicates(["set"]),
        "shingle-sets",
    )
    large = sets.where(F.col("members") > TILE)
    # About PIVOTS members of each large cluster, by a hash, go to all its tiles.
    pivots = large.where(F.pmod(F.xxhash64("set", F.lit(1)), F.col("members")) < PIVOTS).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), tiles - 1))
    )
    inner = write_shared(_link_tiles(sets.unionByName(pivots).dropDuplicates(["set", "tile"]).withColumn("part", F.lit(0)), percent), "links")
    if large.limit(1).count() == 0:
        return inner
    rooted = large.join(components(inner).withColumnRenamed("member", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    main = rooted.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", "count").alias("main"))
    outside = rooted.join(main, "cluster").where("root != main").drop("root", "main")
    parts = write_shared(outside.withColumn("part", F.pmod(F.xxhash64("set", F.lit(2)), tiles).cast("int")), "outside")
    used = parts.select("cluster", "part").distinct()
    meeting = large.join(used, "cluster").unionByName(parts.withColumn("tile", F.explode(F.sequence(F.lit(0), tiles - 1))))
    return inner.unionByName(_link_tiles(meeting.dropDuplicates(["set", "tile", "part"]), percent))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the component of near-duplicates that it belongs to.

    Two documents are linked if 100 times their common shingles reach ``percent`` times all their
    shingles. ``component_id`` is the smallest id that links lead to, and ``kept`` marks its document. Words
    stand between ASCII white space, A-Z lower-cased. Null texts and texts without words are linked with
    nothing. A null id is never a component's id unless it is alone. Rows that repeat id and text share
    one fate. ``text_hash`` tells apart rows that share an id only.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), row_key(doc_id, text)["hash"].alias("text_hash"), F.col(text).alias("text")
    )
    profiles = write_shared(_profiles(rows, shingle), "sketches")
    salted = profiles.where("n_shingles > 0").withColumn("_salt", salt("doc_id", "text_hash"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    parts = salted.groupBy("set", "_salt").agg(first, F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("buckets").alias("buckets"))
    classes = write_shared(
        parts.groupBy("set").agg(
            F.min("first").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
            F.first("buckets").alias("buckets"), F.collect_list("_salt").alias("salts"),
        ).withColumn("key", F.struct(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"))),
        "shingle-classes",
    )
    found = components(_confirmed_links(classes, rows, shingle, percent))
    rooted = classes.join(found.withColumnRenamed("member", "set"), "set", "left").select(
        "set", "salts", "first", F.coalesce("root", "set").alias("root")
    )
    stays = join_group_totals(rooted, "root", "set", {"stays": (F.min("first"), "min")})
    answer = stays.select("set", F.explode("salts").alias("_salt"), "stays")
    linked = salted.join(answer, ["set", "_salt"]).select(
        "doc_id", "n_shingles", F.col("stays.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("text_hash") == F.col("stays.text_hash"))).alias("kept"), "text_hash",
    )
    alone = profiles.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), "text_hash"
    )
    return linked.unionByName(alone)


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one left of each component, all columns kept."""
    gone = near_duplicates(docs, shingle, percent, doc_id, text).where("not kept").select(
        F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).alias("_key")
    )
    whole = docs.select(row_key(doc_id, text).alias("_key"), F.struct(*docs.columns).alias("_doc"))
    return whole.join(gone, "_key", "left_anti").select("_doc.*")
