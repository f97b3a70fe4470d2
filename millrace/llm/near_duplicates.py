"""Groups of near-duplicate documents from weighted MinHash signatures.

A document is a weighted set of runs of five words, a run's weight being the number of
times it occurs. Darts are thrown at each unit of weight, at places and times that depend
on the run alone. A signature keeps the earliest dart at each of its coordinates; two
documents share it with the probability of their weighted Jaccard similarity. Of the
documents that share a band of coordinates, sketches tell which pairs hold them together;
these pairs are compared exactly, and documents linked by them form a group. Where a pair
fails, its band's groups are compared with each other, run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import components
from millrace.llm.tables import coded, gather, slices, stored, sums, texts

RUN = 5
BANDS, ROWS = 32, 6  # misses one in 10,000 pairs at a similarity of 0.8
SIZE = BANDS * ROWS
BITS = 1024  # of a sketch
MARGIN = 0.05  # several times the error of a similarity estimated from sketches
BLOCK = 1000  # members of a band that are compared with each other at a time
BLOCK_RUNS = 1 << 20  # runs that they may have in all, where these are compared
# Darts that hit one unit of weight in one unit of time are Poisson distributed with mean 1.
POISSON = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def uniform(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(11)) / float(1 << 53)


def weighted_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For all texts: each run of five words once for every time it occurs, numbered; and their counts.

    Case and white space don't count. A text of fewer words is a single run.
    """
    codes, words, lengths = coded(pc.utf8_split_whitespace(pc.utf8_lower(column)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))[codes]
    hashes = np.concatenate([hashes, np.zeros(RUN, np.uint64)])
    counts = np.maximum(lengths - RUN + 1, 1)
    ends = np.cumsum(lengths)
    place = np.repeat(ends - lengths - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    end = np.repeat(ends, counts)
    runs = np.zeros(len(place), np.uint64)
    for n in range(RUN):
        word = np.where(place + n < end, hashes[np.minimum(place + n, len(hashes) - 1)], np.uint64(0))
        runs = mix(runs + word + np.uint64(n + 1))
    # The nth occurrence of a run in a text is an element of its own.
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((runs, owner))
    runs = runs[order]
    new = np.concatenate([[True], (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])])[:len(runs)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
    return mix(runs + (np.arange(len(runs)) - first).astype(np.uint64)), counts


def signatures(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The earliest dart at each coordinate, a row for each text. Every text has an element."""
    out = np.zeros((len(counts), SIZE), np.uint64)
    todo = np.arange(len(counts))
    starts = np.cumsum(counts) - counts
    darts = SIZE * (np.log(SIZE) + 3)  # leaves one text in twenty with an empty coordinate
    while len(todo):
        sizes = counts[todo]
        until = darts / sizes
        ticks = np.ceil(until).astype(np.int64)
        each = np.repeat(np.arange(len(todo)), sizes * ticks)
        inside = np.arange(len(each)) - np.repeat(np.cumsum(sizes * ticks) - sizes * ticks, sizes * ticks)
        element, tick = elements[starts[todo][each] + inside // ticks[each]], inside % ticks[each]
        seed = mix(element ^ mix(tick.astype(np.uint64)))
        n = np.searchsorted(POISSON, uniform(seed))
        row = np.repeat(np.arange(len(n)), n)
        dart = mix(seed[row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + 1).astype(np.uint64))
        time = tick[row] + uniform(mix(dart + np.uint64(1)))
        kept = time < until[each[row]]
        dart, time, each = dart[kept], time[kept], each[row][kept]
        place = each * SIZE + (dart % np.uint64(SIZE)).astype(np.int64)
        earliest = np.full(len(todo) * SIZE, np.inf)
        np.minimum.at(earliest, place, time)
        won = time == earliest[place]
        found = np.zeros(len(earliest), np.uint64)
        found[place[won]] = dart[won]
        full = np.isfinite(earliest).reshape(-1, SIZE).all(axis=1)
        out[todo[full]] = found.reshape(-1, SIZE)[full]
        todo, darts = todo[~full], darts * 2
    return out


def bands(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (the XXH64 of the text) and the hashes of the signature's bands and its sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 21):
            elements, counts = weighted_runs(batch.column("text"))
            ends = np.cumsum(counts)
            # Each text gets a good thousand darts, however short it is, so their number is bounded too.
            parts = [slice(n, n + 100) for n in range(0, len(counts), 100)]
            parts = [(elements[ends[p][0] - counts[p][0]:ends[p][-1]], counts[p]) for p in parts]
            signed = np.concatenate([signatures(*part) for part in parts]).reshape(-1, BANDS, ROWS)
            sketched = np.concatenate([sketches(*part) for part in parts])
            hashed = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signed.shape[:2])
            for n in range(ROWS):
                hashed = mix(hashed + signed[:, :, n])
            offsets = np.arange(len(signed) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"),
                 pa.ListArray.from_arrays(offsets, pa.array(hashed.ravel().view(np.int64))),
                 pa.array([row.tobytes() for row in sketched], pa.binary())],
                names=["doc_id", "node", "bands", "sketch"])

    return (texts(docs).withColumn("node", F.xxhash64("text"))
            .mapInArrow(sign, "doc_id long, node long, bands array<long>, sketch binary"))


def runs_of(docs: DataFrame, nodes: DataFrame, at_most: int = 1_000_000) -> DataFrame:
    """``node`` and its ``runs``, numbered, for the texts that ``nodes`` names, each once."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 21):
            elements, counts = weighted_runs(batch.column("text"))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.ListArray.from_arrays(offsets, pa.array(elements.view(np.int64)))],
                names=["node", "runs"])

    nodes = nodes.select("node").distinct()
    if nodes.count() <= at_most:
        nodes = F.broadcast(nodes)  # eight bytes each; more are joined by a shuffle
    return (texts(docs).select(F.xxhash64("text").alias("node"), "text").join(nodes, "node", "left_semi")
            .mapInArrow(number, "node long, runs array<long>")
            .groupBy("node").agg(F.first("runs").alias("runs")))


def compare(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Adds ``similarity``, the exact weighted Jaccard similarity, to pairs of nodes ``a`` and ``b``."""
    runs = runs_of(docs, pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
    return (pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
            .withColumn("common", F.size(F.array_intersect("runs_a", "runs_b")))
            .select("a", "b", (F.col("common") / (F.size("runs_a") + F.size("runs_b") - F.col("common"))).alias("similarity")))


def sketches(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of 64-bit words for each text, from which ``likeness`` tells how similar two texts are.

    Each element flips one of 1024 bits, so the bits in which two texts differ count the elements
    that only one of them has. Of a long text only every 2nd, 4th ... element is taken, by its
    hash. A second set of bits takes half as many, for texts a little longer. A row holds the
    level of thinning, the number of elements in either set, and the two sets.
    """
    level = np.log2(np.maximum(counts / 800, 1)).astype(np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    sizes, sets = [], []
    for deeper in range(2):
        # The lowest ten bits choose the place, the highest whether the element is taken.
        taken = elements <= (np.uint64(2**64 - 1) >> (level + np.uint64(deeper)))[owner]
        place = owner[taken] * BITS + (elements[taken] % np.uint64(BITS)).astype(np.int64)
        odd = (np.bincount(place, minlength=len(counts) * BITS) % 2).astype(np.uint8)
        sizes.append(np.bincount(owner[taken], minlength=len(counts)).astype(np.uint64))
        sets.append(np.packbits(odd.reshape(-1, BITS), axis=1).view(np.uint64))
    return np.column_stack([level, *sizes, *sets])


def likeness(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a text to others, from their sketches; 0 where one is twice as long or more."""
    half = 3 + BITS // 64
    level, levels = int(one[0]), others[:, 0].astype(np.int64)
    out = np.zeros(len(others))
    for mine, theirs in ((0, 0), (1, 0), (0, 1)):
        same = levels + theirs == level + mine
        if same.any():
            rows = others[same]
            bits = one[half:] if mine else one[3:half]
            differ = np.bitwise_count((rows[:, half:] if theirs else rows[:, 3:half]) ^ bits).sum(axis=1)
            # Two elements that flip the same bit hide each other.
            only = -BITS / 2 * np.log(np.maximum(1 - 2 * differ / BITS, 1e-3))
            total = rows[:, 1 + theirs].astype(float) + float(one[1 + mine])
            out[same] = (total - only) / np.maximum(total + only, 1)
    return out


def strongest(sketched: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links of a maximum spanning forest: fewer than texts, yet they connect all that any links of ``least`` connect."""
    best, by = np.full(len(sketched), -1.0), np.zeros(len(sketched), np.int64)
    outside = np.ones(len(sketched), bool)
    found, new = [], 0
    for _ in range(len(sketched) - 1):
        outside[new] = False
        like = likeness(sketched[new], sketched)
        closer = outside & (like > best)
        best[closer], by[closer] = like[closer], new
        new = int(np.argmax(np.where(outside, best, -2.0)))
        if best[new] >= least:
            found.append((int(by[new]), new))
    return found


def joining(component: np.ndarray, sketched: np.ndarray, runs: np.ndarray, counts: np.ndarray,
            similarity: float) -> list[tuple[int, int]]:
    """Links of ``similarity`` or more that join the components of some texts: fewer links than components.

    ``runs`` holds the texts' runs one after the other. Texts whose sketches differ too much aren't compared.
    """
    component = component.copy()
    distinct, codes = np.unique(runs, return_inverse=True)
    starts = np.cumsum(counts) - counts
    found = []
    for one in range(len(counts) - 1):
        others = one + 1 + np.nonzero(component[one + 1:] != component[one])[0]
        others = others[likeness(sketched[one], sketched[others]) >= similarity - MARGIN]
        if not len(others):
            continue
        held = np.zeros(len(distinct), bool)
        held[codes[starts[one]:starts[one] + counts[one]]] = True
        common = sums(held[gather(codes, starts[others], counts[others])], counts[others])
        for other in others[common / (counts[one] + counts[others] - common) >= similarity]:
            if component[other] != component[one]:
                component[component == component[other]] = component[one]
                found.append((one, int(other)))
    return found


def shared_bands(nodes: DataFrame) -> DataFrame:
    """Bands with several members and their number ``n``; one of those that have the same members."""
    return (nodes.select("node", F.explode("bands").alias("band"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("a"), F.max("node").alias("b"),
                                 F.bit_xor(F.xxhash64("node")).alias("nodes"))
            .where("n > 1").groupBy("n", "a", "b", "nodes").agg(F.min("band").alias("band")))


def dealt(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Members of each band in blocks, so no task holds a large group whole. The band's least member is in all."""
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.array(F.pmod(F.xxhash64("node", "band"), "blocks"))
    return (nodes.select("node", F.explode("bands").alias("band"))
            .join(shared.where("n > 2").select("band", "a", blocks.alias("blocks")), "band")
            .join(nodes.select("node", "sketch"), "node")
            .withColumn("block", F.explode(F.when(F.col("node") == F.col("a"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                                           .otherwise(own)))
            .select("band", "block", "node", "sketch"))


def dealt_apart(members: DataFrame) -> DataFrame:
    """Members of bands with several components, in blocks where all meet those of other components.

    ``members`` has the columns ``band``, ``node``, ``component`` and ``size``, the number of
    runs. In a large band the largest component isn't compared with itself, so its members
    aren't copied to each other's blocks: only to those of the others, which are few as a rule.
    """
    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK, size / BLOCK_RUNS))

    parts = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    whole = (parts.groupBy("band").agg(F.count(F.lit(1)).alias("components"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                                       F.max(F.struct("n", "size", "component")).alias("largest"))
             .where("components > 1")
             .withColumn("split", blocks(F.col("n"), F.col("size")) > 1)
             .select("band", F.when(F.col("split"), F.col("largest.component")).alias("largest"),
                     F.when(F.col("split"), blocks(F.col("largest.n"), F.col("largest.size"))).otherwise(0).alias("inner"),
                     F.when(F.col("split"), blocks(F.col("n") - F.col("largest.n"), F.col("size") - F.col("largest.size")))
                     .otherwise(1).alias("outer")))
    inside = F.col("component").eqNullSafe(F.col("largest"))
    place = F.xxhash64("node", "band")
    return (members.join(whole, "band")
            .withColumn("block", F.when(inside, F.col("outer") + F.pmod(place, F.greatest("inner", F.lit(1)))).otherwise(F.pmod(place, "outer")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner")))))
            .select("band", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "node", "component"))


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, once the components that ``links`` connect are one."""
    ends = links.join(groups.toDF("a", "x"), "a").join(groups.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    into = components(stored(ends, "ends")).toDF("component", "into")
    return stored(groups.join(into, "component", "left")
                  .select("node", F.coalesce("into", "component").alias("component")), "groups")


def grouped(docs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of all nodes, those that share a band and are as similar as asked being linked.

    First each block gives the pairs that would connect its members if all estimates were
    right. Where the exact comparison rejects one and its ends stay apart, other pairs may
    still link them, as they may across the blocks of a large band: the members of such bands
    are compared exactly with those of other components. Every block gives fewer links than
    it has members, however many pairs are alike.
    """
    def sketched(members: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(members.column("sketch").to_pylist()), np.uint64).reshape(len(members), -1)

    def links(members: pa.Table, found: list[tuple[int, int]]) -> dict[str, np.ndarray]:
        ends = np.sort(members.column("node").to_numpy()[np.array(found, np.int64).reshape(-1, 2)], axis=1)
        return {"a": ends[:, 0], "b": ends[:, 1]}

    def pick(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        found = strongest(sketched(members), similarity - MARGIN)
        return pa.table({"band": pa.repeat(key[0], len(found))} | links(members, found))

    def join(members: pa.Table) -> pa.Table:
        runs = members.column("runs").combine_chunks()
        return pa.table(links(members, joining(
            members.column("component").to_numpy(), sketched(members), runs.flatten().to_numpy(),
            pc.list_value_length(runs).to_numpy().astype(np.int64), similarity)))

    shared = stored(shared_bands(nodes), "bands")
    tried = stored(dealt(nodes, shared).groupBy("band", "block").applyInArrow(pick, "band long, a long, b long"), "tried")
    pairs = stored(tried.select("a", "b").union(shared.where("n = 2").select("a", "b")).distinct(), "pairs")
    similar = stored(compare(docs, pairs).where(F.col("similarity") >= similarity).select("a", "b"), "links")
    groups = merged(nodes.select("node", F.col("node").alias("component")), similar)
    apart = (tried.join(groups.toDF("a", "x"), "a").join(groups.toDF("b", "y"), "b").where("x != y").select("band")
             .union(shared.where(F.col("n") > BLOCK).select("band")).distinct())
    members = stored(nodes.select("node", F.explode("bands").alias("band")).join(apart, "band").join(groups, "node"), "members")
    if members.isEmpty():
        return groups
    runs = stored(runs_of(docs, members), "runs")
    blocks = dealt_apart(members.join(runs.select("node", F.size("runs").alias("size")), "node"))
    found = (blocks.join(runs, "node").join(nodes.select("node", "sketch"), "node")
             .groupBy("band", "first", "second").applyInArrow(join, "a long, b long"))
    return merged(groups, stored(found.distinct(), "links"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every row's ``doc_id`` and ``class_id``, the least id of its group; its ``node`` and ``group``.

    The last two tell texts and groups apart where ids are null or repeated. Equal texts are
    always in one group, empty and null ones too. A text like no other is a group of its own. Where all ids of a group are null, so is ``class_id``.
    """
    signed = stored(bands(docs), "signatures")
    nodes = stored(signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                                              F.first("sketch").alias("sketch")), "nodes")
    least = nodes.select("node", "doc_id").join(grouped(docs, nodes, similarity), "node")
    classes = least.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    named = least.join(classes, "component").select("node", "class_id", F.col("component").alias("group"))
    return signed.select("doc_id", "node").join(named, "node").select("doc_id", "class_id", "node", "group")
