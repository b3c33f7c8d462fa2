"""Near-duplicate documents by a chosen-path set similarity join over MinHash."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.common import WORD, arrow_column, distinct, keep, map_batches, mix, \
    read, shingle_hashes, spaced_words, word_hashes
from shoal.llm.components import components

COORDINATES = 128
TREES = 12
SMALL_NODE = 50
BLOCK = 256
# So many documents that are left in large nodes are compared with each other, in larger
# blocks: fifty million comparisons of 128 bits at most, where branching on may take many steps.
FEW, FEW_BLOCK = 10_000, 1024
IDS_A_TASK = 500_000
MORE_LEVELS = 3
# Sixteenths of all nodes that branch on two tokens: on the levels that everybody takes,
# and further down.  Down there a pair at 0.8 then shares ever more nodes on average, so
# that it is lost in less than one of a hundred cases at any depth.
TWO_TOKENS, TWO_TOKENS_BELOW, BELOW = 4, 8, 3
# Of 128 one-bit MinHashes, a pair of similarity s differs in (1 - s) * 64 on average.
# At 0.8 that is 12.8 with a deviation of 3.4; more than this many are rarer than 1 in 5,000.
MAX_BITS = 26

_FACTORS, _OFFSETS = np.random.default_rng(17).integers(
    0, 2**32, (2, COORDINATES, 1), np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return distinct(shingle_hashes(word_hashes(spaced_words(text, lower=True)), words))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """For every coordinate the smallest value that its hash gives to the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 1024):
        values = low[start:start + 1024] * _FACTORS + _OFFSETS
        np.minimum(least, values.min(1), out=least)
    return least


def describe(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, minhash, b0, b1): the set's size, a 128-bit
    digest of it, and sixteen bits and one bit of its MinHash in every coordinate."""
    def function(batch: pa.RecordBatch) -> dict:
        rows = []
        for text in batch["text"].to_pylist():
            shingles = shingle_set(text, words)
            least = minhashes(shingles)
            # The lowest bits after one more scramble, so that they are balanced.
            bits = np.packbits((mix(least.astype(np.uint64)) & np.uint64(1)).astype(bool))
            # Sixteen bits tell tokens apart well enough to branch on them.
            tokens = (mix(least.astype(np.uint64)) >> np.uint64(8)).astype(np.uint16)
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                         tokens.tobytes(), *map(int, bits.view(np.int64))))
        n, key, least, b0, b1 = zip(*rows)
        return {"doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()), "set_key": key,
                "minhash": least, "b0": pa.array(b0, pa.int64()), "b1": pa.array(b1, pa.int64())}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), function,
                       "doc_id long, n_shingles long, set_key binary, minhash binary, "
                       "b0 long, b1 long")


def branch(node: np.ndarray, owner: np.ndarray, least: np.ndarray, level: int):
    """The children that every node passes its documents on to.

    A node chooses one coordinate, and sometimes a second one, by a hash of the node
    alone; a document goes to the child named by its own minwise token there.
    """
    def child(salt: int, who: np.ndarray):
        pick = mix(node[who] + np.uint64(salt))
        token = least[owner[who], (pick % np.uint64(COORDINATES)).astype(np.int64)]
        return mix(pick ^ (token.astype(np.uint64) << np.uint64(20))) + np.uint64(level), owner[who]

    every = np.arange(len(node))
    share = 0 if not level else TWO_TOKENS if level < BELOW else TWO_TOKENS_BELOW
    second = every[mix(node + np.uint64(97)) % np.uint64(16) < share]
    (first, one), (other, two) = child(1, every), child(2, second)
    return np.concatenate([first, other]), np.concatenate([one, two])


def grow(rows: DataFrame, levels: range) -> DataFrame:
    """Pass documents down the trees for ``levels``: (node, rep, home, b0, b1) at the last.

    ``rows`` hold rep, home, minhash, b0, b1 and, below the roots, the node they are at.
    """
    def function(batch: pa.RecordBatch) -> dict:
        least = np.frombuffer(b"".join(batch["minhash"].to_pylist()), np.uint16) \
            .reshape(-1, COORDINATES)
        if levels.start:
            node, owner = batch["node"].to_numpy().view(np.uint64), np.arange(len(least))
        else:
            node = np.tile(mix(np.arange(1, TREES + 1, dtype=np.uint64)), len(least))
            owner = np.repeat(np.arange(len(least)), TREES)
        for level in levels:
            node, owner = branch(node, owner, least, level)
        return {"node": pa.array(node.view(np.int64)),
                **{c: batch[c].take(pa.array(owner)) for c in ("rep", "home", "b0", "b1")}}

    return map_batches(rows, function, "node long, rep long, home long, b0 long, b1 long")


def close(left: str, right: str):
    """Whether the one-bit MinHashes of two rows are close enough to check the pair."""
    bits = [F.bit_count(F.col(f"{left}.{b}").bitwiseXOR(F.col(f"{right}.{b}")))
            for b in ("b0", "b1")]
    return bits[0] + bits[1] <= MAX_BITS


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` similar."""
    pairs = keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct(), "pairs")
    ids = pairs.select("a").union(pairs.select("b")).distinct()
    # Few files, so that Spark sees when the ids are few.
    wanted = keep(ids.coalesce(math.ceil(pairs.count() / IDS_A_TASK) or 1), "pair-ids")
    # Only texts that stand in a pair are moved; Spark broadcasts the ids when they are few.
    texts = keep(docs.select(F.col("doc_id").cast("long").alias("a"), "text")
                 .join(wanted, "a").withColumn("digest", F.xxhash64("text"))
                 .dropDuplicates(["a", "digest"]).drop("digest"), "pair-texts")

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        last, out = {}, []
        for texts in zip(left.to_pylist(), right.to_pylist()):
            # Neighbouring pairs mostly share a text.
            last = {t: last[t] if t in last else shingle_set(t, words) for t in texts}
            one, two = (last[t] for t in texts)
            both = len(np.intersect1d(one, two, assume_unique=True))
            out.append(100 * both >= percent * (len(one) + len(two) - both))
        return pa.array(out, pa.bool_())

    sides = pairs.join(texts, "a").join(texts.select(F.col("a").alias("b"), F.col("text").alias(
        "other")), "b")
    return keep(sides.where(arrow_column(docs, similar, "boolean", "text", "other"))
                .select("a", "b"), "confirmed")


def shared(one: np.ndarray, others: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many shingles a set shares with each of several sets, which stand one after
    the other in ``others``."""
    at = np.minimum(np.searchsorted(one, others), len(one) - 1)
    return np.add.reduceat((one[at] == others).astype(np.int64), np.cumsum(size) - size)


def linked_members(versus: DataFrame, members: DataFrame, texts: DataFrame, words: int,
                   percent: int) -> DataFrame:
    """Links (a, b) between documents and the components they may belong to.

    ``versus`` holds (rep, top): a document and a component to compare it with in
    full; ``members`` holds (rep, top) for the components.  Both sides are dealt
    into blocks, so that a task holds about ``BLOCK`` texts of each.  One link per
    document and block comes back, which is all a component needs.
    """
    def dealt(side: DataFrame, mine: str, other: str, sizes: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("rep"), F.col(mine))
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return side.join(sizes, "top").select("top", block.alias(mine), "rep", every.alias(other))

    parts = F.ceil(F.count("*") / BLOCK)
    sizes = versus.groupBy("top").agg(parts.alias("left")).join(
        members.groupBy("top").agg(parts.alias("right")), "top")
    columns = ["top", "left", "right", "rep", "side"]
    both = dealt(versus, "left", "right", sizes).withColumn("side", F.lit(0)).select(columns).union(
        dealt(members, "right", "left", sizes).withColumn("side", F.lit(1)).select(columns))

    def compare(table: pa.Table) -> pa.Table:
        sides: list[list] = [[], []]
        for side, rep, text in zip(*(table[c].to_pylist() for c in ("side", "rep", "text"))):
            sides[side].append((rep, shingle_set(text, words)))
        found = {}
        if all(sides):
            size = np.array([len(x) for _, x in sides[0]])
            whole = np.concatenate([x for _, x in sides[0]])
            for rep, y in sides[1]:
                both = shared(y, whole, size)
                for k in np.flatnonzero(100 * both >= percent * (size + len(y) - both)):
                    found.setdefault(sides[0][k][0], rep)
        return pa.table({"a": pa.array(found.keys(), pa.int64()),
                         "b": pa.array(found.values(), pa.int64())})

    rows = both.join(texts.select(F.col("doc_id").alias("rep"), "text"), "rep")
    return keep(rows.groupBy("top", "left", "right").applyInArrow(compare, "a long, b long"),
                "linked")


def linked_rest(rest: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the similar ones of a few documents into their components.

    ``rest`` holds (rep, home, b0, b1).  Every two documents of different components
    whose one-bit MinHashes are close are compared in full.  The documents are dealt into
    blocks, and a task holds the texts of two.
    """
    blocks = math.ceil(rest.count() / FEW_BLOCK) or 1
    mine = F.pmod(F.xxhash64("rep"), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(rest, "rep") \
        .withColumn("digest", F.xxhash64("text")).dropDuplicates(["rep", "b0", "b1", "digest"])
    rows = texts.withColumn("block", mine).withColumn("other", other).withColumns({
        "left": F.least("block", "other"), "right": F.greatest("block", "other")})

    def compare(table: pa.Table) -> pa.Table:
        rep, home, block, left, right = (table[c].to_numpy().copy() for c in (
            "rep", "home", "block", "left", "right"))
        b0, b1 = (table[c].to_numpy().view(np.uint64) for c in ("b0", "b1"))
        sets = [shingle_set(text, words) for text in table["text"].to_pylist()]
        size, found = np.array([len(x) for x in sets]), []
        for k in np.flatnonzero(block == right):
            bits = np.bitwise_count(b0 ^ b0[k]) + np.bitwise_count(b1 ^ b1[k])
            near = np.flatnonzero((bits <= MAX_BITS) & (block == left) & (home != home[k]))
            if len(near):
                both = shared(sets[k], np.concatenate([sets[i] for i in near]), size[near])
                for i in near[100 * both >= percent * (size[near] + size[k] - both)]:
                    if home[i] != home[k]:
                        found.append((rep[i], rep[k]))
                        home[home == home[i]] = home[k]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return keep(rows.groupBy("left", "right").applyInArrow(compare, "a long, b long"), "linked")


def at_home(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add the component that each ``rep`` belongs to as far as ``links`` tell."""
    joined = components(links).select(F.col("id").alias("rep"), "component")
    return rows.join(joined, "rep", "left").withColumn("home", F.coalesce("component", "rep")).drop("component")


def similar_sets(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all sets of ``percent`` similarity into their components.

    ``sets`` holds one row per distinct set.  Documents branch down ``TREES``
    independent trees.  The first levels can't have small nodes, so counting
    starts where unrelated documents have mostly parted.  In a small node all
    pairs are compared.  In a large one everybody is compared with a pivot.
    Where that joins half of the node or more into one component, the others are
    compared with that whole component and then go on among themselves; other
    large nodes branch on, ``MORE_LEVELS`` at a time.  Once only ``FEW`` documents
    are left in large nodes, these are compared with each other.
    """
    sets = sets.select(F.col("doc_id").alias("rep"), "minhash", "b0", "b1")
    depth = max(2, math.ceil(math.log10(max(10, sets.count())) * 0.6))
    rows, links = grow(sets.withColumn("home", F.col("rep")), range(depth)), None
    while True:
        rows = keep(rows, "nodes")
        # Most nodes hold one document, so only their sizes are counted for all.
        nodes = rows.groupBy("node").agg(F.count("*").alias("n"))
        rows = keep(rows.join(nodes.where("n > 1"), "node"), "shared")
        small, large = rows.where(F.col("n") <= SMALL_NODE), rows.where(F.col("n") > SMALL_NODE)
        pairs = small.alias("x").join(small.alias("y"), (F.col("x.node") == F.col("y.node")) & (
            F.col("x.rep") < F.col("y.rep")) & (F.col("x.home") != F.col("y.home"))
            & close("x", "y")).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
        # Four draws per level, so that a document meets few different pivots.
        draw = F.xxhash64("rep", F.pmod("node", F.lit(4)), F.lit(depth)).alias("draw")
        pivots = large.groupBy("node").agg(F.min(F.struct(draw, "rep", "home", "b0", "b1")).alias("pivot"))
        stars = large.join(pivots, "node").alias("x").where(
            (F.col("home") != F.col("pivot.home")) & close("x", "pivot")) \
            .select(F.col("pivot.rep").alias("a"), F.col("rep").alias("b"))
        found = confirmed(pairs.union(stars), docs, words, percent)
        links = found if links is None else keep(links.union(found), "links")
        if large.isEmpty():
            return links
        rest = keep(at_home(large.select("node", "n", "rep", "b0", "b1"), links), "large")
        homes = rest.groupBy("node", "home").agg(F.count("*").alias("c"))
        tops = homes.groupBy("node").agg(F.max(F.struct("c", F.col("home").alias("top"))).alias("m"))
        rest = keep(rest.join(tops.select("node", "m.*"), "node").where("c < n"), "large")
        few = keep(rest.select("rep", "home", "b0", "b1").distinct(), "rest")
        if few.count() <= FEW:
            return links.union(linked_rest(few, docs, words, percent))
        left = few.select("rep").distinct()
        sets = keep(sets.join(left, "rep", "left_semi"), "sets")
        docs = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
            left.withColumnRenamed("rep", "doc_id"), "doc_id", "left_semi"), "texts")
        ruled = rest.where("2 * c >= n")
        versus = keep(ruled.where("home != top").select("rep", "top").distinct(), "versus")
        members = ruled.where("home = top").select("rep", "top").distinct()
        links = links.union(linked_members(versus, members, docs, words, percent))
        further = rest.where("2 * c < n").select("node", "rep", "home").join(sets, "rep")
        rows = ruled.where("home != top").select("node", "rep", "home", "b0", "b1").union(
            grow(further, range(depth, depth + MORE_LEVELS)))
        depth += MORE_LEVELS


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` similar (Jaccard).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, itself included) and kept (whether that is the document).

    Words are split at ASCII white space with A-Z folded.  A text with fewer
    words than a shingle is one shingle; a text without words, or null, has none
    and is linked with nothing.  Documents with equal sets are one class, joined
    through its smallest doc_id, so large groups of copies cost one comparison.
    Rows that repeat a doc_id count as one document and each gets a result row;
    rows without a doc_id are reported alone, with a null component.
    """
    described = keep(describe(docs, words), "shingle-sets")
    usable = described.where("doc_id is not null and n_shingles > 0")
    # The class takes its MinHash from any member: equal sets have equal ones.
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    members = keep(usable.select("doc_id", "set_key").distinct().join(classes, "set_key")
                   .select("doc_id", "rep"), "members")
    heads = members.where("doc_id = rep").select("doc_id").distinct()
    sets = usable.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id", "set_key"])
    # A repeated doc_id may have a text without words, which is compared with nothing.
    worded = docs.where(F.col("text").rlike(WORD))
    links = similar_sets(worded, keep(sets, "sets"), words, percent)
    # A repeated doc_id with several texts ties their classes together.
    twice = members.where("doc_id != rep").join(heads, "doc_id", "left_semi") \
        .select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    joined = components(links.union(twice)).withColumnRenamed("id", "rep")
    home = keep(members.join(joined, "rep", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "rep")).alias("component_id")), "homes")
    return (described.select("doc_id", "n_shingles").join(home, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, in one row.

    The rows that go are looked up, as they are fewer than those that stay.
    """
    groups = keep(near_duplicates(docs, words, percent).where("doc_id is not null"), "groups")
    dropped = keep(groups.where("not kept").select("doc_id").distinct(), "dropped")
    twice = keep(groups.where("kept").groupBy("doc_id").count().where("count > 1")
                 .select("doc_id"), "repeated")
    left = docs.join(dropped, "doc_id", "left_anti")
    once = left.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(twice, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their distinct word pairs and
    keep the first of every group."""
    return near_duplicates(read(spark, folder, "documents"), words=2)
