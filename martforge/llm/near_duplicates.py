"""Groups of near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Each of several independent trees puts a
document into the node named by one of its minwise tokens. Small nodes are
compared exhaustively; large nodes branch by further tokens that the node
chooses. Similar sets keep agreeing on tokens, so they meet in a small node of
some tree, while others part.

Only groups are asked for, so pairs inside a known group need no comparison.
That keeps thousands of copies cheap: sets that are equal count once, every
member of a node is first compared with one hub of the node, and from then on
a node whose members are all in one group is finished.

Every link is confirmed on the full sets. Sketches only rule out pairs that
are far below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import BETWEEN_SPACES, blocks, mix, read_words, text_bytes
from martforge.operators.graph import connected_components
from martforge.session import materialize

TOKENS = 64
SHINGLE_WORDS = 5
#: At similarity 0.75 a pair misses this many equal sketch tokens of 64 with
#: a chance of about 3 in a million.
LEAST_EQUAL_TOKENS = 34
#: Members of contested nodes are compared by longer sketches, too: 1,024 tokens
#: of 4 bits, of which a pair at 0.75 misses this many with a like chance.
LONG_TOKENS = 1024
LEAST_EQUAL_LONG_TOKENS = 723
_LONG_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, LONG_TOKENS), dtype=np.uint64) | np.uint64(1)
#: How many of a byte's two 4-bit halves are zero.
_ZERO_HALVES = np.array([(b >> 4 == 0) + (b & 15 == 0) for b in range(256)], np.uint8)
_SEEDS = np.random.default_rng(6).integers(1, 2**63, (2, TOKENS), dtype=np.uint64) | np.uint64(1)
_SKETCH = [f"sketch{i}" for i in range(4)]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words_each: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle fingerprints, sorted. A text with fewer
    words has its whole sequence as one shingle; without words it has none."""
    words = read_words(data, offsets, BETWEEN_SPACES)
    windows, _ = words.windows(words_each)
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= words_each:
            sets.append(np.unique(windows[first : last - words_each + 1]))
        elif last > first:
            whole = type(words)(words.hashes[first:last], np.array([0, last - first]))
            sets.append(whole.windows(last - first)[0] ^ np.uint64(last - first))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in blocks(offsets):
            sets = shingle_sets(data, offsets[first : last + 1])
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            keys, mins = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), TOKENS), np.uint64)
            if len(full):
                items, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                keys[0][full] = np.add.reduceat(mix(items + np.uint64(1)), starts)
                keys[1][full] = np.add.reduceat(mix(items + np.uint64(2)), starts)
                for k in range(TOKENS):
                    mins[full, k] = np.minimum.reduceat((items ^ _SEEDS[0, k]) * _SEEDS[1, k], starts)
            mins = mix(mins)
            nibbles = (mins >> np.uint64(60)).reshape(len(sets), 4, 16) << np.arange(0, 64, 4, dtype=np.uint64)
            tokens = (mins & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(sizes, pa.int64()), *map(pa.array, keys.view(np.int64)),
                 *(pa.array(x) for x in np.bitwise_or.reduce(nibbles, axis=2).view(np.int64).T.copy()),
                 pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, TOKENS, dtype=np.int32), pa.array(tokens.ravel()))],
                names=["doc_id", "n_shingles", "key0", "key1", *_SKETCH, "tokens"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in blocks(offsets):
            sets = shingle_sets(data, offsets[first : last + 1])
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            items = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(ends, items)], names=["doc_id", "items"])


def _long_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in blocks(offsets):
            sets = shingle_sets(data, offsets[first : last + 1])
            items, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
            halves = np.zeros((len(sets), LONG_TOKENS), np.uint8)
            for k in range(LONG_TOKENS):
                halves[:, k] = mix(np.minimum.reduceat((items ^ _LONG_SEEDS[0, k]) * _LONG_SEEDS[1, k], starts)) >> np.uint64(60)
            sketches = halves[:, ::2] << 4 | halves[:, 1::2]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array([row.tobytes() for row in sketches], pa.binary()),
                 pa.array([own.tobytes() for own in sets], pa.binary())], names=["rep", "sketch", "items"])


def _linked(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the full sets ``others`` reach the similarity to ``own``."""
    items, sizes = np.concatenate(others), np.array(list(map(len, others)))
    at = np.searchsorted(own, items)
    common = np.add.reduceat((own[np.minimum(at, len(own) - 1)] == items).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(own) + sizes - common)


def _members_alike(batches: Iterator[pa.RecordBatch], least_equal: int) -> Iterator[pa.RecordBatch]:
    """Who has a similar sketch to a member of another group in some node."""
    found: set[int] = set()
    for rep, others, _, _ in _comparisons(batches, least_equal):
        found.update(others.tolist(), [rep])
        if len(found) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["doc_id"])
            found = set()
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["doc_id"])


def _links(batches: Iterator[pa.RecordBatch], least_equal: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between groups, confirmed on full sets: in each node, those that
    connect members which no link before does."""
    node, parents = None, {}

    def root(member: int) -> int:
        while (parent := parents.get(member, member)) != member:
            member = parent
        return member

    for rep, others, (now, own), sets in _comparisons(batches, least_equal):
        if now != node:
            node, parents = now, {}
        found = []
        for at in range(0, len(others), 256):
            for other in others[at : at + 256][_linked(own, sets[at : at + 256], percent)].tolist():
                ends = sorted((root(rep), root(other)))
                if ends[0] != ends[1]:
                    parents[ends[1]] = ends[0]
                    found.append((rep, other))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])


def _comparisons(batches: Iterator[pa.RecordBatch], least_equal: int) -> Iterator[tuple]:
    """Compare the held members of each node with one another and with the rest,
    which follow them and are streamed: a held member, those of other groups with
    a similar sketch, the node and the member's full set, and their full sets."""
    node, held = None, []
    for batch in batches:
        if not len(batch):
            continue
        nodes, reps, groups, holds = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        sketches = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(len(batch), -1)
        sets = [np.frombuffer(s, np.uint64) for s in batch.column(5).to_pylist()] if batch.num_columns > 5 else [None] * len(batch)
        edges = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist(), len(nodes)]
        for first, last in zip(edges, edges[1:]):
            if nodes[first] != node:
                node, held = nodes[first], []
            held += [(int(reps[at]), groups[at], sketches[at].copy(), sets[at]) for at in range(first, last) if holds[at]]
            own = slice(first, last)
            for rep, group, sketch, items in held:
                apart = np.flatnonzero((groups[own] != group) & (~holds[own] | (reps[own] > rep))) + first
                alike = apart[_ZERO_HALVES[sketches[apart] ^ sketch].sum(axis=1, dtype=np.int64) >= least_equal]
                if len(alike):
                    yield rep, reps[alike], (node, items), [sets[at] for at in alike]


def _equal_tokens(a: str, b: str) -> Column:
    """How many of the 4-bit tokens in two sketches are equal."""
    parts = []
    for name in _SKETCH:
        differs = f"({a}.{name} ^ {b}.{name})"
        pairs = f"({differs} | shiftrightunsigned({differs}, 1))"
        parts.append(f"bit_count(({pairs} | shiftrightunsigned({pairs}, 2)) & 1229782938247303441L)")
    return F.expr(f"{TOKENS} - ({' + '.join(parts)})")


def _without_most_others(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted documents and a few others, found without moving a text: the
    ids are marked in a bitmap of at most 8 MB, which is sent to all tasks."""
    slot = f"pmod(xxhash64(doc_id), {1 << 26})"
    marks = (wanted.groupBy(F.expr(f"{slot} div 32768").alias("_part"))
             .agg(F.bitmap_construct_agg(F.expr(f"{slot} % 32768")).alias("_marks")))
    byte = f"cast(conv(hex(substring(_marks, cast({slot} % 32768 div 8 as int) + 1, 1)), 16, 10) as int)"
    return (docs.join(F.broadcast(marks), F.expr(f"{slot} div 32768") == F.col("_part"))
            .where(f"bit_get({byte}, cast({slot} % 8 as int)) = 1").select("doc_id", "text"))


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    pairs = materialize(pairs, "pairs")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    sets = materialize(_without_most_others(docs, wanted).join(wanted, "doc_id", "left_semi")
                       .mapInArrow(_full_sets, "doc_id long, items array<long>"), "sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("a_items")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("b_items")), "b"))
    common = F.size(F.array_intersect("a_items", "b_items"))
    return materialize(both.select("a", "b", common.alias("common"), (F.size("a_items") + F.size("b_items")).alias("total"))
                       .where(F.col("common") * 100 >= percent * (F.col("total") - F.col("common"))).select("a", "b"), "links")


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row's group so far: that of its representative, or itself."""
    return (rows.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
            .withColumn("group", F.coalesce("component", "rep")).drop("component"))


def near_duplicate_groups(docs: DataFrame, percent: int = 75, trees: int = 20, small_node: int = 1024,
                          levels: int = 12) -> DataFrame:
    """Group documents linked by ``100 * intersection >= percent * union`` of
    their distinct 5-word shingles.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. Returns
    one row per document: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included) and kept (whether it is that one).
    NULL and empty texts, and texts without words, have no shingles and link
    with nothing. An empty table gives an empty result.

    Documents outside a node's largest group are compared with the whole node if
    that takes at most ``small_node ** 2`` comparisons, or if they are at most
    ``small_node / 32``. Other nodes branch, up to ``levels`` times; what is left
    then is compared in blocks. Tasks compare sketches, then full sets, and
    put out only links that join what was apart.

    A link can be missed in three ways. A pair at the threshold shares none of the
    ``trees`` first nodes with a chance of 0.25 ** trees, and its sketches rule it
    out with a chance of about 3 in a million. Where it only shares nodes that
    branch, it can part in all of them. That happens inside families
    of well over ``small_node`` documents that lie just under the threshold to
    each other. The aim is to find 99% of the isolated links there: in a
    simulation of families that are 0.65 to 0.73 alike, at most 0.4% of the pairs
    at 0.76 were missed among 3,000 documents and 0.9% among 12,000. Larger
    families miss more. ``percent`` must be 75 or more for these rates."""
    if percent < 75:
        raise ValueError("the sketches are made for a similarity of 75 percent or more")
    docs = docs.select("doc_id", "text")
    schema = f"doc_id long, n_shingles long, key0 long, key1 long, {', '.join(f'{s} long' for s in _SKETCH)}, tokens array<int>"
    signed = materialize(docs.mapInArrow(_signatures, schema), "signatures")

    keys = ["n_shingles", "key0", "key1"]
    firsts = signed.where("n_shingles > 0").groupBy(keys).agg(F.min("doc_id").alias("rep"))
    reps = materialize(signed.join(firsts.select("rep"), signed.doc_id == F.col("rep")).select("rep", *_SKETCH, "tokens"), "sets")
    nodes = (reps.select("rep", *_SKETCH, F.posexplode(F.slice("tokens", 1, trees)))
             .select(F.xxhash64("pos", "col").alias("node"), "rep", *_SKETCH))

    hubs = (nodes.groupBy("node").agg(F.min(F.struct("rep", *_SKETCH)).alias("hub"), F.max("rep").alias("last"))
            .where("hub.rep < last").select("node", "hub.*"))
    near = (nodes.alias("x").join(hubs.alias("y"), (F.col("x.node") == F.col("y.node")) & (F.col("x.rep") > F.col("y.rep"))
                                  & (_equal_tokens("x", "y") >= LEAST_EQUAL_TOKENS))
            .select(F.col("y.rep").alias("a"), F.col("x.rep").alias("b")).distinct())
    links = _confirmed(near, docs, percent)
    groups = connected_components(links, "a", "b")

    more = _links_in_nodes(nodes.select("node", "rep"), reps, docs, groups, percent, trees, small_node, levels)
    groups = connected_components(links.union(more), "a", "b")

    members = signed.select("doc_id", *keys).join(firsts, keys, "left").withColumn("rep", F.coalesce("rep", "doc_id"))
    return _with_groups(members, groups).select(
        "doc_id", "n_shingles", F.col("group").alias("component_id"), (F.col("group") == F.col("doc_id")).alias("kept"))


def _links_in_nodes(nodes: DataFrame, reps: DataFrame, docs: DataFrame, groups: DataFrame, percent: int, trees: int, small_node: int,
                    levels: int) -> DataFrame:
    """Links that join different groups, between sets that meet in a small node.
    Nodes within one group are dropped, large ones branch."""
    small, rows = None, _with_groups(nodes, groups)
    for level in range(levels + 1):
        sizes = (rows.groupBy("node", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("node")
                 .agg(F.max_by("group", "n").alias("main"), F.sum("n").alias("size"), (F.sum("n") - F.max("n")).alias("others"))
                 .where("others > 0").withColumn("is_small", F.expr(f"others * least(size, {32 * small_node}) <= {small_node ** 2}")).drop("size"))
        live = materialize(rows.join(sizes, "node"), "nodes")
        large = live.where("not is_small")
        last = level == levels or large.isEmpty()
        part = (live if last else live.where("is_small")).select("node", "rep", "group", "main", "others")
        small = part if small is None else small.union(part)
        if last:
            break
        # A node chooses 4/3 tokens on average, so that a pair at similarity 3/4
        # stays together in one child on average, however deep the node is.
        second = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(3)) == 0
        choice = lambda n: F.pmod(F.xxhash64("node", F.lit(n)), F.lit(TOKENS - trees)).cast("int") + trees + 1
        chosen = F.explode(F.array_distinct(F.when(second, F.array(choice(0), choice(1))).otherwise(F.array(choice(0)))))
        rows = (large.select("node", "rep", "group", chosen.alias("chosen")).join(reps.select("rep", "tokens"), "rep")
                .select(F.xxhash64("node", "chosen", F.element_at("tokens", F.col("chosen"))).alias("node"), "rep", "group"))

    # A task holds the members outside the main group. Where even the last level
    # leaves too many, each of several blocks holds a share and sees all members.
    count = f"(1 + (others - 1) div {max(small_node, 32)})"
    members = small.selectExpr("*", f"explode(sequence(0L, {count} - 1)) AS block").select(
        F.xxhash64("node", "block").alias("node"), "rep", "group",
        F.expr(f"group <> main AND pmod(xxhash64(rep), {count}) = block").alias("held"))

    def together(sketches: DataFrame) -> DataFrame:
        columns = ["node", "rep", "group", "held", *sketches.drop("rep").columns]
        return members.join(sketches, "rep").select(columns).repartition("node").sortWithinPartitions("node", F.desc("held"), "rep")

    short = reps.select("rep", F.unhex(F.concat(*[F.lpad(F.hex(s), 16, "0") for s in _SKETCH])).alias("sketch"))
    wanted = together(short).mapInArrow(partial(_members_alike, least_equal=LEAST_EQUAL_TOKENS), "doc_id long").distinct()
    wanted = materialize(wanted, "wanted")
    texts = _without_most_others(docs, wanted).join(wanted, "doc_id", "left_semi")
    full = materialize(texts.mapInArrow(_long_sketches, "rep long, sketch binary, items binary"), "sketches")
    found = partial(_links, least_equal=LEAST_EQUAL_LONG_TOKENS, percent=percent)
    return materialize(together(full).mapInArrow(found, "a long, b long"), "links")
