"""Near-duplicate documents by a similarity join on word n-gram sets.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold; documents reachable through links form one component.
The join is exact and runs in three steps:

1. *Lonely documents go early.*  A document with too many n-grams that no other
   set holds cannot link.  One grouped aggregate over a fixed fraction of the
   n-gram space (the same for every document) proves that for most, and one
   over the whole sets of the rest for more.
2. *Blocks.*  The n-grams of a large set are dealt into buckets by their hash.
   Linked sets must have some bucket in common, so connected components over
   buckets give blocks that no link leaves.  Small sets meet by their rarest
   n-grams instead.
3. *Prefix trees.*  A block is dealt into shards of bounded size.  Each shard's
   sets are stored in a trie, frequent n-grams first, and all probing sets walk
   it together: overlaps counted on a path serve every set below it, and a
   subtree is left once the n-grams that remain cannot reach the threshold.
   A second pass compares what is still apart in a block with all its shards.

Equal sets are joined once, through one representative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import FEATURE_BYTES, LOWER, RollingHash, documents, find_words, lists_of, mix, text_slices
from sluice.operators.graph import connected_components
from sluice.operators.joins import broadcast_if_small
from sluice.session import checkpoint_root, tidy_phases
from sluice.sources.tables import read_table

NGRAM = 5
THRESHOLD = Fraction(4, 5)
# Share of the n-gram space in which lonely documents are looked for.  It must
# exceed 1 - threshold; more finds more of them and shuffles more.
PROBE_SHARE = 0.3
# Sets and n-grams that one trie holds, so that a task's memory is bounded.
SHARD_SETS = 256
SHARD_NGRAMS = 100_000
PIVOTS = 8
# From this size on, and for thresholds from this one on, sets meet by buckets of
# n-grams: enough buckets then hold something, but for odds like those of equal hashes.
LARGE_SET = 160
BUCKET_THRESHOLD = Fraction(4, 5)
# N-grams that are dealt into buckets at once.
SIGNED_NGRAMS = 1 << 19


def ngram_sets(batch_texts, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, one text after another, and their number per text.

    A text with fewer than ``n`` words has its whole word sequence as its only element; one without words has none.
    """
    words = find_words(batch_texts)
    hashes = mix(RollingHash(LOWER[batch_texts.data])(words.start, words.end) + (words.end - words.start).astype(np.uint64))
    size = np.minimum(words.counts, n)
    n_grams = np.where(words.counts > 0, words.counts - size + 1, 0)
    text = np.repeat(np.arange(len(batch_texts)), n_grams)
    first = np.arange(len(text)) + np.repeat(np.cumsum(words.counts - n_grams) - (words.counts - n_grams), n_grams)
    grams = size[text].astype(np.uint64)
    for k in range(n):
        within = k < size[text]
        following = hashes[np.minimum(first + k, max(len(hashes) - 1, 0))] if len(first) else grams
        grams = np.where(within, mix(grams * np.uint64(0x100000001B3) + following), grams)
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.bincount(text[new], minlength=len(batch_texts))


def _set_keys(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit fingerprints of each set."""
    ends = np.cumsum(counts)
    keys = []
    for salt in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(salt)), dtype=np.uint64)])
        keys.append(mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64))
    return keys[0], keys[1]


def _sketches(docs: DataFrame, n: int, share: float | None) -> DataFrame:
    """Per document its set's size and fingerprints; with ``share``, also the n-grams in that part of the hash space."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, limit=FEATURE_BYTES):
            grams, counts = ngram_sets(texts, n)
            key, key2 = _set_keys(grams, counts)
            columns = {"doc_id": rows.column("doc_id"), "n_shingles": pa.array(counts.astype(np.int64)),
                       "key": pa.array(key), "key2": pa.array(key2)}
            if share is not None:
                probe = grams < np.uint64(min(share * 2.0**64, 2**64 - 1025))
                text = np.repeat(np.arange(len(texts)), counts)
                columns["grams"] = lists_of(grams[probe].view(np.int64), np.bincount(text[probe], minlength=len(texts)))
            yield pa.RecordBatch.from_pydict(columns)
    kind = "doc_id long, n_shingles long, key long, key2 long"
    return docs.mapInArrow(sketch, kind + (", grams array<long>" if share is not None else ""))


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """``id, grams``: each document's whole set under its first fingerprint."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, limit=FEATURE_BYTES):
            grams, counts = ngram_sets(texts, n)
            yield pa.RecordBatch.from_pydict({"id": pa.array(_set_keys(grams, counts)[0]), "grams": lists_of(grams.view(np.int64), counts)})
    return docs.mapInArrow(full, "id long, grams array<long>")


@dataclass
class _Node:
    """A trie node: the path's n-grams since its parent, the sets that end here, and the span of full set sizes below."""

    depth: int
    edge: np.ndarray
    ends: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)
    low: int = 0
    most: int = 0


class PrefixTree:
    """Sets of n-gram ranks in one global order, sharing their common beginnings.

    ``paths`` are sorted rank arrays; ``sizes`` the full sizes of the sets, which
    may exceed the path by n-grams that no other set holds.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray):
        order = sorted(range(len(paths)), key=lambda i: paths[i].tolist())
        self.root = _Node(0, np.zeros(0, np.int64))
        branch = [self.root]
        previous = np.zeros(0, np.int64)
        for i in order:
            path = paths[i]
            both = min(len(path), len(previous))
            differ = np.flatnonzero(path[:both] != previous[:both])
            shared = int(differ[0]) if len(differ) else both
            last = None
            while branch[-1].depth > shared:
                last = branch.pop()
            if branch[-1].depth < shared:
                # The last child is split where the new path leaves it.
                middle = _Node(shared, last.edge[:shared - branch[-1].depth], children=[last])
                last.edge = last.edge[shared - branch[-1].depth:]
                branch[-1].children[-1] = middle
                branch.append(middle)
            if len(path) > shared:
                leaf = _Node(len(path), path[shared:])
                branch[-1].children.append(leaf)
                branch.append(leaf)
            branch[-1].ends.append(i)
            previous = path
        nodes = [self.root]
        for node in nodes:
            nodes.extend(node.children)
        for node in reversed(nodes):
            node.low = min([*(int(sizes[i]) for i in node.ends), *(c.low for c in node.children)], default=0)
            node.most = max([node.depth, *(c.most for c in node.children)])
        self._sizes = sizes

    def matches(self, holds: np.ndarray, probe_sizes: np.ndarray, threshold: Fraction) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each stored set with the probes whose similarity to it reaches ``threshold``.

        ``holds[rank, probe]`` says which probe holds which n-gram.
        """
        above, below = threshold.numerator, threshold.numerator + threshold.denominator
        remaining = np.cumsum(holds, axis=0, dtype=np.int32)
        np.subtract(holds.sum(axis=0, dtype=np.int32), remaining, out=remaining)
        stack = [(self.root, np.zeros(len(probe_sizes), np.int64))]
        while stack:
            node, overlap = stack.pop()
            if len(node.edge):
                overlap = overlap + holds[node.edge].sum(axis=0, dtype=np.int64)
                left = np.minimum(remaining[node.edge[-1]], node.most - node.depth)
                if not (below * (overlap + left) >= above * (probe_sizes + node.low)).any():
                    continue
            for i in node.ends:
                found = np.flatnonzero(below * overlap >= above * (probe_sizes + self._sizes[i]))
                if len(found):
                    yield i, found
            stack.extend((child, overlap) for child in node.children)


def link_sets(stored: list[np.ndarray], probes: list[np.ndarray] | None = None,
              threshold: Fraction = THRESHOLD) -> list[tuple[int, int]]:
    """Links between stored sets and probes (or among the stored sets) that a spanning forest needs.

    Returns (stored number, probe number).  Links that would close a circle are left out.
    """
    everyone = stored if probes is None else [*stored, *probes]
    shift = 0 if probes is None else len(stored)
    tokens, inverse, frequency = np.unique(np.concatenate([np.zeros(0, np.int64), *everyone]), return_inverse=True, return_counts=True)
    order = np.argsort(-frequency, kind="stable")
    kept = int((frequency > 1).sum())
    rank = np.empty(len(tokens), np.int64)
    rank[order] = np.arange(len(tokens))
    cuts = np.cumsum([len(s) for s in everyone])[:-1]
    paths = [np.sort(p[p < kept]) for p in np.split(rank[inverse], cuts)]
    sizes = np.array([len(s) for s in everyone], np.int64)
    holds = np.zeros((kept, len(everyone) - shift), dtype=np.uint8)
    for i, path in enumerate(paths[shift:]):
        holds[path, i] = 1
    parent = list(range(len(everyone)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i, found in PrefixTree(paths[:len(stored)], sizes).matches(holds, sizes[shift:], threshold):
        for j in found.tolist():
            a, b = root(i), root(j + shift)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, j))
    return links


def _sociable(sets: DataFrame, grams: DataFrame, threshold: Fraction) -> DataFrame:
    """The rows of ``sets`` (``id, size``) that may link, judged by any fixed part of the n-gram space.

    A set that links has at most ``(1 - threshold) * size`` n-grams that its
    partner lacks, so one with more that no other set holds at all is alone.
    """
    own = (grams.groupBy("gram").agg(F.min("id").alias("id"), F.max("id").alias("other")).where("id = other")
           .groupBy("id").agg(F.count(F.lit(1)).alias("own")))
    spare = threshold.denominator - threshold.numerator
    return sets.join(own, "id", "left").where(F.coalesce("own", F.lit(0)) * threshold.denominator <= F.col("size") * spare)


def _join_shards(rows: DataFrame, keys: list[str], threshold: Fraction) -> DataFrame:
    """Links within each group of ``keys``: among its stored sets, or between them and its probes if it has any."""
    numerator, denominator = threshold.numerator, threshold.denominator

    def join(group: pd.DataFrame) -> pd.DataFrame:
        stored, probes = group[~group.probe], group[group.probe]
        links = link_sets([np.asarray(g) for g in stored.grams], [np.asarray(g) for g in probes.grams] if len(probes) else None,
                          Fraction(numerator, denominator))
        other = probes if len(probes) else stored
        return pd.DataFrame({"u": stored.id.to_numpy()[[a for a, _ in links]] if links else np.zeros(0, np.int64),
                             "v": other.id.to_numpy()[[b for _, b in links]] if links else np.zeros(0, np.int64)})
    return rows.groupBy(*keys).applyInPandas(join, "u long, v long")


def bucket_signatures(grams: np.ndarray, counts: np.ndarray, threshold: Fraction = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets, one of which any two large linked sets have in common, and the number of each one's set.

    A set is dealt into half as many buckets as it has n-grams, or more.  Linked sets differ in
    ``(1 - threshold) / threshold`` of their n-grams at most, so further buckets are alike in both.  Each set
    keeps as many as it takes to share one, fullest first: unrelated sets often share an n-gram by chance, but
    hardly ever a whole bucket with several.
    """
    def level(size: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64) - 1
    # The smaller of two linked sets says how many buckets both are dealt into.
    own, lowest = level(counts), level(-(-counts * threshold.numerator // threshold.denominator))
    owner = np.repeat(np.arange(len(counts)), counts)
    spread, weight = mix(grams ^ np.uint64(3)), mix(grams ^ np.uint64(4))
    signatures, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for down in range(int((own - lowest).max(initial=0)) + 1):
        cells = np.flatnonzero((own - down >= lowest)[owner])
        if not len(cells):
            continue
        depth = (own - down)[owner[cells]].astype(np.uint64)
        bucket = spread[cells] & ((np.uint64(1) << depth) - np.uint64(1))
        order = np.lexsort((bucket, owner[cells]))
        cells, bucket, depth = cells[order], bucket[order], depth[order]
        first = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (owner[cells][1:] != owner[cells][:-1])]))
        held = np.diff(np.append(first, len(cells)))
        signature = mix(np.add.reduceat(weight[cells], first) + depth[first])
        of = owner[cells[first]]
        order = np.lexsort((signature, -held, of))
        place = np.arange(len(of)) - np.searchsorted(of, of)
        kept = place <= counts[of] * (threshold.denominator - threshold.numerator) // threshold.numerator
        signatures.append(signature[order][kept])
        owners.append(of[kept])
    return np.concatenate(signatures), np.concatenate(owners)


def _signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """``id, gram``: the bucket signatures of each set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column("grams").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            part = ends // SIGNED_NGRAMS
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(part)) + 1):
                some = batch.slice(rows[0], len(rows)) if len(rows) else batch
                lists = some.column("grams")
                found, owner = bucket_signatures(lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy().astype(np.int64), threshold)
                yield pa.RecordBatch.from_pydict({"id": some.column("id").take(pa.array(owner)), "gram": pa.array(found.view(np.int64))})
    return sets.select("id", "grams").mapInArrow(sign, "id long, gram long")


def _rare_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """``u, v``: sets and the first that holds one of their rarest n-grams.

    Linked sets share an n-gram within their first ``floor((1 - threshold) * size) + 1`` in any global order.
    """
    tokens = sets.select("id", F.explode("grams").alias("gram"))
    spread = tokens.groupBy("gram").agg(F.count(F.lit(1)).alias("df"), F.min("id").alias("first")).where("df > 1")
    allowed = F.floor(F.col("size") * F.lit(threshold.denominator - threshold.numerator) / F.lit(threshold.denominator) + F.lit(1e-9))
    shared = (tokens.join(spread, "gram").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("df", "gram", "first"))).alias("shared"))
              .join(sets.select("id", F.size("grams").alias("size")), "id")
              .withColumn("take", (allowed + 1 - F.col("size") + F.size("shared")).cast("int")).where("take > 0"))
    return (shared.select("id", F.explode(F.slice("shared", F.lit(1), F.col("take"))).alias("s"))
            .select(F.col("id").alias("u"), F.col("s.first").alias("v")))


def _blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """id, block: no link leaves a block."""
    size = F.size("grams")
    if threshold < BUCKET_THRESHOLD:
        edges = _rare_edges(sets, threshold)
    else:
        # Sets near the limit go both ways, as a linked set may lie beyond it.
        signed = _signatures(sets.where(size >= math.floor(LARGE_SET * threshold)), threshold)
        shared = signed.groupBy("gram").agg(F.min("id").alias("v"), F.max("id").alias("last")).where("v < last")
        edges = (signed.join(shared, "gram").select(F.col("id").alias("u"), "v")
                 .unionByName(_rare_edges(sets.where(size < LARGE_SET), threshold)))
    return connected_components(edges.distinct()).select(F.col("node").alias("id"), F.col("component").alias("block"))


def _links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """A spanning forest of all links between the given different sets."""
    blocks = _blocks(sets, threshold)
    placed = sets.join(blocks, "id").withColumn("size", F.size("grams"))
    smallest = [F.min(F.struct(F.xxhash64("id", F.lit(k)), "id"))["id"] for k in range(PIVOTS)]
    shape = (placed.groupBy("block").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("total"), F.array(*smallest).alias("pivots"))
             .where("members > 1")
             .withColumn("shards", F.greatest(F.ceil(F.col("members") / SHARD_SETS), F.ceil(F.col("total") / SHARD_NGRAMS)).cast("int")))
    placed = (placed.join(shape, "block").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
              .select("id", "grams", "block", "shard", "shards",
                      ((F.col("shards") > 1) & F.array_contains("pivots", F.col("id"))).alias("pivot")).checkpoint())
    # Pivots are in every shard of their block, so that shards grow together.
    everywhere = placed.withColumn("shard", F.explode(F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("shards") - 1)).otherwise(F.array("shard"))))
    first = _join_shards(everywhere.withColumn("probe", F.lit(False)), ["block", "shard"], threshold).checkpoint()
    split = placed.where("shards > 1")
    if not split.limit(1).count():
        return first
    return first.unionByName(_links_across(split, first, threshold))


def _links_across(split: DataFrame, first: DataFrame, threshold: Fraction) -> DataFrame:
    """Links between shards: all sets outside the largest component of their block probe every shard of it."""
    known = connected_components(first)
    where = (split.select("id", "block", "shard", "shards").join(known, F.col("id") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "id")))
    largest = (where.groupBy("block", "component").count()
               .groupBy("block").agg(F.max(F.struct("count", "component"))["component"].alias("largest")))
    apart = where.join(largest, "block").where("component != largest").select("id").checkpoint()
    probes = (split.join(apart, "id", "left_semi").withColumn("chunk", F.col("shard"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).withColumn("probe", F.lit(True)))
    chunks = probes.select("block", "chunk").distinct()
    stored = split.join(chunks, "block").withColumn("probe", F.lit(False))
    columns = ["block", "chunk", "shard", "id", "grams", "probe"]
    return _join_shards(stored.select(*columns).unionByName(probes.select(*columns)), ["block", "chunk", "shard"], threshold)


def ngram_components(docs: DataFrame, n: int = NGRAM, threshold: Fraction = THRESHOLD, share: float = PROBE_SHARE) -> DataFrame:
    """``doc_id, n_shingles, component_id``: near-duplicate components over word n-grams.

    ``component_id`` is the smallest ``doc_id`` that links reach.  A null or
    blank text has an empty set and links with nothing, not even its like.
    Rows without a ``doc_id`` are left out, since nothing could name them; a
    repeated ``doc_id`` gives one row each, in one component if texts link.
    Columns other than the id and the text are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = documents(docs).where("doc_id is not null")
    with tidy_phases(docs.sparkSession):
        members = _sketches(docs, n, None).checkpoint()
        classes = (members.where("n_shingles > 0").groupBy("key", "key2")
                   .agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("size")))
        probe = _sketches(docs, n, share).select(F.col("key").alias("id"), F.explode("grams").alias("gram"))
        candidates = (_sociable(classes.withColumn("id", F.col("key")), probe, threshold)
                      .select(F.col("first").alias("doc_id"), "id").checkpoint())
        sets = (_sets(docs.join(broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"), n)
                .join(candidates, "id", "left_semi").groupBy("id").agg(F.first("grams").alias("grams")).checkpoint())
        sizes = sets.select("id", F.size("grams").alias("size"))
        close = _sociable(sizes, sets.select("id", F.explode("grams").alias("gram")), threshold).select("id").checkpoint()
        sets = sets.join(broadcast_if_small(close), "id", "left_semi").checkpoint()
        linked = connected_components(_links(sets, threshold)).select(F.col("node").alias("key"), "component")
        classes = classes.join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
        smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
        labels = classes.join(smallest, "component").select("key", "key2", "component_id").checkpoint()
    return (members.join(labels, ["key", "key2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of near-duplicate documents: five-word n-grams, similarity of 0.8 or more."""
    return ngram_components(read_table(spark, base_dir, "documents"))
