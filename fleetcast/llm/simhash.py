"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints that differ in at most ``k`` of 64 bits agree on some of any ``k + 1`` or more blocks of bits.  For each
choice of blocks to agree on, fingerprints are put in order with those blocks first, which makes a binary trie whose
upper part must match exactly.  Below it, pairs of nodes are followed together, and a pair is dropped as soon as the
bits that differ on the way exceed the budget."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.batches import whole_groups
from fleetcast.llm.components import components
from fleetcast.llm.corpus import table
from fleetcast.session import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints expected under one trie prefix; beyond it, more blocks make the prefixes longer.
PER_PREFIX = 1024
#: Pairs of nodes or fingerprints that a task looks at in one step.
STEP = 1 << 20
#: Pairs of nodes with so few pairs of fingerprints are compared directly.
LEAF = 64
#: Shingles hashed at once.
CHUNK = 1 << 16
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer: bit by bit what most of its shingles' hashes say."""
    found = text.encode("utf-8").translate(_LOWER).split()
    if not found:
        return 0
    line, n = b" ".join(found), max(len(found) - words + 1, 1)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts, ends = np.concatenate(([0], ends))[:n].tolist(), (ends[-n:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        part = zip(starts[i : i + CHUNK], ends[i : i + CHUNK])
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in part], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")))


def block_plan(count: int, bits: int) -> tuple[list[tuple[int, int]], int]:
    """Blocks of a fingerprint (lowest bit and width) and how many of them must agree, for ``count`` fingerprints."""
    blocks = bits + 1
    while blocks < 16 and count > PER_PREFIX << (64 // blocks) * (blocks - bits):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])], blocks - bits


def orders(value: Column, plan: list[tuple[int, int]], agree: int) -> Column:
    """One struct for each choice of blocks: ``prefix``, their bits, and ``value``, all bits with those first."""
    out = []
    for n, chosen in enumerate(combinations(plan, agree)):
        bits, moved = F.lit(0).cast("long"), F.lit(0).cast("long")
        for i, (low, width) in enumerate([*chosen, *[b for b in plan if b not in chosen]]):
            part = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            moved = F.shiftleft(moved, width).bitwiseOR(part)
            bits = moved if i == agree - 1 else bits
        out.append(F.struct(F.lit(n).alias("choice"), bits.alias("prefix"), moved.alias("value")))
    return F.array(*out)


def unite(sets: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair; ``sets`` names each member's smallest fellow."""
    while (apart := sets[a] != sets[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(sets, np.maximum(sets[a], sets[b]), np.minimum(sets[a], sets[b]))
        while (sets[sets] != sets).any():
            sets[:] = sets[sets]


def trie_links(values: np.ndarray, prefix_bits: int, budget: int) -> np.ndarray:
    """For sorted, distinct fingerprints, the smallest index each is linked with, directly or over others.

    A node is a range of the sorted values.  Pairs of nodes whose members are all linked with each other already are
    left out, so a dense cluster doesn't cost all its pairs.
    """
    sets = np.arange(len(values))
    prefixes = values >> np.uint64(64 - prefix_bits)
    starts = np.flatnonzero(np.concatenate(([True], prefixes[1:] != prefixes[:-1])))
    ends = np.append(starts[1:], len(values))
    big = ends - starts > 1
    steps = [(prefix_bits, np.stack([starts, ends, starts, ends, 0 * starts])[:, big])]
    changes = np.arange(len(values))
    while steps:
        depth, pairs = steps.pop()
        if pairs.shape[1] > STEP:
            steps += [(depth, pairs[:, STEP:])]
            pairs = pairs[:, :STEP]
        a, a_end, b, b_end, _ = pairs
        one = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (sets[a] == sets[b])
        pairs = pairs[:, ~one]
        a, a_end, b, b_end, wrong = pairs
        small = (a_end - a) * (b_end - b) <= LEAF
        if small.any():
            n = ((a_end - a) * (b_end - b))[small]
            which = np.repeat(np.flatnonzero(small), n)
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i, j = a[which] + k // (b_end - b)[which], b[which] + k % (b_end - b)[which]
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
            if near.any():
                unite(sets, i[near], j[near])
                changes = np.concatenate(([0], np.cumsum(sets[1:] != sets[:-1])))
        a, a_end, b, b_end, wrong = pairs[:, ~small]
        if not len(a):
            continue
        shift = np.uint64(63 - depth)
        a_mid, b_mid = (np.searchsorted(values, (values[x] >> shift | np.uint64(1)) << shift) for x in (a, b))
        same = a == b
        children = [
            np.stack([a, a_mid, b_mid, b_end, wrong + 1]),
            np.stack([a_mid, a_end, b, b_mid, wrong + 1])[:, ~same],
            np.stack([a, a_mid, b, b_mid, wrong]),
            np.stack([a_mid, a_end, b_mid, b_end, wrong]),
        ]
        for c in children:
            live = (c[0] < c[1]) & (c[2] < c[3]) & (c[4] <= budget) & ~((c[0] == c[2]) & (c[1] - c[0] == 1))
            if live.any():
                steps.append((depth + 1, c[:, live]))
    return sets


def near_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct fingerprints ``print`` which differ in ``bits`` bits or fewer.

    Two columns, ``a`` and ``b``.  A task links the fingerprints under a prefix and returns at most one link for each.
    """
    plan, agree = block_plan(prints.count(), bits)
    prefix_bits = [sum(width for _, width in chosen) for chosen in combinations(plan, agree)]

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for choice, own in rows.groupby("choice", sort=False):
            own = own.iloc[np.argsort(own["value"].to_numpy().view(np.uint64))]
            sets = trie_links(own["value"].to_numpy().view(np.uint64), prefix_bits[choice], bits)
            prints = own["print"].to_numpy()
            moved = sets != np.arange(len(sets))
            out.append(pd.DataFrame({"a": prints[moved], "b": prints[sets[moved]]}))
        return pd.concat(out)

    def by_prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(linked, whole_groups(batches, ["choice", "prefix"]))

    rows = prints.select("print", F.explode(orders(F.col("print"), plan, agree)).alias("_o")).select("print", "_o.*")
    dealt = rows.repartition("choice", "prefix").sortWithinPartitions("choice", "prefix")
    return dealt.mapInPandas(by_prefix, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    One row per input row: ``doc_id``, ``print`` (the fingerprint as a signed integer) and ``component_id``, the
    smallest id among the documents that links of ``bits`` or fewer differing bits lead to, itself included.  Null and
    empty texts have the fingerprint 0.  Repeated rows and ids get a row each; a null id takes part but is the smallest
    only where no other is in its group.  Only ``doc_id`` and ``text`` are read.
    """
    shared_dir(docs.sparkSession)
    own = docs.select("doc_id", fingerprint(F.col("text"), words).alias("print")).checkpoint()
    prints = own.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    member = components(near_links(prints.select("print"), bits))
    rooted = prints.join(member, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return own.join(rooted.join(smallest, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The documents without those whose near-duplicate group has a smaller id.

    One document of each group stays.  Rows that repeat an id are one document, so they stay or go together; rows
    without an id stay only where no row of their group has one.  All columns stay.
    """
    groups = near_duplicates(docs, words, bits)
    gone = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone"]), "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints, in hexadecimal, and near-duplicate groups of the whole ``documents`` table."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    text = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")
