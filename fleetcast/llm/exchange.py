"""Bringing equal hashes from all documents together without a Spark row for each."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.batches import whole_groups


def to_planes(column: np.ndarray, kind: str) -> bytes:
    """Numbers as bytes, first bytes first, so that those which hardly change compress well."""
    return column.astype(kind).view(np.uint8).reshape(len(column), -1).T.tobytes() if len(column) else b""


def from_planes(rows: pd.Series, kind: str) -> np.ndarray:
    """The numbers of all rows that ``to_planes`` made."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0] for x in rows])


def match_hashes(
    docs: DataFrame, sample: Callable[[str], dict[str, np.ndarray]], match: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
    short: bool = False,
) -> DataFrame:
    """Apply ``match`` to the samples of all documents, those with equal hashes together.

    ``sample`` turns a text into columns of equal length: ``hash`` (unsigned 64-bit) and others (32-bit).  They travel
    packed, some thousand in a Spark row, in buckets by hash whose number follows the shuffle partitions.  ``match``
    gets a bucket's columns and ``doc_id``, ordered by hash, document and the other columns.  Rows without an id or
    text are left out.  ``short`` hashes are for samples with one at each word: 24 bits of them travel, in more buckets, so
    that a few different ones in a bucket look equal.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, others = parts * (20 if short else 8), list(sample(""))[1:]
    types = {"hash": "<u4" if short else "<u8", "doc_id": "<i8"} | dict.fromkeys(others, "<i4")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = 2000 if short else 10000
        for batch in (b.iloc[n : n + size] for b in batches for n in range(0, len(b), size)):
            found = [sample(text) for text in batch["text"]]
            columns = {c: np.concatenate([f[c] for f in found]) for c in ("hash", *others)}
            columns["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), [len(f["hash"]) for f in found])
            bucket = (columns["hash"] % np.uint64(buckets)).astype(np.int64)
            if short:
                columns["hash"] = columns["hash"] >> np.uint64(40)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            some = np.flatnonzero(np.diff(cuts))
            own = {c: [to_planes(columns[c][order[cuts[b] : cuts[b + 1]]], types[c]) for b in some] for c in types}
            yield pd.DataFrame({"bucket": some} | own)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in (g for some in whole_groups(batches, ["bucket"]) for g in some.groupby("bucket")):
            columns = {c: from_planes(rows[c], t) for c, t in types.items()}
            order = np.lexsort([columns[c] for c in (*others[::-1], "doc_id", "hash")])
            yield match(pd.DataFrame({c: v[order] for c, v in columns.items()}))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    packed = rows.mapInPandas(pack, "bucket int, " + ", ".join(f"{c} binary" for c in types))
    return packed.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInPandas(unpack, schema)


def match_runs(
    docs: DataFrame, sample: Callable[[str], tuple[np.ndarray, np.ndarray, np.ndarray]],
    match: Callable[[np.ndarray, np.ndarray, np.ndarray], pd.DataFrame], schema: str,
) -> DataFrame:
    """Apply ``match`` to hashes of consecutive places in all documents, those with equal seeds together.

    ``sample`` turns a text into a 32-bit hash for each place, the places where runs with one seed start, and the seeds.
    Only hashes travel for each place, in buckets by seed as in ``match_hashes``.  ``match`` gets a key made of seed and
    hash, the document and the place.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, types = parts * 8, {"seed": "<u8", "doc_id": "<i8", "at": "<i4", "n": "<i4", "hashes": "<u4"}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[n : n + 2000] for b in batches for n in range(0, len(b), 2000)):
            hashes, starts, seeds = zip(*map(sample, batch["text"]))
            lengths = [np.diff(np.append(s, len(h))) for h, s in zip(hashes, starts)]
            runs = {"seed": np.concatenate(seeds), "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(s) for s in starts]),
                    "at": np.concatenate(starts), "n": np.concatenate(lengths)}
            bucket = (runs["seed"] % np.uint64(buckets)).astype(np.int64)
            runs["hashes"], out = np.concatenate(hashes), {}
            for c, t in types.items():
                own = np.repeat(bucket, runs["n"]) if c == "hashes" else bucket
                order = np.argsort(own, kind="stable")
                cuts, column = np.searchsorted(own[order], np.arange(buckets + 1)), runs[c][order]
                out[c] = [to_planes(column[a:b], t) for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pd.DataFrame({"bucket": np.unique(bucket)} | out)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in (g for some in whole_groups(batches, ["bucket"]) for g in some.groupby("bucket")):
            seed, doc, at, n, hashes = (from_planes(rows[c], t) for c, t in types.items())
            order = np.argsort(seed, kind="stable")
            shared = np.zeros(len(seed), bool)
            same = seed[order[1:]] == seed[order[:-1]]
            shared[order[1:][same]] = shared[order[:-1][same]] = True
            places = np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n - at, n)
            kept = np.repeat(shared, n)
            key = np.repeat(seed * np.uint64(0x9E3779B97F4A7C15), n)[kept] ^ hashes[kept]
            yield match(key, np.repeat(doc, n)[kept], places[kept])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    packed = rows.mapInPandas(pack, "bucket int, " + ", ".join(f"{c} binary" for c in types))
    return packed.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInPandas(unpack, schema)
