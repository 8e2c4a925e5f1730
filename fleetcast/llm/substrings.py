"""Removing every byte that lies in a long string which also starts earlier in the corpus.

All strings of ``LENGTH`` bytes whose smallest seed hash is the same come together, so equal strings do.  Stretches with
a seed of their own are left out; the others are put in suffix order, where equal strings are neighbours."""

from __future__ import annotations

import gc
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.corpus import table
from fleetcast.llm.decontam import merged
from fleetcast.llm.exchange import match_hashes
from fleetcast.llm.suffixes import suffix_array
from fleetcast.session import shared_dir

LENGTH = 100
SEED_BYTES = 36
#: Two pieces are compared if they agree on all but so many bytes of what a long string needs.
STEP = 8
#: Bytes that are put in suffix order at once, unless strings of one seed are more.
CHUNK = 1 << 14
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def stretches(text: str) -> dict[str, np.ndarray]:
    """Runs of starts whose strings have one smallest seed: its ``hash``, the first and last start, a place where the
    seed is (``at``) and how often the text has it (``count``)."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    n = len(data) - LENGTH + 1
    if n < 1:
        return {"hash": np.zeros(0, np.uint64)} | dict.fromkeys(("start", "end", "at", "count"), np.zeros(0, np.int64))
    powers, back = np.full(len(data), _BASE, np.uint64), np.full(len(data), pow(_BASE, -1, 2**64), np.uint64)
    powers[0] = back[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * np.cumprod(powers))))
    seeds = (sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * np.cumprod(back)[: len(data) - SEED_BYTES + 1]
    seeds = (seeds ^ seeds >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    seeds ^= seeds >> np.uint64(32)
    least, width, span = seeds, 1, LENGTH - SEED_BYTES + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    ends = np.append(starts[1:], n) - 1
    own, order = least[starts], np.argsort(seeds)
    first, after = (np.searchsorted(seeds, own, side, sorter=order) for side in ("left", "right"))
    return {"hash": own, "start": starts, "end": ends, "at": order[first], "count": after - first}


def uncollected(work: Callable, *args: object) -> object:
    """Run work that makes many lists but no cycles without the garbage collector, which would double its time."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        return work(*args)
    finally:
        if was_on:
            gc.enable()


def repeats(strings: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Spans of bytes (document, start, end) covered by strings of ``LENGTH`` bytes that start earlier too.

    ``strings`` are different pieces with the document and place of each, in that order within one seed.
    """
    owner, symbols = [], []
    for n, (_, _, piece) in enumerate(strings):
        owner += [n] * (len(piece) - LENGTH + 1) + [-1] * LENGTH
        symbols += [b + len(strings) for b in piece] + [n]
    begins = np.cumsum([0] + [len(p) + 1 for _, _, p in strings]).tolist()
    found, last, equal = [], b"", []

    def close() -> None:
        if len(equal) > 1:
            found.extend((d, s, s + LENGTH) for d, s in equal if (d, s) != first)

    first = (0, 0)
    for at in uncollected(suffix_array, symbols):
        n = owner[at]
        if n < 0:
            continue
        doc, start, piece = strings[n]
        i = at - begins[n]
        own = piece[i : i + LENGTH]
        if own != last:
            close()
            last, equal, first = own, [], (doc, start + i)
        equal.append((doc, start + i))
        first = min(first, (doc, start + i))
    close()
    by_doc: dict[int, list[tuple[int, int]]] = {}
    for doc, start, end in found:
        by_doc.setdefault(doc, []).append((start, end))
    return [(doc, *span) for doc, spans in by_doc.items() for span in merged(spans)]


def comparable(pieces: list[tuple[int, int, bytes, int]]) -> list[tuple[int, int, bytes]]:
    """The different pieces of one seed that could share a string of ``LENGTH`` bytes.

    Such a string has ``LENGTH - SEED_BYTES`` bytes beyond the seed, some before and some after it.  In steps of
    ``STEP`` bytes before, two places that share one agree on the seed's surroundings for one step at least.  Where a
    piece is full of its seed, all pieces stay.
    """
    around = []
    for *_, piece, at in pieces:
        seed, own = piece[at : at + SEED_BYTES], []
        while at >= 0:
            first, last = max(0, at + LENGTH - STEP - len(piece)), min(at, LENGTH - SEED_BYTES - 1)
            steps = range(-(-first // STEP) * STEP, last + 1, STEP)
            own += [(before, piece[at - before : at - before + LENGTH - STEP]) for before in steps]
            if len(own) > LENGTH * STEP:
                return [p[:3] for p in pieces]
            at = piece.find(seed, at + 1)
        around.append(own)
    seen = Counter(side for own in around for side in own)
    return [p[:3] for p, own in zip(pieces, around) if any(seen[side] > 1 for side in own)]


def texts_by_id(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans of each document that repeat earlier text: ``doc_id``, ``start`` and ``end``; they may overlap.

    Earlier means in a document with a smaller id, or before in the same one.
    """

    def sample(text: str) -> dict[str, np.ndarray]:
        """Seeds of a text; one that recurs is listed twice, since strings around it can be equal."""
        runs = stretches(text)
        return {"hash": np.concatenate((runs["hash"], runs["hash"][runs["count"] > 1]))}

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        many = rows[rows["hash"].duplicated(keep=False)].drop_duplicates()
        return many.assign(hash=many["hash"].to_numpy().view(np.int64))

    found = match_hashes(docs, sample, shared, "hash long, doc_id long")
    wanted = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("hash").alias("seeds"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, seeds in batch.dropna().itertuples(index=False):
                data, runs = text.encode("utf-8"), stretches(text)
                some = np.isin(runs["hash"].view(np.int64), seeds)
                for seed, start, end, at, _ in zip(*((runs[c][some].view(np.int64) if c == "hash" else runs[c][some]).tolist() for c in runs)):
                    piece = data[start : end + LENGTH]
                    out.append((seed, doc, start, piece, piece.find(data[at : at + SEED_BYTES])))
            yield pd.DataFrame(out, columns=["hash", "doc_id", "start", "piece", "at"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pieces come in the order of seed, document and place.  One that is known repeats as a whole."""
        seed, known, own, waiting = None, set(), [], []
        for batch in batches:
            out = []
            for new, doc, start, piece, at in batch.itertuples(index=False):
                if new != seed:
                    waiting += comparable(own)
                    if sum(len(p) for *_, p in waiting) > CHUNK:
                        out += repeats(waiting)
                        waiting = []
                    seed, known, own = new, set(), []
                if piece in known:
                    out.append((doc, start, start + len(piece)))
                else:
                    known.add(piece)
                    own.append((doc, start, piece, at))
            yield pd.DataFrame(out, columns=["doc_id", "start", "end"])
        waiting += comparable(own)
        if waiting:
            yield pd.DataFrame(repeats(waiting), columns=["doc_id", "start", "end"])

    # An outer join without a filter, as in without_repeats, so that Spark shuffles the texts once for both.
    some = F.when(F.col("seeds").isNotNull(), F.col("text")).alias("text")
    pieces = texts_by_id(docs).join(wanted, F.col("id") == F.col("_id"), "left").select("id", some, "seeds").mapInPandas(
        cut, "hash long, doc_id long, start int, piece binary, at int"
    )
    dealt = pieces.repartition("hash").sortWithinPartitions("hash", "doc_id", "start")
    return dealt.mapInPandas(compare, "doc_id long, start int, end int")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that repeat earlier text.

    One row per input row: ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs
    of removed bytes).  A null text is empty.  A row without an id is compared with no other and stays whole.  Ids
    should be unique: rows that share one are cut alike.  Only ``doc_id`` and ``text`` are read.
    """
    shared_dir(docs.sparkSession)
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("spans")
    )

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def removed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def one(text: str, flat: np.ndarray | None) -> tuple[bytes, int, int, int]:
            data = text.encode("utf-8")
            gone = merged([*zip(flat[::2], flat[1::2])]) if flat is not None else []
            gone = [(s, min(e, len(data))) for s, e in gone if s < len(data)]
            ends = [0, *(e for _, e in gone)]
            kept = b"".join(data[a:b] for a, b in zip(ends, [*(s for s, _ in gone), len(data)]))
            return kept, len(data), len(data) - len(kept), len(gone)

        for texts, all_spans in batches:
            rows = [one(t, s) for t, s in zip(texts, all_spans)]
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = texts_by_id(docs).join(spans, F.col("id") == F.col("_id"), "left")
    return joined.select(F.col("id").alias("doc_id"), removed("text", "spans").alias("r")).select("doc_id", "r.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated bytes of the whole ``documents`` table, with a digest of what is kept."""
    return without_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
