"""Finding benchmark passages in documents.

Each benchmark item is cut into windows of consecutive words.  A document that has a window has its rarest word too, so
only that word is looked up: the prefix that a set join needs where everything must be contained.  The place of the word
in the window and the lengths of both texts bound where the window could lie, and there it is compared word by word."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.corpus import table
from fleetcast.session import shared_dir

WINDOW = 13
#: Benchmark text that is sent to the executors at once; more is searched in blocks, one after the other.
BLOCK_BYTES = 8 << 20
#: Lowers A-Z and turns what ends a word into a space: all ASCII but letters and digits.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_FOLD).split()


class Windows:
    """The windows of some benchmark items, found by their rarest words."""

    def __init__(self, items: list[tuple[str | None, str]], frequency: dict[bytes, int], window: int) -> None:
        ids: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            ids[tuple(words_of(text))].add(item)
        ids.pop((), None)
        self.items = [(words, sorted(i for i in own if i is not None)) for words, own in ids.items()]
        #: word: item, place of the word, first and last start of the windows that it stands for, their length
        self.places: dict[bytes, list[tuple[int, int, int, int, int]]] = defaultdict(list)
        for n, (words, _) in enumerate(self.items):
            size = min(window, len(words))
            starts: dict[int, list[int]] = defaultdict(list)
            for s in range(len(words) - size + 1):
                starts[min(range(s, s + size), key=lambda p: (frequency.get(words[p], 0), words[p], p))].append(s)
            for p, own in starts.items():
                self.places[words[p]].append((n, p, own[0], own[-1], size))

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of the words that lie in windows, and the items that these belong to."""
        spans, found = [], set()
        rare = self.places.keys() & set(words)
        for q in [q for q, w in enumerate(words) if w in rare] if rare else ():
            for n, p, first, last, size in self.places[words[q]]:
                item, ids = self.items[n]
                low = max(first, p - q)
                high = min(last, p + len(words) - q - size)
                if low > high:
                    continue
                left, right = p, p + 1
                while left > low and item[left - 1] == words[q - p + left - 1]:
                    left -= 1
                while right < high + size and item[right] == words[q - p + right]:
                    right += 1
                if right - left >= size:
                    spans.append((q - p + left, q - p + right))
                    found.update(ids)
        return spans, found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def word_frequency(texts: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """In how many of all ``texts`` each wanted word occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(wanted.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())}, dtype=object)

    rows = texts.dropna().mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in rows.collect()}


def search(index: Broadcast) -> Callable[..., Column]:
    """Column function that adds the hits of a text to those found so far."""

    @F.pandas_udf("n_words long, n_hit long, spans array<int>, items array<string>")
    def searched(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def one(text: str, spans: list[int], items: list[str]) -> tuple[int, int, list[int], list[str]]:
            words = words_of(text)
            new, found = index.value.search(words)
            spans = merged([*zip(spans[::2], spans[1::2]), *new])
            return len(words), sum(e - s for s, e in spans), [i for s in spans for i in s], sorted(found.union(items))

        for texts, spans, items in batches:
            rows = [one(*row) for row in zip(texts, spans, items)]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return searched


def with_contamination(docs: DataFrame, benchmark: DataFrame, into: str = "_hits", window: int = WINDOW) -> DataFrame:
    """Add a struct column ``into`` that says what each document shares with the benchmark.

    Its fields are ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``spans`` (starts and ends of the
    hit words, in turn) and ``items`` (ids with an occurring window, sorted as strings).  An item shorter than a window
    is one window; an item or document without words has no hits.  The windows of an item with a null id count, its id
    isn't listed.  Rows are searched one by one, so repeated documents and ids change nothing; other columns stay.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    none = F.struct(
        F.expr("cast(array() as array<int>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items")
    )
    out = docs.withColumn(into, none)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        frequency = word_frequency(docs.select("text"), {w for r in rows for w in words_of(r["text"])})
        index = spark.sparkContext.broadcast(Windows([(r["id"], r["text"]) for r in rows], frequency, window))
        text = F.coalesce(F.col("text"), F.lit(""))
        out = out.withColumn(into, search(index)(text, F.col(into)["spans"], F.col(into)["items"]))
        if block + 1 < blocks:
            shared_dir(spark)
            out = out.checkpoint()
    return out


def contaminated(hits: Column) -> Column:
    """Whether at least a twentieth of the words are benchmark text."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of the whole ``documents`` table: counts, a digest of the item ids and the verdict."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = with_contamination(docs, table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id", "_hits.n_words", "_hits.n_hit",
        F.size("_hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_hits.items", ","), 256).alias("items_sha256"),
        contaminated(F.col("_hits")).alias("contaminated"),
    )
