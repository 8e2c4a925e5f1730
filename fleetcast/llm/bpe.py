"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

Each word is a doubly linked list of symbols.  A priority queue holds the merge ranks of neighbouring pairs; the lowest
rank, and of equal ranks the leftmost pair, is merged first, and entries whose symbols have changed since are skipped."""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.corpus import table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Contractions, runs of letters, single digits and runs of other characters; white space separates.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Characters at which Python splits a text but which aren't white space to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Bytes of text and ids that a worker remembers, with what Python needs for each; it starts anew when they are so many.
REMEMBERED, OVERHEAD = 48 << 20, 150


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: a printable Latin-1 byte is
    itself, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class WordBpe(dict):
    """A byte-level vocabulary with word-end marks that lowers case and drops white space.

    As a dictionary it maps pieces of text to their packed ids."""

    def __init__(self, spec: dict) -> None:
        super().__init__()
        self.remembered = 0
        self.spec, model = spec, spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        self.inner = [ids[c] for c in byte_characters()]
        self.final = [ids[c + end] for c in byte_characters()]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = dict(sorted((i, s) for s, i in (ids | self.special).items()))
        self.marks = regex.compile(f"({'|'.join(map(regex.escape, self.special))})")
        self.words = regex.compile(WORDS)

    def __reduce__(self) -> tuple:
        return WordBpe, (self.spec,)

    @classmethod
    def load(cls, path: str) -> WordBpe:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def word(self, word: str) -> list[int]:
        """Ids of one word."""
        data = word.encode("utf-8")
        ids = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        size, ranks = len(ids), self.ranks
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = enumerate(zip(ids, ids[1:]))
        queue = [rank << 32 | i for i, (a, b) in pairs if (rank := ranks.get(a << 32 | b)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), 1 << 32)
            j = after[i]
            if j >= size or ids[i] < 0 or ranks.get(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j], after[i] = (merged := self.merged[rank]), -1, (end := after[j])
            if end < size:
                before[end] = i
                if (rank := ranks.get(merged << 32 | ids[end])) is not None:
                    heapq.heappush(queue, rank << 32 | i)
            if (k := before[i]) >= 0 and (rank := ranks.get(ids[k] << 32 | merged)) is not None:
                heapq.heappush(queue, rank << 32 | k)
        return [x for x in ids if x >= 0]

    def __missing__(self, chunk: str) -> bytes:
        """Packed ids of text without white space, remembered."""
        words = self.words.findall(chunk)
        ids = np.array(self.word(chunk), "<u4").tobytes() if words == [chunk] else b"".join(self[w] for w in words)
        self.remembered += 2 * len(chunk) + len(ids) + OVERHEAD
        if self.remembered > REMEMBERED:
            self.clear()
            self.remembered = 0
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed as little-endian unsigned 32-bit numbers."""
        if any(s in text for s in self.special):
            parts = self.marks.split(text)
            return b"".join(
                np.array([self.special[p]], "<u4").tobytes() if p in self.special else self.encode(p) for p in parts
            )
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(c in plain for c in SEPARATORS):
            return b"".join(self[w] for w in self.words.findall(plain))
        return b"".join(map(self.__getitem__, plain.split()))

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids with a space between them, as for a vocabulary without a decoder."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Tokenizer:
    """Column functions over a vocabulary, which is read once and sent to the executors (a few MB)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.shared = spark.sparkContext.broadcast(WordBpe.load(path))

    def both_ways(self, text: Column) -> Column:
        """A text's ``ids`` as packed little-endian unsigned 32-bit integers, and ``decoded``, the text that they stand for.

        A null text has no ids.  One function does both, so that a task has one worker with one vocabulary."""
        shared = self.shared

        @F.pandas_udf("ids binary, decoded string")
        def converted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                ids = [shared.value.encode(t) for t in texts]
                decoded = [shared.value.decode(np.frombuffer(i, "<u4")) for i in ids]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(decoded, dtype=object)})

        return converted(F.coalesce(text, F.lit("")))


def tokenize_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every document and the text they decode to.

    One row per input row: ``doc_id``, ``ids`` (packed little-endian unsigned 32-bit integers) and ``decoded``.  A null
    or empty text has no ids and decodes to an empty text.  Rows are encoded one by one, whatever their ids.  Only
    ``doc_id`` and ``text`` are read.
    """
    bpe = Tokenizer(docs.sparkSession, path)
    return docs.select("doc_id", bpe.both_ways(F.col("text")).alias("both")).select("doc_id", "both.*")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of the whole ``documents`` table."""
    tokens = tokenize_documents(table(spark, tables_dir, "documents"), tokenizer_path(tokenizer_dir))
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
