"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence binds the vectors of its letters, each rotated
by its place, into one by multiplying them; a text bundles the vectors of its sequences by adding them.  The language
whose prototype, bundled from its labelled texts, has the largest cosine with a document's vector is predicted."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.corpus import table

DIMENSIONS = 512
SEED = 20_26
UNKNOWN = "und"
#: Sequences whose vectors a worker remembers; it starts anew when they are so many.
REMEMBERED = 30_000
#: Letters gathered before a task counts them.
CHUNK = 4_000_000


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def _letter(code: int) -> np.ndarray:
    """The vector of a letter, or of a word boundary for 0; the same on every machine."""
    return np.random.default_rng([SEED, code]).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def sequences(text: str) -> np.ndarray:
    """Packed codes of the three-letter sequences of each word, its boundaries included; none without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    points = np.concatenate(([0], np.where(_is_letter()[points], points, 0), [0]))
    kept = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    codes = kept[:-2] << 42 | kept[1:-1] << 21 | kept[2:]
    return codes[kept[1:-1] != 0]


class Vectors:
    """Sequence vectors, made when first needed."""

    def __init__(self) -> None:
        self.rows: dict[int, int] = {}
        self.matrix = np.empty((REMEMBERED, DIMENSIONS), np.float32)

    def bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the sequences' vectors, each as often as it occurs."""
        total = np.zeros(DIMENSIONS)
        for i in range(0, len(codes), REMEMBERED):
            part = codes[i : i + REMEMBERED].tolist()
            if len(self.rows) + len(part) > REMEMBERED:
                new = sum(c not in self.rows for c in part)
                if len(self.rows) + new > REMEMBERED:
                    self.rows.clear()
            for c in part:
                if c not in self.rows:
                    first, middle, last = _letter(c >> 42), _letter(c >> 21 & 0x1FFFFF), _letter(c & 0x1FFFFF)
                    self.matrix[len(self.rows)] = np.roll(first, 2) * np.roll(middle, 1) * last
                    self.rows[c] = len(self.rows)
            total += counts[i : i + REMEMBERED].astype(np.float32) @ self.matrix[[self.rows[c] for c in part]]
        return total


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A vector for each language from all rows of ``text`` and ``lang``; rows that lack either are left out.

    Tasks bundle their own rows; the driver gets one number for each language and dimension.
    """

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, totals = Vectors(), defaultdict(lambda: np.zeros(DIMENSIONS))
        waiting: dict[str, list[np.ndarray]] = defaultdict(list)

        def count(lang: str) -> None:
            totals[lang] += vectors.bundle(*np.unique(np.concatenate(waiting.pop(lang)), return_counts=True))

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                waiting[lang].append(sequences(text))
                if sum(map(len, waiting[lang][-64:])) > CHUNK or len(waiting[lang]) >= 512:
                    count(lang)
        for lang in list(waiting):
            count(lang)
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "place": range(DIMENSIONS), "value": np.rint(total).astype(np.int64)})

    rows = labelled.select("text", "lang").dropna().mapInPandas(bundled, "lang string, place int, value long")
    learned: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
    for lang, place, value in rows.groupBy("lang", "place").agg(F.sum("value")).collect():
        learned[lang][place] = value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(learned.items()) if v.any()}


def predict(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of the language whose prototype is nearest and the cosine with it, from 0 to 1.

    Of equally near languages the first in alphabetical order is taken.  A null text or one without letters is ``und``
    with 0, as is any text if nothing was learned.
    """
    names, matrix = list(prototypes), np.array([*prototypes.values()]).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = Vectors()

        def one(text: str) -> tuple[str, float]:
            codes = sequences(text)
            if not names or not len(codes):
                return UNKNOWN, 0.0
            own = vectors.bundle(*np.unique(codes, return_counts=True))
            cosines = matrix @ own / max(np.linalg.norm(own), 1e-9)
            best = int(np.argmax(cosines))
            return names[best], float(np.clip(cosines[best], 0, 1))

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score"])

    return nearest(F.coalesce(text, F.lit("")))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document from its text.

    One row per input row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.  Prototypes are learned from the
    labelled documents that aren't held out; about a quarter is, by a checksum of the id, so that accuracy can be
    measured.  A row without an id is neither held out nor learned from.  Only ``doc_id``, ``text`` and ``lang`` are
    read.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    prototypes = learn_prototypes(docs.where(fold != 2))
    found = docs.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
                        predict(F.col("text"), prototypes).alias("_p"))
    return found.select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages of the whole ``documents`` table."""
    return identify_languages(table(spark, tables_dir, "documents"))
