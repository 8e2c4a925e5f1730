"""How likely whole texts are to a language model that learns from part of them.

Texts are dealt out in slices of a few MB.  A slice counts its own words first; the counts of a word then meet from all
slices, and each slice gets back those of its words.  So however common a word is, it is one row per slice.  The attention
model and the counts both learn from every text to learn from; the counts give each of the model's chains its own share of the
corpus's words beside those it can spell."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.attention import CHAINS, AttentionModel, Spelling, Texts, read_ranks
from fleetcast.llm.corpus import table
from fleetcast.session import run_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SLICE_BYTES = 8 << 20
#: The last round of training goes over all texts to learn from.  Each one before takes an eighth of the next one's texts, or
#: so many bytes where that is more: it only has to find out what the chains stand for.
ROUNDS, GROWTH, LEAST_BYTES = 5, 8, 4 << 20
#: Texts are studied together up to about so many bytes.
PART_BYTES = 4 << 20
#: Weight of the corpus's words against spelled ones.
SEEN = 0.7
#: Stands for a text's end among the fingerprints of words.
END_MARK = 0


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Places of all words in the list of different ones, that list, and the number of words of each text.

    ASCII white space separates words, and A to Z are lower-cased.  A null text has none."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("").cast(pa.large_string())))
    found = parts.flatten().dictionary_encode()
    codes, words = found.indices.to_numpy(zero_copy_only=False), found.dictionary
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(real[codes]))[np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False)))]
    return (np.cumsum(real) - 1)[codes[real[codes]]], words.filter(pa.array(real)), np.diff(ends)


def fingerprints(words: pa.Array) -> np.ndarray:
    """A 64-bit number for each word: the sum of a random number for each byte and place."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(words.cast(pa.large_binary()).to_pylist()), np.uint8)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    parts = np.random.default_rng(13).integers(0, 2**64, (64, 256), np.uint64)[place % 64, data] * (2 * (place // 64) + 1).astype(np.uint64)
    return np.add.reduceat(parts, starts).view(np.int64) if len(starts) else np.zeros(0, np.int64)


def laid_out(texts: pa.Array, ranks: dict[bytes, int]) -> Texts:
    """Texts as the model studies them."""
    codes, words, sizes = split_words(texts)
    return Texts.of(codes, Spelling.of(words.to_pylist(), ranks), sizes)


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The texts of all batches, in arrays of about ``PART_BYTES``."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // PART_BYTES
        for i in np.unique(part):
            yield texts.take(pa.array(np.flatnonzero(part == i)))


def train(rows: DataFrame, ranks: dict[bytes, int], size: int) -> AttentionModel:
    """The attention model, from all texts where ``learn`` holds; ``rows`` have about ``size`` bytes of text.

    In each round every task studies its own texts, and what they found is added up.  The tasks follow the table's partitions,
    so scores can differ a little between two layouts of the same rows."""
    spark, model = rows.sparkSession, AttentionModel(ranks)
    columns = [f"c{m}" for m in range(CHAINS)]
    draw = F.pmod(F.xxhash64("key", F.octet_length("text")), F.lit(1 << 30)) / float(1 << 30)
    for turn in range(1, ROUNDS + 1):
        share = max(float(GROWTH) ** (turn - ROUNDS), LEAST_BYTES / max(size, 1))
        texts = rows.where("learn") if share >= 1 else rows.where(F.col("learn") & (draw < share))
        sent = spark.sparkContext.broadcast(model)

        def study(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            found = sent.value.study(laid_out(part, sent.value.ranks) for part in parts_of(batches))
            place = np.flatnonzero(found.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(place), *map(pa.array, found[place].astype(np.float32).T)], ["place", *columns])

        found = texts.select("text").mapInArrow(study, "place long, " + ", ".join(f"{c} float" for c in columns))
        added = found.groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        every = np.zeros((model.rows, CHAINS))
        every[added["place"].to_numpy()] = np.stack([added[c].to_numpy() for c in columns], 1)
        model.learn(every)
        sent.unpersist()
    return model


def score_texts(docs: DataFrame, key: str, text: str, learn: Column, vocabulary: str) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    Tokens are the words of a text, as ``split_words`` gives them, and its end.  The model learns from the rows where
    ``learn`` holds; ``train_tokens`` counts their tokens and ``n_known`` those of the row that occur there.  ``score`` is the
    model's log10 probability of the text; ``base_score`` that of single words by their counts plus one.  A null or empty text
    has its end only.  With nothing to learn from, all spellings are equally likely.  ``vocabulary`` is a byte-level
    vocabulary file with a base64 string and its rank on each line."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    model = spark.sparkContext.broadcast(train(rows, read_ranks(vocabulary), size))
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("key", F.octet_length("text")), F.lit(size // SLICE_BYTES + 1))).repartition("slice")

    def count(part: pa.Table) -> pa.Table:
        codes, words, sizes = split_words(part["text"].combine_chunks())
        learned = part["learn"].to_numpy()
        counts = np.append(np.bincount(codes[np.repeat(learned, sizes)], minlength=len(words)), learned.sum())
        _, share = model.value.by_chain(Spelling.of(words.to_pylist(), model.value.ranks))
        totals = counts @ share[[*range(len(words)), len(words) + 1]]
        marks, n = np.append(fingerprints(words), END_MARK), len(counts)
        shares = pa.array([totals.tolist()] + [None] * (n - 1), pa.list_(pa.float64()))
        return pa.table({"slice": pa.array(np.full(n, part["slice"][0].as_py())), "mark": marks, "n": counts, "shares": shares})

    counted = sliced.groupBy("slice").applyInArrow(count, "slice long, mark long, n long, shares array<double>")
    word = Window.partitionBy("mark").orderBy("slice")
    everywhere = word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    folder = run_path(spark, "word_counts")
    counted.select("slice", "mark", "shares", F.sum("n").over(everywhere).alias("n"), (F.row_number().over(word) == 1).alias("first")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    total = counted.where("first").agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first()
    tokens, different = total[0] or 0, total[1]
    by_chain = counted.where("shares IS NOT NULL").select(F.posexplode("shares").alias("i", "s")).groupBy("i").agg(F.sum("s").alias("s"))
    totals = np.zeros(CHAINS)
    for i, s in by_chain.collect():
        totals[i] = s

    def score(part: pa.Table, counts: pa.Table) -> pa.Table:
        codes, words, sizes = split_words(part["text"].combine_chunks())
        n, lengths = len(words), sizes + 1
        marks, found = counts["mark"].to_numpy(), counts["n"].to_numpy()
        order = np.argsort(marks)
        seen = found[order[np.searchsorted(marks, np.append(fingerprints(words), END_MARK), sorter=order)]]
        spelled = Spelling.of(words.to_pylist(), model.value.ranks)
        likely, share = model.value.by_chain(spelled)
        if tokens:
            with np.errstate(divide="ignore"):
                known = np.log(np.insert(seen, n, 0)[:, None] * share / totals)
            likely = np.logaddexp(likely + np.log(1 - SEEN), known + np.log(SEEN))
        laid = Texts.of(codes, spelled, sizes)
        model_score = model.value.log_probabilities(spelled, likely, laid.before, laid.after, lengths) / np.log(10)
        seen = seen[np.minimum(laid.after, n)]
        add = lambda values: np.add.reduceat(values, np.cumsum(lengths) - lengths)
        base = add(np.log10(seen + 1.0)) - lengths * np.log10(tokens + different + 1)
        return pa.table({"key": part["key"], "n_tokens": lengths, "n_known": add((seen > 0).astype(np.int64)), "base_score": base, "score": add(model_score)})

    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    scored = sliced.groupBy("slice").cogroup(counted.select("slice", "mark", "n").groupBy("slice")).applyInArrow(score, schema)
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of the whole ``documents`` table; a seventh of the documents, by the CRC-32 of their id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    found = score_texts(table(spark, tables_dir, "documents"), "doc_id", "text", ~held_out, file)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
