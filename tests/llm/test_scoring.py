"""Language-model scores: counts against plain Python, probabilities that add up to one, and held-out texts."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetcast.llm import attention, scoring
from fleetcast.llm.corpus import table

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], scoring.VOCABULARY_FILE)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_document_scores(spark, root, which):
    docs = table(spark, f"{root}/{which}", "documents").collect()
    held_out = {d.doc_id: zlib.crc32(str(d.doc_id).encode()) % 7 == 2 for d in docs}
    counts = Counter(w for d in docs if not held_out[d.doc_id] for w in [*words(d.text), None])
    tokens, different = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in scoring.document_scores(spark, f"{root}/{which}").collect()}
    assert len(found) == len(docs)
    for d in docs:
        r, own = found[d.doc_id], [*words(d.text), None]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[d.doc_id], len(own), tokens)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (tokens + different + 1)) for w in own))
        assert -math.inf < r.score < 0
    unseen = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_of_all_next_words_add_up_to_one(vocabulary):
    """With an alphabet of a few words that the model has seen, and all other spellings together."""
    ranks = attention.read_ranks(vocabulary)
    texts = [["ab", "ba"] * 20, ["cd", "dc", "cd"] * 10] * 30
    model = attention.AttentionModel(ranks).fit(texts)
    steps = np.exp(model.chains.astype(float)).reshape(attention.SYMBOLS, attention.SYMBOLS, -1).sum(1)
    assert np.allclose(steps, 1, atol=1e-4)
    spelled = attention.Spelling.of(["ab", "ba", "cd", "dc"], ranks)
    likely, share = model.by_chain(spelled)
    assert np.allclose(share.sum(1), 1)
    place = {"ab": 0, "ba": 1, "cd": 2, "dc": 3}
    score = lambda text: model.log_probabilities(
        spelled, likely, np.array([4, *map(place.get, text)]), np.array([*map(place.get, text), 5]), np.array([len(text) + 1])
    )
    # What the first texts hold is likely after their own words only.
    assert score(["ab", "ba", "ab", "ba"])[3] > score(["cd", "dc", "cd", "ba"])[3] + 1


def test_windows_score_each_token_once_from_earlier_ones(vocabulary):
    model = attention.AttentionModel(attention.read_ranks(vocabulary), seed=3)
    spelled = attention.Spelling.of([f"w{i}" for i in range(50)], model.ranks)
    likely, _ = model.by_chain(spelled)
    likely += np.random.default_rng(1).normal(0, 1, likely.shape)
    draw = np.random.default_rng(2)
    lengths = np.array([1, 16, 17, 200, 2])
    after = draw.integers(0, 50, lengths.sum())
    before = np.append(0, after[:-1])
    before[np.cumsum(lengths) - lengths] = 50
    every = model.log_probabilities(spelled, likely, before, after, lengths)
    starts = np.cumsum(lengths) - lengths
    for start, n in zip(starts, lengths):
        alone = model.log_probabilities(spelled, likely, before[start : start + n], after[start : start + n], np.array([n]))
        assert np.allclose(every[start : start + n], alone, atol=1e-4)
    changed = after.copy()
    changed[starts[3] + 100] = (changed[starts[3] + 100] + 1) % 50
    later = np.append(0, changed[:-1])
    later[starts] = 50
    differs = ~np.isclose(model.log_probabilities(spelled, likely, later, changed, lengths), every, atol=1e-6)
    assert differs[starts[3] + 100 :].any() and not differs[: starts[3] + 100].any()


def test_odd_rows(spark, vocabulary):
    rows = [(None, None), (1, ""), (1, " \t\n"), (2, "A\x1cb é\xa0É x"), (2, "A\x1cb é\xa0É x"), (3, "z" * 300_000), (4, "y " * 100_000)]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "id long, text string, slice int, learn int, mark int")
    found = scoring.score_texts(docs, "id", "text", F.col("id") > 1, vocabulary).collect()
    assert sorted((str(r.id), r.n_tokens) for r in found) == [("1", 1), ("1", 1), ("2", 4), ("2", 4), ("3", 2), ("4", 100_001), ("None", 1)]
    assert all(r.train_tokens == 100_011 and r.score < 0 and math.isfinite(r.score) for r in found)
    unlearned = scoring.score_texts(docs, "id", "text", F.lit(None).cast("boolean"), vocabulary).collect()
    assert all((r.train_tokens, r.n_known, r.base_score) == (0, 0, 0) and math.isfinite(r.score) for r in unlearned)
    assert scoring.score_texts(docs.limit(0), "id", "text", F.lit(True), vocabulary).count() == 0


def test_the_model_learns_from_whole_texts_and_all_of_them(spark, vocabulary):
    """Each made-up text has spellings that no other one has, one at its start and one at its end."""
    letters = [chr(c) for c in range(0x100, 0x600)]
    rows = [(i, f"{a}{b} " * 400 + "x " * 1000 + f"{b}{a} " * 400, True) for i, (a, b) in enumerate(zip(letters[::2], letters[1::2]))]
    rows += [(i, "x", True) for i in range(len(rows), 3000)]
    ranks = attention.read_ranks(vocabulary)
    model = scoring.train(spark.createDataFrame(rows, "key long, text string, learn boolean"), ranks, 1 << 20)
    seen = attention.Spelling.of(sorted({w for r in rows for w in words(r[1])}), ranks)
    unseen = attention.AttentionModel(ranks).by_chain(seen)[0]
    assert (model.by_chain(seen)[0].max(1)[:-2] > unseen.max(1)[:-2] + 5).all()


def test_words_are_split_as_stated():
    text = " a\x0bB\x1fc\x85d  É\x1c\n\r\x0c "
    codes, found, sizes = scoring.split_words(pa.array([text, None, "", "b a"]))
    assert [found[int(c)].as_py() for c in codes] == [*words(text), "b", "a"] and sizes.tolist() == [len(words(text)), 0, 0, 2]
