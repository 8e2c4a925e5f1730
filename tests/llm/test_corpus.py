"""Corpus operators against plain versions, on small made-up rows with nulls, empty texts, ties and repeats."""

import collections
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetcast.llm import bpe, chat, components, decontam, langid, quality, sharding, simhash, substrings, urls
from fleetcast.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, lang string, n_words string, hash string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Invented words; some texts repeat others in whole or in part."""
    r = random.Random(5)
    words = lambda n: " ".join(f"w{r.randrange(3000)}" for _ in range(n))
    shared, rows = words(70), []
    for i in range(60):
        rows.append((i, words(r.randint(5, 120)) + (f"\n{shared}\n" if i % 4 == 0 else " ") + words(40)))
    rows += [(60, rows[3][1]), (61, ""), (62, None), (63, "ab" * 300), (64, "x"), (65, rows[7][1].replace("w1", "W1"))]
    return rows + [(66, "same line here\n" * 9), (67, "é" * 90 + rows[2][1][:150])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "odd", "odd") for i, t in texts], SCHEMA).repartition(3)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_jump_shards_equal_published_values(spark):
    known = [(1, 1, 0), (42, 57, 43), (0xDEAD10CC, 666, 361), (256, 1024, 520)]
    for key, shards, shard in known:
        assert spark.range(1).select(sharding.jump_shard(F.lit(key), shards).alias("s")).first()["s"] == shard


def test_shards_have_gapless_slots_and_grow_into_the_new_one(docs, texts):
    rows = sharding.shard_documents(docs, 7).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 7)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_counts(docs, texts):
    found = by_id(quality.judge_documents(docs))
    for i, text in texts:
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert found[i]["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_bpe_equals_the_library_and_decodes(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(bpe.tokenizer_path())
    own = bpe.WordBpe.load(bpe.tokenizer_path())
    odd = ["<|endoftext|>a<|endoftext|>", "İΣς é é I'LL 12½", "a\x1cb", "中文 😀", "a" * 5000, ""]
    for text in [t or "" for _, t in texts] + odd:
        ids = np.frombuffer(own.encode(text), "<u4")
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == whole.decode(ids.tolist(), skip_special_tokens=False)


def test_benchmark_hits_in_one_block_and_in_several(docs, texts, spark, monkeypatch):
    items = [(1, " ".join(texts[4][1].split()[10:40])), (2, "x"), (3, ""), (4, None), (5, texts[0][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = decontam.words_of(text or "")
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k : k + size])].add(str(item))
    for block in (decontam.BLOCK_BYTES, 300):
        monkeypatch.setattr(decontam, "BLOCK_BYTES", block)
        found = by_id(decontam.with_contamination(docs, bench))
        for i, text in texts:
            words, hit, own = decontam.words_of(text or ""), set(), set()
            for size in {len(w) for w in windows}:
                for k in range(len(words) - size + 1):
                    if ids := windows.get(tuple(words[k : k + size])):
                        hit.update(range(k, k + size))
                        own |= ids
            assert (found[i]["_hits"]["n_hit"], found[i]["_hits"]["items"]) == (len(hit), sorted(own))


def test_languages_are_told_apart(spark, root):
    rows = langid.document_languages(spark, f"{root}/sf0.01").where("held_out").join(
        spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id"
    ).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_url_rules_and_terms(spark):
    cases = {
        "http://a.net/x": "block", "https://A.Example.NET/en/1": "allow", "http://example.com/de/1": "block",
        "http://shop.test/porn?x": "block", "http://shop.test/alphabet": "allow", "http://cheap-pills.test": "block",
        "http://shop.test/cheap": "allow", "no url": "allow", None: "allow", "http://xnet/a": "allow", "http://a.net": "allow",
    }
    pages = spark.createDataFrame([*enumerate(cases)], "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in urls.judge_urls(pages).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_conversations_read_back_from_examples(spark):
    # Made-up turns, some holding the template's own control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<\\|x"), (1, 1, "assistant", "a<|im_start|>b"), (1, 2, "assistant", None),
             (1, 3, "u%0A\nser", "end"), (2, 0, None, "<"), (None, 5, "assistant", "é\n")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert chat.prefix_examples(made).where("loss_end > loss_start").count() == 2
    found = {r["conv_id"]: r for r in chat.read_examples(chat.prefix_examples(made)).collect()}
    for conv in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for t in found[conv]["turns"]] == own
        assert found[conv]["trained"] == "".join(t for role, t in own if role == "assistant")


def test_near_duplicate_groups(docs, texts):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = by_id(simhash.near_duplicates(docs))
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert all(found[i]["print"] % 2**64 == p for i, p in prints.items())


@pytest.mark.parametrize("agree", [1, 2])
def test_trie_finds_every_link(spark, monkeypatch, agree):
    r = np.random.default_rng(3)
    base = r.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.unique([v ^ np.uint64(sum(1 << int(b) for b in r.choice(64, 3))) for v in base for _ in range(12)])
    edges = [64 * i // (4 + agree) for i in range(5 + agree)]
    monkeypatch.setattr(simhash, "block_plan", lambda *_: ([(a, b - a) for a, b in zip(edges, edges[1:])], agree))
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    links = components.components(simhash.near_links(rows)).collect()
    sets = np.arange(len(values))
    simhash.unite(sets, *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4))
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    own = {place[a]: place[b] for a, b in links}
    same = lambda group: len({*zip(sets.tolist(), group)}) == len({*group}) == len({*sets.tolist()})
    assert same([own.get(i, i) for i in range(len(values))])


def test_suffixes_are_in_order():
    r = random.Random(1)
    for _ in range(3000):
        s = [r.randrange(3) for _ in range(r.randint(0, 20))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_repeated_bytes(docs, texts):
    seen, found = set(), by_id(substrings.without_repeats(docs))
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        assert found[i]["kept"] == bytes(b for b, g in zip(data, gone) if not g)
        assert found[i]["n_spans"] == len(re.findall(b"\1+", gone))


def test_tokenizer_folder_is_a_parameter():
    assert bpe.tokenizer_path("/some/folder") == os.path.join("/some/folder", bpe.VOCABULARY_FILE)
