"""The dataset manifest against trees built plainly in one list per source."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from fleetcast.llm import manifest
from fleetcast.llm.corpus import table


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def grown(nodes):
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i - i % 3
            path.append((nodes[start:i], nodes[i + 1 : start + 3]))
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def plain_manifest(rows):
    """By id: leaf, subroot, root, digest of the proof, and the root from a copy without line breaks if its id is chosen."""
    by_source = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        by_source.setdefault(r.source, []).append(r)
    groups = sorted(by_source.items(), key=lambda g: (g[0] is not None, (g[0] or "").encode()))
    trees = [grown([leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in g]) for _, g in groups]
    root, tops = grown([t[0] for t in trees])
    out = {}
    for (_, group), (subroot, paths), top in zip(groups, trees, tops):
        for r, path in zip(group, paths):
            chosen = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and r.text is not None
            node = leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text.replace("\n", "") if chosen else r.text)
            for left, right in path + top:
                node = digest(*left, node, *right)
            siblings = [d for left, right in path + top for d in left + right]
            out[r.doc_id] = (leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text), subroot, root, digest(*siblings), node, node == root)
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_document_proofs_equal_plain_trees(spark, root, which):
    found = {r[0]: tuple(r[1:]) for r in manifest.document_proofs(spark, f"{root}/{which}").collect()}
    expected = plain_manifest(table(spark, f"{root}/{which}", "documents").collect())
    assert found == expected and {r[-1] for r in expected.values()} == {True, False}


def test_trees_of_several_tiles(spark):
    """One source holds most rows; the others have one row, one tile and just over one tile."""
    source = F.expr("CASE WHEN id = 0 THEN NULL WHEN id <= 243 THEN 'b' WHEN id <= 487 THEN 'é' ELSE 'a' END")
    rows = spark.range(8000).select(
        F.col("id").alias("doc_id"), source.alias("source"), F.lit("x").alias("lang"), F.lit(None).cast("int").alias("n_chars"),
        F.concat(F.lit("a\n"), "id").alias("text"), F.lit(1).alias("tree"), F.lit(2).alias("size"), F.lit(3).alias("row"),
    )
    found = manifest.with_proofs(rows).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    expected = plain_manifest(rows.collect())
    assert {r.row.doc_id: (r.leaf, r.subroot, r.root) for r in found} == {i: e[:3] for i, e in expected.items()}
    assert all(r.folded == r.root for r in found)


def test_repeated_null_and_no_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(None, None, None, None, None)] * 4 + [(1, "a", "en", 1, "x")] * 3 + [(2, "a", None, 0, ""), (2, "a", None, 9, "y" * 300_000)]
    found = manifest.with_proofs(spark.createDataFrame(rows, schema))
    checked = found.where(manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert checked.count() == len(rows) and found.select("root").distinct().count() == 1
    assert manifest.with_proofs(spark.createDataFrame([], schema)).count() == 0
