"""A Merkle manifest of a dataset: a digest of every row, a tree over them for each source, and a proof for each row.

Rows are leaves, three consecutive nodes have a parent, and the sources' roots are the leaves of one more tree, whose root
stands for the whole dataset.  Whoever knows the root can check a row with the row's proof alone.

Trees are built and proofs are made tile by tile; a tile is 243 consecutive nodes.  The nodes that the proofs of its rows
need lie inside it, or beside the path from its own root upwards.  So a tile lists the coordinates of those few missing
nodes, fetches them once, derives the nodes inside it once, and puts each row's proof together from both.

A proof is an array with an element for each level, from the leaf up: the digests left and right of the own node in its run
of three, each side as one string."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.corpus import table
from fleetcast.session import shared_dir

ARITY = 3
#: Levels inside a tile.
TILE_LEVELS = 5
TILE = ARITY**TILE_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field with its length in bytes in front, a null as ``-``, so no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``pos``, their place in their tree by ``order``, and the tree's ``size``.

    Rows are sorted over all tasks by ranges, so a tree may hold any share of them; only the counts of each range meet."""
    keys = ["tree", *order, "digest"]
    rows = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    rows = rows.checkpoint().withColumn("range", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(runs, ["tree", "range"]).select("tree", "size", (F.col("at") + F.col("shift")).alias("pos"), "digest", "row")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(1), F.size(nodes), F.lit(ARITY))
    return F.transform(runs, lambda start: F.sha2(F.array_join(F.slice(nodes, start, ARITY), ""), 256))


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree."""
    return reduce(lambda h, level: h + (size > ARITY**level).cast("int"), range(1, 40), (size > 1).cast("int"))


def _with_levels(tiles: DataFrame, base: int) -> DataFrame:
    """``levels``: the sorted nodes of a tile, whose lowest are on level ``base``, and all their ancestors inside it."""
    inside = F.slice(F.array(*map(F.lit, range(TILE_LEVELS))), 1, F.least(F.lit(TILE_LEVELS), F.col("height") - base))
    up = F.aggregate(
        inside, F.array(F.col("nodes.digest")), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))
    )
    return tiles.withColumn("levels", up)


def _tiles(nodes: DataFrame, place: str, *more: str) -> DataFrame:
    members = F.array_sort(F.collect_list(F.struct(place, "digest", *more)))
    return nodes.groupBy("tree", "size", "height", F.expr(f"{place} div {TILE}").alias("tile")).agg(members.alias("nodes"))


def _upper_nodes(tiles: DataFrame) -> DataFrame:
    """``tree, height, level, idx, digest`` of every node that no leaf tile can derive by itself, and of all roots.

    Each turn takes the tiles' own roots together to tiles of the next five levels: a 243rd of the rows."""
    top = F.element_at(F.element_at("levels", -1), 1)
    roots = tiles.select("tree", "size", "height", F.col("tile").alias("idx"), top.alias("digest"))
    low = F.col("height") < TILE_LEVELS
    found = [roots.where(low).select("tree", "height", F.col("height").alias("level"), "idx", "digest")]
    level, highest = TILE_LEVELS, tiles.agg(F.max("height")).first()[0] or 0
    roots = roots.where(~low)
    while level <= highest:
        grown = _with_levels(_tiles(roots, "idx"), level).drop("nodes").checkpoint()
        each = grown.select("*", F.posexplode("levels").alias("up", "row")).where(F.col("up") < TILE_LEVELS)
        each = each.select("tree", "height", "tile", "up", F.posexplode("row").alias("i", "digest"))
        first = F.element_at(F.array(*[F.lit(ARITY ** (TILE_LEVELS - u)) for u in range(TILE_LEVELS)]), F.col("up") + 1)
        found.append(each.select("tree", "height", (F.col("up") + level).alias("level"), (F.col("tile") * first + F.col("i")).alias("idx"), "digest"))
        roots = grown.where(F.col("height") >= level + TILE_LEVELS).select("tree", "size", "height", F.col("tile").alias("idx"), top.alias("digest"))
        level += TILE_LEVELS
    return reduce(DataFrame.unionByName, found).checkpoint()


def _missing(tiles: DataFrame) -> DataFrame:
    """``tree, tile, level, idx, side``: the nodes beside the path from each tile's root to its tree's root."""
    above = tiles.select("tree", "size", "height", "tile").where(F.col("height") > TILE_LEVELS)
    steps = above.withColumn("level", F.explode(F.sequence(F.lit(TILE_LEVELS), F.col("height") - 1)))
    span = lambda level: F.pow(F.lit(float(ARITY)), level).cast("long")
    own = F.floor(F.col("tile") / span(F.col("level") - TILE_LEVELS))
    steps = steps.withColumns({"own": own, "width": F.ceil(F.col("size") / span(F.col("level")))})
    run = F.col("own") - F.col("own") % ARITY
    steps = steps.withColumn("idx", F.explode(F.sequence(run, F.least(run + ARITY, F.col("width")) - 1)))
    return steps.where("idx != own").select("tree", "tile", "level", "idx", (F.col("idx") < F.col("own")).alias("before"))


def _beside(nodes: Column, own: Column) -> Column:
    """What stands left and right of node ``own`` (from 0) in its run."""
    place = own % ARITY
    left, right = F.slice(nodes, own - place + 1, place), F.slice(nodes, own + 2, F.lit(ARITY - 1) - place)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def grow(leaves: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Trees over ``leaves`` (``tree, digest, row`` and the columns of ``order``): their tiles, each with the part of its
    rows' proofs that lies above it, and ``tree, root``."""
    placed = _placed(leaves, order).withColumn("height", _height(F.col("size")))
    tiles = _with_levels(_tiles(placed, "pos", "row"), 0).checkpoint()
    nodes = _upper_nodes(tiles)
    fetched = _missing(tiles).join(nodes.drop("height"), ["tree", "level", "idx"])
    side = lambda before: F.array_join(F.transform(F.filter("near", lambda n: n["before"] == before), lambda n: n["digest"]), "")
    per_level = fetched.groupBy("tree", "tile", "level").agg(F.array_sort(F.collect_list(F.struct("idx", "before", "digest"))).alias("near"))
    # The last run of a level may be a single node: it has no siblings, but still a parent.
    every = tiles.select("tree", "tile", "height").where(F.col("height") > TILE_LEVELS)
    every = every.select("tree", "tile", F.explode(F.sequence(F.lit(TILE_LEVELS), F.col("height") - 1)).alias("level"))
    steps = every.join(per_level, ["tree", "tile", "level"], "left").select(
        "tree", "tile", F.struct("level", F.coalesce(side(True), F.lit("")).alias("left"), F.coalesce(side(False), F.lit("")).alias("right")).alias("step")
    )
    paths = steps.groupBy("tree", "tile").agg(F.array_sort(F.collect_list("step")).alias("above"))
    strip = F.transform("above", lambda s: F.struct(s["left"].alias("left"), s["right"].alias("right")))
    tiles = tiles.join(paths, ["tree", "tile"], "left").withColumn("above", F.coalesce(strip, F.array().cast("array<struct<left:string,right:string>>")))
    return tiles, nodes.where("level = height").select("tree", F.col("digest").alias("root"))


def expand(tiles: DataFrame) -> DataFrame:
    """Every row of the tiles with its ``leaf`` digest and whole ``proof``, and the tiles' other columns."""

    def proven(node: Column, i: Column) -> Column:
        inside = [
            F.when(F.size("levels") > level + 1, _beside(F.element_at("levels", level + 1), F.floor(i / ARITY**level).cast("int")))
            for level in range(TILE_LEVELS)
        ]
        proof = F.concat(F.filter(F.array(*inside), lambda s: s.isNotNull()), F.col("above"))
        return F.struct(node["row"].alias("row"), node["digest"].alias("leaf"), proof.alias("proof"))

    rest = [c for c in tiles.columns if c not in ("size", "height", "tile", "nodes", "levels", "above")]
    return tiles.select(*rest, F.explode(F.transform("nodes", proven)).alias("found")).select(*rest, "found.*")


def with_proofs(docs: DataFrame, fields: Sequence[str] = FIELDS, *, source: str = "source", order: str = "doc_id", keep: Column | None = None) -> DataFrame:
    """``row, leaf, proof, subroot, root`` of every row of ``docs``.

    ``row`` holds ``keep``, by default the ``order`` column.  Rows of a source are put in ``order``, nulls first; equal
    ones in the order of their digests, so repeated rows are leaves side by side.  A null source is a source of its own and
    comes first.  An empty table has no rows and no root."""
    shared_dir(docs.sparkSession)
    name = F.col(source).cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit(":"), name), F.lit("")).alias("tree"), F.col(order).alias("by"),
        row_digest(*map(F.col, fields)).alias("digest"), F.struct(F.col(order) if keep is None else keep).alias("row"),
    )
    tiles, subroots = grow(leaves, ["by"])
    sources, roots = grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("by"), F.col("root").alias("digest"), F.struct("tree").alias("row")), ["by"])
    above = expand(sources).select(
        F.col("row.tree").alias("tree"), F.col("leaf").alias("subroot"), F.col("proof").alias("last")
    )
    tiles = tiles.join(above, "tree").withColumn("above", F.concat("above", "last")).drop("last")
    tiles = tiles.withColumn("root", roots.select("root").scalar())
    return expand(tiles).drop("tree")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the whole ``documents`` table, and whether it finds rows that lost their line breaks.

    Of the rows whose id has an even CRC-32, a copy without line breaks is held against the proof of the original."""
    docs = table(spark, tables_dir, "documents")
    broken = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.col("text").contains("\n")
    without = F.replace(F.col("text"), F.lit("\n"), F.lit(""))
    copy = F.when(broken, row_digest(*[without if f == "text" else F.col(f) for f in FIELDS]))
    found = with_proofs(docs.withColumn("copy", copy), keep=F.struct("doc_id", "copy").alias("of"))
    folded = fold(F.coalesce("row.of.copy", "leaf"), F.col("proof"))
    return found.select(
        "row.of.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
