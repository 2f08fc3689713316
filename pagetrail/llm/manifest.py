"""A Merkle manifest of a document table: a digest for every document and one
root for the whole table, so that a received copy of any document can be checked
against the root without the others.

The documents of a language form a tree, ordered by document id. Every eight
neighbours become their common digest until one is left. The languages' digests
form the top tree in the same way.

A document's place in its tree comes from a bitmap of the tree's ids: the number
of ids below its own. The bitmap holds only words with a bit set, and
directories count the bits of every 1,024 entries of the level below. So no task
sorts documents, however many one language has or how its ids are spread."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetrail.sources.stored import keep, number_rows

#: Neighbours that share a digest, as a power of two.
RUN_BITS = 3
#: Ids in a word of a bitmap, and entries that a directory counts as one; powers of two.
WORD_BITS, ENTRY_BITS = 6, 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Stands for a null id, which comes first.
NO_ID = -(1 << 63)


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and the
    value, or as ``-`` if null. Different rows never give the same input."""
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def _directory(entries: DataFrame, span: int) -> DataFrame:
    """Add to entries ``(tree, at, ones)`` the bits ``before`` them in their tree.
    ``span`` is the largest distance between two values of ``at``."""
    ahead = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    bits = F.coalesce(F.sum("ones").over(ahead.partitionBy("tree", "upper")), F.lit(0))
    if span < 1 << ENTRY_BITS:
        return entries.withColumn("upper", F.lit(0)).withColumn("before", bits).drop("upper")
    entries = entries.withColumn("upper", F.shiftright("at", ENTRY_BITS))
    sums = entries.groupBy("tree", F.col("upper").alias("at")).agg(F.sum("ones").alias("ones"))
    above = _directory(sums, (span >> ENTRY_BITS) + 1).select(
        "tree", F.col("at").alias("upper"), F.col("before").alias("outside"))
    return (entries.withColumn("before", bits).join(above, ["tree", "upper"])
            .withColumn("before", F.col("before") + F.col("outside")).drop("upper", "outside"))


def add_positions(rows: DataFrame) -> DataFrame:
    """Add to rows of ``tree`` and a ``key`` that no other row of the tree has the
    number of smaller keys, ``position``, and of all keys there, ``size``."""
    word, place = F.shiftright("key", WORD_BITS), f"cast(key & {(1 << WORD_BITS) - 1} as int)"
    bitmaps = keep(rows.groupBy("tree", word.alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, {place})")).alias("bits"))
                   .withColumn("ones", F.bit_count("bits").cast("long")), "id-bitmaps")
    ends = bitmaps.agg(F.min("at"), F.max("at")).first()
    sizes = bitmaps.groupBy("tree").agg(F.sum("ones").alias("size"))
    ranked = _directory(bitmaps, (ends[1] or 0) - (ends[0] or 0)).join(sizes, "tree").drop("ones")
    below = F.bit_count(F.col("bits").bitwiseAND(F.expr(f"~shiftleft(-1L, {place})")))
    return (rows.withColumn("at", word).join(ranked, ["tree", "at"])
            .withColumn("position", F.col("before") + below).drop("at", "bits", "before"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All runs of the trees, level by level, and the roots ``(tree, digest, height)``.
    Nodes are ``(tree, position, size, digest, ...)``; a run is ``(tree, parent,
    members, size)``, where ``size`` is that of the members' level.

    A parent's members fill an array by their places, so that levels need no
    order among their rows."""
    levels, roots = [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return levels, reduce(DataFrame.union, roots)
        own = [c for c in nodes.columns if c not in ("tree", "position", "size")]
        runs = keep(nodes.groupBy("tree", F.shiftright("position", RUN_BITS).alias("parent"))
                    .agg(F.array_sort(F.collect_list(F.struct("position", *own))).alias("members"),
                         F.first("size").alias("size")), "runs")
        levels.append(runs)
        nodes = runs.select("tree", F.col("parent").alias("position"),
                            F.shiftright(F.col("size") + (1 << RUN_BITS) - 1, RUN_BITS).alias("size"),
                            F.sha2(F.array_join("members.digest", ""), 256).alias("digest"))


def _add_paths(nodes: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The nodes that the trees grew from, with the columns of their roots ``(tree,
    height, path, ...)``. To the path each level adds the digests to the ``left`` and
    to the ``right`` in the run, joined."""
    found = nodes.where("size = 1").drop("size").join(roots.where("height = 0"), "tree")
    digests = F.col("members.digest")
    places = F.transform("members", lambda m, i: F.struct(
        m.alias("member"), F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
        F.array_join(F.slice(digests, i + 2, F.lit(1 << RUN_BITS)), "").alias("right")))
    above = roots.where("false").withColumn("parent", F.lit(0).cast("long"))
    for level in range(len(levels) - 1, -1, -1):
        # Lower trees begin at a lower level.
        above = above.unionByName(roots.where(F.col("height") == level + 1).withColumn("parent", F.lit(0).cast("long")))
        below = (levels[level].drop("size").join(above, ["tree", "parent"]).withColumn("place", F.explode(places))
                 .withColumn("path", F.concat(F.array(F.struct("place.left", "place.right")), "path")))
        above = below.select("tree", F.col("place.member.position").alias("parent"), *[c for c in roots.columns if c != "tree"])
    if levels:
        found = found.unionByName(below.select("tree", "place.member.*", *[c for c in roots.columns if c != "tree"]))
    return found


def verify_documents(documents: DataFrame, received: Column | str = "text") -> DataFrame:
    """Build the manifest of ``documents`` and check a received text of each against
    it: ``(doc_id, lang, leaf, subroot, root, proof_sha256, folded_root, verified)``.

    ``leaf`` is the document's digest, ``subroot`` its language's and ``root`` that of
    all. ``proof_sha256`` is the digest of the proof: the other members of each run
    on the way to the root. ``folded_root`` is the root that follows from the
    received text and the proof; the text is ``verified`` if it is the root.

    Null values, languages and ids have digests of their own, and null languages
    and ids come first. Rows that share language and id count as one, that with the
    smallest digest. A text of any length is read once, and only digests are
    shuffled. An empty table gives an empty result; other columns are ignored."""
    received = F.col(received) if isinstance(received, str) else received
    fields = [F.col(c) for c in FIELDS]
    # The mark before a language keeps null apart from the empty text, and first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    digests = documents.select(
        tree.alias("tree"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
        F.struct(leaf_digest(*fields).alias("leaf"), leaf_digest(*fields[:-1], received).alias("claimed"),
                 "doc_id", "lang").alias("row"))
    single = keep(digests.groupBy("tree", "key").agg(F.min("row").alias("row")).select("tree", "key", "row.*"), "leaves")
    leaves = keep(add_positions(single).drop("key"), "placed-leaves")
    leaves = leaves.withColumnRenamed("leaf", "digest")
    levels, roots = _grow(leaves)

    subroots = keep(number_rows(roots, "tree"), "subroots")
    top = subroots.select(F.lit("all").alias("tree"), "position", F.lit(subroots.count()).alias("size"), "digest",
                          F.struct("tree", "height", F.col("digest").alias("subroot")).alias("language"))
    top_levels, top_roots = _grow(top)
    start = top_roots.select("tree", "height", F.col("digest").alias("root"),
                             F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    tops = keep(_add_paths(top, top_levels, start).select("language.*", "root", "path"), "subroot-paths")

    proof = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("claimed"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    return (_add_paths(leaves, levels, tops)
            .select("doc_id", "lang", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
