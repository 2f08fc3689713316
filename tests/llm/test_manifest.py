"""The manifest against a plain one built document by document. All documents are
made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pagetrail.llm.manifest import verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text=None):
    values = [*row[:4], row[4] if text is None else text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """The root, and each node's siblings on the way there as (left, right) pairs."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            start = at // 8 * 8
            for i in members[at]:
                paths[i].append((nodes[start:at], nodes[at + 1:start + 8]))
        members = [sum(members[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def manifest(rows, received):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0)):
        trees.setdefault(row[2], []).append(row)
    grown = {lang: grow([leaf(r) for r in found]) for lang, found in trees.items()}
    root, above = grow([subroot for subroot, _ in grown.values()])
    want = {}
    for (lang, (subroot, paths)), upper in zip(grown.items(), above):
        for row, path in zip(trees[lang], paths):
            node = leaf(row, received(row))
            for left, right in path + upper:
                node = digest("".join([*left, node, *right]))
            proof = digest("".join("".join(left + right) for left, right in path + upper))
            want[row[0], lang] = (leaf(row), subroot, root, proof, node, node == root)
    return want


def ids(kind, rng, n):
    return {"dense": range(n), "wide": [rng.randrange(-2 ** 63 + 1, 2 ** 63) for _ in range(n)],
            "clustered": [*range(-70, n - 100), *(10 ** 12 + 64 * i for i in range(30))]}[kind]


@pytest.mark.parametrize("kind", ["dense", "wide", "clustered"])
def test_equals_a_plain_tree(spark, kind):
    rng = random.Random(kind)
    langs = [None, "", "é", "de"] + [f"x{i}" for i in range(7)]
    rows = [(i, "s", rng.choice([*langs, "en", "en", "en", "en", "en"]), 3, f"Text {i}", "own", "own")
            for i in ids(kind, rng, 400)]
    rows += [(None, None, "en", None, None, None, None), (None, None, None, 1, "", None, None), (7, "s", "one", 0, "Ä" * 10 ** 6, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    lowered = lambda r: None if r[4] is None else r[4].lower() if (r[0] or 0) % 3 == 0 and "Ä" not in r[4] else r[4]
    received = F.when((F.coalesce("doc_id", F.lit(0)) % 3 == 0) & ~F.contains("text", F.lit("Ä")), F.lower("text")).otherwise(F.col("text"))
    got = verify_documents(docs, received).collect()
    assert len(got) == len(rows)
    want = manifest(rows, lowered)
    assert {(r["doc_id"], r["lang"]): tuple(r)[2:] for r in got} == want
    assert 0 < sum(r["verified"] for r in got) < len(got)


def test_repeated_rows_one_row_and_none(spark):
    rows = [(1, "s", "en", 3, "a", "", ""), (1, "s", "en", 3, "a", "", ""), (1, "s", "en", 3, "b", "", ""), (2, "s", "en", 3, "a", "", "")]
    got = {r["doc_id"]: r for r in verify_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [1, 2] and all(r["verified"] for r in got.values())
    assert got[1]["leaf"] == min(leaf(r) for r in rows[:3])
    alone = verify_documents(spark.createDataFrame(rows[3:], SCHEMA)).collect()
    assert [(r["leaf"], r["root"], r["proof_sha256"]) for r in alone] == [(leaf(rows[3]), leaf(rows[3]), digest(""))]
    assert verify_documents(spark.createDataFrame([], SCHEMA)).count() == 0
