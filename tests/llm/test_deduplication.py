"""Near copies by fingerprint against all pairs, and sketches against exact
shares of shingles. All texts are made up for the tests."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pagetrail.llm import simhash, sketch

SCHEMA = "doc_id long, text string, source string, fingerprint string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "s", "own column") for i, t in rows], SCHEMA)


def components(values):
    """Smallest id reachable by steps of two bits or less, from all pairs."""
    found = {i: i for i in range(len(values))}
    changed = True
    while changed:
        changed = False
        for a in found:
            for b in found:
                if (values[a] ^ values[b]).bit_count() <= 2 and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_fingerprint_counts_repeated_shingles():
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c a", "c a b", "a b c")]
    want = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > 4)
    assert simhash.text_fingerprint("A b\n C\ta  B c ") == want
    assert simhash.text_fingerprint("É x") == xxhash.xxh64_intdigest("É x".encode(), 42)
    assert simhash.text_fingerprint(" \n") == 0


def test_every_value_within_two_bits_shares_a_key(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(400):
        a = rng.getrandbits(64)
        pairs.append((a, a ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 2)))))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(a), signed(b)) for a, b in pairs], "a long, b long")
    met = df.select(F.arrays_overlap(simhash.segment_keys("a"), simhash.segment_keys("b")).alias("met"))
    assert met.where("met").count() == len(pairs)


@pytest.mark.parametrize("crowd", [100, 2])
def test_components_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(crowd)
    values = []
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.append(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 2, 3])))
    signed = [x - (1 << 64) if x >> 63 else x for x in values]
    stored = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    got = {r["doc_id"]: r["component_id"] for r in simhash.with_components(stored).collect()}
    assert got == components(values)


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "one two three four"), (2, "one two three four"), (2, "one two three four"), (7, None), (None, ""),
            (9, "something else altogether here"), (9, "and another text with that id"), (None, "without any id")]
    kept = simhash.keep_first(documents(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "fingerprint"]
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept.collect() if r["text"]) == [
        (-1, "without any id"), (2, "one two three four"), (9, "and another text with that id"),
        (9, "something else altogether here")]
    assert [r["doc_id"] for r in kept.where("text is null").collect()] == [7]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_sketches_estimate_containment(spark):
    rng = random.Random(1)
    long = [str(rng.random()) for _ in range(8000)]
    part, other = long[2000:4000], [str(rng.random()) for _ in range(3000)]
    df = spark.createDataFrame([(" ".join(long), " ".join(part), " ".join(other))], "a string, b string, c string")
    a, b, c = (sketch.sketch(F.col(x)) for x in "abc")
    both = sketch.merge_sketches(a, c)
    row = df.select(sketch.containment(a, b).alias("ab"), sketch.containment(a, c).alias("ac"),
                    sketch.containment(both, c).alias("merged"), F.size(a).alias("n")).first()
    assert (row["ab"], row["ac"], row["merged"]) == (1.0, 0.0, 1.0)
    assert row["n"] == pytest.approx(2000, rel=0.1)


def test_likeness_is_near_the_exact_share(spark):
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.random()}" for _ in range(n)]
    rows, want = [], []
    for n in range(100, 500, 2):
        words, same = fresh(n), rng.randrange(n)
        rows.append((" ".join(words), " ".join(words[:same] + fresh(n - same))))
        want.append(max(0, same - 4) / (n - 4))
    likeness = sketch.containment(sketch.sketch(F.col("a")), sketch.sketch(F.col("b")))
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness).collect()]
    errors = [abs(a - b) for a, b in zip(got, want)]
    assert sum(errors) / len(errors) < 0.05 and max(errors) < 0.25


def test_short_texts_are_found_in_long_ones(spark):
    rng = random.Random(2)
    long = [f"w{rng.random()}" for _ in range(3000)]
    rows = []
    for i in range(0, 80, 2):
        at = rng.randrange(2900)
        rows += [(i + 1, " ".join(long[at:at + 10])), (i, " ".join(long))]
    found = sketch.compare_edits(documents(spark, rows))
    assert {r["near_next"] for r in found.where("doc_id % 2 = 1").collect()} == {1.0}
    other = documents(spark, [(1, "ten words that stand nowhere in the long text below"), (0, " ".join(long))])
    assert {r["near_next"] for r in sketch.compare_edits(other).collect()} == {0.0}


def test_edits_take_the_next_document(spark):
    rows = [(5, "abcdefghi"), (5000, "xyz"), (1, ""), (None, None), (4999, "ärger, großer"), (4998, "xyz")]
    got = {r["doc_id"]: r for r in sketch.compare_edits(documents(spark, rows)).collect()}
    order = [(5000, "xyz"), (4999, "ärger, großer"), (4998, "xyz"), (5, "abcdefghi"), (1, ""), (None, "")]
    import hashlib
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id]["n_chars"] == len(text)
    assert got[5000]["fingerprint"] == got[4998]["fingerprint"]
    assert (got[None]["near_next"], got[1]["near_next"], got[1]["near_edited"]) == (0.0, 1.0, 1.0)
    assert sketch.compare_edits(documents(spark, [])).count() == 0
