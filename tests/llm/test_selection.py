"""Importance resampling, quality rules, sharding, archives and tool calls.
All texts, pages and calls are made up for the tests."""

import base64
import hashlib
import json
import random
import re
import sys
from functools import lru_cache

import pytest
import zstandard
from pyspark.sql import functions as F

from pagetrail.llm import host_rules, importance, sharding, tool_calls, warc

DOCS = "doc_id long, text string, source string, kept string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "own column") for i, t, s in rows], DOCS)


def sentence(rng, n=80):
    return " ".join(rng.choice(["tree", "river", "stone", "walks", "the", "a", "of", "green"]) + str(rng.randint(0, 9))
                    for _ in range(n))


def test_resampling_drops_text_unlike_the_target(spark):
    rng = random.Random(0)
    good = [(i, sentence(rng), "s") for i in range(300)]
    bad = [(1000 + i, " ".join(f"{w} $$$" for w in sentence(rng).split()), "s") for i in range(60)]
    docs = documents(spark, [*good, *bad, (5000, None, "s"), (None, "", None), good[0]])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)] + [(1000, 0), (None, 1)], "doc_id long, quality int")
    verdict = {r["doc_id"]: r["kept"] for r in importance.resample(docs, labels).collect()}
    held_out = [verdict[i] for i in range(1, 300, 2)]
    assert all(held_out) and not any(verdict[1000 + i] for i in range(60))
    kept = importance.keep_drawn(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == sum(verdict.values()) + 1
    assert importance.keep_drawn(docs, labels.where("false")).count() == docs.count()
    assert importance.keep_drawn(docs.where("false"), labels).count() == 0


def test_resampling_drops_short_text_unlike_the_target(spark):
    rng = random.Random(4)
    good = [(i, sentence(rng, 8 if i % 3 == 0 else 80), "s") for i in range(600)]
    bad = [(1000 + i, " | ".join(f"x{rng.randint(0, 30)}" for _ in range(4)), "s") for i in range(40)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 600, 2)] + [(1000 + i, 0) for i in range(0, 40, 2)],
                                   "doc_id long, quality int")
    docs = documents(spark, [*good, *bad])
    verdict = {r["doc_id"]: r["kept"] for r in importance.resample(docs, labels).collect()}
    assert sum(verdict[i] for i in range(1, 600, 2)) >= 297
    assert not any(verdict[1000 + i] for i in range(1, 40, 2))
    found = {(r["short"], r["quality"]): r for r in importance.held_out_accuracy(docs, labels).collect()}
    assert set(found) == {(True, 0), (True, 1), (False, 1)}
    assert found[True, 0]["n_right"] == found[True, 0]["n"] > 0


def test_draws_follow_the_weights(spark):
    weights = {"a": 1, "b": 2, "c": 5}
    scores = spark.range(6000).select("id", *[(F.log(F.lit(w)) + importance.gumbel("id", F.lit(name))).alias(name)
                                              for name, w in weights.items()])
    first = scores.select(F.when((F.col("a") > F.col("b")) & (F.col("a") > F.col("c")), "a")
                          .when(F.col("b") > F.col("c"), "b").otherwise("c").alias("first")).groupBy("first").count()
    assert {r["first"]: r["count"] / 6000 for r in first.collect()} == pytest.approx({"a": 1 / 8, "b": 2 / 8, "c": 5 / 8}, abs=0.03)


def test_a_number_of_documents_is_drawn(spark):
    rng = random.Random(13)
    docs = documents(spark, [(i, sentence(rng), "s") for i in range(90)] + [(100 + i, "| # " * 40, "s") for i in range(10)])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 90, 2)], "doc_id long, quality int")
    draws = [{r["doc_id"] for r in importance.keep_drawn(docs, labels, 30, seed).collect()} for seed in (0, 1)]
    assert [len(d) for d in draws] == [30, 30] and draws[0] != draws[1] and max(draws[0] | draws[1]) < 100
    assert importance.keep_drawn(docs, labels, 0).count() == 0 and importance.keep_drawn(docs, labels, 500).count() == 100


def test_resampling_keeps_a_large_group_of_copies(spark):
    rng = random.Random(9)
    copied = sentence(rng, 250)
    docs = documents(spark, [(i, sentence(rng), "s") for i in range(400)] + [(1000 + i, copied, "s") for i in range(100)])
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int")
    assert importance.keep_drawn(docs, labels).where("doc_id >= 1000").count() == 100


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    made = ["", None, "a b", "a b c a b c", "x x x x x x", "\n\n \n", "one\ntwo\none\n one\n", "#tag & <b>|%$*"]
    made += ["".join(rng.choice(["a ", "b ", "c", " ", "\n", "é ", "\xa0", "#", "\t"]) for _ in range(rng.randint(0, 200)))
             for _ in range(150)]
    got = {r["doc_id"]: r for r in host_rules.count_documents(
        documents(spark, [(i, t, "s") for i, t in enumerate(made)])).collect()}
    for i, text in enumerate(made):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_symbols"], got[i]["n_dup_lines"],
                got[i]["n_repeat_words"]) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_hosts_fail_by_their_documents(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng), "fine") for i in range(60)] + [(100 + i, "short", "bad") for i in range(60)]
    rows += [(200, sentence(rng), "bad"), (201, "short", "new"), (202, sentence(rng), "new"), (203, sentence(rng), None)]
    docs = documents(spark, rows)
    kept = host_rules.keep_good(docs)
    assert kept.columns == docs.columns
    # A single failure doesn't condemn a small host; the good text of a bad host goes.
    assert {r["doc_id"] for r in kept.collect()} == {*range(60), 202, 203}
    assert {r["doc_id"] for r in host_rules.count_documents(docs).where("kept").collect()} == {*range(60), 202, 203}
    assert host_rules.keep_good(docs.where("false")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 97, 1000])
def test_permutation_reaches_every_number_once(spark, size):
    got = [r[0] for r in spark.range(size).select(sharding.permute(F.col("id"), size, seed=3)).collect()]
    assert sorted(got) == list(range(size))
    assert size < 10 or got != sorted(got)


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "é" * (i % 7), "s") for i in range(130)] + [(5, "é" * 5, "s")] * 3 + [(None, None, None)]
    got = sharding.shard_documents(documents(spark, rows)).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == 134 and set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {3, 4}
    assert [(r["size"], r["text_crc32"]) for r in got if r["doc_id"] is None] == [(16, 0)]
    again = sharding.shard_documents(documents(spark, rows[::-1]).repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


PAGES = "page_id long, url string, html string, payload string"


@pytest.mark.parametrize("enough", [True, False])
def test_archives_give_back_pages(spark, scratch, monkeypatch, enough):
    if enough:
        monkeypatch.setattr(warc, "DICTIONARY_BYTES", 1024)
    rng = random.Random(6)
    long = "<p>é " + "same " * 40
    rows = [(i, f"http://x/{i}", f"<html>{sentence(rng)}</html>") for i in range(200)]
    rows += [(9001, "http://x/a\r\nWARC-Type: hoax", long), (9000, None, long), (9002, "b", long), (None, "c", long),
             (9000, None, long), (9003, "", "short"), (9004, "", "short"), (9005, "", None), (9006, "", "\r\n\r\n" * 9)]
    pages = spark.createDataFrame([(*r, "own column") for r in rows], PAGES)
    assert bool(warc.train_dictionary(pages)) == enough
    got = warc.read_archives(warc.write_archives(pages, f"file://{scratch}")).collect()
    assert len(got) == len(rows)
    by_id = {r["page_id"]: r for r in got}
    for page_id, url, html in rows:
        r, data = by_id[page_id], (html or "").encode()
        assert r["payload_bytes"] == len(data)
        shared = html == long and page_id != 9000
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9000) if shared else ("response", None))
        assert r["payload"] is None if shared else bytes(r["payload"]) == data
    assert by_id[9001]["url"] == "http://x/a%0D%0AWARC-Type: hoax"
    assert warc.read_archives(warc.write_archives(pages.where("false"), f"file://{scratch}")).count() == 0


def test_archives_of_other_makers_are_read(spark, scratch):
    body = "<p>größer</p>".encode()
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    record = lambda kind, more, block: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID:<urn:uuid:{kind}>\r\n{more}"
                                        f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    http = "Content-Type: application/http; msgtype=response\r\n"
    records = [record("warcinfo", "Content-Type: application/warc-fields\r\n", b"software: made up\r\n"),
               record("request", http, b"GET / HTTP/1.1\r\nHost: x\r\n\r\n"),
               record("response", f"{http}WARC-Payload-Digest: sha1:{sha1}\r\n", b"HTTP/1.1 200\r\nX-Long: a\r\n b\r\n\r\n" + body),
               record("revisit", http + "WARC-Refers-To: <urn:uuid:response>\r\n", b"HTTP/1.1 304 Not Modified\r\n\r\n")]
    packer = zstandard.ZstdCompressor()
    with open(f"{scratch}/own.warc.zst", "wb") as file:
        file.writelines(map(packer.compress, records))
    got = warc.read_archives(spark.createDataFrame([(f"file://{scratch}/own.warc.zst",)], "path string")).collect()
    assert [(r["record_id"], r["page_id"], r["record_type"], r["payload_bytes"]) for r in got] == [
        ("urn:uuid:warcinfo", None, "warcinfo", 19), ("urn:uuid:request", None, "request", 0),
        ("urn:uuid:response", None, "response", len(body)), ("urn:uuid:revisit", None, "revisit", None)]
    assert (bytes(got[2]["payload"]), got[2]["payload_digest"]) == (body, f"sha1:{sha1}")
    with pytest.raises(ValueError):
        warc.parse_record(records[2].replace(b"gr", b"Gr"))


def test_dictionary_depends_on_the_pages_alone(spark):
    rng = random.Random(12)
    pages = spark.createDataFrame([(i, "u", sentence(rng, 300), "") for i in range(400)], PAGES)
    assert warc.train_dictionary(pages.repartition(1)) == warc.train_dictionary(pages.repartition(40, "html")) != b""


def test_damaged_records_are_refused():
    record = warc.format_record(1, "u", b"payload", "0" * 64, None, "2026-01-01T00:00:00Z")
    for damaged in (record, record[:-5] + record[-4:], record.replace(b"WARC/1.1", b"HTTP/1.1"), b""):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


MESSAGES = "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, needs array<string>"
SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "number"}, "b": {"type": "array"}}}}


@pytest.mark.parametrize("schema, good, bad", [
    ({"anyOf": [{"type": "string"}, {"type": "null"}]}, None, 1),
    ({"oneOf": [{"minimum": 1}, {"maximum": 3}]}, 5, 2),
    ({"allOf": [{"minimum": 1}, {"maximum": 3}]}, 2, 5),
    ({"not": {"type": "string"}}, 1, "a"),
    ({"const": 1}, 1.0, True),
    ({"enum": [1, "a"]}, "a", True),
    ({"pattern": "^a+$"}, "aa", "ab"),
    ({"minLength": 2, "maxLength": 3}, "éé", "é"),
    ({"exclusiveMinimum": 0}, 1, 0),
    ({"exclusiveMaximum": 9}, 8, 9),
    ({"minItems": 1, "uniqueItems": True}, [1, True], [1, 1.0]),
    ({"additionalProperties": {"type": "integer"}}, {"a": 1}, {"a": "b"}),
    ({"$defs": {"n": {"items": {"$ref": "#/$defs/n"}, "type": "array"}}, "$ref": "#/$defs/n"}, [[], [[]]], [[1]]),
])
def test_schema_keywords(schema, good, bad):
    tool_calls.check_schema(schema)
    assert tool_calls.schema_error(good, schema) is None
    assert tool_calls.schema_error(bad, schema)


@pytest.mark.parametrize("schema", [
    {"properties": {"a": {"multipleOf": 2}}}, {"$ref": "http://x/y"}, {"$ref": "#/$defs/a"}, {"$ref": "#"}, {"pattern": "("},
    {"type": "text"}, {"items": [{}]}])
def test_schemas_that_cannot_be_applied_are_refused(schema):
    with pytest.raises(ValueError):
        tool_calls.check_arguments("name", "arguments", {"a": schema})


def test_calls_are_linked_ordered_and_checked(spark):
    call = lambda conv, turn, name, args, needs=(): (conv, turn, "call", None, f"c{turn}", name, args, list(needs))
    answer = lambda conv, turn, to, text: (conv, turn, "result", text, to, None, None, None)
    rows = [call(1, 0, "add", '{"b": [1.0, "é"], "a": 2.50}', ["c2"]), call(1, 2, "add", '{"a":1}'), answer(1, 3, "c2", "two"),
            answer(1, 4, "c0", 'say "hi"'), answer(1, 5, "c0", "late"), call(1, 6, "add", "{bad"), call(1, 7, "sub", "{}"),
            call(1, 8, "add", "{}", ["c9"]), call(1, 9, "add", '{"a":true}', ["c8"]), answer(2, 1, "c0", "elsewhere"),
            call(2, 0, "add", '{"a":1}'), call(2, 5, "add", '{"a":1}'), call(None, 1, "add", "{}"), call(1, 2, "add", '{"a":1}')]
    got = {(r["conv_id"], r["call_id"]): r for r in tool_calls.link_calls(spark.createDataFrame(rows, MESSAGES), SCHEMAS).collect()}
    assert len(got) == 8
    assert got[1, "c0"]["json"] == '{"arguments":{"a":2.5,"b":[1,"é"]},"id":"c0","name":"add","result":"say \\"hi\\""}'
    assert json.loads(got[1, "c6"]["json"])["arguments"] is None
    assert {k[1]: r["error"] for k, r in got.items() if k[0] == 1} == {
        "c0": None, "c2": None, "c6": "arguments: not JSON", "c7": "unknown tool", "c8": "arguments.a: missing",
        "c9": "arguments.a: not of type number"}
    assert (got[2, "c0"]["error"], got[2, "c5"]["error"]) == (None, "no result")
    order = sorted((r["position"], k[1]) for k, r in got.items() if k[0] == 1)
    assert order == list(enumerate(["c2", "c6", "c7", "c0", "c8", "c9"]))
    assert got[1, "c8"]["level"] is None
    assert tool_calls.link_calls(spark.createDataFrame([], MESSAGES), SCHEMAS).count() == 0


@pytest.mark.parametrize("block", [3, 1 << 14])
def test_levels_equal_the_longest_chain_of_needs(spark, monkeypatch, block):
    monkeypatch.setattr(tool_calls, "BLOCK_CALLS", block)
    rng = random.Random(8)
    needs = {(1, "a"): ["b"], (1, "b"): ["c"], (1, "c"): ["a"], (1, "d"): ["a"], (1, "e"): ["none"], (1, "f"): []}
    for conv in (2, 3):
        names = [f"c{i}" for i in range(14)]
        rng.shuffle(names)  # so that needs also point to later turns
        for i, name in enumerate(names):
            needs[conv, name] = rng.sample(names[:i], min(i, rng.randrange(4)))
    needs |= {(4, f"c{i}"): [f"c{i - 1}"] * 2 if i else [] for i in range(9 if block == 3 else 400)}

    @lru_cache(None)
    def level(conv, name, above=frozenset()):
        if (conv, name) not in needs or name in above:
            return None
        found = [level(conv, n, above | {name} if conv == 1 else above) for n in needs[conv, name]]
        return None if None in found else 1 + max(found, default=-1)

    sys.setrecursionlimit(5000)
    rows = [(c, int(n[1:] or 0) if n[1:] else 0, n, wanted) for (c, n), wanted in needs.items()]
    calls = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, call_id string, needs array<string>")
    got = {(r["conv_id"], r["call_id"]): r["level"] for r in tool_calls.call_levels(calls).collect()}
    assert got == {k: level(*k) for k in needs if level(*k) is not None}
