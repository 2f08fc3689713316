"""Tool calls of conversations, linked with their results and written as
canonical JSON, ready for a chat template.

Input messages have the columns ``conv_id, turn, role, text, call_id, name,
arguments, needs``. A message of role ``call`` asks tool ``name`` for something:
``arguments`` is JSON and ``needs`` lists the calls whose results it uses. A
message of role ``result`` answers the call with the same ``call_id``."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from pagetrail.llm.arrow import in_batches
from pagetrail.session import run_dir
from pagetrail.sources.stored import keep, rank_rows

#: Calls of one conversation that a task orders at once.
BLOCK_CALLS = 1 << 14

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list,
          "null": type(None)}
# Keywords that hold schemas by name, in a list, or one.
_MAPS, _LISTS, _SINGLE = ("properties", "$defs", "definitions"), ("anyOf", "allOf", "oneOf"), ("items", "additionalProperties", "not")
# The last two lines constrain nothing.
_KEYWORDS = {*_MAPS, *_LISTS, *_SINGLE, "type", "enum", "const", "$ref", "required", "minimum", "maximum", "exclusiveMinimum",
             "exclusiveMaximum", "minLength", "maxLength", "pattern", "minItems", "maxItems", "uniqueItems",
             "title", "description", "default", "examples", "$schema", "$id", "$comment", "deprecated", "readOnly",
             "writeOnly"}


def canonical(value: object) -> str:
    """JSON with sorted keys and no white space, so that equal values have equal
    text. Whole numbers lose a fraction of zero."""
    def plain(x: object) -> object:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2 ** 53 else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _subschemas(schema: dict) -> list:
    """The schemas directly inside a schema."""
    found = [x for k in _MAPS for x in schema.get(k, {}).values()] + [x for k in _LISTS for x in schema.get(k, [])]
    return found + [schema[k] for k in _SINGLE if k in schema]


def _resolve(ref: str, root: dict | bool) -> dict | bool:
    if ref != "#" and not ref.startswith("#/"):
        raise ValueError(f"only references within the schema are supported: {ref}")
    found = root
    for key in ref.split("/")[1:]:
        key = unquote(key).replace("~1", "/").replace("~0", "~")
        try:
            found = found[int(key)] if isinstance(found, list) else found[key]
        except (KeyError, IndexError, ValueError, TypeError):
            raise ValueError(f"the schema has nothing at {ref}") from None
    return found


def check_schema(schema: dict | bool) -> None:
    """Raise ``ValueError`` for a schema that ``schema_error`` can't apply in full."""
    waiting, seen = [(schema, ())], set()
    while waiting:
        part, refs = waiting.pop()
        if isinstance(part, bool) or (id(part), refs) in seen:
            continue
        seen.add((id(part), refs))
        if not isinstance(part, dict) or isinstance(part.get("items"), list):
            raise ValueError(f"not a supported schema: {part}")
        if unknown := set(part) - _KEYWORDS:
            raise ValueError(f"schema keywords that are not supported: {', '.join(sorted(unknown))}")
        kinds = part.get("type", [])
        if unknown := set([kinds] if isinstance(kinds, str) else kinds) - set(_TYPES):
            raise ValueError(f"unknown type: {', '.join(sorted(unknown))}")
        if "pattern" in part:
            try:
                re.compile(part["pattern"])
            except re.error as e:
                raise ValueError(f"pattern {part['pattern']}: {e}") from None
        # Schemas that hold for the same value must not lead back to themselves.
        same = [x for k in ("anyOf", "allOf", "oneOf") for x in part.get(k, [])] + [part[k] for k in part if k == "not"]
        if "$ref" in part:
            if part["$ref"] in refs:
                raise ValueError(f"{part['$ref']} refers to itself")
            waiting.append((_resolve(part["$ref"], schema), (*refs, part["$ref"])))
        waiting += [(x, refs if any(x is y for y in same) else ()) for x in _subschemas(part)]


def schema_error(value: object, schema: dict | bool, at: str = "arguments", root: dict | bool | None = None) -> str | None:
    """The first way in which a value departs from a JSON schema, or None. Knows
    the keywords that ``check_schema`` lets pass; references are looked up in
    ``root``, by default the schema itself."""
    root = schema if root is None else root
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    fails = lambda part: schema_error(value, part, at, root)
    kinds = schema.get("type", list(_TYPES))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if not any(isinstance(value, _TYPES[k]) and (not isinstance(value, bool) or k == "boolean") for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    for allowed in [schema[k] if k == "enum" else [schema[k]] for k in ("enum", "const") if k in schema]:
        if canonical(value) not in map(canonical, allowed):
            return f"{at}: not an allowed value"
    if "$ref" in schema and (error := fails(_resolve(schema["$ref"], root))):
        return error
    if error := next(filter(None, map(fails, schema.get("allOf", []))), None):
        return error
    if "anyOf" in schema and all(map(fails, schema["anyOf"])):
        return f"{at}: fits none of the allowed forms"
    if "oneOf" in schema and sum(fails(part) is None for part in schema["oneOf"]) != 1:
        return f"{at}: does not fit exactly one of the allowed forms"
    if "not" in schema and fails(schema["not"]) is None:
        return f"{at}: of a form that is not allowed"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if not (schema.get("minimum", value) <= value <= schema.get("maximum", value)
                and schema.get("exclusiveMinimum", -math.inf) < value < schema.get("exclusiveMaximum", math.inf)):
            return f"{at}: out of range"
    if isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", math.inf):
            return f"{at}: length out of range"
        if "pattern" in schema and not re.search(schema["pattern"], value):
            return f"{at}: does not match the pattern"
    if isinstance(value, list):
        if not schema.get("minItems", 0) <= len(value) <= schema.get("maxItems", math.inf):
            return f"{at}: number of items out of range"
        if schema.get("uniqueItems") and len(set(map(canonical, value))) < len(value):
            return f"{at}: repeated items"
        found = (schema_error(x, schema.get("items", True), f"{at}[{i}]", root) for i, x in enumerate(value))
        return next(filter(None, found), None)
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, x in value.items():
            if name not in known and others is False:
                return f"{at}.{name}: unknown"
            if error := schema_error(x, known.get(name, others), f"{at}.{name}", root):
                return error
    return None


def check_arguments(name: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """A struct ``(json, error)``: the arguments as canonical JSON, null if they
    aren't JSON, and what is wrong with them, null if nothing. Schemas that can't
    be applied in full are refused at once."""
    for schema in schemas.values():
        check_schema(schema)

    def check(tool: str | None, text: str | None) -> tuple[str | None, str | None]:
        try:
            value = json.loads(text or "")
            written = canonical(value)
        except (ValueError, RecursionError):
            return None, "arguments: not JSON"
        return written, schema_error(value, schemas[tool]) if tool in schemas else "unknown tool"

    def check_all(names: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [check(n.as_py(), t.as_py()) for n, t in zip(names, texts)]
        return pa.array([{"json": j, "error": e} for j, e in rows], pa.struct([("json", pa.string()), ("error", pa.string())]))

    return F.arrow_udf(check_all, "struct<json: string, error: string>")(name, arguments)


def _settle(rows: Iterable[dict]) -> Iterator[tuple[object, str, int]]:
    """``(conv_id, call_id, level)`` of the calls of each conversation's block, as far
    as levels follow from ``base``, the highest one needed outside the block. Rows
    come block by block."""
    for (conversation, _), block in groupby(rows, lambda r: (r["conv_id"], r["block"])):
        calls = {r["call_id"]: r for r in block if not r["outside"]}
        levels = {name: r["base"] + 1 for name, r in calls.items()}
        missing, users = {name: len(r["inside"]) for name, r in calls.items()}, {}
        for name, r in calls.items():
            for needed in r["inside"]:
                users.setdefault(needed, []).append(name)
        done = [name for name in calls if not missing[name]]
        for name in done:  # grows meanwhile
            for user in users.get(name, []):
                levels[user] = max(levels[user], levels[name] + 1)
                missing[user] -= 1
                if not missing[user]:
                    done.append(user)
        yield from ((conversation, name, levels[name]) for name in done)


def call_levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level)`` in topological order: 0 for calls that need no
    other, else one more than the highest level among those they need. Calls
    that need one another in a circle, or a call that doesn't exist, have no
    level.

    A task orders a whole conversation, or 16,384 of its calls by turn if it has
    more. Such blocks may need one another's levels, so they take turns until no
    call is settled any more. However long a chain of calls is, each turn reads the
    levels so far as one table."""
    spark = calls.sparkSession
    named = keep(calls.select("conv_id", "call_id", "turn", F.array_distinct("needs").alias("needs"))
                 .dropDuplicates(["conv_id", "call_id"]), "calls")
    placed = keep(rank_rows(named, ["conv_id"], ["turn", "call_id"], "place")
                  .select("conv_id", "call_id", F.floor(F.col("place") / BLOCK_CALLS).alias("block"), "needs"), "call-blocks")
    owners = placed.select("conv_id", F.col("call_id").alias("needed"), F.col("block").alias("owner"))
    needs = keep(placed.select("conv_id", "call_id", "block", F.explode("needs").alias("needed"))
                 .join(owners, ["conv_id", "needed"], "left"), "call-needs")
    folder = run_dir(spark, "call-levels")
    schema = StructType([placed.schema["conv_id"], placed.schema["call_id"], StructField("level", IntegerType())])
    arrow_schema = to_arrow_schema(schema)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(_settle(r for b in batches for r in b.to_pylist()), arrow_schema)

    waiting, known = placed.select("conv_id", "call_id", "block"), spark.createDataFrame([], schema)
    for turn in count():
        met = needs.join(known.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left")
        unknown, here = F.col("level").isNull(), F.col("block").eqNullSafe(F.col("owner"))
        state = met.groupBy("conv_id", "call_id").agg(
            F.max("level").alias("base"), F.collect_list(F.when(unknown & here, F.col("needed"))).alias("inside"),
            F.count_if(unknown & ~here).alias("outside"))
        rows = waiting.join(state, ["conv_id", "call_id"], "left").select(
            "conv_id", "call_id", "block", F.coalesce("base", F.lit(-1)).alias("base"),
            F.coalesce("inside", F.array().cast("array<string>")).alias("inside"), F.coalesce("outside", F.lit(0)).alias("outside"))
        grouped = rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block")
        grouped.mapInArrow(settle, schema).write.parquet(f"{folder}/turn={turn}")
        known = spark.read.schema(schema).parquet(folder).select(*schema.names)
        fresh = spark.read.schema(schema).parquet(f"{folder}/turn={turn}")
        if fresh.isEmpty() or needs.where("block <> owner").isEmpty():
            return known
        waiting = keep(waiting.join(fresh, ["conv_id", "call_id"], "left_anti"), "waiting-calls")


def link_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link each call with its result: ``(conv_id, call_id, turn, position, level,
    name, json, error, result_turn)``.

    ``position`` orders a conversation's calls so that each follows those it needs,
    and by turn otherwise; ``json`` is the call with its arguments and result in
    canonical form. ``error`` is null for a call that is whole: known tool, valid
    arguments, needs that can be met, and a result after it. Of several calls
    with one identifier in a conversation the first counts, and the first result
    after the call; messages without a conversation or identifier are left out."""
    named = messages.where("conv_id is not null and call_id is not null")
    first = F.min_by(F.struct("name", "arguments", "needs"), F.struct("turn", "name", "arguments"))
    calls = keep(named.where("role = 'call'").groupBy("conv_id", "call_id")
                 .agg(F.min("turn").alias("turn"), first.alias("call")).select("conv_id", "call_id", "turn", "call.*"),
                 "tool-calls")
    results = named.where("role = 'result'").select("conv_id", "call_id", F.col("turn").alias("result_turn"), "text")
    answers = (calls.select("conv_id", "call_id", "turn").join(results, ["conv_id", "call_id"])
               .where("result_turn > turn").groupBy("conv_id", "call_id")
               .agg(F.min(F.struct("result_turn", "text")).alias("answer")))
    linked = keep(calls.join(answers, ["conv_id", "call_id"], "left").join(call_levels(calls), ["conv_id", "call_id"], "left")
                  .withColumn("checked", check_arguments(F.col("name"), F.col("arguments"), schemas)), "linked-calls")
    order = linked.select("conv_id", "call_id", F.col("level").isNull().alias("last"), "level", "turn")
    places = (rank_rows(order, ["conv_id"], ["last", "level", "turn", "call_id"], "position")
              .select("conv_id", "call_id", "position"))
    quoted = lambda text: F.coalesce(F.substring(F.to_json(F.array(text)), F.lit(2), F.length(F.to_json(F.array(text))) - 2),
                                     F.lit("null"))
    whole = F.concat(F.lit('{"arguments":'), F.coalesce("checked.json", F.lit("null")), F.lit(',"id":'), quoted(F.col("call_id")),
                     F.lit(',"name":'), quoted(F.col("name")), F.lit(',"result":'), quoted(F.col("answer.text")), F.lit("}"))
    error = F.coalesce("checked.error", F.when(F.col("level").isNull(), F.lit("needs that can't be met")),
                       F.when(F.col("answer").isNull(), F.lit("no result")))
    return linked.join(places, ["conv_id", "call_id"]).select(
        "conv_id", "call_id", "turn", "position", "level", "name", whole.alias("json"), error.alias("error"),
        F.col("answer.result_turn").alias("result_turn"))
