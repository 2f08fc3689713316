"""Request classification: the file endpoint's decisions as one projection
and one join.

For every distinct request the endpoint decides, first rule first:

====  ===============================  ===================  ======  =======================
rule  condition                        outcome              status  fixed body
====  ===============================  ===================  ======  =======================
1     method, upper-cased, is not GET  ``not_implemented``  501     ``Not Implemented\\n``
2     declared country is blocked      ``forbidden_country`` 400    ``Permission denied\\n``
3     no file name                     ``bad_request``      400     ``Missing file name\\n``
4     object not in the store          ``not_found``        404     ``Not Found\\n``
5     otherwise                        ``ok``               200     the object's bytes
====  ===============================  ===================  ======  =======================

The file name is the stripped ``file`` query parameter, else the last
non-empty segment of the path; leading slashes and one leading
``{prefix}/`` are removed and the object key is ``{prefix}/{file}``. Keys
are compared as exact text: no URL decoding, Unicode normalisation or
``..`` resolution, so a key is only ever a join key, never a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.maps import header_value, query_value
from pagetrail.functions.text import ustrip
from pagetrail.functions.times import iso_utc
from pagetrail.sources.pages import DEFAULT_PREFIX
from pagetrail.sources.tables import distinct_requests

# Countries whose requests are refused (exact, case-sensitive names).
BLOCKLIST = ("North Korea", "Iran", "Cuba", "Myanmar", "Iraq", "Libya", "Sudan", "Zimbabwe", "Syria")

# Response bodies of the refusals, by outcome.
NOT_IMPLEMENTED_BODY = "Not Implemented\n"
FORBIDDEN_BODY = "Permission denied\n"
BAD_REQUEST_BODY = "Missing file name\n"
NOT_FOUND_BODY = "Not Found\n"

HTML_TYPE = "text/html; charset=utf-8"
TEXT_TYPE = "text/plain; charset=utf-8"

OUTCOMES = ("not_implemented", "forbidden_country", "bad_request", "not_found", "ok")
STATUS = {"not_implemented": 501, "forbidden_country": 400, "bad_request": 400, "not_found": 404, "ok": 200}


def method_upper(method: Column) -> Column:
    return F.upper(F.coalesce(method, F.lit("")))


def object_key(file: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    return F.regexp_replace(F.concat(F.lit(prefix.strip("/") + "/"), file), "^/+", "")


def declared_country(headers: Column) -> Column:
    return ustrip(header_value(headers, "X-Country"))


#: What ``request_fields`` derives from a request, and the part that decides its outcome.
FIELDS = ("received_at", "path", "remote_addr", "method_upper", "file", "country", "client_ip")
DECISIVE = ("method_upper", "file", "country")


def request_fields(requests: DataFrame, prefix: str = DEFAULT_PREFIX, blocklist=BLOCKLIST,
                   deduplicate: bool = True, columns: tuple[str, ...] = FIELDS) -> DataFrame:
    """One row per distinct request with its id and the derived ``columns``, and
    what follows from them: ``allowed`` from the method, ``object`` from the file and
    ``blocked`` from the country. Works on batch and streaming DataFrames alike; pass
    ``deduplicate=False`` when the caller has already removed copies.

    Copies of a request are identical rows, so the fields are derived
    first and the copies dropped afterwards: the de-duplication shuffle
    (or streaming state) then carries a few short strings per request
    instead of its header and query maps. In batch the derived rows of
    copies are equal, so a plain ``distinct`` (a hash aggregation on the
    row, with map-side combining) removes them; a stream keeps the request
    ids seen in its state store.

    Intermediate values get their own projection step, so that each map
    lookup and regular expression is evaluated once per row rather than
    once per reference. Name only the columns that a job needs: the
    de-duplication compares and shuffles all of them, and Spark can't drop
    one that turns out to be unused."""
    head = prefix.strip("/") + "/"
    staged = (requests.where(F.col("request_id").isNotNull()).select(
        "request_id", "received_at", "path", "remote_addr",
        method_upper(F.col("method")).alias("method_upper"),
        ustrip(query_value(F.col("query"), "file")).alias("_param"),
        F.try_element_at(F.filter(F.split(F.coalesce(F.col("path"), F.lit("")), "/"), lambda s: s != F.lit("")),
                         F.lit(-1)).alias("_segment"),
        declared_country(F.col("headers")).alias("country"),
        ustrip(header_value(F.col("headers"), "X-Forwarded-For")).alias("_forwarded")))
    staged = staged.select(
        "request_id", "received_at", "path", "remote_addr", "method_upper", "country",
        F.regexp_replace(F.when(F.col("_param") != "", F.col("_param"))
                         .otherwise(F.coalesce("_segment", F.lit(""))), "^/+", "").alias("_name"),
        F.when(F.col("_forwarded") != "", ustrip(F.substring_index("_forwarded", ",", 1)))
        .otherwise(F.col("remote_addr")).alias("client_ip"))
    file = (F.when(F.col("_name").startswith(head), F.substring("_name", len(head) + 1, 1 << 30))
            .otherwise(F.col("_name")))
    derived = staged.withColumn("file", file).select("request_id", *[c for c in FIELDS if c in columns])
    if deduplicate:
        derived = derived.dropDuplicates(["request_id"]) if derived.isStreaming else derived.distinct()
    following = {"method_upper": ("allowed", F.col("method_upper") == "GET"),
                 "file": ("object", object_key(F.col("file"), prefix)),
                 "country": ("blocked", F.col("country").isin(*blocklist))}
    return derived.withColumns(dict(pair for name, pair in following.items() if name in columns))


def flag_methods(fields: DataFrame) -> DataFrame:
    return fields.select("request_id", "method_upper", "allowed")


def resolve_files(fields: DataFrame) -> DataFrame:
    return fields.select("request_id", "file", "object")


def resolve_client_ips(fields: DataFrame) -> DataFrame:
    return fields.select("request_id", "client_ip")


def flag_countries(fields: DataFrame) -> DataFrame:
    return fields.select("request_id", "country", "blocked")


def object_sizes(files: DataFrame) -> DataFrame:
    """``(object, size)`` of every stored object."""
    return files.select(F.col("object_key").alias("object"),
                        F.octet_length("content").cast("long").alias("size"))


def object_keys(files: DataFrame) -> DataFrame:
    """``(object)`` of every stored object, without reading any content."""
    return files.select(F.col("object_key").alias("object"))


def lookup_objects(fields: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(request_id, object, found, size)``: whether the resolved key is a
    stored object, and its size. Adaptive execution broadcasts the key
    table when its measured size allows, and otherwise splits the hot keys
    (popular pages) of the sort-merge join across tasks."""
    joined = fields.join(sizes, "object", "left")
    return joined.select("request_id", "object", F.col("size").isNotNull().alias("found"), "size")


def classify(fields: DataFrame, objects: DataFrame) -> DataFrame:
    """Adds ``outcome, status, content_type`` to the request fields, and
    ``size`` and ``body_size`` if ``objects`` has sizes. Pass ``object_keys`` where
    sizes don't matter: measuring them reads all stored content."""
    joined = fields.join(objects.withColumn("_stored", F.lit(True)), "object", "left")
    outcome = (F.when(~F.col("allowed"), F.lit("not_implemented"))
               .when(F.col("blocked"), F.lit("forbidden_country"))
               .when(F.col("file") == "", F.lit("bad_request"))
               .when(F.col("_stored").isNull(), F.lit("not_found"))
               .otherwise(F.lit("ok")))
    status = F.when(F.col("outcome") == "ok", 200)
    sized = "size" in objects.columns
    body = F.when(F.col("outcome") == "ok", F.col("size") if sized else F.lit(None))
    for name, code, text in (("not_implemented", 501, NOT_IMPLEMENTED_BODY),
                             ("forbidden_country", 400, FORBIDDEN_BODY),
                             ("bad_request", 400, BAD_REQUEST_BODY),
                             ("not_found", 404, NOT_FOUND_BODY)):
        status = status.when(F.col("outcome") == name, code)
        body = body.when(F.col("outcome") == name, len(text.encode("utf-8")))
    decided = (joined.withColumn("outcome", outcome).drop("_stored")
               .withColumn("status", status.cast("int"))
               .withColumn("content_type", F.when(F.col("outcome") == "ok", HTML_TYPE).otherwise(TEXT_TYPE)))
    return decided.withColumn("body_size", body.cast("long")) if sized else decided


def classify_requests(classified: DataFrame) -> DataFrame:
    return classified.select("request_id", "outcome", "status", "content_type", "body_size")


def _only(outcomes, col: str) -> Column:
    return F.when(F.col("outcome").isin(*outcomes), F.col(col))


def access_log(classified: DataFrame) -> DataFrame:
    """One record per request with only the fields its outcome logs."""
    return classified.select(
        "request_id",
        F.col("outcome").alias("event_type"),
        F.col("received_at").alias("ts"),
        _only(["not_implemented"], "method_upper").alias("method"),
        _only(["not_implemented"], "path").alias("path"),
        _only(["forbidden_country"], "country").alias("country"),
        _only(["forbidden_country", "not_found", "ok"], "file").alias("file"),
        _only(["forbidden_country"], "client_ip").alias("remote_addr"),
        F.when(F.col("outcome") == "bad_request", F.lit("missing_file_param")).alias("reason"),
        _only(["not_found", "ok"], "object").alias("object"),
        _only(["ok"], "size").alias("size"),
    )


def forbidden_events(fields: DataFrame) -> DataFrame:
    """One JSON event message per GET request refused for its country."""
    blocked = fields.where(F.col("allowed") & F.col("blocked"))
    event = blocked.select(
        "request_id", "country", "file", "path",
        F.col("client_ip").alias("remote_addr"),
        iso_utc(F.col("received_at")).alias("ts"))
    payload = F.to_json(F.struct(F.lit("forbidden_country").alias("reason"), "country", "file", "path",
                                 "remote_addr", "ts"), {"ignoreNullFields": "false"})
    return event.withColumn("value", payload)


def empty_client_ips(requests: DataFrame) -> DataFrame:
    """Requests whose forwarded-for header is not blank but whose first
    entry is: the client address resolves to the empty string."""
    reqs = distinct_requests(requests)
    raw = header_value(F.col("headers"), "X-Forwarded-For")
    stripped = ustrip(raw)
    return (reqs.select("request_id", raw.alias("forwarded_for"), "remote_addr",
                        stripped.alias("_x"))
            .where((F.col("_x") != "") & (ustrip(F.substring_index("_x", ",", 1)) == ""))
            .drop("_x"))
