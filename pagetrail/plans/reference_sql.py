"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can
state, over views named after the raw tables. Tests run these in DuckDB
and compare with the Spark jobs.

DuckDB's regular expressions (RE2) know no Python white space or
Unicode digit classes and its text type cannot hold invalid UTF-8, so the
character classes are spelled out from the same rules the Spark code
uses, and a file that is not valid UTF-8 is matched in DuckDB's escaped
text form (its bytes above 0x7F can never be part of a link).
"""

from __future__ import annotations

from pagetrail.functions.text import _DECIMAL_VALUES, _DECIMALS, WHITESPACE


def _re2_class(chars: str) -> str:
    codes = sorted(ord(c) for c in chars)
    parts, i = [], 0
    while i < len(codes):
        j = i
        while j + 1 < len(codes) and codes[j + 1] == codes[j] + 1:
            j += 1
        lo, hi = codes[i], codes[j]
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
        i = j + 1
    return "[" + "".join(parts) + "]"


WS = _re2_class(WHITESPACE)


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _header(map_expr: str, name: str) -> str:
    return f"coalesce(list_filter(map_entries({map_expr}), lambda e: lower(e.key) = '{name.lower()}')[1].value, '')"


def _query(map_expr: str, name: str) -> str:
    return f"coalesce(list_filter(map_entries({map_expr}), lambda e: e.key = '{name}')[1].value, '')"


_DIGITS_SQL = _DECIMALS.replace("'", "''")

LINKS_CTE = f"""
WITH v AS (SELECT DISTINCT page_id FROM page_manifest WHERE page_id IS NOT NULL),
f AS (
  SELECT TRY_CAST(regexp_extract(object_key, '^html-pages/(0|-?[1-9][0-9]*)\\.html$', 1) AS BIGINT) AS page_id,
         coalesce(try(decode(content)), CAST(content AS VARCHAR)) AS html
  FROM page_files
  WHERE regexp_matches(object_key, '^html-pages/(0|-?[1-9][0-9]*)\\.html$')
),
m AS (
  SELECT page_id, regexp_extract_all(html, '(?i)<a{WS}+HREF="(\\p{{Nd}}+)\\.html"', 1) AS found
  FROM f WHERE page_id IN (SELECT page_id FROM v)
),
links AS (
  SELECT page_id AS src, CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS pos,
         TRY_CAST(translate(unnest(found), '{_DIGITS_SQL}', '{_DECIMAL_VALUES}') AS BIGINT) AS dst
  FROM m
),
edges AS (SELECT src, pos, dst FROM links WHERE dst IN (SELECT page_id FROM v)),
deg AS (
  SELECT v.page_id,
         coalesce((SELECT count(*) FROM edges e WHERE e.dst = v.page_id), 0) AS in_degree,
         coalesce((SELECT count(*) FROM edges e WHERE e.src = v.page_id), 0) AS out_degree
  FROM v
)
"""

REQUESTS_CTE = f"""
WITH r AS (
  SELECT * FROM http_requests WHERE request_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
p AS (
  SELECT request_id, received_at, path, remote_addr,
         upper(coalesce(method, '')) AS method_upper,
         {_strip(_query('query', 'file'))} AS fparam,
         coalesce(list_filter(string_split(coalesce(path, ''), '/'), lambda s: s <> '')[-1], '') AS lastseg,
         {_strip(_header('headers', 'X-Country'))} AS country,
         {_strip(_header('headers', 'X-Forwarded-For'))} AS xff,
         {_header('headers', 'X-Forwarded-For')} AS xff_raw
  FROM r
),
q AS (
  SELECT *, regexp_replace(CASE WHEN fparam <> '' THEN fparam ELSE lastseg END, '^/+', '') AS f0 FROM p
),
fields AS (
  SELECT request_id, received_at, path, remote_addr, method_upper, method_upper = 'GET' AS allowed,
         CASE WHEN starts_with(f0, 'html-pages/') THEN substr(f0, 12) ELSE f0 END AS file,
         country,
         country IN ('North Korea', 'Iran', 'Cuba', 'Myanmar', 'Iraq', 'Libya', 'Sudan', 'Zimbabwe', 'Syria') AS blocked,
         CASE WHEN xff <> '' THEN {_strip("split_part(xff, ',', 1)")} ELSE remote_addr END AS client_ip,
         xff, xff_raw
  FROM q
),
sizes AS (SELECT object_key AS object, CAST(octet_length(content) AS BIGINT) AS size FROM page_files),
c AS (
  SELECT fields.*, 'html-pages/' || file AS object, sizes.size,
         CASE WHEN NOT allowed THEN 'not_implemented'
              WHEN blocked THEN 'forbidden_country'
              WHEN file = '' THEN 'bad_request'
              WHEN sizes.size IS NULL THEN 'not_found'
              ELSE 'ok' END AS outcome
  FROM fields LEFT JOIN sizes ON sizes.object = 'html-pages/' || fields.file
)
"""

SQL = {
    "missing_pages": """
SELECT page_id FROM (SELECT DISTINCT page_id FROM page_manifest WHERE page_id IS NOT NULL) v
WHERE NOT EXISTS (SELECT 1 FROM page_files f WHERE f.object_key = 'html-pages/' || CAST(v.page_id AS VARCHAR) || '.html')
""",
    "invalid_pages": """
SELECT v.page_id,
       CASE WHEN octet_length(f.content) = 0 THEN 'empty' ELSE 'bad_utf8' END AS problem,
       CAST(octet_length(f.content) AS BIGINT) AS size
FROM (SELECT DISTINCT page_id FROM page_manifest WHERE page_id IS NOT NULL) v
JOIN page_files f ON f.object_key = 'html-pages/' || CAST(v.page_id AS VARCHAR) || '.html'
WHERE octet_length(f.content) = 0 OR try(decode(f.content)) IS NULL
""",
    "scan_objects": """
SELECT object_key AS object, CAST(octet_length(content) AS BIGINT) AS size, content FROM page_files
""",
    "extract_links": LINKS_CTE + "SELECT src, pos, dst FROM links",
    "filter_links": LINKS_CTE + "SELECT src, pos, dst FROM edges",
    "out_degree": LINKS_CTE + "SELECT src AS page_id, count(*) AS out_degree FROM edges GROUP BY src",
    "in_degree": LINKS_CTE + "SELECT dst AS page_id, count(*) AS in_degree FROM edges GROUP BY dst",
    "page_degrees": LINKS_CTE + "SELECT page_id, in_degree, out_degree FROM deg",
    "out_adjacency": LINKS_CTE + """
SELECT v.page_id, coalesce((SELECT list(dst ORDER BY pos) FROM edges e WHERE e.src = v.page_id), []::BIGINT[]) AS targets
FROM v""",
    "in_adjacency": LINKS_CTE + """
SELECT v.page_id, coalesce((SELECT list(src ORDER BY src) FROM edges e WHERE e.dst = v.page_id), []::BIGINT[]) AS sources
FROM v""",
    "degree_summary": LINKS_CTE + """
SELECT 'in' AS direction, count(*) AS count, coalesce(min(in_degree), 0) AS min, coalesce(max(in_degree), 0) AS max,
       coalesce(avg(in_degree), 0) AS avg, coalesce(quantile_cont(in_degree, 0.5), 0) AS median FROM deg
UNION ALL
SELECT 'out', count(*), coalesce(min(out_degree), 0), coalesce(max(out_degree), 0),
       coalesce(avg(out_degree), 0), coalesce(quantile_cont(out_degree, 0.5), 0) FROM deg""",
    "degree_quintiles": LINKS_CTE + """,
qs AS (SELECT quantile_cont(in_degree, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS qi,
              quantile_cont(out_degree, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS qo FROM deg)
SELECT 'in' AS direction, coalesce(qi[1], 0) AS p0, coalesce(qi[2], 0) AS p20, coalesce(qi[3], 0) AS p40,
       coalesce(qi[4], 0) AS p60, coalesce(qi[5], 0) AS p80, coalesce(qi[6], 0) AS p100 FROM qs
UNION ALL
SELECT 'out', coalesce(qo[1], 0), coalesce(qo[2], 0), coalesce(qo[3], 0), coalesce(qo[4], 0),
       coalesce(qo[5], 0), coalesce(qo[6], 0) FROM qs""",
    "degree_histogram": LINKS_CTE + """
SELECT 'in' AS direction, in_degree AS degree, count(*) AS pages FROM deg GROUP BY in_degree
UNION ALL
SELECT 'out', out_degree, count(*) FROM deg GROUP BY out_degree""",
    "hub_pages": LINKS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, page_id) AS INTEGER) AS rank, page_id, in_degree,
       (SELECT count(DISTINCT src) FROM edges e WHERE e.dst = deg.page_id) AS sources
FROM deg ORDER BY in_degree DESC, page_id LIMIT 10""",
    "dangling_pages": LINKS_CTE + """
SELECT page_id, page_id IN (SELECT page_id FROM f) AS has_file FROM deg WHERE out_degree = 0""",
    "orphan_pages": LINKS_CTE + "SELECT page_id FROM deg WHERE in_degree = 0",
    "self_links": LINKS_CTE + "SELECT src AS page_id, count(*) AS self_links FROM edges WHERE src = dst GROUP BY src",
    "repeated_links": LINKS_CTE + """
SELECT src, dst, count(*) AS links, min(pos) AS first_pos FROM edges GROUP BY src, dst HAVING count(*) > 1""",
    "reciprocal_links": LINKS_CTE + """,
pairs AS (SELECT src, dst, count(*) AS n FROM edges WHERE src <> dst GROUP BY src, dst)
SELECT a.src AS a, a.dst AS b, a.n AS ab_links, b.n AS ba_links
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst""",
    "co_linked_pages": LINKS_CTE + """,
linkers AS (SELECT DISTINCT dst, src FROM edges),
n AS (SELECT dst, count(*) AS linkers FROM linkers GROUP BY dst),
s AS (SELECT a.dst AS a, b.dst AS b, count(*) AS shared
      FROM linkers a JOIN linkers b ON a.src = b.src AND a.dst < b.dst GROUP BY a.dst, b.dst)
SELECT a, b, shared, x.linkers + y.linkers - shared AS linkers, shared / (x.linkers + y.linkers - shared) AS similarity
FROM s JOIN n x ON x.dst = a JOIN n y ON y.dst = b WHERE 5 * shared >= x.linkers + y.linkers - shared""",
    "broken_links": LINKS_CTE + """
SELECT src AS page_id, count(*) FILTER (WHERE dst IS NULL OR dst NOT IN (SELECT page_id FROM v)) AS broken,
       count(*) AS links
FROM links GROUP BY src
HAVING count(*) FILTER (WHERE dst IS NULL OR dst NOT IN (SELECT page_id FROM v)) > 0""",
    "flag_methods": REQUESTS_CTE + "SELECT request_id, method_upper, allowed FROM c",
    "resolve_files": REQUESTS_CTE + "SELECT request_id, file, object FROM c",
    "resolve_client_ips": REQUESTS_CTE + "SELECT request_id, client_ip FROM c",
    "flag_countries": REQUESTS_CTE + "SELECT request_id, country, blocked FROM c",
    "lookup_objects": REQUESTS_CTE + "SELECT request_id, object, size IS NOT NULL AS found, size FROM c",
    "classify_requests": REQUESTS_CTE + """
SELECT request_id, outcome,
       CAST(CASE outcome WHEN 'not_implemented' THEN 501 WHEN 'forbidden_country' THEN 400
            WHEN 'bad_request' THEN 400 WHEN 'not_found' THEN 404 ELSE 200 END AS INTEGER) AS status,
       CASE WHEN outcome = 'ok' THEN 'text/html; charset=utf-8' ELSE 'text/plain; charset=utf-8' END AS content_type,
       CAST(CASE outcome WHEN 'not_implemented' THEN 16 WHEN 'forbidden_country' THEN 18
            WHEN 'bad_request' THEN 18 WHEN 'not_found' THEN 10 ELSE size END AS BIGINT) AS body_size
FROM c""",
    "access_log": REQUESTS_CTE + """
SELECT request_id, outcome AS event_type, received_at AS ts,
       CASE WHEN outcome = 'not_implemented' THEN method_upper END AS method,
       CASE WHEN outcome = 'not_implemented' THEN path END AS path,
       CASE WHEN outcome = 'forbidden_country' THEN country END AS country,
       CASE WHEN outcome IN ('forbidden_country', 'not_found', 'ok') THEN file END AS file,
       CASE WHEN outcome = 'forbidden_country' THEN client_ip END AS remote_addr,
       CASE WHEN outcome = 'bad_request' THEN 'missing_file_param' END AS reason,
       CASE WHEN outcome IN ('not_found', 'ok') THEN object END AS object,
       CASE WHEN outcome = 'ok' THEN size END AS size
FROM c""",
    "outcome_counts": REQUESTS_CTE + """
SELECT outcome, CAST(CASE outcome WHEN 'not_implemented' THEN 501 WHEN 'forbidden_country' THEN 400
            WHEN 'bad_request' THEN 400 WHEN 'not_found' THEN 404 ELSE 200 END AS INTEGER) AS status,
       count(*) AS requests FROM c GROUP BY outcome""",
    "blocked_by_country": REQUESTS_CTE + """
SELECT country, count(*) AS requests, count(DISTINCT client_ip) AS clients
FROM c WHERE outcome = 'forbidden_country' GROUP BY country""",
    "top_blocked_clients": REQUESTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, client_ip) AS INTEGER) AS rank, client_ip,
       count(*) AS requests, list_sort(list(DISTINCT country)) AS countries
FROM c WHERE outcome = 'forbidden_country' GROUP BY client_ip ORDER BY requests DESC, client_ip LIMIT 10""",
    "top_requested_files": REQUESTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, object) AS INTEGER) AS rank, object,
       count(*) AS requests, count(*) * max(size) AS bytes
FROM c WHERE outcome = 'ok' GROUP BY object ORDER BY requests DESC, object LIMIT 10""",
    "bytes_served_per_object": REQUESTS_CTE + """
SELECT object, count(*) AS requests, count(*) * max(size) AS bytes,
       min(received_at) AS first_served, max(received_at) AS last_served
FROM c WHERE outcome = 'ok' GROUP BY object""",
    "cache_hit_curve": REQUESTS_CTE + """,
served AS (SELECT object, row_number() OVER (ORDER BY received_at, request_id) AS turn FROM c WHERE outcome = 'ok'),
again AS (SELECT turn, lag(turn) OVER (PARTITION BY object ORDER BY turn) AS last FROM served),
distances AS (SELECT again.turn, count(DISTINCT object) AS distance
              FROM again JOIN served ON served.turn >= again.last AND served.turn < again.turn GROUP BY again.turn)
SELECT distance AS cache_objects, CAST(sum(count(*)) OVER (ORDER BY distance) AS BIGINT) AS hits,
       sum(count(*)) OVER (ORDER BY distance) / (SELECT count(*) FROM served) AS hit_rate
FROM distances GROUP BY distance""",
    "missing_file_requests": REQUESTS_CTE + """
SELECT object, count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM c WHERE outcome = 'not_found' GROUP BY object""",
    "client_outcome_profile": REQUESTS_CTE + """
SELECT client_ip, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'not_found') AS not_found,
       count(*) FILTER (WHERE outcome = 'forbidden_country') AS forbidden,
       count(*) FILTER (WHERE outcome = 'bad_request') AS bad_request,
       count(*) FILTER (WHERE outcome = 'not_implemented') AS not_implemented,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM c GROUP BY client_ip""",
    "method_counts": REQUESTS_CTE + """
SELECT method_upper, count(*) AS requests, method_upper = 'GET' AS allowed FROM c GROUP BY method_upper""",
    "unrequested_pages": REQUESTS_CTE + """
SELECT page_id FROM (SELECT DISTINCT page_id FROM page_manifest WHERE page_id IS NOT NULL) v
WHERE 'html-pages/' || CAST(page_id AS VARCHAR) || '.html' NOT IN (SELECT object FROM c WHERE outcome = 'ok')""",
    "top_clients": REQUESTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, client_ip) AS INTEGER) AS rank, client_ip,
       count(*) AS requests, count(*) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY client_ip ORDER BY requests DESC, client_ip LIMIT 10""",
    "empty_client_ips": REQUESTS_CTE + f"""
SELECT request_id, xff_raw AS forwarded_for, remote_addr FROM c
WHERE xff <> '' AND {_strip("split_part(xff, ',', 1)")} = ''""",
    "country_outcomes": REQUESTS_CTE + """
SELECT country, outcome, count(*) AS requests FROM c GROUP BY country, outcome""",
    "orphan_page_traffic": LINKS_CTE + "," + REQUESTS_CTE.strip()[len("WITH"):] + """
SELECT d.page_id, count(*) AS requests
FROM deg d JOIN c ON c.object = 'html-pages/' || CAST(d.page_id AS VARCHAR) || '.html'
WHERE d.in_degree = 0 AND c.outcome = 'ok' GROUP BY d.page_id""",
    "duplicate_messages": """
SELECT message_id, count(*) AS deliveries, min(publish_time) AS first_publish
FROM topic_messages GROUP BY message_id HAVING count(*) > 1""",
}
