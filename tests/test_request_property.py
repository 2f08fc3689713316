"""Request fields of made-up requests against outcomes worked out by hand."""

import pytest

from pagetrail.operators import requests as rq

from .conftest import T0

SCHEMA = ("request_id long, received_at timestamp, method string, path string, query map<string,string>, "
          "headers map<string,string>, remote_addr string")


@pytest.mark.parametrize("path,query,file", [
    ("/html-pages/0.html", None, "0.html"),
    ("/html-pages/0.html", {"file": "  7.html\xa0"}, "7.html"),
    ("/a//b/", {"file": " \t"}, "b"),
    ("/a", {"File": "7.html"}, "a"),
    ("/", {}, ""),
    ("/x", {"file": "/html-pages/html-pages/1.html"}, "html-pages/1.html"),
    ("/x", {"file": "../1.html"}, "../1.html"),
    ("/x", {"file": "/"}, ""),
    ("/%20", None, "%20"),
])
def test_file_names(spark, path, query, file):
    row = rq.request_fields(spark.createDataFrame([(1, T0, "GET", path, query, {}, "198.51.100.9")], SCHEMA)).first()
    assert (row["file"], row["object"]) == (file, "html-pages/" + file)


@pytest.mark.parametrize("method,headers,allowed,country,blocked,client", [
    (None, {}, False, "", False, "198.51.100.9"),
    ("get", {"x-country": " Iran\t"}, True, "Iran", True, "198.51.100.9"),
    (" GET", {"X-COUNTRY": "iran"}, False, "iran", False, "198.51.100.9"),
    ("GET", {"X-Forwarded-For": " 203.0.113.7 , 10.0.0.1"}, True, "", False, "203.0.113.7"),
    ("GET", {"x-forwarded-for": ", 10.0.0.1"}, True, "", False, ""),
    ("GET", {"X-Forwarded-For": " "}, True, "", False, "198.51.100.9"),
])
def test_methods_countries_and_clients(spark, method, headers, allowed, country, blocked, client):
    row = rq.request_fields(spark.createDataFrame([(1, T0, method, "/x", None, headers, "198.51.100.9")], SCHEMA)).first()
    assert (row["allowed"], row["country"], row["blocked"], row["client_ip"]) == (allowed, country, blocked, client)
