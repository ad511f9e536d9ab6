"""URL verdicts and the web archive on made-up pages."""

import hashlib
import re

import pytest
from pyspark.errors import PySparkException

from railbands.llm.url_filters import judge_urls, page_verdicts
from railbands.llm.warc import archived_pages, read_archive, write_archive
from tests.llm.helpers import clashing

PAGES = "page_id long, url string, html string"


def link(host: str) -> str:
    return f'<a class="x" href="https://{host}/page">there</a> <a href="/here">here</a>'


def test_rules_and_links(spark):
    pages = clashing(spark.createDataFrame([
        (1, "http://Shop.Example.COM/en/1?x=/es/", None), (2, "https://a.www.example.com/en/", link("good.org")),
        (3, "http://x.net/es/a#b", ""), (4, "http://farm.org/a", link("x.net") * 3), (5, "http://good.org", link("X.net")),
        (6, None, link("x.net")), (7, "no address", None), (8, "http://com", ""), (None, "ftp://b.com/", None), (8, "http://com", "")], PAGES))
    pages = pages.unionByName(clashing(spark.createDataFrame([(20 + i, "http://x.net/fr/", "") for i in range(3)], PAGES)))
    rows = {r.page_id: tuple(r)[1:] for r in judge_urls(pages).collect()}
    assert rows[1] == ("shop.example.com", "/en/1", "example.com/en/", "block")
    assert rows[2] == ("a.www.example.com", "/en/", "www.example.com/en/", "allow")
    assert rows[3] == ("x.net", "/es/a", "net/es/", "block")
    assert rows[4] == ("farm.org", "/a", None, "block")  # most links to the blocked host come from it
    assert rows[6] == rows[7] == ("", "", None, "allow") and rows[8] == ("com", "", None, "allow")
    assert rows[None] == ("b.com", "/", "com/", "allow")
    for distrust, verdict in ((0.1, "block"), (0.7, "block"), (0.9, "allow")):
        judged = {r.page_id: r.verdict for r in judge_urls(pages, distrust=distrust).collect()}
        assert (judged[4], judged[5]) == (verdict, "allow")  # the other host with such a link is trusted by a good one
    assert judge_urls(pages.limit(0)).collect() == []


def test_many_hosts_that_link_to_one_blocked_host(spark):
    # A made-up link farm, a host with few bad links among many, and one that only links to the farm.
    rows = [(0, "http://x.net/es/", "")] + [(i, f"http://farm{i}.org/", link("x.net")) for i in range(1, 101)]
    rows += [(200, "http://list.org/", link("x.net") + link("a.org") * 4), (201, "http://fan.org/", link("farm1.org") + link("farm2.org"))]
    verdicts = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(verdicts[i] == "block" for i in range(101))
    assert verdicts[200] == "allow" and verdicts[201] == "block"


def test_archive_round_trip(spark, tmp_path):
    big, small = "é" * 700, "short"
    rows = [(1, "http://a/", big), (5, "http://b/\r\nX-Bad: 1", big), (3, None, big), (2, "u", small), (4, "u", small), (6, "u", None),
            (7, "u", ""), (7, "u", "")]
    write_archive(clashing(spark.createDataFrame(rows, PAGES)), f"{tmp_path}/archive", "2026-01-01T00:00:00Z")
    found = [(r.record_id, bytes(r.payload).decode()) for r in read_archive(spark, f"{tmp_path}/archive").collect()]
    assert sorted(found) == sorted((i, h or "") for i, _, h in rows)
    headers = {r.record_id: r.header.split("\r\n") for r in read_archive(spark, f"{tmp_path}/archive").collect()}
    assert "WARC-Refers-To: <urn:record:5>" in headers[1] and "WARC-Type: revisit" in headers[3]
    assert "WARC-Target-URI: http://b/%0D%0AX-Bad: 1" in headers[5] and f"Content-Length: {len(big.encode())}" in headers[5]
    assert all("WARC-Type: response" in headers[i] for i in (2, 4, 5, 6, 7))
    payloads = spark.read.parquet(f"{tmp_path}/archive/payloads")
    assert payloads.count() == 3 and {bytes(r.digest) for r in payloads.collect()} == {hashlib.sha256(x.encode()).digest() for x in (big, small, "")}


def test_damaged_payload_is_noticed(spark, tmp_path):
    write_archive(spark.createDataFrame([(1, "u", "text")], PAGES), f"{tmp_path}/a", "2026-01-01T00:00:00Z")
    spark.read.parquet(f"{tmp_path}/a/headers").write.parquet(f"{tmp_path}/b/headers")
    spark.read.parquet(f"{tmp_path}/a/payloads").selectExpr("digest", "cast('other' as binary) payload").write.parquet(f"{tmp_path}/b/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, f"{tmp_path}/b").collect()


def test_empty_archive(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES), f"{tmp_path}/empty", "2026-01-01T00:00:00Z")
    assert read_archive(spark, f"{tmp_path}/empty").collect() == []


def test_archived_pages_equal_a_plain_loop(spark, tmp_path):
    bodies = [None, "", "é" * 499 + "ab", "é" * 499 + "a", "long " * 300, "x" * 999, "other " * 400]
    rows = [(i, None if i % 5 == 0 else f"http://h{i % 3}.example/{i}", bodies[0 if i % 3 == 0 else i % 7]) for i in range(120)]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    want = set()
    for page, _, html in rows:
        data = (html or "").encode()
        first = max(i for i, _, h in rows if (h or "").encode() == data)
        again = len(data) >= 1000 and first != page
        want.add((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", first if again else None))
    found = archived_pages(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(rows)


def test_page_verdicts_equal_a_plain_loop(spark, tmp_path):
    urls = [None, "", "no address", "http://WWW.Example.com/en/a?b", "http://example.com/en/", "http://example.com/fr/x", "https://a.net/es/1",
            "https://a.net/ES/1", "https://net/fr/", "ftp://notexample.com#x", "x://y.org?://example.com/en/", "http://badexample.com/en/"]
    spark.createDataFrame([(i, u, None) for i, u in enumerate(urls * 2)], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    found = page_verdicts(spark, str(tmp_path)).collect()
    assert len(found) == 2 * len(urls)
    for row in found:
        url = urls[row.page_id % len(urls)] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fitting = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
        rule = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        if rule:
            assert row.verdict == rules[rule]
