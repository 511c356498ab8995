import re

from idlefunds.llm.url_filter import PAGE_RULES, filter_urls, page_url_verdicts, rule_table


def expected(url, rules, default="allow"):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [
        (len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, max(fits)[3], max(fits)[4]) if fits else (host, path, None, default)


URLS = [
    None, "", "no scheme", "http://", "http:///x", "https://EXAMPLE.org/es/1?a=/en/", "https://www.example.org/en/12", "https://www.example.org/en/2",
    "https://notexample.org/es/", "http://org/", "http://org", "http://a.com/fr/x#y", "http://a.com/de/", "http://com.de/de/", "x://a.b.com?/de/",
    "a://b://c.org/de/", "http://ÉXAMPLE.org/é", "http://" + "a." * 3000 + "org/" + "b/" * 3000, "http://x.com/\n/de/", "http://example.org/es/", "http://example.org/es/",
]


def test_verdicts_agree_with_brute_force(spark):
    rules = (*PAGE_RULES, ("block", "a.com", "/fr/"), ("allow", "a.com", "/fr/"), ("block", "example.org", ""))
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, url_filter string")
    for given in (PAGE_RULES, rules):
        rows = filter_urls(pages, rule_table(spark, given)).collect()
        assert len(rows) == len(URLS)
        for row in rows:
            assert row.host == "x" and tuple(row.url_filter) == expected(URLS[row.page_id], given), URLS[row.page_id]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(u,) for u in URLS], "url string")
    none = spark.createDataFrame([("block", None, "/")], "verdict string, host string, path string")
    assert {(r.url_filter.rule, r.url_filter.verdict) for r in filter_urls(pages, none).collect()} == {(None, "allow")}
    assert filter_urls(pages.limit(0), none).count() == 0


def test_query_on_the_small_tables(spark, data_root):
    folder = str(data_root / "odd")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_url_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == expected(urls[r.page_id], PAGE_RULES) for r in rows)
