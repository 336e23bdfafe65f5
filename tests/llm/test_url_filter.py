import re

from pyspark.sql import functions as F

from tidewater.llm.url_filter import RULES, host_reputations, judge_pages, registered_domain, url_verdicts

ODD_URLS = [
    None, "", "no scheme", "HTTP://WWW.Example.COM/en/1?x=/y", "http://example.com/en/", "http://a.example.com/en/2#f",
    "http://example.com", "http://example.com?q", "http://badexample.com/en/x", "https://x.NET/es/1", "https://x.net/de/1",
    "http://net/fr/", "a://b://c/d", "http://É.com/a", "http:///x", "line\nbreak://h.com/\nx",
]


def parts(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return ("".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]), m[2]) if m else ("", "")


def rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def check(rows, urls):
    assert len(rows) == len(urls)
    for r in rows:
        host, path = parts(urls[r.page_id])
        own = rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, own and own.host + own.path)
        assert r.verdict == own.verdict if own else r.verdict in ("allow", "block")


def test_rules_on_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(ODD_URLS)], "page_id long, url string, host string")
    labels = spark.createDataFrame([(1, True), (None, False), (10, False), (10, True)], "page_id long, good boolean")
    check(judge_pages(pages, labels).collect(), ODD_URLS)
    check(judge_pages(pages, labels.limit(0)).collect(), ODD_URLS)
    assert judge_pages(pages.limit(0), labels).count() == 0


def test_whole_table(spark, sf_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    check(url_verdicts(spark, sf_dir).collect(), urls)


def test_hosts_lean_on_their_domain(spark):
    # Made-up labels: one domain's pages are good, the other's are not.
    rows = [(f"h{i}.good.org", True) for i in range(40) for _ in range(10)]
    rows += [(f"h{i}.poor.org", False) for i in range(40) for _ in range(10)]
    rows += [("new.good.org", None), ("new.poor.org", None), ("one.good.org", False), ("elsewhere.info", None)]
    got = {r.host: r for r in host_reputations(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert got["new.good.org"].share > 0.9 > 0.6 > got["elsewhere.info"].share > 0.4 > 0.1 > got["new.poor.org"].share
    assert got["h1.poor.org"].bound < 0.5 < got["one.good.org"].share < got["h1.good.org"].share
    assert all(r.share < r.bound for r in got.values())


def test_registered_domains(spark):
    hosts = {
        "a.b.site.co.uk": ("site.co.uk", "co.uk"), "site.co.uk": ("site.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
        "www.site.uk": ("site.uk", "uk"), "a.example.com": ("example.com", "com"), "localhost": ("localhost", "localhost"),
        "x.y.any.ck": ("y.any.ck", "any.ck"), "x.www.ck": ("www.ck", "ck"), "": ("", ""),
        "www.site.co.uk:8080": ("site.co.uk", "co.uk"), "me:pw@a.example.com.:80": ("example.com", "com"),
        "10.1.2.3": ("10.1.2.3", "address"), "10.1.2.3:81": ("10.1.2.3", "address"), "[2001:db8::1]:80": ("[2001:db8::1]", "address"),
    }
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = registered_domain(F.col("host"), ["com", "uk", "co.uk", "*.ck", "!www.ck"])
    assert {r[0]: (r[1], r[2]) for r in table.select("host", *found).collect()} == hosts


def test_a_large_poor_host_leaves_its_neighbours_alone(spark):
    # Made-up labels: one large host with a tenth of good pages beside 50 small ones with nine tenths.
    large = spark.range(100_000).select(F.lit("www.large.co.uk").alias("host"), (F.col("id") % 10 == 0).alias("good"))
    rows = [(f"www.small{i}.co.uk", k > 0) for i in range(50) for k in range(10)]
    rows += [("new.co.uk", None), ("new.small1.co.uk", None), ("new.large.co.uk", None)]
    got = {r.host: r for r in host_reputations(large.union(spark.createDataFrame(rows, large.schema))).collect()}
    assert got["www.large.co.uk"].bound < 0.5
    assert all(got[h].share > 0.5 for h in ("new.co.uk", "new.small1.co.uk", "www.small2.co.uk"))
    assert got["new.large.co.uk"].share < got["new.co.uk"].share
