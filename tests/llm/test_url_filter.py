"""Rules and the learned judgement of page addresses."""

from lakekit.llm import url_filter

#: Addresses made up for the test.
URLS = [
    (0, None), (1, ""), (2, "no-scheme.example.net/en/x"), (3, "https://A.Example.NET/en/1?q=/fr/"),
    (4, "http://example.net/de/"), (5, "http://example.com/de/x#/en/"), (6, "http://example.com/en/de/"),
    (7, "http://site.org/fr/"), (8, "http://site.org/en/"), (9, "http://badexample.com/de/"), (10, "http://host?x=/de/"),
    (11, "http://example.com"), (12, "x://y://example.net/en/"), (13, "http://notnet/"), (14, "http://a.net"), (15, "http://a.net/"),
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), h + p) for h, p, _ in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return host, path, max(fits)[1] if fits else None


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in URLS], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    verdicts = {h + p: v for h, p, v in url_filter.RULES}
    for i, url in URLS:
        row = found[i]
        assert (row["host"], row["path"], row["rule"]) == plain(url), url
        assert row["verdict"] == verdicts.get(row["rule"], row["verdict"]) and row["verdict"] in ("allow", "block")


#: More made-up addresses, none of them in the labelled table.
HELD_OUT = {
    "block": ["https://pills-market.test/en/buy", "http://www.casino-nights.test/slots", "https://free-money-now.test/win", "https://click-ads.test/x", "http://cheap-pills.test/de/1"],
    "allow": ["https://www.town-library.test/catalogue/9", "http://blog.garden-walks.test/en/roses", "https://museum.old-books.test/fr/paris", "http://science.moon-atlas.test/en/4", "https://thertion.test/en/77"],
}


def test_held_out_addresses_are_judged_well(spark):
    rows = [(i, url, verdict) for i, (verdict, url) in enumerate((v, u) for v, urls in HELD_OUT.items() for u in urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, expected string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    assert sum(found[i] == expected for i, _, expected in rows) >= 9


def test_empty_tables_repeated_rows_and_long_addresses(spark):
    labels = url_filter.labelled_urls(spark)
    untrained = url_filter.train(labels.where("false"))
    model = url_filter.train(labels)
    schema = "page_id long, url string, verdict int"
    assert url_filter.judge_urls(spark.createDataFrame([], schema), model).count() == 0
    long_url = "https://www.example.net/en/" + "casino-" * 50_000
    pages = spark.createDataFrame([(1, long_url, 0), (2, "http://a.test/x", 0), (2, "http://a.test/x", 0), (None, None, None)], schema)
    found = url_filter.judge_urls(pages, model).collect()
    assert sorted((r["page_id"] or 0, len(r["path"])) for r in found) == [(0, 0), (1, 350_004), (2, 2), (2, 2)]
    assert {r["verdict"] for r in url_filter.judge_urls(pages, untrained).collect()} == {"allow"}
