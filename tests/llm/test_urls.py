"""Tests for URL filtering. All URLs and pages are synthetic."""

from urllib.parse import urlsplit

from pyspark.sql import functions as F

from postalmill.llm import queries
from postalmill.llm.urls import (
    apply_url_rules,
    extract_page_links,
    build_normalization_links,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import read_table_rows


def run_judge_urls(spark, urls, links=(), rules=queries.URL_RULES):
    return apply_url_rules(
        make_df(spark, [(url,) for url in urls], "url string"),
        make_df(spark, rules, "host string, path string, verdict string"),
        make_df(spark, links, "url string, target string"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 5_000 + "net"
    expected = [
        (
            "http://Shop.Example.COM/en/1?x",
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "a://m.www.example.com/en/#",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("://net/fr/\nx", "net", "/fr/\nx", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(
        run_judge_urls(spark, [row[0] for row in expected]).drop("blocked_alias"),
        expected,
    )


def test_tied_and_malformed_rules(spark):
    rules = [("A.org", "/", "block"), ("a.org", "/", "allow"), ("a.org", None, "block")]
    result_df = run_judge_urls(
        spark, ["http://a.org/x", None], rules=[*rules, ("", "", "block")]
    )
    assert_same_rows(
        result_df.select("rule", "verdict"), [("a.org/", "allow"), (None, "allow")]
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    links = [
        ("http://one.org/a", "https://two.org/"),
        ("http://TWO.org#top", "http://safe.com/x"),
        ("http://safe.com/x", "http://never-crawled.net/es/1"),
        ("http://never-crawled.net/es/1", "http://three.org/?p=1"),
        ("http://three.org/?p=1", "http://one.org/a"),
        ("http://free.org/", "http://free.org/home"),
        (None, "http://one.org/a"),
        ("no address", "http://one.org/a"),
    ]
    expected = [
        ("http://one.org/a", "block", "never-crawled.net/es/1"),
        ("http://two.org", "block", "never-crawled.net/es/1"),
        ("https://three.org/?p=1", "block", "never-crawled.net/es/1"),
        ("https://three.org/?p=2", "allow", None),
        ("http://safe.com/x", "allow", None),
        ("http://free.org/", "allow", None),
        ("no address", "allow", None),
        (None, "allow", None),
    ]
    result_df = run_judge_urls(spark, [row[0] for row in expected], links)
    assert_same_rows(result_df.select("url", "verdict", "blocked_alias"), expected)


def test_extracts_and_resolves_page_links(spark):
    targets = {
        '<link rel="canonical" href="http://b.org/?a=1&amp;b=2">': "http://b.org/?a=1&b=2",
        "<LINK HREF='//c.org/x' REL='Canonical alternate'/>": "https://c.org/x",
        "<link rel=canonical href=/top>": "https://a.org/top",
        '<link\nrel = "canonical" href="../up/./x?q=../y">': "https://a.org/d/up/x?q=../y",
        '<link rel="canonical" href="../../../../x">': "https://a.org/x",
        '<link rel="canonical" href="?p=2">': "https://a.org/d/e/f?p=2",
        '<meta http-equiv="Refresh" content="0; URL=\'next\'">': "https://a.org/d/e/next",
        "x" * 500_000
        + '<meta content="5,/late" http-equiv=refresh>': "https://a.org/late",
    }
    ignored_html = [
        None,
        "",
        '<meta http-equiv="refresh" content="30">',
        '<link rel="stylesheet" href="canonical.css">',
        '<!-- <link rel="canonical" href="/a"> --><script>"<link rel=canonical href=/b>"</script>',
    ]
    pages = [("https://a.org/d/e/f?p=1", html) for html in [*targets, *ignored_html]]
    links_df = extract_page_links(make_df(spark, pages, "url string, html string"))
    assert_same_rows(
        links_df.select("target"), [(target,) for target in targets.values()]
    )


def test_obfuscated_urls_link_to_normalized_form(spark):
    normalized_by_url = {
        "http://user:p@ss@A.net/es/": "http://a.net/es/",
        "https://a.net.:443/es/?q=%41/..#top": "https://a.net/es/?q=%41/..",
        "http://a.net:/en/%2e%2E/%65s/x/..": "http://a.net/es/",
        "http://a.net/%7Ea+b%2F%25%zz%": "http://a.net/~a+b%2F%25%zz%",
        "http://[::1]:80/é": "http://[::1]/é",
    }
    ignored_urls = [
        None,
        "",
        "a.net:80/",
        "http://@/",
        "http://a.net:8080/.x/%C3%A9",
        "http://A.net/es/",
    ]
    df = make_df(
        spark,
        [(url, "old") for url in [*normalized_by_url, *ignored_urls]],
        "url string, target string",
    )
    assert_same_rows(build_normalization_links(df), normalized_by_url.items())
    assert build_normalization_links(df.limit(0)).collect() == []


def test_obfuscated_urls_do_not_bypass_block_rules(spark, tmp_path):
    pages = [
        (1, "https://a.net:443/es/1", None),
        (2, "https://b.org/", '<link rel="canonical" href="//me@c.net./%66r/2">'),
        (3, "https://a.net:443/en/1", None),
        (4, "https://d.com/", '<link rel="canonical" href="https://a.net:443/es/1">'),
    ]
    pages_df = make_df(spark, pages, "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.url_verdicts(spark, str(tmp_path)).select(
        "page_id", "verdict", "blocked_alias"
    )
    blocked = [(1, "block", "a.net/es/1"), (2, "block", "c.net/fr/2")]
    assert_same_rows(result_df, [*blocked, (3, "allow", None), (4, "allow", None)])


def test_empty_inputs_and_column_name_collisions(spark):
    assert run_judge_urls(spark, []).collect() == []
    df = run_judge_urls(spark, ["http://a.net/es/"]).withColumns(
        {"node": F.lit(1), "row": F.lit(2)}
    )
    rules_df = make_df(spark, [], "host string, path string, verdict string")
    [row] = apply_url_rules(
        df, rules_df, make_df(spark, [], "url string, target string")
    ).collect()
    assert (row.node, row.row, row.rule, row.verdict) == (1, 2, None, "allow")


def test_url_verdicts_on_sample_data(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        url = urlsplit(page["url"])
        matching_rules = [
            (host + path, verdict)
            for host, path, verdict in queries.URL_RULES
            if f".{url.hostname}".endswith(f".{host}") and url.path.startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], url.hostname, url.path, *longest_match, None))
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
