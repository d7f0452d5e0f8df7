import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_df, sample_rows, words
from tests.support import sort_rows, tuples
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_templates import TreeSettings, classify_urls

LABELLED_URL_SCHEMA = "url string, junk boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("example.com/en/1", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "HTTP://M.Example.COM/en/1?a#b",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/#x",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        (
            "x://net/fr/\nhttp://a.com/",
            "net",
            "/fr/\nhttp://a.com/",
            "net/fr/",
            "block",
        ),
        ("://É.org" + "/a" * 5000, "É.org", "/a" * 5000, None, "allow"),
    ] * 2
    classified_df = classify_urls(
        make_df(spark, ((row[0], None) for row in expected), LABELLED_URL_SCHEMA),
        F.col("junk"),
        URL_RULES,
    )
    assert tuples(classified_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        expected
    )


@pytest.fixture(scope="module")
def judged(spark):
    """Classify a synthetic site where every other page is labelled, and return the rows keyed by URL."""
    junk_intervals = {"news": 20, "sport": 20, "arts": 20, "tag": 1, "print": 1}
    rows = [
        (
            f"https://site.org/{section}/{index}",
            None if index % 2 else index // 2 % interval == 0,
        )
        for section, interval in junk_intervals.items()
        for index in range(80)
    ]
    for index, username in enumerate(words("users", 60)):
        pages = [("posts", False), ("likes", True)]
        rows += [
            (f"https://site.org/user/{username}/{page}", None if index % 2 else is_junk)
            for page, is_junk in pages
        ]
    rows += [("https://site.org/news/special", True), ("https://other.org/tag/1", None)]
    rows += [("https://site.org/file/3f9a0c7e-55aa-4bde-9c01-7d2e8b6f1a90", None)]
    rows += [(f"https://site.com/tag/{index}", True) for index in range(40)]
    classified_df = classify_urls(
        make_df(spark, rows, LABELLED_URL_SCHEMA), F.col("junk"), URL_RULES
    )
    return {row.url.removeprefix("https://"): row for row in classified_df.collect()}


@pytest.mark.parametrize(
    "url, template, verdict",
    [
        ("site.org/news/1", "/{better}/{n}", "allow"),
        ("site.org/sport/0", "/{better}/{n}", "allow"),
        ("site.org/tag/1", "/{worse}/{n}", "block"),
        ("site.org/print/79", "/{worse}/{n}", "block"),
        (f"site.org/user/{words('users', 2)[1]}/posts", "/user/*/posts", "allow"),
        (f"site.org/user/{words('users', 2)[1]}/likes", "/user/*/likes", "block"),
        ("site.org/news/special", "/{better}/special", "allow"),
        ("site.org/file/3f9a0c7e-55aa-4bde-9c01-7d2e8b6f1a90", "/file/{id}", "allow"),
        ("other.org/tag/1", "/tag/{n}", "allow"),
        ("site.com/tag/1", "/tag/{n}", "allow"),
    ],
)
def test_templates_propagate_labels_within_host(judged, url, template, verdict):
    assert (judged[url].template, judged[url].verdict) == (template, verdict)


def test_distinguishes_paths_that_differ_only_beyond_max_depth(spark):
    labels_by_suffix = {"text": False, "share/mail": True}
    rows = [
        (f"https://site.org/a/b/{index}/{suffix}", is_junk)
        for index in range(30)
        for suffix, is_junk in labels_by_suffix.items()
    ]
    classified_df = classify_urls(
        make_df(spark, rows, LABELLED_URL_SCHEMA),
        F.col("junk"),
        settings=TreeSettings(max_depth=1),
    )
    assert dict(tuples(classified_df, "template", "verdict")) == {
        "/a/b/{n}/text": "allow",
        "/a/b/{n}/share/mail": "block",
    }


def test_all_sample_pages_are_classified_and_most_are_allowed(spark, sample):
    rows = url_verdicts(spark, sample).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page_id for (page_id,) in sample_rows("pages", "page_id")
    )
    assert {
        row.verdict
        for row in rows
        if row.rule in ("example.com/en/", "net/es/", "net/fr/")
    } == {"block"}
    unmatched_verdicts = [row.verdict for row in rows if row.rule is None]
    assert unmatched_verdicts.count("allow") > 0.95 * len(unmatched_verdicts)
