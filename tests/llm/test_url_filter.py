import re

from pyspark.sql import functions as F

from fundsight.llm import queries, urls
from fundsight.llm.url_filter import RULE_SCHEMA, apply_url_rules
from fundsight.sources.literals import literal_table
from tests.llm.corpus import assert_rows, assert_preserves_other_columns, read

# All sites and pages in this file are synthetic test data.
RULES = [
    ("block", "Bad.test", None),
    ("allow", "bad.test", "/fine"),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("block", None, "/"),
    (None, "test", "/"),
]
ALIASES_SCHEMA = "url string, target string"


def brute_force_rule_match(page_id: int | None, url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_page_verdicts_matches_brute_force_without_python_udfs(spark, any_corpus):
    verdicts_df = queries.page_verdicts(spark, any_corpus).drop("decided_by")
    assert_rows(
        verdicts_df,
        (
            brute_force_rule_match(*row)
            for row in read(any_corpus, "pages", "page_id", "url")
        ),
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_block_rules_propagate_to_aliases_unless_allow_takes_precedence(spark):
    expected = {
        "http://short.test/1": ("block", "alias"),
        "https://SHORT.test/1#top": ("block", "alias"),
        "http://mirror.test/": ("block", "alias"),
        "http://short.test/1?other": ("allow", "default"),
        "http://short.test/2": ("allow", "alias"),
        "http://bad.test/fine/a": ("allow", "rule"),
        "http://bad.test/b": ("block", "rule"),
        "http://notbad.test/": ("allow", "default"),
        "http://tie.test/": ("allow", "rule"),
        None: ("allow", "default"),
    }
    aliases = [
        ("http://short.test/1", "http://uncrawled.test/hop"),
        ("http://uncrawled.test/hop", "http://www.bad.test"),
        ("http://mirror.test/", "http://short.test/1"),
        ("http://short.test/2", "http://bad.test/b"),
        ("http://bad.test/b", "http://bad.test/fine/a"),
        (None, "http://bad.test/"),
        ("http://notbad.test/", "nonsense"),
    ]
    pages_df = literal_table(spark, zip(expected), "url string")
    verdicts_df = apply_url_rules(
        pages_df,
        literal_table(spark, RULES, RULE_SCHEMA),
        literal_table(spark, aliases, ALIASES_SCHEMA),
    )
    assert_rows(
        verdicts_df.select("url", "verdict", "decided_by"),
        ((url, *result) for url, result in expected.items()),
    )


def test_extracts_canonical_links_and_redirects_ignoring_comments_and_scripts(spark):
    pages = [
        (
            "http://a.test/1",
            '<LINK href="/x?a=1&amp;b=2" rel="canonical"><link rel="icon" href="/i">',
        ),
        ("http://a.test/d/2", "<meta http-equiv=refresh content='0; URL=next'>"),
        (
            "http://a.test/3",
            '<!-- <link rel="canonical" href="/x"> --><script>"<link rel=canonical href=/y>"</script>',
        ),
        ("http://www.a.test/4/?utm_source=x&id=1&ref=y#top", None),
        (None, '<link rel="canonical" href="http://a.test/">'),
    ]
    expected = [
        "http://a.test/x?a=1&b=2",
        "http://a.test/d/next",
        "http://a.test/4?id=1",
    ]
    aliases_df = urls.extract_page_aliases(
        literal_table(spark, pages, "url string, html string")
    )
    assert_rows(aliases_df.select("target"), zip(expected))


def test_url_resolution_matches_browsers(spark):
    expected = {
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g/h": "http://g/h",
        "?y": "http://a/b/c/d?y",
        "../g": "http://a/b/g",
        "../../../g?../x/../": "http://a/g?../x/../",
        "..": "http://a/b/",
        "g/.": "http://a/b/c/g/",
        ".g/..g/g..": "http://a/b/c/.g/..g/g..",
        "g?y/./x": "http://a/b/c/g?y/./x",
        "g//../h": "http://a/b/c/g/h",
        "x/" * 40 + "../" * 41 + "g": "http://a/b/g",
        "https://z/": "https://z/",
        "#s": None,
    }
    references_df = literal_table(spark, zip(expected), "reference string")
    assert_rows(
        references_df.select(
            "*", urls.resolve_url(F.lit("http://a/b/c/d?q"), F.col("reference"))
        ),
        expected.items(),
    )


def test_preserves_other_columns(spark):
    rules_df = literal_table(spark, RULES, RULE_SCHEMA)
    aliases_df = literal_table(spark, [], ALIASES_SCHEMA)
    pages_df = literal_table(spark, [("http://bad.test/",), (None,)], "url string")
    assert_preserves_other_columns(
        lambda df: apply_url_rules(df, rules_df, aliases_df), pages_df
    )
