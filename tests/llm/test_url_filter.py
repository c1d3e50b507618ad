"""Tests for URL rule matching by sorted scan."""

import random
import re

import pytest

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tallyhouse.session import temporary_settings
from tests.llm.corpus import with_conflicting_columns
from tests.support.comparison import assert_same_rows
from tests.support.plans import NO_AUTO_BROADCAST

RESULT_COLUMNS = ["url", "host", "path", "rule", "verdict"]


def test_edge_case_urls(table):
    # All URLs are synthetic.
    long_path = "/en/" + "x" * 100_000
    expected = [
        (
            "s://WWW.Example.com/en/?b=/c",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/#x",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            f"x://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        (
            "://net/es/\U0010ffff\n://a",
            "net",
            "/es/\U0010ffff\n://a",
            "net/es/",
            "block",
        ),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        *[("http://example.com?/en/", "example.com", "", None, "allow")] * 2,
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        table("url string", [row[:1] for row in expected])
    )
    rules = [*URL_RULES, URL_RULES[0], (None, "com", "/EN"), ("block", None, "/")]
    result_df = apply_url_rules(
        pages_df, with_conflicting_columns(table(RULE_SCHEMA, rules))
    )
    assert set(result_df.columns) == {*pages_df.columns, *RESULT_COLUMNS}
    assert_same_rows(result_df.select(RESULT_COLUMNS), expected)


@pytest.mark.parametrize("ranges", [1, 23])
def test_nested_rules_match_brute_force(spark, table, ranges):
    rng = random.Random(1)

    def random_host_and_path(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3, 3))
        for _ in range(150)
    ]
    rules += [("allow", "", "/yy"), ("allow", "b.b", None)]
    urls = ["http://%s%s" % random_host_and_path(4, 5) for _ in range(600)] + [
        "http://a.b/x"
    ] * 300

    def build_expected_row(url):
        host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matches = [
            (
                len(domain + (prefix or "")),
                len(domain),
                domain + (prefix or ""),
                verdict,
            )
            for verdict, domain, prefix in rules
            if (not domain or f".{host}".endswith(f".{domain}"))
            and path.startswith(prefix or "")
        ]
        return url, host, path, *max(matches, default=(0, 0, None, "block"))[2:]

    pages_df = with_conflicting_columns(table("url string", zip(urls)))
    with temporary_settings(spark, NO_AUTO_BROADCAST):
        result_df = apply_url_rules(
            pages_df, table(RULE_SCHEMA, rules), default="block", ranges=ranges
        )
        assert_same_rows(
            result_df.select(RESULT_COLUMNS), map(build_expected_row, urls)
        )


@pytest.mark.parametrize(("urls", "rules"), [([], URL_RULES), (["http://a.com/"], [])])
def test_empty_tables(table, urls, rules):
    result_df = apply_url_rules(
        table("url string", zip(urls)), table(RULE_SCHEMA, rules)
    )
    assert_same_rows(result_df, [(url, "a.com", "/", None, "allow") for url in urls])
