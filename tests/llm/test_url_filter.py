import random

import pytest

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import NO_BROADCAST
from tests.support import assert_rows, get_executed_plan, settings


def test_parses_urls_and_applies_longest_matching_rule(frame):
    long_host = "sub." * 20_000 + "net"
    long_path = "/fr/" + "deep/" * 20_000
    expected = [
        (
            "s://WWW.Example.com/en/a?b#",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/?u=http://a.com/", "net", "/es/", "net/es/", "block"),
        ("http://É.net" + long_path, "É.net", long_path, "net/fr/", "block"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = frame("url string", [row[0] for row in expected])
    result_df = apply_url_rules(pages, frame(RULE_SCHEMA, URL_RULES * 2))
    assert_rows(result_df, expected)
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_large_rule_set_matches_brute_force(spark, frame, prefix_bytes):
    rng = random.Random(prefix_bytes)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    def build_expected_row(host, path):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return f"s://{host}{path}", host, path, rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    expected = [build_expected_row(*generate_host_and_path()) for _ in range(1_000)]
    pages = frame("url string", [row[0] for row in expected])
    with settings(spark, NO_BROADCAST):
        result_df = apply_url_rules(
            pages, frame(RULE_SCHEMA, rules), "url", "block", prefix_bytes
        )
        assert_rows(result_df, expected)


def test_handles_edge_case_rules_empty_inputs_and_column_name_collisions(frame):
    schema = "url string, verdict int, _place int, digest int"
    pages = frame(schema, [("s://a.org", 1, 2, 3), ("s://b.org/x1", None, None, None)])
    rules = [
        ("block", *pattern)
        for pattern in [("A.org", None), ("org", "x"), (None, "/"), ("", "")]
    ]
    result_df = apply_url_rules(pages, frame(RULE_SCHEMA, rules)).drop(
        "url", "host", "path"
    )
    assert_rows(result_df, [("block", 2, 3, "a.org"), ("block", None, None, "org/x")])

    assert_rows(
        apply_url_rules(pages, frame(RULE_SCHEMA, [])).select("rule"), [(None,)] * 2
    )
    assert apply_url_rules(frame(schema, []), frame(RULE_SCHEMA, rules)).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages, frame(RULE_SCHEMA, [("deny", "org", "/")]))


def test_canonicalisation_prevents_equivalent_urls_from_bypassing_rules(frame):
    long_path = "/en/" + "deep/" * 5_000
    expected = [
        ("http://guest:x@y@A.org.:8080/en/x", "a.org", "/en/x", "block"),
        ("http://a.org//en/./x//", "a.org", "/en/x/", "block"),
        ("http://a.org/../de/y/../../en/x/..", "a.org", "/en/", "block"),
        ("http://a.org/de/%2e%2E/%65n%2Fa+b%zz%", "a.org", "/en/a+b%zz%", "block"),
        ("http://a.org/en/../de", "a.org", "/de", "allow"),
        ("http://a.org/en", "a.org", "/en", "allow"),
        ("http://a.org/é/1", "a.org", "/é/1", "block"),
        ("http://a.org/%FF", "a.org", "/\ufffd", "allow"),
        ("http://a.org@c.org/en/", "c.org", "/en/", "allow"),
        ("http://b.org?x", "b.org", "/", "block"),
        ("http://[::1]:80/", "[::1]", "/", "allow"),
        ("http://a.org/." + long_path, "a.org", long_path, "block"),
        (None, "", "/", "allow"),
    ]
    patterns = [("a.org", "/en/"), ("a.org", "%C3%A9/"), (".B.org", None), (".", "/")]
    rules = frame(RULE_SCHEMA, [("block", *pattern) for pattern in patterns])
    result_df = apply_url_rules(
        frame("url string", [row[0] for row in expected]), rules, canonical=True
    )
    assert_rows(result_df.drop("rule"), expected)
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )
