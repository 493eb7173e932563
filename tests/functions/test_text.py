import hashlib

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions import text, urls
from tallyhouse.session import evaluate_constant
from tests.support import assert_rows, assert_values


def test_surrogate_key_hashes_null_as_empty_string(frame):
    df = frame(
        "a string, b int, c boolean",
        [("é", 1, True), (None, None, False), ("", 2, None)],
    )
    digests = [
        hashlib.md5(key.encode()).hexdigest() for key in ("é-1-true", "--false", "-2-")
    ]
    assert_values(df.select(text.surrogate_key("a", "b", "c")), digests)


@pytest.mark.parametrize(
    ("value", "pattern", "flags", "expected"),
    [
        ("abc", "b", "", True),
        (None, ".*", "", False),
        ("abc\n", "^abc$", "", False),
        ("abc\nd", "^abc$", "m", True),
        ("a\nc", "a.c", "", True),
        ("ABC", "abc", "i", True),
        ("ABC", "abc", "ic", False),
        ("5$", r"5\$$", "", True),
        ("5$x", "5[$]x", "", True),
        ("abc", "a b c", "x", True),
    ],
)
def test_matches_regex(spark, value, pattern, flags, expected):
    assert (
        evaluate_constant(spark, text.matches_regex(lit(value), pattern, flags))
        is expected
    )


def test_rejects_unknown_regex_flags():
    with pytest.raises(ValueError, match="flags: g"):
        text.matches_regex("a", "b", "ig")


def test_right_drops_leading_characters_for_a_negative_length(frame):
    lengths_df = frame("n int", [2, 0, 9, -1, -9, None])
    assert_rows(
        lengths_df.select("n", text.right(lit("abc"), "n")),
        [(2, "bc"), (0, ""), (9, "abc"), (-1, "bc"), (-9, ""), (None, None)],
    )


def test_slugify():
    assert text.slugify("Call-Center  No. 1!") == "call_center_no_1"


def test_extracts_url_components(frame):
    # Synthetic URLs with their expected host, path, section and query parameter ``a``.
    expected = [
        ("https://bank.example/x/y?a=1&b=2", "bank.example", "x/y", "x", "1"),
        ("http://bank.example?b=1&aa=2", "bank.example", "", "", "2"),
        (
            "android-app://example.bank/x?a=",
            "example.bank",
            "/example.bank/x",
            "",
            None,
        ),
        ("bank.example", "bank.example", "bank.example", "bank.example", None),
        ("", "", "", "", None),
        (None, None, None, None, None),
    ]
    components_df = frame("url string", [row[0] for row in expected]).select(
        "url",
        urls.url_host("url"),
        urls.url_path("url"),
        urls.url_section("url"),
        urls.url_parameter("url", "a"),
    )
    assert_rows(components_df, expected)
