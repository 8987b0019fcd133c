"""Column functions: decoding, strict parsing, vertex ids, tokens."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions import (
    parse_amount, parse_amount_double, parse_int32, parse_int64, space_tokens, utf8, vertex_id,
)
from ledgerflow.functions.tokens import normalized_tokens


def py_id(key: str) -> int:
    units = key.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (h * 131 + int.from_bytes(units[i:i + 2], "big")) % (1 << 37)
    return h


def test_vertex_ids_of_known_keys(spark):
    keys = ["", "a", "ab", "Alice", "bA", "aÄ", "中文", "\U0001F600", "0123456789abcdef0123456789abcdef"]
    want = [0, 97, 12805, 19387103668, 12903, 12903, 2647694, 7308599, 57800908408]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string")
    got = [r[0] for r in df.select(vertex_id("k")).collect()]
    assert got == want + [None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_vertex_id_equals_polynomial(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(vertex_id("k")).collect()]
    assert got == [py_id(k) for k in keys]


def test_utf8_replaces_invalid_bytes(spark):
    # Byte strings made up for the test, some deliberately corrupted.
    raw = [b"ab\xff\xfecd", b"\xe2\x82", b"ok\xc3\xa9", None, b"\xf0\x9f\x98\x80x", b"a\xed\xa0\x80b", b""]
    df = spark.createDataFrame([(b,) for b in raw], "v binary")
    got = [r[0] for r in df.select(utf8("v")).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in raw]


def test_parse_int32_cases(spark):
    cases = {"0": 0, "+4": 4, "007": 7, "-0": 0, "2147483647": 2147483647, "-2147483648": -2147483648,
             "2147483648": None, " 5": None, "5 ": None, "7.0": None, "": None, "0x1F": None,
             "1_000": None, "٣": None, "x": None, "5\n": None, "3000000000": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = [r[0] for r in df.select(parse_int32("v")).collect()]
    assert got == list(cases.values()) + [None]


def test_parse_int64_range(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("-12",)], "v string")
    assert [r[0] for r in df.select(parse_int64("v")).collect()] == [9223372036854775807, None, -12]


def test_parse_amount_rounding_and_limits(spark):
    cases = {"300000.0": Decimal("300000.00"), "45.80": Decimal("45.80"), "120": Decimal("120.00"),
             "-12.50": Decimal("-12.50"), "8.125": Decimal("8.13"), "-8.125": Decimal("-8.13"),
             "2.3449999999": Decimal("2.34"), "+1.005": Decimal("1.01"),
             "9999999999999999.994": Decimal("9999999999999999.99"), "9999999999999999.995": None,
             "12345678901234567890": None, "": None, "NaN": None, "1,250.00": None, "1e3": None,
             " 42.10": None, "5.": None, ".5": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = [r[0] for r in df.select(parse_amount("v")).collect()]
    assert got == list(cases.values())


def test_parse_amount_double(spark):
    df = spark.createDataFrame([("0.1",), ("1e3",), ("-3",)], "v string")
    assert [r[0] for r in df.select(parse_amount_double("v")).collect()] == [0.1, None, -3.0]


def test_space_tokens_java_split(spark):
    lines = ["a b", "a  b", " a", "a b  ", "", " ", "a\tb", None, "  x  y "]
    want = [["a", "b"], ["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["a\tb"], [], ["", "", "x", "", "y"]]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    assert [r[0] for r in df.select(space_tokens("v")).collect()] == want


def test_normalized_tokens(spark):
    # Composed and decomposed accents, case and punctuation; made up for the test.
    lines = ["Ka, ka ka.", "ur\u00e4dor ura\u0308dor", "x y\tz\u3000w", "--- !!", None]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(normalized_tokens("v")).collect()]
    assert got == [["ka", "ka", "ka"], ["ur\u00e4dor", "ur\u00e4dor"], ["x", "y", "z", "w"], [], None]
