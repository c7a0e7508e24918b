"""Test the line parsers against their grammar on all short strings of edge-case characters."""

import math
import re
from itertools import product

from fairsketch.plans.frames import local_frame
from fairsketch.sources.item_lines import valid_items
from fairsketch.sources.point_files import parse_point_lines

INTEGER_PATTERN = re.compile(r"[ \t]*[+-]?[0-9]+[ \t]*")
DECIMAL_PATTERN = re.compile(
    r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
)

# Synthetic input; most of these strings are deliberately malformed.
ALPHABET = "09+-.e \tf\x0b\x7f\u0667"
TEXTS = [
    "".join(chars) for length in range(6) for chars in product(ALPHABET, repeat=length)
]


def test_item_parser_accepts_only_integers_with_optional_padding(spark):
    lines = local_frame(spark, zip(TEXTS, TEXTS), "text string, line string")
    expected = {text: int(text) for text in TEXTS if INTEGER_PATTERN.fullmatch(text)}
    assert dict(valid_items(lines).collect()) == expected


def test_point_parser_accepts_only_finite_decimals_with_optional_padding(spark):
    lines = local_frame(
        spark, [(t, f"1,{t},A") for t in TEXTS], "text string, line string"
    )
    points = (
        parse_point_lines(lines, 2)
        .filter("status = 'ok'")
        .selectExpr("text", "features[1]")
    )
    decimals = {text: float(text) for text in TEXTS if DECIMAL_PATTERN.fullmatch(text)}
    assert dict(points.collect()) == {
        text: x for text, x in decimals.items() if math.isfinite(x)
    }
