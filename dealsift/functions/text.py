"""Text expressions: white space, city/brand normalisation, HTML title and text.

All helpers build JVM-side Column expressions (regex split plus higher-order
functions), so page extraction runs inside Spark tasks without Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealsift.vocab import WHITESPACE

# A tag is '<' followed by a letter, '/', '!' or '?' up to the next '>'. Script
# and style elements and comments are removed together with their bodies.
TAG_PATTERN = (
    r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[!/?a-z][^>]*>"
)
TITLE_PATTERN = r"(?is)<title\b[^>]*>(.*?)</title\s*>"

# Characters that HTML gives to the numbers 128 to 159, as Windows-1252 has them.
_C1 = "".join(map(chr, range(128, 160)))
_C1_AS = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160))

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Python's ``str.strip`` set)."""
    return F.btrim(c, F.lit(WHITESPACE))


def collapse_ws(c: Column) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(c, _WS_CLASS + "+", " ")


def norm_text(c: Column) -> Column:
    """Matching form of a city or brand: 臺 becomes 台, outer white space is
    removed, NULL becomes ''. Inner spaces and letter case are kept."""
    return strip_ws(F.translate(F.coalesce(c, F.lit("")), "臺", "台"))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _character(number: Column) -> Column:
    """The character of a numeric reference; U+FFFD where there is none."""
    valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, number).otherwise(0xFFFD)), 8, "0")), "UTF-32")
    return F.translate(F.when(valid, char).otherwise("\ufffd"), _C1, _C1_AS)


def _decode_piece(p: Column) -> Column:
    """Decode one leading character reference of a piece that starts with '&'."""
    # One text literal, which Spark turns into a map once per query.
    names = F.str_to_map(F.lit("\1".join(f"{name}\2{char}" for name, char in html5.items())), F.lit("\1"), F.lit("\2"))
    # Names that HTML also accepts without the closing ';'.
    legacy = "|".join(sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True))
    decimal = F.regexp_extract(p, r"^&#([0-9]+);?", 1)
    hexadecimal = F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]+);?", 1)
    numeric = F.length(F.regexp_extract(p, r"^&#([0-9]+|[xX][0-9a-fA-F]+);?", 0))
    whole = F.regexp_extract(p, r"^&([A-Za-z][A-Za-z0-9]*;)", 1)
    start = F.regexp_extract(p, f"^&({legacy})", 1)

    def rest(n: Column) -> Column:
        return F.substring(p, n + 1, F.length(p))

    short = F.when(F.length(F.ltrim(F.lit("0"), hexadecimal)) <= 6, F.conv(hexadecimal, 16, 10).try_cast("bigint"))
    return F.coalesce(
        F.when(decimal != "", F.concat(_character(F.coalesce(decimal.try_cast("bigint"), F.lit(0))), rest(numeric))),
        F.when(hexadecimal != "", F.concat(_character(F.coalesce(short, F.lit(0))), rest(numeric))),
        F.concat(F.try_element_at(names, whole), rest(F.length(whole) + 1)),
        F.concat(F.try_element_at(names, start), rest(F.length(start) + 1)),
        p,
    )


def decode_entities(c: Column) -> Column:
    """Decode HTML character references, numeric and named; ``&amp`` and the
    other legacy names also without ';'. Impossible numbers give U+FFFD."""
    pieces = F.split(c, "(?=&)")
    decoded = F.array_join(F.transform(pieces, lambda p: F.when(F.startswith(p, F.lit("&")), _decode_piece(p)).otherwise(p)), "")
    return F.when(F.instr(c, "&") > 0, decoded).otherwise(c)


def html_title(html: Column) -> Column:
    """Text of the first ``<title>`` element, decoded and stripped; '' when the
    page has none, NULL when the page is NULL."""
    raw = F.regexp_extract(html, TITLE_PATTERN, 1)
    return F.when(html.isNull(), F.lit(None).cast("string")).otherwise(strip_ws(decode_entities(raw)))


def html_text(html: Column) -> Column:
    """Visible text: every text node between tags (script, style and comment
    bodies dropped), decoded, stripped, without empty nodes, joined by one
    space. Inner white space of a node is kept."""
    nodes = F.transform(F.split(html, TAG_PATTERN), lambda t: strip_ws(decode_entities(t)))
    return F.array_join(F.filter(nodes, lambda t: t != ""), " ")


def remove_tags(c: Column) -> Column:
    """Remove every tag as defined by :data:`TAG_PATTERN`."""
    return F.regexp_replace(c, TAG_PATTERN, "")


def clean_description(c: Column, max_chars: int = 100) -> Column:
    """Rule-based description clean-up: strip markup, decode references,
    drop U+FFFD and control characters (tab, CR and LF become spaces first),
    collapse white space, trim and keep the first ``max_chars`` code points.

    Cleaning a clean text changes nothing: markup that appears by decoding is
    removed too, and what would still start a tag or a reference loses its first
    character."""
    def once(text: Column) -> Column:
        text = F.regexp_replace(decode_entities(remove_tags(text)), "[\t\r\n]", " ")
        return F.regexp_replace(text, "[\\x{0}-\\x{1f}\\x{7f}-\\x{9f}\\x{fffd}]", "")

    def settle(text: Column) -> Column:
        return F.when(decode_entities(text) != text, F.translate(text, "&", "")).otherwise(text)

    text = bind(bind(bind(c, once), once), settle)
    text = F.regexp_replace(remove_tags(text), "<+(?=[A-Za-z/!?])", "")
    return strip_ws(F.substring(strip_ws(collapse_ws(text)), 1, max_chars))
