"""HTML anchor extraction as JVM-side column expressions.

A page is reduced to its anchors without a DOM: regions a browser never shows
(comments, scripts, styles) are cut out first, then every ``a`` element is
captured with its ``href`` and its cleaned text. Tag and attribute names may be
in any case and attribute values in either quote style.
"""

from __future__ import annotations

import html.entities
import json
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a tag holds up to its '>': attribute values may have '>' inside quotes. All
# repeats are possessive, so a tag of any length is read in one pass without
# recursion. A tag whose quotes never close ends at its first '>'.
_INSIDE = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>"
_REST_OF_TAG = rf"(?:{_INSIDE}|[^>]*+>)"
# Comments, scripts and styles; one alternation, so whichever starts first wins.
# What is never closed runs to the end of the page.
HIDDEN_REGIONS = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<script\b{_REST_OF_TAG}.*?(?:</script\s*>|\z)"
    rf"|<style\b{_REST_OF_TAG}.*?(?:</style\s*>|\z)"
)
# An a element ends with its end tag, or else before the next a element.
_OPEN_A = rf"<a(?=[\s/>]){_REST_OF_TAG}"
ANCHOR = rf"(?is){_OPEN_A}[^<]*+(?:<(?!/?a[\s/>])[^<]*+)*+(?:</a\s*+>)?"
OPEN_TAG = rf"(?is)^{_OPEN_A}"
END_TAG = r"(?is)</a\s*+>$"
# Attributes are read one by one, so an 'href=' inside another value isn't taken for one.
_VALUE = r"\s*+=\s*+(?:\"{0}[^\"]*+{1}\"|'{0}[^']*+{1}'|{0}[^\s\"'>]++{1})"
HREF = (r"(?is)^<a(?:[\s/]++(?!href[\s=/>])[^\s=/>]++(?:" + _VALUE.format("", "") + r")?+)*+"
        r"[\s/]++href(?:" + _VALUE.format("(", ")") + r")?+")
TAG = rf"(?s)<(?=[a-zA-Z/!?]){_REST_OF_TAG}"
# White space as Python's str.strip() sees it, no-break spaces included.
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Named character references come from the HTML5 table of the standard library.
# Some hold without a semicolon too, even if more letters follow; the longest counts.
_BARE_NAMES = sorted((name for name in html.entities.html5 if not name.endswith(";")), key=len, reverse=True)
NAMED_REFERENCE = r"^[A-Za-z][A-Za-z0-9]{1,31};"
BARE_REFERENCE = rf"^(?:{'|'.join(_BARE_NAMES)})"
NUMERIC_REFERENCE = r"^#(?:[xX]0*+([0-9a-fA-F]*+)|0*+([0-9]*+));?"
HAS_DIGITS = r"^#(?:[0-9]|[xX][0-9a-fA-F])"
# Numbers from 128 to 159 mean Windows-1252 characters, where that has one.
_C1 = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_1252 = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(0x80, 0xA0))
REPLACEMENT = "\ufffd"


def _character(code: Column) -> Column:
    """The character that a numeric reference stands for; control characters and non-characters vanish."""
    none = (code.between(1, 8) | (code == 11) | code.between(14, 31) | (code == 127)
            | code.between(0xFDD0, 0xFDEF) | (code.bitwiseAND(F.lit(0xFFFE)) == 0xFFFE))
    encoded = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return (F.when((code == 0) | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF), REPLACEMENT)
            .when(none, "").otherwise(F.translate(encoded, _C1, _WINDOWS_1252)))


@lru_cache(maxsize=1)
def _named_references_json() -> str:
    return json.dumps({name: text for name, text in html.entities.html5.items() if name.endswith(";")}, sort_keys=True)


def _after_ampersand(text: Column) -> Column:
    """Text that followed an '&', with the reference at its start decoded, if there is one."""
    # One JSON literal, which the optimizer folds to a single map constant.
    named = F.try_element_at(F.from_json(F.lit(_named_references_json()), "map<string,string>"),
                             F.regexp_extract(text, NAMED_REFERENCE, 0))
    bare = F.regexp_extract(text, BARE_REFERENCE, 0)
    bare_text = F.try_element_at(F.from_json(F.lit(_named_references_json()), "map<string,string>"), F.concat(bare, F.lit(";")))
    hexadecimal, decimal = (F.regexp_extract(text, NUMERIC_REFERENCE, group) for group in (1, 2))
    # More digits than these are beyond all characters, whatever they say.
    code = (F.when(F.length(F.concat(decimal, hexadecimal)) > 8, F.lit(1 << 32))
            .when(hexadecimal != "", F.conv(hexadecimal, 16, 10).cast("bigint"))
            .otherwise(F.coalesce(decimal.try_cast("bigint"), F.lit(0))))

    def rest(pattern: str) -> Column:
        return F.regexp_replace(text, pattern, "")

    return (F.when(text.rlike(HAS_DIGITS), F.concat(_character(code), rest(NUMERIC_REFERENCE)))
            .when(named.isNotNull(), F.concat(named, rest(NAMED_REFERENCE)))
            .when(bare != "", F.concat(bare_text, rest(BARE_REFERENCE)))
            .otherwise(F.concat(F.lit("&"), text)))


def decode_entities(text: Column) -> Column:
    """Decode all character references in one pass, so that what one gives is never read as another."""
    parts = F.split(text, "&")
    decoded = F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), _after_ampersand), ""))
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_SPACE, "")


def visible_markup(body: Column) -> Column:
    """The page without comments, scripts and styles; a null page reads as empty."""
    return F.regexp_replace(F.coalesce(body, F.lit("")), HIDDEN_REGIONS, "")


def anchor_text(element: Column) -> Column:
    """Text of an anchor: each text piece decoded and stripped, then joined with nothing."""
    inner = F.regexp_replace(F.regexp_replace(element, OPEN_TAG, ""), END_TAG, "")
    pieces = F.split(inner, TAG)
    return F.array_join(F.transform(pieces, lambda p: strip_space(decode_entities(p))), "")


def anchor_href(element: Column) -> Column:
    """The decoded href of an anchor, null when the attribute is absent."""
    value = F.concat(*(F.regexp_extract(element, HREF, group) for group in (1, 2, 3)))
    return F.when(element.rlike(HREF), decode_entities(value))


def anchor_elements(body: Column) -> Column:
    """Every visible ``a`` element of a page in document order, as raw markup."""
    return F.regexp_extract_all(visible_markup(body), F.lit(ANCHOR), 0)


def anchors(body: Column) -> Column:
    """Every visible anchor of a page in document order, as ``array<struct<href, text>>``."""
    return F.transform(
        anchor_elements(body),
        lambda a: F.struct(anchor_href(a).alias("href"), anchor_text(a).alias("text")),
    )


def href_contains(href: Column, part: Column) -> Column:
    """Null-safe, case-sensitive substring test; false for a missing href or part."""
    return F.coalesce(F.instr(href, part) > 0, F.lit(False))


def matching_elements(elements: Column, part: Column) -> Column:
    """The raw anchor elements whose href contains ``part``, in document order.

    Only hrefs are read here; text is cleaned later for the anchors that are used.
    An element holding neither the substring nor any '&' cannot have a decoded
    href holding it, so such elements are dropped before their href is parsed.
    """
    def wanted(a: Column) -> Column:
        maybe = (F.instr(a, part) > 0) | (F.instr(a, "&") > 0)
        return F.coalesce(maybe, F.lit(False)) & href_contains(anchor_href(a), part)

    return F.filter(elements, wanted)
