"""Payload readers: the documented payload cases and a brute-force check on real pages."""

import html
import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from fxvault import session as fx_session
from fxvault.functions import html as H
from fxvault.functions.numbers import comma_decimal
from fxvault.functions.xml import read_rate_document
from fxvault.operators import extract as X
from fxvault.schemas import CURRENCY_REFS, PAYLOADS, RATE_SOURCES
from fxvault.sources.tables import Tables
from html_oracle import page_anchors

UTC = timezone.utc
PART = "/detailed/usd?tab=1000"
A = '<a href="/detailed/usd?tab=1000">{}</a>'

# Made-up pages and documents for the test, one per documented payload case.
HTML_CASES = [
    (1, A.format("78,50") + A.format("79,10"), "ok", Decimal("78.5"), Decimal("79.1")),
    (2, A.format("1,1") + A.format("2,2") + A.format("3,3"), "ok", Decimal("1.1"), Decimal("2.2")),
    (3, A.format("78,50"), "unavailable", Decimal("78.5"), None),
    (4, A.format("78,50") + A.format("<b>79</b> ,<i>10</i>"), "ok", Decimal("78.5"), Decimal("79.1")),
    (5, "<!-- " + A.format("1,0") + " --><script>var s='" + A.format("2,0") + "';</script>"
        + A.format("78,50") + A.format("79,10"), "ok", Decimal("78.5"), Decimal("79.1")),
    (6, '<a href="/detailed/usd?tab=10000">5,5</a>' + A.format("6,6"), "ok", Decimal("5.5"), Decimal("6.6")),
    (7, A.format("1 078,5") + A.format("79,10"), "bad_number", None, Decimal("79.1")),
    (8, A.format("1,078.5") + A.format("79,10"), "bad_number", None, Decimal("79.1")),
    (9, A.format("") + A.format("79,10"), "bad_number", None, Decimal("79.1")),
    (10, "<A HREF='/detailed/usd?tab=1000'>&nbsp;78,50&nbsp;</A>" + A.format("79,10"), "ok",
     Decimal("78.5"), Decimal("79.1")),
    (11, '<style>a{}</style><a class="x" href="/detailed/usd?tab=1000" title="a>b">7,1</a>'
         + A.format("7,2"), "ok", Decimal("7.1"), Decimal("7.2")),
]
HTML_CASES += [
    (12, A.format("78,50&nbsp") + A.format("&#55;9,1&#x30;") + "<!-- " + A.format("3,3"), "ok", Decimal("78.5"), Decimal("79.1")),
    (13, A.format("78,50") + "<script>var s = 1;" + A.format("79,10"), "unavailable", Decimal("78.5"), None),
]
XML_CASES = [
    (21, "<Rates><Record><Value>79,1285</Value></Record></Rates>", "ok", Decimal("79.1285")),
    (22, "<Rates><Record><Value>1,5</Value></Record><Record><Value>2</Value></Record></Rates>", "ok",
     Decimal("1.5")),
    (23, "<Rates></Rates>", "unavailable", None),
    (24, "<Rates><Record><Value>79,12", "malformed", None),
    (25, "<Rates><Record><Units>1</Units></Record></Rates>", "malformed", None),
    (26, "<Rates><Record><Value>nan</Value></Record></Rates>", "bad_number", None),
    (27, "<Rates><Record><Value>inf</Value></Record></Rates>", "bad_number", None),
    (28, "<Rates><Record><Value>1_0</Value></Record></Rates>", "bad_number", None),
    (29, "<A><B><Record><X><Value>3</Value></X></Record></B></A>", "ok", Decimal("3")),
]
FETCHED = datetime(2024, 2, 28, 16, 0, tzinfo=UTC)


@pytest.fixture(scope="module")
def readings(spark):
    fx_session.prepare(spark)
    rows = [(i, "cash.example", "USDRUB", "https://cash.example/", FETCHED, 200, body)
            for i, body, *_ in HTML_CASES]
    rows += [(i, "bank.example", "USDRUB", "https://bank.example/", FETCHED, 200, body)
             for i, body, *_ in XML_CASES]
    rows += [(31, "cash.example", "USDRUB", "u", FETCHED, 204, None),
             (32, "bank.example", "USDRUB", "u", FETCHED, 404, "<html>gone</html>"),
             (33, "cash.example", "USDRUB", "u", FETCHED, 500, "oops"),
             (34, "cash.example", "USDRUB", "u", FETCHED, 200, None),
             (1, "cash.example", "USDRUB", "https://cash.example/", FETCHED, 200, HTML_CASES[0][1])]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    sources = spark.createDataFrame([
        ("cash.example", "html", ["buy", "sell"], "poll_date", "t", "c", True),
        ("bank.example", "xml", ["reference"], "next_day", "t", "c", True)], RATE_SOURCES)
    refs = spark.createDataFrame([("cash.example", "USDRUB", None, PART, 1, None)] * 2, CURRENCY_REFS)
    return {r.payload_id: r for r in X.payload_readings(payloads, sources, refs).collect()}


@pytest.mark.parametrize("case", HTML_CASES, ids=lambda c: str(c[0]))
def test_html_cases(readings, case):
    pid, _, outcome, buy, sell = case
    row = readings[pid]
    assert row.outcome == outcome
    assert row.purchase_rate == buy
    assert row.sale_rate == sell


@pytest.mark.parametrize("case", XML_CASES, ids=lambda c: str(c[0]))
def test_xml_cases(readings, case):
    pid, _, outcome, rate = case
    row = readings[pid]
    assert row.outcome == outcome
    assert row.rate == rate
    assert str(row.rate_date) == "2024-02-29"


def test_status_and_copies(readings):
    assert readings[31].outcome == "http_status"
    assert readings[32].outcome == "http_status"
    assert readings[33].outcome == "http_status"
    assert readings[34].outcome == "unavailable" and readings[34].n_anchors == 0
    assert len([k for k in readings if k == 1]) == 1


def test_nested_anchor_text(readings):
    assert readings[4].sale_text == "79,10"
    assert readings[10].purchase_text == "78,50"


def test_references_are_decoded_as_in_the_standard_library(spark):
    texts = ["a &#38;amp; b", "&amp;lt;", "79,10&nbsp", "&notit; &notin; &notin", "&#0; &#x80;&#150; &#129;", "&#xD800;&#1114112;",
             "&#99999999999999999999;", "&#x10FFFF;&#x1F600;&#65", "&#1;&#11;&#xFDD0;x", "&", "&&amp", "&#;&#x;&;", "&copy2025 &COPY;",
             "&unknown; &Unknown", "&ltgt;&gt", "&#00065;&#X041;", "&NotEqualTilde;", "&#13;|&#10;|&#9;", "none"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", H.decode_entities(F.col("t")).alias("got"))
    assert {r.t: r.got for r in rows.collect()} == {t: html.unescape(t) for t in texts}


def test_comma_decimal(spark):
    texts = ["78,50", "1 078,5", "1,078.5", "", "nan", "inf", "1_0", "-0,5", "12", ",5",
             "1" * 21, "0," + "1" * 19, "+3,25"]
    want = [Decimal("78.5"), None, None, None, None, None, None, Decimal("-0.5"), Decimal("12"),
            Decimal("0.5"), None, None, Decimal("3.25")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(comma_decimal(F.col("t")).alias("v")).collect()]
    assert got == want


def test_xml_reader_unit():
    assert read_rate_document(None) == (False, 0, None)
    assert read_rate_document("<a><Record/><Record/></a>") == (True, 2, None)
    assert read_rate_document("<a><Value></Value><Record/></a>") == (True, 1, "")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_anchors_match_html_parser(spark, dataset):
    """Every matching anchor text equals what a full HTML parser reads from the page."""
    fx_session.prepare(spark)
    t = Tables(spark, data_dir(dataset))
    got = {(r.payload_id, r.position): r.text
           for r in X.anchor_texts(t.payloads, t.rate_sources, t.currency_refs).collect()}
    pages = (t.payloads.join(t.rate_sources.filter("kind = 'html'").select("source"), "source")
             .filter("status = 200")
             .join(X.pair_hrefs(t.currency_refs), ["source", "pair"], "left")
             .select("payload_id", "body", "href_part").dropDuplicates(["payload_id"]).collect())
    want = {}
    for page in pages:
        matching = [text for href, text in page_anchors(page.body)
                    if href is not None and page.href_part is not None and page.href_part in href]
        for i, text in enumerate(matching, start=1):
            want[(page.payload_id, i)] = text
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_href_match_matches_html_parser(spark, dataset):
    fx_session.prepare(spark)
    t = Tables(spark, data_dir(dataset))
    got = {(r.payload_id, r.position): (r.href, r.matches)
           for r in X.href_match(t.payloads, t.rate_sources, t.currency_refs).collect()}
    pages = (t.payloads.join(t.rate_sources.filter("kind = 'html'").select("source"), "source")
             .filter("status = 200")
             .join(X.pair_hrefs(t.currency_refs), ["source", "pair"], "left")
             .select("payload_id", "body", "href_part").dropDuplicates(["payload_id"]).collect())
    want = {}
    for page in pages:
        for i, (href, _) in enumerate(page_anchors(page.body), start=1):
            hit = href is not None and page.href_part is not None and page.href_part in href
            want[(page.payload_id, i)] = (href, hit)
    assert got == want


def _plain_decimal(text):
    if text is None:
        return None
    candidate = text.replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})", candidate):
        return None
    return Decimal(candidate)


def _brute_force_outcome(kind, status, body, href_part):
    """Outcome and rates of one payload, read with the standard library parsers."""
    if kind == "html":
        found = [text for href, text in (page_anchors(body) if status == 200 else [])
                 if href is not None and href_part is not None and href_part in href]
        buy = _plain_decimal(found[0]) if len(found) > 0 else None
        sell = _plain_decimal(found[1]) if len(found) > 1 else None
        if status != 200:
            return "http_status", buy, sell, None
        if len(found) < 2:
            return "unavailable", buy, sell, None
        if buy is None or sell is None:
            return "bad_number", buy, sell, None
        return "ok", buy, sell, None
    well_formed, n_records, value = read_rate_document(body if status == 200 else None)
    rate = _plain_decimal(value)
    if status != 200:
        return "http_status", None, None, rate
    if not well_formed:
        return "malformed", None, None, rate
    if n_records == 0:
        return "unavailable", None, None, rate
    if value is None:
        return "malformed", None, None, rate
    if rate is None:
        return "bad_number", None, None, rate
    return "ok", None, None, rate


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_outcomes_match_brute_force(spark, dataset):
    fx_session.prepare(spark)
    t = Tables(spark, data_dir(dataset))
    got = {r.payload_id: (r.outcome, r.purchase_rate, r.sale_rate, r.rate) for r in
           X.payload_readings(t.payloads, t.rate_sources, t.currency_refs).collect()}
    kinds = {r.source: r.kind for r in t.rate_sources.collect()}
    refs = {(r.source, r.pair): r.href_part for r in t.currency_refs.collect()}
    want = {}
    for p in t.payloads.collect():
        if p.source in kinds:
            want[p.payload_id] = _brute_force_outcome(kinds[p.source], p.status, p.body,
                                                      refs.get((p.source, p.pair)))
    assert got == want


# Made-up markup: forms that browsers accept, and some that are broken.
@pytest.mark.parametrize("page, expected", [
    ('<a title="see href=x" href="u">1</a>', [("u", "1")]),
    ('<a href="u">1<a href="v">2</a>', [("u", "1"), ("v", "2")]),
    ('<a name="top"/><a href="v">2</a>', [(None, ""), ("v", "2")]),
    ('<a href="u"><b title="a>b">1</b></a>', [("u", "1")]),
    ('<a href=u class=c>1 &lt; &#0000000050;</a>', [("u", "1 < 2")]),
    ('<a ' + "x" * 60_000 + ' href="u">1</a>', [("u", "1")]),
    ('<a href="u>1</a>' + "<p>word</p>" * 6000, None),
])
def test_unusual_anchors(spark, page, expected):
    found = spark.createDataFrame([(page,)], "body string").select(H.anchors(F.col("body")).alias("a")).first().a
    if expected is not None:
        assert [(x.href, x.text) for x in found] == expected
