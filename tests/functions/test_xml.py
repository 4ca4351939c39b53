"""Tests for XPath extraction from an XML column. The malformed documents are synthetic."""

from polyloom.functions.xml import extract_xml, xml_count, xml_text, xml_texts
from tests.support.compare import assert_same_rows


def test_malformed_document_reports_error_without_affecting_other_rows(frame):
    malformed_result = (True, None, None, None)
    documents = {
        b'<a><b n="1"/><b/><b n=" 2 "/><b n=""/></a>': (False, ["1", "2"], None, 4),
        "\N{BYTE ORDER MARK}<a><b>\n é &amp; <![CDATA[<y>]]> </b></a>".encode(): (
            False,
            [],
            "é & <y>",
            1,
        ),
        b'<!DOCTYPE a SYSTEM "file:///missing.dtd" [<!ENTITY e "x">]><a><b>&e;</b></a>': (
            False,
            [],
            "x",
            1,
        ),
        b"<a><b></a>": malformed_result,
        b"<a/><a/>": malformed_result,
        b"<a>\xff</a>": malformed_result,
        b"": malformed_result,
    }
    df = frame(
        "given binary, xml binary", *((document, document) for document in documents)
    )
    extracted_df = extract_xml(
        df,
        "xml",
        {"all": xml_texts("a/b/@n"), "text": xml_text("a/b"), "n": xml_count("a/b")},
    )
    actual_df = extracted_df.selectExpr(
        "given", "error_reason IS NOT NULL", "`all`", "text", "n"
    )
    assert_same_rows(
        actual_df, [(document, *expected) for document, expected in documents.items()]
    )


def test_very_deep_and_wide_documents_are_well_formed_and_extracted(frame):
    deep_xml = f'<a><b n="1">{"<x>" * 50_000}text{"</x>" * 50_000}</b></a>'
    attributes = " ".join(f'a{number}=""' for number in range(20_000))
    wide_xml = f'<a><b {attributes} n="1">text</b><{"c" * 5000}/></a>'
    df = frame("xml string", (deep_xml,), (wide_xml,))
    extracted_df = extract_xml(
        df,
        "xml",
        {"all": xml_texts("a/b/@n"), "text": xml_text("a/b"), "n": xml_count("a/*")},
    )
    assert_same_rows(
        extracted_df, [(True, None, ["1"], "text", 1), (True, None, ["1"], "text", 2)]
    )
    descendant_search_df = extract_xml(df, "xml", {"n": xml_count("//@*")})
    assert_same_rows(
        descendant_search_df.selectExpr("well_formed", "error_reason IS NOT NULL", "n"),
        [(True, True, None)] * 2,
    )
