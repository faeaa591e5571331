from tests.support.frames import row_multiset, make_df
from tests.support.pdfs import make_pdf, drawn, make_pdf_stream
from tillhouse.sources.pdfs import extract_text_lines, read_pdfs

PAGE_TEXT = "\n\n     LOJA (EXEMPLO) \\ LTDA\nRelatório\n\n\n  ÂNGELA  SÁ         CARLA\n1 0 obj endstream"
HELVETICA = b"<< /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"


def decoded(spark, *payloads):
    return read_pdfs(
        make_df(spark, "object_id int, payload binary", enumerate(payloads))
    )


def extract_lines(spark, payload) -> list[str]:
    return [
        row.line
        for row in extract_text_lines(decoded(spark, payload))
        .sort("page_no", "line_no")
        .collect()
    ]


def test_page_text_round_trips_across_text_operators_and_storage_options(spark):
    files = [
        make_pdf(
            drawn(PAGE_TEXT, operator),
            b"q Q",
            drawn("last", operator),
            **storage_options,
        )
        for operator in ("Tm", "Td", "TJ")
        for storage_options in ({}, {"compress": True}, {"pack_objects": True})
    ]
    pages_df = decoded(spark, *files).select("page_no", "page_text", "error")
    assert row_multiset(pages_df) == row_multiset(
        [(0, PAGE_TEXT, None), (1, "", None), (2, "last", None)] * len(files)
    )


def test_line_extraction_skips_blank_lines_and_collapses_wide_gaps_to_two_spaces(spark):
    payload = make_pdf(
        b"",
        drawn(" a b  c     d\n\ne"),
        b"BT /F 10 Tf 9 9 Td [( f    g ) -600 (h)] TJ ET",
    )
    assert row_multiset(extract_text_lines(decoded(spark, payload))) == row_multiset(
        [(0, 1, 0, "a b  c  d"), (0, 1, 1, "e"), (0, 2, 0, "f  g  h")]
    )


def test_distinguishes_kerning_from_word_and_column_gaps_in_proportional_font(spark):
    # In 10-point Helvetica, "Will" is 16.1 points wide and a space 2.78.
    content = b"BT /F 10 Tf 50 700 Td (Will) Tj 18.9 0.4 Td [(A) 70 (V) -20 (A)] TJ 100 -0.4 Td (CARLA) Tj ET"
    assert extract_lines(spark, make_pdf(content, font=HELVETICA)) == [
        "Will AVA  CARLA"
    ]


def test_columns_align_in_proportional_font(spark):
    content = b"BT /F 10 Tf 50 700 Td (iiii) Tj 100 0 Td (1) Tj -100 -12 Td (WWWWWW) Tj 100 0 Td (2) Tj ET"
    *_, first_line, second_line = (
        decoded(spark, make_pdf(content, font=HELVETICA)).first().page_text.split("\n")
    )
    assert first_line.index("1") == second_line.index("2") > first_line.index("i") > 0


def test_decodes_composite_font_with_tounicode_cmap(spark):
    font = b"<< /Subtype /Type0 /ToUnicode 4 0 R /DescendantFonts [<< /W [1 [500 500] 3 5 250] >>] >>"
    cmap = b"1 beginbfchar <0001> <00C7> endbfchar 2 beginbfrange <0002> <0003> <0061> "
    cmap += b"<0004> <0005> [<00660069> <D83DDE00>] endbfrange"
    content = b"BT /F 10 Tf 0 700 Td <00010002 0003> Tj 12.5 0 Td <00040005> Tj ET"
    assert extract_lines(
        spark, make_pdf(content, font=font, shared=make_pdf_stream(cmap))
    ) == ["Çabfi😀"]


def test_applies_font_encoding_differences(spark):
    font = b"<< /BaseFont /Courier /Encoding << /Differences [1 /R /dollar /seven 9 /atilde /uni20AC] >> >>"
    assert extract_lines(
        spark, make_pdf(b"BT /F 9 Tf <010203090A> Tj ET", font=font)
    ) == ["R$7ã€"]


def test_extracts_text_in_display_order_from_rotated_pages_and_form_xobjects(spark):
    form = make_pdf_stream(
        b"BT /F 10 Tf (top (nested)) Tj ET", b"/Subtype /Form /Matrix [1 0 0 1 0 100]"
    )
    content = b"0 1 -1 0 900 0 cm q 2 0 0 2 0 0 cm BT /F 5 Tf 6 TL 0 30 Td (a) ' 0 0 (b) \" ET Q /X Do"
    content += b" BI /W 1 ID ((( EI % (not shown) Tj"
    assert extract_lines(
        spark, make_pdf(content, shared=form, page_entries=b"/Rotate 90")
    ) == ["top (nested)", "a", "b"]


def test_preserves_text_outside_page_bounds(spark):
    payload = make_pdf(
        b"BT /F 10 Tf 0 9 Td (near) Tj 99999999999 -99999999999 Td (far) Tj ET"
    )
    assert extract_lines(spark, payload) == ["near", "far"]


def test_parses_deeply_nested_parentheses_in_strings(spark):
    text = "x " + "(" * 500 + "a" + ")" * 500
    content = b"BT /F 10 Tf (%s \\( z) Tj ET" % text.encode()
    assert extract_lines(
        spark, make_pdf(content, page_entries=b"/Note ((((endobj))))")
    ) == [f"{text} ( z"]


def test_preserves_large_horizontal_and_vertical_gaps(spark):
    content = b"BT /F 0.5 Tf 0 799.5 Td (a) Tj 450.3 0 Td (b) Tj -450.3 -0.5 Td (c) Tj 0 -700 Td (d) Tj ET"
    assert (
        decoded(spark, make_pdf(content)).first().page_text
        == "a" + " " * 1500 + "b\nc" + "\n" * 1400 + "d"
    )


def test_corrupt_file_returns_error_and_no_page_text(spark):
    valid_pdf = make_pdf(drawn("first"), drawn("second"), compress=True)
    offset = valid_pdf.index(b"stream\n") + 12
    # Each payload is intentionally corrupted.
    corrupt_payloads = [
        valid_pdf[:-4],
        valid_pdf[: len(valid_pdf) // 2] + b"%%EOF",
        valid_pdf[:offset] + valid_pdf[offset + 5 :],
        valid_pdf[:offset] + b"xxxxx" + valid_pdf[offset + 5 :],
        valid_pdf.replace(b"/Root", b"/Encrypt 3 0 R /Root"),
        valid_pdf.replace(b"/Kids [", b"/Kids [2 0 R "),
        make_pdf(b"BT /F 9 Tf (open Tj ET"),
        b"<html>",
    ]
    pages_df = decoded(spark, *corrupt_payloads).selectExpr(
        "error IS NOT NULL", "page_text"
    )
    assert row_multiset(pages_df) == row_multiset(
        [(True, None)] * len(corrupt_payloads)
    )
