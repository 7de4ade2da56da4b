"""Export readers on small made-up files with quoting, tokens, spacing and several files."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

from tidemark.sources import bundle
from tidemark.sources.landing import RAW_COLUMNS
from tidemark.sources.workbooks import first_sheet_rows


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("row_order").collect()]


def test_customers_csv_with_bom_quotes_line_breaks_and_tokens(spark, tmp_path):
    # Made-up customer records.
    text = ('﻿customer_id,full_name,email,phone,city,created_at\n'
            '1,"Doe, Jane",  a@b.c ,UNKNOWN,N/A,2024-01-01\n'
            '2,"Say ""hi""\nthere",,8 900,\tМосква ,NULL\n'
            '1,nan, x@y.z,,#N/A,\n')
    path = tmp_path / "customers.csv"
    path.write_text(text, encoding="utf-8")
    df = bundle.read_customers_csv(spark, str(path), row_order=True)
    cols = RAW_COLUMNS["customers"] + ["row_order"]
    assert _rows(df, cols) == [
        ("1", "Doe, Jane", "  a@b.c ", "UNKNOWN", None, "2024-01-01", 0),
        ("2", 'Say "hi"\nthere', None, "8 900", "\tМосква ", None, 1),
        ("1", None, " x@y.z", None, None, None, 2),
    ]


def test_caret_files_keep_order_across_files(spark, tmp_path):
    folder = tmp_path / "payments"
    folder.mkdir()
    head = "payment_id^order_id^payment_method^amount^currency^payment_timestamp\n"
    (folder / "part-0.csv").write_text(head + "1^10^card^1.00^RUB^2024-01-01\n"
                                       "2^11^^error_amount^RUB^13/45/2025\n", encoding="utf-8")
    (folder / "part-1.csv").write_text(head + "3^12^ ^ ^rub^yesterday\n", encoding="utf-8")
    df = bundle.read_payments_caret(spark, str(folder), row_order=True)
    cols = RAW_COLUMNS["payments"] + ["row_order"]
    assert _rows(df, cols) == [
        ("1", "10", "card", "1.00", "RUB", "2024-01-01", 0),
        ("2", "11", None, "error_amount", "RUB", "13/45/2025", 1),
        ("3", "12", " ", " ", "rub", "yesterday", 2),
    ]


def test_json_array_keeps_text_and_missing_keys(spark, tmp_path):
    path = tmp_path / "orders.json"
    path.write_text('[{"order_id": "1", "status": "Cancelled", "unit_price": "12,50"},\n'
                    ' {"order_id": "2", "customer_id": null, "status": "", "currency": "\\u0440\\u0443\\u0431"}]',
                    encoding="utf-8")
    df = bundle.read_orders_json_array(spark, str(path), row_order=True)
    got = [(r.order_id, r.customer_id, r.unit_price, r.currency, r.status, r.row_order)
           for r in df.orderBy("row_order").collect()]
    assert got == [("1", None, "12,50", None, "Cancelled", 0), ("2", None, None, "руб", "", 1)]


def test_xml_keeps_spaces_and_nulls_empty_elements(spark, tmp_path):
    path = tmp_path / "events.xml"
    path.write_text('<?xml version="1.0" encoding="UTF-8"?>\n<events>\n'
                    '<event id="x"><event_id>1</event_id><customer_id>123.0</customer_id>'
                    '<event_type> view </event_type><event_timestamp>broken-date</event_timestamp></event>\n'
                    '<event><event_id>2</event_id><customer_id></customer_id>'
                    '<event_type>A &amp; B</event_type><product_id>7</product_id></event>\n'
                    '</events>\n', encoding="utf-8")
    df = bundle.read_site_events_xml(spark, str(path), row_order=True)
    cols = RAW_COLUMNS["events"] + ["row_order"]
    assert _rows(df, cols) == [("1", "123.0", " view ", "broken-date", None, 0),
                               ("2", None, "A & B", None, "7", 1)]


def _workbook(first_sheet_xml: str, shared: list[str] | None = None) -> bytes:
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="a" sheetId="1" r:id="rA"/><sheet name="b" sheetId="2" r:id="rB"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rB" Target="worksheets/other.xml"/>'
                   '<Relationship Id="rA" Target="/xl/worksheets/main.xml"/></Relationships>')
        z.writestr("xl/worksheets/main.xml", f'<worksheet {ns}><sheetData>{first_sheet_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/other.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>')
        if shared is not None:
            items = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
    return buf.getvalue()


def test_workbooks_first_sheet_shared_strings_numbers_and_sparse_cells(spark, tmp_path):
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEF"))
    shared = ["product_id", "product_name", "category", "price", "currency", "is_active",
              "Air 15 ", "laptop", "n/a"]
    rows1 = ('<row r="2"><c r="A2"><v>70001</v></c><c r="B2" t="s"><v>6</v></c>'
             '<c r="C2" t="s"><v>7</v></c><c r="D2"><v>54990.5</v></c><c r="F2" t="b"><v>1</v></c></row>'
             '<row r="3"><c r="A3" t="inlineStr"><is><t>70002</t></is></c><c r="D3" t="s"><v>8</v></c></row>')
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "b-0.xlsx").write_bytes(_workbook(f'<row r="1">{header}</row>{rows1}', shared))
    rows2 = '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="E2" t="s"><v>8</v></c></row>'
    (folder / "b-1.xlsx").write_bytes(_workbook(f'<row r="1">{header}</row>{rows2}', shared))
    df = bundle.read_products_workbooks(spark, str(folder), row_order=True)
    cols = RAW_COLUMNS["products"] + ["row_order"]
    assert _rows(df, cols) == [
        ("70001", "Air 15 ", "laptop", "54990.5", None, "TRUE", 0),
        ("70002", None, None, None, None, None, 1),
        ("product_id", None, None, None, None, None, 2),
    ]


def test_a_long_sheet_is_not_held_in_memory():
    book = _workbook("".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, 20_001)))
    tracemalloc.start()
    try:
        assert sum(1 for _ in first_sheet_rows(book)) == 20_000
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()


def test_bundle_counts(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text("customer_id,full_name,email,phone,city,created_at\n1,a,,,,\n1,a,,,,\n",
                    encoding="utf-8")
    counts = bundle.bundle_row_counts({"customers": bundle.read_customers_csv(spark, str(path))})
    assert [tuple(r) for r in counts.collect()] == [("customers", 2)]
