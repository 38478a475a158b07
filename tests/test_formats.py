"""Tests for parsing workbooks, text drops, bulk-load text and file names. All malformed input is synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from nightledger.functions.drop_names import date_in_name, drop_date
from nightledger.schemas import (
    DELIVERED_FIELDS,
    DROP_LINES,
    DROP_ROWS,
    DROP_WORKBOOKS,
    TERMINALS,
)
from nightledger.sources import bulk_text, text_drops
from nightledger.sources.landing import WorkbookLanding
from nightledger.sources.sheet_cells import ROWS_PER_BATCH
from nightledger.sources.workbooks import parse_workbooks_strict
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.building import parse_timestamp, delivered, create_dataframe
from tests.comparing import collect_row_counts
from tests.workbook_files import HEADERS, RawCell, workbook

FILE_NAME = "transactions_03052020.xlsx"


def decode_workbook(spark, landing_dir, content):
    (landing_dir / FILE_NAME).write_bytes(content)
    with WorkbookLanding(spark, str(landing_dir)).opened([FILE_NAME]) as delivery:
        return collect_row_counts(delivery.rows.select(*DROP_ROWS.columns))


def line(**overrides):
    row = dict(zip(DELIVERED_FIELDS, map(str, delivered("05-03 10:00"))))
    return ",".join({**row, **overrides}.values())


def test_file_name_date_parsing_matches_in_python_and_spark(spark):
    expected = {
        "t_03052020.xlsx": date(2020, 5, 3),
        "7_290220201_04052020": date(2020, 2, 29),
        "29022021_04052020": None,
        "01010000": None,
        "0305202": None,
        "٠٣٠٥٢٠٢٠": None,
    }
    file_names_df = create_dataframe(
        spark, DROP_LINES, [(name, 1, "") for name in expected]
    )
    assert dict(file_names_df.select("file_name", drop_date()).collect()) == expected
    assert {name: date_in_name(name) for name in expected} == expected


@pytest.mark.parametrize("from_1904", [False, True])
def test_workbook_round_trip(spark, tmp_path, from_1904):
    rows = [
        delivered("03-08 02:30:00.125", FILE_NAME, address=text, card="0" * 19 + "7")
        for text in EDGE_CASE_STRINGS
    ]
    rows += [
        delivered("05-03 23:59:59", amount=Decimal("-0.10"), city=None),
        (*[None] * 20, FILE_NAME),
    ]
    rows += [
        delivered("05-03 10:00", trans_id=str(index)) for index in range(ROWS_PER_BATCH)
    ]
    assert decode_workbook(
        spark, tmp_path, workbook([row[:-1] for row in rows], from_1904=from_1904)
    ) == Counter(rows)


def test_workbook_columns_are_resolved_by_header(spark, tmp_path):
    row = delivered("05-03 10:00")
    content = workbook(
        [["remark", *reversed(row[:-1])]], ["unknown", *reversed(HEADERS)]
    )
    assert decode_workbook(spark, tmp_path, content) == Counter([row])


def test_parses_alternative_cell_encodings(spark, tmp_path):
    cells = {
        "trans_id": ("<c><v>4.2E+3</v></c>", "4200"),
        "trans_date": (
            '<c t="d"><v>2020-05-03T10:00:00.000001</v></c>',
            parse_timestamp("05-03 10:00:00.000001"),
        ),
        "last_name": (
            '<c t="inlineStr"><is><r><t>La</t></r><r><t>st</t></r><rPh><t>x</t></rPh></is></c>',
            "Last",
        ),
        "first_name": (
            '<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>',
            "a\rb_x0041_",
        ),
        "date_of_birth": ('<c t="str"><v>soon</v></c>', None),
        "passport_valid_to": ("<c><v>1E+300</v></c>", None),
        "phone": ('<c t="e"><v>#N/A</v></c>', None),
        "amount": ("<c><f>A1*2</f><v>984.66999999999996</v></c>", Decimal("984.67")),
    }
    raw_row = delivered(
        "05-03 10:00",
        **{name: RawCell(cell_xml) for name, (cell_xml, _) in cells.items()},
    )
    expected = delivered(
        "05-03 10:00", **{name: value for name, (_, value) in cells.items()}
    )
    assert decode_workbook(spark, tmp_path, workbook([raw_row[:-1]])) == Counter(
        [expected]
    )


@pytest.mark.parametrize(
    "content",
    [b"no archive", workbook([], HEADERS[1:])],
    ids=["no archive", "column missing"],
)
def test_unreadable_workbook_error_includes_file_name(spark, content):
    with pytest.raises(
        Exception, match=f"{FILE_NAME} is not a readable transaction workbook"
    ):
        parse_workbooks_strict(
            create_dataframe(spark, DROP_WORKBOOKS, [(FILE_NAME, content)])
        ).collect()


def test_malformed_text_records_report_reason_and_column(spark):
    expected = {
        line(): (None, None),
        line(
            trans_date='""', amount="", address='"' + 'long, ""quoted"" ' * 20_000 + '"'
        ): (None, None),
        "": ("blank", None),
        line(address='"open'): ("quoting", None),
        line(address='in"side'): ("quoting", None),
        line(amount="1,50"): ("field_count", None),
        ",".join(DELIVERED_FIELDS): ("bad_value", "trans_date"),
        line(date_of_birth="1981-02-29", amount="x"): ("bad_value", "date_of_birth"),
        line(amount="1.005"): ("bad_value", "amount"),
        line(amount="1" * 17): ("bad_value", "amount"),
    }
    parsed_df = text_drops.parse_records(
        create_dataframe(spark, DROP_LINES, [("f", 2, text) for text in expected])
    )
    assert {
        row.line_text: (row.reason, row.bad_column) for row in parsed_df.collect()
    } == expected


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    lines = [
        (name, line_number, "x" * (line_number % 7))
        for name in ("a +ё.csv", "b.csv")
        for line_number in range(1, 501)
    ]
    for name in {name for name, _, _ in lines}:
        (tmp_path / name).write_text(
            "".join(f"{text}\n" for file_name, _, text in lines if file_name == name)
        )
    with settings({"spark.sql.files.maxPartitionBytes": "300"}):
        assert collect_row_counts(
            text_drops.read_lines(spark, [str(tmp_path)])
        ) == Counter(lines)


def test_bulk_text_round_trip_is_lossless(spark, tmp_path):
    texts = ["\ufeffmarked", *EDGE_CASE_STRINGS, "\r\n", "\\\\t", "\\\t", "\0", None]
    rows = [delivered("03-08 02:30:00.5", trans_id=text, amount=None) for text in texts]
    bulk_text.write_bulk_text(
        create_dataframe(spark, DROP_ROWS, rows), DROP_ROWS, str(tmp_path / "text")
    )
    loaded_df = bulk_text.read_bulk_text(spark, DROP_ROWS, str(tmp_path / "text"))
    assert collect_row_counts(loaded_df.drop("line_text")) == Counter(rows)


def test_bulk_text_rejects_wrong_field_count(spark, tmp_path):
    (tmp_path / "part.txt").write_text("one\ttwo\n")
    with pytest.raises(Exception, match="does not have 5 fields"):
        bulk_text.read_bulk_text(spark, TERMINALS.staging, str(tmp_path)).collect()
