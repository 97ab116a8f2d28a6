"""Text exports and form sheets on small made-up files with padded, repeated and missing columns."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from fleetlog.plans.work_orders import visits_from_sheets
from fleetlog.sources.text_tables import read_typed_files

SCHEMA = "code STRING, amount DECIMAL(10,2), seen TIMESTAMP_NTZ, day DATE"


def write(folder: str, name: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_files_are_matched_by_name_and_damaged_ones_named(spark, scratch):
    write(scratch, "a 1.csv", b'\xef\xbb\xbfcode,amount,seen,day\n" pad ",1.5,2025-01-02 03:04:05.000006,2025-01-02\n')
    write(scratch, "in/b.csv", 'day,unknown,code\nnot a day,x,"say ""é"",\nagain"\r\n,,""\n'.encode())
    write(scratch, "in/c.csv", b" code , code,amount\r\nfirst,second,many\r\n")
    write(scratch, "damaged.csv", b"code\nok\n\xff\n")
    write(scratch, "foreign.csv", b"a,b\n1,2\n")
    write(scratch, "blank.csv", b"\n\n")
    table, skipped = read_typed_files(spark, scratch, SCHEMA)
    assert table.columns == ["code", "amount", "seen", "day", "_file", "_row"]
    assert sorted((tuple(r)[:4] for r in table.collect()), key=repr) == sorted([
        (" pad ", Decimal("1.50"), dt.datetime(2025, 1, 2, 3, 4, 5, 6), dt.date(2025, 1, 2)),
        ('say "é",\nagain', None, None, None), (None, None, None, None), ("first", None, None, None)], key=repr)
    assert {os.path.basename(f.path): f.problem for f in skipped} == {
        "damaged.csv": "not valid UTF-8", "foreign.csv": "none of the columns", "blank.csv": "no header"}


def test_missing_folder_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_typed_files(spark, os.path.join(scratch, "none"), SCHEMA)


def test_sheets_become_visits(spark, scratch):
    write(scratch, "S1/sheet.csv", b" source_row , plate_alt_text , part_2 , part_1 , service_type_text ,source_row\n"
                                   b'7,B 1 A,"oil, Chain",chain,Repair,0\n8, ,,,,0\n')
    write(scratch, "S5/sheet.csv", b"source_row,plate_alt_text\n9,VIN9\n")
    rows = {r.source_row: r for r in visits_from_sheets(spark, scratch).collect()}
    assert {i: (r.data_source, r.plate, r.service_type, r.part_list) for i, r in rows.items()} == {
        7: ("S1", "B 1 A", "Repair", "chain, oil"), 8: ("S1", None, None, None), 9: ("S5", "VIN9", "Repo Maintenance", None)}
