"""Header names of real sheets and CSV exports against a plain Python reading."""

from __future__ import annotations

import csv
import io

from ledger_rows import data_dir

from ledgerloom.jobs import LedgerInputs, extraction


# Every header spelling of the test data and the field name it stands for.
NAMES = {
    " Date": "date", "DATE": "date", "Date": "date", "Date ": "date", "date": "date",
    " Description": "description", "DESCRIPTION": "description", "Description": "description", "Description:": "description",
    "AMOUNT": "amount", "Amount": "amount", "Amount ": "amount", "Amount.": "amount", "amount": "amount",
    "Amount (EUR)": "amount_eur", "Transaction": "transaction",
    "COUNTERPART / CODING": "counterpart_coding", "Counterpart - Coding": "counterpart_coding",
    "Counterpart Coding": "counterpart_coding", "Counterpart \u2013 Coding": "counterpart_coding",
    "counterpart_coding": "counterpart_coding",
    "TALOS NAME": "talos_name", "Talos Name": "talos_name", "Talos-Name": "talos_name", "talos name": "talos_name",
    "Comments": "comments", "Doc #": "doc", "Memo": "memo", "Notes": "notes", "Ref No.": "ref_no", "Reference": "reference",
    None: None,
}


def python_headers(spark, root):
    inputs = LedgerInputs(spark, root)
    heads = {}
    for r in inputs.ledger_rows.where("row_no = 1").collect():
        heads[r.source_file] = list(r.cells)
    lines = {}
    for r in inputs.ledger_lines.collect():
        lines.setdefault(r.source_file, {})[r.line_no] = r.line
    for f, by_no in lines.items():
        for no in sorted(by_no):
            text = by_no[no][:-1] if by_no[no].endswith("\r") else by_no[no]
            if no == 1 and text.startswith("\ufeff"):
                text = text[1:]
            if text != "":
                heads[f] = [c if c != "" else None for c in next(csv.reader(io.StringIO(text)))]
                break
    return heads


def test_header_names_and_variants(spark):
    root = data_dir("sf0.01")
    heads = python_headers(spark, root)
    got = {(r.source_file, r.position): (r.raw_header, r.name)
           for r in extraction.normalize_ledger_headers(spark, root).collect()}
    expect = {(f, i + 1): (c, NAMES[c]) for f, cells in heads.items() for i, c in enumerate(cells)}
    assert got == expect
    files = {}
    for f, cells in heads.items():
        for c in cells:
            if c is not None:
                files.setdefault(c, set()).add(f)
    variants = {r.raw_header: (r.name, r.files) for r in extraction.header_variants_report(spark, root).collect()}
    assert variants == {c: (NAMES[c], len(fs)) for c, fs in files.items()}
    chosen = {r.source_file: (r.chosen, r.position) for r in extraction.resolve_description_alias(spark, root).collect()}
    for f, cells in heads.items():
        names = [NAMES[c] for c in cells]
        pick = "description" if "description" in names else ("transaction" if "transaction" in names else None)
        pos = len(names) - names[::-1].index(pick) if pick else None
        assert chosen[f] == (pick, pos)
