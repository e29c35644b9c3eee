"""Factories for test input rows with typical defaults. All names, addresses and figures are synthetic."""

from dataclasses import asdict
from datetime import datetime

from foliopost.layouts import PURCHASE, Layout
from foliopost.templates import KINDS, Template

TEMPLATES = {
    kind: Template(
        kind,
        "Desk",
        "desk@example.com",
        kind,
        "{investor}:",
        "[{n} {scheme} {amount}]",
        ".",
    )
    for kind in KINDS
}
TEMPLATE_ROWS = [asdict(template) for template in TEMPLATES.values()]

_DELIVERY_DEFAULTS = {
    "account": "007",
    "scheme": "Fund",
    "received_at": datetime(2024, 1, 18, 12),
}


def client(position, ucc, **changes):
    contact_fields = {"investor": f"Client {ucc}", "email": f"{ucc}@example.com"}
    return {
        "client_pos": position,
        "account": "007",
        "ucc": ucc,
        **contact_fields,
        **changes,
    }


def sip(position, ucc, submitted="18-01-2024", **changes):
    cells = {
        "installment_amt": "500",
        "submission_date": submitted,
        "start_date": "05-02-2024",
        "status": "Active",
    }
    return {
        "row_pos": position,
        "reg_no": position,
        "ucc": ucc,
        **_DELIVERY_DEFAULTS,
        **cells,
        **changes,
    }


def purchase(position, ucc, amount="20000", **changes):
    cells = {
        "investment_amt": amount,
        "transaction_date": "18-01-2024",
        "txn_type": PURCHASE,
    }
    return {
        "row_pos": position,
        "order_no": position,
        "ucc": ucc,
        **_DELIVERY_DEFAULTS,
        **cells,
        **changes,
    }


def make_sheet(layout: Layout, rows, *optional_columns):
    """Build a report sheet with title rows, required and selected optional headers, data rows and a footer."""
    header = [
        *layout.required.values(),
        *(layout.optional[column] for column in optional_columns),
    ]
    footer = [["Total Records", str(len(rows))]] + [["A note"]] * (
        layout.footer_rows - 1
    )
    return [["A title"]] * layout.header_pos + [header, *map(list, rows)] + footer


def make_workbook_tables(*files):
    """Build ``report_files`` and ``report_rows`` from ``(account, name, mtime, sheet)`` tuples."""
    tables = {"report_files": [], "report_rows": []}
    for account, name, mtime, rows in files:
        file_metadata = {"path": f"account={account}/{name}.xls", "account": account}
        tables["report_files"].append({**file_metadata, "mtime": mtime})
        tables["report_rows"] += [
            {**file_metadata, "row_pos": position, "cells": cells}
            for position, cells in enumerate(rows)
        ]
    return tables
