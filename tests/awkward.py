"""Input tables with edge cases and malformed values. All names, addresses and amounts are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

from foliopost.layouts import LAYOUTS, PURCHASE, Layout

ACCOUNTS = ["0042", "0042", "42", "A b/ç=%2F+", ""]
CODES = [
    None,
    "",
    " ",
    "1",
    " 1",
    "k1",
    "K1",
    "0",
    "000",
    "1001",
    "1001.0",
    "x.0",
    "002",
    "003",
] + ["001"] * 7
NAMES = [
    *(
        None,
        "",
        "  ",
        "Same Name",
        "Same Name",
        "same  name ",
        "Name Same",
        "S Name",
        "Sane Name",
    ),
    *(
        "A & B",
        "<b>{scheme}</b> {n}",
        "Émile \U0001f331",
        'C\\O "$1" 100%s',
        "O'Neil, Pat",
    ),
]
EMAILS = [
    *(
        None,
        "",
        " ",
        "none@example.invalid",
        "NONE@EXAMPLE.INVALID",
        "two@@example.com",
        "dotless@example",
    ),
    *(
        "pat@example.com",
        " Pat@Example.com ",
        "É@example.com",
        "é@example.com",
        "end@example.com\n",
    ),
    *(f"box{number}@example.org" for number in range(20)),
]
SCHEMES = [
    None,
    "",
    " ",
    "Fund A",
    " fund a",
    "Fund <5Y> & {amount}",
    "Fünd",
    "FÜND",
    "Fund B",
    "Fund C",
    "Fund D",
]
DATES = [
    *(
        "15-01-2024",
        "15-1-2024 8:59:59",
        "15/01/2024 9:00",
        "22-JAN-2024 09:00:00",
        "22-01-2024 09:00:01",
    ),
    *(
        "22-01-2024",
        "23-01-2024",
        "14-01-2024 23:59",
        "8-1-2024 9:00",
        "1-jan-2024",
        "31-12-2023",
        "29-02-2024",
    ),
    *("10-03-2024 2:30", "5-10-1582", "6-11-2023", "5-11-2023"),
    *(" 18-01-2024 ", "16-01-2024", "17/1/2024 12:00", "19-Jan-2024") * 4,
    *(
        None,
        "",
        " ",
        "29-02-2023",
        "01-13-2024",
        "18-01/2024",
        "18/Jan/2024",
        "18-01-24",
        "2024-01-18",
        "0-1-2024",
    ),
    *(
        "18-01-2024 24:00",
        "18-01-2024 9:5",
        "18-01-2024  9:05",
        "18-01-2024 9:05:60",
        "\t18-01-2024",
        "१८-01-2024",
    ),
]
AMOUNTS = [
    *("10000", "9,999.99", "9999.995", "9999.994999", "0010000.0") * 2,
    *("1,25,000.50", " 20,000 ", "6000", "4000", "750") * 2,
    *(
        "999999999999999.994",
        "123456789012345.67",
        "0",
        "-0.004",
        "-15,000",
        None,
        "",
        " ",
    ),
    *(
        ",",
        "1e5",
        "+20000",
        "20000.",
        ".5",
        "20 000",
        "NaN",
        "1234567890123456",
        "２００００",
        "20000\t",
    ),
]
TYPES = [PURCHASE] * 8 + [None, "purchase (pip)", PURCHASE + " ", "Redemption"]
STATUSES = ["Active", "Active", "Pending", "Rejected", "Cancelled", "active", " ", None]
FILE_NAMES = {
    "clients": "ActiveTrading",
    "sips": "plans [+%20]",
    "transactions": "Lumpsum_Report",
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables except the templates. Row positions are sparse and start at 1,000,000."""
    rng = random.Random(seed)

    def generate_timestamp() -> datetime:
        jitter_micros = rng.choice([0, 0, 0, 1, -1, 500_000])
        minutes = rng.choice([0, 0, 30, 60, 61, 90, 900])
        return datetime(
            2024, 1, rng.choice([1, 8, 14, 15, 15, 18, 22, 22, 29]), 9
        ) + timedelta(0, 60 * minutes, jitter_micros)

    def generate_table(
        n_rows: int, position_column: str, **value_pools: list
    ) -> list[dict]:
        return [
            {
                position_column: position,
                "account": rng.choice(ACCOUNTS),
                "received_at": generate_timestamp(),
                "sent_at": generate_timestamp(),
            }
            | {column: rng.choice(pool) for column, pool in value_pools.items()}
            for position in rng.sample(range(1_000_000, 1_400_000), n_rows)
        ]

    ref_numbers = range(150)
    feed_codes = [*CODES, "01", "k1 ", "nobody"]
    mobiles = [None, "", " ", " 555", "555", *map(str, range(600, 700))]
    sip_pools = {
        "installment_amt": AMOUNTS,
        "submission_date": DATES,
        "start_date": [*DATES, *["29-1-2024 23:00"] * 9],
    }
    order_pools = {
        "investor": NAMES,
        "investment_amt": AMOUNTS,
        "transaction_date": DATES,
        "txn_type": TYPES,
    }
    files, rows = _generate_downloads(rng)
    tables = {
        "client_list": generate_table(
            90, "client_pos", ucc=CODES, investor=NAMES, email=EMAILS, mobile=mobiles
        ),
        "sip_register": generate_table(
            250,
            "row_pos",
            reg_no=ref_numbers,
            ucc=feed_codes,
            scheme=SCHEMES,
            status=STATUSES,
            **sip_pools,
        ),
        "fund_transactions": generate_table(
            900,
            "row_pos",
            order_no=ref_numbers,
            ucc=feed_codes,
            scheme=SCHEMES,
            **order_pools,
        ),
        "sent_ledger": generate_table(
            500, "row_pos", product=["sip", "lumpsum"], ref_no=range(160)
        ),
        "distributor_accounts": [
            {"account": account, "account_name": "Desk"}
            for account in ("0042", "", "idle")
        ],
        "report_files": files,
        "report_rows": rows,
    }
    smtp_replies = ["250 ok", "250 ok", "550 unknown", "451 busy", " 250 ok", None]
    responses = generate_table(
        150,
        "answer_id",
        address=EMAILS,
        reply=smtp_replies,
        bounce=[None, " ", "mailbox full"],
    )
    return tables | {
        "mail_answers": [
            response | {"valid_from": generate_timestamp()} for response in responses
        ]
    }


def to_csv_text(
    rows: list[list], line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    """Serialize sheet rows to CSV text."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def _generate_downloads(rng: random.Random) -> tuple[list[dict], list[dict]]:
    files, rows = [], []
    for account in [*dict.fromkeys(ACCOUNTS), "900", "901", "902", "903"]:
        for layout in LAYOUTS:
            for file_index, extension in enumerate(
                rng.choices(["xls", "xls", "xls", "csv", "csv", "XLS"], k=7)
            ):
                separator = rng.choice("///\\")
                path = f"account={account}{separator}{FILE_NAMES[layout.report]} ({file_index}).{extension}"
                mtime = datetime(
                    2024, 1, rng.choice([1, 8, 15, 21, 22]), rng.choice([0, 9, 9, 10])
                )
                sheet, content = _generate_sheet(rng, layout), None
                if extension == "csv" and sheet:
                    text = to_csv_text(
                        sheet,
                        rng.choice(["\n", "\r\n"]),
                        rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                    )
                    content = rng.choice(["", "\ufeff"]) + rng.choice(
                        [text, text.rstrip("\r\n"), text + "\n"]
                    )
                else:
                    sampled_positions = (
                        pos for pos in range(len(sheet)) if rng.random() > 0.03
                    )
                    rows += [
                        {
                            "path": path,
                            "account": "other",
                            "row_pos": pos,
                            "cells": sheet[pos],
                        }
                        for pos in sampled_positions
                    ]
                files.append(
                    {
                        "path": path,
                        "account": account,
                        "mtime": mtime,
                        "content": content,
                    }
                )
    files.append(
        {
            "path": "account=904/notes.txt",
            "account": "904",
            "mtime": datetime(2024, 1, 22),
        }
    )
    files.append(
        {
            "path": "account=905/rota.xls",
            "account": "905",
            "mtime": datetime(2024, 1, 22),
        }
    )
    rows.append(
        {
            "path": "account=900/unlisted.xls",
            "account": "900",
            "row_pos": 0,
            "cells": ["stray"],
        }
    )
    return files, rows


def _generate_sheet(rng: random.Random, layout: Layout) -> list[list]:
    ref_numbers = [None, " ", *map(str, range(12))]
    value_pools = {
        **{
            "ucc": CODES,
            "investor": NAMES,
            "email": [email for email in EMAILS if not email or "\n" not in email],
        },
        **{
            "scheme": SCHEMES,
            "status": STATUSES,
            "txn_type": TYPES,
            "reg_no": ref_numbers,
            "order_no": ref_numbers,
        },
        **dict.fromkeys(["submission_date", "start_date", "transaction_date"], DATES),
        **dict.fromkeys(["installment_amt", "investment_amt"], AMOUNTS),
    }
    columns = [
        (name, header)
        for name, header in layout.required.items()
        if rng.random() > 0.01
    ]
    columns += [
        (name, header) for name, header in layout.optional.items() if rng.random() > 0.2
    ]
    columns += rng.sample(
        [
            ("", None),
            ("", " "),
            ("", "Remarks"),
            ("", "Ärea"),
            ("", "Investor"),
            columns[0],
        ],
        2,
    )
    rng.shuffle(columns)
    body = [
        [
            rng.choice(value_pools.get(name, [None, "note, with comma"]))
            for name, _ in [*columns, ("", "beyond the header")]
        ]
        for _ in range(rng.choice([0, 1, 15, 25, 25, 25]))
    ]
    body = [row[: rng.choice([0, 2, *[len(row)] * 12])] for row in body]
    footer = [
        [
            "Total Records",
            rng.choice([str(len(body)), str(len(body)), "7", "7.0", None]),
        ]
    ]
    footer += [
        rng.choice([[None], ["Total Records", "1"]])
        for _ in range(layout.footer_rows - 1)
    ]
    sheet = (
        [["Title"]] * layout.header_pos
        + [[header for _, header in columns]]
        + body
        + footer
    )
    return sheet[
        : rng.choice([0, layout.header_pos + 1, len(sheet) - 3, *[len(sheet)] * 25])
    ]
