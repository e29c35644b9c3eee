"""Layout definitions for the three downloaded reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

PURCHASE = "Purchase (PIP)"


@dataclass(frozen=True)
class Layout:
    """A report's header and footer positions and its column-to-header mapping.

    Positions are zero-based physical row indexes. ``when_absent`` holds default values for optional columns missing
    from an export; other missing columns are null.
    """

    report: str
    header_pos: int
    footer_rows: int
    required: Mapping[str, str]
    optional: Mapping[str, str]
    skipped_rows: tuple[int, ...] = ()
    when_absent: Mapping[str, str] = field(default_factory=dict)

    @property
    def headers(self) -> dict[str, str]:
        """Mapping of column name to header text for all required and optional columns."""
        return {**self.required, **self.optional}


# Header labels and row positions as exported by the distributor portal.
TOTAL_LABEL = "Total Records"
CLIENTS = Layout(
    report="clients",
    header_pos=1,
    footer_rows=2,
    required={"ucc": "Client Code (UCC)", "investor": "Investor", "email": "E-Mail ID"},
    optional={"mobile": "Mobile"},
    skipped_rows=(3,),
)
SIPS = Layout(
    report="sips",
    header_pos=1,
    footer_rows=1,
    required={
        "ucc": "UCC",
        "scheme": "Scheme",
        "installment_amt": "Installment Amt",
        "submission_date": "SIP Submission Date",
        "start_date": "SIP Start Date",
    },
    optional={"reg_no": "Reg No", "status": "Status"},
)
TRANSACTIONS = Layout(
    report="transactions",
    header_pos=2,
    footer_rows=5,
    required={
        "ucc": "Client Code ( UCC )",
        "investor": "Investor",
        "scheme": "Scheme",
        "investment_amt": "Investment Amt",
        "transaction_date": "Transaction Date",
    },
    optional={
        "order_no": "Order No",
        "txn_type": "Transaction Type",
        "channel": "Channel",
    },
    when_absent={"txn_type": PURCHASE},
)
LAYOUTS = (CLIENTS, SIPS, TRANSACTIONS)
REPORTS = tuple(layout.report for layout in LAYOUTS)


def get_layout_setting(
    layouts: Sequence[Layout], getter: Callable[[Layout], object]
) -> Column:
    """Look up a layout setting by each row's ``report`` column, so that all reports share a single scan."""
    values = {layout.report: getter(layout) for layout in layouts}
    cases = [
        when(col("report") == report, lit(value))
        for report, value in values.items()
        if value is not None
    ]
    return coalesce(*cases) if cases else lit(None)
