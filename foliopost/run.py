"""Run configuration that determines which items are confirmed."""

import json
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta
from decimal import Decimal

from foliopost.functions.dates import DATE_FORMATS, split_date_format
from foliopost.layouts import LAYOUTS, PURCHASE, Layout

GROUPINGS = ("client", "name")


@dataclass(frozen=True)
class Run:
    """Settings for one run, including its as-of time, lookback window and minimum purchase amount.

    Jobs never read the system clock, so every run is reproducible. ``as_of`` is a timezone-naive wall-clock time,
    like the timestamps in the reports. A digest with more than ``max_items`` items is split across multiple
    messages. ``date_formats`` are tried in order on submission and transaction dates, and ``purchase_types`` are the
    transaction types that count as lump sums, matched exactly.

    ``layouts`` tells the weekly job how to parse the three reports, and any extra columns they declare are passed
    through to the merged tables. With ``spreadsheets``, the job also writes those tables as text, with every report
    column, declared or not. With ``stored_workbooks``, it also considers files stored as bytes when selecting exports.

    ``group_by`` sets how the weekly job and the outbox group messages: per ``client``, or per ``name`` within an
    account. The latter merges one person's multiple client codes, but also different people with the same name.
    """

    as_of: datetime
    days: int = 7
    minimum: Decimal = Decimal(10000)
    max_items: int | None = None
    layouts: tuple[Layout, ...] = field(default=LAYOUTS, repr=False)
    date_formats: tuple[str, ...] = DATE_FORMATS
    purchase_types: tuple[str, ...] = (PURCHASE,)
    spreadsheets: bool = False
    stored_workbooks: bool = False
    group_by: str = "client"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of is wall-clock time and must not carry a zone")
        if self.days < 1:
            raise ValueError(f"the look-back must be at least one day, not {self.days}")
        if not (self.date_formats and self.purchase_types):
            raise ValueError(
                "a run needs at least one date format and one purchase type"
            )
        if self.group_by not in GROUPINGS:
            raise ValueError(
                f"messages are grouped by one of {GROUPINGS}, not by {self.group_by!r}"
            )
        for date_format in self.date_formats:
            split_date_format(date_format)

    @classmethod
    def from_json(cls, text: str) -> "Run":
        """Deserialize a run from the output of ``to_json``."""
        values = json.loads(text, object_hook=_lists_to_tuples)
        parsed_values = {
            "as_of": datetime.fromisoformat(values["as_of"]),
            "minimum": Decimal(values["minimum"]),
        }
        return cls(
            **values
            | parsed_values
            | {"layouts": tuple(Layout(**layout) for layout in values["layouts"])}
        )

    def to_json(self) -> str:
        """Serialize all settings to JSON."""
        return json.dumps(asdict(self), default=str)

    @property
    def start(self) -> datetime:
        """The start of the lookback window."""
        return self.as_of - timedelta(days=self.days)

    @property
    def day(self) -> date:
        """The partition date for the run's output."""
        return self.as_of.date()

    def shifted(self, weeks: int) -> "Run":
        """Return a copy with ``as_of`` moved forward by ``weeks``, or backward if negative."""
        return replace(self, as_of=self.as_of + timedelta(weeks=weeks))


def _lists_to_tuples(fields: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }


DEFAULT_RUN = Run(as_of=datetime(2024, 1, 22, 9))
