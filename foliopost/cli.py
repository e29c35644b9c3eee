"""Command-line interface: ``python -m foliopost <job> --input <folder> --output <folder> ...``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from email.utils import parseaddr

from foliopost.jobs import Job, discover_jobs
from foliopost.plans.downloads.files import decode_folder
from foliopost.plans.weekly.job import weekly_run_from_folder
from foliopost.plans.weekly.outputs import spool_outbox
from foliopost.plans.weekly.receipts import deliver_spool
from foliopost.plans.weekly.wider_settings import deliver_catch_up
from foliopost.run import DEFAULT_RUN, GROUPINGS, Run
from foliopost.session import build_session
from foliopost.sinks.outbox import PAGE_ITEMS
from foliopost.sinks.relay import CONNECTIONS, SmtpRelay
from foliopost.sources.catalog import ALL_FORMATS
from foliopost.sources.tables import read_templates
from foliopost.templates import plain_templates

_INPUTS = {
    "data_dir": "folder of input tables",
    "landing": "landing folder of exports",
    "run_folder": "output folder of an earlier run",
}
# Jobs whose input is not a directory of tables.
_FOLDER_JOBS = (
    weekly_run_from_folder,
    decode_folder,
    spool_outbox,
    deliver_spool,
    deliver_catch_up,
)
# Jobs that run the weekly pipeline on downloaded reports, and jobs that only write out the feed's messages.
_WEEKLY_JOBS = (
    *("weekly_run", "weekly_run_from_folder", "weekly_run_resume"),
    *("reports_to_spool", "reports_to_receipts", "merged_report_sheets"),
)
_FEED_OUTBOX_JOBS = ("outbox_write", "outbox_rerun", "mail_spool_export")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If the job does not write its own output, write its result to ``<output>/<job>``."""
    args = build_parser().parse_args(argv)
    params = inspect.signature(args.job).parameters
    spark, options = build_session(), {}
    if "run" in params:
        options["run"] = Run(
            args.as_of,
            args.days,
            args.minimum,
            getattr(args, "max_items", None),
            date_formats=tuple(args.date_formats),
            purchase_types=tuple(args.purchase_types),
            **{
                name: getattr(args, name)
                for name in ("spreadsheets", "stored_workbooks", "group_by")
                if name in args
            },
        )
    options |= {
        name: getattr(args, name)
        for name in ("formats", "page_items", "connections")
        if name in params
    }
    if "templates" in params:
        custom_templates = (
            read_templates(spark, args.templates) if args.templates else None
        )
        options["templates"] = custom_templates or plain_templates(
            *parseaddr(args.sender)
        )
    if "relay" in params and args.smtp_host:
        options["relay"] = SmtpRelay(args.smtp_host, args.smtp_port, args.smtp_user)
    if "out" in params:
        args.job(spark, args.input, out=args.output, **options)
    else:
        args.job(spark, args.input, **options).write.parquet(
            f"{args.output}/{args.job.__name__}"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the options that job accepts."""
    parser = argparse.ArgumentParser(
        prog="foliopost", description="Investor confirmations for fund distributors."
    )
    subparsers = parser.add_subparsers(required=True, metavar="<job>")
    for job in (*_FOLDER_JOBS, *discover_jobs().values()):
        docstring = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                job.__name__, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    params = inspect.signature(job).parameters
    parser.set_defaults(job=job)
    parser.add_argument("--input", required=True, help=_INPUTS[list(params)[1]])
    parser.add_argument("--output", required=True, help="folder for the results")
    if "run" in params:
        parser.add_argument(
            "--as-of",
            required=True,
            type=datetime.fromisoformat,
            help="such as 2024-01-22T09:00",
        )
        parser.add_argument(
            "--days",
            type=int,
            default=Run.days,
            help="look-back (default: %(default)s)",
        )
        parser.add_argument(
            "--minimum",
            type=amount,
            default=Run.minimum,
            help="per purchase (default: %(default)s)",
        )
        default = (
            DEFAULT_RUN
            if params["run"].default is inspect.Parameter.empty
            else params["run"].default
        )
        parser.add_argument(
            "--date-formats",
            nargs="+",
            default=default.date_formats,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--purchase-types",
            nargs="+",
            default=default.purchase_types,
            help="default: %(default)s",
        )
        if job.__name__ in _WEEKLY_JOBS + _FEED_OUTBOX_JOBS:
            parser.add_argument(
                "--group-by",
                choices=GROUPINGS,
                default=default.group_by,
                help="default: %(default)s",
            )
        if job.__name__ in _WEEKLY_JOBS:
            parser.add_argument(
                "--spreadsheets",
                action="store_true",
                help="also write every report column as text",
            )
        if job.__name__ in _WEEKLY_JOBS and "data_dir" in params:
            kwargs = {
                "action": argparse.BooleanOptionalAction,
                "default": default.stored_workbooks,
            }
            parser.add_argument(
                "--stored-workbooks",
                **kwargs,
                help="also read workbook_files (default: %(default)s)",
            )
    if "page_items" in params:
        parser.add_argument(
            "--page-items",
            type=int,
            default=PAGE_ITEMS,
            help="per message (default: %(default)s)",
        )
    elif "run" in params:
        parser.add_argument(
            "--max-items", type=int, help="continue longer digests in further messages"
        )
    if "formats" in params:
        parser.add_argument(
            "--formats",
            nargs="+",
            choices=ALL_FORMATS,
            default=params["formats"].default,
        )
    if "templates" in params:
        template_group = parser.add_mutually_exclusive_group(required=True)
        template_group.add_argument(
            "--templates", help="folder that holds message_templates.parquet"
        )
        template_group.add_argument(
            "--sender", help="'Name <address>', to use the built-in wording"
        )
    if "relay" in params:
        parser.add_argument(
            "--smtp-host",
            help="send through this server; without it no connection is opened",
        )
        parser.add_argument(
            "--connections",
            type=int,
            default=CONNECTIONS,
            help="at once (default: %(default)s)",
        )
        parser.add_argument("--smtp-port", type=int, default=SmtpRelay.port)
        parser.add_argument(
            "--smtp-user",
            help="its password is read from SMTP_PASSWORD on the executors",
        )


def amount(text: str) -> Decimal:
    """Parse a monetary amount from a command-line argument."""
    if not text.replace(".", "", 1).isdecimal():
        raise ValueError(text)
    return Decimal(text)
