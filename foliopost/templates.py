"""Templates defining the sender and content of each message kind."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from html import escape

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# In sending order.
KINDS = ("sip_single", "sip_digest", "lumpsum")


@dataclass(frozen=True)
class Template:
    """A message template whose body consists of the greeting, the item HTML repeated per item, and the closing.

    All three support the ``{investor}`` placeholder. The item HTML also supports ``{n}``, ``{scheme}``,
    ``{start_date}`` and ``{amount}``.
    """

    kind: str
    sender_name: str
    sender_address: str
    subject: str
    greeting_html: str
    item_html: str
    closing_html: str


Templates = Mapping[str, Template]


def plain_templates(sender_name: str, sender_address: str) -> Templates:
    """Build short default templates for distributors without their own template table."""
    plan_html = "{scheme}<br>Starts on {start_date}, with ₹{amount} per instalment</p>"
    content_by_kind = {
        "sip_single": (
            "Your new SIP",
            "We have registered this plan for you.",
            "<p>" + plan_html,
        ),
        "sip_digest": (
            "Your new SIPs",
            "We have registered these plans for you.",
            "<p>{n}. " + plan_html,
        ),
        "lumpsum": (
            "Your investment",
            "We have placed these purchases for you.",
            "<p>{n}. {scheme}<br>₹{amount}</p>",
        ),
    }
    greeting = "<p>Hello {investor},</p>"
    closing = (
        f"<p>Please reply if anything looks wrong.</p><p>{escape(sender_name)}</p>"
    )
    return {
        kind: Template(
            kind,
            sender_name,
            sender_address,
            subject,
            f"{greeting}<p>{intro}</p>",
            item_html,
            closing,
        )
        for kind, (subject, intro, item_html) in content_by_kind.items()
    }


def template_text_by_kind(
    templates: Templates, get_text: Callable[[Template], Column | str]
) -> Column:
    """Return a column with the result of ``get_text`` for the template matching each row's ``kind``."""
    cases = (
        when(col("kind") == kind, get_text(template))
        for kind, template in templates.items()
    )
    return coalesce(*cases, lit(None).cast("string"))
