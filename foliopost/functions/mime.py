"""Build complete MIME email messages as ASCII text."""

from email.policy import SMTP

from pyspark.sql import Column
from pyspark.sql.functions import base64, concat, encode, lit, regexp_replace, replace

from foliopost.functions.text import ColumnOrName

CRLF = "\r\n"

# Base64 output never contains "=_", so this boundary can't collide with the encoded body.
_BOUNDARY = "=_foliopost"


def encode_header(name: str, value: object) -> str:
    """Encode and fold a constant header for SMTP, including the trailing CRLF."""
    return SMTP.fold(*SMTP.header_store_parse(name, value))


def build_html_message(headers: Column, body_html: ColumnOrName) -> Column:
    """Build a multipart message with one UTF-8 HTML part. ``headers`` must be CRLF-terminated ASCII header lines."""
    encoded_body = replace(base64(encode(body_html, "UTF-8")), lit(CRLF))
    mime_header_lines = (
        "MIME-Version: 1.0",
        f'Content-Type: multipart/mixed; boundary="{_BOUNDARY}"',
        "",
        f"--{_BOUNDARY}",
        'Content-Type: text/html; charset="utf-8"',
        "Content-Transfer-Encoding: base64",
        "",
    )
    return concat(
        headers,
        lit("".join(line + CRLF for line in mime_header_lines)),
        regexp_replace(encoded_body, ".{1,76}", "$0" + CRLF),
        lit(f"--{_BOUNDARY}--{CRLF}"),
    )
