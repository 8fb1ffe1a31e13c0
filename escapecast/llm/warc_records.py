"""Serialize and parse WARC 1.1 (ISO 28500) records: responses, which have a payload, and revisits, which do not."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC-Profile value for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's WARC header fields and the payload that follows its HTTP headers."""

    fields: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        """The page id from the custom ``Page-ID`` header, if present."""
        return int(self.fields["Page-ID"]) if "Page-ID" in self.fields else None


def format_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page (``page_id, url, payload``) as a response record, or as a revisit if ``original`` is set."""
    payload = page["payload"]
    original = page["original"]
    digest = compute_payload_digest(payload)
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *[
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ],
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(data: bytes) -> WarcRecord:
    """Parse a single record, raising ``ValueError`` if the data is not a WARC record."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {data[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)
    return WarcRecord(
        fields, body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    )


def encode_target_uri(url: str | None) -> str:
    """Percent-encode everything except visible ASCII, so the URL cannot corrupt a header or index line."""
    return quote((url or "").strip(), safe=string.punctuation) or "about:blank"


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: dict, digest: str, warc_date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
