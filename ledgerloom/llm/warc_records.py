"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import hashlib
import uuid

from ledgerloom.llm.capture_index import percent_encode_url

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def target_uri(page_id: int, url: str | None) -> str:
    """Return the page's percent-encoded URL, or a URN built from its id if it has no URL."""
    return percent_encode_url(url) if url else f"urn:page:{page_id}"


def build_page_record(page: dict, warc_date: str) -> bytes:
    """Build a response record with the ``payload``, or a revisit record if ``refers_to`` is set."""
    uri = target_uri(page["page_id"], page["url"])
    block = _HTTP_HEADER_TEMPLATE.format(page["size"]).encode()
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], uri, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        original_uri = target_uri(page["refers_to"], page["refers_to_url"])
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], original_uri, warc_date),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    headers |= {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse a record from ``build_page_record``, raising if malformed. Revisits have no payload."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(
            f"record {headers.get('WARC-Record-ID')} is not as long as it says"
        )
    refers_to = headers.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": int(headers["WARC-Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": None if refers_to is None else int(refers_to),
        "payload": (
            body[:length].partition(_BLANK_LINE)[2] if refers_to is None else None
        ),
    }


def _record_id(page_id: int, uri: str, warc_date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date} {page_id} {uri}').urn}>"
