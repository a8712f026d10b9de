"""Single records of the WARC 1.1 format (ISO 28500), as tasks write and read them."""

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_SLICE_BYTES = 1024 * 1024


class MalformedRecordError(Exception):
    """The stream does not hold a whole record where one should start."""


class Page(NamedTuple):
    """What tells the records of one payload apart."""

    page_id: int | None
    url: str | None

    @property
    def target_uri(self) -> str:
        """The URL with all that could break a header line percent-encoded."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str) -> str:
        """An id that any task can work out, also when it is retried."""
        name = f"{self.target_uri} {self.page_id} {digest}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def page_record(
    page: Page, payload: bytes, date: str, original: Page | None = None
) -> bytes:
    """A response record or, if the payload is stored with an `original`, a revisit record."""
    digest = hashlib.sha256(payload).hexdigest()
    http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    block = _encode_header("HTTP/1.1 200 OK", http) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target_uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and original.record_id(digest),
        "WARC-Refers-To-Target-URI": original and original.target_uri,
        "WARC-Refers-To-Date": original and date,
        PAGE_ID_FIELD: page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + _DOUBLE_CRLF


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((first_line, *lines)).encode() + _DOUBLE_CRLF


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as it stands, and its fields by lower-case name. None at the end."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedRecordError("no WARC version line")

    header, fields, name = bytearray(line), {}, ""
    while not line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise MalformedRecordError("a header has no end")
        header += line
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")) and name in fields:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise MalformedRecordError("a record has no length")
    return bytes(header), fields


def record_slices(
    stream: BinaryIO, header: bytes, fields: Mapping[str, str]
) -> Iterator[bytes]:
    """The bytes of the record whose header has just been read, in slices of bounded size."""
    yield header
    left = int(fields["content-length"])
    while left:
        if not (some := stream.read(min(left, _SLICE_BYTES))):
            raise MalformedRecordError("a record is cut off")
        left -= len(some)
        yield some
    yield _DOUBLE_CRLF


def read_payload(stream: BinaryIO, fields: Mapping[str, str]) -> bytes:
    """The block of the record whose header has just been read, less any HTTP header."""
    block = stream.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(_DOUBLE_CRLF)[2] if is_http else block
