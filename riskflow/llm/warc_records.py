"""WARC 1.1 records for web pages, each compressed as a separate gzip member."""

import hashlib
import re
import string
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_END_OF_HEADER = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_FIELD = re.compile(r"^([\w-]+): (.*?)\r?$", re.MULTILINE)


class CorruptArchiveError(OSError):
    """Raised when the bytes at an indexed location do not match the record that was written there."""


@dataclass(frozen=True)
class PageRecord:
    """An archived page. ``payload`` is set only for responses, and ``refers_to`` only for revisits."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None

    @property
    def record_type(self) -> str:
        return "response" if self.refers_to is None else "revisit"

    def to_member(self, url: str | None, referred_url: str | None, date: str) -> bytes:
        """Serialise the record as a gzip member. URL characters that could break a header line are percent-encoded."""
        fields = {
            "WARC-Target-URI": _as_uri(url),
            "WARC-Payload-Digest": f"sha256:{self.payload_digest}",
        }
        if self.page_id is not None:
            fields["Page-ID"] = self.page_id
        if self.refers_to is not None:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(
                    date, self.refers_to, referred_url, self.payload_digest
                ),
                "WARC-Refers-To-Target-URI": _as_uri(referred_url),
                "WARC-Refers-To-Date": date,
                "Refers-To-Page-ID": self.refers_to,
            }
        fields["Content-Type"] = "application/http; msgtype=response"
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {self.payload_bytes}"
        block = http_header.encode() + _END_OF_HEADER + (self.payload or b"")
        return _build_gzip_member(
            self.record_type,
            _record_id(date, self.page_id, url, self.payload_digest),
            date,
            fields,
            block,
        )

    @classmethod
    def from_member(cls, member: bytes) -> "PageRecord":
        """Parse a compressed record and, for a response, validate the payload length and digest."""
        try:
            header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
                _END_OF_HEADER
            )
            fields = dict(_FIELD.findall(header.decode()))
            http_header, _, payload = body[: int(fields["Content-Length"])].partition(
                _END_OF_HEADER
            )
            n_bytes = int(dict(_FIELD.findall(http_header.decode()))["Content-Length"])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
            if fields["WARC-Type"] == "revisit":
                return cls(
                    page_id, n_bytes, digest, int(fields["Refers-To-Page-ID"]), None
                )
        except (zlib.error, KeyError, ValueError) as error:
            raise CorruptArchiveError(f"not the record of a page: {error}") from error
        if (len(payload), hashlib.sha256(payload).hexdigest()) != (n_bytes, digest):
            raise CorruptArchiveError(
                f"the payload of page {page_id} does not match its digest"
            )
        return cls(page_id, n_bytes, digest, None, payload)


def build_warcinfo_member(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that holds an archive's metadata."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: riskflow\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        "warcinfo", _record_id(date, file_name), date, fields, block
    )


def _build_gzip_member(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    header_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    header_fields["Content-Length"] = len(block)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in header_fields.items())]
    )
    return zlib.compress(
        header.encode() + _END_OF_HEADER + block + _END_OF_HEADER,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _as_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _NO_URL
