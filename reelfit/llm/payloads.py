"""Extract plain text from HTTP payloads, streaming because decompressed size is unbounded."""

import codecs
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import zstandard

from reelfit.llm.markup import (
    Element,
    split_at_block_boundaries,
    decode_references,
    parse,
    extract_text,
    extract_title,
)
from reelfit.llm.warc import get_field

CHUNK_BYTES = 1 << 20

_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.IGNORECASE)
_CHARSET_SNIFF_BYTES = 1024
_GZIP_MAGIC = b"\x1f\x8b"


class PlainText:
    """Iterable over a payload's text as UTF-8 chunks of about 1 MB.

    After iteration, `page` holds the title and links of an HTML page, and `error` holds the reason
    if the text was truncated. For non-text media types, `is_text` is False and nothing is yielded.
    """

    def __init__(
        self,
        payload: bytes,
        headers: tuple[tuple[str, str], ...],
        content_type: str,
        max_bytes: int | None = None,
    ) -> None:
        media_type = content_type.partition(";")[0].strip().lower()
        self._is_html = media_type in ("text/html", "application/xhtml+xml")
        self.is_text = self._is_html or media_type.startswith("text/")
        self._content_type = content_type
        self._chunks = _decode_http_body(payload, headers)
        if max_bytes is not None:
            self._chunks = _limit_bytes(self._chunks, max_bytes)
        self.page: dict = {"title": None, "links": []} if self._is_html else {}
        self.error: str | None = None

    def __iter__(self) -> Iterator[bytes]:
        if self.is_text:
            for text in (
                self._visible(self._decoded()) if self._is_html else self._decoded()
            ):
                yield text.encode(errors="replace")

    def _decoded(self) -> Iterator[str]:
        try:
            first_chunk = next(self._chunks, b"")
            decoder = self._decoder(first_chunk[:_CHARSET_SNIFF_BYTES])
            yield from map(decoder.decode, chain([first_chunk], self._chunks))
            yield decoder.decode(b"", final=True)
        except (ValueError, zlib.error, zstandard.ZstdError) as exc:
            self.error = str(exc)

    def _decoder(self, prefix: bytes) -> codecs.IncrementalDecoder:
        """Return a decoder for the declared charset, or UTF-8 if that cannot decode `prefix`."""
        declared = _CHARSET_PATTERN.search(
            self._content_type.encode() + b" " + prefix * self._is_html
        )
        charset = declared[1].decode() if declared else "utf-8-sig"
        try:
            b" ".decode(charset, "replace")
            codecs.getincrementaldecoder(charset)("replace").decode(prefix[:4])
        except (LookupError, UnicodeError):
            charset = "utf-8-sig"
        return codecs.getincrementaldecoder(charset)("replace")

    def _visible(self, chunks: Iterator[str]) -> Iterator[str]:
        separator = ""
        for fragment in split_at_block_boundaries(chunks):
            elements = parse(fragment)
            self.page["title"] = self.page["title"] or extract_title(fragment)
            self.page["links"] += (
                link for el in elements if el.tag == "a" and (link := _extract_link(el))
            )
            if text := extract_text(elements[0]):
                yield separator + text
                separator = "\n"


def _decode_http_body(
    payload: bytes, headers: tuple[tuple[str, str], ...]
) -> Iterator[bytes]:
    """Yield the payload after decoding its chunked transfer encoding and content encoding."""
    if "chunked" in (get_field(headers, "Transfer-Encoding") or "").lower() and payload:
        stream, chunks = io.BytesIO(payload), []
        while (
            size := int(stream.readline().partition(b";")[0].strip() or b"0", 16)
        ) > 0:
            chunks.append(stream.read(min(size, len(payload))))
            stream.readline()
        payload = b"".join(chunks)
    encoding = (get_field(headers, "Content-Encoding") or "identity").lower()
    if encoding == "identity" or not payload:
        yield from (
            payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)
        )
    elif encoding in ("gzip", "x-gzip", "deflate"):
        # Servers send `deflate` both with and without the two-byte zlib header.
        has_header = (
            payload[0] % 16 == zlib.DEFLATED and int.from_bytes(payload[:2]) % 31 == 0
        )
        is_raw = (
            encoding == "deflate"
            and not has_header
            and not payload.startswith(_GZIP_MAGIC)
        )
        yield from _inflate(payload, -zlib.MAX_WBITS if is_raw else zlib.MAX_WBITS | 32)
    elif encoding == "zstd":
        yield from zstandard.ZstdDecompressor().read_to_iter(
            payload, write_size=CHUNK_BYTES
        )
    else:
        raise ValueError(f"unsupported content encoding {encoding}")


def _inflate(compressed: bytes, window_bits: int) -> Iterator[bytes]:
    inflater = zlib.decompressobj(window_bits)
    while not inflater.eof:
        chunk = inflater.decompress(compressed, CHUNK_BYTES)
        compressed = inflater.unconsumed_tail
        if not chunk and not inflater.eof:
            raise ValueError("the compressed payload is cut off")
        yield chunk
        if inflater.unused_data.startswith(_GZIP_MAGIC):
            inflater, compressed = zlib.decompressobj(window_bits), inflater.unused_data


def _limit_bytes(chunks: Iterator[bytes], remaining_bytes: int) -> Iterator[bytes]:
    for chunk in chunks:
        yield chunk[:remaining_bytes]
        if (remaining_bytes := remaining_bytes - len(chunk)) < 0:
            raise ValueError("the payload is longer than the limit")


def _extract_link(anchor: Element) -> dict | None:
    href = anchor.attributes().get("href")
    return (
        {"url": decode_references(href), "text": extract_text(anchor)} if href else None
    )
