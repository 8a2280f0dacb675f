"""Byte-level text helpers shared by the corpus operators' tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: ASCII characters that are neither letters nor digits become spaces; other bytes stay.
_SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def utf8_column(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, one at a time; a null text counts as empty."""
    column = batch.column(name)
    binary = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    for value in binary:
        yield value.as_py() or b""


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words without ASCII punctuation, as UTF-8."""
    return text.decode("utf-8", "replace").lower().encode("utf-8").translate(_SPACED).split()


def text_pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A long text in pieces of about ``size`` characters, cut after a word where there is one."""
    at = 0
    while at < len(text):
        end = at + size
        if end < len(text):
            space = text.rfind(" ", at + 1, end)
            end = space if space > 0 else end
        yield text[at:end]
        at = end


def byte_pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A long text in pieces of at least ``size`` bytes, cut only before a space or at the end."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end
