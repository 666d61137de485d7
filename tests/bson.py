"""Minimal reference BSON encoder for verifying computed sizes."""

import struct
from datetime import datetime, timedelta


def encode(value: object) -> bytes:
    """Encode a value as BSON. Type bytes are placeholders, since only lengths are compared."""
    match value:
        case None:
            return b""
        case bool():
            return struct.pack("?", value)
        case int():
            return struct.pack("<i" if -(2**31) <= value < 2**31 else "<q", value)
        case datetime():
            return struct.pack(
                "<q", (value - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            )
        case str():
            return struct.pack("<i", len(value.encode()) + 1) + value.encode() + b"\0"
        case list():
            return encode({str(index): item for index, item in enumerate(value)})
    body = b"".join(
        b"?" + name.encode() + b"\0" + encode(item) for name, item in value.items()
    )
    return struct.pack("<i", len(body) + 5) + body + b"\0"
