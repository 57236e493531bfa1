"""Encoding and parsing of individual BAM records and BGZF blocks, per section 4 of the SAM specification."""

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np

# Format constants: magic bytes, the BGZF header up to the block size field, and base and CIGAR operation codes.
MAGIC = b"BAM\x01"
BLOCK_MAGIC = b"\x1f\x8b\x08\x04"
_BLOCK_HEADER = BLOCK_MAGIC + b"\x00\x00\x00\x00\x00\xff\x06\x00BC\x02\x00"
BASES = "=ACMGRSVTWYHKDBN"
_OPERATIONS = "MIDNSHP=X"
BLOCK_BYTES = 0xFF00
# Maps each numeric tag type to its `struct` format character.
_NUMERIC_TAG_FORMATS = dict(zip("cCsSiIf", "bBhHiIf"))
_MAX_OPERATIONS = 0xFFFF

_FIXED_FORMAT = "<iiiBBHHHiiii"
_FIXED_BYTES = struct.calcsize(_FIXED_FORMAT)
_NAME_PATTERN = re.compile(rb"[!-~]+\x00")
_TO_NIBBLES = str.maketrans(BASES, "0123456789abcdef")
_FROM_NIBBLES = str.maketrans("0123456789abcdef", BASES)
_TO_PHRED, _FROM_PHRED = (
    bytes((code + shift) % 256 for code in range(256)) for shift in (-33, 33)
)


def compress_block(data: bytes) -> bytes:
    """Compress data into a BGZF block. Empty input produces the EOF marker."""
    compressed = zlib.compress(data, wbits=-15)
    size = len(_BLOCK_HEADER) + 2 + len(compressed) + 8
    return (
        _BLOCK_HEADER
        + struct.pack("<H", size - 1)
        + compressed
        + struct.pack("<II", zlib.crc32(data), len(data))
    )


def block_end(data: bytes, start: int) -> int | None:
    """Return the end offset of the BGZF block at `start`, or None if no block starts there.

    Raises `struct.error` if the block header is truncated.
    """
    magic, extra_len = struct.unpack_from("<4s6xH", data, start)
    offset = start + 12
    while magic == BLOCK_MAGIC and offset < start + 12 + extra_len:
        subfield_id, subfield_len, value = struct.unpack_from("<2sHH", data, offset)
        if subfield_id == b"BC":
            return start + value + 1
        offset += 4 + subfield_len
    return None


def parse_header_contigs(data: bytes) -> Iterator[tuple[str | None, int]]:
    """Yield (name, end offset) for each contig, preceded by (None, offset) for the header text and contig count."""
    offset = len(MAGIC) + 4 + struct.unpack_from("<I", data, len(MAGIC))[0]
    [n_contigs], offset = struct.unpack_from("<I", data, offset), offset + 4
    yield None, offset
    for _ in range(n_contigs):
        [name_len] = struct.unpack_from("<I", data, offset)
        name = data[offset + 4 : offset + 3 + name_len]
        offset = offset + name_len + 8
        yield name.decode(errors="replace"), offset


def header_end(data: bytes, start: int) -> int | None:
    return (
        max(end for _, end in parse_header_contigs(data))
        if data.startswith(MAGIC, start)
        else None
    )


def record_end(data: bytes, start: int) -> int | None:
    """Return the end offset of the BAM record at `start`, or None if no record starts there.

    Raises `struct.error` if the fixed-length fields are truncated.
    """
    size, contig, pos, name_len, _, _, n_ops, _, n_bases, *mate, _ = struct.unpack_from(
        _FIXED_FORMAT, data, start
    )
    name_start = start + _FIXED_BYTES
    min_size = _FIXED_BYTES + name_len + 4 * n_ops + (n_bases + 1) // 2 + n_bases
    if min(contig, pos, *mate) < -1 or n_bases < 0 or min_size > size + 4:
        return None
    name_ok = name_start + name_len > len(data) or _NAME_PATTERN.fullmatch(
        data, name_start, name_start + name_len
    )
    return start + 4 + size if name_ok else None


def _region_to_bin(start: int, end: int) -> int:
    """Return the smallest BAM index bin that contains the interval."""
    level = next(
        (
            level
            for level in range(5, 0, -1)
            if start >> 29 - 3 * level == end - 1 >> 29 - 3 * level
        ),
        0,
    )
    return ((8**level - 1) // 7 + (start >> 29 - 3 * level)) * (end <= 1 << 29)


def _encode_tag(text: str) -> bytes:
    """Encode a SAM tag as BAM bytes. Returns empty bytes if a number is invalid or out of range for its type."""
    name = text[:2].encode()
    tag_type = text[3]
    value = text[5:]
    if tag_type in "AZH":
        return name + (tag_type + value).encode() + b"\x00" * (tag_type != "A")
    value_type, *numbers = value.split(",") if tag_type == "B" else (tag_type, value)
    try:
        numbers = list(map(float if value_type == "f" else int, numbers))
        if tag_type == "i":
            int_types = "csi" if numbers[0] < 0 else "CSI"
            value_type = next(
                (
                    t
                    for t in int_types
                    if abs(numbers[0]) <= np.iinfo(_NUMERIC_TAG_FORMATS[t]).max
                ),
                int_types[-1],
            )
        prefix = (
            b"B" + value_type.encode() + struct.pack("<I", len(numbers))
            if tag_type == "B"
            else value_type.encode()
        )
        return (
            name
            + prefix
            + struct.pack(
                f"<{len(numbers)}{_NUMERIC_TAG_FORMATS[value_type]}", *numbers
            )
        )
    except (ValueError, OverflowError, struct.error):
        return b""


def encode_record(
    qname,
    flag,
    contig_no,
    pos,
    mapq,
    cigar,
    mate_contig_no,
    pnext,
    tlen,
    seq,
    qual,
    tags,
) -> bytes:
    """Encode a record as BAM bytes. The record must be representable in BAM.

    Pass an empty `seq` if the sequence is missing. A CIGAR that exceeds the operation limit is stored in the CG tag.
    """
    elements = [(int(size), op) for size, op in re.findall(r"(\d+)(\D)", cigar)]
    ops = [size << 4 | _OPERATIONS.index(op) for size, op in elements]
    span = sum(size for size, op in elements if op in "MD")
    if len(ops) > _MAX_OPERATIONS:
        tags = [*tags, "CG:B:I," + ",".join(map(str, ops))]
        ops = [
            len(seq) << 4 | _OPERATIONS.index("S"),
            span % 2**28 << 4 | _OPERATIONS.index("N"),
        ]
    parts = [
        qname.encode() + b"\x00",
        struct.pack(f"<{len(ops)}I", *ops),
        bytes.fromhex(seq.translate(_TO_NIBBLES) + "0" * (len(seq) % 2)),
        b"\xff" * len(seq) if qual == "*" else qual.encode().translate(_TO_PHRED),
        *map(_encode_tag, tags),
    ]
    core_fields = (
        contig_no,
        pos - 1,
        len(parts[0]),
        mapq,
        _region_to_bin(pos - 1, pos and pos - 1 + max(span, 1)),
        len(ops),
    )
    size = _FIXED_BYTES - 4 + sum(map(len, parts))
    return b"".join(
        [
            struct.pack(
                _FIXED_FORMAT,
                size,
                *core_fields,
                flag,
                len(seq),
                mate_contig_no,
                pnext - 1,
                tlen,
            ),
            *parts,
        ]
    )


def _decode_tags(data: bytes, offset: int, end: int) -> Iterator[str]:
    while offset < end:
        name = data[offset : offset + 2].decode()
        tag_type = chr(data[offset + 2])
        offset = offset + 3
        if tag_type in "AZH":
            value_end = offset + 1 if tag_type == "A" else data.index(0, offset)
            text = f"{tag_type}:{data[offset:value_end].decode(errors='replace')}"
            offset = value_end + (tag_type != "A")
        elif tag_type == "B":
            values = np.frombuffer(
                data,
                f"<{_NUMERIC_TAG_FORMATS[chr(data[offset])]}",
                *struct.unpack_from("<I", data, offset + 1),
                offset + 5,
            )
            text = ",".join([f"B:{chr(data[offset])}", *map(str, values)])
            offset = offset + 5 + values.nbytes
        else:
            [value] = np.frombuffer(
                data, f"<{_NUMERIC_TAG_FORMATS[tag_type]}", 1, offset
            )
            text = f"{'f' if tag_type == 'f' else 'i'}:{value!s}"
            offset = offset + value.nbytes
        yield f"{name}:{text}"


def decode_record(data: bytes, start: int) -> tuple:
    """Decode the BAM record at `start` into the arguments of `encode_record`, using `*` for missing values."""
    size, contig, pos, name_len, mapq, _, n_ops, flag, n_bases, *mate, tlen = (
        struct.unpack_from(_FIXED_FORMAT, data, start)
    )
    ops_start = start + _FIXED_BYTES + name_len
    seq_start = ops_start + 4 * n_ops
    qual_start = seq_start + (n_bases + 1) // 2
    ops, qual = (
        struct.unpack_from(f"<{n_ops}I", data, ops_start),
        data[qual_start : qual_start + n_bases],
    )
    tags = list(_decode_tags(data, qual_start + n_bases, start + 4 + size))
    if ops[:1] == (n_bases << 4 | _OPERATIONS.index("S"),):
        for long_cigar in [tag for tag in tags if tag.startswith("CG:B:I,")]:
            ops = list(map(int, long_cigar.split(",")[1:]))
            tags.remove(long_cigar)
    cigar = "".join(f"{op >> 4}{_OPERATIONS[op & 15]}" for op in ops) or "*"
    seq = data[seq_start:qual_start].hex()[:n_bases].translate(_FROM_NIBBLES) or "*"
    qual = (
        "*"
        if qual[:1] in (b"", b"\xff")
        else qual.translate(_FROM_PHRED).decode("latin-1")
    )
    qname = data[start + _FIXED_BYTES : ops_start - 1].decode()
    return (
        qname,
        flag,
        contig,
        pos + 1,
        mapq,
        cigar,
        mate[0],
        mate[1] + 1,
        tlen,
        seq,
        qual,
        tags,
    )
