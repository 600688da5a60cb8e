"""Binary file format for token ids. Decoding only requires NumPy, so a training loop needs no Spark session.

Token ids are replaced by their frequency rank, so most fit in one byte. Ranks are encoded with Stream
VByte (Lemire, Kurz and Rupp, 2018): one to four data bytes each, plus a separate control byte holding the
lengths of each group of four. Each shard computes and stores its own rank table, so shards are
self-contained and a corpus can be tokenized in one pass, without counting frequencies first.

    shard   magic "RSTK0001", u32 rank count, u32 frame count, u32 token id per rank, frames
    frame   u32 document count, u64 control size, u64 data size, documents, control bytes, data bytes
    document   i64 id, u8 null flag for the id, u32 token count

All numbers are little-endian.
"""

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np

from reelstar.llm.batches import Ragged

MAGIC = b"RSTK0001"

_SHARD_HEADER = "<8sII"
_FRAME_HEADER = "<IQQ"
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)

# For each control byte, a mask of which of the 16 bytes of its four integers are stored.
_DATA_BYTE_MASKS = np.array(
    [
        [byte % 4 <= (control >> byte // 4 * 2) & 3 for byte in range(16)]
        for control in range(256)
    ]
)


class Frame(NamedTuple):
    """A batch of consecutive documents and their token ids."""

    doc_ids: np.ndarray
    id_is_null: np.ndarray
    tokens: Ragged


def encode_integers(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode 32-bit integers as Stream VByte control and data bytes, zero-padding to a multiple of 4 values."""
    values = np.pad(values.astype("<u4"), (0, -len(values) % 4))
    extra_bytes = (
        (values > 0xFF).view(np.uint8)
        + (values > 0xFFFF).view(np.uint8)
        + (values > 0xFFFFFF).view(np.uint8)
    )
    control = (
        extra_bytes[0::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    return (
        control.tobytes(),
        values.view(np.uint8)
        .compress(_DATA_BYTE_MASKS.take(control, axis=0).ravel())
        .tobytes(),
    )


def decode_integers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the output of `encode_integers`, using one table lookup to find the position of every data byte."""
    byte_mask = _DATA_BYTE_MASKS.take(np.frombuffer(control, np.uint8), axis=0)
    decoded = np.zeros(byte_mask.size, np.uint8)
    decoded[np.flatnonzero(byte_mask)] = np.frombuffer(data, np.uint8)
    return decoded.view("<u4")[:count]


def write_shard(file: BinaryIO, frames: Sequence[Frame]) -> None:
    id_limit = 1 + max(int(frame.tokens.values.max(initial=0)) for frame in frames)
    counts = sum(
        np.bincount(frame.tokens.values, minlength=id_limit) for frame in frames
    )
    rank_to_id = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_rank = np.zeros(id_limit, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    file.write(
        struct.pack(_SHARD_HEADER, MAGIC, len(rank_to_id), len(frames))
        + rank_to_id.astype("<u4").tobytes()
    )
    for frame in frames:
        documents = np.rec.fromarrays(
            [frame.doc_ids, frame.id_is_null, frame.tokens.lengths], _DOCUMENT_DTYPE
        )
        control, data = encode_integers(id_to_rank.take(frame.tokens.values))
        file.write(
            struct.pack(_FRAME_HEADER, len(documents), len(control), len(data))
            + documents.tobytes()
        )
        file.write(control + data)


def read_shard(file: BinaryIO) -> Iterator[Frame]:
    """Yield the frames of a shard, with token ids as little-endian 32-bit integers.

    Raises `ValueError` if the file is truncated or is not a token shard.
    """

    def read_exactly(size: int) -> bytes:
        content = file.read(size)
        if len(content) < size:
            raise ValueError("The token shard ends too early")
        return content

    magic, n_ranks, n_frames = struct.unpack(
        _SHARD_HEADER, read_exactly(struct.calcsize(_SHARD_HEADER))
    )
    if magic != MAGIC:
        raise ValueError("The file is no token shard")
    rank_to_id = np.frombuffer(read_exactly(4 * n_ranks), "<u4")
    for _ in range(n_frames):
        n_documents, n_control, n_data = struct.unpack(
            _FRAME_HEADER, read_exactly(struct.calcsize(_FRAME_HEADER))
        )
        documents = np.frombuffer(
            read_exactly(n_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        ranks = decode_integers(
            read_exactly(n_control),
            read_exactly(n_data),
            int(documents["n_tokens"].sum()),
        )
        tokens = Ragged(rank_to_id.take(ranks), documents["n_tokens"])
        yield Frame(documents["doc_id"].copy(), documents["id_is_null"].copy(), tokens)
