"""OpenPGP packet parsing (RFC 4880); AES operations are delegated to Spark.

Supports version 4 RSA keys, passphrases, and integrity-protected AES. Messages are streamed in
chunks, so they can be of any size. Signatures are skipped, not verified.
"""

import binascii
import bz2
import codecs
import functools
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

from quayside.functions.ciphers import BLOCK_BYTES

CHUNK_BYTES = 64 << 10

# Packet tags and algorithm IDs from RFC 4880.
_KEY_FOR_RECIPIENT = 1
_KEY_FROM_PASSPHRASE = 3
_COMPRESSED = 8
_LITERAL = 11
_PROTECTED = 18
_SECRET_KEYS = (5, 7)
_RSA = (1, 2)
_LOCKED_WITH_CHECK = 254
_AES_KEY_BYTES = {7: 16, 8: 24, 9: 32}
_HASHES = {2: "sha1", 8: "sha256", 9: "sha384", 10: "sha512", 11: "sha224"}
_DECOMPRESSORS = {
    1: lambda: zlib.decompressobj(-15),
    2: zlib.decompressobj,
    3: bz2.BZ2Decompressor,
}
_CHECK_PACKET, _SHA1_BYTES = b"\xd3\x14", 20


class MessageError(Exception):
    """Raised when a message cannot be decrypted. The error text never contains key material."""


def _require(condition, reason: str):
    if not condition:
        raise MessageError(reason)
    return condition


def _size(number: int) -> int:
    return (number.bit_length() + 7) // 8


class _ChunkReader:
    """Reads an iterable of byte chunks as a single stream."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(len, chunks)
        self._held = b""

    def has_more(self) -> bool:
        self._held = self._held or memoryview(next(self._chunks, b""))
        return bool(self._held)

    def pieces(self, limit: float = float("inf")) -> Iterator[bytes]:
        while limit and self.has_more():
            size = min(limit, len(self._held))
            chunk, self._held, limit = (
                self._held[:size],
                self._held[size:],
                limit - size,
            )
            yield chunk

    def exactly(self, size: int) -> Iterator[bytes]:
        for chunk in self.pieces(size):
            size -= len(chunk)
            yield chunk
        _require(size == 0, "the message is cut off")

    def take(self, size: int) -> bytes:
        return b"".join(self.exactly(size))

    def number(self, size: int = 1) -> int:
        return int.from_bytes(self.take(size))

    def big_number(self) -> int:
        return self.number((self.number(2) + 7) // 8)


def _iter_packet_body(stream: _ChunkReader, tag_byte: int) -> Iterator[bytes]:
    """Yield a packet's body, handling old-format, new-format and partial body lengths."""
    if not tag_byte & 0x40:
        yield from (
            stream.pieces()
            if tag_byte & 3 == 3
            else stream.exactly(stream.number(1 << (tag_byte & 3)))
        )
        return
    while 224 <= (length := stream.number()) < 255:
        yield from stream.exactly(1 << (length & 31))
    if length >= 192:
        length = (
            stream.number(4)
            if length == 255
            else ((length - 192) << 8) + stream.number() + 192
        )
    yield from stream.exactly(length)


def _iter_packets(chunks: Iterable[bytes]) -> Iterator[tuple[int, _ChunkReader]]:
    stream = _ChunkReader(chunks)
    while stream.has_more():
        tag_byte = stream.number()
        _require(tag_byte & 0x80, "the file is no OpenPGP message")
        body = _ChunkReader(_iter_packet_body(stream, tag_byte))
        yield tag_byte & 63 if tag_byte & 0x40 else tag_byte >> 2 & 15, body
        for _ in body.pieces():
            pass


def dearmor(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the decoded bytes of the first ASCII-armored block."""
    lines = map(bytes.strip, lines)
    begin_marker = next(
        (line for line in lines if line.startswith(b"-----BEGIN PGP ")), None
    )
    _require(begin_marker, "the file has no armor")
    end_marker = begin_marker.replace(b"BEGIN", b"END")
    buffer = b""
    for line in lines:
        if line == end_marker:
            return
        is_header = b":" in line
        is_checksum = line.startswith(b"=") and not buffer
        if is_header or is_checksum:
            continue
        buffer += line
        aligned_length = len(buffer) - len(buffer) % 4
        try:
            yield binascii.a2b_base64(buffer[:aligned_length], strict_mode=True)
        except binascii.Error:
            raise MessageError("the armor is damaged") from None
        buffer = buffer[aligned_length:]
    raise MessageError("the message is cut off")


def is_binary(prefix: bytes) -> bool:
    """Return whether the first three bytes indicate a binary packet (high bit set) rather than ASCII armor."""
    return prefix[:1] >= b"\x80" and not prefix.startswith(codecs.BOM_UTF8)


def _repeat_seed(seed: bytes, byte_count: int) -> Iterator[bytes]:
    """Yield ``byte_count`` bytes of the repeated seed in chunks, since a message can request up to 62 MB."""
    if seed:
        chunk = seed * (CHUNK_BYTES // len(seed) + 1)
        for start in range(0, byte_count, len(chunk)):
            yield chunk[: byte_count - start]


def _key_from_passphrase(packet: _ChunkReader, passphrase: str) -> bytes:
    cipher_id, s2k_type, hash_id = packet.take(3)
    _require(
        cipher_id in _AES_KEY_BYTES and s2k_type in (0, 1, 3) and hash_id in _HASHES,
        "unsupported algorithm",
    )
    seed = packet.take(8 if s2k_type else 0) + passphrase.encode()
    byte_count = len(seed)
    if s2k_type == 3:
        exponent, mantissa = divmod(packet.number(), 16)
        byte_count = max((16 + mantissa) << (exponent + 6), byte_count)
    key = b""
    zero_prefix = b""
    key_size = _AES_KEY_BYTES[cipher_id]
    while len(key) < key_size:
        hasher = hashlib.new(_HASHES[hash_id], zero_prefix)
        for chunk in _repeat_seed(seed, byte_count):
            hasher.update(chunk)
        key = key + hasher.digest()
        zero_prefix = zero_prefix + b"\0"
    return key[:key_size]


def xor_bytes(ciphertext: bytes, keystream: bytes) -> bytes:
    return (
        np.frombuffer(ciphertext, np.uint8)
        ^ np.frombuffer(keystream, np.uint8, len(ciphertext))
    ).tobytes()


def _parse_encrypted_key(packet: bytes, passphrase: str) -> tuple | None:
    reader = _ChunkReader([packet])
    version = reader.number()
    _ = reader.take(4)
    algorithm = reader.number()
    if version != 4 or algorithm not in _RSA:
        return None
    public_key_size = 6 + sum(
        2 + _size(reader.big_number()) for _ in ("modulus", "exponent")
    )
    key_id = hashlib.sha1(
        b"\x99" + public_key_size.to_bytes(2) + packet[:public_key_size]
    ).digest()[-8:]
    if reader.number() != _LOCKED_WITH_CHECK:
        return None
    return (
        key_id,
        _key_from_passphrase(reader, passphrase),
        reader.take(BLOCK_BYTES),
        b"".join(reader.pieces()),
    )


@functools.lru_cache(maxsize=256)
def locked_keys(secret_key: bytes | None, passphrase: str | None) -> list[tuple]:
    """Return ``(key ID, AES key, IV, encrypted key material)`` per RSA key and subkey, or ``[]`` if unreadable."""
    if not secret_key or passphrase is None:
        return []
    packets = _iter_packets(
        [secret_key] if is_binary(secret_key) else dearmor(secret_key.splitlines())
    )
    try:
        keys = [
            _parse_encrypted_key(b"".join(body.pieces()), passphrase)
            for tag, body in packets
            if tag in _SECRET_KEYS
        ]
    except MessageError:
        return []
    return list(filter(None, keys))


def _rsa_decrypt(ciphertext: int, key: dict) -> bytes:
    """Unlock the RSA key with its Spark-computed keystream, then decrypt using the Chinese remainder theorem."""
    decrypted_key = xor_bytes(key["cipher"], key["keystream"])
    key_material = decrypted_key[:-_SHA1_BYTES]
    checksum = decrypted_key[-_SHA1_BYTES:]
    _require(
        hashlib.sha1(key_material).digest() == checksum,
        "the passphrase does not unlock the key",
    )
    reader = _ChunkReader([key_material])
    d, p, q, u = (reader.big_number() for _ in range(4))
    mod_p = pow(ciphertext, d % (p - 1), p)
    mod_q = pow(ciphertext, d % (q - 1), q)
    return (mod_p + (mod_q - mod_p) * u % q * p).to_bytes(_size(p * q))


def _decrypt_session_key(packet: _ChunkReader, keys: list[dict]) -> bytes | None:
    """Decrypt a session key. An unknown recipient and invalid padding are indistinguishable to the caller."""
    version = packet.number()
    recipient_key_id = packet.take(8)
    algorithm = packet.number()
    key = next((key for key in keys if key["id"] == recipient_key_id), None)
    if key is None or version != 3 or algorithm not in _RSA:
        return None
    padded = _rsa_decrypt(packet.big_number(), key)
    payload = padded[2:].partition(b"\0")[2]
    cipher_id = int.from_bytes(payload[:1])
    session_key = payload[1:-2]
    checksum = int.from_bytes(payload[-2:])
    is_valid = padded.startswith(b"\0\2") and _AES_KEY_BYTES.get(cipher_id) == len(
        session_key
    )
    return session_key if is_valid and sum(session_key) % 65536 == checksum else None


def iter_cipher_chunks(
    message: Iterable[bytes], passphrase: str | None, keys: list[dict]
) -> Iterator[tuple]:
    """Yield ``(key, encrypted_key, previous_block, ciphertext)`` for each chunk of a message.

    If ``encrypted_key`` is set, ``key`` decrypts it to give the session key; otherwise ``key`` is the session key.
    """
    recipient_session_key = None
    passphrase_keys = None
    packets = _iter_packets(message)
    for tag, packet in packets:
        if tag == _KEY_FOR_RECIPIENT:
            recipient_session_key = recipient_session_key or _decrypt_session_key(
                packet, keys
            )
        elif tag == _KEY_FROM_PASSPHRASE and passphrase is not None:
            _require(packet.number() == 4, "unsupported packet version")
            key = _key_from_passphrase(packet, passphrase)
            encrypted_key = b"".join(packet.pieces(CHUNK_BYTES))
            _require(
                not encrypted_key or len(encrypted_key) - 1 in _AES_KEY_BYTES.values(),
                "unsupported algorithm",
            )
            passphrase_keys = key, encrypted_key or None
        elif tag == _PROTECTED:
            session_key_info = (
                (recipient_session_key, None)
                if recipient_session_key
                else passphrase_keys
            )
            _require(session_key_info, "the message is not for this sender's key")
            _require(
                packet.number() == 1 and packet.has_more(), "unsupported packet version"
            )
            previous_block = bytes(BLOCK_BYTES)
            while chunk := b"".join(packet.pieces(CHUNK_BYTES)):
                yield *session_key_info, previous_block, chunk
                previous_block = chunk[-BLOCK_BYTES:]
            _require(next(packets, None) is None, "other data follows the message")
            return
    raise MessageError("the file holds no protected message")


def _verify_mdc(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the data before the trailing modification detection code (MDC) packet, then verify its digest."""
    hasher, buffer = hashlib.sha1(), b""
    for chunk in chunks:
        buffer += chunk
        data_length = max(len(buffer) - len(_CHECK_PACKET) - _SHA1_BYTES, 0)
        hasher.update(buffer[:data_length])
        yield buffer[:data_length]
        buffer = buffer[data_length:]
    hasher.update(_CHECK_PACKET)
    _require(buffer == _CHECK_PACKET + hasher.digest(), "the integrity check failed")


def _iter_literal_data(chunks: Iterable[bytes]) -> Iterator[bytes]:
    data_packet_count = 0
    for tag, packet in _iter_packets(chunks):
        if tag == _COMPRESSED:
            algorithm = packet.number()
            body_chunks = packet.pieces()
            yield from _iter_literal_data(
                _decompress_chunks(body_chunks, algorithm) if algorithm else body_chunks
            )
        elif tag == _LITERAL:
            packet.take(packet.take(2)[1] + 4)
            yield from packet.pieces()
        data_packet_count += tag in (_COMPRESSED, _LITERAL)
    _require(data_packet_count == 1, "the message has no single content")


def _decompress_chunks(chunks: Iterable[bytes], algorithm: int) -> Iterator[bytes]:
    """Yield decompressed chunks of bounded size, regardless of the compression ratio."""
    decompressor = _require(_DECOMPRESSORS.get(algorithm), "unsupported compression")()
    for chunk in chunks:
        while not decompressor.eof:
            try:
                decompressed = decompressor.decompress(chunk, CHUNK_BYTES)
            except (zlib.error, OSError):
                raise MessageError("the content is damaged") from None
            if not decompressed:
                break
            yield decompressed
            # zlib needs unconsumed input passed back in, whereas bz2 buffers it internally.
            chunk = getattr(decompressor, "unconsumed_tail", b"")


def content(decrypted: Iterable[bytes]) -> Iterator[bytes]:
    """Yield a decrypted message's content. Do not trust it until the iterator is exhausted without error."""
    stream = _ChunkReader(_verify_mdc(decrypted))
    prefix = stream.take(BLOCK_BYTES + 2)
    _require(
        prefix[-4:-2] == prefix[-2:],
        "the passphrase is wrong or the message is altered",
    )
    yield from _iter_literal_data(stream.pieces())
