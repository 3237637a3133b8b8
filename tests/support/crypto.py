"""Reference AES (FIPS 197) and a minimal OpenPGP (RFC 4880) subset for encrypting and decrypting test messages."""

import base64
import bz2
import functools
import hashlib
import zlib


def _gf_multiply(a, b):
    product = 0
    for bit in range(8):
        product ^= a * (b >> bit & 1)
        a = (a << 1) ^ (0x11B if a & 0x80 else 0)
    return product


def _compute_sbox_entry(byte):
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    return functools.reduce(
        int.__xor__, ((inverse * 0x101 >> shift) & 0xFF for shift in range(4, 9)), 0x63
    )


SBOX = bytes(map(_compute_sbox_entry, range(256)))
INVERSE_SBOX = bytes(map(SBOX.index, range(256)))
GF_PRODUCTS = {
    factor: [_gf_multiply(factor, byte) for byte in range(256)]
    for factor in (1, 2, 3, 9, 11, 13, 14)
}


def xor(left, right):
    return bytes(a ^ b for a, b in zip(left, right))


@functools.cache
def _expand_key(key):
    num_key_words, round_constant = len(key) // 4, 1
    words = [key[offset : offset + 4] for offset in range(0, len(key), 4)]
    while len(words) < 4 * (num_key_words + 7):
        word = words[-1]
        if len(words) % num_key_words == 0:
            word = xor((word[1:] + word[:1]).translate(SBOX), [round_constant, 0, 0, 0])
            round_constant = _gf_multiply(round_constant, 2)
        elif num_key_words == 8 and len(words) % num_key_words == 4:
            word = word.translate(SBOX)
        words.append(xor(words[-num_key_words], word))
    return [b"".join(words[offset : offset + 4]) for offset in range(0, len(words), 4)]


def _shift(state, direction):
    return bytes(state[(i + direction * 4 * (i % 4)) % 16] for i in range(16))


def _mix_columns(state, factors):
    a, b, c, d = (GF_PRODUCTS[factor] for factor in factors)
    columns = (state[offset : offset + 4] for offset in range(0, 16, 4))
    return bytes(
        a[s[row]] ^ b[s[row - 3]] ^ c[s[row - 2]] ^ d[s[row - 1]]
        for s in columns
        for row in range(4)
    )


def encrypt_block(key, block):
    first_key, *middle_keys, last_key = _expand_key(key)
    state = xor(block, first_key)
    for round_key in middle_keys:
        state = xor(
            _mix_columns(_shift(state.translate(SBOX), 1), (2, 3, 1, 1)), round_key
        )
    return xor(_shift(state.translate(SBOX), 1), last_key)


def decrypt_block(key, block):
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _shift(xor(block, last_key), -1).translate(INVERSE_SBOX)
    for round_key in reversed(middle_keys):
        state = _shift(
            _mix_columns(xor(state, round_key), (14, 11, 13, 9)), -1
        ).translate(INVERSE_SBOX)
    return xor(state, first_key)


def encrypt_ecb_hex(key, plaintext):
    if not plaintext or len(plaintext) % 16:
        return None
    return b"".join(
        encrypt_block(key, plaintext[offset : offset + 16])
        for offset in range(0, len(plaintext), 16)
    ).hex()


def cfb(key, data, decrypting, feedback=bytes(16)):
    blocks = []
    for offset in range(0, len(data), 16):
        blocks.append(xor(data[offset : offset + 16], encrypt_block(key, feedback)))
        feedback = data[offset : offset + 16] if decrypting else blocks[-1]
    return b"".join(blocks)


def _derive_s2k_key(passphrase, salt, coded_count=96):
    count = (16 + coded_count % 16) << (coded_count // 16 + 6)
    seed = salt + passphrase.encode()
    return hashlib.sha256((seed * count)[:count]).digest()


def _encode_packet(tag, body, partial=False):
    chunks = [bytes([0xC0 | tag])]
    while partial and len(body) > 512:
        chunks += b"\xe9", body[:512]
        body = body[512:]
    return b"".join([*chunks, b"\xff", len(body).to_bytes(4), body])


def _parse_packets(data):
    packets = {}
    while data:
        assert data[0] & 0xC0 == 0xC0
        tag, body, data = data[0] & 63, b"", data[1:]
        while data[0] == 0xE9:
            body, data = body + data[1:513], data[513:]
        if data[0] == 255:
            start, size = 5, int.from_bytes(data[1:5])
        else:
            start, size = (
                (1, data[0])
                if data[0] < 192
                else (2, int.from_bytes(data[:2]) - 0xC000 + 192)
            )
        assert len(data) >= start + size
        packets[tag], data = body + data[start : start + size], data[start + size :]
    return packets


def _read_mpis(data, count):
    mpis = []
    for _ in range(count):
        end = 2 + (int.from_bytes(data[:2]) + 7) // 8
        mpis.append(int.from_bytes(data[2:end]))
        data = data[end:]
    return *mpis, data


def _protected(key, content, compression, partial):
    inner_packet = _encode_packet(11, b"b\x00" + bytes(4) + content, partial)
    if compression:
        compressed = {
            1: zlib.compress(inner_packet, wbits=-15),
            2: zlib.compress(inner_packet),
            3: bz2.compress(inner_packet),
        }[compression]
        inner_packet = _encode_packet(8, bytes([compression]) + compressed, partial)
    plaintext = bytes(range(16)) + bytes([14, 15]) + inner_packet + b"\xd3\x14"
    return _encode_packet(
        18,
        b"\x01"
        + cfb(key, plaintext + hashlib.sha1(plaintext).digest(), decrypting=False),
        partial,
    )


def encrypt_with_passphrase(
    content, passphrase, compression=0, partial=False, session_key=None
):
    salt = b"saltsalt"
    key = _derive_s2k_key(passphrase, salt)
    encrypted_key = (
        cfb(key, b"\x09" + session_key, decrypting=False) if session_key else b""
    )
    session_key_packet = _encode_packet(
        3, bytes([4, 9, 3, 8]) + salt + bytes([96]) + encrypted_key
    )
    return session_key_packet + _protected(
        session_key or key, content, compression, partial
    )


def encrypt_for_key(content, secret_key):
    packet = _parse_packets(secret_key)[5]
    session_key = bytes(range(32))
    modulus, exponent, secret_fields = _read_mpis(packet[6:], 2)
    public_key = packet[: -len(secret_fields)]
    key_id = hashlib.sha1(b"\x99" + len(public_key).to_bytes(2) + public_key).digest()[
        -8:
    ]
    padded = b"\x02" + (b"\x00\x09" + session_key + sum(session_key).to_bytes(2)).rjust(
        254, b"\x55"
    )
    encrypted_key = pow(int.from_bytes(padded), exponent, modulus)
    mpi = encrypted_key.bit_length().to_bytes(2) + encrypted_key.to_bytes(
        (encrypted_key.bit_length() + 7) // 8
    )
    return _encode_packet(1, b"\x03" + key_id + b"\x01" + mpi) + _protected(
        session_key, content, 2, False
    )


def armor(message):
    return (
        b"-----BEGIN PGP MESSAGE-----\nComment: test\n\n"
        + base64.encodebytes(message)
        + b"-----END PGP MESSAGE-----\n"
    )


def decrypt(message, sender, armored):
    """Return the decrypted content, or None if the message is malformed or cannot be decrypted and verified."""
    try:
        passphrase = base64.b64decode(sender["pass_enc"]).decode().strip()
        if armored:
            text = message.replace(b"\r", b"").split(b"\n\n", 1)[1]
            packets = _parse_packets(
                base64.b64decode(
                    text[: text.index(b"-----END PGP MESSAGE-----")].split(b"\n=")[0]
                )
            )
            modulus, _, secret_fields = _read_mpis(
                _parse_packets(sender["secret_key"])[5][6:], 2
            )
            private_mpis = cfb(
                _derive_s2k_key(passphrase, secret_fields[4:12], secret_fields[12]),
                secret_fields[29:],
                True,
                secret_fields[13:29],
            )
            padded_key = pow(
                _read_mpis(packets[1][10:], 1)[0],
                _read_mpis(private_mpis, 1)[0],
                modulus,
            )
            key = padded_key.to_bytes(256)[-34:-2]
        else:
            packets = _parse_packets(message)
            key = _derive_s2k_key(passphrase, packets[3][4:12], packets[3][12])
        plaintext = cfb(key, packets[18][1:], decrypting=True)
        assert hashlib.sha1(plaintext[:-20]).digest() == plaintext[-20:]
    except (AssertionError, LookupError, TypeError, ValueError):
        return None
    packets = _parse_packets(plaintext[18:-22])
    if 8 in packets:
        algorithm = packets[8][0]
        compressed = packets[8][1:]
        packets = _parse_packets(
            bz2.decompress(compressed)
            if algorithm == 3
            else zlib.decompress(compressed, 15 if algorithm == 2 else -15)
        )
    return packets[11][6 + packets[11][1] :]
