"""Validators for the checksums embedded in published key formats."""

from __future__ import annotations

import hashlib
import string
import zlib

# Alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Bech32 generator constants from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_int(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def has_base62_crc32_suffix(token: str) -> bool:
    """Check whether the last six base-62 digits encode the CRC-32 of the preceding text."""
    return _decode_int(token[-6:], BASE62) == zlib.crc32(token[:-6].encode())


def is_base58check(key: str) -> bool:
    """Check whether the last four decoded bytes are a prefix of the payload's double SHA-256."""
    value = _decode_int(key, BASE58)
    n_zeros = len(key) - len(key.lstrip(BASE58[0]))
    raw = value.to_bytes(n_zeros + (value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(key: str) -> bool:
    """Check whether a key (prefix, separator `1`, base-32 data) has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    remainder = 1
    for symbol in (*high_bits, 0, *low_bits, *map(BECH32.index, data)):
        overflow, rest = divmod(remainder, 1 << 25)
        remainder = rest << 5 | symbol
        for bit, term in enumerate(_BECH32_GENERATOR):
            if overflow >> bit & 1:
                remainder ^= term
    return remainder == 1
