"""Detect private keys and signed tokens by parsing their structure."""

import base64
import json
import re

# ASN.1 tags used in private keys, and the tag bit that marks constructed elements.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID prefixes of the PKCS #5 and PKCS #12 encryption schemes.
_KEY_ENCRYPTION_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths in bytes, by algorithm. RSA signatures are as long as the key's modulus.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}
_MAX_NESTING = 16


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64; ignore padding, whitespace and a stray last character."""
    cleaned = re.sub(r"\\[rn]|[^A-Za-z0-9+/_-]", "", encoded)
    return base64.urlsafe_b64decode(
        cleaned[: len(cleaned) - (len(cleaned) % 4 == 1)] + "=="
    )


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, memoryview]:
    """Parse the first DER element and return its tag, its content and the remaining bytes."""
    tag, length = data[:2]
    start = 2
    if length & 0x80:
        start += length & 0x7F
        length = int.from_bytes(data[2:start])
    if start + length > len(data) or data[1] == 0x80:
        raise ValueError("an element's length does not fit")
    return tag, data[start : start + length], data[start + length :]


def _parse_der_children(
    data: memoryview, depth: int = 0
) -> list[tuple[int, memoryview]]:
    """Parse all of ``data`` as DER elements, recursively validating nested elements."""
    if depth > _MAX_NESTING:
        raise ValueError("nested deeper than any key")
    children = []
    while data:
        tag, content, data = _parse_der_element(data)
        if tag & _CONSTRUCTED:
            _parse_der_children(content, depth + 1)
        children.append((tag, content))
    return children


def _der_key_kind(body: memoryview) -> str | None:
    tags, fields = zip(*_parse_der_children(body))
    if tags[:9] == (_INTEGER,) * 9:
        _, modulus, _, _, p, q = map(int.from_bytes, fields[:6])
        return "rsa_key" if min(p, q) > 1 and modulus % (p * q) == 0 else None
    if tags == (_INTEGER,) * 6 and fields[0] == b"\0":
        return "dsa_key"
    if tags[:2] == (_INTEGER, _OCTETS) and fields[0] == b"\1" and len(fields[1]) >= 20:
        return "ec_key"
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS) and fields[0] in (b"\0", b"\1"):
        return "pkcs8_key" if _parse_der_element(fields[1])[0] == _OBJECT_ID else None
    if tags == (_SEQUENCE, _OCTETS):
        scheme_oid = bytes(_parse_der_element(fields[0])[1])
        return "encrypted_key" if scheme_oid.startswith(_KEY_ENCRYPTION_OIDS) else None
    return None


def _openssh_key_length(data: bytes) -> int:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("a string's length does not fit")
        return offset

    # Skip the cipher name, KDF name and KDF options, then the public keys and one private block.
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return skip_strings(
        offset + 4, max(1, int.from_bytes(data[offset : offset + 4])) + 1
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the kind and length of the private key at the start of ``data``, or None.

    Public keys, certificates, and truncated or inconsistent keys are rejected.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _openssh_key_length(data)
        tag, body, rest = _parse_der_element(memoryview(data))
        kind = _der_key_kind(body) if tag == _SEQUENCE else None
    except ValueError:
        return None
    return (kind, len(data) - len(rest)) if kind else None


def is_signed_jwt(token: str) -> bool:
    """Return whether ``token`` is a JWT whose signature length matches its header's algorithm."""
    header, claims, signature = map(decode_base64, token.split("."))
    try:
        valid_lengths = _SIGNATURE_BYTES[json.loads(header)["alg"]]
        return isinstance(json.loads(claims), dict) and len(signature) in valid_lengths
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
