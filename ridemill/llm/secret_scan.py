"""Detect credentials in text by matching plaintext patterns and validating encoded candidates.

A long base64 or hex string is usually an image or a checksum. Unless it matches a plaintext
pattern, it is reported only if its decoded content is, or contains, a valid key or token.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from ridemill.llm.batches import make_text_udf
from ridemill.llm.corpus import document_id, text_or_empty
from ridemill.llm.key_formats import decode_base64, is_signed_jwt, detect_private_key

Span = tuple[str, int, int]

# Maps each kind to (pattern, minimum secret length). The last capture group is the secret.
_PLAINTEXT_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
PLAINTEXT_KINDS = tuple(_PLAINTEXT_PATTERNS)

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# A base64 block may span line breaks, including escaped ones as in JSON strings.
_LINE_BREAK_PATTERN = r"(?:[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*)"
_BASE64_PATTERN = (
    rf"(?:\\n)?({_BASE64_CHAR}{{24,}}(?:{_LINE_BREAK_PATTERN}{_BASE64_CHAR}+)*={{0,2}})"
)
_HEX_PATTERN = r"(?:[0-9A-Fa-f]{2}){16,}"
_JWT_PATTERN = r"(?<![\w-])ey[\w-]{10,}\.[\w-]{3,}\.[\w-]+"
_BASIC_AUTH_PATTERN = r"(?i:basic) +([A-Za-z0-9+/]{8,}={0,2})"
_CANDIDATE_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in _PLAINTEXT_PATTERNS.values()),
        _BASE64_CHAR + "{24}",
        _BASIC_AUTH_PATTERN,
    ]
)
# Maximum number of nested encodings to decode when searching for a secret.
MAX_DECODE_DEPTH = 3
# Base64 prefixes of DER and OpenSSH keys, and an encoded length that covers a 16,384-bit RSA key.
_KEY_OPENINGS = ("M", "b3BlbnNzaC")
_LONGEST_KEY = 2**14


def _find_plaintext_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in _PLAINTEXT_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.re.groups]) >= min_length:
                yield kind, *match.span()


def _contains_secret(data: bytes, max_depth: int) -> bool:
    """Return whether decoded bytes are text containing a secret. Hex alone is too weak a signal."""
    if max_depth == 0 or not re.match(rb"[\t\n\r -~]{16}", data):
        return False
    text = data.decode(errors="replace")
    return any(kind != "hex" for kind, _, _ in _find_spans(text, max_depth - 1))


def _find_base64_spans(
    text: str, start: int, end: int, max_depth: int
) -> Iterator[Span]:
    """Yield the spans of private keys that start on any line of a base64 block.

    If there are none, yield the whole block if its decoded content contains a secret.
    """
    matches = re.compile(rf"\\[rn]|({_BASE64_CHAR}+)").finditer(text, start, end)
    lines = [match for match in matches if match[1]]
    encoded = "".join(line[1] for line in lines)
    offsets = list(accumulate((len(line[1]) for line in lines), initial=0))
    found = False
    for line, offset in zip(lines, offsets):
        if not line[1].startswith(_KEY_OPENINGS):
            continue
        if key := detect_private_key(
            decode_base64(encoded[offset : offset + _LONGEST_KEY])
        ):
            found, (kind, size) = True, key
            key_end = offset + (4 * size + 2) // 3
            last_line = bisect_left(offsets, key_end) - 1
            padding = re.compile("=*").match(
                text, lines[last_line].start() + key_end - offsets[last_line], end
            )
            yield kind, line.start(), padding.end()
    if not found and _contains_secret(decode_base64(encoded), max_depth):
        yield "encoded_secret", start, end


def _find_validated_spans(text: str, max_depth: int) -> Iterator[Span]:
    for match in re.finditer(_JWT_PATTERN, text, re.ASCII):
        if is_signed_jwt(match[0]):
            yield "signed_token", *match.span()
    for match in re.finditer(_BASIC_AUTH_PATTERN, text, re.ASCII):
        if re.fullmatch(rb"[\w.@+-]+:[ -~]+", decode_base64(match[1])):
            yield "basic_auth", *match.span(1)
    for match in re.finditer(_BASE64_PATTERN, text):
        yield from _find_base64_spans(text, *match.span(1), max_depth)
    for match in re.finditer(_HEX_PATTERN, text):
        data = bytes.fromhex(match[0])
        if key := detect_private_key(data):
            yield key[0], match.start(), match.start() + 2 * key[1]
        elif _contains_secret(data, max_depth):
            yield "encoded_secret", *match.span()


def _find_spans(text: str, max_depth: int = MAX_DECODE_DEPTH) -> list[Span]:
    return sorted(
        [*_find_plaintext_spans(text), *_find_validated_spans(text, max_depth)],
        key=lambda span: span[1],
    )


def _scan_texts(texts: list[str]) -> list[list[Span]]:
    # Prefilter with one linear pass in Arrow to skip the many texts that have no candidate match.
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), _CANDIDATE_PATTERN
    )
    return [
        _find_spans(text) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask.to_pylist())
    ]


def secret_spans(text: Column | str) -> Column:
    """Return each secret's ``kind``, ``start`` and ``end`` (in code points), sorted by start.

    Plaintext kinds sort first on ties. They are assignments to a keyword such as *password*
    (``assign``), cloud access key ids (``access``) and long ``hex`` strings. Validated kinds are
    ``signed_token``, ``basic_auth``, private keys (``rsa_key``, ``dsa_key``, ``ec_key``,
    ``pkcs8_key``, ``encrypted_key``, ``openssh_key``) and ``encoded_secret`` (a nested secret).
    """
    return make_text_udf(
        _scan_texts, "array<struct<kind string, start long, end long>>"
    )(text)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (empty for null or empty text) with no shuffle."""
    return documents.select(document_id(), secret_spans(text_or_empty()).alias("spans"))
