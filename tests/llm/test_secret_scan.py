"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import base64
import json
import random
import re
import textwrap
from hashlib import sha256

import pytest

from ridemill.llm import secret_scan
from ridemill.llm.jobs import list_secrets
from ridemill.llm.key_formats import detect_private_key
from ridemill.llm.secret_scan import PLAINTEXT_KINDS, scan_secrets
from tests.comparing import assert_same_rows
from tests.llm.making import documents, make_edge_case_rows, read_stored_rows

RANDOM_BYTES = random.Random(0).randbytes(600)


def encode_der(tag: int, *parts: bytes) -> bytes:
    size = sum(map(len, parts))
    return bytes(
        [tag, *([size] if size < 128 else [0x82, *size.to_bytes(2)])]
    ) + b"".join(parts)


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_jwt(header: object, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES[:signature_length],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    (spans,) = secret_scan._scan_texts([text])
    return [
        (kind, text[start:end])
        for kind, start, end in spans
        if kind not in PLAINTEXT_KINDS
    ]


P, Q = 2**521 - 1, 2**607 - 1
ALGORITHM = encode_der(0x30, encode_der(6, bytes([43, 101, 112])))
CIPHER = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
KEYS = {
    "rsa_key": encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 1, 2, 3)),
    "dsa_key": encode_der(0x30, integers(0, P, Q, 2, 3, 4)),
    "ec_key": encode_der(0x30, integers(1), encode_der(4, RANDOM_BYTES[:32])),
    "pkcs8_key": encode_der(
        0x30, integers(0), ALGORITHM, encode_der(4, encode_der(4, RANDOM_BYTES[:32]))
    ),
    "encrypted_key": encode_der(0x30, CIPHER, encode_der(4, RANDOM_BYTES[:200])),
    "openssh_key": OPENSSH_HEADER
    + encode_ssh_strings(RANDOM_BYTES[:51], RANDOM_BYTES[:136]),
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_key_in_every_encoding_unless_truncated(kind):
    key = KEYS[kind]
    for line_end in ("\n", "\r\n    ", "\\n"):
        body = line_end.join(textwrap.wrap(b64(key), 64))
        pem_text = f"é🙂 -----BEGIN KEY-----{line_end}{body}{line_end}-----END KEY-----"
        assert (
            find_validated_secrets(f"{pem_text}{line_end}{pem_text}")
            == [(kind, body)] * 2
        )
    for encoded in (b64(key), key.hex(), key.hex().upper()):
        assert find_validated_secrets(f'key: "{encoded}"\nmore words') == [
            (kind, encoded)
        ]
    assert find_validated_secrets(b64(key[:-3])) == []


def test_validation_rejects_false_positives():
    non_secrets = [
        b64(RANDOM_BYTES),
        b64(encode_der(0x30, integers(P * Q, 65537))),
        b64(encode_der(0x30, ALGORITHM, encode_der(3, RANDOM_BYTES[:33]))),
        b64(encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 1, 2, 3))),
        b64(b"Nothing but an ordinary sentence."),
        make_jwt({"alg": "HS256"}, 20),
        make_jwt({"alg": "none"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
        "Basic understanding",
    ]
    assert [find_validated_secrets(text) for text in non_secrets] == [[]] * len(
        non_secrets
    )


def test_detects_jwt_basic_auth_and_encoded_secrets():
    jwt = make_jwt({"alg": "HS256"}, 32)
    credentials = b64(b"someone:made-up")
    encoded = b64(b64(b'{"password": "made-up-for-a-test"}').encode())
    assert find_validated_secrets(
        f"Bearer {jwt}. Authorization: Basic {credentials} and {encoded}"
    ) == [
        ("signed_token", jwt),
        ("basic_auth", credentials),
        ("encoded_secret", encoded),
    ]


def test_corrupted_keys_do_not_raise():
    rng = random.Random(1)
    for key in list(KEYS.values()) * 500:
        corrupted = bytearray(key[: rng.choice([len(key), rng.randrange(1, len(key))])])
        corrupted[rng.randrange(min(40, len(corrupted)))] = rng.randrange(256)
        result = detect_private_key(bytes(corrupted))
        assert result is None or result[1] <= len(corrupted)


def expected_plain_spans(text: str) -> list[tuple[int, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.A | re.I)
    spans = [(m.start(), 0, m.end()) for m in assignments if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text)]
    return sorted(span for span in spans if span[2] - span[0] >= (12, 18, 16)[span[1]])


def test_plaintext_secrets_match_regex_reference(spark, sample, tmp_path):
    rng = random.Random(2)
    fragments = [
        "Token",
        "toKen",
        "API_KEY",
        " = ",
        ':"',
        "=",
        "AKIA",
        "0123abcd",
        "A1B2C3D",
        "🙂",
        " ",
    ]
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    rows += [(-n, "".join(rng.choices(fragments, k=40))) for n in range(1, 500)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        findings = ",".join(
            f"{PLAINTEXT_KINDS[kind]}:{a}:{b}"
            for a, kind, b in expected_plain_spans(text)
        )
        digest = sha256(findings.encode()).hexdigest()
        expected.append(
            (doc_id, *map(findings.count, PLAINTEXT_KINDS), digest, findings)
        )
    assert_same_rows(list_secrets(spark, str(tmp_path)), expected)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = [
        ("é🙂 token=made-up-word", (1, 0, 0), "assign:3:21"),
        ("password = made-up-one", (0, 0, 0), ""),
        ('{"Api_Key": "0123456789abcdef"}', (1, 0, 1), "assign:2:29,hex:13:29"),
        ("secret: AKIAMADEUPFORATEST", (1, 1, 0), "assign:0:26,access:8:26"),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, sha256(findings.encode()).hexdigest(), findings)
        for doc_id, (_, counts, findings) in enumerate(cases)
    ]
    assert_same_rows(list_secrets(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_same_rows(
        scan_secrets(documents(spark, rows)), [(doc_id, []) for doc_id, _ in rows]
    )
