"""Tokenize texts into token ids using a public tokenizer file."""

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ridemill.llm.batches import Columns, map_texts, while_in_use
from ridemill.llm.corpus import document_id, text_or_empty

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
ID_BYTES = 4
# Bytes of text per encoding batch. Each distinct word is encoded once per batch.
_SLICE_BYTES = 4 * 2**20
# The pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# That regex always splits before a space followed by one of these bytes, as none starts whitespace.
_SPLIT_PATTERN = re.compile(rb" [!-~\xc3-\xe0\xe4-\xf4]|\Z")
_SPLITS_BEFORE_BYTE = np.array(
    [bool(_SPLIT_PATTERN.match(bytes([32, byte]))) for byte in range(256)]
)
# Byte-level BPE maps bytes that are not visible Latin-1 characters to code points from 256 up.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_ALPHABET = [
    256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n
    for n in range(256)
]


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _is_plain_byte_level(config: dict) -> bool:
    """Check that a tokenizer only splits on ``_PRETOKENIZE_PATTERN`` and applies byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not model.get("ignore_merges")
        and not any(" " in token["content"] for token in config["added_tokens"])
    )


def _extract_merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ids for use as merge ranks, or return None if the tokenizer is unsuitable.

    Always merging to the lowest id reproduces the tokenizer's output if the ids follow the merge
    order and every token encodes to itself.
    """
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level(config):
        return None
    vocab = config["model"]["vocab"]
    merged = list(map("".join, config["model"]["merges"]))
    tokens = [*map(chr, _ALPHABET), *merged]
    tokenize = tokenizer.model.tokenize
    in_order = all(vocab[earlier] < vocab[later] for earlier, later in pairwise(merged))
    if not in_order or any(
        token not in vocab or len(tokenize(token)) != 1 for token in tokens
    ):
        return None
    byte_decoder = {code_point: byte for byte, code_point in enumerate(_ALPHABET)}
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _split_at_offsets(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat_parts(parts: pa.Array, offsets: Sequence[int]) -> list[bytes]:
    groups = pa.LargeListArray.from_arrays(offsets, parts)
    return pc.binary_join(groups, pa.scalar(b"", parts.type)).to_pylist()


class _TiktokenEncoder:
    """Byte-level BPE encoder that uses tiktoken for speed and encodes each distinct word once."""

    def __init__(self, tokenizer: Tokenizer, ranks: dict[bytes, int]):
        self._tokenizer = tokenizer
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._ranked = tiktoken.Encoding(
            "ranked",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._widths = np.bincount(list(ranks.values()), list(map(len, ranks))).astype(
            np.int64
        )

    def __call__(self, texts: list[str]) -> list[bytes]:
        prefix_ids, suffixes = zip(*map(self._begin, texts))
        return list(map(add, prefix_ids, self._encode_words(suffixes)))

    def _merge(self, text: str) -> bytes:
        try:
            return self._ranked.encode_to_numpy(text, disallowed_special=()).tobytes()
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million whitespace characters.
            return _encode(self._tokenizer, text)

    def _begin(self, text: str) -> tuple[bytes, bytes]:
        """Return the token ids up to the first split point, and the remaining unencoded bytes.

        Texts containing added tokens are encoded in full by the original tokenizer.
        """
        if any(token in text for token in self._added):
            return _encode(self._tokenizer, text), b""
        data = text.encode()
        split_offset = _SPLIT_PATTERN.search(data).start()
        return self._merge(data[:split_offset].decode()), data[split_offset:]

    def _encode_words(self, suffixes: Sequence[bytes]) -> list[bytes]:
        """Encode texts that start at a split point, so their words can be encoded in any order."""
        data = np.frombuffer(b"".join(suffixes), np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        split_offsets = np.append(
            spaces[_SPLITS_BEFORE_BYTE[data[spaces + 1]]], len(data)
        )
        words = _split_at_offsets(split_offsets, data).dictionary_encode()
        (distinct_words,) = _concat_parts(words.dictionary, [0, len(words.dictionary)])
        ids = np.frombuffer(self._merge(distinct_words.decode()), "<u4")
        word_ends = np.cumsum(np.append(0, pc.binary_length(words.dictionary)))
        id_ends = np.searchsorted(np.cumsum(self._widths[ids]), word_ends, "right")
        text_ends = np.searchsorted(split_offsets, np.cumsum([0, *map(len, suffixes)]))
        return _concat_parts(
            _split_at_offsets(id_ends, ids).take(words.indices), text_ends
        )


@while_in_use
def _build_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if ranks := _extract_merge_ranks(tokenizer):
        return _TiktokenEncoder(tokenizer, ranks)
    return lambda texts: [_encode(tokenizer, text) for text in texts]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int,
    *passthrough_cols: str,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into pieces of ``max_tokens``.

    A text's first piece may be shorter. Output rows have the ``PIECE_SCHEMA`` columns plus the
    source row's ``passthrough_cols``. Ids are little-endian unsigned 32-bit integers. The tokenizer
    file is read on the driver and broadcast, so executors need no local copy.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_batch(texts: list[str], rows: pa.RecordBatch) -> Columns:
        encode = _build_encoder(definition.value)
        pieces = []
        for row_index, encoded in enumerate(encode(texts)):
            ids = encoded + eos_bytes
            num_tokens = len(ids) // ID_BYTES
            stops = range(
                num_tokens % max_tokens or max_tokens, num_tokens + 1, max_tokens
            )
            for piece_index, (start, stop) in enumerate(pairwise([0, *stops])):
                piece_ids = ids[start * ID_BYTES : stop * ID_BYTES]
                pieces.append((row_index, piece_index, start, stop - start, piece_ids))
        row_indices, *columns = zip(*pieces)
        passthrough = {
            name: rows[name].take(row_indices) for name in ("doc_id", *passthrough_cols)
        }
        return dict(zip(("piece", "start", "length", "ids"), columns), **passthrough)

    schema = ", ".join(
        [
            PIECE_SCHEMA,
            *(documents.select(name).schema.toDDL() for name in passthrough_cols),
        ]
    )
    texts = documents.select(document_id(), text_or_empty(), *passthrough_cols)
    return map_texts(texts, tokenize_batch, schema, _SLICE_BYTES)
