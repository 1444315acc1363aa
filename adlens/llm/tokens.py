"""Tokenize documents into chunks of token IDs using a pretrained tokenizer."""

from collections import Counter
from collections.abc import Callable, Iterator
from os import PathLike
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Storage format of a chunk's `ids`: contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Maps texts to serialized token IDs, without special tokens, truncation or padding.
Encoder = Callable[[pa.Array], pa.Array | pa.ChunkedArray]

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LETTERS_THEN_PUNCTUATION = (
    f"(?s)^(?P<run>[{_LATIN_LETTERS}]+)(?P<rest>[[:punct:]].*|)$"
)

# Target sub-batch size. Encoding uses several times as much memory as the input texts.
_BYTES_PER_STEP = 32 << 20

# Maximum number of words and texts encoded at a time within a sub-batch.
_WORDS_PER_SLICE, _TEXTS_PER_SLICE = 8192, 128


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    *,
    end_id: int,
    max_length: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`), append `end_id`, and split into chunks of `max_length`.

    Returns `doc_id`, `repeat`, `doc_tokens`, and each chunk's `start`, `length` and `ids` (see
    `ID_TYPE`). Only a document's last chunk can be shorter. `tokenizer_file` is a JSON file for the
    `tokenizers` library, which is read on the driver and sent to the executors. `word_by_word` is
    several times faster, but the tokenizer must meet the requirements of `word_encoder`.

    A null or empty text produces one chunk containing only `end_id`. Texts are never truncated.
    Each row is a separate document, even if its ID is null or duplicated; `repeat` is the number of
    identical rows seen earlier in the same task. Other columns are ignored, and empty input
    produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = (word_encoder if word_by_word else text_encoder)(
            Tokenizer.from_str(tokenizer_json)
        )
        # Unlike row numbers, these counts are deterministic if a task retry reorders the input.
        seen_counts = Counter()
        for batch in _split_batches(batches):
            chunks = []
            # A data mix places repeated documents next to each other, so encode each text once.
            dict_array = batch["text"].dictionary_encode()
            encoded_docs = encode(dict_array.dictionary)
            doc_keys = zip(
                batch["identity"].to_pylist(), dict_array.indices.to_pylist()
            )
            for row_idx, (doc_hash, text_idx) in enumerate(doc_keys):
                ids = np.frombuffer(
                    encoded_docs[text_idx].as_py() + _serialize_ids([end_id]), ID_TYPE
                )
                for start in range(0, len(ids), max_length):
                    chunk = ids[start : start + max_length]
                    chunks.append(
                        (
                            row_idx,
                            seen_counts[doc_hash],
                            len(ids),
                            start,
                            len(chunk),
                            chunk.tobytes(),
                        )
                    )
                seen_counts[doc_hash] += 1
            row_indices, *columns = map(pa.array, zip(*chunks))
            names = ["doc_id", "repeat", "doc_tokens", "start", "length", "ids"]
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), *columns], names=names
            )

    texts = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("identity"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, repeat long, doc_tokens long, start long, length long, ids binary",
    )


def text_encoder(tokenizer: Tokenizer) -> Encoder:
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
        )
        return pa.array(
            [_serialize_ids(encoding.ids) for encoding in encodings], pa.binary()
        )

    return encode


def word_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return an encoder equivalent to `text_encoder` that tokenizes each distinct word only once.

    The tokenizer must drop whitespace, split runs of letters from punctuation, and normalize Latin
    letters independently of each other. A run of letters can then skip normalization and
    pre-tokenization and be passed directly to the tokenizer's model.
    """

    def normalize_letter(letter: str) -> str:
        normalized = tokenizer.normalizer.normalize_str(letter)
        ((pre_token, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return pre_token

    translation_table = {
        ord(letter): normalize_letter(letter) for letter in _LATIN_LETTERS
    }
    tokenize_run = tokenizer.model.tokenize
    encode_texts = text_encoder(tokenizer)

    def encode_runs(runs: pa.Array) -> pa.Array:
        normalized_runs = (
            run.translate(translation_table)
            for run in runs.to_numpy(zero_copy_only=False)
        )
        ids = [
            _serialize_ids([token.id for token in tokenize_run(run)])
            for run in normalized_runs
        ]
        return pa.array(ids, pa.binary())

    def encode_words(words: pa.Array) -> pa.Array:
        runs, suffixes = pc.extract_regex(words, _LETTERS_THEN_PUNCTUATION).flatten()
        return pc.binary_join_element_wise(
            _encode_distinct_values(encode_runs, runs.fill_null("")),
            _encode_distinct_values(encode_texts, pc.coalesce(suffixes, words)),
            b"",
        )

    def encode(texts: pa.Array) -> pa.ChunkedArray:
        word_indices, words = _dictionary_encode_words(texts)
        ids = encode_words(words)

        def concat_word_ids(indices: pa.ListArray) -> pa.Array:
            offsets = pc.subtract(indices.offsets, indices.offsets[0])
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, ids.take(indices.flatten())), b""
            )

        return _encode_in_slices(concat_word_ids, word_indices, _TEXTS_PER_SLICE)

    return encode


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Return each text as a list of dictionary indices, and the dictionary of distinct words."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    return (
        pa.ListArray.from_arrays(words.offsets, dict_array.indices),
        dict_array.dictionary,
    )


def _encode_distinct_values(encode: Encoder, texts: pa.Array) -> pa.Array:
    dict_array = texts.dictionary_encode()
    ids = _encode_in_slices(encode, dict_array.dictionary, _WORDS_PER_SLICE)
    return ids.combine_chunks().take(dict_array.indices)


def _encode_in_slices(encode: Encoder, values: pa.Array, size: int) -> pa.ChunkedArray:
    slices = (values.slice(offset, size) for offset in range(0, len(values), size))
    return pa.chunked_array(map(encode, slices), pa.binary())


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, batch.num_rows * _BYTES_PER_STEP // max(1, batch.nbytes))
        yield from (
            batch.slice(offset, step) for offset in range(0, batch.num_rows, step)
        )


def _serialize_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
