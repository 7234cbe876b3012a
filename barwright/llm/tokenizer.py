"""Tokenize full texts on Spark executors with the Hugging Face `tokenizers` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barwright.llm.arrays import Ragged
from barwright.llm.plumbing import WorkerLocal
from barwright.llm.word_cache import WordCache

# Pre-tokenizer regex for vocabularies that drop whitespace and use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The character that represents a space in a byte-level vocabulary.
_SPACE_MARK = "Ġ"
_WORDS_PER_CALL = 200


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer loaded from a file on the driver and distributed to every worker.

    No special tokens are added, and special-token strings in the input are encoded as plain text.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.size = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        self.dtype = dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self._encoder = WorkerLocal(spark, lambda: TextEncoder(tokenizer_json, dtype))

    def check_id(self, token_id: int) -> None:
        if not 0 <= token_id <= np.iinfo(self.dtype).max:
            raise ValueError(
                f"{token_id} is no id of {self.dtype.itemsize} unsigned bytes"
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text to token IDs on a worker. Null text produces no tokens."""
        return self._encoder.get().encode(texts)


class TextEncoder:
    """Encodes text using a word-level cache if the tokenizer supports it, otherwise directly."""

    def __init__(self, tokenizer_json: str, dtype):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._dtype = dtype
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

        config = json.loads(tokenizer_json)
        self._cache = (
            WordCache(self._encode_words, dtype)
            if _splits_on_word_boundaries(config)
            else None
        )
        self._end_mark = config["model"].get("end_of_word_suffix")
        self._marked = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if (
                token.endswith(self._end_mark)
                if self._end_mark
                else token[:1] == _SPACE_MARK
            )
        ]

    def encode(self, texts: pa.Array) -> Ragged:
        if self._cache:
            return self._cache.encode(texts)
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_each(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return Ragged.of_lists([encoding.ids for encoding in encodings], self._dtype)

    def _encode_words(self, words: pa.Array) -> Ragged:
        is_plain = pc.match_substring_regex(words, r"^ \pL+$")
        ids = self._encode_plain(words.filter(is_plain).to_pylist())
        ids = ids.followed_by(
            self._encode_each(words.filter(pc.invert(is_plain)).to_pylist())
        )
        plain_first_order = np.argsort(
            ~is_plain.to_numpy(zero_copy_only=False), kind="stable"
        )
        return ids.take(np.argsort(plain_first_order))

    def _encode_plain(self, words: list[str]) -> Ragged:
        """Encode space-prefixed alphabetic words in batches, then split at word-boundary tokens."""
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids = self._encode_each(
            ["".join(words[i : i + _WORDS_PER_CALL]) for i in batch_starts]
        ).values
        boundaries = np.flatnonzero(np.isin(ids, self._marked))
        if len(boundaries) != len(words):
            return self._encode_each(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._end_mark
            else np.append(boundaries, len(ids))
        )
        return Ragged(ids, offsets)


def _splits_on_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is known never to merge across `find_word_starts` boundaries."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or model.get("dropout"):
        return False
    if not all(token["special"] for token in config["added_tokens"]):
        return False
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    last = (rest or [first])[-1]
    if last.get("type") != "ByteLevel" or last["add_prefix_space"]:
        return False
    normalizer = config["normalizer"] or {"normalizers": []}
    normalizer_steps = normalizer.get("normalizers", [normalizer])
    if not rest:
        return (
            last.get("use_regex", True)
            and not normalizer_steps
            and not model.get("end_of_word_suffix")
        )
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
    }
    return (
        first == {**word_splitter, "invert": True}
        and len(rest) == 1
        and all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            for step in normalizer_steps
        )
    )
