"""A byte-level BPE tokenizer file of the ``tokenizers`` library, split into its two steps for use inside tasks.

*Spelling* normalizes and pre-tokenizes a text into a stream of symbols: one per byte, a space after each word, and a
private character for each added token. *Merging* turns any stretch of that stream into ids. Since word ends are
ordinary symbols, the tokens spell exactly the stretch that they came from, even if it starts or ends inside a word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from railtide.llm.arrays import to_binary_array, release_memory, to_utf8_buffers

ID_BYTES = 4
MAX_BATCH_BYTES = 3 << 20
CACHED_PIECES = 340_000

_MAX_CACHED_BYTES = 32
_WORD_END = " "
_FIRST_PRIVATE_SYMBOL = 0xF0000

# The byte-level alphabet: printable Latin-1 bytes stand for themselves, and the others follow from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# The normalizers and pre-tokenizers that are known to treat each word alike wherever it stands.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_PIPELINE = [_BYTE_LEVEL | {"use_regex": True}]
_LOWERCASE_WORD_PIPELINE = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file where the job is submitted, and broadcast what ``Codec`` is made from.

    Its truncation, padding and post-processing are not used. Anything but plain byte-level BPE is a ValueError.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added = config["added_tokens"]
    steps = _steps(config["normalizer"], "normalizers") + _steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    if (
        model["type"] != "BPE"
        or not steps
        or steps[-1]["type"] != "ByteLevel"
        or not model["vocab"].keys() >= set(_BYTE_SYMBOLS)
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    symbols = {
        token["content"]: chr(_FIRST_PRIVATE_SYMBOL + number)
        for number, token in enumerate(added)
    }
    stream_model = _to_stream_model(
        model, {symbols[token["content"]]: token["id"] for token in added}
    )
    by_word = steps in (_BYTE_LEVEL_PIPELINE, _LOWERCASE_WORD_PIPELINE) and not any(
        re.search(r"[\s.,]|^\w+$", text) for text in symbols
    )
    return spark.sparkContext.broadcast(
        {
            "definition": json.dumps(
                config | {"model": stream_model, "added_tokens": []}
            ),
            "added_symbols": symbols,
            "by_word": by_word,
            "folds": steps == _LOWERCASE_WORD_PIPELINE,
        }
    )


def codec_udf(
    spark: SparkSession, tokenizer: Broadcast, returns: str
) -> Callable[[Callable], Callable[..., Column]]:
    """Make a column function of ``step(codec, batch)``, which yields arrays."""

    def decorate(
        step: Callable[[Codec, pa.Array], Iterator[pa.Array]],
    ) -> Callable[..., Column]:
        # A worker keeps a broadcast value for as long as its tasks use it, so they share one codec and its memory.
        held = spark.sparkContext.broadcast([])

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                if not held.value:
                    held.value.append(Codec(**tokenizer.value))
                yield from step(held.value[0], batch)
                release_memory()

        run.__name__ = step.__name__
        return arrow_udf(run, returns)

    return decorate


class Codec:
    """Spells and merges. The ``_all`` methods take Arrow arrays, and give ids as little-endian 32-bit numbers."""

    def __init__(
        self, definition: str, added_symbols: dict[str, str], by_word: bool, folds: bool
    ) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        self._symbols = added_symbols
        self._by_word = by_word
        self._folds = folds
        longest_first = map(re.escape, sorted(added_symbols, key=len, reverse=True))
        self._added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.word_end = self._model.token_to_id(_WORD_END)
        self._text_cuts = _between_words if by_word else _nowhere
        self._spelled = {}
        self._merged = {}
        self._encoded = {}

    def spell(self, text: str) -> str:
        """The symbol stream of a text."""
        if self._by_word and _PLAIN_WORD.fullmatch(text):
            word = text.lstrip().lower() if self._folds else text
            return word.encode().decode("latin-1").translate(_BYTE_SYMBOLS) + _WORD_END
        return "".join(
            self._symbols.get(part) or self._spell_words(part)
            for part in self._added.split(text)
            if part
        )

    def merge(self, stream: str) -> list[int]:
        """The ids of a stretch of symbols. A word end that is not part of a token has the id ``word_end``."""
        return [token.id for token in self._model.tokenize(stream)]

    def unmerge(self, ids: list[int]) -> str:
        """The stretch of symbols that ``merge`` turned into these ids."""
        return "".join(map(self._model.id_to_token, ids))

    def encode(self, text: str) -> list[int]:
        """The ids that the tokenizer file gives a text."""
        return [
            number
            for token in self._model.tokenize(self.spell(text))
            if (number := token.id) != self.word_end
        ]

    def spell_all(self, texts: pa.Array) -> pa.LargeBinaryArray:
        return _convert_by_segment(
            texts,
            self._text_cuts,
            lambda text: self.spell(text).encode(),
            self._spelled,
        )

    def merge_all(self, streams: pa.Array) -> pa.LargeBinaryArray:
        return _convert_by_segment(
            streams,
            _after_word_ends,
            lambda stream: _pack_ids(self.merge(stream)),
            self._merged,
        )

    def encode_all(self, texts: pa.Array) -> pa.LargeBinaryArray:
        return _convert_by_segment(
            texts,
            self._text_cuts,
            lambda text: _pack_ids(self.encode(text)),
            self._encoded,
        )

    def _spell_words(self, text: str) -> str:
        normal = self._normalizer.normalize_str(text) if self._normalizer else text
        return "".join(
            word + _WORD_END for word, _ in self._splitter.pre_tokenize_str(normal)
        )


def _convert_by_segment(
    texts: pa.Array,
    cuts: Callable[[np.ndarray], np.ndarray],
    convert: Callable[[str], bytes],
    known: dict[bytes, bytes],
) -> pa.LargeBinaryArray:
    """Convert texts piece by piece. They mostly repeat the same few words, so each distinct piece is done only once."""
    data, borders = to_utf8_buffers(texts)
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[borders] = is_edge[cuts(data)] = True
    edges = np.flatnonzero(is_edge)
    pieces = to_binary_array(data, edges).dictionary_encode()

    def learn(piece: bytes) -> bytes:
        result = convert(piece.decode(errors="replace"))
        if len(known) < CACHED_PIECES and len(piece) <= _MAX_CACHED_BYTES:
            known[piece] = result
        return result

    results = [
        known.get(piece) or learn(piece)
        for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
    ]
    output, offsets = to_utf8_buffers(
        pa.array(results, pa.large_binary()).take(pieces.indices)
    )
    return to_binary_array(output, offsets[np.searchsorted(edges, borders)])


def _between_words(data: np.ndarray) -> np.ndarray:
    """Cuts that no token spans: before a blank after a visible character, after a lone line break, before a stop."""
    blanks = np.flatnonzero((data[3:-1] == ord(" ")) | (data[3:-1] == ord("\n"))) + 3
    stops = np.flatnonzero((data[2:] == ord(".")) | (data[2:] == ord(","))) + 2

    def holds(places: np.ndarray, low: int, high: int) -> np.ndarray:
        found = data[places]
        return (low <= found) & (found <= high)

    # In UTF-8, all white space beyond ASCII starts with C2, E1, E2 or E3, and C3 9F to C3 B6 are small letters.
    visible = holds(blanks - 1, 0x21, 0x7E) | holds(blanks - 2, 0xC3, 0xDF)
    blanks = blanks[
        visible | holds(blanks - 3, 0xE0, 0xE0) | holds(blanks - 3, 0xE4, 0xEF)
    ]
    line_starts = (
        blanks[(data[blanks] == ord("\n")) & holds(blanks + 1, 0x21, 0x7E)] + 1
    )
    ends_word = holds(stops - 1, ord("a"), ord("z")) | (
        holds(stops - 2, 0xC3, 0xC3) & holds(stops - 1, 0x9F, 0xB6)
    )
    return np.concatenate([blanks, line_starts, stops[ends_word]])


def _after_word_ends(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data == ord(_WORD_END)) + 1


def _nowhere(data: np.ndarray) -> np.ndarray:
    return np.empty(0, np.int64)


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _steps(step: dict | None, members: str) -> list[dict]:
    return step.get(members, [step]) if step else []


def _to_stream_model(model: dict, added: dict[str, int]) -> dict:
    """The same model over symbol streams. A word-end suffix becomes the first merges of all."""
    suffix = model.get("end_of_word_suffix")

    def respelled(token: str) -> str:
        return (
            token.removesuffix(suffix) + _WORD_END
            if suffix and token.endswith(suffix)
            else token
        )

    vocab = {
        respelled(token): number for token, number in model["vocab"].items()
    } | added
    vocab[_WORD_END] = max(vocab.values()) + 1
    word_ends = [[symbol, _WORD_END] for symbol in _BYTE_SYMBOLS if suffix]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = word_ends + [[left, respelled(right)] for left, right in pairs]
    return model | {"vocab": vocab, "merges": merges, "end_of_word_suffix": None}
