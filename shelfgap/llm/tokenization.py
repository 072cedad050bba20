"""A serializable wrapper that gives pretrained tokenizers a common interface on executors."""

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from shelfgap.llm.word_ids import WordTokenCache, flatten_ids
from shelfgap.llm.words import CASE_SENSITIVE_TABLE, Words

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD_PATTERN = re.compile(f"[{_LATIN_LETTERS}]+")
_WORD_SEPARATOR_PATTERN = re.compile(r"(?<=\w) (?=\w)")
# Sample text used to detect where a tokenizer's input can safely be split.
_PROBE_TEXT = "One of the 2 naïve cats isn't  in New York,\tsaid Zoë 42 times.\n\n 東京 and so on "
# Characters that common normalizers modify, and the SentencePiece whitespace marker.
_NORMALIZATION_SENSITIVE_CHARS = (
    "  e\N{COMBINING ACUTE ACCENT}\N{LATIN SMALL LIGATURE FI}\N{NO-BREAK SPACE}\x01"
)
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class Tokenizer:
    """A tokenizer loaded from a Hugging Face ``.json`` file or a SentencePiece ``.model`` file.

    Encoding adds no special tokens and does not truncate or pad. Special tokens in the input get
    the library's default handling. The file is read eagerly, so only the driver needs access to it.
    """

    def __init__(self, path: str):
        if not path.endswith((".json", ".model")):
            raise ValueError(f"{path} is neither a .json nor a .model file.")
        self._content = Path(path).read_bytes()
        self._is_json = path.endswith(".json")

    def __getstate__(self) -> dict:
        return {"_content": self._content, "_is_json": self._is_json}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token IDs of each text."""
        encoded = self._encode(texts)
        return [encoding.ids for encoding in encoded] if self._is_json else encoded

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return [len(encoding) for encoding in self._encode(texts)]

    def split(self, text: str, chunk_chars: int) -> Iterator[str]:
        """Split a text into chunks whose concatenated token IDs match those of the full text.

        Each chunk ends at the first single space between two words after ``chunk_chars``
        characters. The text is not split if it has no such space, or if the tokenizer's tokens
        can span one.
        """
        return (
            iter([text])
            if self._skip is None
            else _split_text(text, chunk_chars, self._skip)
        )

    def signed_parts(self, text: str, chunk_chars: int) -> Iterator[tuple[str, int]]:
        """Yield ``(chunk, sign)`` pairs whose signed ``lengths`` sum to the text's token count.

        Long chunks from ``split`` are split again between two characters that are never adjacent
        in a token. The next chunk overlaps by one character so that it is not encoded as the start
        of a text, and that character is yielded with sign -1 to cancel the overlap. This extra
        splitting requires a SentencePiece model that does not normalize its input.
        """
        for chunk in self.split(text, chunk_chars):
            start, end = 0, chunk_chars
            while end <= len(chunk) - chunk_chars and self._reads_as_written:
                if (
                    chunk[end - 1 : end + 1].replace(" ", _SPACE_MARK)
                    in self._joined_pairs
                ):
                    end += 1
                else:
                    yield from ((chunk[start:end], 1), (chunk[end - 1], -1))
                    start, end = end - 1, end + chunk_chars
            yield chunk[start:], 1

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of the texts as values and offsets. Null texts have no tokens.

        If the tokenizer discards whitespace, a word's token IDs do not depend on its context. Each
        distinct word is then encoded only once, which is several times faster.
        """
        if not self._ignores_space:
            return flatten_ids(self.encode(texts.fill_null("").to_pylist()))
        words = Words.split(texts, CASE_SENSITIVE_TABLE)
        if self._sets_marks_apart:
            words = words.with_marks_apart()
        ids, offsets = self._remembered.look_up(words)
        return ids, offsets[words.offsets]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words, passing Latin-only ones directly to the model at a fifth of the cost."""
        plain_flags = [
            self._spelling and _PLAIN_WORD_PATTERN.fullmatch(word) for word in words
        ]
        fallback_ids = iter(
            self.encode(
                [word for word, is_plain in zip(words, plain_flags) if not is_plain]
            )
        )
        return [
            self._by_model(word, self._spelling) if is_plain else next(fallback_ids)
            for word, is_plain in zip(words, plain_flags)
        ]

    def _by_model(self, word: str, char_map: dict[int, str]) -> list[int]:
        return [
            token.id for token in self._engine.model.tokenize(word.translate(char_map))
        ]

    def _encode(self, texts: list[str]) -> list:
        if self._is_json:
            return self._engine.encode_batch_fast(texts, add_special_tokens=False)
        return self._engine.encode(texts, num_threads=1) if texts else []

    @cached_property
    def _engine(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if not self._is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        engine = tokenizers.Tokenizer.from_buffer(self._content)
        engine.no_truncation()
        engine.no_padding()
        return engine

    @cached_property
    def _remembered(self) -> WordTokenCache:
        return WordTokenCache(self._encode_words)

    @cached_property
    def _skip(self) -> int | None:
        """Spaces to drop at a split: 1 if the tokenizer prepends one, None if splitting is unsafe."""
        return next(
            (
                n
                for n in (0, 1)
                if self._is_unchanged(list(_split_text(_PROBE_TEXT, 1, n)))
            ),
            None,
        )

    @cached_property
    def _reads_as_written(self) -> bool:
        probe = _NORMALIZATION_SENSITIVE_CHARS + _PROBE_TEXT
        escaped = probe.replace(" ", _SPACE_MARK)
        expected_forms = escaped, _SPACE_MARK + escaped
        return not self._is_json and self._engine.normalize(probe) in expected_forms

    @cached_property
    def _joined_pairs(self) -> set[str]:
        pieces = map(self._engine.id_to_piece, range(len(self._engine)))
        return {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}

    @cached_property
    def _ignores_space(self) -> bool:
        return self._is_unchanged(_PROBE_TEXT.split())

    @cached_property
    def _sets_marks_apart(self) -> bool:
        return self._is_unchanged(re.split(r"\s+|(?<=[a-z])(?=[,.]\s)", _PROBE_TEXT))

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map of Latin letters to their normalized, pre-tokenized forms.

        Empty unless translating words letter by letter reproduces the full tokenizer's output.
        """
        engine, char_map = self._engine, {}
        if (
            not self._is_json
            or engine.normalizer is None
            or engine.pre_tokenizer is None
        ):
            return {}
        for letter in _LATIN_LETTERS:
            parts = engine.pre_tokenizer.pre_tokenize_str(
                engine.normalizer.normalize_str(letter)
            )
            char_map[ord(letter)] = "".join(part for part, _ in parts)
        added_tokens = (
            token.content for token in engine.get_added_tokens_decoder().values()
        )
        probe_words = _PLAIN_WORD_PATTERN.findall(
            " ".join([_PROBE_TEXT, _LATIN_LETTERS, *added_tokens])
        )
        fast_path_ids = [self._by_model(word, char_map) for word in probe_words]
        return char_map if fast_path_ids == self.encode(probe_words) else {}

    def _is_unchanged(self, probe_chunks: list[str]) -> bool:
        return list(chain(*self.encode(probe_chunks))) == self.encode([_PROBE_TEXT])[0]


def _split_text(text: str, chunk_chars: int, skip_chars: int) -> Iterator[str]:
    start = 0
    while separator := _WORD_SEPARATOR_PATTERN.search(text, start + chunk_chars):
        yield text[start : separator.start()]
        start = separator.start() + skip_chars
    yield text[start:]
