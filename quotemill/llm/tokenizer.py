"""Pretrained tokenizers, loaded from vocabulary files and serialized with Spark tasks."""

import base64
import hashlib
import json
import os
from collections.abc import Callable
from functools import cached_property
from importlib import metadata
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
LIBRARY_BY_EXTENSION = {
    ".json": "tokenizers",
    ".model": "sentencepiece",
    ".tiktoken": "tiktoken",
}
# Pre-tokenization regex for GPT-2-style byte-level vocabularies; rank files do not include one.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pre-tokenization regex for CLIP-style end-of-word vocabularies. Never matches whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_PER_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PER_WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


class Tokenizer:
    """Encodes text with a vocabulary file's library, without adding special tokens or truncating.

    ``name`` is a path on the submitting machine, relative to ``base_dir``, which defaults to the
    ``TOKENIZER_DIR`` environment variable. Executors do not need a copy of the file.
    """

    def __init__(self, name: str, base_dir: str | None = None):
        path = Path(base_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{path} does not end in one of {', '.join(LIBRARY_BY_EXTENSION)}"
            )
        self.library = LIBRARY_BY_EXTENSION[path.suffix]
        self._content = path.read_bytes()

    @property
    def version(self) -> str:
        """A digest of the vocabulary file and the library's name and version."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self._content).hexdigest()

    @cached_property
    def drops_white_space(self) -> bool:
        """Whether the config guarantees that whitespace-separated words encode independently."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self._content)
        normalizers = _get_stage_steps(config["normalizer"], "normalizers")
        pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            all(step in _PER_WORD_NORMALIZERS for step in normalizers)
            and any(step in _PER_WORD_PRE_TOKENIZERS for step in pre_tokenizers[:1])
            and all(content.split() == [content] for content in added_tokens)
        )

    @cached_property
    def encode(self) -> Callable[[list[str]], list[list[int]]]:
        """The function that encodes texts to token ids, loaded lazily on first use in a task."""
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda texts: model.encode(texts, num_threads=1)
        if self.library == "tiktoken":
            ranks = {token: rank for rank, token in enumerate(self.spellings())}
            model = tiktoken.Encoding(
                "ranks",
                pat_str=RANK_FILE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return lambda texts: [model.encode_ordinary(text) for text in texts]
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        return lambda texts: [
            encoded.ids
            for encoded in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def spellings(self) -> list[bytes]:
        """Return the vocabulary's tokens as bytes, indexed by token id."""
        if self.library == "tiktoken":
            lines = (line.split() for line in self._content.splitlines())
            token_by_rank = {
                int(rank): base64.b64decode(token) for token, rank in lines
            }
            return [token_by_rank[rank] for rank in range(len(token_by_rank))]
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return [
                model.id_to_piece(token_id).encode() for token_id in range(len(model))
            ]
        model = tokenizers.Tokenizer.from_buffer(self._content)
        return [
            model.id_to_token(token_id).encode()
            for token_id in range(model.get_vocab_size())
        ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
