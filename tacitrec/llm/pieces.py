"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession

from tacitrec.llm.texts import iter_text_chunks

# The standard byte-level BPE split pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The Unicode version that tiktoken uses to classify letters and numbers.
UNICODE_VERSION = "16.0"

_NONCHARACTER = "\uffff"
_CHUNK_BYTES = 1 << 15


@dataclass(frozen=True)
class PreTokenizer:
    """A split pattern pinned to one Unicode version, so that token ids stay stable across ``regex`` upgrades.

    Attributes:
        unassigned: a character class matching the code points that are unassigned in the pinned version.
    """

    pattern: str
    unassigned: str

    @classmethod
    def of(
        cls, spark: SparkSession, pattern: str, unicode_version: str
    ) -> PreTokenizer:
        """Create a pre-tokenizer for ``unicode_version`` using the ICU tables bundled with Spark."""
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")
        unassigned = getattr(spark._jvm, "com.ibm.icu.text.UnicodeSet")(
            f"[:age={unicode_version}:]"
        ).complement()
        return cls(
            pattern, unassigned.toPattern(True).encode().decode("unicode_escape")
        )

    def split(self, texts: pa.Array) -> pa.Array:
        """Return the list of pre-tokens in each text. Texts must not be null."""
        pattern = regex.compile(self.pattern)

        def split_text(text: str, masked_text: str) -> list[str]:
            if masked_text == text:
                return pattern.findall(text, concurrent=False)
            return [
                text[match.start() : match.end()]
                for match in pattern.finditer(masked_text)
            ]

        masked_texts = pc.replace_substring_regex(texts, self.unassigned, _NONCHARACTER)
        chunks = iter_text_chunks(texts, _CHUNK_BYTES)
        batches = (
            list(
                map(
                    split_text,
                    texts[chunk].to_pylist(),
                    masked_texts[chunk].to_pylist(),
                )
            )
            for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.array(batch, pa.list_(pa.string())) for batch in batches]
        )
