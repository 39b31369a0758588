"""Token counts of whole texts by a whole-token shortcut.

Many pre-tokens are a single token. Which vocabulary strings encode alone as
that one token is proved once, by merging every one of them; a pre-token found
among these counts as one without any merging, and only the rest is merged.
"""

from __future__ import annotations

import re

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.llm.bpe_model import WHITE, BpeModel, Memo, byte_alphabet, tokenizer_path
from doorscope.llm.common import read_documents

BYTE_FILE = "byte_bpe_50k.json"
LIMIT = 512
#: Pre-tokens that each Python worker remembers, whole tokens included.
MEMO = 600_000

def _grammar(letters: str, numbers: str) -> str:
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{WHITE}{letters}{numbers}]+"
        rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
    )


def _spelled_out(kind: str) -> str:
    """The characters of a Unicode category that have at most 16 bits, as ranges."""
    return "".join(f"{run[0]}-{run[-1]}" for run in regex.findall(rf"\p{{{kind}}}+", "".join(map(chr, range(1 << 16)))))


PRE_TOKENS = regex.compile(_grammar(r"\p{L}", r"\p{N}"))
#: The same for texts without longer characters; ``re`` takes half the time but knows no categories.
SHORT_PRE_TOKENS = re.compile(_grammar(_spelled_out("L"), _spelled_out("N")))
LONG_CHARACTER = re.compile("[\U00010000-\U0010ffff]")


def pre_tokens(text: str) -> list[str]:
    """The pieces of a text that are merged on their own."""
    short = text.isascii() or not LONG_CHARACTER.search(text)
    return (SHORT_PRE_TOKENS if short else PRE_TOKENS).findall(text)


def whole_tokens(model: BpeModel) -> frozenset[str]:
    """The texts that are one vocabulary string and that merging turns into that one token."""
    to_byte = {c: b for b, c in enumerate(byte_alphabet())}
    found = set()
    for token, i in model.ids.items():
        data = bytes(to_byte[c] for c in token)
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:  # part of a character, never a pre-token
            continue
        if model.encode_word(text) == [i]:
            found.add(text)
    return frozenset(found)


class TokenCounter:
    def __init__(self, path: str) -> None:
        model = BpeModel(path)
        self.__setstate__({"model": model, "whole": whole_tokens(model)})

    def __getstate__(self) -> dict:
        return {"model": self.model, "whole": self.whole}

    def __setstate__(self, state: dict) -> None:
        self.model, self.whole = state["model"], state["whole"]
        self.special = re.compile("|".join(map(re.escape, self.model.special)) or "(?!)")
        self.counts = Memo(self._merged, MEMO, dict.fromkeys(self.whole, 1))

    def _merged(self, word: str) -> int:
        return len(self.model.encode_word(word))

    def count(self, text: str | None) -> int:
        """Tokens of a text; each special token's string in it is one."""
        parts = self.special.split(text or "")
        return len(parts) - 1 + sum(
            [sum(map(self.counts.__getitem__, pre_tokens(part))) for part in parts]
        )


def count_tokens(docs: DataFrame, path: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row; null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(path))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = shared.value
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce(docs["text"], F.lit(""))).cast("long").alias("n_bytes"),
        count(docs["text"]).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_path(BYTE_FILE))
