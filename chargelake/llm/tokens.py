"""Token counts with a digest cache, and token ids of texts.

Counting tokens is the costly step, so counts are stored: a table keeps the
number of tokens per digest of a text and version of a tokenizer. Texts are
joined to it by digest, only distinct texts without a stored count are encoded,
and their counts are appended for the next run.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import Memo, runs, texts_of

CACHE_SCHEMA = "digest string, tokenizer string, n_bytes long, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file: another file never meets stored counts."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


@cache
def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Function from texts to numbers of tokens, loaded once per process.

    Files ending in ``.json`` are read by tokenizers, others by sentencepiece.
    No tokens are added and nothing is cut.
    """
    if path.endswith(".json"):
        encode = plain_tokenizer(path)
        return lambda texts: [len(e.ids) for e in encode.encode_batch(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]


def plain_tokenizer(path: str):
    """The tokenizer of a ``.json`` file without truncation or padding."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def stored_counts(docs: DataFrame, cache_path: str, version: str) -> DataFrame:
    """The cache's rows of one tokenizer version, one per digest; empty before the first run."""
    spark = docs.sparkSession
    try:
        cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA).drop("tokenizer")
    return cached.where(F.col("tokenizer") == version).drop("tokenizer").dropDuplicates(["digest", "n_bytes"])


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text.

    Null counts as an empty text. Repeated rows each get their count. Counts
    missing in the Parquet table at ``cache_path`` are appended to it first, so
    the folder must be one that every executor sees.
    """
    version = tokenizer_version(tokenizer_path)
    rows = texts_of(docs, id_col, text_col).select(
        "id", "text", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")
    )

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(tokenizer_path)
        for frame in frames:
            texts = frame["text"].tolist()
            counts = [n for lo, hi in runs(texts) for n in count(texts[lo:hi])]
            yield frame[["digest"]].assign(tokenizer=version, n_bytes=frame["n_bytes"], n_tokens=counts)

    known = stored_counts(docs, cache_path, version)
    # Copies are dropped first, so that each task sends a text once, however many rows have it.
    distinct = rows.select("digest", "n_bytes", "text").dropDuplicates(["digest", "n_bytes"])
    missing = distinct.join(known, ["digest", "n_bytes"], "left_anti")
    missing.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    # Joining on the size too makes Spark shuffle both sides, and so split a text of very many copies.
    counts = stored_counts(docs, cache_path, version).groupBy("digest").agg(F.max("n_bytes").alias("n_bytes"), F.max("n_tokens").alias("n_tokens"))
    joined = rows.select("id", "digest", "n_bytes").join(counts, ["digest", "n_bytes"])
    return joined.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


#: How the tokenizers that ``WordEncoder`` knows split lower-case text into parts.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for lower-case text of ASCII and Latin letters, which also needs no other normalising.
LATIN_PARTS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-\u017f]+|[0-9²³¹¼-¾]|[^\t-\r\x20a-zªµºß-öø-\u017f0-9²³¹¼-¾]+"
)
#: Characters beyond these, and U+0130, which becomes two in lower case.
NOT_LATIN = re.compile("[^\t-\r\x20-\x7e\xa1-\u012f\u0131-\u017f]")


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space between words.

    With such a tokenizer a text's ids are those of its parts in turn: letters,
    digits and signs in Latin texts, else whole words. Each process keeps the
    ids of the parts met lately, up to twice ``size``.
    """

    words = staticmethod(re.compile(r"[^ \t\n\v\f\r]+").findall)

    def __init__(self, path: str, size: int = 400_000):
        from tokenizers import pre_tokenizers

        self.tokenizer = plain_tokenizer(path)
        self.part_ids = self.tokenizer.model.tokenize
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        splits = json.loads(self.tokenizer.to_str())["pre_tokenizer"].get("pretokenizers", [{}])
        self.splits_latin = splits[0].get("pattern") == {"Regex": PARTS}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = Memo(lambda code: as_bytes.pre_tokenize_str(chr(code))[0][0], 1000)
        self.parts = Memo(self.ids_of_part, size)
        self.others = Memo(self.ids_of_word, size // 4)

    def is_latin(self, text: str) -> bool:
        """Whether a text can be split by ``LATIN_PARTS``."""
        return self.splits_latin and not NOT_LATIN.search(text) and not any(token in text for token in self.special)

    def ids_of_part(self, part: str) -> bytes:
        if not part.isascii():
            part = part.translate(self.letters)
        return b"".join([token.id.to_bytes(4, "little") for token in self.part_ids(part)])

    def ids_of_word(self, word: str) -> bytes:
        if self.is_latin(word):
            return self.ids_of_latin(word)
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def ids_of_latin(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, LATIN_PARTS.findall(text.lower())))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit bytes."""
        return [
            self.ids_of_latin(text) if self.is_latin(text) else b"".join(map(self.others.__getitem__, self.words(text)))
            for text in texts
        ]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one per process."""
    return WordEncoder(path)
