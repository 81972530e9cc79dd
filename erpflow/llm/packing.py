"""Pack tokenised documents into training sequences without mixing documents.

A document of n tokens is cut along the binary digits of n: as many pieces of
the greatest length as fit, then one piece for each further power of two that n
holds. Every piece is a sequence of its own, so no sequence crosses documents
and none needs padding; a trainer takes its batches from pieces of equal
``length``.

The pieces of a document depend on nothing but that document, so the job is one
pass over the table without a shuffle, and a lost task repeats only its own rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from erpflow.llm.common import text_or_empty

MAX_LENGTH = 4096
ID_BYTES = 4

# Encoded words that a Python process remembers, about 50 MB, and the bytes of ids in a batch.
REMEMBERED_WORDS = 250_000
BATCH_BYTES = 4 << 20

# Between an ASCII letter and the punctuation behind it, but for apostrophes, which can belong to the word.
WORD_END = re.compile(rb"(?<=[a-z])(?=[!-&(-/:-@\[-`{-~])")

# Letters before this one have one composed form and one lower case.
LATIN_END = "\u0250"

# A text that only a suitable tokenizer encodes the same by words as whole.
SAMPLE = "It's a Test,  with \u00dcber-words (12)."


class WordIds(dict[bytes, bytes]):
    """The token ids of each word, as little-endian unsigned 32-bit numbers, encoded when first asked for."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._byte_letters = ByteLevel(add_prefix_space=False, use_regex=False)
        whole = self._tokenizer.encode(SAMPLE, add_special_tokens=False).ids
        if self.encode(SAMPLE) != b"".join(i.to_bytes(ID_BYTES, "little") for i in whole):
            raise ValueError(f"{tokenizer_path} does not encode texts word by word")

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode("utf-8")
        latin = text.lower()
        if latin.isalpha() and max(latin) < LATIN_END:
            # Nothing to normalize or split: the tokenizer's model alone is five times as fast.
            letters = self._byte_letters.pre_tokenize_str(latin)[0][0]
            found = [token.id for token in self._tokenizer.model.tokenize(letters)]
        else:
            found = self._tokenizer.encode(text, add_special_tokens=False).ids
        ids = self[word] = b"".join(i.to_bytes(ID_BYTES, "little") for i in found)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, word by word.

        Right for tokenizers that ignore white space and case and that never join characters
        across white space, or a letter with the punctuation behind it. Texts repeat
        their words so often that this takes a fraction of the time of encoding them whole.
        """
        content = text.encode("utf-8")
        # A special token is known by its exact characters, so texts that may hold one are left as they are.
        if b"<|" not in content:
            content = WORD_END.sub(b" ", content.lower())
        return b"".join(map(self.__getitem__, content.split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_path: str) -> WordIds:
    """The words that this Python process knows, kept from one task to the next."""
    return WordIds(tokenizer_path)


def piece_lengths(n_tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """The binary pieces of a document, longest first: 4096 as often as it fits, then the digits of the rest."""
    whole, rest = divmod(n_tokens, max_length)
    powers = (1 << k for k in range(rest.bit_length() - 1, -1, -1))
    return [max_length] * whole + [p for p in powers if rest & p]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 2,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """One row per piece: document id, ``start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers;
    ``start`` counts the document's ids before it and ``doc_tokens`` all of them,
    with the end id that closes each document. ``max_length`` is a power of two.
    The tokenizer must encode texts word by word, as :class:`WordIds` says; another one is refused.

    A NULL or empty text gives one piece that holds the end id. Rows with a
    repeated or NULL id are packed one by one. Other columns are not read, so
    their names cannot clash. An empty table gives no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two: {max_length}")
    schema = T.StructType(
        [
            T.StructField(id_column, docs.schema[id_column].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
        ]
    )
    end = end_id.to_bytes(ID_BYTES, "little")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out_schema = word_ids(tokenizer_path), to_arrow_schema(schema)
        rows: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(out_schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, out_schema, strict=True)], schema=out_schema
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                n_tokens, start = len(ids) // ID_BYTES, 0
                for length in piece_lengths(n_tokens, max_length):
                    stop = start + length
                    rows.append((doc_id, start, length, ids[start * ID_BYTES : stop * ID_BYTES], n_tokens))
                    start = stop
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield flush()
                    rows, held = [], 0
        yield flush()

    packed = docs.select(id_column, text_or_empty(text_column).alias("__text")).mapInArrow(pieces, schema)
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
