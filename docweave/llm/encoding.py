"""Encode texts with a public tokenizer and decode them again, reusing repeated chunks.

Texts are cut where a hash of the last eight bytes has given bits, so equal
passages are cut alike wherever they stand.  A chunk seen before in the task is
not encoded again.  A cut can fall inside a word; the joint between two chunks is
then encoded anew from the white space before the cut to the white space after
it, where the pieces agree with the encoding of the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.tables import corpus_table

CHUNK_BITS = 9  # a cut every 512 bytes on average
MAX_WORDS = 700_000
MAX_CHUNKS = 20_000
ROWS = 500  # encoded at a time
MIX = np.uint64(0x9E3779B97F4A7C15)


def cut_points(data: bytes, bits: int = CHUNK_BITS) -> list[int]:
    """Offsets after which the content asks for a cut."""
    if len(data) < 8:
        return []
    x = np.frombuffer(data, np.uint8).astype(np.uint64)
    for shift in (1, 2, 4):  # pack each run of eight bytes into one number
        x = x[:-shift] | (x[shift:] << np.uint64(8 * shift))
    return (np.flatnonzero((x * MIX) >> np.uint64(64 - bits) == 0) + 8).tolist()


class ChunkEncoder(dict):
    """Encodes texts with a tokenizer that drops white space and never joins tokens across it.

    The mapping itself holds the ids (packed 32-bit numbers) of every run without
    white space seen so far; ``chunks`` holds encoded chunks.  Both are begun anew
    when full, which bounds memory and never the input.
    """

    def __init__(self, tokenizer_file: str, bits: int = CHUNK_BITS):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bits = bits
        self.chunks: dict[bytes, tuple] = {}
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())])
        a, b, both = (self.ids(x) for x in ("ab", "cd", " ab \n cd "))
        if a + b != both or self.tokenizer.decode(both) != " ".join(map(self.tokenizer.id_to_token, both)):
            raise ValueError(f"{tokenizer_file}: its tokens depend on white space")
        # Where case is ignored, words that differ in it share one entry; the
        # names of special tokens are compared as written, so their texts stay.
        self.ignores_case = a == self.ids("AB")
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        found = self[word] = np.array(self.ids(word.decode()), np.int32).tobytes()
        return found

    def chunk(self, chunk: bytes) -> tuple[bytes, bytes | None, bytes]:
        """What stands before the first white space, the encoded middle (None without
        white space), and what follows the last white space."""
        words = chunk.split()
        head = words.pop(0) if words and not chunk[:1].isspace() else b""
        if head == chunk:
            return head, None, b""
        tail = words.pop() if words and not chunk[-1:].isspace() else b""
        return head, b"".join(map(self.__getitem__, words)), tail

    def encode(self, text: str | None) -> bytes:
        """Ids as packed 32-bit numbers; null is encoded as empty."""
        data = (text or "").encode()
        if self.ignores_case and not any(s in (low := data.lower()) for s in self.special):
            data = low
        parts, joint, start = [], b"", 0
        for cut in [*cut_points(data, self.bits), len(data)]:
            chunk = data[start:cut]
            found = self.chunks.get(chunk)
            if found is None:
                if len(self.chunks) >= MAX_CHUNKS:
                    self.chunks.clear()
                found = self.chunks[chunk] = self.chunk(chunk)
            head, middle, tail = found
            start = cut
            joint += head
            if middle is not None:
                if joint:
                    parts.append(self[joint])
                parts.append(middle)
                joint = tail
        if joint:
            parts.append(self[joint])
        return b"".join(parts)

    def encode_all(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Lists of ids and decoded texts."""
        found = [self.encode(t.as_py()) for t in texts]
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(i) // 4 for i in found])]), pa.int32())
        ids = pa.array(np.frombuffer(b"".join(found), np.int32))
        decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, self.tokens.take(ids)), " ")
        return pa.ListArray.from_arrays(offsets, ids), decoded


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with two more columns: ``ids`` (array of int) and ``decoded`` (string).

    Null and empty texts get no ids and an empty decoded text.  Existing columns
    named ``ids`` or ``decoded`` are replaced; all others are kept as they are.
    """
    docs = docs.drop("ids", "decoded")

    def encode(batches):
        encoder = ChunkEncoder(tokenizer_file)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                rows = whole.slice(start, ROWS)
                columns = encoder.encode_all(rows.column(rows.schema.get_field_index(text)))
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*rows.schema.names, "ids", "decoded"])

    schema = T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(encode, schema)


def encoding_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token number and digests of the ids and the decoded text of every document."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
