"""Token counts of whole texts under a published piece vocabulary (a ``.model`` file).

A text is cut wherever two neighbouring bytes stand side by side in no vocabulary string, since no
merge can reach over such a place. Parts that are known to encode as one token count one; only the
other distinct parts of a batch are merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from civiq.llm.tables import read_table

# Documents of more tokens than this do not fit into one training example.
TOKEN_LIMIT = 4096
# Texts are worked off together up to about this many bytes; a longer text stands alone.
SLICE_BYTES = 4 << 20
# The character that stands for a space in vocabulary strings.
SPACE = "▁"


@dataclass(frozen=True)
class PieceVocabulary:
    """What tasks need for counting.

    ``model`` is the vocabulary file without its rule that puts a space before each text, ``whole``
    the strings that encode alone as one token, and ``joined[a * 256 + b]`` tells whether a vocabulary
    string holds byte a directly before byte b.
    """

    model: bytes
    whole: pa.Array
    joined: np.ndarray


def read_vocabulary(path: str) -> PieceVocabulary:
    """Read a vocabulary and prove which of its strings encode alone as one token.

    Counting part by part is exact for merging vocabularies that take texts as they are and spell
    unknown characters in bytes; any other file is refused with a ``ValueError``.
    """
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules, training = model.normalizer_spec, model.trainer_spec
    if not (training.model_type == training.BPE and training.byte_fallback and rules.add_dummy_prefix
            and not rules.precompiled_charsmap and not rules.remove_extra_whitespaces):
        raise ValueError(f"{path} changes texts before merging them, so their parts cannot be counted one by one")
    rules.add_dummy_prefix = False
    changed = model.SerializeToString()
    kinds = (model.SentencePiece.NORMAL, model.SentencePiece.USER_DEFINED, model.SentencePiece.UNUSED)
    strings = [p.piece.replace(SPACE, " ") for p in model.pieces if p.type in kinds]
    joined = np.zeros(1 << 16, bool)
    for string in strings:
        data = np.frombuffer(string.encode(), np.uint8).astype(np.uint16)
        joined[data[:-1] << 8 | data[1:]] = True
    encoded = SentencePieceProcessor(model_proto=changed).encode(strings, num_threads=1)
    whole = [string for string, ids in zip(strings, encoded) if len(ids) == 1]
    return PieceVocabulary(changed, pa.array(whole, pa.large_string()), joined)


def count_slice(texts: pa.Array, vocabulary: PieceVocabulary, coder: SentencePieceProcessor) -> np.ndarray:
    """Number of tokens of each text; texts must not be null."""
    column = pc.replace_substring(texts.cast(pa.large_string()), SPACE, " ")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    column = pc.if_else(pc.equal(column, nothing), nothing, pc.binary_join_element_wise(space, column, nothing))
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if edges[0] == edges[-1]:
        return np.zeros(len(column), np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    cut = np.ones(len(data) + 1, bool)
    inside_character = (data[1:] & 0xC0) == 0x80
    cut[1:-1] = ~(vocabulary.joined[data[:-1].astype(np.uint16) << 8 | data[1:]] | inside_character)
    cut[edges] = True
    places = np.flatnonzero(cut)
    parts = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
    tokens = np.ones(len(parts.dictionary), np.int64)
    merged = pc.invert(pc.is_in(parts.dictionary, value_set=vocabulary.whole))
    rest = parts.dictionary.filter(merged).to_pylist()
    tokens[merged.to_numpy(zero_copy_only=False)] = [len(ids) for ids in coder.encode(rest, num_threads=1)]
    totals = np.concatenate([[0], np.cumsum(tokens[parts.indices.to_numpy()])])
    return np.diff(totals[np.searchsorted(places, edges)])


def count_tokens(docs: DataFrame, model: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``model`` is the path of a piece vocabulary. Counts are those of the whole text without begin or
    end marks; markers such as ``<s>`` inside a text are ordinary characters. Null and empty texts have
    no bytes and no tokens. Repeated rows and rows without an id each get their row, other columns play
    no part, and an empty table gives an empty result. Rows stay where they are read: nothing is
    shuffled, and no state outlives a slice of ``SLICE_BYTES``.
    """
    vocabulary = read_vocabulary(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = SentencePieceProcessor(model_proto=vocabulary.model)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            sizes = pc.binary_length(texts).cast(pa.int64())
            group = np.cumsum(sizes.to_numpy()) // SLICE_BYTES
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            counts = [count_slice(texts.slice(start, end - start), vocabulary, coder)
                      for start, end in zip(starts, [*starts[1:], len(texts)])]
            tokens = np.concatenate(counts) if counts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(tokens), pa.array(tokens > limit)],
                                             ["id", "n_bytes", "n_tokens", "over_limit"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")\
        .withColumnRenamed("id", id_col)


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens."""
    return count_tokens(read_table(spark, folder, "documents"), model or default_model())
