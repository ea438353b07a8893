"""Byte-level BPE: texts to token ids and back, on whole texts.

A word's parts lie side by side in an array, next to the merge rank of each neighbouring pair. The
lowest rank is found by scanning, its boundary is deleted, and the two ranks beside it are looked up
again, until no pair can merge. All new words of a batch go through these steps together.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.tables import read_table

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts without ``BEYOND_LATIN`` characters, where plain ranges are twice as fast.
LATIN_WORDS = (r" ?[a-zA-ZªµºÀ-ÖØ-öø-ɏ]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+"
               r"| ?[^\sa-zA-Z0-9ªµºÀ-ÖØ-öø-ɏ]+|\s+(?!\S)|\s+")
BEYOND_LATIN = "[\x1c-\x1f\x7f-\xa0²³¹¼½¾ɐ-\U0010ffff]"
# Letters and digits that Unicode gained after the version which the published tokenizer knows; it
# takes them for symbols.
NEW_LETTERS = (
    "\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    "\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    "\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    "\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    "\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    "\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    "\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    "\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    "\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    "\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    "\U0003D000-\U0003FC3F"
)
# Words of more bytes than this find their lowest rank with a heap instead of scanning.
SHORT_BYTES = 48
# Words kept with their ids in each Python worker; when full, the store starts afresh.
CACHED_WORDS = 500_000
_NONE = np.int32(2**31 - 1)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and its byte.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A vocabulary with its merges, read from the text of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = np.full(size, b"", object)
        for token, number in vocab.items():
            if token not in self.special:
                self.tokens[number] = bytes(symbols[c] for c in token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.letters = np.zeros(256, np.int32)
        for symbol, byte in symbols.items():
            self.letters[byte] = vocab[symbol]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        # One entry past the end, which no pair equals, keeps every search inside the table.
        self.keys = np.append(keys[order], np.int64(2**62))
        self.ranks = np.append(order, 0).astype(np.int32)
        self.merged = np.append(np.array([vocab[a + b] for a, b in pairs], np.int32)[order], 0).astype(np.int32)
        self.cached: dict[str, bytes] = {}
        self.words = regex.compile(WORDS)
        self.latin_words, self.beyond_latin = re.compile(LATIN_WORDS), re.compile(BEYOND_LATIN)
        new = f"[{NEW_LETTERS}]"
        self.new_letters = re.compile(new)
        self.careful = regex.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d| ?(?:(?!{new})\p{{L}})+| ?(?:(?!{new})\p{{N}})+"
            rf"| ?(?:{new}|[^\s\p{{L}}\p{{N}}])+|\s+(?!\S)|\s+")
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank of each pair (``_NONE`` without one) and its place in the merge table."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE), at

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Token ids (little-endian unsigned 32-bit) of words that all have ``len(words[0])`` bytes."""
        width = len(words[0])
        parts = self.letters[np.frombuffer(b"".join(words), np.uint8)].reshape(-1, width)
        ranks = np.full((len(words), width), _NONE, np.int32)
        if width > 1:
            ranks[:, :-1] = self.lookup(parts[:, :-1], parts[:, 1:])[0]
        result: list[bytes] = [b""] * len(words)
        rows, ends = np.arange(len(words)), width
        while True:
            lowest = ranks.argmin(1)
            own = np.arange(len(rows))
            live = ranks[own, lowest] != _NONE
            done = parts[~live].tobytes()
            for i, row in enumerate(rows[~live].tolist()):
                result[row] = done[4 * ends * i:4 * ends * (i + 1)]
            if not live.any():
                return result
            rows, parts, ranks, lowest = rows[live], parts[live], ranks[live], lowest[live]
            own = np.arange(len(rows))
            parts[own, lowest] = self.merged[self.lookup(parts[own, lowest], parts[own, lowest + 1])[1]]
            # Delete the boundary: everything behind it moves up by one place.
            kept = np.ones(parts.shape, bool)
            kept[own, lowest + 1] = False
            ends -= 1
            ranks_left = ranks[kept].reshape(-1, ends)
            parts = parts[kept].reshape(-1, ends)
            ranks = ranks_left
            before = np.maximum(lowest - 1, 0)
            ranks[own, before] = np.where(lowest > 0, self.lookup(parts[own, before], parts[own, lowest])[0],
                                          ranks[own, before])
            after = np.minimum(lowest + 1, ends - 1)
            ranks[own, lowest] = np.where(lowest + 1 < ends, self.lookup(parts[own, lowest], parts[own, after])[0], _NONE)

    def merge_long(self, word: bytes) -> bytes:
        """Token ids of one long word; the heap holds the ranks and stale entries are skipped."""
        parts = self.letters[np.frombuffer(word, np.uint8)].tolist()
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        table = self.table()
        heap = [(rank[0], i, parts[i], parts[i + 1]) for i in range(n - 1) if (rank := table.get((parts[i], parts[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = table[left, right][1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := table.get((parts[a], parts[b]))):
                    heapq.heappush(heap, (rank[0], a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], np.int32).tobytes()

    def table(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Merges as a dictionary: pair to rank and merged token; built when first needed."""
        if not hasattr(self, "_table"):
            keys = self.keys[:-1]
            self._table = dict(zip(zip((keys >> 32).tolist(), (keys & 0xFFFFFFFF).tolist()),
                                   zip(self.ranks.tolist(), self.merged.tolist())))
        return self._table

    def learn(self, words: set[str]) -> None:
        """Work out the ids of new words and keep them."""
        new = words.difference(self.cached)
        if len(self.cached) + len(new) > CACHED_WORDS:
            self.cached, new = {}, words
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in new:
            raw = word.encode()
            if len(raw) > SHORT_BYTES:
                self.cached[word] = self.merge_long(raw)
            else:
                by_width.setdefault(len(raw), []).append((word, raw))
        for same in by_width.values():
            self.cached.update(zip([w for w, _ in same], self.merge_short([r for _, r in same])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        spans: list[list[list[str] | int]] = []
        for text in texts:
            pieces = self.split.split(text) if self.split and any(s in text for s in self.special) else [text]
            spans.append([self.special[p] if p in self.special else self.words_of(p) for p in pieces])
        self.learn(set(chain.from_iterable(s for span in spans for s in span if isinstance(s, list))))
        ids = self.cached.__getitem__
        return [b"".join(b"".join(map(ids, s)) if isinstance(s, list) else s.to_bytes(4, "little") for s in span)
                for span in spans]

    def words_of(self, text: str) -> list[str]:
        """The words between which no merge takes place; together they are the text."""
        if not self.beyond_latin.search(text):
            return self.latin_words.findall(text)
        return (self.careful if self.new_letters.search(text) else self.words).findall(text)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


_loaded: dict[str, BytePairs] = {}
# Texts are encoded together up to about this many characters.
BATCH_CHARS = 1 << 20


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // BATCH_CHARS
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    return zip(heads.tolist(), np.diff(np.append(heads, len(column))).tolist())


def _coder(definition: object, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        name = hashlib.sha256(text.encode()).hexdigest()
        if name not in _loaded:
            _loaded[name] = BytePairs(text)
        pairs = _loaded[name]
        for batch in batches:
            # One result per slice: what is held at a time does not grow with the rows of a batch.
            for start, size in _slices(batch.column("text")):
                texts = [t or "" for t in batch.column("text").slice(start, size).to_pylist()]
                encoded = pairs.encode(texts)
                columns = [batch.column("id").slice(start, size),
                           pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                           pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded], pa.string()),
                           pa.array([hashlib.sha256(pairs.decode(ids).encode()).hexdigest() for ids in encoded], pa.string())]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    edges = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(edges, pa.array(np.frombuffer(b"".join(encoded), "<i4"))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """One row per document: id, n_tokens, ids_sha256, decoded_sha256 and, unless left out, the ids.

    ``tokenizer`` is the path of a byte-level BPE definition in JSON; its content, a few megabytes
    whatever the number of documents, is sent to the tasks. Special tokens that stand in a text
    become their own ids. ``ids_sha256`` digests the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the text that they decode to. Null and empty texts have no tokens. Rows stay
    where they are read: nothing is shuffled.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = (f"id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
              + (", ids array<int>" if with_ids else ""))
    return source.mapInArrow(_coder(definition, with_ids), schema).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    return encode_texts(read_table(spark, folder, "documents"), tokenizer or default_tokenizer(), with_ids=False)
