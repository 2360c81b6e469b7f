"""Token ids of a corpus as Parquet files.

Files hold documents in ascending ``doc_id`` order, across files too: file
names sort like the ids.  ``tokens`` is a list column next to ``doc_id``,
``n_tokens`` and the position of the document among all tokens, so sizes and
positions can be read without the ids.  Ids are dictionary-encoded, the sorted
numbers delta-encoded; small row groups and page indexes let a reader fetch a
range of documents alone.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialtrack.llm.staging import ship_package
from vialtrack.llm.word_hashes import distinct, hash_words, slices, utf8, word_spans
from vialtrack.session import new_run_id, work_path

END_ID = 2
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",  # delta encoding where no dictionary pays
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(1 << 20),
}
#: Signs that start a new token after a letter, so that a word and the sign behind it are looked up apart.
_SIGN = np.isin(np.arange(256), list(b".,;:!?"))
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: Words whose ids a Python worker keeps at most; it starts afresh beyond that.
KEPT_WORDS = 1_500_000


class WordEncoder:
    """Encodes texts with a tokenizer that never joins across white space or a letter and ``.,;:!?``.

    Such a tokenizer gives a text the ids of its words and signs in turn.  Each
    distinct one is encoded once and looked up by hash from then on.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.between = special[0] if special else None
        self.forget()

    def forget(self) -> None:
        self.keys, self.at, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and how many each has."""
        if not self.between or any("<" in w for w in words):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([i for x in found for i in x], np.int32), np.array([len(x) for x in found], np.int64)
        # One text with a special token between the words takes far less time than many texts.
        mark, text = self.between
        ids = np.array(self.tokenizer.encode_batch_fast([text.join(words)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.concatenate([np.flatnonzero(ids == mark), [len(ids)]])
        return ids[ids != mark], np.diff(ends, prepend=-1) - 1

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        # Words that may hold a special token are encoded by themselves.
        order = np.argsort(["<" in w for w in words], kind="stable")
        keys, words = keys[order], [words[i] for i in order]
        plain = sum("<" not in w for w in words)
        parts = [words[k : min(k + 1000, plain)] for k in range(0, plain, 1000)] + [words[plain:]]
        found = [self._encode_words(part) for part in parts if part]
        sizes = np.concatenate([n for _, n in found])
        at = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        order = np.argsort(keys)
        keys, at, sizes = keys[order], at[order], sizes[order]
        where = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.sizes = (np.insert(a, where, b) for a, b in ((self.keys, keys), (self.at, at), (self.sizes, sizes)))

    def encode(self, column: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, followed by ``end_id``."""
        data, offsets = utf8(column)
        first, end, _ = word_spans(data, offsets)
        signs = np.flatnonzero(_SIGN[data[1:]] & _LETTER[data[:-1]]) + 1
        first, end = distinct(first, signs), distinct(end, signs)
        bounds = np.searchsorted(first, offsets)
        keys, sample, of_word = np.unique(hash_words(data, first, end, fold_case=False), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > KEPT_WORDS:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn(keys[new], [raw[first[i] : end[i]].decode() for i in sample[new]])
        known = np.searchsorted(self.keys, keys)[of_word]
        sizes = self.sizes[known]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.at[known] - ends[:-1], sizes) + np.arange(ends[-1])]
        text_ends = ends[bounds[1:]]
        ids = np.insert(ids, text_ends, end_id).astype(np.int32)
        starts = np.concatenate([[0], text_ends + np.arange(1, len(column) + 1)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(starts), pa.array(ids))


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, which keeps its words from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode whole texts and write their ids to the new folder ``path``.

    ``tokenizer`` is the file of a tokenizer that ``WordEncoder`` can use.
    Null and empty texts have the end id alone.  Rows with the same ``doc_id``
    are all written, one after the other; columns besides ``doc_id`` and
    ``text`` are not.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        encoder, place = _encoder(shared.value), 0
        for batch in batches:
            for rows in slices(batch):
                tokens = encoder.encode(rows.column("text"), end_id)
                sizes = np.diff(tokens.offsets.to_numpy()).astype(np.int64)
                ends = place + np.cumsum(sizes)
                place = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(ends - sizes), pa.array(sizes), tokens],
                    names=["doc_id", "part", "part_start", "n_tokens", "tokens"],
                )

    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    rows.mapInArrow(
        encode, "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
    ).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens`` from the files.

    Columns and documents that are not asked for are not read.
    """
    files = spark.read.schema(
        "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
    ).parquet(path)
    # One row per part, so a window over all of them stays small.
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(window), F.lit(0)).alias("_before"))
    start = (F.col("_before") + F.col("part_start")).alias("start")
    return files.join(F.broadcast(parts), "part").select("doc_id", start, "n_tokens", "tokens")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit integers."""
    ship_package(tokens.sparkSession)

    def digest(batches):
        for batch in batches:
            lists = batch.column("tokens")
            raw = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            cuts = (lists.offsets.to_numpy() * 4).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids and return their positions and digests as read from the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_path(spark, "llm", f"tokens-{new_run_id()}")
    write_token_files(spark.read.parquet(f"{source}/documents.parquet"), path, tokenizer)
    return token_digests(read_token_files(spark, path))
