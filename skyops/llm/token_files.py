"""Token ids of a corpus in compact binary files, and back.

Ids are replaced by their rank in order of frequency, so the commonest 256
take one byte. A rank is stored in one to four bytes; how many is kept apart,
in two bits of a control byte that serves four ranks. Reading looks the
control bytes up in a table and cuts all ranks at once.

A folder holds ``ranks`` (the token id of each rank) and one file for each
partition of documents in ascending id order. A file is a row of blocks, each
readable alone: a header, the document ids with their lengths, the control
bytes, the rank bytes.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyops.llm.store import deal_by_bytes, file_system, stage, write_file
from skyops.llm.units import UnitCache
from skyops.llm.words import Block, find_words, hash_ranges, in_blocks, mapped, LOWER, NOT_SPACE
from skyops.session import run_dir

HEADER = np.dtype([("magic", "S4"), ("documents", "<u4"), ("ids", "<u8"), ("bytes", "<u8")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("length", "<u8")])
#: For each control byte, the sizes of its four ranks.
SIZES = np.array([[(byte >> 2 * k & 3) + 1 for k in range(4)] for byte in range(256)], np.int64)
_KEEP = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

#: ASCII letters, and the ASCII marks and digits always parted from them; an apostrophe may open a contraction.
_LETTER = bytes(b < 128 and chr(b).isalpha() for b in range(256))
_MARK = bytes(b < 128 and b not in b"'\t\n\x0b\x0c\r " and not chr(b).isalpha() for b in range(256))


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and rank bytes of 32-bit ranks."""
    sizes = 1 + sum((ranks >= 1 << 8 * k).astype(np.uint8) for k in (1, 2, 3))
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    parts = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.sum(axis=1, dtype=np.uint8).tobytes(), parts[np.arange(4) < sizes[:, None]].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` turned into these bytes."""
    sizes = SIZES[control].reshape(-1)[:n]
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    fours = np.ndarray(len(data) + 1, np.dtype("<u4"), padded, strides=(1,))
    return fours[np.cumsum(sizes) - sizes] & _KEEP[sizes]


class TextEncoder:
    """Ids of a block of texts under a tokenizer in the ``tokenizers`` library's format.

    If the tokenizer drops white space and parts letters from marks, words and
    marks are encoded once each; otherwise, and for texts that spell one of its
    special tokens, whole texts go to the library.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before = self.tokenizer.pre_tokenizer
        dropped = before is not None and [p for p, _ in before.pre_tokenize_str("ab, cd.ef")] == ["ab", ",", "cd", ".", "ef"]
        lower = parts.get("normalizer") is not None and self.tokenizer.normalizer.normalize_str("AbZ") == "abz"
        self.by_unit = dropped and lower and parts["model"]["type"] == "BPE"
        special = b"|".join(re.escape(t["content"].lower().encode()) for t in parts["added_tokens"])
        self.special = re.compile(special) if special else None
        self.units = UnitCache(self._unit_ids)

    def _unit_ids(self, units: list[str]) -> list[list[int]]:
        model = self.tokenizer.model
        words = [u.isascii() and u.isalpha() for u in units]  # the model's own input: nothing to normalise or part
        rest = iter(self._text_ids([u for u, word in zip(units, words) if not word]))
        return [[t.id for t in model.tokenize(u)] if word else next(rest) for u, word in zip(units, words)]

    def _text_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, and how many each text has."""
        if not self.by_unit:
            return _joined(self._text_ids(_texts(block, range(len(block)))))
        data = mapped(block.data, LOWER)
        raw = data.tobytes()
        starts, ends = find_words(data, block.offsets, NOT_SPACE)
        letter, mark = (np.frombuffer(raw.translate(t), np.bool_) for t in (_LETTER, _MARK))
        apart = letter[1:] & mark[:-1] | mark[1:] & letter[:-1]
        apart[block.offsets[(block.offsets > 0) & (block.offsets < len(data))] - 1] = False
        cuts = np.flatnonzero(apart) + 1
        starts = np.sort(np.concatenate([starts, cuts]), kind="stable")
        ends = np.sort(np.concatenate([ends, cuts]), kind="stable")
        ids, lengths = self.units(data, starts, ends, hash_ranges(data, starts, ends))
        sums = np.concatenate([[0], np.cumsum(lengths)])
        bounds = sums[np.searchsorted(starts, block.offsets)]
        spelled = [m.start() for m in self.special.finditer(raw)] if self.special else []
        if not spelled:
            return ids, np.diff(bounds)
        parts = np.split(ids, bounds[1:-1])
        rows = np.unique(np.searchsorted(block.offsets, spelled, "right") - 1).tolist()
        for row, own in zip(rows, self._text_ids(_texts(block, rows))):
            parts[row] = own
        return _joined(parts)


def _texts(block: Block, rows: Iterable[int]) -> list[str]:
    view = memoryview(block.data)
    return [str(view[block.offsets[i]:block.offsets[i + 1]], "utf-8", "replace") for i in rows]


def _joined(parts: list) -> tuple[np.ndarray, np.ndarray]:
    ids = np.concatenate([np.asarray(p, np.uint32) for p in parts]) if parts else np.empty(0, np.uint32)
    return ids, np.fromiter(map(len, parts), np.int64, len(parts))


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for each tokenizer and worker, kept with its cache from task to task."""
    return TextEncoder(definition)


def token_counts(docs: DataFrame, definition: str, end_id: int, text: str = "text") -> DataFrame:
    """How often each token id occurs in all texts (``id``, ``n``), end ids included."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = text_encoder(definition), np.zeros(end_id + 1, np.int64)
        for _, block in in_blocks(batches, text):
            ids, _ = encoder(block)
            more = np.bincount(ids, minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
            counts[end_id] += len(block)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    return docs.select(text).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write all ids to ``folder`` in ascending document order.

    ``definition`` is the JSON text of the tokenizer. Null texts count as empty
    and null document ids come first; documents with equal ids all stay, next to
    each other. Other columns are left out. Returns one row for each block:
    ``file``, ``part``, ``block``, ``offset``, ``size``, ``n_ids``. Without a
    ``folder`` the files go to the cluster's shared one.
    """
    folder = folder or run_dir(docs.sparkSession, "token-files")
    # At most one row for each id of the tokenizer's vocabulary.
    ranked = [r.id for r in token_counts(docs, definition, end_id, text).orderBy(F.desc("n"), "id").collect()]
    ids_of = np.array(ranked, "<u4")
    write_file(f"{folder}/ranks", lambda out: out.write(ids_of.tobytes()))
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ids_of] = np.arange(len(ids_of))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, made = text_encoder(definition), TaskContext.get().partitionId(), []
        file = f"{folder}/part-{part:06d}.ids"

        def to(out) -> None:
            for rows, block in in_blocks(batches, "text"):
                ids, lengths = encoder(block)
                ranks = rank_of[np.insert(ids, np.cumsum(lengths), end_id)]
                docs_in = np.zeros(len(block), DOCUMENT)
                docs_in["doc_id"] = rows.column("doc_id").fill_null(0).to_numpy()
                docs_in["known"] = rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
                docs_in["length"] = lengths + 1
                control, data = pack(ranks)
                header = np.array([(b"TIDS", len(block), len(ranks), len(data))], HEADER)
                at = out.tell()
                for piece in (header.tobytes(), docs_in.tobytes(), control, data):
                    out.write(piece)
                made.append((file, part, len(made), at, out.tell() - at, len(ranks)))

        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        batches = (b for some in ([first], batches) for b in some)
        write_file(file, to)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)] if made else [[]] * 6, BLOCK_COLUMNS)

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stage(ordered.mapInArrow(write, "file string, part long, block long, offset long, size long, n_ids long"),
                 "token-blocks")


BLOCK_COLUMNS = ["file", "part", "block", "offset", "size", "n_ids"]


def read_token_files(blocks: DataFrame) -> DataFrame:
    """The documents in the files that ``write_token_files`` lists.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers, the end id last).
    """
    by_part = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
               .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    within = Window.partitionBy("part").orderBy("block")
    placed = (blocks.join(by_part, "part")
              .withColumn("start", F.col("before") + F.sum("n_ids").over(within) - F.col("n_ids"))
              .select("file", "offset", "size", "start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of: dict[str, np.ndarray] = {}
        for row in (r for b in batches for r in b.to_pylist()):
            folder = row["file"].rpartition("/")[0]
            system, path = file_system(row["file"])
            if folder not in ids_of:
                with system.open_input_file(f"{path.rpartition('/')[0]}/ranks") as source:
                    ids_of[folder] = np.frombuffer(source.read(), "<u4")
            with system.open_input_file(path) as source:
                raw = source.read_at(row["size"], row["offset"])
            header = np.frombuffer(raw, HEADER, 1)[0]
            docs_in = np.frombuffer(raw, DOCUMENT, header["documents"], HEADER.itemsize)
            rest = np.frombuffer(raw, np.uint8, offset=HEADER.itemsize + docs_in.nbytes)
            n = int(header["ids"])
            ids = ids_of[folder][unpack(rest[:-(-n // 4)], rest[-(-n // 4):], n)]
            lengths = docs_in["length"].astype(np.int64)
            ends = np.cumsum(lengths)
            bounds = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([
                pa.array(docs_in["doc_id"], mask=docs_in["known"] == 0), pa.array(row["start"] + ends - lengths),
                pa.array(lengths), pa.Array.from_buffers(pa.binary(), len(lengths), [None, bounds, pa.py_buffer(ids)]),
            ], ["doc_id", "start", "n_tokens", "ids"])

    return deal_by_bytes(placed, F.col("size"), "file", "offset").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
