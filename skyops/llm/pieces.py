"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

A text is normalised here by the model's compiled character map: at each
position the longest prefix found in the map is replaced, anything else is
copied, and each byte written remembers the source bytes it came from. The
library then encodes the normalised text, and every piece is projected back
through that record to a byte span of the original text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyops.llm.units import UnitCache
from skyops.llm.words import Block, blocks, hash_ranges

#: SentencePiece's visible stand-in for a space; inside this module a space stays one byte.
SPACE_MARK = "▁"


class CharacterMap:
    """The replacements compiled into a model: a double-array trie over UTF-8 keys, then their texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.trie = np.frombuffer(compiled, "<u4", size // 4, 4) if size else np.empty(0, np.uint32)
        self.texts = compiled[4 + size:]

    @staticmethod
    def _next(nodes: np.ndarray) -> np.ndarray:
        return nodes >> 10 << ((nodes & 1 << 9) >> 6)

    def longest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions where keys start, the longest key's length there, and where its text lies.

        All positions walk the trie at once, each until its bytes leave it.
        """
        if not len(self.trie) or not len(data):
            return (np.empty(0, np.int64),) * 3
        length, value = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        node = np.full(len(at), self._next(self.trie[0]), np.int64)
        depth = 0
        while len(at):
            inside = at + depth < len(data)
            at, node = at[inside], node[inside]
            byte = data[at + depth]
            node = node ^ byte
            unit = self.trie[node]
            same = unit & np.uint32(0x800000FF) == byte
            at, node, unit = at[same], node[same], unit[same]
            node = node ^ self._next(unit)
            depth += 1
            leaf = (unit >> 8 & 1) == 1
            length[at[leaf]] = depth
            value[at[leaf]] = self.trie[node[leaf]] & 0x7FFFFFFF
        found = np.flatnonzero(length)
        return found, length[found], value[found]

    def text(self, value: int) -> bytes:
        return self.texts[value:self.texts.index(b"\0", value)]


class PieceEncoder:
    """Ids and spans of texts under one SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as messages

        proto = messages.ModelProto()
        proto.ParseFromString(model)
        self.rules = messages.NormalizerSpec()
        self.rules.CopyFrom(proto.normalizer_spec)
        if proto.trainer_spec.treat_whitespace_as_suffix or not self.rules.escape_whitespaces:
            raise ValueError("models that mark spaces after words or not at all are not supported")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.library = SentencePieceProcessor(model_proto=model)
        plain = proto.normalizer_spec
        plain.precompiled_charsmap = b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.bare = SentencePieceProcessor(model_proto=proto.SerializeToString())
        names = [p.piece for p in proto.pieces]
        self.byte_piece = np.array([p.type == p.BYTE for p in proto.pieces])
        self.sizes = np.where(self.byte_piece, 1, [len(n.replace(SPACE_MARK, " ").encode()) for n in names])
        self.unknown = proto.trainer_spec.unk_id
        # Merges stay between two spaces or line ends if no piece reaches across one.
        self.by_unit = proto.trainer_spec.model_type == proto.trainer_spec.BPE and not any(
            SPACE_MARK in n.lstrip(SPACE_MARK) or "\n" in n and len(n) > 1 for n in names)
        self.units = UnitCache(self._encode)

    def _encode(self, units: list[str]) -> list[list[int]]:
        return self.bare.encode([u.replace(" ", SPACE_MARK) for u in units], num_threads=1)

    def normalise(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The normalised bytes, the source range of each, and where each text starts in them."""
        data, offsets = block.data, block.offsets
        taken, low, high = data, np.arange(len(data)), np.arange(1, len(data) + 1)
        positions = np.arange(len(data))
        found, lengths, values = self.map.longest(data)
        if len(found):
            keep, extra, free = np.ones(len(data), bool), [], 0
            ends = offsets[np.searchsorted(offsets, found, "right")]
            for at, length, value, end in zip(*(x.tolist() for x in (found, lengths, values, ends))):
                if at < free:
                    continue
                if at + length > end:  # a key that reaches into the next text: look again within this one
                    again, sizes, texts = self.map.longest(data[at:end])
                    if not len(again) or again[0]:
                        continue
                    length, value = int(sizes[0]), int(texts[0])
                free = at + length
                keep[at:free] = False
                extra.append((at, free, self.map.text(value)))
            kept = np.flatnonzero(keep)
            sizes = np.array([len(t) for _, _, t in extra], np.int64)
            starts, stops = (np.repeat(np.array([e[k] for e in extra], np.int64), sizes) for k in (0, 1))
            positions = np.concatenate([kept, starts])
            order = np.argsort(positions, kind="stable")
            taken = np.concatenate([data[kept], np.frombuffer(b"".join(t for _, _, t in extra), np.uint8)])[order]
            low, high = np.concatenate([kept, starts])[order], np.concatenate([kept + 1, stops])[order]
            positions = positions[order]
        bounds = np.searchsorted(positions, offsets)
        if self.rules.remove_extra_whitespaces and len(taken):
            space = taken == 32
            first = np.zeros(len(taken), bool)
            first[bounds[:-1][bounds[:-1] < len(taken)]] = True
            drop = space & (np.concatenate([[True], space[:-1]]) | first)
            last = np.append(np.flatnonzero(~space), len(taken))
            drop |= space & (last[np.searchsorted(last, np.arange(len(taken)))]
                             >= bounds[np.searchsorted(bounds, np.arange(len(taken)), "right")])
            bounds = np.concatenate([[0], np.cumsum(~drop)])[bounds]
            taken, low, high = taken[~drop], low[~drop], high[~drop]
        taken, low, high, bounds = self._one_byte_marks(taken, low, high, bounds)
        if self.rules.add_dummy_prefix:
            full = np.flatnonzero(np.diff(bounds))
            at = bounds[full]
            taken, low, high = (np.insert(x, at, v) for x, v in ((taken, 32), (low, low[at]), (high, low[at])))
            bounds = bounds + np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
        return taken, low, high, bounds

    @staticmethod
    def _one_byte_marks(taken, low, high, bounds):
        """A space mark spelled out in a text is to the library the same as a space: make it one byte, too."""
        mark = SPACE_MARK.encode()
        raw = taken.tobytes()
        if mark not in raw:
            return taken, low, high, bounds
        at = np.flatnonzero((taken[:-2] == mark[0]) & (taken[1:-1] == mark[1]) & (taken[2:] == mark[2]))
        taken, high, keep = taken.copy(), high.copy(), np.ones(len(taken), bool)
        taken[at], high[at] = 32, high[at + 2]
        keep[at + 1] = keep[at + 2] = False
        return taken[keep], low[keep], high[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in order, the number for each text, and the span of each id in its text."""
        data, low, high, bounds = self.normalise(block)
        starts = self._unit_starts(data, bounds)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        ids, lengths = self.units(data, starts, ends, hash_ranges(data, starts, ends))
        sizes = self.sizes[ids]
        if self.unknown in ids:
            sizes = self._true_sizes(data, starts, ends, ids, lengths, sizes)
        first = np.cumsum(sizes) - sizes
        sums = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(sums[np.searchsorted(starts, bounds)])
        shift = np.repeat(block.offsets[:-1], counts)
        return ids, counts, low[first] - shift, high[first + sizes - 1] - shift

    def _unit_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        opens = np.zeros(len(data) + 1, bool)
        if self.by_unit:
            kind = np.where(data == 32, 1, np.where(data == 10, 2, 0)).astype(np.uint8)
            opens[1:-1] = (kind[1:] != kind[:-1]) & ~((kind[:-1] == 1) & (kind[1:] == 0))
        opens[bounds] = True
        return np.flatnonzero(opens[:-1])

    def _true_sizes(self, data, starts, ends, ids, lengths, sizes):
        """Sizes with those of unknown pieces, which no table has, read off the library's own spans."""
        sizes, firsts = sizes.copy(), np.cumsum(lengths) - lengths
        for unit in np.unique(np.searchsorted(firsts, np.flatnonzero(ids == self.unknown), "right") - 1):
            text = data[starts[unit]:ends[unit]].tobytes().decode("utf-8", "replace").replace(" ", SPACE_MARK)
            spans = self.bare.encode(text, return_type="proto").pieces
            own = [len(text[p.begin:p.end].replace(SPACE_MARK, " ").encode()) for p in spans]
            sizes[firsts[unit]:firsts[unit] + lengths[unit]] = own
        return sizes


@functools.lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model and worker, kept with its cache from task to task."""
    return PieceEncoder(model)


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(counts)]) * 4
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(values.astype("<u4").tobytes())])


def encode_pieces(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text",
                  begin: int | None = 1, end: int | None = 2, decode: bool = True) -> DataFrame:
    """Encode every whole text (null: empty) with a SentencePiece model and decode it again.

    Columns: ``doc_id``; ``ids``, ``starts`` and ``ends``, each a run of
    little-endian unsigned 32-bit integers, with the byte span of each piece in
    the UTF-8 text; ``decoded``, the library's decoding of the ids (null without ``decode``). ``begin``
    and ``end`` ids, if given, frame every text with empty spans. Rows with equal
    or null ids all stay; other columns are left out.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, counts, starts, ends = encoder(block)
                before, sizes = np.cumsum(counts) - counts, np.diff(block.offsets)
                if end is not None:
                    after = before + counts
                    ids = np.insert(ids, after, end)
                    starts, ends = (np.insert(x, after, sizes) for x in (starts, ends))
                    before, counts = before + np.arange(len(counts)), counts + 1
                if begin is not None:
                    ids = np.insert(ids, before, begin)
                    starts, ends = (np.insert(x, before, 0) for x in (starts, ends))
                    counts = counts + 1
                decoded = [None] * len(block)
                if decode:
                    lists = np.split(ids, np.cumsum(counts)[:-1])
                    decoded = encoder.library.decode([x.tolist() for x in lists], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows], _binary(ids, counts), _binary(starts, counts),
                     _binary(ends, counts), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "starts", "ends", "decoded"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        encode, f"doc_id {kind}, ids binary, starts binary, ends binary, decoded string")
