"""SentencePiece ids that know which bytes of the text they stand for.

A text is normalised by the character map compiled into the model file: at
each position the longest entry that matches is replaced.  The source position
of every normalised character is noted on the way, so each piece found by the
byte-pair merges can be projected back to the bytes it came from.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from bisect import bisect_left
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField
from sentencepiece import sentencepiece_model_pb2 as model_file

from logweave.llm.words import with_text_columns
from logweave.session import table_path

#: Stands for a space among normalised characters.
SPACE = "▁"
CACHED_UNITS = 600_000
#: Units of more characters are merged by themselves, in a queue.
LONG_UNIT = 60
NEVER = 1 << 40


class CharacterMap:
    """Longest-prefix replacement by a compiled character map.

    The map is a double array, a trie whose nodes are 32-bit numbers, followed
    by the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.nodes = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]
        # Runs of printable ASCII stay as they are, unless an entry consists of such characters alone.
        inert = not self.nodes or not self._has_entry(self._below(0), range(32, 127))
        self.inert = re.compile(rb"[ -~]+(?![\x80-\xff])" if inert else rb"(?!)")

    def _below(self, at: int) -> int:
        """Where the children of a node begin."""
        node = self.nodes[at]
        return at ^ (node >> 10 << ((node & 512) >> 6))

    def _has_entry(self, base: int, labels: range) -> bool:
        for label in labels:
            at = base ^ label
            if at < len(self.nodes) and self.nodes[at] & 0x800000FF == label and (
                    self.nodes[at] >> 8 & 1 or self._has_entry(self._below(at), labels)):
                return True
        return False

    def longest(self, data: bytes, at: int) -> tuple[int, bytes | None]:
        """The length of the longest entry at ``at`` and its replacement; 0 and None if there is none."""
        base, length, value = self._below(0), 0, None
        for end in range(at, len(data)):
            node = base ^ data[end]
            if self.nodes[node] & 0x800000FF != data[end]:
                break
            base = self._below(node)
            if self.nodes[node] >> 8 & 1:
                length, value = end + 1 - at, self.nodes[base] & 0x7FFFFFFF
        if value is None:
            return 0, None
        return length, self.replacements[value:self.replacements.index(b"\0", value)]

    def parts(self, text: str) -> list[tuple[str, int, bool]]:
        """The normalised parts of a text, each with its length in the source.

        The last value says that source and result correspond byte by byte;
        otherwise the part is one replaced entry.
        """
        data, at, found = text.encode(), 0, []
        if not self.nodes:
            return [(text, len(data), True)]
        while at < len(data):
            run = self.inert.match(data, at)
            if run:
                found.append((run.group().decode(), run.end() - at, True))
                at = run.end()
                continue
            length, new = self.longest(data, at)
            if new is None:
                first = data[at]
                length = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                found.append((data[at:at + length].decode(), length, True))
            else:
                found.append((new.decode(), length, False))
            at += length
        return found


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PieceEncoder:
    """Encodes texts as a SentencePiece BPE model with byte fallback does.

    Merges never reach over a place where no piece of several characters
    could lie, so a text is cut there into units.  The results for units are
    kept for later texts and emptied when there are ``cached`` of them.
    """

    def __init__(self, content: bytes, cached: int = CACHED_UNITS):
        model = model_file.ModelProto()
        model.ParseFromString(content)
        kinds = {p.type for p in model.pieces}
        piece = model_file.ModelProto.SentencePiece
        if model.trainer_spec.model_type != model_file.TrainerSpec.BPE or not model.trainer_spec.byte_fallback \
                or kinds & {piece.USER_DEFINED, piece.UNUSED} or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only BPE models with byte fallback, without own symbols or white space as suffix, can be used")
        self.rules = model.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.names = [p.piece for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == piece.NORMAL}
        scores = sorted({-model.pieces[i].score for i in self.ids.values()})
        self.ranks = {name: bisect_left(scores, -model.pieces[i].score) for name, i in self.ids.items()}
        self._list_pairs()
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == piece.BYTE}
        self.surfaces = [bytes([int(p.piece[3:5], 16)]) if p.type == piece.BYTE else
                         b"" if p.type == piece.CONTROL else p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self.end = next(i for i, p in enumerate(model.pieces) if p.piece == (model.trainer_spec.eos_piece or "</s>"))
        self.units = re.compile(self._unit_pattern())
        self.cached = cached
        self.forget()

    def _list_pairs(self) -> None:
        """Arrays for merging many units at once: the pieces of single characters, and all pairs that make a piece."""
        self.letters = np.full(0x110000, -1, np.int64)
        self.sizes = np.array([len(name) for name in self.names], np.int32)
        pairs = []
        for name, i in self.ids.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
            pairs += [(self.ids[name[:k]] * len(self.names) + self.ids[name[k:]], self.ranks[name], i)
                      for k in range(1, len(name)) if name[:k] in self.ids and name[k:] in self.ids]
        self.spelt = re.compile("[" + "".join(re.escape(n) for n in self.ids if len(n) == 1) + "]+").fullmatch
        # The last entry stands for all pairs that make none.
        self.pairs, self.pair_ranks, self.joined = np.array([*sorted(pairs), (NEVER, NEVER, -1)], np.int64).T.copy()

    def _unit_pattern(self) -> str:
        """Matches words with the spaces before them, and ASCII characters that no longer piece has."""
        joined = {c for p in self.ids if len(p) > 1 for c in p}
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined)
        if not alone or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return "(?s).+"
        return f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]"

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The characters that are merged, and where in the source each begins, with the end of all.

        Characters that one entry gave all begin where it does.
        """
        squeeze = self.rules.remove_extra_whitespaces
        chars, starts, at = [], [], 0
        for new, length, same in self.map.parts(text):
            sizes = np.array([len(c.encode()) for c in new] if same else [0] * len(new), np.int64)
            chars.append(new)
            starts.append(at + np.cumsum(sizes) - sizes)
            at += length
        whole = "".join(chars)
        start = np.concatenate([*starts, [at]]).astype(np.int64)
        if squeeze:
            kept = [i for i, c in enumerate(whole) if c != " " or (i and whole[i - 1] != " ")]
            while kept and whole[kept[-1]] in (" ", SPACE if self.rules.escape_whitespaces else " "):
                at = int(start[kept.pop()])
            whole, start = "".join([whole[i] for i in kept]), np.append(start[kept], at)
        if whole and self.rules.add_dummy_prefix:
            whole, start = " " + whole, np.append(start[:1], start)
        return whole.replace(" ", SPACE) if self.rules.escape_whitespaces else whole, start

    def merged(self, unit: str) -> list[str]:
        """The pieces of a unit: the best-scored pair of neighbours is merged first, of equals the leftmost."""
        pieces: list[str | None] = list(unit)
        rank = self.ranks.get
        after = [*range(1, len(pieces)), -1]
        before = list(range(-1, len(pieces) - 1))
        queue = [(found, i, a, b) for i, (a, b) in enumerate(zip(unit, unit[1:])) if (found := rank(a + b)) is not None]
        heapify(queue)
        while queue:
            _, i, a, b = heappop(queue)
            j = after[i]
            if pieces[i] != a or j < 0 or pieces[j] != b:
                continue
            pieces[i], pieces[j] = a + b, None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (found := rank(pieces[left] + pieces[right])) is not None:
                    heappush(queue, (found, left, pieces[left], pieces[right]))
        return [p for p in pieces if p is not None]

    def _encode_alone(self, unit: str) -> tuple[list[int], list[int]]:
        """Ids of a unit and the characters that each takes; of one spelt out in bytes, the last has it."""
        ids, lengths = [], []
        for name in self.merged(unit):
            new = [self.ids[name]] if name in self.ids else [self.bytes[b] for b in name.encode()]
            ids += new
            lengths += [0] * (len(new) - 1) + [len(name)]
        return ids, lengths

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The places of pairs of pieces among those that make a piece."""
        wanted = left * len(self.names) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, at, len(self.pairs) - 1)

    def _encode_together(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units of known characters and whose they are, by one merge in each unit at a time."""
        symbols = self.letters[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(units)), [len(u) for u in units])
        pairs = np.full(len(symbols), len(self.pairs) - 1)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs[inner] = self._pair(symbols[inner], symbols[inner + 1])
        done = [(owner[:0], symbols[:0])]
        while len(symbols):
            ranks = self.pair_ranks[pairs]
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, heads), np.diff(np.append(heads, len(owner))))
            ready = best == NEVER
            done.append((owner[ready], symbols[ready]))
            first = (ranks == best)[~ready]
            symbols, owner, pairs = (x[~ready] for x in (symbols, owner, pairs))
            at = np.flatnonzero(first)
            at = at[np.append(True, owner[at][1:] != owner[at][:-1])[:len(at)]]
            symbols[at] = self.joined[pairs[at]]
            pairs[at] = pairs[at + 1]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, owner, pairs = symbols[left], owner[left], pairs[left]
            at -= np.arange(len(at))
            for changed in (at[at > 0] - 1, at):
                changed = changed[changed + 1 < len(owner)]
                changed = changed[owner[changed] == owner[changed + 1]]
                pairs[changed] = self._pair(symbols[changed], symbols[changed + 1])
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def learn(self, units: list[str]) -> None:
        """Encode new units and keep the results, in the order of their numbers."""
        together = np.fromiter((len(u) <= LONG_UNIT and self.spelt(u) is not None for u in units), bool, len(units))
        plain, odd = np.flatnonzero(together), np.flatnonzero(~together)
        ids, owner = self._encode_together([units[i] for i in plain])
        alone = [self._encode_alone(units[i]) for i in odd]
        owner = np.concatenate([plain[owner], np.repeat(odd, [len(x[0]) for x in alone])])
        order = np.argsort(owner, kind="stable")
        sizes = np.concatenate([self.sizes[ids], *(x[1] for x in alone)])
        ids = np.concatenate([ids, *(x[0] for x in alone)])
        self.kept_ids = np.append(self.kept_ids, ids[order].astype(np.int32))
        self.kept_sizes = np.append(self.kept_sizes, sizes[order].astype(np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.bincount(owner, minlength=len(units))))

    def forget(self) -> None:
        """Drop the results of all units."""
        self.known = Numbers()
        self.kept_ids, self.kept_sizes, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for.

        The space that encoding puts first goes; if spaces are squeezed, so
        do pieces before the text that are only a space.
        """
        text = b"".join([self.surfaces[i] for i in ids]).decode("utf-8", "replace")
        if self.rules.add_dummy_prefix or self.rules.remove_extra_whitespaces:
            for i in ids:
                if not self.names[i].startswith(SPACE):
                    break
                text = text[1:]
                if self.names[i] != SPACE or not self.rules.remove_extra_whitespaces:
                    break
        return text

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids with the end id, and the bounds of their pieces in its bytes."""
        rules = self.rules
        simple = not self.map.nodes and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        prepared = [(SPACE + t.replace(" ", SPACE), None) if simple and t and SPACE not in t else self.normalised(t) for t in texts]
        if len(self.known) > self.cached:
            self.forget()
        before, number = len(self.known), self.known.__getitem__
        cut = []
        for whole, _ in prepared:
            units = self.units.findall(whole)
            cut.append(np.fromiter(map(number, units), np.int64, len(units)))
        if len(self.known) > before:
            self.learn(list(islice(self.known, before, None)))
        return [self._assembled(text, start, units) for text, (_, start), units in zip(texts, prepared, cut)]

    def _assembled(self, text: str, start: np.ndarray | None, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.ends[at]
        counts = self.ends[at + 1] - first
        stops = np.cumsum(counts)
        places = np.repeat(first - stops + counts, counts) + np.arange(stops[-1] if len(stops) else 0)
        ends = np.cumsum(self.kept_sizes[places])
        if start is None and text.isascii():
            bounds = np.concatenate(([0], ends - 1))
        else:
            if start is None:
                # The first byte of every character, after the space put first.
                raw = np.frombuffer(text.encode(), np.uint8)
                start = np.concatenate(([0], np.flatnonzero(raw & 0xC0 != 0x80), [len(raw)]))
            bounds = start[np.concatenate(([0], ends)).astype(np.int64)]
        return np.append(self.kept_ids[places], np.int32(self.end)), np.append(bounds, bounds[-1]).astype(np.int32)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays) if arrays else np.zeros(0, np.int32))


_encoders: dict[str, PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with piece ids, their place in the text, and their decoding.

    ``ids`` ends with the model's end id.  Piece ``i`` comes from the bytes
    ``bounds[i]`` to ``bounds[i + 1]`` of the text in UTF-8; where one
    character gave several pieces, the last of them has it.  ``decoded`` is what
    the ids say, in place of ``text``.  A null or empty text has only the end
    id; repeated rows are encoded each.  Other columns pass through; older ones
    named ``ids``, ``bounds`` or ``decoded`` are replaced.  The model file is
    read on the driver and sent to the executors.
    """
    with open(model, "rb") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(content)
    key = hashlib.sha256(content).hexdigest()

    def start():
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = PieceEncoder(shared.value)
        encoder = _encoders[key]

        def encode(batch: pa.RecordBatch) -> list:
            found = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            decoded = [encoder.decode(ids.tolist()) for ids, _ in found]
            return [_lists([x[0] for x in found]), _lists([x[1] for x in found]), pa.array(decoded, pa.string())]

        return encode

    numbers = ArrayType(IntegerType())
    return with_text_columns(docs, start, [StructField("ids", numbers), StructField("bounds", numbers),
                                           StructField("decoded", StringType())], drop=("text",))


def encoded_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document: their number, and digests of ids and decoding.

    The model is ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names, unless a file is given.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return encode_pieces(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
