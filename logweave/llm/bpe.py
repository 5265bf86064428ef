"""Exact byte-pair encoding by dynamic programming over prefixes.

In a byte-pair encoding every prefix of a word has one encoding, and a
sequence of tokens is an encoding exactly when each two neighbours are.  So
it suffices to store the last token of each prefix: among the vocabulary
entries that end at a position (found by an automaton over the vocabulary),
it is the one that is compatible with the last token of what precedes it.
Following these tokens back from the end of the word gives its ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata
import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from logweave.llm.words import with_text_columns
from logweave.session import table_path

WORD_END = "</w>"
NEVER = 1 << 60
CACHED_WORDS = 600_000
WHITE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write the 256 byte values.

    Visible characters stand for themselves; the other bytes, in order, are
    written as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file.

    The file describes a byte-level BPE whose last symbol of each word
    carries the suffix ``</w>``, with NFC and lower-casing before it.
    Results for words are kept for later texts and emptied when there are
    ``cached`` of them, which bounds their memory.
    """

    def __init__(self, spec: dict, cached: int = CACHED_WORDS):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cached = cached
        self.runs = EncodedRuns(self)
        self.fits: dict[int, bool] = {}
        self._read_merges(model["merges"])
        self._build_automaton()

    def _read_merges(self, merges: list) -> None:
        """For each token its outermost symbols, and how long each stands.

        ``lefts`` and ``rights`` list the symbols that are a token's first
        or last one while it is put together, each with the rank of the merge
        that consumes it.
        """
        self.rank: dict[tuple[int, int], int] = {}
        self.lefts = {i: [(i, NEVER)] for i in self.vocab.values()}
        self.rights = {i: [(i, NEVER)] for i in self.vocab.values()}
        made = set()
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = self.vocab[left], self.vocab[right], self.vocab[left + right]
            self.rank.setdefault((a, b), rank)
            if whole not in made:
                made.add(whole)
                self.lefts[whole] = [(s, min(end, rank)) for s, end in self.lefts[a]] + [(whole, NEVER)]
                self.rights[whole] = [(s, min(end, rank)) for s, end in self.rights[b]] + [(whole, NEVER)]

    def _build_automaton(self) -> None:
        letters = byte_letters()
        entries: dict[str, list[int | None]] = {}
        for token, i in self.vocab.items():
            ends = token.endswith(WORD_END) and token != WORD_END
            plain = token[:-len(WORD_END)] if ends else token
            if all(c in letters for c in plain):
                key = "".join(chr(letters[c]) for c in plain)
                entries.setdefault(key, [None, None])[ends] = i
        self.automaton = ahocorasick.Automaton()
        for key, (inner, final) in entries.items():
            self.automaton.add_word(key, (len(key), inner, final))
        self.automaton.make_automaton()

    def compatible(self, a: int, b: int) -> bool:
        """Whether the encoding of ``a`` and ``b`` together is ``a, b``.

        It is not if some merge joins the last symbol of ``a`` with the first
        of ``b`` before both are consumed within their own tokens.  Of equal
        merges the leftmost comes first.
        """
        return not any((rank := self.rank.get((x, y), NEVER)) < x_end and rank <= y_end and rank < NEVER
                       for x, x_end in self.rights[a] for y, y_end in self.lefts[b])

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word."""
        text = word.encode("utf-8", "surrogatepass").decode("latin-1")
        size, fits = len(text), self.fits
        last = [0] * (size + 1)
        start_of = [-1] * (size + 1)
        start_of[0] = 0
        for at, (length, inner, final) in self.automaton.iter(text):
            end = at + 1
            start = end - length
            if start_of[end] >= 0 or start_of[start] < 0:
                continue
            token = final if end == size else inner
            if token is None:
                continue
            if start:
                pair = last[start] << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.compatible(last[start], token)
                if not fit:
                    continue
            last[end], start_of[end] = token, start
        ids = []
        while size > 0:
            ids.append(last[size])
            size = start_of[size]
        return ids[::-1]

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a whole text as bytes, and the decoded text."""
        if self.special and "<|" in text:
            found = [x for part in self.split.split(text) for x in (
                [(self.special[part].to_bytes(4, "little"), part)] if part in self.special else self._plain(part))]
        else:
            found = self._plain(text)
        return b"".join([x[0] for x in found]), " ".join([x[1] for x in found])

    def _plain(self, text: str) -> list[tuple[bytes, str]]:
        """Ids and tokens of each run without white space."""
        # A capital sigma becomes the same small letter wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split also cuts at four control characters that are not white space.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        if len(self.runs) > self.cached or len(self.fits) > 8 * self.cached:
            self.runs.clear()
            self.fits.clear()
        known = self.runs
        return [known[run] for run in (filter(None, WHITE.split(text)) if odd else text.split())]


class EncodedRuns(dict):
    """Ids and tokens of runs without white space, worked out when first asked for."""

    def __init__(self, encoder: WordEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, run: str) -> tuple[bytes, str]:
        encoder = self.encoder
        ids = [i for piece in encoder.pieces.findall(run) for i in encoder.word_ids(piece)]
        found = struct.pack(f"<{len(ids)}I", *ids), " ".join([encoder.names[i] for i in ids])
        if len(run) < 100:
            self[run] = found
        return found


_encoders: dict[str, WordEncoder] = {}


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with token ids and their decoding in place of the text.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers,
    ``decoded`` the tokens joined by spaces.  A null or empty text gives no
    ids and an empty decoding; repeated rows are encoded each.  Other columns
    pass through; older ones named ``ids`` or ``decoded`` are replaced.  The
    tokenizer file is read on the driver and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    spec = docs.sparkSession.sparkContext.broadcast(content)
    key = hashlib.sha256(content.encode()).hexdigest()

    def start():
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(json.loads(spec.value))
        encoder = _encoders[key]

        def encode(batch: pa.RecordBatch) -> list:
            found = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            return [pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())]

        return encode

    return with_text_columns(docs, start, [StructField("ids", BinaryType()), StructField("decoded", StringType())],
                             drop=("text",))


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token ids of every document, with their number and digests of ids and decoding.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names, unless a file is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs.select("doc_id", "text"), tokenizer_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the whole documents table."""
    return encode_documents(spark.read.parquet(table_path(tables_dir, "documents")))
