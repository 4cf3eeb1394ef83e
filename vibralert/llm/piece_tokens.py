"""SentencePiece BPE encoding and decoding, exact for a given model file.

A merge-type vocabulary gives every text one right split into pieces.  It is
found without replaying the merges of the whole text: an Aho-Corasick
automaton lists the longest piece starting at each position, pieces are taken
greedily, and each new piece is accepted only if it is compatible with the one
before it, that is if merging the characters of the two afresh gives back
exactly these two.  When no piece fits, the search steps back; a bitfield keeps
the positions from which no split can be completed, so none is tried twice.
Pieces never reach across the start of a word, so each distinct word is split
once per task and looked up afterwards.

Supported models: BPE with identity normalisation and byte fallback.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vibralert.sources.tables import table_path
from vibralert.workers import ship_library

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Distinct words kept per task; the table starts afresh beyond that.
REMEMBERED_WORDS = 400_000
#: Longer words are split each time they occur.
LONGEST_REMEMBERED = 64


class PieceVocabulary:
    """The pieces, their merge scores and their kinds, read from a model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.scores = [model.get_score(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.silent = {i for i in ids if model.is_control(i)}
        self.unknown = model.unk_id()
        self.begin, self.end = model.bos_id(), model.eos_id()
        if len(self.bytes) != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError(f"{model_file} has pieces that reach across words")


class PieceCodec:
    """Encodes and decodes texts with a vocabulary; one per task."""

    def __init__(self, vocabulary: PieceVocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        special = vocabulary.silent | {vocabulary.unknown} | set(vocabulary.bytes.values())
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if i not in special}
        self.letters = {p for p in self.ids if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.lengths = [len(p) for p in vocabulary.pieces]
        self.compatible: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.shorter: dict[int, int] = {}
        self.words: dict[str, bytes] = {}
        self.surface = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for value, i in vocabulary.bytes.items():
            self.surface[i] = bytes([value])
        for i in vocabulary.silent:
            self.surface[i] = b""
        self.surface[vocabulary.unknown] = " ⁇ ".encode()
        self._words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

    def last_merge(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merging ends in ``piece``; None for one letter or a piece that never arises."""
        parts, joined = [self.ids.get(letter, -1) for letter in self.vocabulary.pieces[piece]], None
        while len(parts) > 1:
            best, at = -math.inf, -1
            for k in range(len(parts) - 1):
                merged = self.joined(parts[k], parts[k + 1])
                if merged >= 0 and self.vocabulary.scores[merged] > best:
                    best, at = self.vocabulary.scores[merged], k
            if at < 0:
                return None
            joined = parts[at], parts[at + 1]
            parts[at : at + 2] = [self.joined(*joined)]
        return joined

    def joined(self, left: int, right: int) -> int:
        """The piece that two adjacent pieces merge into; -1 if there is none."""
        if left < 0 or right < 0:
            return -1
        return self.ids.get(self.vocabulary.pieces[left] + self.vocabulary.pieces[right], -1)

    def edge(self, piece: int, side: int) -> list[tuple[int, float]]:
        """What stands at one edge of ``piece`` while it is merged, each with the score of the merge that ends it."""
        known = self.edges.get((piece, side))
        if known is None:
            merge = self.last_merge(piece)
            inner = self.edge(merge[side], side) if merge else []
            if inner:
                inner = [*inner[:-1], (inner[-1][0], self.vocabulary.scores[piece])]
            known = self.edges[piece, side] = [*inner, (piece, -math.inf)]
        return known

    def arises(self, piece: int) -> bool:
        return self.lengths[piece] == 1 or len(self.edge(piece, 1)) > 1

    def fits(self, before: int, piece: int) -> bool:
        """Whether ``piece`` may follow ``before`` (-1: nothing stands before it).

        Both are merged afresh side by side, looking only at the two symbols that
        meet: if these would merge before either is used up, the pair never arises.
        """
        known = self.compatible.get((before, piece))
        if known is None:
            known = self.arises(piece)
            if known and before >= 0:
                left, right = iter(self.edge(before, 1)), iter(self.edge(piece, 0))
                (a, a_ends), (b, b_ends) = next(left), next(right)
                while known:
                    across = self.joined(a, b)
                    if across >= 0 and self.vocabulary.scores[across] > a_ends and self.vocabulary.scores[across] >= b_ends:
                        known = False
                    elif a_ends == b_ends == -math.inf:
                        break
                    elif a_ends >= b_ends:
                        a, a_ends = next(left)
                    else:
                        b, b_ends = next(right)
            self.compatible[before, piece] = known
        return known

    def next_shorter(self, piece: int) -> int:
        """The longest piece that ``piece`` starts with, besides itself; -1 if none."""
        found = self.shorter.get(piece)
        if found is None:
            text = self.vocabulary.pieces[piece]
            found = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
            self.shorter[piece] = found
        return found

    def split(self, text: str) -> list[int]:
        """Pieces of a text all of whose characters are pieces."""
        longest, known = self.automaton.iter_long, self.compatible.get
        taken: list[int] = []
        failed = bytearray(len(text) // 8 + 1)
        at, before, ahead = 0, -1, longest(text)
        while at < len(text):
            piece = next(ahead)[1]  # every letter is a piece, so this one starts right here
            fit = known((before, piece))
            if not failed[(end := at + self.lengths[piece]) >> 3] >> (end & 7) & 1 and (fit or fit is None and self.fits(before, piece)):
                taken.append(piece)
                at, before = end, piece
                continue
            while True:
                piece = self.next_shorter(piece)
                if piece < 0:  # nothing fits here: mark the place and take back the piece before it
                    failed[at >> 3] |= 1 << (at & 7)
                    piece = taken.pop()
                    at -= self.lengths[piece]
                    before = taken[-1] if taken else -1
                    continue
                end = at + self.lengths[piece]
                if not failed[end >> 3] >> (end & 7) & 1 and self.fits(before, piece):
                    break
            taken.append(piece)
            at, before, ahead = end, piece, longest(text, end)
        return taken

    def word_ids(self, word: str) -> bytes:
        """Ids of one word with its leading spaces, as little-endian 32-bit integers."""
        if self.letters.issuperset(word):
            ids = self.split(word)
        else:
            ids, run = [], ""
            for letter in word:
                if letter in self.letters:
                    run += letter
                    continue
                ids += self.split(run) if run else []
                ids += [self.vocabulary.bytes[b] for b in letter.encode()]
                run = ""
            ids += self.split(run) if run else []
        packed = np.array(ids, "<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            self.words[word] = packed
        return packed

    def encode(self, text: str | None, ends: bool = True) -> np.ndarray:
        """Ids of a text (null: empty), by default with the begin and end ids."""
        known, found = self.words, []
        if text:
            for word in self._words.findall(SPACE + text.replace(" ", SPACE)):
                found.append(known.get(word) or self.word_ids(word))
        if ends:
            found.insert(0, np.array([self.vocabulary.begin], "<u4").tobytes())
            found.append(np.array([self.vocabulary.end], "<u4").tobytes())
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids) -> str:
        """The text of some ids; bytes that are no UTF-8 become U+FFFD, one each."""
        ids = ids.tolist() if isinstance(ids, np.ndarray) else list(ids)
        raw = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if i not in self.vocabulary.silent), None)
        if first is not None and self.vocabulary.pieces[first].startswith(SPACE):
            raw = raw[1:]  # the space that encoding puts before every text
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _decode_bytewise(raw)


def _decode_bytewise(raw: bytes) -> str:
    out, at = [], 0
    while at < len(raw):
        try:
            out.append(raw[at:].decode())
            break
        except UnicodeDecodeError as error:
            out.append(raw[at : at + error.start].decode() + "�")
            at += error.start + 1
    return "".join(out)


def _with_tokens(batches: Iterator[pa.RecordBatch], text_at: int, columns, vocabulary) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(vocabulary)
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            tokens, decoded = [], []
            for text in part.column(text_at):
                ids = codec.encode(text.as_py())
                tokens.append(ids)
                if columns.decodes:
                    decoded.append(codec.decode(ids))
            others = [i for i, name in enumerate(part.schema.names) if i != text_at or columns.keeps_text]
            names = [*(part.schema.names[i] for i in others), *columns.names]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in others), *columns(tokens, decoded)], names)


class _Ids:
    names, decodes, keeps_text = ["n_tokens", "token_ids"], False, False
    types = "n_tokens bigint, token_ids array<int>"

    def __call__(self, tokens, decoded):
        sizes = [len(t) for t in tokens]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens).astype(np.int32)))
        return pa.array(sizes, pa.int64()), ids


class _Full(_Ids):
    names, decodes, keeps_text = ["n_tokens", "token_ids", "decoded"], True, True
    types = "n_tokens bigint, token_ids array<int>, decoded string"

    def __call__(self, tokens, decoded):
        return *super().__call__(tokens, decoded), pa.array(decoded, pa.string())


class _Digests:
    decodes, keeps_text = True, False
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    types = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def __call__(self, tokens, decoded):
        return (
            pa.array([len(t) for t in tokens], pa.int64()),
            pa.array([hashlib.sha256(t.tobytes()).hexdigest() for t in tokens]),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
        )


def _apply(documents: DataFrame, model_file: str | None, columns) -> DataFrame:
    vocabulary = PieceVocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    spark = documents.sparkSession
    ship_library(spark)
    kept = documents.drop(*columns.names)
    passed = [f for f in kept.schema if f.name.lower() != "text" or columns.keeps_text]
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in passed)
    run = partial(_with_tokens, text_at=[c.lower() for c in kept.columns].index("text"), columns=columns, vocabulary=vocabulary)
    return kept.mapInArrow(run, ", ".join(filter(None, [schema, columns.types])))


def tokenize(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``documents`` with ``n_tokens``, ``token_ids`` (begin and end ids included) and ``decoded``.

    Needs a column ``text``; a null text counts as empty and gets the two end
    ids.  Input columns named like the added ones are replaced.  Each row stands
    alone, so repeated rows give repeated results and no row moves between tasks.
    """
    return _apply(documents, model_file, _Full())


def encode_texts(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Like ``tokenize``, with ``n_tokens`` and ``token_ids`` in place of the text."""
    return _apply(documents, model_file, _Ids())


def token_digests(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Like ``tokenize``, with the count of ids and SHA-256 digests in place of all texts and ids."""
    return _apply(documents, model_file, _Digests())


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every stored document."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return token_digests(documents.select("doc_id", "text"))
