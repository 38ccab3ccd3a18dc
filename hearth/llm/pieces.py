"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer chains three parts: a normaliser (a leading space, spaces written as ``▁``), the
vocabulary's pieces, and one arc of byte pieces for characters that no piece covers.  Composed with a
text it gives a lattice of all segmentations, and the encoding is the lattice's shortest path in the
tropical semiring (weights add along a path, the least total wins).

Unigram vocabularies weigh a piece by its negative log-probability.  Merge vocabularies have no such
weights: a segmentation is right exactly if no merge reaches over any of its borders, so the step between
two pieces weighs nothing if none does, and infinitely much otherwise.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hearth.llm.common import text_pieces

SPACE = "▁"
NO_PIECE = -1
KEPT_LETTERS = 1 << 24  # of words and pieces together; beyond it the kept words are forgotten
RUN_BYTES = 1 << 20
KEPT_STEPS = 1_000_000
BYTES_WEIGHT = 1e6
MODEL_FILE = "piece_bpe_32k.model"


class PieceTransducer(dict):
    """Encodes words (numbered and kept for reuse, as keys of this mapping) and whole texts."""

    def __init__(self, pieces: list[str], scores: list[float], normal: list[bool], bytes_: dict[int, int], merges: bool):
        super().__init__()
        self.merges, self.scores, self.byte_ids = merges, scores, bytes_
        self.output = [p.replace(SPACE, " ").encode() if n else b"" for p, n in zip(pieces, normal)]
        for byte, piece in bytes_.items():
            self.output[piece] = bytes([byte])
        self.pieces = pieces
        #: Every piece with its id, and every beginning of one that is no piece itself.
        self.arcs = {p[:n]: NO_PIECE for p, is_normal in zip(pieces, normal) if is_normal for n in range(1, len(p))}
        self.arcs.update((p, i) for i, (p, is_normal) in enumerate(zip(pieces, normal)) if is_normal)
        self._forget()
        self.steps: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[str, float]]] = {}
        # No piece reaches over these places, so what lies between them can be encoded by itself.
        inner = any(SPACE in p.lstrip(SPACE) for p in self.arcs)
        line = any("\n" in p for p in self.arcs)
        self.plain_words = not inner and not line
        self.words = re.compile(r"(?s).+" if inner or line else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


    def __reduce__(self):
        normal = [self.arcs.get(p) == i for i, p in enumerate(self.pieces)]
        return PieceTransducer, (self.pieces, self.scores, normal, self.byte_ids, self.merges)

    def _forget(self) -> None:
        self.clear()
        self.paths, self.ends, self.letters = array("i"), array("q", [0]), 0

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self.ends) - 1
        self.paths.extend(self.shortest_path(word))
        self.ends.append(len(self.paths))
        self.letters += len(word)
        return number

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that are merged last when a piece is built from its characters.

        Neighbours are merged by the best score of what they give, then from the left.
        """
        parts = list(piece)
        while len(parts) > 2:
            best = max(((self.scores[i], -at) for at in range(len(parts) - 1)
                        if (i := self.arcs.get(parts[at] + parts[at + 1], NO_PIECE)) >= 0), default=None)
            if best is None:
                return None
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, piece: int, side: int) -> list[tuple[str, float]]:
        """What stands at a piece's left (0) or right (1) edge while it is built, and until which score.

        Parts always have better scores than what they are merged into, so merges run from good to bad
        scores, and each part stays until the merge that takes it up.
        """
        found = self.edges.get((piece, side))
        if found is None:
            text, until, found = self.pieces[piece], -math.inf, []
            while True:
                found.append((text, until))
                parts = self._last_merge(text)
                if parts is None:
                    break
                text, until = parts[side], self.scores[self.arcs[text]]
            self.edges[piece, side] = found
        return found

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether no merge reaches over the border between two pieces."""
        found = True
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                both = self.arcs.get(a + b, NO_PIECE)
                # Of two equal merges the left one comes first.
                if both != NO_PIECE and self.scores[both] > a_until and self.scores[both] >= b_until:
                    found = False
        if len(self.steps) < KEPT_STEPS:
            self.steps[left << 32 | right] = found
        return found

    def shortest_path(self, word: str) -> list[int]:
        """Ids along the best path through the lattice of a normalised word."""
        path = self._open_path(word) if self.merges else self._least_path(word)
        found = []
        for at, piece in path:
            if piece != NO_PIECE:
                found.append(piece)
            else:
                found += [self.byte_ids[b] for b in word[at].encode()]
        return found

    def _pieces_at(self, word: str, at: int) -> list[tuple[int, int]]:
        """Arcs out of a place: where they end and their piece, the longest last."""
        found, get, size, end = [], self.arcs.get, len(word), at + 1
        piece = get(word[at])
        while piece is not None:
            if piece != NO_PIECE:
                found.append((end, piece))
            if end == size:
                break
            end += 1
            piece = get(word[at:end])
        if not found or found[0][0] > at + 1:
            found.insert(0, (at + 1, NO_PIECE))
        return found

    def _open_path(self, word: str) -> list[tuple[int, int]]:
        """The only path whose steps all weigh nothing, searched from the longest pieces on."""
        size, path, open_, dead = len(word), [], [self._pieces_at(word, 0)] if word else [], set()
        steps, at, last = self.steps, 0, NO_PIECE
        while at < size:
            arcs = open_[-1]
            if arcs:
                arc = end, piece = arcs.pop()
                if last == NO_PIECE or piece == NO_PIECE:
                    allowed = True
                else:
                    allowed = steps.get(last << 32 | piece)
                    if allowed is None:
                        allowed = self._may_follow(last, piece)
                if allowed and arc not in dead:
                    path.append((at, piece))
                    at, last = end, piece
                    if at < size:
                        open_.append(self._pieces_at(word, at))
            else:
                dead.add((at, last))
                open_.pop()
                at = path.pop()[0]
                last = path[-1][1] if path else NO_PIECE
        return path

    def _least_path(self, word: str) -> list[tuple[int, int]]:
        #: For each place, the least weight to get there, where the last step began, and its piece.
        best = [(0.0, 0, NO_PIECE), *[(math.inf, 0, NO_PIECE)] * len(word)]
        for at in range(len(word)):
            for end, piece in self._pieces_at(word, at):
                weight = best[at][0] + (BYTES_WEIGHT if piece == NO_PIECE else -self.scores[piece])
                if weight < best[end][0]:
                    best[end] = (weight, at, piece)
        path, end = [], len(word)
        while end:
            _, at, piece = best[end]
            path.append((at, piece))
            end = at
        return path[::-1]

    def _words(self, text: str) -> list[str]:
        if not text:
            return []
        if self.plain_words and text[0] != " " and "  " not in text and SPACE not in text:
            return (SPACE + text.replace(" ", f" {SPACE}").replace("\n", " \n ")).split(" ")
        return self.words.findall(SPACE + text.replace(" ", SPACE))

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end."""
        if self.letters + len(self.paths) > KEPT_LETTERS:
            self._forget()
        words = [self._words(text) for text in texts]
        firsts = np.cumsum([0, *map(len, words)])
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, firsts[-1])
        ends, paths = np.array(self.ends), np.array(self.paths)
        begins = ends[numbers]
        sizes = ends[numbers + 1] - begins
        places = np.concatenate([[0], np.cumsum(sizes)])
        return paths[np.arange(places[-1]) + np.repeat(begins - places[:-1], sizes)], places[firsts]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def decode_all(self, ids: np.ndarray, places: np.ndarray) -> list[bytes]:
        """The UTF-8 bytes of all texts, each with the space that encoding puts before it."""
        found = pa.array(self.output, pa.large_binary()).take(pa.array(ids))
        ends = np.frombuffer(found.buffers()[1], np.int64, len(ids) + 1)[places].tolist()
        joined = memoryview(found.buffers()[2] or b"")
        return [bytes(joined[a:b]) for a, b in zip(ends, ends[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that form no character become replacement characters."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def load_transducer(model_file: str, merges: bool = True) -> PieceTransducer:
    """Compile a SentencePiece model with byte fallback whose normaliser only marks spaces.

    ``merges`` tells whether its vocabulary was built by merging pairs or holds unigram probabilities.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    bytes_ = {int(pieces[i][1:-1], 16): i for i in ids if model.is_byte(i)}
    if len(bytes_) != 256:
        raise ValueError("the model has no byte fallback")
    if model.normalize("ａ  ﬁ ") != f"{SPACE}ａ{SPACE * 2}ﬁ{SPACE}":
        raise ValueError("the model's normaliser changes more than spaces")
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    return PieceTransducer(pieces, [model.get_score(i) for i in ids], [not s for s in special], bytes_, merges)


def encode_pieces(documents: DataFrame, transducer: PieceTransducer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, pieces, n_pieces, exact`` for every row.

    ``exact`` tells whether decoding gives the text back; only a text that holds ``▁`` itself does not.
    Null and empty texts have no pieces.  Repeated rows stay; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(transducer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for first, texts in text_pieces(batch.column(1), RUN_BYTES):
                ids, places = own.encode_all([text.decode() for text in texts])
                exact = [found == (text and b" " + text) for found, text in zip(own.decode_all(ids, places), texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(np.diff(places), pa.int32()), pa.array(exact)], [id_col, "pieces", "n_pieces", "exact"])

    return documents.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {dict(documents.dtypes)[id_col]}, pieces array<int>, n_pieces int, exact boolean")


def decode_pieces(encoded: DataFrame, transducer: PieceTransducer, pieces_col: str = "pieces") -> DataFrame:
    """All columns of ``encoded`` with the pieces replaced by ``text``; null pieces give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(transducer)

    @F.pandas_udf("string")
    def text(column):
        own = shared.value
        return column.map(lambda ids: None if ids is None else own.decode(ids))

    return encoded.withColumn("text", text(pieces_col)).drop(*({pieces_col} - {"text"}))


def document_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), load_transducer(os.path.join(folder, MODEL_FILE)))
