"""SentencePiece tokens of whole texts, exactly, by backtracking instead of merging.

Byte-pair encoding merges the best adjacent pair until none is left.  The same
tokens can be found from left to right: take the longest piece at the current
position, keep it if merging its text and that of the token before it gives
just these two again, and otherwise try the next shorter one.  A position from
which no token leads on is marked in a bitfield and never tried again.  Tokens
whose neighbours all agree in this way are the ones that merging would give.

Merges never cross the start of a word if no piece does, so a word is encoded
once and then looked up while the task remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starling.llm.bytewise import chunks
from starling.llm.tables import read_documents

#: The mark that stands for a space.
SPACE_MARK = "▁"
#: Words and token pairs that a task remembers, at most; then it starts afresh.
REMEMBERED = 400_000
MODEL_FILE = "piece_bpe_32k.model"


class PieceEncoder:
    """Encoder of a merge-type (BPE) model with byte fallback and without user-defined symbols.

    Tokens are known by number: pieces by their id, and characters without a
    piece by numbers after those.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(n)]
        self.texts = [self.library.id_to_piece(i) for i in range(n)]
        self.ids = {piece: i for i, piece in enumerate(self.texts) if not special[i]}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.packed = [np.int32(i).tobytes() for i in range(n)]
        self.sizes, self.shorter = [len(piece) for piece in self.texts], [-1] * n
        self.automaton = ahocorasick.Automaton()
        for piece, i in list(self.ids.items()):
            self.shorter[i] = self._shorter(piece)
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.joined = {piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        across = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ids)
        self.words = re.compile(r"(?s).+" if across else f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.steps: dict[int, tuple[list[float], list[str], list[str]] | None] = {}

    def _character(self, character: str) -> int:
        """Number of a single character, a new one if it has no piece."""
        found = self.ids.get(character)
        if found is None:
            found = self.ids[character] = len(self.texts)
            self.texts.append(character)
            self.packed.append(np.array([self.bytes[b] for b in character.encode()], np.int32).tobytes())
            self.sizes.append(1)
            self.shorter.append(-1)
        return found

    def _shorter(self, piece: str) -> int:
        """The longest piece that ``piece`` starts with, or its first character; -1 if it has just one."""
        for k in range(len(piece) - 1, 1, -1):
            if piece[:k] in self.ids:
                return self.ids[piece[:k]]
        return self._character(piece[0]) if len(piece) > 1 else -1

    def _steps(self, token: int) -> tuple[list[float], list[str], list[str]] | None:
        """Merges that build a token: their scores, and the first and last part before each; none if they don't build it."""
        parts, scores, first, last = list(self.texts[token]), [], [], []
        while True:
            first.append(parts[0])
            last.append(parts[-1])
            pairs = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            scores.append(max(pairs, default=-np.inf))
            if scores[-1] == -np.inf:
                return (scores, first, last) if len(parts) == 1 else None
            at = pairs.index(scores[-1])
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _agree(self, last: int, token: int) -> bool:
        """Whether merging the two tokens' text gives them again; ``last`` is -1 at the start.

        Replays the merges of both, the best score first and the left one among
        equals, and looks for a better one between them.
        """
        for t in (last, token):
            if t >= 0 and t not in self.steps:
                self.steps[t] = self._steps(t)
        left, right = self.steps.get(last), self.steps[token]
        if last < 0 or left is None or right is None:
            return last < 0 and right is not None
        (scores, _, ends), (others, starts, _), i, j = left, right, 0, 0
        while True:
            between = self.scores.get(ends[i] + starts[j], -np.inf)
            if between > scores[i] and between >= others[j]:
                return False
            if scores[i] == others[j] == -np.inf:
                return True
            if scores[i] >= others[j]:
                i += 1
            else:
                j += 1

    def tokens(self, word: str) -> list[int]:
        """Numbers of the tokens of ``word``."""
        sizes, pairs, longest = self.sizes, self.pairs, [-1] * len(word)
        for end, piece in self.automaton.iter(word):
            # Matches come by their end, so the last one from each start is the longest.
            longest[end - sizes[piece] + 1] = piece
        longest = [self._character(word[i]) if piece < 0 else piece for i, piece in enumerate(longest)] + [-1]
        failed, out, at, last, token = 0, [], 0, -1, longest[0]
        while token >= 0:
            end = at + sizes[token]
            fits = not (failed and failed >> end & 1)
            if fits:
                pair = (last + 1 << 32) + token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= REMEMBERED:
                        pairs.clear()
                    fits = pairs[pair] = self._agree(last, token)
            if fits:
                out.append(token)
                at, last, token = end, token, longest[end]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                failed |= 1 << at
                token = out.pop()
                at -= sizes[token]
                last = out[-1] if out else -1
        return out

    def _word(self, word: str) -> bytes:
        """Ids of a word's tokens as the bytes of 32-bit numbers."""
        # A merge never joins two characters that are neighbours in no piece.
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        if cuts:
            units = [word[i:j] for i, j in zip([0, *cuts], [*cuts, None])]
            packed = b"".join([self.known.get(u) or self._word(u) for u in units])
        else:
            packed = b"".join([self.packed[t] for t in self.tokens(word)])
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        known = self.known.get
        return np.frombuffer(b"".join([known(w) or self._word(w) for w in self.words.findall(self.library.normalize(text))]), np.int32)


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> SentencePieceProcessor:
    """The library's processor alone, which decoding needs."""
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept by the Python process for later tasks."""
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default that of the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """``(key, ids)`` of every row of ``docs``: the token ids of its whole ``text``.

    Null and empty texts have no ids.  Rows are independent of each other, so
    repeated and null keys keep a row each; other columns are left out.  A very
    long text is encoded in one piece by one task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(sent.value).encode
        for batch in batches:
            for part, _, _ in chunks(batch):
                ids = [encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("key"), lists], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), "text").mapInArrow(run, f"key {dict(docs.dtypes)[key]}, ids array<int>")
    return rows.withColumnRenamed("key", key)


def decode_ids(rows: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """``(key, ids, text)``: the text that the ``ids`` of every row stand for; null ids give an empty text."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _decoder(sent.value).decode
        for batch in batches:
            ids = batch.column("ids")
            values = ids.flatten().to_numpy()
            ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
            texts = [decode(values[a:b].tolist()) if b > a else "" for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["key", "ids", "text"])

    types = dict(rows.dtypes)
    out = rows.select(F.col(key).alias("key"), "ids").mapInArrow(run, f"key {types[key]}, ids {types['ids']}, text string")
    return out.withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document with checksums of its ids and of the text they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined
    by commas) and ``decoded_sha256``.
    """
    model = read_model()
    decoded = decode_ids(encode_texts(read_documents(spark, base_dir), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
