"""Byte-level BPE encoding and decoding through a lazily determinised transducer.

Byte-pair merging of a piece has one result: the token sequence in which every
two neighbours stay apart when their joined bytes are merged on their own. That
makes the encoder a finite-state transducer. Reading a piece byte by byte, a
hypothesis is a list of finished tokens and the bytes of a token still being
read; it dies when no vocabulary entry starts with those bytes or when a finished
token would have merged with the one before it. A set of live hypotheses is one
state of the deterministic machine. States and transitions are built the first
time a text needs them and kept. As soon as all hypotheses agree on a token it is
emitted, so the lookahead is bounded by the longest vocabulary entry.

Decoding concatenates token bytes chunk by chunk and runs them through an
incremental UTF-8 decoder, which keeps an unfinished character between chunks.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm.hashing import text_blocks


def split_pattern(letter: str, number: str, other: str) -> str:
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|\s+(?!\S)|\s+"


# The split pattern that belongs to the rank files: each match is encoded separately.
SPLIT_PATTERN = split_pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
# Letters and numbers that came after Unicode 16, the version by which vocabularies are applied:
# there they are neither letter nor number.
NEWER = (r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
         r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
         r"\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F"
         r"\U00012550-\U00012686\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6"
         r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2"
         r"\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6"
         r"\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
         r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED"
         r"\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
         r"\U000323B0-\U00033479\U0003D000-\U0003FC3F")
RANK_FILE = "byte_bpe_50k.tiktoken"
# Entries kept per worker before states and pairs start afresh. They bound memory, not results.
MAX_STATES = 200_000
MAX_PAIRS = 400_000
# Pieces kept that were used lately, and as many that were used before them.
MAX_PIECES = 150_000
# Pieces longer than this bypass the piece cache, which long ones would fill.
MAX_CACHED_PIECE = 48
NEVER = 1 << 60
BYTES = [bytes((b,)) for b in range(256)]


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


class Transducer:
    """Encodes pieces of bytes to token ids; see the module's description."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longer = {token[:i] for token in ranks for i in range(1, len(token))}
        self._edges: dict[int, tuple[list, list]] = {}
        self._apart: dict[int, bool] = {}
        self._reset()

    def _reset(self) -> None:
        # A state is a tuple of hypotheses (tokens not yet emitted, last token, bytes being read).
        start = (((), -1, b""),)
        self._states = {start: 0}
        self._hypotheses = [start]
        # From state * 256 + byte to the next state and the tokens emitted on the way.
        self._steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._ends: list[tuple[int, ...]] = [()]
        if len(self._apart) > MAX_PAIRS:
            self._apart.clear()

    def edges(self, token: int) -> tuple[list, list]:
        """The parts at a token's left and right end while its bytes are merged.

        Each part comes with the rank of the merge that ends it.
        """
        found = self._edges.get(token)
        if found is None:
            data = self.tokens[token]
            parts, left, right = [data[i:i + 1] for i in range(len(data))], [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            found = self._edges[token] = left + [(data, NEVER)], right + [(data, NEVER)]
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens survive merging of their joined bytes.

        Merges run by rising rank, equal ranks from the left, so two facing parts
        merge when their rank comes up before another merge ends either of them.
        """
        pair = left << 32 | right
        found = self._apart.get(pair)
        if found is None:
            rank_of = self.ranks.get
            facing = self.edges(right)[0]
            found = self._apart[pair] = not any(
                rank_of(a + b, NEVER) < end_a and rank_of(a + b, NEVER) <= end_b and a + b in self.ranks
                for a, end_a in self.edges(left)[1] for b, end_b in facing)
        return found

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        alive, ended = [], None
        for pending, last, partial in self._hypotheses[state]:
            partial += BYTES[byte]
            if partial in self.longer:
                alive.append((pending, last, partial))
            # The bytes read so far have one token sequence, so the first that fits is the only one.
            if ended is None:
                token = self.ranks.get(partial)
                if token is not None and (last < 0 or self.stay_apart(last, token)):
                    ended = pending + (token,), token, b""
        alive.append(ended)
        first, agreed = alive[0][0], 0
        while all(len(pending) > agreed and pending[agreed] == first[agreed] for pending, _, _ in alive):
            agreed += 1
        key = tuple((pending[agreed:], last, partial) for pending, last, partial in alive)
        to = self._states.get(key)
        if to is None:
            to = self._states[key] = len(self._hypotheses)
            self._hypotheses.append(key)
            self._ends.append(key[-1][0])
        found = self._steps[state << 8 | byte] = to, first[:agreed]
        return found

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece, read once from left to right."""
        if len(self._hypotheses) > MAX_STATES:
            self._reset()
        state, out, known = 0, [], self._steps.get
        for byte in piece:
            state, emitted = known(state << 8 | byte) or self._step(state, byte)
            if emitted:
                out += emitted
        return out + list(self._ends[state])


class Pieces(dict):
    """Token ids by piece; a piece that is missing is encoded when it is looked up.

    When it is full, its pieces become the earlier ones, from which those still in use return.
    """

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer
        self.earlier: dict[str, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.earlier.get(piece)
        if ids is None:
            ids = tuple(self.transducer.encode(piece.encode("utf-8")))
        if len(piece) <= MAX_CACHED_PIECE:
            if len(self) >= MAX_PIECES:
                self.earlier = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Decimals(dict):
    """Numbers as decimal text, each written once."""

    def __missing__(self, number: int) -> str:
        text = self[number] = str(number)
        return text


class Codec:
    """Whole-text encoding and decoding with one rank file."""

    def __init__(self, data: bytes):
        self.transducer = Transducer(parse_ranks(data))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._without_newer = frozenset(regex.findall(f"[{NEWER}]", "".join(map(chr, range(1 << 18))))).isdisjoint
        self._split_newer = regex.compile(split_pattern(
            rf"(?:(?![{NEWER}])\p{{L}})", rf"(?:(?![{NEWER}])\p{{N}})", rf"(?:[^\s\p{{L}}\p{{N}}]|[{NEWER}])")).findall
        self._ids_of = Pieces(self.transducer).__getitem__

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; special tokens are never recognised."""
        split = self._split if text.isascii() or self._without_newer(text) else self._split_newer
        return list(chain.from_iterable(map(self._ids_of, split(text))))

    def decode_stream(self, ids: Iterable[int], chunk: int = 65_536) -> Iterator[str]:
        """Text of a token stream, chunk by chunk, never cutting a character in two.

        Bytes that are not UTF-8 come out as U+FFFD.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        table, ids = self.transducer.tokens, list(ids)
        for at in range(0, len(ids), chunk):
            yield utf8.decode(b"".join(map(table.__getitem__, ids[at:at + chunk])))
        yield utf8.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(data: bytes) -> Codec:
    """The worker's codec for a rank file, kept between tasks."""
    return Codec(data)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the 50k byte-level file in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode_decode(docs: DataFrame, ranks: bytes | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again and return both.

    One row per input row: the id column, ``tokens array<int>`` and ``decoded
    string``. A null text counts as empty: no tokens, an empty decoded text. Other
    columns are left out, so their names can't clash.
    """
    return _coded(docs, ranks, id_col, text_col, "tokens array<int>, decoded string",
                  lambda ids, parts: (np.array(ids, dtype=np.int32), "".join(parts)))


def encoding_digests(docs: DataFrame, ranks: bytes | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_decode`` with short columns: count and SHA-256 of the ids, SHA-256 of the decoded bytes.

    The ids are hashed as decimals joined by one space. Digests are taken inside
    the encoding task, so no token list leaves it.
    """
    decimal = Decimals().__getitem__

    def digests(ids: list[int], parts: Iterator[str]) -> tuple[int, str, str]:
        decoded = hashlib.sha256()
        for part in parts:
            decoded.update(part.encode("utf-8"))
        return len(ids), hashlib.sha256(" ".join(map(decimal, ids)).encode()).hexdigest(), decoded.hexdigest()

    return _coded(docs, ranks, id_col, text_col,
                  "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def token_counts(docs: DataFrame, ranks: bytes | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens`` of every whole text; a null text has none."""
    data = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = codec(data.value).encode
        return pd.Series([len(encode(text)) if text else 0 for text in texts], dtype="int64")

    # A deterministic function would be evaluated again for each filter on its result.
    return docs.select(F.col(id_col), count.asNondeterministic()(F.col(text_col)).alias("n_tokens"))


def _coded(docs: DataFrame, ranks: bytes | None, id_col: str, text_col: str, fields: str, summary) -> DataFrame:
    data = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    out = {name: kinds[kind] for name, kind in (field.split() for field in fields.split(", "))}

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(data.value)
        # Small blocks keep the tokens of only a few texts in memory.
        for block in text_blocks(batches):
            rows = []
            for text in block["text"].to_pylist():
                ids = own.encode(text) if text else []
                rows.append(summary(ids, own.decode_stream(ids)))
            yield pa.RecordBatch.from_arrays(
                [block["id"], *(pa.array(column, kind) for column, kind in zip(zip(*rows), out.values()))],
                names=["id", *out])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(coded, f"id {kind}, {fields}").withColumnRenamed("id", id_col)


def encoding_report(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table; see ``encoding_digests``."""
    return encoding_digests(spark.read.parquet(f"{source}/documents.parquet"))
