"""Byte-pair encoding as a stream transducer, and its inverse.

Whether a merge happens can depend on text further right, but only so far: the
merge list itself says how far (:func:`lookahead`).  Long words are therefore
encoded through a window: tokens that end more than that distance before its
end can no longer change and are emitted, so memory does not grow with a word's
length.  Decoding feeds token bytes through an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import struct
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from pitlane.llm.stored import input_columns, stored

WINDOW = 512            # bytes of a long word looked at beyond the lookahead
REMEMBERED = 500_000    # words whose tokens a task keeps

_SPACES = r"\t-\r "
_LETTERS = "a-zÀ-ÖØ-öø-ɏ"          # all lower-case ASCII and the letters of the next two blocks
_OTHER = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ɏ]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def lookahead(merges: list[tuple[str, str]], suffix: str) -> int:
    """Letters beyond a token's end that can still decide whether it forms.

    A merge is undone only by an earlier one that takes a part from its right
    edge and joins it with what follows; that one hangs on still earlier merges
    further right.  The longest such chain is the distance wanted.
    """
    size = {a + b: 0 for a, b in merges}
    parts = {a + b: (i, b) for i, (a, b) in reversed(list(enumerate(merges)))}
    size = {t: len(t.removesuffix(suffix)) if suffix else len(t) for t in {*size, *(x for m in merges for x in m)}}
    ranks: dict[str, list[int]] = {}        # by left part: ranks, and the farthest reach up to each
    reach: dict[str, list[int]] = {}
    longest = max(size.values(), default=1)
    for rank, (left, right) in enumerate(merges):
        beyond, edge, before = 0, right, rank
        while True:
            at = bisect_left(ranks.get(edge, []), before)
            if at:
                beyond = max(beyond, reach[edge][at - 1])
            if edge not in parts:
                break
            before, edge = parts[edge]
        own = size[right] + beyond
        ranks.setdefault(left, []).append(rank)
        reach.setdefault(left, []).append(max(own, reach[left][-1] if reach.get(left) else 0))
        longest = max(longest, own)
    return longest


class Encoder:
    """A tokenizer read from a ``tokenizers`` JSON file with an NFC and lower
    case normaliser, one split pattern, byte letters and a word-end suffix."""

    def __init__(self, config: dict):
        model = config["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = lookahead(merges, self.suffix)
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.pattern: str = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.letters = byte_letters()

    def merged(self, parts: list[str]) -> list[str]:
        """Join the pair of lowest rank, leftmost first, until none is left."""
        rank_of, none = self.ranks.get, 1 << 60
        ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != none:
            i = ranks.index(low)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), none)
        return parts

    def stream(self, data: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one word whose bytes arrive in pieces of any size."""
        held: list[str] = []
        for piece in data:
            for at in range(0, len(piece), WINDOW):
                held += [self.letters[b] for b in piece[at:at + WINDOW]]
                if len(held) > self.lookahead + WINDOW:
                    stable, taken = len(held) - self.lookahead, 0
                    for token in self.merged(list(held)):
                        if taken + len(token) > stable:
                            break
                        taken += len(token)
                        yield self.vocabulary[token]
                    held = held[taken:]
        if held:
            held[-1] += self.suffix
            yield from (self.vocabulary[t] for t in self.merged(held) if t in self.vocabulary)


class Words(dict):
    """Ids of words as little-endian 32-bit bytes, worked out when first met."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        coder = self.encoder
        data = word.encode()
        if len(data) > WINDOW:
            return np.fromiter(coder.stream([data]), dtype="<u4").tobytes()
        letters = [coder.letters[b] for b in data]
        letters[-1] += coder.suffix
        ids = self.pack([coder.vocabulary[t] for t in coder.merged(letters) if t in coder.vocabulary])
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encodes and decodes whole texts with bounded working memory."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.words = Words(encoder)
        self.split = regex.compile(encoder.pattern)
        # the same pattern for texts of Latin letters, with its classes spelled out
        latin = (encoder.pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{_SPACES}{_LETTERS}0-9]")
                 .replace(r"[\p{L}]", f"[{_LETTERS}]").replace(r"[\p{N}]", "[0-9]"))
        self.split_latin = self.split if r"\p" in latin else re.compile(latin)
        self.special = re.compile("(" + "|".join(map(re.escape, encoder.special)) + ")") if encoder.special else None
        tokens = {i: t for t, i in (encoder.vocabulary | encoder.special).items()}
        self.names = [tokens.get(i, "").encode() for i in range(max(tokens) + 1)]
        back = {c: bytes([b]) for b, c in enumerate(encoder.letters)}
        special = set(encoder.special.values())
        self.bytes = [tokens.get(i, "").encode() if i in special else b"".join(
            back[c] for c in tokens.get(i, "").removesuffix(encoder.suffix))
            + (b" " if encoder.suffix and tokens.get(i, "").endswith(encoder.suffix) else b"")
            for i in range(max(tokens) + 1)]

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # letter by letter: a final sigma is no special case
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        found = (self.split if _OTHER.search(text) else self.split_latin).findall(text)
        return b"".join(map(self.words.__getitem__, found))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not self.special or not self.special.search(text):
            return self._plain(text)
        return b"".join(np.array([self.encoder.special[part]], "<u4").tobytes() if part in self.encoder.special
                        else self._plain(part) for part in self.special.split(text))

    def _decode(self, ids: bytes, tokens: list[bytes], between: bytes, at_once: int) -> Iterator[str]:
        """Text in pieces, whatever its length.  Bytes of a letter cut by a border
        between tokens wait for the next token."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, "<u4")
        for at in range(0, len(numbers), at_once):
            piece = between.join(map(tokens.__getitem__, numbers[at:at + at_once].tolist()))
            yield machine.decode(between + piece if at else piece)
        yield machine.decode(b"", final=True)

    def decode_names(self, ids: bytes, at_once: int = 4096) -> Iterator[str]:
        """The tokens' own names with spaces between: what a tokenizer file without
        a decoder section stands for."""
        return self._decode(ids, self.names, b" ", at_once)

    def decode_text(self, ids: bytes, at_once: int = 4096) -> Iterator[str]:
        """The normalised text with a space after each word."""
        return self._decode(ids, self.bytes, b"", at_once)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: id, ``ids`` (little-endian 32-bit), ``n_tokens``, and SHA-256 of
    the ids and of the decoded token names.

    ``tokenizer`` is a tokenizer file's path, by default that of the folder in
    TOKENIZER_DIR; only the calling process reads it.  NULL and empty texts have
    no tokens.  Special tokens spelled out in a text become their ids.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as source:
        shared = docs.sparkSession.sparkContext.broadcast(Encoder(json.load(source)))
    rows = input_columns(docs, id=id_col, text=text_col)

    def run(batches):
        codec = Codec(shared.value)
        for batch in batches:
            ids, inside, outside = [], [], []
            for text in batch.column("text"):
                ids.append(codec.encode(text.as_py() or ""))
                inside.append(hashlib.sha256(ids[-1]).hexdigest())
                decoded = hashlib.sha256()
                for piece in codec.decode_names(ids[-1]):
                    decoded.update(piece.encode())
                outside.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(x) // 4 for x in ids], type=pa.int64()),
                 pa.array(inside), pa.array(outside), pa.array(ids, type=pa.binary())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary") \
        .withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return stored(encode_texts(docs).drop("ids"), "tokens")
