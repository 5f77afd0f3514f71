"""Byte-level BPE encoding and decoding of whole texts.

Words are encoded by walking a trie of the distinct words. In byte-pair encoding the
last token of a prefix follows from the last tokens of shorter prefixes: it is the one
token that ends there and that BPE would keep next to the token before it. The walk is
depth first, so its stack holds these last-token states for the prefix shared with the
next word, and each shared prefix is encoded once. Sorted words are such a trie laid out
in depth-first order, so no nodes are stored.

Token ids are packed as little-endian unsigned 32-bit integers, as in token shards.
Null and empty texts have no tokens and decode to the empty text. The results equal
those of the ``tokenizers`` library for the same file without truncation, padding or
added special tokens; the text of a special token in a document becomes that token.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.words import Texts, slices
from prodlytics.sources.tables import table_path

PRETOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# White space beyond the six characters that split words.
WIDE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
CACHED_PIECES = 200_000
CACHED_PAIRS = 300_000


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def split_pretokens(text: str) -> list[str]:
    """The parts of a text that are encoded on their own, one character per UTF-8 byte."""
    return [w.encode().decode("latin-1") for w in PRETOKENS.findall(text)]


class ByteBpe:
    """A byte-level BPE vocabulary read from the text of a ``tokenizers`` JSON file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        of_char = printable_bytes()
        as_bytes = lambda token: bytes(of_char[c] for c in token)
        vocab = parsed["model"]["vocab"]
        self.ids = {as_bytes(token): i for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"] if t["special"]}
        self.merges = {}
        for rank, (left, right) in enumerate(parsed["model"]["merges"]):
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        by_id = {i: b for b, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.texts = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.stays: dict[tuple[int, int], bool] = {}
        self.pieces: dict[bytes, bytes] = {}
        self.flat = np.frombuffer(b"".join(self.texts), np.uint8)
        self.lengths = np.array([len(t) for t in self.texts], np.int64)

    @cached_property
    def found(self) -> ahocorasick.Automaton:
        """Finds every token that ends at each byte of a word, with its length."""
        found = ahocorasick.Automaton()
        for token, i in self.ids.items():
            found.add_word(token.decode("latin-1"), (i, len(token)))
        found.make_automaton()
        return found

    def merge(self, data: bytes) -> list[int]:
        """Plain BPE: merge the adjacent pair of lowest rank until none is left."""
        ids = [self.ids[data[i:i + 1]] for i in range(len(data))]
        while len(ids) > 1:
            found = [(self.merges[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
            if not found:
                break
            (_, merged), i = min(found)
            ids[i:i + 2] = [merged]
        return ids

    def keeps(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens as they are side by side (left -1: none)."""
        known = self.stays.get((left, right))
        if known is None:
            pair = [right] if left < 0 else [left, right]
            known = self.merge(b"".join(self.texts[i] for i in pair)) == pair
            if len(self.stays) >= CACHED_PAIRS:
                self.stays.clear()
            self.stays[left, right] = known
        return known

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """The tokens of each distinct word, walking their trie depth first.

        A word is given as one character per byte.
        """
        tokens, sizes, before = [-1], [0], ""  # by prefix length: the last token and its length
        stays, keeps = self.stays, self.keeps
        for word in sorted(set(words)):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            done = shared + 1
            del tokens[done:], sizes[done:]
            for last, (token, size) in self.found.iter(word):  # every token that ends at each byte
                if last < shared or last + 1 < done:
                    continue
                left = tokens[last + 1 - size]
                known = stays.get((left, token))
                if known or known is None and keeps(left, token):
                    tokens.append(token)
                    sizes.append(size)
                    done += 1
            out, at = [], len(word)
            while at:
                out.append(tokens[at])
                at -= sizes[at]
            before = word
            yield word, out[::-1]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of text pieces that are cut where no token can span."""
        new = [p for p in pieces if p not in self.pieces]
        if len(self.pieces) + len(new) > CACHED_PIECES:
            self.pieces, new = {}, pieces
        parts: list[list[str | int]] = []
        for piece in new:
            text, at, found = piece.decode("utf-8", "replace"), 0, []
            for hit in self.split_special.finditer(text):
                found += [*split_pretokens(text[at:hit.start()]), self.special[hit[0]]]
                at = hit.end()
            parts.append(found + split_pretokens(text[at:]))
        encoded = dict(self.encode_words(w for p in parts for w in p if isinstance(w, str)))
        for piece, found in zip(new, parts):
            ids = [i for w in found for i in (encoded[w] if isinstance(w, str) else (w,))]
            self.pieces[piece] = array("I", ids).tobytes()
        return [self.pieces[p] for p in pieces]

    def encode(self, column: pa.Array) -> list[bytes]:
        """Packed ids of each text of a column slice."""
        texts = Texts(column)
        wide = pc.fill_null(pc.match_substring_regex(column, WIDE_SPACE), False).to_numpy(zero_copy_only=False)
        cuts = np.union1d(texts.ends[~wide[texts.text_of_word]], texts.offsets)
        if len(cuts) < 2:
            return [b""] * len(texts)
        _, one, which = np.unique(texts.hash_ranges(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        data = texts.data.tobytes()
        packed = self.encode_pieces([data[a:b] for a, b in zip(cuts[one].tolist(), cuts[one + 1].tolist())])
        lengths = np.array([len(p) // 4 for p in packed], np.int64)
        ids, ends = spread(np.frombuffer(b"".join(packed), "<u4"), lengths, which)
        bounds = ends[np.searchsorted(cuts, texts.offsets)]
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]

    def decode(self, packed: bytes) -> str:
        data, _ = spread(self.flat, self.lengths, np.frombuffer(packed, "<u4"))
        return data.tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def loaded(spec: str) -> ByteBpe:
    """One vocabulary for each Python process; later tasks find its words encoded."""
    return ByteBpe(spec)


def spread(flat: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``which`` of ``flat``; also the end of each run, with a 0 in front."""
    starts = np.cumsum(lengths) - lengths
    ends = np.zeros(len(which) + 1, np.int64)
    np.cumsum(lengths[which], out=ends[1:])
    index = np.repeat(starts[which] - ends[:-1], lengths[which])
    index += np.arange(ends[-1])
    return flat[index], ends


def bpe_round_trip(spark: SparkSession, tokenizer: str) -> Callable[[Column], Column]:
    """A column function from a text to its packed ``ids`` and the text ``decoded`` from them.

    ``tokenizer`` is the path of a vocabulary file that the caller can read.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # one vocabulary file

    def convert(column: pa.Array) -> pa.Array:
        bpe, parts = loaded(spec.value), []
        for a, b in slices(column):
            ids = bpe.encode(column.slice(a, b - a))
            parts.append(pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                                                    ["ids", "decoded"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"ids": pa.binary(), "decoded": pa.string()}))

    return F.arrow_udf(convert, "struct<ids:binary,decoded:string>")


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, packed ``ids`` and their ``decoded`` text for every row of ``docs``."""
    return docs.select("doc_id", bpe_round_trip(spark, tokenizer)(F.col("text")).alias("tokens")).select("doc_id", "tokens.*")


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text per document.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(spark, docs, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(spark, spark.read.parquet(table_path(data_dir, "documents")))
