"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that stand together inside no vocabulary token can never
be merged, whatever surrounds them. Words are cut at all such pairs, the
fragments are encoded independently, and their ids are concatenated. The
result equals merging the whole word.

Tokenizer files are those of the ``tokenizers`` library with a BPE model that
marks word ends, a lower-casing normalizer and byte-level symbols.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words and pieces kept between texts: so many, none longer than this.
CACHED_WORDS = 150_000
CACHED_LETTERS = 40
LONG_FRAGMENT = 100
CHUNK_CHARACTERS = 1_000_000
NEVER = 1 << 30
# Controls that Python counts as white space and Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Codec:
    """Encodes and decodes texts by the rules of one tokenizer file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
                                    .replace(r"\s", r"\p{White_Space}"))
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)

        symbols = byte_symbols()
        self.byte_ids = np.array([[vocab[c] for c in symbols], [vocab[c + suffix] for c in symbols]])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self.pair_order = np.argsort(pairs)
        self.pairs = pairs[self.pair_order]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.joined = np.zeros((256, 256), bool)
        byte_of = {c: b for b, c in enumerate(symbols)}
        for token in vocab:
            inside = [byte_of[c] for c in token.removesuffix(suffix)]
            self.joined[inside[:-1], inside[1:]] = True
        self.words: dict[str, tuple[int, ...]] = {}
        self.known_pieces: dict[str, tuple[int, ...]] = {}
        self.long_words: list[str] = []

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of tokens; ``NEVER`` if no merge joins them."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_order[at], NEVER)

    def encode_pieces(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Ids of every piece; all fragments of all pieces are merged side by side."""
        raw = [p.encode() for p in pieces]
        ends = np.cumsum([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        last = np.zeros(len(data), int)
        last[ends - 1] = 1
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]] | (last[:-1] == 1)
        at, ids = self._merge(self.byte_ids[last, data], np.cumsum(cut))
        bounds = np.searchsorted(at, ends).tolist()
        ids = ids.tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *bounds], bounds)]

    def _merge(self, ids: np.ndarray, fragment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged tokens and the positions they start at.

        Every round merges, in each fragment, the leftmost pair of lowest
        rank. Fragments without such a pair are done and leave.
        """
        at, done = np.arange(len(ids)), []
        long = np.bincount(fragment)[fragment] > LONG_FRAGMENT
        if long.any():
            edges = np.flatnonzero(np.diff(fragment[long])) + 1
            for where in np.split(at[long], edges):
                done.append(self._merge_long(ids[where], where[0]))
            ids, fragment, at = ids[~long], fragment[~long], at[~long]
        rank = np.full(len(ids), NEVER)
        if len(ids):
            rank[:-1] = np.where(fragment[1:] == fragment[:-1], self.rank(ids[:-1], ids[1:]), NEVER)
        while len(ids):
            starts = np.flatnonzero(np.diff(fragment, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_ = lowest < NEVER
            done.append((at[~open_], ids[~open_]))
            at, ids, fragment, rank, lowest = (x[open_] for x in (at, ids, fragment, rank, lowest))
            hits = np.flatnonzero(rank == lowest)
            first = hits[np.diff(fragment[hits], prepend=-1) != 0]
            ids[first] = self.merged[rank[first]]
            stay = np.ones(len(ids), bool)
            stay[first + 1] = False
            at, ids, fragment, rank = (x[stay] for x in (at, ids, fragment, rank))
            first = first - np.arange(len(first))
            changed = np.concatenate((first, first[first > 0] - 1))
            rank[changed] = NEVER
            changed = changed[changed + 1 < len(ids)]
            changed = changed[fragment[changed] == fragment[changed + 1]]
            rank[changed] = self.rank(ids[changed], ids[changed + 1])
        at, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(at)
        return at[order], ids[order]

    def _merge_long(self, ids: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for one long fragment, with a heap of pairs."""
        ranks = self.rank(ids[:-1], ids[1:]).tolist()
        parts = ids.tolist()
        after, before = [*range(1, len(parts)), -1], list(range(-1, len(parts) - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r < NEVER]
        heapq.heapify(heap)
        while heap:
            rank, at, a, b = heapq.heappop(heap)
            right = after[at]
            if right < 0 or parts[at] != a or parts[right] != b:
                continue  # one of the two has been merged since
            parts[at], parts[right] = int(self.merged[rank]), -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0:
                    a, b = parts[left], parts[after[left]]
                    new = int(self.rank(np.array([a]), np.array([b]))[0])
                    if new < NEVER:
                        heapq.heappush(heap, (new, left, a, b))
        merged = np.array(parts)
        left = np.flatnonzero(merged >= 0)
        return left + offset, merged[left]

    def learn(self, words: set[str]) -> None:
        """Encode the words not seen yet and remember them, long ones until ``forget_long``."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.known_pieces) > CACHED_WORDS:
            self.known_pieces.clear()
        self.words.update((f" {token}", (i,)) for token, i in self.special.items())
        new = [w for w in words if w not in self.words]
        # A word of letters is one piece, and most others are one with a sign behind it.
        split = [[w] if w.isalpha() else [w[:-1], w[-1]] if w[:-1].isalpha() and w[-1] in ",.;:!?"
                 else self.pieces.findall(w) for w in new]
        pieces = list({p for ps in split for p in ps if p not in self.known_pieces})
        if pieces:
            self.known_pieces.update(zip(pieces, self.encode_pieces(pieces)))
        known = self.known_pieces
        self.words.update((w, known[ps[0]] if len(ps) == 1 else tuple([i for p in ps for i in known[p]]))
                          for w, ps in zip(new, split))
        self.long_words += [w for w in new if len(w) > CACHED_LETTERS]
        for piece in pieces:
            if len(piece) > CACHED_LETTERS:
                del known[piece]

    def forget_long(self) -> None:
        """Drop long words, which rarely come again: in scripts without spaces they are whole sentences."""
        for word in self.long_words:
            self.words.pop(word, None)
        self.long_words.clear()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts; a special token's own text becomes its id. Equal texts are encoded once."""
        split = {t: self._split(t) for t in dict.fromkeys(texts)}
        self.learn(set(chain.from_iterable(split.values())))
        known = self.words
        found = {t: list(chain.from_iterable(map(known.__getitem__, words))) for t, words in split.items()}
        self.forget_long()
        return [found[t] for t in texts]

    def _split(self, text: str) -> list[str]:
        """Words of a text; a special token is a word in front of which stands a space."""
        words, start = [], 0
        for match in self.special_split.finditer(text) if "<" in text else ():
            words += [*normalized_words(text[start:match.start()]), f" {match[0]}"]
            start = match.end()
        return words + normalized_words(text[start:] if start else text)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` with a space between each two, as a file without decoder asks."""
        return " ".join(self.names[ids])

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        return pa.array([self.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())


def normalized_words(text: str) -> list[str]:
    """Lower-cased words between white space; lower case is taken letter by letter."""
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    if any(c in text for c in _SEPARATORS):
        return regex.split(r"\p{White_Space}+", text)
    return text.split()


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    """The codec of a tokenizer file's text, kept with its word cache between tasks."""
    return Codec(spec)


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, spec: str, text_col: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """The rows with the token ids of their text in column ``ids`` instead of the text.

    ``spec`` is the text of a tokenizer file. Null and empty texts have no
    ids. With ``decoded`` the text decoded from the ids is added under that
    name, in the same pass. Other columns are kept, but for those that already
    have one of the new names.
    """
    kept = [f for f in docs.schema.fields if f.name not in (text_col, ids, decoded)]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType())),
                           *([T.StructField(decoded, T.StringType())] if decoded else [])])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(spec)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(len(kept))), 0))
            for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(
                    np.diff(sizes // CHUNK_CHARACTERS)) + 1):
                part = batch.slice(rows[0], len(rows)) if len(rows) else batch
                found = encoder.encode([t or "" for t in part.column(len(kept)).to_pylist()])
                new = [_lists(found)]
                if decoded:
                    new.append(encoder.decode_lists(new[0]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], schema.names)

    columns = [F.col(f.name) for f in kept]
    return docs.select(*columns, F.col(text_col)).mapInArrow(encode, schema)


def _lists(rows: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.fromiter(chain.from_iterable(rows), np.int32, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def decode_ids(rows: DataFrame, spec: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """The rows with the decoded text of column ``ids`` in column ``text``; null ids give ''."""
    kept = [f for f in rows.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField(text, T.StringType())])
    at = [f.name for f in kept].index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(spec)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, decoder.decode_lists(batch.column(at))], schema.names)

    return rows.select(*[f.name for f in kept]).mapInArrow(decode, schema)
