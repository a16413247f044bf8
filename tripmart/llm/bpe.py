"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

The vocabulary is a ``tokenizers`` JSON file of the kind with word ends: text
is composed (NFC), lower-cased and cut into pieces by the file's pattern, and
each piece's last byte carries an end mark.

All pieces that a batch of texts adds are merged together. An index maps each
mergeable pair to all its positions in them; the pairs are taken in ascending
order of rank, merged at every position, and the lists of the neighbouring
pairs are updated. Each distinct piece is merged once and then looked up.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.columns import text_or_empty

#: Pieces whose tokens a task remembers; beyond it, it starts anew. Results don't depend on it.
REMEMBERED = 250_000
#: Pieces merged together, and rows of text encoded together; they bound a task's memory.
MERGED, ROWS = 50_000, 1000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary.

    Bytes that print in Latin-1 stand for themselves, the others for the
    letters from code point 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Pieces, merges and token strings of a vocabulary file, given as its JSON text."""

    def __init__(self, source: str) -> None:
        parsed = json.loads(source)
        model = parsed["model"]
        splits = [p["pattern"]["Regex"] for p in parsed["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or len(splits) != 1 or parsed["decoder"]:
            raise ValueError("not a BPE vocabulary with word ends and one split pattern")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.pieces = regex.compile(splits[0]).findall
        ascii_classes = splits[0].replace(r"[\p{L}]", "[a-z]").replace(r"[\p{N}]", "[0-9]").replace(r"\p{L}\p{N}", "a-z0-9")
        # The same pattern for lower-cased ASCII text, which the plainer module finds faster.
        self.ascii_pieces = self.pieces if r"\p" in ascii_classes else re.compile(ascii_classes, re.ASCII).findall
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else lambda t: [t]
        self.inner = [ids[c] for c in byte_letters()]
        self.last = [ids[c + end] for c in byte_letters()]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        self.rank = {a << 32 | b: r for r, (a, b, _) in enumerate(self.merges)}
        made = {*self.inner, *self.last}
        for a, b, c in self.merges:
            if a not in made or b not in made:
                raise ValueError("a merge comes before the merges that make its parts")
            made.add(c)
        strings = {i: t for t, i in (ids | special).items()}
        self.strings = [strings.get(i, "") for i in range(max(strings) + 1)]
        self.wall, self.gone = len(self.strings), len(self.strings) + 1
        self.keys = np.array(sorted(self.rank), np.int64)
        self.key_ranks = np.array([self.rank[k] for k in self.keys.tolist()], np.int64)
        self.forget()

    def forget(self) -> None:
        """Start with no known pieces. A piece that is looked up gets the next free number."""
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.tokens, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def split(self, text: str) -> list[str]:
        """The pieces of a text; special tokens written out in it are pieces of their own."""
        out: list[str] = []
        for part in self.cut(text):
            if part in self.special:
                out.append(part)
            elif part.isascii():
                out += self.ascii_pieces(part.lower())
            else:
                # Letters are lowered one by one, so a final capital sigma isn't a special case.
                out += self.pieces(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def learn(self, pieces: list[str]) -> None:
        """Find the tokens of new pieces, in the order of their numbers."""
        ids: list[int] = []
        for piece in pieces:
            if piece in self.special:
                ids += (self.special[piece], self.wall)
                continue
            data = piece.encode()
            ids += map(self.inner.__getitem__, data[:-1])
            ids += (self.last[data[-1]], self.wall)
        merged = self.merge(np.array(ids, np.int64))
        left = merged[merged != self.gone]
        walls = np.flatnonzero(left == self.wall)
        ends = walls - np.arange(len(walls)) + len(self.tokens)
        self.ends = np.concatenate([self.ends, ends])
        self.tokens = np.concatenate([self.tokens, left[left != self.wall].astype(np.int32)])

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge all pairs in ``ids``, in which walls part the pieces; what a merge uses up is marked as gone."""
        rank, merges = self.rank, self.merges
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        pairs = (ids[:-1] << 32) | ids[1:]
        slot = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        places = np.flatnonzero(self.keys[slot] == pairs)
        ranks = self.key_ranks[slot[places]]
        order = np.argsort(ranks, kind="stable")
        active, cuts = np.unique(ranks[order], return_index=True)
        index: list[list[int]] = [[] for _ in merges]
        for r, own in zip(active.tolist(), np.split(places[order], cuts[1:])) if len(active) else ():
            index[r] = own.tolist()
        for r, listed in enumerate(index):
            if not listed:
                continue
            a, b, made = merges[r]
            if a == b:
                free, apart = -1, []
                for i in sorted(set(listed)):
                    if i != free and ids[i] == a and ids[after[i]] == b:
                        apart.append(i)
                        free = after[i]
                    elif i == free:
                        free = -1
                listed = apart
            i = np.array(listed, np.int64)
            i = i[(ids[i] == a) & (ids[after[i]] == b)]
            j = after[i]
            k = after[j]
            ids[i], ids[j] = made, self.gone
            after[i], before[k] = k, i
            h = before[i]
            pairs = np.concatenate([(made << 32) | ids[k], ids[h[h >= 0]] << 32 | made])
            for pair, place in zip(pairs.tolist(), np.concatenate([i, h[h >= 0]]).tolist()):
                if (s := rank.get(pair)) is not None:
                    index[s].append(place)
            index[r] = []
        return ids

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's end; the first end is 0."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        number, old = self.numbers.__getitem__, len(self.numbers)
        numbered = [np.fromiter(map(number, self.split(text)), np.int32) for text in texts]
        new = list(islice(self.numbers, old, None))
        for first in range(0, len(new), MERGED):
            self.learn(new[first : first + MERGED])
        pieces = np.concatenate([*numbered, np.zeros(0, np.int32)])
        starts, lengths = self.ends[pieces], np.diff(self.ends)[pieces]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.tokens[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return flat, ends[np.cumsum([0, *map(len, numbered)])]


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


def encoded(text: Column, source: str) -> Column:
    """The token ids of a text as ``array<int>``; null and empty texts have none.

    ``source`` is the JSON text of a vocabulary file, read where the job starts.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(source)
        for texts in batches:
            parts = []
            for first in range(0, max(1, len(texts)), ROWS):
                flat, ends = words.encode(t.as_py() for t in texts[first : first + ROWS])
                parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
            yield pa.concat_arrays(parts)

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(text_or_empty(text))


def round_trip(text: Column, source: str) -> Column:
    """``ids`` of a text, as :func:`encoded` gives them, and the ``text`` they decode to, as a struct.

    Both come from one Python worker, which holds the vocabulary once.
    """

    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(source)
        string = words.strings.__getitem__
        for texts in batches:
            lists, back = [], []
            for first in range(0, max(1, len(texts)), ROWS):
                flat, ends = words.encode(t.as_py() for t in texts[first : first + ROWS])
                lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
                back.append(pa.array([" ".join(map(string, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.string()))
            yield pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(back)], ["ids", "text"])

    there_and_back.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(there_and_back, "struct<ids:array<int>,text:string>")(text_or_empty(text))


def decoded(ids: Column, source: str) -> Column:
    """The tokens of ``array<int>`` ids joined by spaces, special ones included."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        string = vocabulary(source).strings.__getitem__
        for lists in batches:
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            yield pa.array([" ".join(map(string, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(ids)
