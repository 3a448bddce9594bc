"""Packing of tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Pieces
are placed by the sum-of-squares rule: each goes where the sum, over all
residual gaps, of the squared number of open sequences with that gap becomes
smallest. This keeps gaps of many sizes open, so later pieces find one they fill.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookrank.llm.hashing import free_memory, frees_memory
from bookrank.llm.text import whole_text

SEQUENCE_TOKENS = 4096
END_ID = 1
# A worker forgets the ids of words once it knows this many, or after a word of this many bytes.
CACHE_WORDS, CACHE_BYTES = 200_000, 10_000
_SEPARATOR = "\x01"


class WordTokenizer:
    """Ids of whole texts from a tokenizer whose tokens never span white space.

    Such a tokenizer gives a text the ids of its words, one after the other, so
    each distinct word is encoded once and remembered. Words of letters only,
    with or without a full stop or comma, need none of the tokenizer's regular
    expressions and take a shorter way.
    """

    def __init__(self, path: str):
        # Spark runs a task per core; threads of the tokenizer's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            definition = file.read()
        # The parsed definition is large for a moment: it goes before the model comes.
        self.plain = Tokenizer.from_str(self._without_expressions(definition))
        self.model = Tokenizer.from_str(definition)
        self.plain.model = self.model.model
        vocabulary = self.model.get_vocab()
        suffix = self.model.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        ids = lambda text: self.model.encode(text, add_special_tokens=False).ids
        self.separator = ids(_SEPARATOR)
        sample = ids("Straße") + ids("one") + ids(".")
        if ids("Straße one.") != sample or self._plain_ids(["Straße", "one"])[0].tolist() != sample[:-1] or len(self.separator) != 1:
            raise ValueError(f"{path}: needs a tokenizer with marked word ends that drops white space")
        self.forget()
        free_memory()

    @staticmethod
    def _without_expressions(definition: str) -> str:
        """The steps before the model for texts of plain words: splits at white space and does without patterns."""
        parts = json.loads(definition)
        for name, own in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")):
            steps = (parts[name] or {}).get(own, [])
            parts[name] = {"type": "Sequence", own: [s for s in steps if s["type"] in ("Lowercase", "ByteLevel")]}
        parts["pre_tokenizer"]["pretokenizers"].insert(0, {"type": "WhitespaceSplit"})
        return json.dumps(parts | {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}})

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.holds_long = False
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters only, and how many each has."""
        runs = [" ".join(words[i:i + 500]) for i in range(0, len(words), 500)]
        ids = np.array([i for e in self.plain.encode_batch_fast(runs, add_special_tokens=False) for i in e.ids], np.uint32)
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0)

    def _other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words; joined in runs, as a call for each costs more than the word."""
        out: list[np.ndarray] = []
        for i in range(0, len(words), 200):
            run = words[i:i + 200]
            ids = np.array(self.model.encode(f" {_SEPARATOR} ".join(run), add_special_tokens=False).ids, np.uint32)
            parts = np.split(ids, np.flatnonzero(ids == self.separator[0]))
            if len(parts) == len(run):
                out += [parts[0], *(p[1:] for p in parts[1:])]
            else:  # a word holds the separator itself
                out += [np.array(self.model.encode(w, add_special_tokens=False).ids, np.uint32) for w in run]
        return np.concatenate([np.zeros(0, np.uint32), *out]), np.array([len(x) for x in out], np.int64)

    def _remember(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.place.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def _ids_of(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of remembered words one after the other, and how many each has."""
        begin, size = self.ends[place], self.ends[place + 1] - self.ends[place]
        return self.ids[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())], size

    def _learn(self, words: list[bytes]) -> None:
        """Remembers distinct new words."""
        stems = [w[:-1] if w[-1] in b".," else w for w in words]
        texts = b" ".join(stems).decode("utf-8", "replace")
        normal = unicodedata.is_normalized("NFC", texts)
        plain, ended, other = {}, {b".": [], b",": []}, []
        for word, stem, text in zip(words, stems, texts.split(" "), strict=True):
            # The lower case of a letter can hold a mark that is none, as that of a dotted capital I does.
            if not (normal and text.isalpha() and text.lower().isalpha()):
                other.append(word)
                continue
            if stem not in self.place:
                plain[stem] = text
            if stem is not word:
                ended[word[-1:]].append(word)
        self._remember(list(plain), *self._plain_ids(list(plain.values())))
        other += [mark for mark in ended if mark not in self.place and mark not in other]
        self._remember(other, *self._other_ids([w.decode("utf-8", "replace") for w in other]))
        for mark, own in ended.items():
            pairs = np.full((len(own), 2), self.place[mark])
            pairs[:, 0] = [self.place[w[:-1]] for w in own]
            ids, size = self._ids_of(pairs.ravel())
            self._remember(own, ids, size[0::2] + size[1::2])
        self.holds_long |= max(map(len, words)) > CACHE_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        if len(self.place) > CACHE_WORDS or self.holds_long:
            self.forget()
        rows = [t.as_buffer().to_pybytes().split() for t in texts]
        words = list(chain.from_iterable(rows))
        place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(place < 0)
        if len(unknown):
            new = [words[i] for i in unknown.tolist()]
            self._learn(list(dict.fromkeys(new)))
            place[unknown] = np.fromiter(map(self.place.__getitem__, new), np.int64, len(new))
        ids, size = self._ids_of(place)
        total = np.concatenate([[0], np.cumsum(size)])
        return ids, np.diff(total[np.cumsum([0, *map(len, rows)])])


def token_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Tokenizes texts and cuts them into pieces of at most ``sequence_tokens``.

    Returns ``(id, piece, start, length, ids)``; ``ids`` holds little-endian
    unsigned 32-bit ids. Every text ends with ``end_id``, so null and empty
    texts give one piece with that id alone. ``tokenizer`` is a file that every
    executor can read. Repeated rows give repeated pieces.
    """
    body = docs.select(F.col(id_column).alias("id"), whole_text(text).alias("body"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Loaded anew for each task, so that workers waiting for a next one hold no memory.
        model = WordTokenizer(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows, start, length, ids = [], [], [], []
                joined, sizes = model.encode(batch.column("body"))
                for r, tokens in enumerate(np.split(joined, np.cumsum(sizes)[:-1])):
                    tokens = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    for a in range(0, len(tokens), sequence_tokens):
                        piece = tokens[a:a + sequence_tokens]
                        rows.append(r), start.append(a), length.append(len(piece)), ids.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())),
                     pa.array(np.array(start, np.int64) // sequence_tokens, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "ids"])

    id_type = body.schema["id"].dataType.simpleString()
    pieces = body.mapInArrow(frees_memory(cut), f"id {id_type}, piece int, start bigint, length bigint, ids binary")
    return pieces.withColumnRenamed("id", id_column)


class SumOfSquares:
    """Places pieces in open sequences; holds only the gaps of sequences still open."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)  # open sequences by gap; full ones don't count
        self.open: dict[int, list[int]] = {}
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece."""
        gaps = np.flatnonzero(self.count[length:]) + length
        best = self.capacity
        new = True
        if len(gaps):
            # Growth of the sum of squares, halved, when a gap g shrinks to g - length.
            growth = self.count[gaps - length] - self.count[gaps] + 1
            k = int(np.argmin(growth))
            # A new sequence adds one gap: half its growth is count + 1/2.
            new = gaps[k] != length and growth[k] > self.count[self.capacity - length] + 0.5
            best = self.capacity if new else int(gaps[k])
        if new:
            sequence = self.sequences
            self.sequences += 1
        else:
            sequence = self.open[best].pop()
            self.count[best] -= 1
        left = best - length
        if left:
            self.open.setdefault(left, []).append(sequence)
            self.count[left] += 1
        return sequence, self.capacity - best


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Places every row of ``pieces`` in a sequence: adds ``sequence_id`` and ``offset``.

    Offsets follow each other without gaps from 0. Pieces are dealt by a hash of
    their columns other than binary ones and packed within each partition, so
    the work grows with the table; a partition leaves only a few sequences
    unfilled. Small pieces come last, longest first, and fill what is left open.
    Lengths must lie between 1 and ``sequence_tokens``; existing columns named
    ``sequence_id`` or ``offset`` are replaced. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keys = [F.col(f.name) for f in pieces.schema if f.dataType.simpleString() != "binary"]
    small = F.col(length) < sequence_tokens // 16
    order = F.xxhash64(*keys)
    dealt = (pieces.withColumns({"sequence_id": order, "offset": F.lit(0).cast("bigint")}).repartition("sequence_id")
             .sortWithinPartitions(small, F.when(small, -F.col(length)), "sequence_id"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquares(sequence_tokens)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([packer.place(n) for n in batch.column(length).to_pylist()], np.int64).reshape(-1, 2)
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"sequence_id": pa.array(placed[:, 0] + first), "offset": pa.array(placed[:, 1])}
            yield pa.RecordBatch.from_pydict(columns)

    return dealt.mapInArrow(frees_memory(place), dealt.schema)


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(docs: DataFrame) -> DataFrame:
    """Pieces of all documents with a checksum of their ids and their place in the packed sequences."""
    pieces = token_pieces(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces)
