"""Byte-pair encoding of whole texts, and decoding, with a tokenizer file of the `tokenizers` library.

Texts are cut into chunks where a rolling hash of their own bytes says so, at the next
space. Passages that documents share therefore fall into the same chunks wherever they
stand, and a chunk that a Python worker has met before is not encoded again. New chunks
are put together from their words, each encoded once. At every cut the words on both sides
are also encoded together; where that differs from the parts, both chunks are encoded as
one, until all cuts agree, so the ids equal those of encoding the text in one piece.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

WINDOW = 8
SPACED_WORDS = re.compile(rb"[ \n]*[^ \n]+|[ \n]+")
WORD_AND_MARKS = re.compile(rb"([ \n]*[A-Za-z]+)([.,:;!?*&%$#|)]+)")
TOGETHER = 200


class ChunkEncoder:
    """Encodes texts with one tokenizer and remembers words, chunks and cuts up to a number of each.

    The tokenizer must split before white space, as byte-level and word-level BPE files do.
    Where it ignores case and white space, words that differ in these alone are one word.
    """

    def __init__(self, definition: str, chunk_bytes: int = 4096, words: int = 300_000, chunks: int = 2_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [(token.content, number) for number, token in self.tokenizer.get_added_tokens_decoder().items() if token.special]
        self.special = [content.encode() for content, _ in special]
        self.mark, self.mark_id = special[-1] if special else ("", -1)
        self.mask = np.uint32(chunk_bytes - 1)
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.cuts: dict[tuple[bytes, bytes], bool] = {}
        self.most = {"words": words, "parts": words // 2, "chunks": chunks, "cuts": words // 10}
        if self.ids(b"a b") != self.ids(b"a") + self.ids(b" b"):
            raise ValueError("this tokenizer joins words over white space")
        self.bare = self.ids(b"\tAZ \n\r\x0b\x0c") == self.ids(b"az")
        self.apart = self.ids(b"ab.,") == self.ids(b"ab") + self.ids(b".,")

    def ids(self, text: bytes) -> bytes:
        """The ids of a text encoded in one piece, as 32-bit integers."""
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.int32).tobytes()

    def split(self, text: bytes) -> list[bytes]:
        """The text in chunks; all but the first begin with white space."""
        if len(text) <= self.mask:
            return [text]
        values = np.frombuffer(text, np.uint8).astype(np.uint32)
        rolling = np.zeros(len(values) - WINDOW + 1, np.uint32)
        for k in range(WINDOW):
            rolling = rolling * np.uint32(0x01000193) + values[k : k + len(rolling)]
        marks = np.flatnonzero((rolling * np.uint32(0x9E3779B1)) >> np.uint32(8) & self.mask == 0) + WINDOW
        white = (values == 0x20) | (values == 0x0A)
        gaps = np.flatnonzero(white[1:] & ~white[:-1]) + 1
        found = np.searchsorted(gaps, marks)
        at = [0, *np.unique(gaps[found[found < len(gaps)]]).tolist(), len(text)]
        return [text[a:b] for a, b in zip(at, at[1:], strict=False)]

    def folded(self, text: bytes) -> bytes:
        return text.lower() if self.bare and not any(s in text for s in self.special) else text

    def words_of(self, chunk: bytes) -> list[bytes]:
        return chunk.split() if self.bare else SPACED_WORDS.findall(chunk)

    def bulk(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, many encoded at a time with a special token between them, which keeps them apart."""
        mark, out = self.mark.encode(), {}
        plain = [w for w in words if mark and mark not in w]
        groups = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        for group, one in zip(groups, self.tokenizer.encode_batch_fast([mark.join(g).decode() for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(one.ids, np.int32)
            ends = (np.flatnonzero(ids == self.mark_id) * 4).tolist()
            data = ids.tobytes()
            out.update((w, data[a:b]) for w, a, b in zip(group, [0, *(e + 4 for e in ends)], [*ends, len(data)], strict=True))
        return [out[w] if w in out else self.ids(w) for w in words]

    def learn(self, words: list[bytes]) -> None:
        """Encode new words; a word and the punctuation after it are looked up apart where the tokenizer splits there."""
        found = [self.apart and WORD_AND_MARKS.fullmatch(w) for w in words]
        parts = [m.groups() if m else (w,) for w, m in zip(words, found, strict=True)]
        fresh = list({p for both in parts for p in both if p not in self.parts})
        self.parts.update(zip(fresh, self.bulk(fresh), strict=True))
        self.words.update((w, b"".join([self.parts[p] for p in both])) for w, both in zip(words, parts, strict=True))

    def agree(self, left: bytes, right: bytes) -> bool:
        """Whether the words on both sides of a cut have the same ids together as apart."""
        sides = left[max(left.rfind(b" "), left.rfind(b"\n"), 0) :], SPACED_WORDS.match(right)[0]
        if sides not in self.cuts:
            self.cuts[sides] = self.ids(sides[0] + sides[1]) == self.ids(sides[0]) + self.ids(sides[1])
        return self.cuts[sides]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of every text in UTF-8; a null text has none."""
        for name, most in self.most.items():
            if len(getattr(self, name)) > most:
                getattr(self, name).clear()
        split = [self.split(self.folded(t)) if t else [] for t in texts]
        words = {c: self.words_of(c) for chunks in split for c in chunks if c not in self.chunks}
        known = self.words
        self.learn(list({w for found in words.values() for w in found if w not in known}))
        self.chunks.update((c, b"".join([known[w] for w in found])) for c, found in words.items())
        return [self.join(chunks) for chunks in split]

    def join(self, chunks: list[bytes]) -> bytes:
        """The ids of a text from those of its chunks; two chunks that disagree at their cut are encoded as one."""
        whole = [(c, self.chunks[c]) for c in chunks[:1]]
        for chunk in chunks[1:]:
            before = whole[-1][0]
            if self.agree(before, chunk):
                whole.append((chunk, self.chunks[chunk]))
            else:
                whole[-1] = (before + chunk, self.ids(before + chunk))
        return b"".join([ids for _, ids in whole])


@lru_cache(maxsize=1)
def encoder(definition: str) -> ChunkEncoder:
    """The worker's encoder, kept from batch to batch and from task to task."""
    return ChunkEncoder(definition)


def definition_of(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def id_lists(ids: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))


def decode_lists(tokenizer: Tokenizer, lists: pa.Array) -> pa.Array:
    """The text of each list of ids as the library decodes it, special tokens included; null gives an empty text.

    A tokenizer without a decoder joins tokens by spaces, which a table of all tokens does faster.
    """
    tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())] if tokenizer.decoder is None else []
    if not tokens or None in tokens:
        return pa.array([tokenizer.decode(x or [], skip_special_tokens=False) for x in lists.to_pylist()], pa.string())
    names = np.array(tokens, object)
    return pa.array([" ".join(names[x.values.to_numpy()]) if x.is_valid else "" for x in lists], pa.string())


def encode_texts(docs: DataFrame, tokenizer_file: str, at_once: int = 500) -> DataFrame:
    """`docs` with its column `text` replaced by `ids` (array<int>) and `decoded`, the text that these ids give.

    No special tokens are added; null and empty texts have no ids. The driver reads
    `tokenizer_file` and sends it to the executors. Columns named ids or decoded are replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer_file))
    others = [c for c in docs.columns if c not in ("text", "ids", "decoded")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(definition.value)
        for batch in batches:
            for i in range(0, batch.num_rows, at_once):
                part = batch.slice(i, at_once)
                ids = id_lists(tool.encode(part.column(0).cast(pa.binary()).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], ids, decode_lists(tool.tokenizer, ids)], names=[*others, "ids", "decoded"])

    schema = StructType(docs.select(*others).schema.fields).add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    return docs.select("text", *others).mapInArrow(encoded, schema)
