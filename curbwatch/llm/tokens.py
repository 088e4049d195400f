"""Token ids of texts from a byte-level BPE file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII bytes by kind; all others may belong to any character. The apostrophe is no mark
# here, as it may start a token of letters.
SPACE, LETTER, MARK, OTHER = 1, 2, 4, 8
KINDS = np.zeros(256, np.uint8)
KINDS[0x21:0x7F] = MARK
KINDS[[*b"'0123456789"]] = OTHER
KINDS[[*b"\t\n\v\f\r "]] = SPACE
KINDS[[*string.ascii_letters.encode()]] = LETTER
VISIBLE = LETTER | MARK | OTHER
# Characters of text that are encoded together.
GROUP = 4_000_000
# Parts an encoder remembers before it forgets all but the last group's, and words encoded in one call.
REMEMBERED, JOINED = 250_000, 100
# How byte-level vocabularies write a space.
SPACE_BYTE = "\u0120"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which bytes of joined texts start a part that no token crosses into.

    A byte-level vocabulary joins neither a word with the white space behind it, nor white
    space before the last one of a run with the word after it, nor letters with a mark.
    """
    kind = KINDS[data]
    visible = (kind & VISIBLE) > 0
    beside = np.append(visible[1:], False)
    beside[ends - 1] = False
    beside[1:] |= visible[:-1]
    starts = (kind == SPACE) & beside
    starts[1:] |= (kind[1:] == MARK) & (kind[:-1] == LETTER)
    return starts


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Texts are cut into parts that no token crosses, about one per word. Each distinct part
    of a group of texts is encoded once and remembered for a while, which is several times
    faster than encoding text by text. Memory is bounded by the group and the longest text.
    Texts that hold a special token are encoded in one piece, and so is everything when the
    file's rules differ (a normaliser, or another splitter).
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.by_part = self.library.normalizer is None and (
            repr(self.library.pre_tokenizer)
            == "ByteLevel(add_prefix_space=False, trim_offsets=True, use_regex=True)"
        )
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        vocabulary = self.library.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[number for token, number in vocabulary.items() if token.startswith(SPACE_BYTE)]] = True
        # Parts and their ids; arrays take a fraction of the memory that a dictionary would.
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; a missing text is empty."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text in turn."""
        group, size = [], 0
        for text in texts:
            group.append(text if isinstance(text, str) else "")
            size += len(group[-1])
            if size >= GROUP:
                yield from self.encode_group(group)
                group, size = [], 0
        yield from self.encode_group(group)

    def encode_group(self, texts: list[str]) -> Iterator[bytes]:
        joined = pa.array(texts, pa.large_string())
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[: len(texts) + 1]
        if not len(texts) or not bounds[-1]:
            yield from (b"" for _ in texts)
            return
        data = np.frombuffer(joined.buffers()[2], np.uint8)[: bounds[-1]]
        starts = cuts(data, bounds[1:]) if self.by_part else np.zeros(len(data), bool)
        for i, text in enumerate(texts):
            if any(token in text for token in self.special):
                starts[bounds[i] : bounds[i + 1]] = False
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        edges = np.append(np.flatnonzero(starts), len(data))
        buffers = [None, pa.py_buffer(edges), joined.buffers()[2]]
        parts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).dictionary_encode()
        ids = self.ids_of(parts.dictionary).take(parts.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(edges, bounds)]
        found = memoryview(ids.buffers()[2])
        for a, b in zip(at, at[1:]):
            yield bytes(found[a:b])

    def ids_of(self, parts: pa.Array) -> pa.Array:
        """The ids of each part, from memory where it is known."""
        at = pc.index_in(parts, self.known)
        unknown = pc.is_null(at)
        new = parts.filter(unknown)
        texts = new.to_pylist()
        words = [self.by_part and part[0] == " " and part[1:].isalpha() for part in texts]
        found = self.word_ids([part for part, word in zip(texts, words) if word])
        others = [part for part, word in zip(texts, words) if not word]
        encoded = (array("I", one.ids).tobytes() for one in self.library.encode_batch_fast(others, add_special_tokens=False))
        ids = pa.array([next(found if word else encoded) for word in words], pa.large_binary())
        places = pc.if_else(unknown, pc.add(pc.cumulative_sum(unknown.cast(pa.int32())), len(self.known) - 1), at)
        self.known, self.known_ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.known_ids, ids])
        out = self.known_ids.take(places)
        if len(self.known) > REMEMBERED:
            self.known, self.known_ids = parts, out
        return out

    def word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words with a space before each, told apart by the tokens that start with it."""
        rows = ["".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)]
        for encoded in self.library.encode_batch_fast(rows, add_special_tokens=False):
            ids = np.array(encoded.ids, np.uint32)
            edges = np.append(np.flatnonzero(self.after_space[ids]), len(ids)) * 4
            found = ids.tobytes()
            yield from (found[a:b] for a, b in zip(edges, edges[1:]))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file."""
    return Encoder(path)
