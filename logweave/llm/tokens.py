"""Fast exact encoding of whole texts with a published tokenizer.

Both byte-level and word-end BPE tokenizers treat the text between two white
spaces on its own, so a text's ids are the ids of its pieces in a row. A corpus
repeats most of its pieces; each worker encodes a piece once and remembers it,
in Arrow columns, which take a fraction of the memory of Python objects.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space as the tokenizers' split patterns define it.
SPACES = "".join(
    map(chr, (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
# Letters that no letter after them can change: composing ones start at U+0300.
LETTERS = [chr(c) for c in range(0x300) if chr(c).isalpha()]
# Marks that are tokens of their own after a word of letters.
MARKS = ".,;:!?"
# Pieces remembered per Python worker, at about 40 bytes each.
REMEMBERED = 300_000
# Text bytes encoded at a time, which bounds a worker's memory.
PART_BYTES = 2 << 20
# Characters and texts given to the tokenizer in one call.
CODED_CHARS = 1 << 18
CODED_TEXTS = 4096

END_OF_TEXT = 1


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def parts_of(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about ``PART_BYTES`` together; a longer text is a run of its own."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + PART_BYTES, "right")))
        yield texts.slice(start, end - start)
        start = end


def id_lists(coded: list[bytes]) -> pa.LargeListArray:
    """Encoded texts as one column of lists."""
    ends = np.cumsum([0, *(len(c) // 4 for c in coded)])
    return pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(coded), np.uint32))


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # A word of plain letters is one word to the model too; the model has its own spelling of letters and the space.
        self.space = self.words_of(" a")[0].removesuffix("a")
        spelled = {ord(c): self.words_of(f" {c}") for c in LETTERS}
        self.letters = {c: words[0].removeprefix(self.space) for c, words in spelled.items() if len(words) == 1}
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+")
        self.marks = id_lists([b"", *self.encode(MARKS)])
        self.known = pa.array([], pa.large_string())  # pieces that follow a space
        self.ids = id_lists([])

    def words_of(self, text: str) -> list[str]:
        """The words that the tokenizer gives to its model for a text."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, texts: list[str] | str) -> list[bytes]:
        out: list[bytes] = []
        start = chars = 0
        for end, text in enumerate(texts, 1):
            chars += len(text)
            # The tokenizer's results take many times the memory of the text, so few are kept at once.
            if end == len(texts) or chars >= CODED_CHARS or end - start >= CODED_TEXTS:
                coded = self.tokenizer.encode_batch_fast(list(texts[start:end]), add_special_tokens=False)
                out += [struct.pack(f"<{len(ids)}I", *ids) for ids in (c.ids for c in coded)]
                start, chars = end, 0
        return out

    def encode_all(self, texts: pa.Array, end_id: int = END_OF_TEXT) -> Iterator[bytes]:
        """Ids of each text followed by ``end_id``; null is an empty text.

        Texts are cut at single spaces, so the pieces of many texts are counted
        and looked up as columns. A space after other white space is no safe
        cut; texts that hold one are encoded on their own.
        """
        end = struct.pack("<I", end_id)
        for part in parts_of(texts.cast(pa.large_string()).fill_null("")):
            yield from self.encode_part(part, end)
        # A worker outlives its task and would keep what it no longer uses from others.
        pa.default_memory_pool().release_unused()

    def encode_part(self, part: pa.Array, end: bytes) -> Iterator[bytes]:
        """Ids of each text of one part, followed by ``end``."""
        pieces = pc.split_pattern(part, " ")
        ends = pieces.offsets.to_numpy()
        numbered = pieces.flatten().dictionary_encode()
        by_piece = self.after_space(numbered.dictionary).take(numbered.indices)
        at = 4 * by_piece.offsets.to_numpy()
        ids = memoryview(by_piece.flatten().to_numpy()).cast("B")
        alone = pc.match_substring_regex(part, f"[{SPACES}] ").to_pylist()
        # Only the first piece of a text has no space before it.
        heads = self.encode([
            text if whole else text.partition(" ")[0] for text, whole in zip(part.to_pylist(), alone, strict=True)
        ])
        for i, head in enumerate(heads):
            yield head + end if alone[i] else b"".join((head, ids[at[ends[i] + 1] : at[ends[i + 1]]], end))

    def after_space(self, pieces: pa.Array) -> pa.LargeListArray:
        """Ids of each piece with a space before it."""
        # "word," is the known "word" and a mark, so only words need remembering.
        stems = pc.utf8_slice_codeunits(pieces, 0, -1)
        mark = pc.index_in(pc.utf8_slice_codeunits(pieces, -1), value_set=pa.array(list(MARKS), pa.large_string()))
        marked = pc.and_(pc.is_valid(mark), pc.utf8_is_alpha(stems))
        words = pc.if_else(marked, stems, pieces)
        at = pc.index_in(words, value_set=self.known)
        if at.null_count:
            unseen = words.filter(pc.is_null(at))
            new = pc.unique(unseen)
            added = pc.add(pc.index_in(unseen, value_set=new), pa.scalar(len(self.known), pa.int32()))
            at = pc.replace_with_mask(at, pc.is_null(at), added)
            self.learn(new)
        # Each word and its mark, or nothing, are two lists side by side; they are read as one.
        both = np.empty(2 * len(pieces), np.int64)
        both[::2] = at.to_numpy()
        both[1::2] = len(self.ids) + pc.if_else(marked, pc.add(mark, 1), 0).to_numpy(zero_copy_only=False)
        lists = pa.concat_arrays([self.ids, self.marks]).take(pa.array(both))
        if len(self.known) > REMEMBERED:
            kept = pc.unique(at)  # what these texts use
            self.known, self.ids = self.known.take(kept), self.ids.take(kept)
        return pa.LargeListArray.from_arrays(lists.offsets.to_numpy()[::2], lists.values)

    def learn(self, pieces: pa.Array) -> None:
        """Remembers new pieces with the ids they have after a space."""
        texts, tokenize = pieces.to_pylist(), self.tokenizer.model.tokenize
        plain = list(map(self.plain.fullmatch, texts))
        others = iter(self.encode([" " + text for text, word in zip(texts, plain, strict=True) if not word]))
        coded = []
        for text, word in zip(texts, plain, strict=True):
            if word:
                ids = [token.id for token in tokenize(self.space + text.translate(self.letters))]
                coded.append(struct.pack(f"<{len(ids)}I", *ids))
            else:
                coded.append(next(others))
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids = pa.concat_arrays([self.ids, id_lists(coded)])


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> Encoder:
    """The encoder that all tasks of one Python worker use in turn."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return Encoder(path)
