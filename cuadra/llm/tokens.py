"""Token ids of whole documents, as bytes of little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import regex

#: Documents encoded together; longest word, and number of words, that a process remembers.
DOCUMENTS, LONGEST_WORD, WORDS = 500, 100, 1_000_000


#: The pieces of a text whose bytes byte-level BPE merges.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that ``PIECES`` could exhaust the stack; such a run, but for a last character before a word, is one piece.
BLANK = 100_000
BLANKS = regex.compile(rf"\p{{White_Space}}{{{BLANK},}}")


class RankTokenizer:
    """A byte-level BPE vocabulary stored as ranks (a ``.tiktoken`` file): the same ids at a third of the time.

    The strings in ``special`` get the ids named there; without any, they are ordinary text.
    """

    def __init__(self, file: str, special: Mapping[str, int]):
        import tiktoken

        self.special = special
        self.parts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")

        with open(file, "rb") as f:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding, self.whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={})
                                     for p in (PIECES, r"[\s\S]+"))

    def _ids(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return [k for part in self.parts.split(text) for k in ([self.special[part]] if part in self.special else self._ordinary(part))]
        return self._ordinary(text)

    def _ordinary(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in BLANKS.finditer(text) if len(text) > BLANK else ():
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at:run.start()]) + self.whole.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(self._ids(t), dtype="<u4").tobytes() for t in texts]


class WordTokenizer:
    """A ``tokenizers`` file with a memory of the words already encoded.

    A single space between two characters that are not white space always
    starts a new piece for the tokenizer, so a text's ids are those of its
    words, each with the space before it.  Texts where some word can't be
    taken apart like this (more than one space, very long words) are encoded
    whole, and so are those with a string in ``special``, which then are single
    tokens; without any, strings of special tokens count as ordinary text.
    """

    def __init__(self, file: str, special: Mapping[str, int]):
        from tokenizers import Tokenizer

        self.tokenizer, self.special = Tokenizer.from_file(file), special
        self.tokenizer.encode_special_tokens = not special
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, words: Iterable[str]) -> list[str]:
        """Encode the new words together, and cut the ids where a token starts past the end of a word."""
        new = [w for w in words if 0 < len(w) <= LONGEST_WORD and not w[0].isspace() and not w[-1].isspace()]
        for k in range(0, len(new), 2000):
            some = new[k:k + 2000]
            found = self.tokenizer.encode_batch([" " + " ".join(some)], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype="<u4").tobytes()
            starts = np.fromiter((a for a, _ in found.offsets), dtype=np.int64, count=len(found.offsets))
            ends = np.cumsum(np.fromiter(map(len, some), dtype=np.int64, count=len(some)) + 1)
            cuts = [0, *(4 * np.searchsorted(starts, ends)).tolist()]
            self.known.update((w, ids[a:b]) for w, a, b in zip(some, cuts, cuts[1:]))
        return new

    def encode(self, texts: list[str]) -> list[bytes]:
        parts, known, out = [t.split(" ") for t in texts], self.known, []
        found = [list(map(known.get, words)) for words in parts]
        missing = [[k for k, ids in enumerate(x) if ids is None and k] for x in found]
        new = self._learn({words[k] for words, some in zip(parts, missing) for k in some})
        for text, words, ids, some, head in zip(texts, parts, found, missing, self._whole([p[0] for p in parts])):
            ids[0] = head
            for k in some:
                ids[k] = known.get(words[k])
            apart = len(words) == 1 or not (words[0][-1:].isspace() or some and None in ids or any(s in text for s in self.special))
            out.append(b"".join(ids) if apart else self._whole([text])[0])
        if len(known) > WORDS:
            for w in new:
                del known[w]
        return out


@lru_cache(maxsize=4)
def tokenizer(file: str, special: tuple[tuple[str, int], ...] = ()) -> WordTokenizer | RankTokenizer:
    """The tokenizer of ``file``, loaded once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    return (RankTokenizer if file.endswith(".tiktoken") else WordTokenizer)(file, dict(special))


def encoded(batches: Iterable, file: str, end_id: int, special: Mapping[str, int] | None = None) -> Iterator[tuple[list, list[bytes]]]:
    """Document ids and token ids of Arrow batches of (id, text); a null text is empty, ``end_id`` ends each.

    ``special`` names the strings that are single tokens, with their ids.
    """
    named = tuple(sorted((special or {}).items()))
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for k in range(0, batch.num_rows, DOCUMENTS):
            some = batch.slice(k, DOCUMENTS)
            texts = [t or "" for t in some.column(1).to_pylist()]
            yield some.column(0).to_pylist(), [x + end for x in tokenizer(file, named).encode(texts)]
