"""Token ids of whole texts, encoding each distinct word once.

Some tokenizers drop white space and treat words apart; for them the ids of a
text are the ids of its words in order. Corpora repeat words, so looking words up
in a table of those already encoded is several times faster than encoding texts.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tablewright.llm.words import distinct_words, find_words, lower

#: Distinct words remembered by a task; the table starts anew beyond that.
CACHED_WORDS = 2_000_000

# ASCII letters are 1 and ASCII punctuation is 2, but for the apostrophe ("it's").
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 2

#: Encoded between words, so that many can be encoded in one text.
_MARK = "0"


class TextEncoder:
    """Ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    Words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = [self._ids([x])[0] for x in ("ab", "cd", "!", _MARK)]
        self.by_word = self._ids([f" ab\n cd!{_MARK} "])[0] == sum(parts, []) and len(parts[-1]) == 1
        self.mark = parts[-1][0]
        self.fold_case = self._ids(["AbC"]) == self._ids(["abc"])
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.pool, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk of texts, and the bounds of each text's ids.

        ``data`` and ``offsets`` hold the texts, each with one newline added.
        """
        raw = data.tobytes()
        if not self.by_word or any(s in raw for s in self.special):
            lists = self._ids([raw[a : b - 1].decode() for a, b in zip(offsets.tolist(), offsets[1:].tolist())])
            return _flat(lists), np.cumsum([0, *map(len, lists)])
        # Punctuation is cut from words: far fewer distinct ones are left.
        data = lower(data) if self.fold_case else data
        kind = _KIND[data]
        cuts = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
        words = find_words(np.insert(data, cuts, 32), offsets + np.searchsorted(cuts, offsets))
        codes, hashes, seen = distinct_words(words)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        hashes = hashes.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self.known]
        spans = zip(words.starts[seen[new]].tolist(), words.ends[seen[new]].tolist())
        text = words.data.tobytes()
        # Words that hold the mark come last and are encoded one by one.
        learn = sorted(((text[a:b].decode(), hashes[i]) for i, (a, b) in zip(new, spans)), key=lambda x: _MARK in x[0])
        self._learn([h for _, h in learn], [w for w, _ in learn])
        index = np.fromiter(map(self.known.__getitem__, hashes), np.int64, len(hashes))[codes]
        size = self.starts[index + 1] - self.starts[index]
        bounds = np.append(0, np.cumsum(size))
        at = np.arange(bounds[-1]) + np.repeat(self.starts[index] - bounds[:-1], size)
        return self.pool[at], bounds[words.first]

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(words))))
        pools, counts = [self.pool], [np.zeros(0, np.int64)]
        lines = [words[i : i + 100] for i in range(0, len(words), 100)]
        for line, ids in zip(lines, self._ids([f" {_MARK} ".join(line) for line in lines])):
            ids = np.array(ids, np.uint32)
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) == len(line) - 1:
                sizes = np.diff(ends, prepend=-1, append=len(ids)) - 1
                ids = np.delete(ids, ends)
            else:
                lists = self._ids(line)
                ids, sizes = _flat(lists), np.fromiter(map(len, lists), np.int64)
            pools.append(ids)
            counts.append(sizes)
        self.pool = np.concatenate(pools)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts)))


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint32), *(np.array(x, np.uint32) for x in lists)])


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
