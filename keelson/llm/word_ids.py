"""Token ids of whole texts by the tokenizers library, which sees each distinct word once.

Byte-level vocabularies always begin a new piece at a blank before a visible character, so a
text can be cut there and its parts encoded apart.  Words repeat; their ids are remembered by
the worker, and only new words go to the library."""

from __future__ import annotations

import os
import re

import numpy as np

REMEMBERED = 1_000_000  # distinct words kept by a worker before it starts afresh
TOGETHER = 1000  # new words encoded as one text
LONGEST = 100  # characters of a word worth remembering

_KNOWN: dict[tuple[str, bool], WordIds] = {}


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordIds:
    """Encodes texts by a vocabulary given as the text of its JSON file.

    With ``plain`` the names of special tokens inside a text are ordinary text."""

    def __init__(self, vocabulary: str, plain: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = plain
        special = [] if plain else [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        names = "|".join(special) or "(?!)"
        self.uneven = re.compile(rf" (?:\s|$)|{names}").search  # texts with blanks that begin no word
        self.cut = re.compile(rf" (?=\S)(?!{names})").split
        tokens = self.library.get_vocab()  # one character for each byte of a token
        self.sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.sizes[list(tokens.values())] = [len(name) for name in tokens]
        self.known: dict[str, bytes] = {}

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Encode new words, each with a blank before it, many as one text."""
        for a in range(0, len(words), TOGETHER):
            some = [f" {word}" for word in words[a:a + TOGETHER]]
            ids, = self.encoded(["".join(some)])
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(word.encode()) for word in some])) + 1
            packed, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.known.update(zip(words[a:a + TOGETHER], map(packed.__getitem__, map(slice, cuts, cuts[1:]))))

    def packed(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers in native order."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = [self.cut(text) if self.uneven(text) else text.split(" ") for text in texts]
        heads = self.encoded([part.pop(0) for part in parts])
        new = list(set().union(*parts).difference(self.known))
        self.learn(new)
        out = [head.tobytes() + b"".join(map(self.known.__getitem__, part)) for head, part in zip(heads, parts)]
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        return out


def word_ids(vocabulary: str, plain: bool) -> WordIds:
    """The encoder of this Python process; later tasks of a worker go on with its words."""
    if (vocabulary, plain) not in _KNOWN:
        _KNOWN.clear()  # one vocabulary at a time
        _KNOWN[vocabulary, plain] = WordIds(vocabulary, plain)
    return _KNOWN[vocabulary, plain]
