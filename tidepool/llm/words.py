"""Cut texts into words whose tokens don't depend on their neighbours, and keep tokens of words seen."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable

from tokenizers import Tokenizer

#: A space after a white-space character: there the words can't be cut at every space.
WIDE_SPACE = re.compile(r"\s ")
MARKS = ".,;:!?|%$&*#"
MARK_BYTES = MARKS.encode()
WORD_END = re.compile(r"(?<=\S)(?= )")


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a .json file as it stands, without padding or truncation, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def spaced_words(text: str) -> list[str]:
    """``text`` cut before each single space that follows another character than white space.

    Byte-level tokenizers put a space with the word after it, so no token crosses such a cut.
    The words of a text join up to the text.
    """
    if WIDE_SPACE.search(text):
        return WORD_END.split(text)
    first, *rest = text.split(" ")
    return [first, *(" " + word for word in rest)] if first else [" " + word for word in rest]


def without_marks(word: str | bytes) -> tuple[str | bytes, str | bytes]:
    """``word`` without the marks at its end, and these.

    Tokenizers that keep letters and digits apart from marks never put both sides of this cut in a token.
    """
    core = word.rstrip(MARKS if isinstance(word, str) else MARK_BYTES)
    if len(core) == len(word):
        return word, word[:0]
    last = core[-1:] if isinstance(core, str) else core.decode()[-1:]
    if not last.isascii():  # some letters are composed or lower-cased to a letter and an accent, which stays with the marks
        last = unicodedata.normalize("NFC", last).lower()[-1:]
    return (core, word[len(core) :]) if last.isalnum() else (word, word[:0])


class WordCache(dict):
    """What ``encode`` gives for each word, kept for words seen before.

    ``known`` holds the frequent words and stays; others are forgotten when ``room`` of them are kept.
    ``encode`` takes a list of words and returns one value for each. With ``cut``, a word is encoded as two parts whose
    values are added.
    """

    def __init__(self, encode: Callable[[list], list], known: dict | None = None, room: int = 400_000, cut: Callable | None = None):
        super().__init__(known or {})
        self.encode, self.known, self.room, self.cut = encode, known or {}, room, cut

    def learn(self, words: list) -> None:
        """Encode those of ``words`` that aren't kept yet, in one call."""
        if len(self) > len(self.known) + self.room:
            self.clear()
            self.update(self.known)
        missing = [word for word in dict.fromkeys(words) if word not in self]
        cuts = [(word, *self.cut(word)) for word in missing] if self.cut else []
        cuts = [(word, core, marks) for word, core, marks in cuts if marks]
        whole = set(missing).difference(word for word, *_ in cuts)
        parts = [part for part in whole.union(*(x[1:] for x in cuts)) if part not in self]
        if parts:
            self.update(zip(parts, self.encode(parts), strict=True))
        self.update((word, self[core] + self[marks]) for word, core, marks in cuts)
