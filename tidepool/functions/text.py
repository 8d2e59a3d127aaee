"""Text expressions for the word-count jobs: tokens, stop words, keywords, previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped before counting: the 121 distinct words of the original word-count job,
# listed in alphabetical order (they include germany and usa but not spain or ukraine).
STOP_WORDS: tuple[str, ...] = tuple(
    """
    a about al all an and are as at be been but by can cmg com con cu da de del did do does e el en es essa eu faz for
    from germany get had has have having he i if in is it just la las last less lo loco los me mine more muito mulher
    must my new no not now o of on only or our out over para por pra q que r rt same se she should so sobre some su te
    than that the their then there they this to tu u un una up us usa vale was we were what when where who will with
    within without would x y you your
    """.split()
)

# Keywords the feed is tracked by, in the order the feed request names them.
TRACK_KEYWORDS: tuple[str, ...] = ("germany", "spain", "usa", "ukraine")

# A token is a whole space-delimited piece made only of ASCII letters, digits and underscores.
# The look-arounds make the piece run from a space (or the start) to a space (or the end), so a
# piece holding any other character, tab and newline included, is dropped whole.
TOKEN_PATTERN = r"(?<![^ ])[A-Za-z0-9_]+(?![^ ])"

# The whole of a string is one ASCII word (used for hashtags).
ASCII_WORD_PATTERN = r"\A[A-Za-z0-9_]+\z"

# Word characters for keyword matching: Unicode letters, digits and underscore.
_UNICODE_WORD_CHAR = r"[\p{L}\p{N}_]"


def tokens_of(text: Column) -> Column:
    """Lower-case ASCII word tokens of ``text`` in order, repeats kept; null text gives null."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def raw_tokens_of(text: Column) -> Column:
    """The kept pieces of ``text`` before lower-casing (cheaper to explode, then lower)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def is_stop_word(word: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """True for a listed stop word; compiles to an ``InSet`` lookup."""
    return word.isin(list(stop_words))


def without_stop_words(tokens: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """``tokens`` with stop words removed, order and other repeats kept."""
    return F.filter(tokens, lambda w: ~is_stop_word(w, stop_words))


def words_of(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """The counted words of a text: its tokens without stop words."""
    return without_stop_words(tokens_of(text), stop_words)


def usable_hashtag(tag: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Lower-cased hashtag when it is one ASCII word and not a stop word, else null."""
    low = F.lower(tag)
    return F.when(tag.rlike(ASCII_WORD_PATTERN) & ~is_stop_word(low, stop_words), low)


def keyword_pattern(keywords: tuple[str, ...]) -> str:
    """Regex finding any keyword as a whole Unicode word, ignoring case."""
    alts = "|".join(sorted({k.lower() for k in keywords}, key=len, reverse=True))
    return rf"(?iu)(?<!{_UNICODE_WORD_CHAR})(?:{alts})(?!{_UNICODE_WORD_CHAR})"


def matched_keywords(text: Column, keywords: tuple[str, ...] = TRACK_KEYWORDS) -> Column:
    """Distinct keywords the text mentions, lower case and sorted; empty when none."""
    found = F.transform(F.regexp_extract_all(text, F.lit(keyword_pattern(keywords)), 0), lambda w: F.lower(w))
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.array_sort(F.array_distinct(F.array_intersect(found, wanted)))


def text_preview(text: Column, length: int = 20) -> Column:
    """First ``length`` code points of the text followed by ``...``, appended even to short text."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))
