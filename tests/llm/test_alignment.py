import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidepool.llm import alignment
from tidepool.llm.alignment import aligned, linked_tokens, token_bytes

TEXTS = [
    None, "", " ", "\n", "Hello world", "the theater, then 12345!", "  two  spaces ", "a\n b\n\nc", "wörld 漢字 é\U0001f600", "banana bananas aaaaaaa",
    "x" * 3000, "word " * 4000, "<|endoftext|> <s> </s> <unk>", "a ▁ b", "internationalization of the unbelievable", "Hello world", "trail ", "\x00 \x7f ﬁ ½",
    "-" * 5000 + "=" * 3001, "uneasy unease uneasily " * 30,
]
SCHEMA = "doc_id long, text string, n_a string"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_groups(a, b):
    """Groups of token sizes by a set of common ends."""
    def ends(sizes):
        return [sum(sizes[: i + 1]) for i in range(len(sizes))]

    common = sorted(set(ends(a)) & set(ends(b)))
    return [([i for i, e in enumerate(ends(a)) if low < e <= high], [i for i, e in enumerate(ends(b)) if low < e <= high]) for low, high in zip([0, *common], common)]


def test_groups_meet_at_the_common_ends():
    pick = random.Random(5)
    for _ in range(300):
        size = pick.randint(1, 40)
        cuts = [sorted({size, *pick.sample(range(1, size + 1), pick.randint(0, size))}) for _ in "ab"]
        if pick.random() < 0.5:  # long one-to-one stretches at several shifts
            rest = list(range(size + 1, size + 70))
            cuts = [x + rest[:30] + [y for y in rest[30:] if pick.random() < 0.9 or y == rest[-1]] for x in cuts]
        found = aligned(*cuts)
        groups = [((i + n,), (j + n,)) for i, j, size in found.stretches for n in range(size)]
        groups += [(tuple(range(i, i2)), tuple(range(j, j2))) for i, i2, j, j2 in found.irregular]
        sizes = [[y - x for x, y in zip([0, *x], x)] for x in cuts]
        assert sorted(groups) == [(tuple(x), tuple(y)) for x, y in plain_groups(*sizes)]


def expected(rows):
    """The links of whole texts, encoded by the libraries in one go and compared in plain Python."""
    a_model, b_model = Tokenizer.from_file(path("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = token_bytes(path("byte_bpe_50k.json"))[0], token_bytes(path("piece_bpe_32k.model"))[0]
    docs, counts = [], Counter()
    for doc_id, text, _ in rows:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if {b"".join(a_bytes[x] for x in a), b"".join(b_bytes[x] for x in b)} != {(" " + (text or "")).encode()}:
            a = b = []
        ends = [[len(spelled[x]) for x in ids] for ids, spelled in ((a, a_bytes), (b, b_bytes))]
        groups = [([a[i] for i in x], [b[j] for j in y]) for x, y in zip(*cut_at_common_ends(*ends))]
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        counts.update(links.keys())
        docs.append((doc_id, a, b, groups, links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    out = []
    for doc_id, a, b, groups, links in docs:
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
        total = sum(n * counts[pair] for pair, n in links.items())
        out.append((doc_id, len(a), len(b), len(groups), sum(links.values()), best, total, hashlib.sha256(spelled.encode()).hexdigest() if a else ""))
    return sorted(out)


def cut_at_common_ends(a, b):
    """Indexes of both sides in each group, in linear time."""
    ends = []
    for sizes in (a, b):
        total, found = 0, []
        for size in sizes:
            total += size
            found.append(total)
        ends.append(found)
    common = set(ends[0]) & set(ends[1])
    sides = []
    for found in ends:
        groups, group = [], []
        for i, end in enumerate(found):
            group.append(i)
            if end in common:
                groups.append(group)
                group = []
        sides.append(groups)
    return sides


@pytest.mark.parametrize("table_pairs", [1_000_000, 20])
def test_equals_plain_alignment_of_whole_texts(spark, run_dir, monkeypatch, table_pairs):
    rows = [(i * 2, text, "clash") for i, text in enumerate(TEXTS)] + [(8, TEXTS[4], None)]
    found = linked_tokens(spark.createDataFrame(rows, SCHEMA), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), run_dir, table_pairs=table_pairs)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_long_texts_are_aligned_in_pieces(monkeypatch):
    encoder = alignment.Encoder(path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    text = "uneasy uneasily, a theater  of  12 bananas " * 9
    whole = encoder.links(text)
    monkeypatch.setattr(alignment, "WORDS", 4)
    for x, y in zip(whole, encoder.links(text), strict=True):
        assert (x == y).all() if hasattr(x, "all") else x == y


def test_groups_of_known_words_are_not_searched_again(monkeypatch):
    encoder = alignment.Encoder(path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    searched = []
    monkeypatch.setattr(alignment, "aligned", lambda a, b: searched.append(len(a)) or aligned(a, b))
    texts = ["uneasy unease", None, "unease uneasy " * 20 + "uneasy", "uneasy unease"]
    found = list(encoder.all_links(texts))
    assert len(searched) == 1 and found[0][:5] == found[3][:5] and found[1][:5] == (0, 0, 0, 0, "")
    assert encoder.links(texts[0])[:5] == found[0][:5] and len(searched) == 1


def test_rows_without_id_or_any_rows(spark, run_dir):
    frame = spark.createDataFrame([(None, "a b", None)], SCHEMA)
    assert linked_tokens(frame, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), run_dir).collect() == []
