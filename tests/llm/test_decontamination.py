import random
import tracemalloc

from tidepool.llm import decontamination
from tidepool.llm.decontamination import ItemIndex, find_passages, plain

ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog while seven wizards brew a potion of remarkable strength."),
    (2, "Élan vital: 42 ships sailed past the lighthouse at dawn, and nobody on the pier could say where they went."),
    (3, "tiny"), (4, None), (None, "no id"), (5, "exactly so short"),
]


def fewest_edits(item, text):
    """Edits between an item and the closest part of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_matches_full_alignment():
    choice = random.Random(5)
    ids, texts = zip(*[(i, text) for i, text in ITEMS if i and text], strict=True)
    index = ItemIndex(list(ids), list(texts), 0.08)
    letters = "abcdefghij klmnop"
    for trial in range(150):
        item = choice.choice(texts[:2])
        passage = list(item)
        for _ in range(choice.randrange(0, 14)):
            at = choice.randrange(len(passage))
            passage[at : at + choice.choice([0, 1, 1])] = choice.choice(["", choice.choice(letters)])
        filler = ["".join(choice.choice(letters) for _ in range(choice.randrange(0, 300))) for _ in range(2)]
        text = filler[0] + " " + "".join(passage) + " " + filler[1]
        found = {i: (start, end, edits) for i, start, end, edits in index.find(text)}
        for i, item_id in enumerate(index.ids):
            least = fewest_edits(index.items[i].tolist(), plain(text)[0].tolist())
            assert (item_id in found) == (least <= index.edits[i]), (trial, item_id, least)
            if item_id in found:
                start, end, edits = found[item_id]
                assert edits == least and abs(start - len(filler[0]) - 1) <= 16 and abs(end - start - len(passage)) <= 16


def test_shared_runs_are_counted_in_parts(monkeypatch):
    # A run of one letter shares each of its q-grams with each of the item's: 24 million pairs.
    fox = ITEMS[0][1]
    index = ItemIndex([1, 2], ["a" * 610, fox], 0.08)
    text = "a" * 40_000 + fox
    tracemalloc.start()
    found = index.find(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {i for i, *_ in found} == {1, 2} and peak < 80_000_000
    short = "b " + "a" * 2000 + fox
    whole = index.find(short)
    monkeypatch.setattr(decontamination, "COUNTED", 1000)
    assert index.find(short) == whole


def test_odd_rows(spark):
    fox = ITEMS[0][1]
    docs = [
        (1, None, "clash"), (2, "", None), (3, fox, None), (4, fox.upper().replace(" ", "\n !! "), None), (5, "x" * 200_000 + fox + fox, None),
        (6, fox[:60], None), (7, "exactly, SO short!", None), (8, "the quick brown fox is tiny", None), (3, fox, None),
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id long, text string")
    for size in (20_000_000, 60):
        found = sorted((r["doc_id"], r["item_id"], r["edits"]) for r in find_passages(frame, items, block_chars=size).collect())
        assert found == [(3, 1, 0), (3, 1, 0), (4, 1, 0), (5, 1, 0), (5, 1, 0), (7, 5, 0)]
    assert find_passages(frame.limit(0), items).collect() == [] and find_passages(frame, items.limit(0)).collect() == []
