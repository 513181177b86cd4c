"""Chunk-wise token ids against the tokenizers library, and packing into windows against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinlake.llm import chunk_ids, slack_packing

# Made-up texts: random runs of letters, marks, digits, many kinds of white space and names of special tokens.
ALPHABET = [*"abcdeAÉéßΣσ日本語1290.,'!?_̈́\x1c\x85\xa0 　", " ", " ", "  ", "\n", "\r\n", "\t", "'s", "'ll", "👍🏽", "▁",
            "<|endoftext|>", "<|startoftext|>", "</w>", "\x00", "ﬁ", "İ"]


def made_texts(count):
    draw = random.Random(8)
    return ["", " ", "  ", "\n \n", "a", " a ", "word " * 3000, "x" * 20_000, *[
        "".join(draw.choices(ALPHABET, k=draw.randint(1, 60))) for _ in range(count)]]


@pytest.mark.parametrize("name,table,special", [("word_bpe_49k.json", chunk_ids.word_table, True),
                                                ("byte_bpe_50k.json", chunk_ids.spaced_word_table, False)])
def test_ids_of_chunks_are_those_of_the_whole_text(name, table, special):
    content = chunk_ids.read_tokenizer(name)
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = not special
    texts = made_texts(4000)
    ids, starts = table(content).encode([*texts, None])
    for k, text in enumerate(texts):
        assert ids[starts[k]:starts[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    assert starts[-1] == starts[-2] == len(ids)


def test_latin_words_are_put_together_from_their_parts():
    content = chunk_ids.read_tokenizer("word_bpe_49k.json")
    library, draw = Tokenizer.from_str(content), random.Random(5)
    letters = [*map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x180)]), *"'ssttrvmldeaeo", "'LL", "<|endoftext|>", "\u0301"]
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 12))) for _ in range(20_000)]
    table = chunk_ids.WordTable(content)
    ids, starts = table.encode(texts)
    for k, text in enumerate(texts):
        assert ids[starts[k]:starts[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    table.parts.clear()
    table.encode(["Madeup", "madeup,", "(MADEUP)"])
    assert set(table.parts) == {"madeup", ",", "(", ")"}  # three words, but their letters are encoded once


def test_best_fill_is_the_best_of_all_choices():
    draw = random.Random(2)
    for _ in range(300):
        items = [draw.randint(1, 30) for _ in range(draw.randint(1, 9))]
        counts, capacity = Counter(items), draw.randint(1, 60)
        chosen = slack_packing.best_fill(sorted(counts), counts, capacity)
        fitting = [i for i in items if i <= capacity]
        if not fitting:
            assert chosen == {}
            continue
        assert all(n <= counts[length] for length, n in chosen.items()) and max(fitting) in chosen
        rest = list(items)
        rest.remove(max(fitting))
        best = max(sum(c) for n in range(len(rest) + 1) for c in combinations(rest, n) if sum(c) + max(fitting) <= capacity)
        assert sum(length * n for length, n in chosen.items()) == best + max(fitting)


@pytest.mark.parametrize("held", [1, 100, 1_000_000])
def test_every_id_is_packed_once_and_no_window_has_room(spark, monkeypatch, held):
    monkeypatch.setattr(slack_packing, "HELD_TOKENS", held)
    draw = np.random.default_rng(3)
    sizes = [0, 1, 1, 15, 16, 17, 64, 100, *draw.integers(1, 40, 60).tolist()]
    ids = {k: draw.integers(0, 2 ** 32, n).astype("<u4") for k, n in enumerate(sizes)}
    rows = [*[(k, own.tobytes(), "extra") for k, own in ids.items()], (500, None, "extra")]
    frame = spark.createDataFrame(rows, "doc_id long, ids binary, start string").coalesce(1)
    pieces = slack_packing.pack_into_windows(frame, capacity=16).collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
        assert p.doc_tokens == len(ids[p.doc_id])
    for k, own in ids.items():
        parts = sorted(documents.get(k, []))
        assert b"".join(part for _, part in parts) == own.tobytes()
        assert [start for start, _ in parts] == np.cumsum([0, *[len(part) // 4 for _, part in parts]])[:-1].tolist()
    filled = []
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist()
        filled.append(sum(n for _, n in own))
    assert set(filled) <= {1, 2, 4, 8, 16} and sum(n < 16 for n in filled) <= 4
    assert slack_packing.pack_into_windows(frame.limit(0)).count() == 0


def test_repeated_rows_and_null_ids_are_packed_too(spark):
    text = "Some text\tmade up for this test"
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None), (3, "")], "doc_id long, text string")
    content = chunk_ids.read_tokenizer("word_bpe_49k.json")
    pieces = slack_packing.pack_into_windows(
        frame.select("doc_id", slack_packing.word_ids("text", content, end=2).alias("ids")).coalesce(1)).collect()
    whole = [*Tokenizer.from_str(content).encode(text, add_special_tokens=False).ids, 2]
    got = Counter()
    for p in pieces:
        got[p.doc_id] += len(p.ids) // 4
    assert got == {1: 2 * len(whole), None: len(whole), 2: 1, 3: 1}
    assert all(np.frombuffer(p.ids, "<u4").tolist() == whole[p.start:][:len(p.ids) // 4] for p in pieces if p.doc_id in (1, None))
