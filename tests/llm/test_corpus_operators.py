"""Corpus operators against brute-force versions on small texts made up for these tests."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from clinlake.llm import (hot_keys, language_model, licenses, line_dedup, mixing, packing, quality_votes,
                          sentencepiece_codec, sharding, simhash, vector_dedup)

SCHEMA = "doc_id long, text string, source string, size int, row int, kept string"


def rows():
    """Made-up texts: plain ones, near copies, odd ones, nulls, repeated rows and repeated ids."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]
    texts = ["\n".join(" ".join(draw.choices(vocabulary, k=draw.randint(1, 40))) for _ in range(4)) for _ in range(60)]
    texts += [t.replace(" ", " x", 1) for t in texts[:10]] + [t.upper() for t in texts[10:15]] + texts[:5]
    texts += [None, None, "", " ", "  a  b \t\n\n c　d▁e ", "one", "\r\n", "w " * 3000, "é" * 5000, "日本 \u0085 語"]
    made = [(k, text, [None, "", "a", "b", "c"][k % 5], 1, 2, "x") for k, text in enumerate(texts)]
    return made + made[:3] + [(None, texts[0], "a", 1, 2, "x"), (None, None, None, 1, 2, "x"), (7, "other text", "b", 1, 2, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def test_context_trees_give_a_distribution_and_plain_word_scores(spark, docs):
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    got = language_model.scored_documents(docs, learn).collect()
    train = Counter()
    for doc_id, text, *_ in rows():
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1:
            train.update([*words(text), b"\n"])
    total, distinct = sum(train.values()), len(train)

    def base(text):
        return sum(math.log10((train[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in [*words(text), b"\n"])

    want = sorted((str(i), len(words(t)) + 1, round(base(t), 6)) for i, t, *_ in rows())
    assert sorted((str(r.doc_id), r.n_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    # After any context the 256 bytes' probabilities add up to 1, whether it was seen or not.
    text = spark.createDataFrame([("the cat sat on the mat then the hat", True)], "text string, learn boolean")
    contexts = [b" the ", b"zzzzz", b"qq th"]
    asked = [int.from_bytes(c[::-1] + bytes([k]), "big") for c in contexts for k in range(256)]
    counts = language_model.sequence_counts(text).unionByName(
        spark.createDataFrame([(s, 0) for s in asked], "sequence long, count long")).groupBy("sequence").agg(F.sum("count").alias("count"))
    scores = {r.sequence: r.score for r in language_model.sequence_scores(counts).collect()}
    for k in range(3):
        assert sum(math.exp(scores[s]) for s in asked[256 * k:256 * k + 256]) == pytest.approx(1)


def brute_fingerprint(text):
    own = words(text)
    shingles = [b" ".join(own[k:k + 4]) for k in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_trie_join(spark, docs, monkeypatch):
    got = docs.select("text", simhash.fingerprint("text").alias("print")).collect()
    assert all(r.print % 2 ** 64 == brute_fingerprint(r.text) for r in got)
    draw = random.Random(5)
    seeds = [draw.getrandbits(64) for _ in range(8)]
    prints = sorted({s ^ sum(1 << b for b in set(draw.choices(range(64), k=draw.randint(0, 7)))) for s in seeds for _ in range(40)})
    component = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    frame = spark.createDataFrame([(p - 2 ** 64 if p >> 63 else p,) for p in prints], "print long")
    for most in (4096, 20):  # the second makes tries overflow, so that they are dealt out again
        monkeypatch.setattr(simhash, "MOST_LEAVES", most)
        found = {r.print % 2 ** 64: r.component for r in simhash.with_components(frame).collect()}
        pairs = {(component[k], found[p]) for k, p in enumerate(prints)}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_packing_loses_no_id_and_resets_positions(spark):
    draw = random.Random(1)
    ids = {k: [draw.randint(0, 65535) for _ in range(n)] for k, n in enumerate([0, 1, 5, 16, 17, 40, 3, 3, 9, 16])}
    frame = spark.createDataFrame([*ids.items(), (99, None)], "doc_id long, ids array<int>").coalesce(1)
    packed, back = packing.packed_rows(frame, length=16).collect(), {}
    for row in packed:
        tokens, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2")
        for k, (doc_id, offset) in enumerate(zip(row.doc_ids, row.offsets)):
            start, end = row.cumulative_lengths[k:k + 2]
            assert positions[start:end].tolist() == list(range(end - start))
            back.setdefault(doc_id, {})[offset] = tokens[start:end].tolist()
    assert {k: sum((v for _, v in sorted(parts.items())), []) for k, parts in back.items()} == {k: v for k, v in ids.items() if v}
    assert len(packed) == 7
    with pytest.raises(Exception, match="doesn't fit in 16 bits"):
        packing.packed_rows(spark.createDataFrame([(1, [70_000])], "doc_id long, ids array<int>")).collect()


def test_mix_targets_by_repeated_sharing(spark, docs, none):
    sizes = {None: 10, "a": 1000, "b": 5, "c": 300, "d": 0}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(mixing.cycled_weights(frame)).collect()}
    order, capped = sorted((s for s in sizes if s is not None)) + [None], {}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    while True:
        left = [s for s in order if s not in capped]
        share = (sum(sizes.values()) - sum(capped.values())) / sum(weight[s] for s in left)
        above = {s: 3 * sizes[s] for s in left if share * weight[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    assert got == pytest.approx(capped | {s: share * weight[s] for s in left})
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == len(rows()) and all(0 <= r.copies <= 3 for r in plan)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mixed_documents(none).count() == 0


def test_quality_counts_and_verdicts(spark, docs, none):
    def repeated(own):
        threes = Counter(zip(own, own[1:], own[2:]))
        return len({k + j for k, t in enumerate(zip(own, own[1:], own[2:])) if threes[t] > 1 for j in range(3)})

    for r in docs.select("text", quality_votes.text_features("text").alias("f")).collect():
        own = (r.text or "").encode().split()
        assert (r.f.n_words, r.f.word_chars, r.f.n_repeat_words) == (len(own), sum(len(w.decode()) for w in own), repeated(own))
    draw = random.Random(2)
    good = [" ".join(draw.choices(["stone", "river", "and", "the", "walked", "over,", "quietly", "home."], k=80)
                     + [f"name{draw.random()}"[:8] for _ in range(80)]) for _ in range(60)]
    bad = [" ".join(w + "###$$$" for w in text.split()) for text in good[:12]]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(good + bad)], "doc_id long, text string")
    assert sorted(r.doc_id for r in quality_votes.good_documents(frame).collect()) == list(range(60))
    # Texts without a letter from A to Z, made up for this test, are judged by the rules that apply to them.
    other = [" ".join(f"{word}{draw.randint(0, 99)}" for word in draw.choices(alphabet, k=90))
             for alphabet in (["река", "камень", "домой", "тихо"], ["日本の言葉", "山と川の間", "静かな道で"], ["1234", "57.12", "99801"])]
    frame = frame.unionByName(spark.createDataFrame([*enumerate(other, 100), (200, None), (201, ""), (202, "¿ ¡")], frame.schema))
    assert sorted(r.doc_id for r in quality_votes.good_documents(frame).collect()) == [*range(60), 100, 101, 102]
    assert quality_votes.good_documents(none).columns == none.columns
    assert quality_votes.good_documents(none).count() == 0


def test_pieces_are_those_of_the_library(spark, docs):
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentencepiece_codec.encoded_documents(docs.withColumn("ids", F.lit(1)), model)
    assert "_ids" in encoded.columns
    for r in encoded.withColumn("again", sentencepiece_codec.piece_text("_ids", model)).collect():
        ids = library.encode(r.text or "")
        assert r._ids == ids and r.decoded == r.again == library.decode(ids)


def test_line_repeats_and_near_repeats(spark, none):
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    texts = [(1, base + "\nshort"), (2, "new line that nobody else has written\n" + base.upper()), (3, base.replace("zeta", "other")),
             (4, base.replace("zeta ", "")), (5, "short\n" + base + " mu"), (6, base.replace("beta", "x").replace("eta ", "y ")),
             (None, base), (8, None), (9, ""), (3, base.replace("zeta", "other"))]
    frame = spark.createDataFrame(texts, "doc_id long, text string").withColumn("repeats", F.lit("clash"))
    got = {(r.doc_id, r.text): [(x.line, x.source) for x in r.found or []] for r in line_dedup.with_repeats(frame, "found").collect()}
    assert [got[t] for t in texts] == [[], [(1, 1)], [(0, 1)], [(0, 1)], [(0, 1), (1, 1)], [], [(0, 1)], [], [], [(0, 1)]]
    kept = line_dedup.without_repeated_lines(frame)
    assert kept.columns == frame.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        texts[0], (2, "new line that nobody else has written"), texts[5], (8, None), (9, "")}
    assert line_dedup.without_repeated_lines(none).count() == 0


def test_short_lines_go_with_the_copied_text_around_them(spark):
    texts = ["a first long line of a paragraph\nthat ends\n\nhere.", "A first long line of a paragraph\nthat ends\n\nhere.",
             "some other paragraph that also ends\nhere.", "here.\nthat ends", "here.",
             "nobody wrote this line before\nhere.\nthat ends\na first long line of a paragraph\nown\nhere."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame).collect()} == {
        0: texts[0], 2: texts[2], 5: "nobody wrote this line before\nown\nhere."}


def test_lines_of_every_length_against_all_earlier_lines(spark):
    draw = random.Random(8)
    words = ["Alpha", "bravo", "char", "deltas", "echo"]
    known = [[draw.choice(words) for _ in range(n)] for n in range(1, 15) for _ in range(3)]
    texts = []
    for _ in range(120):
        lines = []
        for line in draw.choices(known, k=draw.randint(1, 5)):
            line = list(line)
            if draw.random() < 0.5:
                line[draw.randrange(len(line))] = draw.choice([*words, "two more", "", f"new{draw.randrange(10 ** 6)}"])
            lines.append(" ".join(filter(None, line)))
        texts.append("\n".join(lines))

    earlier, wanted = [], {}
    for doc_id, text in enumerate(texts):
        repeats, places = {}, 0
        for number, line in enumerate(text.split("\n")):
            own = line.lower().encode().split()
            if not own:
                continue
            exact = any(own == other for other, _ in earlier)
            near = len(own) >= 5 and len(line) >= 20 and any(
                len(other) >= 5 and size >= 20 and line_dedup.within_one_edit(own, other) for other, size in earlier)
            if exact or near:
                repeats[places] = number, exact, len(line) >= 20 and (exact or len(own) >= 10)
            places += 1
            earlier.append((own, len(line)))
        cut = {place for place, (_, _, firm) in repeats.items() if firm}
        for place in [*range(places), *reversed(range(places))]:  # spreads over neighbouring repeats, both ways
            if place in repeats and {place - 1, place + 1} & cut:
                cut.add(place)
        if len(repeats) == places:
            cut |= {place for place, (_, exact, _) in repeats.items() if exact}
        wanted[doc_id] = sorted(repeats[place][0] for place in cut)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: [x.line for x in r.repeats or []] for r in line_dedup.with_repeats(frame).collect()} == wanted


def test_vector_links_against_all_cosines(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((150, 24))
    made = np.concatenate([centres, centres[:60] + 0.25 * draw.standard_normal((60, 24)), centres[:5]])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate([*made.tolist(), *odd])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_dedup.vector_groups(frame, "vec_id", "embedding").collect()}
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(made), dtype=bool)
    found = sum(got[k].n_links for k in range(len(made)))
    assert 0.9 * near.sum() <= found <= near.sum() and all(got[k].n_links <= near[k].sum() for k in range(len(made)))
    assert all(got[k].n_links == 0 and got[k].kept for k in range(len(made), len(made) + len(odd)))


@pytest.mark.parametrize("together", [2_000, 40])
def test_links_of_crowded_caps_count_once(spark, monkeypatch, together):
    monkeypatch.setattr(vector_dedup, "MOST_TOGETHER", together)
    draw = np.random.default_rng(6)
    one, other = draw.standard_normal((2, 32))
    made = np.concatenate([one + 0.3 * draw.standard_normal((150, 32)), other + 0.1 * draw.standard_normal((60, 32)), [other] * 9])
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(made), dtype=bool)
    frame = spark.createDataFrame(list(enumerate(made.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_dedup.vector_groups(frame, "vec_id", "embedding").collect()}
    assert [got[k].n_links for k in range(len(made))] == near.sum(axis=1).tolist()
    assert {got[k].component_id for k in range(150, len(made))} == {150} and min(near[:150].sum(axis=1)) > 0
    distinct = spark.createDataFrame([(k, v, 1) for k, v in enumerate(made[:210].tolist())], "key long, vector array<double>, size long")
    assert vector_dedup.linked_vectors(distinct).count() < near[:210].sum() / 2  # not a row for each pair


@pytest.mark.parametrize("vectors", [10_000, 1_000_000])
@pytest.mark.parametrize("share", [0.0, 0.8, 0.95])
def test_near_vectors_share_a_cap_whatever_dominates(vectors, share):
    draw = np.random.default_rng(5)
    one, other = draw.standard_normal((2, 500, 64))
    one *= np.sqrt(1 - share) / np.linalg.norm(one, axis=1, keepdims=True)
    one[:, 0] += np.sqrt(share) * draw.choice([-1, 1], 500)
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    two = 0.9 * one + np.sqrt(1 - 0.9 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    met = set()
    for seed in range(vector_dedup.CODES):
        code = vector_dedup.ProductCode(64, vectors, seed)
        own, near = (list(zip(*map(np.ndarray.tolist, code.caps(x)))) for x in (one, two))
        assert len(set(own)) == len(own) and min(Counter(k for k, _ in own).values()) >= vector_dedup.LEAST_CAPS
        met |= {k for k, _ in set(own) & set(near)}
    assert len(met) >= 0.99 * len(one)


def test_shards_are_even_and_slots_gapless(docs, none):
    got = sharding.shard_documents(docs, shards=4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows())
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= max(r.size for r in got)
    assert sharding.shard_documents(none).count() == 0


def test_licences_come_from_the_text_or_the_nearest_directory(spark):
    files = [("a/LICENSE", "Some words\nReleased under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING", "All rights reserved."),
             ("a/y.py", "licensed under the apache license, version 2.0"), ("a/z.py", None), ("q/w.py", "the license of the work is free and open"),
             (None, "code")]
    got = {r.path: (r.license, r.license_path) for r in licenses.file_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("proprietary", "a/b/COPYING"), "a/b/COPYING": ("proprietary", "a/b/COPYING"),
                   "a/y.py": ("Apache-2.0", "a/y.py"), "a/z.py": ("MIT", "a/LICENSE"), "q/w.py": (None, None), None: (None, None)}


def test_groups_with_a_very_frequent_fingerprint(spark, tmp_path, monkeypatch):
    """Most documents are one text, some are near it, and the last have nothing in common."""
    monkeypatch.setattr(hot_keys, "MOST_FREQUENT", 20)
    draw = random.Random(6)
    long = [f"word{k}" for k in range(900)]
    texts = [" ".join(long)] * 400 + [" ".join(long[:k] + ["other"] + long[k:]) for k in range(0, 900, 100)]
    texts += [" ".join(draw.choices("abcdefgh", k=30)) for _ in range(60)] + [None, ""]
    spark.createDataFrame([(1000 - k, t) for k, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(spark, str(tmp_path)).collect()}
    prints = {1000 - k: brute_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: own for k, (own, _) in got.items()} == {k: f"{own:016x}" for k, own in prints.items()}
    component, changed = {k: k for k in prints}, True
    while changed:
        smallest = {p: min(component[k] for k, own in prints.items() if (own ^ p).bit_count() <= 4) for p in set(prints.values())}
        new = {k: smallest[p] for k, p in prints.items()}
        component, changed = new, new != component
    assert {k: own for k, (_, own) in got.items()} == component


def test_mostly_empty_texts_are_cut_into_many_pieces(spark, monkeypatch):
    """Numbering is done per piece, so none may have most of the rows."""
    pieces = []
    monkeypatch.setattr(sharding, "_deal", lambda held, *rest, deal=sharding._deal: pieces.append(held["rows"].max()) or deal(held, *rest))
    frame = spark.createDataFrame([(k, None if k % 10 else "text " * 2000 + str(k)) for k in range(4000)], "doc_id long, text string")
    assert sharding.shard_documents(frame, shards=4).count() == 4000 and max(pieces) < 200


def test_near_copies_leave_one_document(docs, none):
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    prints = [brute_fingerprint(r.text) for r in kept.collect()]
    assert all((a ^ b).bit_count() > 4 for k, a in enumerate(prints) for b in prints[:k])
    assert simhash.one_of_each_group(none).count() == 0

