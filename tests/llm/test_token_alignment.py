"""Token alignment against a token-by-token version on made-up texts."""

import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinlake.llm import token_alignment as alignment
from clinlake.llm.chunk_ids import read_tokenizer
from clinlake.llm.sentencepiece_codec import read_model
from tests.llm.test_token_windows import made_texts


def tokens(text):
    """Both sides' ids with their byte ranges; none if a side doesn't give back a space and the text."""
    library = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    names = alignment.byte_level_tokens(read_tokenizer("byte_bpe_50k.json"))
    model = sentencepiece.SentencePieceProcessor(model_proto=read_model())

    def own(text):
        sides = [[(i, names[i]) for i in library.encode(" " + text, add_special_tokens=False).ids],
                 [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
                  for i, p in ((i, model.id_to_piece(i)) for i in model.encode(text))]]
        if not text or any(b"".join(b for _, b in side) != f" {text}".encode() for side in sides):
            return [], []
        ranges = []
        for side in sides:
            end, out = 0, []
            for i, value in side:
                out.append((i, end, end + len(value)))
                end += len(value)
            ranges.append(out)
        return ranges
    return own(text) if text else ([], [])


def brute_force(texts):
    sides, held = [tokens(text) for text in texts], Counter()
    links = [[(a, b) for a, s, e in own for b, t, f in other if s < f and t < e] for own, other in sides]
    for own in links:
        held.update(set(own))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    for (own, other), linked in zip(sides, links):
        groups, left, right = [], [], []
        shared = {e for _, _, e in own} & {e for _, _, e in other}
        for end in sorted(shared):
            left, right = ([str(i) for i, s, e in side if e <= end and s >= (max([x for x in shared if x < end], default=0))]
                           for side in (own, other))
            groups.append(",".join(left) + "|" + ",".join(right))
        text = ";".join(groups)
        yield (len(own), len(other), len(groups), len(linked), sum(held[p] == highest[p[0]] for p in linked),
               sum(held[p] for p in linked), hashlib.sha256(text.encode()).hexdigest() if own else "")


@pytest.mark.parametrize("common", [500_000, 300, 0])
def test_alignment_and_corpus_counts(spark, tmp_path, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    texts = [t for t in made_texts(60) if len(t) < 1000] + [None, "The cat sat on the mat. The cat naps.", "The cat sat on the mat."] * 2
    spark.createDataFrame([*enumerate(texts), (None, "The cat"), (0, "The cat")], "doc_id long, text string").withColumn(
        "row", F.lit("clash")).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter(map(tuple, alignment.document_alignment(spark, str(tmp_path)).collect()))
    ids = [*range(len(texts)), None, 0]
    assert got == Counter((i, *row) for i, row in zip(ids, brute_force([*texts, "The cat", "The cat"]), strict=True))


def test_portions_cover_every_text_once():
    for sizes in ([], [0], [5_000_000], [1_500_000] * 5, [0, 3_000_000, 1, 1, 900_000, 1_200_000, 0]):
        parts = list(alignment._portions(pa.array(["x" * n for n in sizes], pa.string())))
        assert [k for part in parts for k in range(part.start, part.stop)] == list(range(len(sizes)))
        assert all(sum(sizes[part][1:]) <= alignment.BATCH_BYTES for part in parts)


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignment(spark, str(tmp_path)).count() == 0
