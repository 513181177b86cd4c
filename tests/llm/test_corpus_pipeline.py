"""The corpus pipeline over texts made up for this test: odd rows, other scripts and an empty table."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {
    "en": "stone river and the walked over quietly home again morning light under old bridge".split(),
    "ru": "река камень домой тихо старый мост утром снова вода небо дорога лес".split(),
    "ja": "日本の言葉 山と川の間 静かな道で 朝の光が 古い橋の下 家に帰る 空を見る".split(),
    "": "1234 57.12 99801 3.5 777 1000 42 86 9.81".split(),
}


def made_documents():
    draw = random.Random(1)
    texts = [(lang, "\n".join(" ".join(draw.choices(words, k=12)) + str(draw.random()) for _ in range(12)))
             for lang, words in ALPHABETS.items() for _ in range(12)]
    rows = [(k, text, lang, "ab"[k % 2], len(text)) for k, (lang, text) in enumerate(texts)]
    return [*rows, (100, rows[0][1], "en", "a", 0), (None, rows[1][1], None, None, None), (101, None, None, None, None),
            (102, "", "en", "b", 0), rows[2]]


def test_texts_of_any_script_go_through_all_stages(spark, tmp_path):
    spark.createDataFrame(made_documents(), SCHEMA).write.parquet(f"{tmp_path}/some/documents.parquet")
    got = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert got.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = got.collect()
    assert {r.lang for r in rows} == set(ALPHABETS)
    assert not {100, 101, 102} & {r.doc_id for r in rows}  # a copy, and texts without words
    assert all(r.decoded.split() == r.text.split() for r in rows)


def test_an_empty_table_goes_through_all_stages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
