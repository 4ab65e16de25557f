"""All stages on a small corpus made up for the test."""

import random

import corpus_pipeline
from test_corpus_contracts import near_copies, prose, table


def test_a_small_corpus_passes_all_stages(spark, tmp_path):
    item, passage = prose(900, 3), prose(901, 8)
    texts = [prose(at, 20) for at in range(30)]
    texts += [texts[0], *near_copies(texts[1], 2, 3, 5)]  # 30 to 32 repeat earlier documents, two with changes
    texts += [f"{prose(40, 20)} {item} {prose(41, 20)}", "too short", "", None]  # 33 to 36 go
    texts += [f"{prose(50, 20)}\n{passage}\n{prose(51, 20)}", f"{prose(52, 20)}\n{passage}\n{prose(53, 20)}"]
    short = random.Random(1).choices([a + b for a in "bcdfghkl" for b in "aeiouxyz"], k=390)
    other = [f"x{at}" if at % 39 == 20 else word for at, word in enumerate(short)]
    texts += [" ".join(short), " ".join(other)]  # 40 is alike, but shares no long passage with 39
    docs = table(spark, texts, sources=("a",))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    found = {row["doc_id"]: row["text"] for row in mix.collect()}
    words = sum(len(text.split()) for text in found.values())
    assert all(len(found.pop(at)) < len(texts[at]) / 2 for at in (31, 32))  # what is around the changes stays
    assert found == {at: texts[at] for at in [*range(30), 37, 39]} | {38: f"{prose(52, 20)}\n{prose(53, 20)}"}
    taken = sum(len(row["text"].split()) for row in mix.collect())
    assert abs(taken - 1.5 * words) < 0.05 * words
