"""The corpus pipeline from end to end on a small table with odd rows."""

import random

import corpus_pipeline
from rivulet.llm.packing import END_ID


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    words = "the weather in north was colder than they had thought and which of them would leave first".split()
    texts = [" ".join(rng.choice(words) + rng.choice(["", "s", "ed"]) for _ in range(80)) for _ in range(60)]
    rows = [(i, t, "en", f"site{i % 2}", len(t)) for i, t in enumerate(texts)]
    # A made-up secret, a copy, a repeated row, a text in no language and nulls.
    rows += [(100, texts[0], "en", "site1", 1), rows[1], (101, "123 456", "en", "site0", 7),
             (102, None, None, None, None), (103, texts[2] + " token=abcdefgh12345678", "en", "site0", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept, by_stage = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        by_stage[name] = kept.collect()
    assert {r.doc_id for r in by_stage["language"]} == {*range(60), 100, 103}
    assert sorted(r.doc_id for r in by_stage["near-duplicates"]) in ([*range(60)], [*range(60), 103])
    assert not any("abcdefgh12345678" in r.text for r in by_stage["secrets"])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(pieces) >= 50
    assert all(len(p.ids) == p.length and p.ids[-1] == END_ID for p in pieces)
