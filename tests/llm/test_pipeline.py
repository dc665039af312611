from __future__ import annotations

import corpus_pipeline
from made_up import line


def test_whole_pipeline(spark, scratch):
    """Made-up documents: good ones, junk, a copy, a near copy, a repeated line, odd texts and a column that stages use, too."""
    good = {k: "\n".join(f"{line(100 * k + n, 25).capitalize()}." for n in range(4)) for k in range(1, 41)}
    junk = {k: "\n".join("$$$ ### %%% @@@ 000 " * 3 for _ in range(4)) + f" {k}" for k in range(41, 61)}
    odd = {61: good[1], 62: good[2] + " more", 63: None, 64: "", 65: line(6500, 30) + ".\n" + good[3].split("\n")[0]}
    rows = [(k, text, "en", "src0", 1.5) for k, text in (good | junk | odd).items()]
    schema = "doc_id long, text string, lang string, source string, score double"
    docs = spark.createDataFrame(rows, schema)
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(k, int(k in good)) for k in good | junk], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")

    left = docs
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch).checkpoint()
        assert left.schema == docs.schema
        seen.append({r.doc_id: r.text for r in left.collect()})
    kept, lines, near, mixed = seen
    assert set(good) <= set(kept) and not set(junk) & set(kept)
    assert set(lines) == set(kept)
    assert lines[61] == "" and lines[65] == odd[65].split("\n")[0]
    assert len(near) < len(lines) and set(good) <= set(near)
    assert set(mixed) <= set(near)
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.collect()} == set(mixed)

    docs.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    labels.write.parquet(f"{scratch}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
