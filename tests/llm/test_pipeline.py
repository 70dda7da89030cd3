"""The corpus pipeline over a whole small table."""

import corpus_pipeline


def test_pipeline_packs_one_copy_of_each_text(spark, small):
    packed = corpus_pipeline.run(spark, small).select("doc_id", "sequence_id", "offset", "length").collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    kept = {r.doc_id for r in packed}
    assert kept and kept <= set(texts) and len({texts[i] for i in kept}) == len(kept)
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096
