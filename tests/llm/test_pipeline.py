from collections import Counter

import corpus_pipeline
from tests.llm.rows import odd_documents


def test_stages_on_odd_rows(spark, tmp_path):
    docs = odd_documents(spark, extra=False)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(3, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    table, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = corpus_pipeline.staged(stage(spark, table, str(tmp_path)), "stage")
        assert table.columns == docs.columns
        kept[name] = Counter(r["doc_id"] for r in table.select("doc_id").collect())
    assert kept["toxicity"] == Counter(r["doc_id"] for r in docs.collect())
    assert kept["exact dedup"] == Counter(set(range(15)) - {1, 4, 5})
    assert 9 not in kept["near dedup"] and kept["near dedup"][8] == 1
    assert max(kept["mixing"].values()) <= 2
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= sum(kept["mixing"].values())
