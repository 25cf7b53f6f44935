"""The corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from made_up import prose
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_columns(spark, docs):
    passage = prose(500, 55)
    texts = [prose(i, 150) for i in range(20)]
    texts += [f"{prose(30, 60)} {passage} {prose(31, 60)}", f"{prose(32, 70)} {passage} {prose(33, 50)}"]
    texts += [texts[0], f"{prose(40, 90)} a.b@c.test {prose(41, 20)}", None, "", "short"]
    table = docs(texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, "")
        assert out.columns == table.columns
        table = out.cache()
    kept = {r["doc_id"]: r for r in table.collect()}
    assert set(kept) == {*range(22), 23}
    assert all(kept[i]["text"] == texts[i] for i in range(20))
    assert passage not in kept[20]["text"] + kept[21]["text"] and "[EMAIL]" in kept[23]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, table, "").collect()
    assert {r["doc_id"] for r in packed} == set(kept)


# Names that the operators use for columns of their own, and one that needs quotes.
CLASHING = ["row_key", "host", "words", "spans", "fingerprint", "component_id", "kept", "shard", "passage", "key", "at", "a.b"]


def test_stages_pass_clashing_columns_on(spark, docs):
    passage = prose(500, 55)
    table = docs([f"{prose(1, 60)} {passage}", f"{passage} {prose(2, 90)}", None], [1, None, None])
    table = table.select("*", *[F.lit(name).alias(name) for name in CLASHING])
    nothing = table.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table, nothing = stage(spark, table, "").cache(), stage(spark, nothing, "").cache()
        assert table.columns == nothing.columns and table.columns[-len(CLASHING) :] == CLASHING
    rows = table.collect()
    assert {r["doc_id"] for r in rows} == {1, None} and all(passage not in r["text"] for r in rows)
    assert all(r[name] == name for r in rows for name in CLASHING)
    assert nothing.collect() == [] and corpus_pipeline.STAGES[-1][1](spark, nothing, "").collect() == []
