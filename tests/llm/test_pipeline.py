import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from switchboard.llm.queries import table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stages(spark, request):
    """What each stage got and what it returned."""
    root = f"{data_root()}/{request.param}"
    docs, found = table(spark, root, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, root).cache()
        found[name] = docs, after
        docs = after
    return found


def test_stages_return_documents_and_drop_some(stages):
    for name, (before, after) in list(stages.items())[:-1]:
        assert after.schema.names == before.schema.names
        assert 0.5 * before.count() < after.count() <= before.count(), name


def test_texts_change_only_where_passages_are_cut(stages):
    for name, (before, after) in list(stages.items())[:-1]:
        changed = before.alias("a").join(after.alias("b"), "doc_id").where("a.text is distinct from b.text")
        assert (changed.count() > 0) == (name == "repeated passages")
        assert changed.where("length(b.text) >= length(a.text) or b.n_chars != length(b.text)").count() == 0


def test_all_kept_documents_are_packed(stages):
    before, after = stages["packing"]
    assert after.select("doc_id").distinct().count() == before.count()
    room = after.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert room.where("n > 2048 or n != end").count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark, documents):
    base, other, third, last = (" ".join(f"{w}{i * i % 1009}" for i in range(900)) for w in "abcd")
    near = base.replace("a1 ", "changed ", 1)
    rows = [(5, base), (3, near), (3, near), (3, near), (None, base), (None, near + " end"),  # one group, its kept row repeated
            (7, other), (7, other), (7, third),  # one id for two texts
            (None, last), (None, last), (None, "no other text is like this one")]
    kept = corpus_pipeline.without_near_duplicates(spark, documents(rows), "").collect()
    expected = [(3, near), (7, other), (7, third), (None, last), (None, "no other text is like this one")]
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in expected)


def test_columns_of_the_caller_stay_as_they_are(spark):
    docs = table(spark, f"{data_root()}/sf0.001", "documents")
    names = ["score", "kept", "n_words", "accepted", "_m", "_found", "_row", "row", "_spans", "document", "lang_pred"]
    mine = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, mine, f"{data_root()}/sf0.001")
        assert after.schema.names == mine.schema.names, name
        assert after.count() > 0
        assert after.where(" or ".join(f"`{n}` is distinct from concat('{n}', doc_id)" for n in names)).count() == 0, name


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root()}/sf0.001/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
