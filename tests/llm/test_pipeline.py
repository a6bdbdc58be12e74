import corpus_pipeline
from lodgestar.llm.tables import read_table


def test_every_stage_takes_effect_and_keeps_the_columns(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").cache()
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sf0001).cache()
        assert result.columns == docs.columns and result.dtypes == docs.dtypes, name
        counts.append(result.count())
        docs = result
    assert counts[1] < counts[0] and counts[2] == counts[1] and counts[3] < counts[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_odd_tables_run_through(spark):
    from tests.conftest import data_dir
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    assert packed.count() > 0
