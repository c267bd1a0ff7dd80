"""One row of each group of equal texts stays, whatever the table comes from."""

from beatline.llm import exact


def test_made_and_stored_tables_keep_the_same_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", 5), (2, "a", 6), (3, None, 7), (4, "", 8), (5, "b", 9)],
                                 "doc_id long, text string, file long").withColumnRenamed("file", "_file")
    docs = docs.selectExpr("*", "_file as row", "_file as file")
    docs.write.parquet(f"{tmp_path}/docs")
    for table in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        kept = exact.keep_one_per_text(table)
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, r.text, r.row) for r in kept.collect()) == [(2, "a", 6), (4, "", 8), (5, "b", 9)]
    assert exact.keep_one_per_text(docs.where("false")).count() == 0
