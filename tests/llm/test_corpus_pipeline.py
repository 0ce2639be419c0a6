"""The stages of the corpus pipeline on tables whose ids are missing or repeated; all texts are made up for the test."""

import random

import corpus_pipeline

CHANCE = random.Random(5)


def prose(n):
    return " ".join(f"{CHANCE.choice(('river', 'paper', 'garden', 'silver'))}{CHANCE.randrange(999)}" for _ in range(n))


def stored(spark, folder, table, rows, schema):
    """A table of the folder, read again from several files."""
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return spark.read.parquet(f"{folder}/{table}.parquet")


def in_order(rows):
    return sorted((tuple(row) for row in rows), key=str)


def test_one_of_repeated_rows_is_kept_whatever_their_ids(spark, scratch):
    text, other, third = prose(40), prose(40), prose(40)
    rows = [(3, text), (3, text), (None, text), (2, text + " end"), (2, other), (None, third), (None, third)]
    docs = stored(spark, scratch, "documents", rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch).collect()
    assert in_order(kept) == in_order([(2, text + " end"), (2, other), (None, third)])


def test_benchmark_text_is_dropped_by_row(spark, scratch):
    item, clean = prose(20), prose(40)
    stored(spark, scratch, "benchmark", [(1, item)], "item_id long, text string")
    rows = [(5, f"{clean} {item}"), (5, clean), (None, item), (None, clean)]
    docs = stored(spark, scratch, "documents", rows, "doc_id long, text string")
    assert in_order(corpus_pipeline.drop_benchmark_text(spark, docs, scratch).collect()) == in_order([(5, clean), (None, clean)])


def test_bad_text_is_dropped_by_row(spark, scratch):
    good = [(i, prose(40 + i % 50)) for i in range(150)]
    bad = [(i, " ".join(["BUY NOW!!"] * (5 + i % 40))) for i in range(150, 300)]
    stored(spark, scratch, "labels", [(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    odd = [(900, good[0][1]), (900, bad[0][1]), (None, good[1][1]), (None, bad[1][1])]
    docs = stored(spark, scratch, "documents", good + bad + odd, "doc_id long, text string")
    kept = corpus_pipeline.keep_good_text(spark, docs, scratch).filter("doc_id is null or doc_id = 900").collect()
    assert in_order(kept) == in_order([odd[0], odd[2]])


def test_secrets_are_masked_in_every_row(spark, scratch):
    # The secret is made up for the test.
    rows = [(1, "say token=abcd1234efgh now", 26, "x"), (1, None, None, "x"), (None, "é", 1, None)]
    docs = stored(spark, scratch, "documents", rows, "doc_id long, text string, n_chars long, spans string")
    masked = corpus_pipeline.mask_secrets(spark, docs, scratch)
    assert masked.columns == docs.columns
    assert in_order(masked.collect()) == in_order([(1, "say [secret] now", 16, "x"), *rows[1:]])


def test_all_stages_in_a_row(spark, scratch):
    item = prose(20)
    good = [(i, prose(40 + i % 50)) for i in range(150)]
    bad = [(i, " ".join(["BUY NOW!!"] * (5 + i % 40))) for i in range(150, 300)]
    more = [(400, good[3][1]), (401, f"{prose(30)} {item}"), (402, good[5][1] + " token=abcd1234efgh")]
    stored(spark, scratch, "labels", [(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    stored(spark, scratch, "benchmark", [(1, item)], "item_id long, text string")
    stored(spark, scratch, "documents", good + bad + more, "doc_id long, text string")
    found = corpus_pipeline.run(spark, scratch)
    assert sorted(row["doc_id"] for row in found.select("doc_id").collect()) == list(range(150))


def test_no_documents_pass_through_all_stages(spark, scratch):
    stored(spark, scratch, "labels", [], "doc_id long, quality int")
    stored(spark, scratch, "benchmark", [], "item_id long, text string")
    stored(spark, scratch, "documents", [], "doc_id long, text string")
    assert corpus_pipeline.run(spark, scratch).count() == 0
