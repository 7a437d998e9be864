"""Tests for each pipeline stage's output and for queries on empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import lit

import corpus_pipeline
from backthen.llm import queries
from backthen.stores.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_documents,
    replace_random_words,
    junk,
    prose,
    split_words,
    write_tables,
)

COLUMNS = {
    queries.near_duplicate_classes: "doc_id:bigint,class_id:bigint,n_links:bigint",
    queries.token_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,"
    "decoded_sha256:string",
    queries.packed_sequences: "doc_id:bigint,piece:bigint,bin_id:bigint,bin_offset:bigint",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.rule_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.surrogate_texts: "doc_id:bigint,text:string,n_replaced:bigint",
    queries.archive_round_trip: "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    corpus_pipeline.run: "doc_id:bigint,piece:bigint,bin_id:bigint,bin_offset:bigint",
}


def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        for query, result_df in zip(
            COLUMNS, pool.map(lambda query: query(spark, input_dir), COLUMNS)
        ):
            assert result_df.schema.simpleString().startswith(
                f"struct<{COLUMNS[query]}"
            )
            assert result_df.collect() == []


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {n: prose(rng, rng.randrange(8, 400)) for n in range(150)}
    clean_texts |= {0: prose(rng, 3000), 1: prose(rng, 200)}
    # The email address is synthetic.
    clean_texts[2] = f"{prose(rng, 90)} ann@mail.example.com {prose(rng, 90)}"
    junk_texts = {n: junk(rng, rng.randrange(20, 400)) for n in range(200, 260)}
    rows = [
        *clean_texts.items(),
        *junk_texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, prose(rng, 99)),
    ]
    rows += [
        (1, clean_texts[1]),
        (401, clean_texts[1]),
        (402, replace_random_words(rng, clean_texts[1], 1)),
        (403, prose(rng, 9)),
    ]
    labels = [(n, int(n in clean_texts)) for n in clean_texts | junk_texts]
    input_dir = write_tables(tmp_path, documents=as_documents(rows), labels=labels)

    docs_df = input_df = queries.read_table(spark, input_dir, "documents").withColumn(
        "row", lit("mine")
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        outputs.append(docs_df.collect())
    classified_ids, filtered_ids, deduped_ids, _, packed_ids = (
        {row.doc_id for row in rows} for rows in outputs
    )

    expected_ids = {
        n for n, text in clean_texts.items() if len(split_words(text)) >= 10
    } | {None}
    assert (
        classified_ids >= clean_texts.keys() | {403}
        and not classified_ids & junk_texts.keys()
    )
    assert filtered_ids == expected_ids | {401, 402}
    assert deduped_ids == packed_ids == expected_ids and len(outputs[2]) == len(
        outputs[3]
    ) == len(deduped_ids)
    assert [row.doc_id for row in outputs[3] if row.text != dict(rows)[row.doc_id]] == [
        2
    ]
    assert all(
        row.n_chars == len(row.text) and "ann@" not in row.text for row in outputs[3]
    )
    assert sum(row.n_tokens for row in outputs[4]) == sum(
        len(split_words(row.text)) for row in outputs[3]
    )
