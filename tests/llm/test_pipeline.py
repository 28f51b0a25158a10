"""Test the corpus pipeline end to end. The email address is synthetic."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.plain import generate_prose, create_documents_df
from tests.support import assert_rows, spy_on_joins, save_tables


def test_pipeline_packs_only_clean_masked_documents(spark, tmp_path):
    benchmark_text = generate_prose(0, 40)
    texts = [
        generate_prose(1, 3000),
        generate_prose(1, 3000) + " again",
        "buy now " * 50,
        f"{generate_prose(2, 100)} {benchmark_text} {generate_prose(3, 100)}",
    ]
    texts += [
        f"{generate_prose(4, 100)} write to someone@example.com today",
        None,
        generate_prose(5, 80),
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )
    benchmark_df = spark.createDataFrame(
        [(0, benchmark_text)], "item_id bigint, text string"
    )
    sf_dir = save_tables(tmp_path, documents=docs, benchmark=benchmark_df)

    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, sf_dir).orderBy("piece").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    masked_text = texts[4].replace("someone@example.com", "[EMAIL]")
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == {0: texts[0], 4: masked_text, 6: texts[6]}
    assert corpus_pipeline.mask_and_recount(
        spark, docs.filter("doc_id = 4"), sf_dir
    ).first().n_chars == len(masked_text)


def test_deduplicates_large_cluster_without_per_tree_signature_lookups(
    spark, monkeypatch, tmp_path
):
    texts = [
        *(f"{generate_prose(1, 1000)} own{i}" for i in range(150)),
        generate_prose(2, 100),
    ]
    lookup_dfs = spy_on_joins(spark, monkeypatch, "signature")
    deduplicated_df = corpus_pipeline.keep_one_of_near_duplicates(
        spark, create_documents_df(spark, texts), str(tmp_path)
    )
    assert_rows(deduplicated_df, [(0, texts[0]), (150, texts[150])])
    assert lookup_dfs and sum(df.count() for df in lookup_dfs) <= len(texts)
