"""Every corpus command, each feeding the next. The address and the password are made up for the test."""

from tests.llm.plain import generate_prose
from tests.support import assert_rows, save_tables
from tidemill.llm.commands import COMMANDS, main


def test_chained_commands_convert_crawl_to_sequences(spark, tmp_path):
    benchmark_text = generate_prose(0, 30)
    clean_text = generate_prose(1, 60)
    texts = [
        f"{clean_text} someone@example.com password=abcd1234",
        generate_prose(2, 60),
        generate_prose(2, 60),
        "short",
        f"{generate_prose(3, 40)} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, "aa", "http://example.org/") for doc_id, text in enumerate(texts)
    ]
    rows += [
        (8, generate_prose(8, 60), "aa", "http://example.org/login"),
        (9, generate_prose(9, 60), "aa", "http://example.net/"),
    ]
    tables = {
        "documents": (rows, "doc_id bigint, text string, lang string, url string"),
        "labels": ([(1, 1, 0), (3, 0, 1)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(0, benchmark_text)], "item_id bigint, text string"),
        "sites": (
            [("example.net", None, "block")],
            "host string, path string, verdict string",
        ),
    }
    save_tables(
        tmp_path,
        **{name: spark.createDataFrame(*table) for name, table in tables.items()},
    )
    current_path, labels_path, benchmark_path, sites_path = (
        f"{tmp_path}/{name}.parquet" for name in tables
    )
    extra_args = {
        "filter-urls": ["--sites", sites_path],
        "identify-languages": [current_path],
        "score-quality": [labels_path],
        "score-toxicity": [labels_path],
        "decontaminate": [benchmark_path],
    }
    for name in (command.__name__.replace("_", "-") for command in COMMANDS):
        main([name, current_path, *extra_args.get(name, []), f"{tmp_path}/{name}"])
        current_path = f"{tmp_path}/{name}"
    masked_df = spark.read.parquet(f"{tmp_path}/mask-secrets").select(
        "doc_id", "text", "lang_pred"
    )
    assert_rows(
        masked_df, [(0, f"{clean_text} [EMAIL] [ASSIGN]", "aa"), (1, texts[1], "aa")]
    )
    assert_rows(
        spark.read.parquet(current_path).selectExpr("sort_array(doc_ids)"), [([0, 1],)]
    )
