"""Sample corpus tests: exact reports against reference SQL, model-based ones on held-out rows."""

import hashlib
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from aerotally.definitions import load_definition
from aerotally.llm import queries
from aerotally.llm.sampling import in_fold
from aerotally.llm.tables import DOCUMENTS, LABELS, read_table
from tests.llm.support import create_documents_df
from tests.support.comparing import sort_rows, collect_sorted_rows


@pytest.fixture
def ask(spark, sample):
    """Yield a function that runs SQL on the sample, with a report's output as ``result``."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )

        def run_sql(query: str, report=None) -> list[tuple]:
            if report:
                connection.register("result", report(spark, sample).toArrow())
            return sort_rows(connection.sql(query).fetchall())

        yield run_sql


@pytest.mark.parametrize(
    "report", [queries.repeated_substrings, queries.benchmark_overlap]
)
def test_exact_report_matches_reference_sql(ask, report):
    assert ask("FROM result", report) == ask(load_definition(report.__name__))


def test_null_text_is_treated_as_empty(spark, output):
    create_documents_df(spark, [(1, None)]).write.parquet(f"{output}/documents.parquet")
    empty_hash = hashlib.sha256().hexdigest()
    assert collect_sorted_rows(queries.repeated_substrings(spark, output)) == [
        (1, 0, 0, empty_hash)
    ]
    assert collect_sorted_rows(queries.repeated_lines(spark, output)) == [
        (1, 0, 0, [], None)
    ]
    assert collect_sorted_rows(queries.token_digests(spark, output)) == [
        (1, 0, empty_hash, empty_hash)
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, output)) == [
        (1, "0" * 16, 1)
    ]
    assert collect_sorted_rows(queries.shard_layout(spark, output))[0][:4] == (
        1,
        8,
        0,
        "key",
    )


def test_removes_later_duplicates_of_one_or_two_lines(spark, output):
    # The texts and footer are synthetic test data.
    footer = "All rights reserved."
    line_pair = "Read on\nGo back"
    rows = [
        (1, f"{line_pair}\nfirst\n{footer}"),
        (2, f"second\n{footer}"),
        (3, footer),
        (4, line_pair),
    ]
    create_documents_df(spark, rows).write.parquet(f"{output}/documents.parquet")
    result_df = queries.repeated_lines(spark, output).select("doc_id", "text")
    assert collect_sorted_rows(result_df) == [rows[0], (2, "second"), (3, ""), (4, "")]


def test_held_out_quality_recall_meets_per_class_thresholds(ask):
    recall_sql = """SELECT avg((predicted = quality)::INT) FROM result JOIN labels USING (doc_id)
        WHERE held_out GROUP BY quality"""
    (min_recall,), (max_recall,) = ask(recall_sql, queries.quality_scores)
    assert min_recall >= 0.8 and max_recall >= 0.95


def test_held_out_language_accuracy_meets_threshold(ask):
    accuracy_sql = """SELECT avg((lang_pred = lang)::INT) > 0.98
        FROM result JOIN documents USING (doc_id) WHERE held_out"""
    assert ask(accuracy_sql, queries.document_languages) == [(True,)]


def test_quality_verdicts_match_labels_when_base_rules_pass(ask):
    agreement_sql = """SELECT avg((kept = (quality = 1))::INT) > 0.98
        FROM result JOIN labels USING (doc_id) WHERE NOT base_failed"""
    assert ask(agreement_sql, queries.quality_verdicts) == [(True,)]


def test_blocks_only_unwanted_hosts_when_no_rule_matches(ask):
    verdicts_sql = """SELECT DISTINCT regexp_matches(host, 'casino|bets|pills|adult|spam|ads'), verdict
        FROM result WHERE rule IS NULL"""
    assert ask(verdicts_sql, queries.url_verdicts) == [
        (False, "allow"),
        (True, "block"),
    ]
    assert ask("SELECT page_id FROM result") == ask("SELECT page_id FROM pages")


def test_tokens_decode_to_original_text(ask):
    decoded_hashes = ask(
        "SELECT doc_id, decoded_sha256 FROM result", queries.token_digests
    )
    assert decoded_hashes == ask("SELECT doc_id, sha256(text) FROM documents")


def test_shard_layout_reports_size_and_checksum_for_every_document(ask):
    layout = ask("SELECT doc_id, size, text_crc32 FROM result", queries.shard_layout)
    texts = ask("SELECT doc_id, encode(text) FROM documents")
    assert layout == [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    ]
    assert ask(
        "SELECT DISTINCT grown_shard FROM result WHERE grown_shard <> shard"
    ) == [(24,)]


def test_held_out_labels_do_not_leak_into_training(spark, small_sample, output):
    lang = F.when(in_fold(*queries.LANGUAGE_FOLD), "wrong").otherwise(F.col("lang"))
    quality = F.when(in_fold(*queries.QUALITY_FOLD), 0).otherwise(F.col("quality"))
    for table, column, expr in (DOCUMENTS, "lang", lang), (LABELS, "quality", quality):
        relabeled_df = read_table(spark, small_sample, table).withColumn(column, expr)
        relabeled_df.write.parquet(f"{output}/{table.name}.parquet")
    for report in queries.document_languages, queries.quality_scores:
        assert collect_sorted_rows(report(spark, output)) == collect_sorted_rows(
            report(spark, small_sample)
        )
