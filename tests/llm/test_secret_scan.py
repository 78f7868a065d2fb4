"""Test secret candidate extraction and random forest classification.

All credentials in this file are fake test data.
"""

import random
import string

import pytest
from pyspark.sql.functions import avg, col, expr, lit

from quotemill.llm import secret_scan
from quotemill.llm.forest import train_forest
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

DICTIONARY = ["account", "count", "default", "manager", "service", "user"]


def noise(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def snippet(n):
    """Return a document with one candidate, which is a secret only if ``n`` is divisible by 4."""
    identifier = "_".join(random.Random(n).choices(DICTIONARY, k=4))
    line, path = [
        (f'token = "{noise(n)}"', "app/client.py"),
        (f'token = "{noise(n)}"', "tests/test_client.py"),
        (f'token = "{identifier}"', "app/client.py"),
        (f"commit {noise(n)}", "app/client.py"),
    ][n % 4]
    return n, f"{generate_text(n, 5)} {line} {generate_text(n, 5)}", None, path


@pytest.fixture(scope="module")
def scanner(spark):
    docs_df = make_dataframe(spark, "documents", map(snippet, range(400)))
    candidates_df = secret_scan.find_candidates(docs_df, col("source"))
    train_df = candidates_df.withColumn(
        "is_secret", expr("if(doc_id = 1, NULL, doc_id % 4 = 0)")
    )
    return secret_scan.train_scanner(train_df, DICTIONARY)


def test_finds_each_candidate_format_at_correct_offset(spark):
    values = [
        f"{noise(1, 64)}\n{noise(2, 20)}==",
        "hunter2",
        "s3cr3t!pass",
        noise(3),
        noise(3),
    ]
    text = (
        "😀 -----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY----- é "
        "db://me:{}@host password: '{}' {} and {}. See https://example.org/a, n = 12"
    ).format(*values)
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", [(1, text), (2, None), (3, "")])
    )
    candidates = secret_scan.find_candidates(docs_df).orderBy("start").collect()
    assert [row.candidate for row in candidates] == values
    assert len({row.start for row in candidates}) == 5
    for row in candidates:
        assert text[: row.start].endswith(row.before)
        assert text[row.start :].startswith(row.candidate + row.after)


def test_features_match_hand_computed_values(spark):
    row = ("UserAccount99-zzzzz7", "deploy/x", "the commit api key = ", None)
    schema = "candidate string, path string, before string, after string"
    candidate_df = spark.createDataFrame([row], schema)
    features = (
        secret_scan.with_features(candidate_df, DICTIONARY).first().features.asDict()
    )
    assert {name: value for name, value in features.items() if value} == {
        "length": 17,
        "transitions": 7,
        "repeats": 6,
        "digits": 3,
        "coverage": 11,
        "settings_path": 1,
        "secret_word": 1,
    }


def test_filters_unseen_false_positives_by_path_dictionary_and_context(spark, scanner):
    docs_df = make_dataframe(spark, "documents", map(snippet, range(1000, 1200)))
    findings_df = scanner.scan(docs_df, col("source")).select("doc_id", "secret_sha256")
    assert to_multiset(findings_df) == to_multiset(
        (n, brute_force.sha256(noise(n))) for n in range(1000, 1200, 4)
    )


def test_scans_edge_case_rows_and_long_candidates_without_truncation(spark, scanner):
    line = f'token = "{noise(1)}"'
    long_text = generate_text(2, 100_000)
    leaks = [
        (None, line),
        (20, line),
        (20, line),
        (21, f"{long_text} commit {noise(2, 50_000)} {line}"),
    ]
    findings_df = scanner.scan(
        make_dataframe(spark, "documents", make_edge_case_documents() + leaks)
    )
    assert to_multiset(findings_df.select("doc_id", "start", "length")) == to_multiset(
        (doc_id, len(text) - 33, 32) for doc_id, text in leaks
    )


def test_reports_all_candidates_without_training_labels(spark):
    empty_df = make_dataframe(spark, "documents", [])
    train_df = secret_scan.find_candidates(empty_df).withColumn("is_secret", lit(True))
    untrained = secret_scan.train_scanner(
        train_df, secret_scan.build_dictionary(empty_df)
    )
    assert untrained.scan(empty_df).collect() == []
    findings_df = untrained.scan(
        make_dataframe(spark, "documents", map(snippet, range(4)))
    )
    assert to_multiset(findings_df.select("probability")) == {(1.0,): 4}


def test_dictionary_ranks_words_by_document_frequency(spark):
    docs = [
        (1, "zebra zebra zebra The cat is x1yz"),
        (2, "the cat"),
        (3, "the ant"),
        (4, None),
    ]
    assert secret_scan.build_dictionary(
        make_dataframe(spark, "documents", docs), 3
    ) == ["the", "cat", "ant"]


def test_forest_learns_feature_interaction_despite_label_noise(spark):
    df = spark.range(3000).selectExpr(
        "id AS example",
        "transform(sequence(0, 4), n -> int(pmod(xxhash64(id, n), 8))) AS features",
    )
    true_label = expr("(features[0] > 3) != (features[1] > 1)")
    noisy_df = df.withColumn("label", true_label != (col("example") % 20 == 0))
    forest = train_forest(noisy_df.filter("example < 2500"), trees=16)
    is_correct = (forest.probability(col("features")) > 0.5) == true_label
    assert (
        df.filter("example >= 2500").agg(avg(is_correct.cast("int"))).first()[0] > 0.97
    )
    assert len({(root.feature, root.share) for root in forest.nodes[:16]}) > 8
