"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random

import pytest

from quotemill.llm import simhash
from tests.llm import brute_force
from tests.llm.samples import to_multiset, make_dataframe, generate_text, read_rows


def test_groups_match_brute_force_and_keep_one_row_each(spark, corpus):
    rows = simhash.run_near_duplicates(spark, corpus).collect()
    docs = read_rows(corpus, "documents", "doc_id", "text")
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        brute_force.find_near_duplicates(docs)
    )
    components = brute_force.find_connected_components(
        {int(row.fingerprint, 16) for row in rows}, 2
    )
    canonical_rows = [row for row in rows if row.kept]
    assert sorted(
        components[int(row.fingerprint, 16)] for row in canonical_rows
    ) == sorted(set(components.values()))
    assert all(row.doc_id == row.component_id for row in canonical_rows)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edges_respect_max_distance_and_components_match_brute_force(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(150):
        flipped_bits = rng.sample(
            [0, 1, 2, 17, 31, 32, 40, 41, 50, 61, 62, 63], rng.randint(1, 5)
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(2**bit for bit in flipped_bits)
        )
    signed_rows = [(fp - 2**64 * (fp >> 63),) for fp in fingerprints]
    edges_df = simhash.link_similar_fingerprints(
        spark.createDataFrame(signed_rows, "fingerprint long"), max_distance
    )
    components = {fp: fp for fp in fingerprints}
    for left, right in ((a % 2**64, b % 2**64) for a, b in edges_df.collect()):
        assert 0 < (left ^ right).bit_count() <= max_distance
        low, high = sorted([components[left], components[right]])
        components = {
            fp: low if label == high else label for fp, label in components.items()
        }
    assert components == brute_force.find_connected_components(
        fingerprints, max_distance
    )


def test_keeps_one_document_per_group_with_many_exact_and_near_duplicates(
    spark, tiny_tasks
):
    base_text = generate_text(1, 3000)
    docs = [
        (n, base_text if n % 2 else f"{base_text} {generate_text(n, 6)}")
        for n in range(200)
    ]
    docs += [(1000 + n, generate_text(n)) for n in range(20)]
    canonical_ids = {
        (component_id,) for _, _, component_id in brute_force.find_near_duplicates(docs)
    }
    deduped_df = simhash.drop_near_duplicates(make_dataframe(spark, "documents", docs))
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(canonical_ids)
    assert len(canonical_ids) < 60
