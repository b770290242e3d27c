from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from moodtide.llm import jobs
from moodtide.llm.dedup.crowds import all_pairs, build_prefixes
from moodtide.llm.dedup.forest import forest_neighbours
from moodtide.llm.dedup.groups import drop_near_duplicates, near_duplicate_groups
from moodtide.llm.dedup.sketches import Shingler
from tests.llm.corpora import (
    index_by_first_column,
    create_documents_df,
    random_words,
    read_texts_by_id,
)


def get_shingles(text):
    words = tuple(text.encode().lower().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))} if words else set()


def find_similar_pairs(shingles_by_id):
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingles_by_id):
        for shingle in shingles_by_id[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return {
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n >= 75 * (len(shingles_by_id[a]) + len(shingles_by_id[b]) - n)
    }


def brute_force_dedup(texts):
    shingles_by_id = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in find_similar_pairs(shingles_by_id):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles_by_id[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def replace_random_words(words, rng, n_edits):
    positions = rng.sample(range(len(words)), n_edits)
    return [
        random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def test_near_duplicates_job_matches_brute_force(spark, any_corpus):
    expected = brute_force_dedup(read_texts_by_id(any_corpus))
    assert index_by_first_column(jobs.near_duplicates(spark, any_corpus)) == expected


def test_finds_all_duplicates_in_dense_clusters_chains_and_at_threshold(spark):
    rng = Random(0)
    original, boilerplate, chain_words, short = (
        random_words(rng, n) for n in (120, 64, 400, 8)
    )
    word_lists = [
        *(replace_random_words(original, rng, rng.randint(1, 4)) for _ in range(250)),
        *(boilerplate + random_words(rng, rng.randint(6, 25)) for _ in range(250)),
        *(chain_words[start : start + 80] for start in range(0, 300, 10)),
        *(short, short[:7], short[:4], short[:3]),
    ]
    rng.shuffle(word_lists)
    texts = dict(enumerate(map(" ".join, word_lists)))
    groups_df = near_duplicate_groups(create_documents_df(spark, texts.items())).drop(
        "n_rows"
    )
    assert index_by_first_column(groups_df) == brute_force_dedup(texts)


def test_dense_cluster_yields_bounded_candidates_per_document(spark):
    rng = Random(1)
    original = random_words(rng, 300)
    rows = [
        (doc_id, " ".join(replace_random_words(original, rng, 1)))
        for doc_id in range(1500)
    ]
    sketches_df = create_documents_df(spark, rows).select(
        "doc_id", Shingler(5, 32).sketch("text").alias("s")
    )
    neighbours = forest_neighbours(
        sketches_df.selectExpr("doc_id AS id", "s.*"), 75
    ).collect()
    assert len(neighbours) == len(rows)
    assert all(row.is_crowded and 1 <= len(row.partners) <= 3 for row in neighbours)


def test_prefix_filter_keeps_all_similar_pairs_except_within_a_component(spark):
    rng = Random(2)
    shingles_by_id = {
        doc_id: rng.sample(range(14), rng.randint(1, 12)) for doc_id in range(150)
    }
    roots_df = spark.createDataFrame(
        [(node, 0) for node in range(1, 50)], "node long, root long"
    )
    shingles_df = spark.createDataFrame(
        list(shingles_by_id.items()), "id long, shingles array<long>"
    )
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in all_pairs(build_prefixes(shingles_df, 75), roots_df).collect()
    }
    assert candidate_pairs >= {
        (a, b) for a, b in find_similar_pairs(shingles_by_id) if b >= 50
    }
    assert all(b >= 50 for _, b in candidate_pairs)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "A b"),
        (3, "A b"),
        (7, "a\tB"),
        (8, "ä b"),
        (9, "Ä b"),
        (None, "a b"),
        (1, ""),
        (2, ""),
    ]
    documents_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(documents_df, near_duplicate_groups(documents_df))
    assert deduped_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [3, 8, 9, None, 1, 2]
    )


def test_merges_dense_clusters_that_differ_by_a_common_footer(spark):
    rng = Random(1)
    footer = " ".join(random_words(rng, 25))
    bodies = [" ".join(random_words(rng, 100)) for _ in range(12)]
    texts = [f"{n} {body} {footer * (n % 2)}" for body in bodies for n in range(30)]
    # With so few trees, some cluster pairs share no region and only the exact prefix filter links them.
    groups_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), n_trees=3
    )
    component_by_id = dict(groups_df.select("doc_id", "component_id").collect())
    assert component_by_id == {
        doc_id: doc_id // 30 * 30 for doc_id in range(len(texts))
    }
