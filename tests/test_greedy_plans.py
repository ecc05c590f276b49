"""Test the greedy plans and search overlap against pure-Python reference implementations."""

import random
from itertools import combinations

import pytest

from tests.builders import build_jobs_and_skills_dfs, build_postings_df
from vacancylens.analytics.bundles import skill_learning_path
from vacancylens.analytics.searches import search_cover_plan, search_overlap


def build_search_postings_df(spark, ids_by_search):
    return build_postings_df(
        spark,
        [
            {
                "country": country,
                "search_query": query,
                "file_name": f"{country}_{query}_p{n // 10}.json",
                "id": posting_id,
            }
            for (country, query), ids in ids_by_search.items()
            for n, posting_id in enumerate(sorted(ids))
        ],
    )


def reference_cover_plan(ids_by_search, steps):
    covered_ids, plan = set(), []
    for step in range(1, steps + 1):
        best_search = min(
            ids_by_search,
            key=lambda search: (-len(ids_by_search[search] - covered_ids), search),
        )
        if new_ids := ids_by_search[best_search] - covered_ids:
            covered_ids |= new_ids
            plan.append(
                (
                    step,
                    *best_search,
                    (len(ids_by_search[best_search]) + 9) // 10,
                    len(new_ids),
                    len(covered_ids),
                )
            )
    return plan


def random_searches(n_searches, n_ids, seed):
    rng = random.Random(seed)
    return {
        (rng.choice(["gb", "it"]), f"q{n}"): set(
            map(str, rng.sample(range(n_ids), rng.randint(1, 15)))
        )
        for n in range(n_searches)
    }


COVER_CASES = {
    "many ties": random_searches(150, 300, seed=5),
    "ids run out": random_searches(20, 16, seed=6),
    "the largest searches are all alike": {
        **{("gb", f"copy {n}"): set(map(str, range(30))) for n in range(70)},
        **{("it", f"niche {n}"): {f"{n}a", f"{n}b", "0"} for n in range(5)},
    },
}


@pytest.mark.parametrize("found", COVER_CASES.values(), ids=COVER_CASES)
def test_search_cover_plan(spark, found):
    assert search_cover_plan(
        build_search_postings_df(spark, found)
    ).collect() == reference_cover_plan(found, steps=12)


@pytest.mark.parametrize("min_shared", [1, 5])
def test_search_overlap_counts_skewed_ids_exactly(spark, many_partitions, min_shared):
    rng = random.Random(7)
    ids_by_search = {
        ("gb", query): ids | {f"promoted {n}" for n in range(6) if rng.random() < 0.9}
        for (_, query), ids in random_searches(320, 400, seed=8).items()
    } | random_searches(12, 25, seed=9)
    expected = [
        (
            *a,
            b[1],
            len(ids_by_search[a]),
            len(ids_by_search[b]),
            len(shared),
            len(shared) / len(ids_by_search[a] | ids_by_search[b]),
        )
        for a, b in combinations(sorted(ids_by_search), 2)
        if a[0] == b[0]
        and len(shared := ids_by_search[a] & ids_by_search[b]) >= min_shared
    ]
    assert (
        sorted(
            search_overlap(
                build_search_postings_df(spark, ids_by_search), min_shared
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("min_shared", [2, 5])
def test_search_overlap_ignores_nulls_and_duplicates(
    spark, many_partitions, min_shared
):
    ids = ["", "0", "00", "1", "2"]
    ids_by_search = {
        ("gb", ""): ids,
        ("gb", "twice"): [*ids, *ids, "own", None],
        ("gb", "one short"): [*ids[1:], None, None],
        ("gb", "no ids"): [None],
        ("gb", None): ids,
        (None, ""): ids,
        (None, "twice"): ids,
        ("it", "twice"): ids,
    }
    postings_df = build_postings_df(
        spark,
        [
            {"country": country, "search_query": query, "id": posting_id}
            for (country, query), posting_ids in ids_by_search.items()
            for posting_id in posting_ids
        ],
    )
    pairs = [
        ("", "one short", 5, 4, 4, 4 / 5),
        ("", "twice", 5, 6, 5, 5 / 6),
        ("one short", "twice", 4, 6, 4, 4 / 6),
    ]
    expected = [("gb", *pair) for pair in pairs if pair[4] >= min_shared]
    assert (
        sorted(search_overlap(postings_df.union(postings_df), min_shared).collect())
        == expected
    )
    assert search_overlap(postings_df.limit(0), min_shared).isEmpty()


def get_shuffle_stats(plan):
    """Yield the column names and row count of each shuffle in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield list(plan.schema().names()), plan.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    for child_index in range(plan.children().size()):
        yield from get_shuffle_stats(plan.children().apply(child_index))


@pytest.fixture
def overlap_shuffles(spark, many_partitions, configure):
    """Return search_overlap shuffle stats for random searches where many pairs overlap but few share five ids."""
    configure({"spark.sql.adaptive.enabled": "false"})
    pairs_df = search_overlap(
        build_search_postings_df(spark, random_searches(200, 150, seed=10))
    )
    assert pairs_df.collect()
    return list(get_shuffle_stats(pairs_df._jdf.queryExecution().executedPlan()))


def test_search_overlap_looks_up_ids_only_for_candidate_pairs(overlap_shuffles):
    (n_counted_rows,) = [
        n_rows for columns, n_rows in overlap_shuffles if "max" in columns
    ]
    (n_lookup_rows,) = [
        n_rows for columns, n_rows in overlap_shuffles if "n_known" in columns
    ]
    (n_pair_rows,) = [
        n_rows
        for columns, n_rows in overlap_shuffles
        if columns == ["country", "query_a", "query_b", "sum"]
    ]
    assert n_counted_rows < n_lookup_rows < n_pair_rows


def test_search_overlap_skips_salted_join_for_unskewed_ids(overlap_shuffles):
    assert sum(n_rows for columns, n_rows in overlap_shuffles if "salt" in columns) == 0


def test_search_overlap_counts_ids_above_and_below_salting_threshold(
    spark, many_partitions
):
    search_counts = {
        "pair": 2,
        "twin": 2,
        "last listed": 256,
        "first salted": 257,
        "everywhere": 260,
    }
    ids_by_search = {
        ("gb", f"q{n:03}"): {
            posting_id for posting_id, count in search_counts.items() if n < count
        }
        for n in range(260)
    }
    expected = [
        (a[1], b[1], len(ids_by_search[a] & ids_by_search[b]))
        for a, b in combinations(sorted(ids_by_search), 2)
    ]
    pairs_df = search_overlap(
        build_search_postings_df(spark, ids_by_search), min_shared=1
    )
    assert (
        sorted(pairs_df.select("query_a", "query_b", "n_shared").collect()) == expected
    )


def reference_learning_path(country, baskets):
    learned, path = set(), []

    def count_covered_jobs(skills):
        return sum(basket <= skills for basket in baskets)

    for step in range(1, 6):
        if candidates := set().union(*baskets) - learned:
            skill = min(
                candidates,
                key=lambda s: (
                    -count_covered_jobs(learned | {s}),
                    -sum(s in basket for basket in baskets),
                    s,
                ),
            )
            n_before = count_covered_jobs(learned)
            learned.add(skill)
            path.append(
                (
                    country,
                    step,
                    skill,
                    count_covered_jobs(learned) - n_before,
                    count_covered_jobs(learned),
                    len(baskets),
                )
            )
    return path


def test_skill_learning_path(spark):
    rng = random.Random(10)
    skills = ["sql", "excel", "python", "dax", "git", "r", "sas", "english"]
    rows = [
        {
            "country": rng.choice(["gb", "fr"]),
            "is_junior": n % 4 > 0,
            "skills": rng.choices(skills, k=rng.randrange(5)),
        }
        for n in range(120)
    ]
    rows += [
        {"country": "at", "is_junior": True, "skills": ["sql", "git", "dax"]},
        {"country": "nl", "is_junior": True, "skills": ["english", "italian"]},
    ]
    expected = []
    for country in ("at", "fr", "gb", "nl"):
        junior_rows = [
            row for row in rows if row["country"] == country and row["is_junior"]
        ]
        baskets = [set(row["skills"]) - {"english", "italian"} for row in junior_rows]
        expected += reference_learning_path(
            country, [basket for basket in baskets if basket]
        )
    assert (
        sorted(skill_learning_path(*build_jobs_and_skills_dfs(spark, rows)).collect())
        == expected
    )
