"""Reports over harvested articles against plain Python."""

from collections import defaultdict

import pytest

from dealsift.plans import harvest
from dealsift.sources.tables import Tables


@pytest.fixture(scope="module")
def articles(spark, sf001):
    found = harvest.harvest_city_articles(spark, sf001).collect()
    assert found
    return found


def test_posts_kept_for_several_cities(spark, sf001, articles):
    cities = defaultdict(set)
    for a in articles:
        cities[a.run_id, a.source_url].add(a.city_key)
    got = harvest.url_city_overlap(spark, sf001).collect()
    assert {(r.run_id, r.source_url): set(r.city_keys) for r in got} == {k: c for k, c in cities.items() if len(c) > 1}
    assert all(r.n_cities == len(r.city_keys) for r in got)


def test_changes_since_the_previous_run(spark, sf001, articles):
    kept, first_call, runs = defaultdict(set), {}, defaultdict(set)
    for a in articles:
        kept[a.run_id, a.city_key].add(a.source_url)
    for c in Tables(spark, sf001).search_results.select("run_id", "city_key", "called_at").collect():
        first_call[c.run_id] = min(c.called_at, first_call.get(c.run_id, c.called_at))
        runs[c.city_key].add(c.run_id)
    want = set()
    for city, own in runs.items():
        before = None
        for run in sorted(own, key=lambda r: (first_call[r], r)):
            now, then = kept[run, city], kept[before, city]
            want.add((run, city, before, len(now - then), len(then - now), len(now & then)))
            before = run
    assert set(map(tuple, harvest.harvest_run_diff(spark, sf001).collect())) == want


def test_best_posts_of_each_city(spark, sf001, articles):
    best = {}
    for a in sorted(articles, key=lambda a: (a.final_score, a.fetched_at, a.run_id)):
        best[a.city_key, a.source_url] = a
    of_city = defaultdict(list)
    for a in sorted(best.values(), key=lambda a: a.source_url):
        of_city[a.city_key].append(a)
    want = set()
    for city, found in of_city.items():
        found.sort(key=lambda a: (a.final_score, a.fetched_at), reverse=True)
        want |= {(city, i, a.source_url, a.title, a.final_score, a.run_id) for i, a in enumerate(found[:5], 1)}
    assert set(map(tuple, harvest.city_top_articles(spark, sf001).collect())) == want


def test_shortfalls_and_fallback_articles(spark, sf001, articles):
    kept = defaultdict(int)
    for a in articles:
        kept[a.run_id, a.city_key] += 1
    got = {(r.run_id, r.city_key): r for r in harvest.fallback_contribution(spark, sf001).collect()}
    assert {k: r.n_articles for k, r in got.items()} == kept
    assert all(0 <= r.n_from_fallback <= r.n_articles and r.share == r.n_from_fallback / r.n_articles for r in got.values())
    quota = {c.city_key: c.quota for c in Tables(spark, sf001).cities.collect()}
    for r in harvest.quota_shortfall_report(spark, sf001).collect():
        assert r.n_kept == kept.get((r.run_id, r.city_key), 0) and r.shortfall == quota[r.city_key] - r.n_kept > 0
