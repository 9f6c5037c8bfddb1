"""Near duplicates, exact duplicates and repeated passages against plain Python."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pytest

from sluice.llm import exact_dedup, ngram_join, repeated_text
from tests.llm.samples import documents, texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _components() -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts().items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("shard", [256, 3])
def test_near_duplicates(spark, monkeypatch, shard):
    """Small shards force comparisons across them; the components are the same."""
    monkeypatch.setattr(ngram_join, "SHARD_SETS", shard)
    monkeypatch.setattr(ngram_join, "PIVOTS", 1 if shard == 3 else 8)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(documents(spark)).collect()}
    assert got == _components()


def test_chance_ngrams_do_not_join_unrelated_sets(spark):
    """Each set shares a few rare n-grams with the next; only the last two are alike."""
    random = np.random.default_rng(5)
    sets = [random.integers(-2**63, 2**63, 300) for _ in range(40)]
    for one, following in pairwise(sets):
        one[:8] = following[8:16]
    sets.append(np.concatenate([sets[-1][30:], random.integers(-2**63, 2**63, 30)]))
    rows = spark.createDataFrame([(i, grams.tolist()) for i, grams in enumerate(sets)], "id long, grams array<long>")
    assert {tuple(r) for r in ngram_join._blocks(rows, ngram_join.THRESHOLD).collect()} == {(39, 39), (40, 39)}


def test_linked_sets_share_a_bucket():
    """Pairs at the very limit: n-grams replaced, missing or added."""
    random = np.random.default_rng(6)
    for size in range(ngram_join.LARGE_SET, 1200, 9):
        one, new = (random.integers(0, 2**63, n).astype(np.uint64) for n in (size, size // 4))
        for other in (np.concatenate([one[size // 9:], new[:size // 9]]), one[:-(-4 * size // 5)], np.concatenate([one, new])):
            found, owner = ngram_join.bucket_signatures(np.concatenate([one, other]), np.array([size, len(other)]))
            assert len(np.intersect1d(found[owner == 0], found[owner == 1]))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda data: bytes([len(data) % 2])])
def test_exact_duplicates(spark, digest):
    """A digest that tells almost nothing apart must not merge different texts."""
    groups: dict[str, list[int]] = {}
    for i, text in texts().items():
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    want = {i: (max(own), len(own), i == max(own)) for own in groups.values() for i in own}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(documents(spark), digest).collect()}
    assert got == want


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    docs = documents(spark)
    left = exact_dedup.drop_exact_copies(docs.unionByName(docs.where("doc_id > 30")))
    assert left.columns == docs.columns
    assert left.count() == len({(t or "").translate(LOWER) for t in texts().values()})


def test_different_texts_under_one_id_are_all_kept(spark):
    rows = [(1, "A b"), (1, "B"), (2, "a b"), (2, "a B"), (2, "c"), (3, "b"), (3, "b"), (4, "D"), (4, None), (5, "d"), (None, "e")]
    left = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "").lower() for r in left) == ["", "a b", "b", "c", "d", "e"]
    assert {r.text: r.doc_id for r in left if r.text in ("b", "c", "d")} == {"b": 3, "c": 2, "d": 5}


def test_repeated_text(spark):
    seen: set[bytes] = set()
    want = {}
    for i, text in sorted(texts().items()):
        data = (text or "").encode()
        windows = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = bytearray(len(data))
        for j, window in enumerate(windows):
            if window in seen:
                gone[j:j + 50] = b"\x01" * 50
        seen.update(windows)
        want[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    got = {r.doc_id: bytes(r.content) for r in repeated_text.cut_repeats(documents(spark)).collect()}
    assert got == want


@pytest.mark.parametrize("operator", [ngram_join.ngram_components, exact_dedup.exact_groups, repeated_text.cut_repeats])
def test_empty_table(spark, operator):
    assert operator(documents(spark).where("doc_id < 0")).count() == 0
