"""Spelling variants, phrases and repeated word windows against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sluice.llm import phrases, repeated_windows, spelling
from tests.llm.samples import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("length", [20, 7, 4])
def test_repeated_windows(spark, length):
    """Each word under a window that also starts earlier is gone; repeats within one document count too."""
    seen: set[tuple[str, ...]] = set()
    want = {}
    for i, text in sorted(texts().items()):
        words = WORD.findall(text or "")
        gone = set()
        for j in range(len(words) - length + 1):
            window = tuple(words[j:j + length])
            if window in seen:
                gone.update(range(j, j + length))
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    docs = documents(spark)
    got = {r.doc_id: (r.n_words, r.n_removed, r.content) for r in repeated_windows.cut_repeated_windows(docs, length).collect()}
    assert got == want
    assert sum(removed for _, removed, _ in want.values()) > 500


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    first = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[first + (len(a) == len(b)):] == b[first + 1:]


def test_spelling_variants(spark):
    """Made-up words: every way to mistype some long ones, letters that repeat around a cut, ties and chains of forms."""
    counts = Counter({"aaaaaaa": 3, "aaaaaaaa": 40, "aaaaaaaaa": 400, "éléphants": 25, "elephants": 2, "tieword": 2, "tiewords": 20, "tieworda": 20,
                      "short": 90, "once-only": 1, "chained": 5000, "chainedx": 500, "chainedxy": 50, "chainedxyz": 5})
    word = "variants"
    for i in range(len(word) + 1):
        counts[word[:i] + "q" + word[i:]] += 2
        if i < len(word):
            counts[word[:i] + word[i + 1:]] += 3
            counts[word[:i] + "z" + word[i + 1:]] += 2
    counts[word] = 30
    rows = [(i, f"{w.capitalize() if i % 2 else w} 7") for i, w in enumerate(counts.elements())] + [(-1, None), (-2, ""), (-3, "×÷")]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    words = Counter()
    for _, text in rows:
        words.update(w for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if len(w) >= 7)
    words = {w: n for w, n in words.items() if n >= 2}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in got.items()} == {
        w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert root("chainedxyz") == "chained" and form["tieword"] == "tieworda"


def test_collocations(spark, monkeypatch):
    """Small shards make counts add up across them; the ranking is cut off in the middle of ties."""
    monkeypatch.setattr(phrases, "SHARD", 4000)
    random_ = random.Random(5)
    pieces = ["new york city", "New York", "in the", "the", "cité\tde  la musique", "a b c d e", "x\n", "b. c, d", "!!", "new york city hall"]
    rows = [(i, random_.choice(["en", "fr", None]), random_.choice(["", " ", ". "]).join(random_.choices(pieces, k=30))) for i in range(150)]
    rows += [(900, "en", None), (901, "en", ""), (902, None, " . ")]
    words, counts = Counter(), Counter()
    for _, lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts.update((lang or "und", tuple(own[i:i + n])) for n in range(1, 5) for i in range(len(own) - n + 1))
    want = []
    frequent = {key: n for key, n in counts.items() if n >= 30 and len(key[1]) > 1}
    around = Counter()
    for (lang, phrase), n in frequent.items():
        for i in range(len(phrase)):
            for j in range(i + 1, len(phrase) + 1):
                if j - i < len(phrase):
                    around[lang, phrase[i:j]] = max(around[lang, phrase[i:j]], n)
    for (lang, phrase), a in frequent.items():
        score, _, left, right = min((2_000_000 * a // (counts[lang, phrase[:k]] + counts[lang, phrase[k:]]), k, counts[lang, phrase[:k]], counts[lang, phrase[k:]])
                                    for k in range(1, len(phrase)))
        if 100 * around[lang, phrase] < 80 * a:
            want.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    ranked = [(lang, rank, *row) for lang in words for rank, row in enumerate(sorted(row[1:] for row in want if row[0] == lang)[:6], 1)]
    got = phrases.collocations(spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3), top=6).collect()
    assert {(r.lang, r["rank"], -r.score, -r.a, r.phrase.encode(), r.l, r.r) for r in got} == set(ranked)
    assert {r.n for r in got if r.lang == "und"} == {words["und"]} and len(got) == 18


@pytest.mark.parametrize("operator", [phrases.collocations, repeated_windows.cut_repeated_windows, spelling.spelling_variants])
def test_empty_table(spark, operator):
    assert operator(documents(spark).where("doc_id < 0")).count() == 0
