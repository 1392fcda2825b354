"""Token counts, spelling variants and whitened embeddings against plain versions on small made-up rows."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from barometer.llm import spellings, token_counts, whitening

DOCS = "doc_id long, text string, word string, n int, tokens string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, text, "x", k, "y") for k, text in enumerate(texts)], DOCS)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_whole_encodings(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(token_counts, "GROUP", 200)
    monkeypatch.setattr(token_counts, "WORDS_IN_PART", 5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [None, "", " ", "  \n\n a  b\t\tc ", "don't  <|endoftext|>  x<|endoftext|><|endoftext|", "é🙂 　ǅ  !꟎?\x1c\x1d a",
             "word word word, word.", "word word word, word.", " " * 50_000, "ab" * 20_000, "the cat\r\nsat 123 on 4½ mats\n"]
    got = token_counts.count_tokens(documents(spark, texts), path).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(path)
    assert [tuple(row) for row in got] == [
        (k, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for k, text in enumerate(texts)]
    assert token_counts.count_tokens(documents(spark, texts).limit(0), path).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_spellings(counts):
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda w: (-counts[w], w)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 5 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


def test_spellings_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(spellings, "FILED", 20)
    monkeypatch.setattr(spellings, "LEAF", 4)
    monkeypatch.setattr(spellings, "PAIRS", 50)
    draw = random.Random(5)
    counts = {}
    for _ in range(25):
        word = "".join(draw.choices("abcéß", k=draw.randint(6, 9)))
        for times in (6_000, 900, 30, 5):
            counts[word] = times + draw.randint(0, 3)
            place = draw.randrange(len(word))
            word = word[:place] + draw.choice(["", "a", "b", "é", word[place] * 2]) + word[place + 1 :]
    counts |= {"a" * 3_000: 5, "a" * 2_999: 50, "lonely": 7, "ébéébé": 8, "abcabc": 9, "bacabc": 9, "cbaabc": 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = [tuple(row) for row in spellings.group_spellings(words).collect()]
    assert len(found) == len(counts) and set(found) == plain_spellings(counts)
    assert any(row[1] != row[2] for row in found if row[1])  # a chain of more than one form
    assert spellings.group_spellings(words.limit(0)).count() == 0


def test_words_are_runs_of_letters_with_some_slips(spark):
    texts = [None, "", "Crème-BRÛLÉE étude9étude ab÷cd×ef", "Window window WINDOW windows " * 300, "naïveté́ Ωmega garden" * 40]
    want = Counter()
    for key, text in enumerate(texts):
        for run in "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "").split():
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{key}:{run}".encode())
            want[run if h % 3 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    got = spellings.word_counts(documents(spark, texts), slip=3, shortest=5, fewest=2).collect()
    assert {tuple(row) for row in got} == {(word, n) for word, n in want.items() if len(word) >= 5 and n >= 2} and len(got) > 3


def test_whitened_vectors_have_unit_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES", 2)
    draw = np.random.default_rng(2)
    vectors = [list(map(float, row)) for row in draw.standard_normal((300, 6)) * [3, 3, 1, 0.5, 0.2, 0]]
    rows = list(enumerate(vectors)) + [(400, vectors[0])]
    odd = [(500, None), (501, [None] * 6), (502, [math.nan] * 6), (503, [math.inf] + [0.0] * 5), (504, [1.0]), (505, []), (506, [1e30] * 6)]
    frame = spark.createDataFrame([(key, vector, 1) for key, vector in [*rows, rows[0], *odd]], "vec_id long, embedding array<double>, x int")
    every = whitening.whiten(frame.repartition(7)).collect()
    got = sorted(set(every), key=lambda row: (row.vec_id, row.component))
    assert len(every) == len(got) + 5  # one row is there twice
    x = np.floor(64 * np.array([vector for _, vector in sorted(rows, key=lambda row: row[0])])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[:0:-1], axes[:, :0:-1]  # the last direction is constant
    assert [row.vec_id for row in got[::5]] == sorted(key for key, _ in rows) and {row.n for row in got} == {n}
    assert [row.deviation for row in got[::5]] == ((n * x - total) ** 2).sum(1).tolist()
    whitened = np.array([row.whitened for row in got]).reshape(-1, 5)
    want = (x - total / n) @ axes / np.sqrt(values)
    assert np.allclose(whitened, want * np.sign((whitened * want).sum(0)), atol=1e-8)
    assert np.allclose([row.explained for row in got[:5]], values / values.sum()) and got[0].identity_error < 1e-10


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


@pytest.mark.parametrize("factor", [np.eye(12), np.diag([5.0] * 4 + [2.0] * 4 + [0.0] * 4), np.diag(np.logspace(0, -5, 12))])
def test_solver_on_equal_and_graded_singular_values(factor):
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((12, 12)))[0]
    triangle = whitening.triangle(factor @ turn)
    values, vectors, trace = whitening.principal(triangle, 12)
    want = np.sort(np.diag(factor) ** 2)[::-1]
    assert np.allclose(values, want[: len(values)], rtol=1e-10) and (want[len(values) :] < 1e-11).all()
    assert np.allclose(vectors.T @ vectors, np.eye(len(values))) and math.isclose(trace, want.sum())
    assert np.allclose(triangle @ (triangle.T @ triangle @ vectors - vectors * values), 0)
