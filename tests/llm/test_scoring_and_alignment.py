"""Token alignment, text scoring and whitening against plain versions, on rows made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.llm import context_mixing as cm
from courtcast.llm import eigen, token_alignment, whitening, word_model
from courtcast.llm.queries import piece_model, token_ranks

SCHEMA = "doc_id long, text string, score string, links string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "Ball", "went", "over", "naïve", "日本語", "x1", "don't", "🙂", "  ", "\n", "<s>", "<|endoftext|>", "123456"]
    odd = [None, "", " ", "a", "▁under", "\x00nul", "é" * 40, "ab" * 3000, " " * 700 + "end", "\t\n \r\n"]
    return odd + [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(60)] + ["the same text twice"] * 2


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizers(spark):
    return (token_alignment.ByteLevelTokens(spark, token_ranks()), token_alignment.SentencePieces(spark, piece_model()))


def plain_alignment(text, tokenizers):
    """Groups of tokens between common ends, found by walking along both token lists."""
    if not text:
        return [], [], []
    a, b = (of.encode([text])[0].tolist() for of in tokenizers)
    pieces = [[of.tokens[i] for i in ids] for of, ids in zip(tokenizers, (a, b))]
    if any(b"".join(own) != (" " + text).encode() for own in pieces):
        return [], [], []
    groups, links, i, j = [], [], 0, 0
    while i < len(a):
        i0, j0, i, j = i, j, i + 1, j + 1
        left, right = len(pieces[0][i0]), len(pieces[1][j0])
        while left != right:
            if left < right:
                left, i = left + len(pieces[0][i]), i + 1
            else:
                right, j = right + len(pieces[1][j]), j + 1
        groups.append(",".join(map(str, a[i0:i])) + "|" + ",".join(map(str, b[j0:j])))
        links.append((a[i - 1], b[j - 1]))
    return a, groups, links


def test_token_alignment_equals_a_walk_along_both_lists(docs, texts, tokenizers):
    aligned = token_alignment.align_tokens(docs, *tokenizers, outputs=("a_ids", "groups", "links"))
    found = {row.doc_id: row for row in token_alignment.with_link_counts(aligned, *tokenizers).collect()}
    plain = [plain_alignment(text, tokenizers) for text in texts]
    counts = Counter(link for _, _, links in plain for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    assert len(found) == len(texts)
    for i, (a, groups, links) in enumerate(plain):
        assert np.frombuffer(found[i].a_ids, "<u4").tolist() == a
        assert found[i].groups == ";".join(groups)
        assert found[i].count_sum == sum(counts[link] for link in links)
        assert found[i].n_best == sum(counts[link] == most[link[1]] for link in links)


def test_cuts_rebuild_the_groups(docs, tokenizers):
    row = token_alignment.align_tokens(docs.where("text = 'the same text twice'"), *tokenizers).first()
    a, b, a_cuts, b_cuts, links = (np.frombuffer(row[c], "<u4") for c in token_alignment.OUTPUTS)
    assert a_cuts[-1] == len(a) and b_cuts[-1] == len(b) and len(links) == len(a_cuts) == len(b_cuts)


def test_alignment_of_an_empty_table(docs, tokenizers):
    nothing = token_alignment.align_tokens(docs.limit(0), *tokenizers)
    assert token_alignment.with_link_counts(nothing, *tokenizers).count() == 0


def plain_entries(data, at, context):
    """The two table entries of the byte at ``at``, in whole-number arithmetic."""
    mask, odd, shift = (1 << 64) - 1, 0x9E3779B97F4A7C15, 64 - cm.ROW_BITS
    before = int.from_bytes((bytes(8) + data[:at])[-context:], "little")
    seen = before * odd & mask
    seen ^= seen >> 32
    high, low = data[at] >> 4, data[at] & 15
    return [((seen * odd & mask) >> shift) << 4 | high, (((seen + high + 1) * odd & mask) >> shift) << 4 | low]


def plain_score(text, counts):
    """Log probability of one text, bit by bit."""
    data, total, start, step = (text or "").encode() + b"\xff", 0.0, 0, cm.STEPS[0]
    weights, extra = np.full((len(cm.CONTEXTS), 8), cm.START_WEIGHT), np.zeros((len(cm.CONTEXTS), 8))
    while start < len(data):
        change, more = np.zeros_like(weights), np.zeros_like(weights)
        rate = cm.RATE * min(1, cm.LONG_STEP / step)
        for at in range(start, min(start + step, len(data))):
            gate = int(at > 0 and (data[at - 1] >= 128 or chr(data[at - 1]).isalnum()))
            for bit in range(8):
                odds = []
                for own, context in zip(counts, cm.CONTEXTS):
                    entry = plain_entries(data, at, context)[bit // 4]
                    row, value, width = entry & ~15, entry & 15, 8 >> bit % 4
                    first = value // (2 * width) * 2 * width
                    zero, one = (sum(own[row + first + k] for k in range(n, n + width)) + cm.LEAST for n in (0, width))
                    odds.append(max(-127, min(127, round(math.log(one / zero) * cm.SCALE))) / cm.SCALE)
                sign = 1 if data[at] >> 7 - bit & 1 else -1
                mixed = float(np.dot(odds, weights[:, bit] + gate * extra[:, bit])) * sign
                total -= math.log1p(math.exp(-mixed))
                step_by = np.array(odds) * sign * rate / (1 + math.exp(mixed))
                change[:, bit] += step_by
                more[:, bit] += gate * step_by
        weights, extra = weights + change, extra + more
        start += step
        step = min(cm.STEPS[1], max(cm.STEPS[0], start // 4))
    return total


def test_context_mixing_equals_a_bit_by_bit_version(docs, texts):
    learning = docs.where("doc_id % 3 <> 0")
    counts = [Counter() for _ in cm.CONTEXTS]
    for text in (t for i, t in enumerate(texts) if i % 3):
        data = (text or "").encode() + b"\xff"
        for own, context in zip(counts, cm.CONTEXTS):
            own.update(entry for at in range(len(data)) for entry in plain_entries(data, at, context))
    scored = {row.doc_id: row for row in cm.with_scores(docs, cm.learn(learning)).collect()}
    assert len(scored) == len(texts)
    for i, text in enumerate(texts):
        if len(text or "") < 1000:
            want = plain_score(text, counts)
            assert scored[i].score == pytest.approx(want / math.log(10), rel=1e-4, abs=1e-4)
            assert scored[i].bits_per_byte == pytest.approx(-want / math.log(2) / (len((text or "").encode()) + 1), rel=1e-4)
    assert scored[len(texts) - 1].links == "clash"


def test_context_mixing_prefers_text_like_what_it_learnt(spark):
    rng = random.Random(8)
    sentence = lambda: " ".join(rng.choices(["ball", "court", "basket", "player", "scores", "again"], k=40))
    learnt = spark.createDataFrame([(sentence(),) for _ in range(50)], "text string")
    plain = sentence()
    mixed = "".join(rng.sample(plain, len(plain)))
    new = spark.createDataFrame([("plain", plain), ("shuffled", mixed)], "kind string, text string")
    bits = {row.kind: row.bits_per_byte for row in cm.with_scores(new, cm.learn(learnt)).collect()}
    assert bits["plain"] < 1 < 4 < bits["shuffled"]


def test_without_learning_texts_every_bit_is_even(docs):
    nothing = docs.limit(0)
    assert cm.with_scores(docs.where("doc_id = 3"), cm.learn(nothing)).first().bits_per_byte == pytest.approx(8)
    assert cm.with_scores(nothing, cm.learn(nothing)).count() == 0
    scores = word_model.word_scores(docs, F.lit(False)).select("base_score", "train_tokens").distinct().collect()
    assert [(abs(row.base_score), row.train_tokens) for row in scores] == [(0, 0)]
    assert word_model.word_scores(nothing, F.lit(True)).count() == 0


def test_word_scores_equal_plain_counts(docs, texts, monkeypatch):
    monkeypatch.setattr(word_model, "BLOCK_BYTES", 500)
    tokens = [(text or "").encode().lower().split() + [None] for text in texts]
    counts = Counter(word for i, own in enumerate(tokens) if i % 4 for word in own)
    total, floor = sum(counts.values()), 0.1 * (len(counts) + 1)
    found = {row.doc_id: row for row in word_model.word_scores(docs, F.col("doc_id") % 4 != 0).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(tokens):
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), total)
        assert found[i].n_known == sum(word in counts for word in own)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + floor)) for w in own))


@pytest.mark.parametrize("matrix", [np.eye(6), np.ones((5, 5)), np.diag([5, 5, 5, 1.0, 1.0]), np.array([[2.0]])])
def test_leading_components_with_repeated_eigenvalues(matrix):
    values, vectors = eigen.leading_components(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(4)
    usable = (rng.standard_normal((300, 7)) @ rng.standard_normal((7, 7)) + 1000).tolist()
    usable += [usable[0]] * 200  # one vector many times
    odd = [None, [], [None] * 7, [float("nan")] * 7, [float("inf")] + [0.0] * 6, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(usable + odd)],
                                 "vec_id long, embedding array<double>, component string").repartition(4)
    found = whitening.whiten(rows).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * np.array(usable)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    want = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert len(got) == len(usable) and set(found.n) == {n}
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert found.deviation[::4].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count() == 0
