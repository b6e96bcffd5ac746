"""The drawn sample agrees with a plain version that lists every run of words."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from spendlens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def test_documents_are_drawn_as_by_a_plain_version(spark, tmp_path):
    vocabulary = "River stone ÉCOLE école cloud_table 42 don't naïve 日本語 wave".split()
    texts = [" ".join(vocabulary[(i * j + j) % 10] for j in range(1 + i % 60)) for i in range(400)] + [None, "", "  ", "-" * 50, "x" * 3000, "word " * 5000]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(7, texts[7], "clash"), (None, texts[9] * 3, "clash")]
    target = ["école cloud table 42", None, "wave wave wave"]
    spark.createDataFrame(rows, "doc_id long, text string, weight string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    corpus, aim = (Counter(b for text in own for b in plain_features(text)[1]) for own in ([r[1] for r in rows], target))
    s, t = corpus.total(), aim.total()
    gain = {b: math.floor(1000 * math.log((aim[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in range(10000)}
    expected, able = [], []
    for key, text, _ in rows:
        words, buckets = plain_features(text)
        weight = sum(gain[b] for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((key, len(buckets), weight, score))
        if words >= 20:
            able.append((-score, key is None, key or 0, len(buckets), weight))
    ranks = {(None if missing else key, -score): n for n, (score, missing, key, *_) in reversed(list(enumerate(sorted(able)[: 5 * len(able) // 100], 1)))}
    found = importance.document_sample(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(expected)
    drawn = [r for r in found if r["rank"] is not None]
    assert sorted(r["rank"] for r in drawn) == list(range(1, 5 * len(able) // 100 + 1))
    assert all(ranks[r.doc_id, r.score] == r["rank"] for r in drawn)


def test_long_texts_are_read_in_parts_without_loss(monkeypatch):
    text = " ".join(f"w{i % 17}" for i in range(200))
    whole = Counter(b for _, own in importance.features(text) for b in own.tolist())
    monkeypatch.setattr(importance, "_STEP_BYTES", 3)
    parts = list(importance.features(text))
    assert len(parts) > 90 and sum(n for n, _ in parts) == 200
    assert Counter(b for _, own in parts for b in own.tolist()) == whole == Counter(plain_features(text)[1])


def test_empty_tables_draw_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    gain = importance.gains(importance.bucket_counts(empty), importance.bucket_counts(empty))
    assert importance.draw(importance.weigh(empty, gain)).count() == 0
