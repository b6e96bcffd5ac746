"""Small rows for each operator, compared with plain Python or with what the rows were made to show."""

import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from spendlens.llm import credentials, decontamination, language_id, near_duplicates, quality, segmentation, sharding, toxicity, vector_search, warc
from spendlens.llm.components import components

ODD = [None, "", " ", "7", "***", "one", "one", "é" * 5000, "word " * 3000]
WORDS = "river stone cloud table window garden paper silver morning engine bridge forest letter summer winter market doctor island pocket thunder".split()


def sentence(seed, size):
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


def documents(spark, texts, **columns):
    """Rows with a text each, and columns named like those that operators make themselves."""
    rows = [(i, text, "x", 1, 2.0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, bucket int, score double")


def test_language_is_found_and_odd_texts_are_undetermined(spark):
    samples = {"a": [sentence(i, 60) for i in range(9)], "b": [sentence(i, 60).translate(str.maketrans("aeiou", "uoaei")) for i in range(9)]}
    model = language_id.build(samples)
    texts = [sentence(99, 30), sentence(98, 30).translate(str.maketrans("aeiou", "uoaei")), *ODD[:5]]
    found = {r.doc_id: r for r in language_id.predict(documents(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["a", "b"] + ["und"] * 5
    assert language_id.identify(language_id.build({}), pa.array(["text"]))[0] == ["und"]


def test_automaton_holds_exactly_the_substrings():
    word = [0, 1, 1, 0, 2, 0, 1]
    moves = language_id.suffix_automaton(word)

    def holds(part):
        state = 0
        for symbol in part:
            if symbol not in moves[state]:
                return False
            state = moves[state][symbol]
        return True

    inside = {tuple(word[i:j]) for i in range(7) for j in range(i, 8)}
    for size in range(5):
        for part in np.ndindex(*[3] * size):
            assert holds(part) == (part in inside)


def test_search_agrees_with_all_pairs(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-9, 9, (400, 6)).tolist()
    vectors[50:120] = [vectors[0]] * 70  # copies tie with each other
    rows = [*enumerate(vectors), (900, None), (901, [1, None, 2]), (902, []), (903, [5])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.search(frame, frame.vec_id % 20 == 0, 5).collect()
    full = {i: np.pad(v, (0, 6 - len(v))) for i, v in rows if v is not None and None not in v}
    for query in [i for i in full if i % 20 == 0]:
        best = sorted((-int(full[query] @ v), i) for i, v in full.items() if i != query)[:5]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert vector_search.search(frame.limit(0), frame.vec_id >= 0, 5).count() == 0


def test_warc_records_refer_to_their_response(spark):
    page = "<title>A &amp; B</title><script>no()</script><p>One<b>two</b></p><!-- no --><a href='/x?a=1&amp;b=2'>link</a>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Own: kept\r\n\r\n{page}".encode()
    rows = [("<urn:1>", "http://h.example/d/", "2026-01-01T00:00:00Z", block), ("<urn:2>", None, None, None), (None, "http://h.example", None, block)]
    records = warc.derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    found = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert len(found) == 4
    metadata, text = found["<urn:1>", "metadata"], found["<urn:1>", "conversion"]
    assert text.block == "A & B\nOnetwo\nlink" and text.length == len(text.block)
    assert "http-header: X-Own: kept\r\n" in metadata.block and "outlink: http://h.example/x?a=1&b=2\r\n" in metadata.block
    assert text.source_digest == warc.digest(block) and text.payload_digest == warc.digest(page.encode())
    whole = {r.record_id: bytes(r.record) for r in warc.serialised(records).collect()}[text.record_id]
    assert whole.endswith(f"Content-Length: {text.length}\r\n\r\n{text.block}\r\n\r\n".encode())


@pytest.mark.parametrize("shards", [1, 4])
def test_shards_are_even_and_slots_have_no_gap(spark, shards):
    texts = ["a hot text"] * 300 + [sentence(i, 5 + i % 40) for i in range(600)] + ODD[:6]
    dealt = sharding.deal(documents(spark, texts), shards).collect()
    assert sorted(r.doc_id for r in dealt) == list(range(len(texts)))
    for shard in range(shards):
        own = [r for r in dealt if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) * shards / sum(r["size"] for r in dealt) - 1) < 0.02
    assert sharding.deal(documents(spark, texts).limit(0), shards).count() == 0


def test_questions_are_found_with_other_values(spark):
    question = "Anna buys 12 apples and then Ben buys 3.5 kg of pears before Anna gives 12 of them away"
    other = "So Carla buys 40 apples and then Otto buys 7 miles of pears before Carla gives 40 of them away. The end"
    texts = [f"Text. {question}.", other, other.replace("gives 40", "gives 41"), sentence(1, 50), *ODD]
    items = spark.createDataFrame([(1, question), (1, question), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1)]


def test_questions_are_found_with_other_names_where_sentences_begin(spark):
    question = "Tom has 12 apples. Sara gives him 5 more. How many apples does Tom have now?"
    other = "Anna has 31 apples. Ben gives him 8 more. How many apples does Anna have now?"
    nouns = "Apples cost 3 dollars at the small shop. Pears cost more than that at the market."
    items = spark.createDataFrame([(1, question), (2, nouns)], "item_id long, text string")
    texts = [other, question.lower(), f"We know that a{nouns[1:]}", sentence(1, 50)]
    found = decontamination.contaminated(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 2)]


def test_slots_are_read_beside_added_words_and_may_share_a_value(spark):
    question = "Every morning Anna picks 12 apples and 3 pears in the old garden behind the house and then sells 5 of them at the market so that Anna has 12 fewer when evening comes"
    longer = question.replace("in the old garden", "in the very old garden")
    shared = question.replace("3 pears", "4 pears").replace("sells 5", "sells 4")
    mixed = question.replace("that Anna", "that Ben")
    texts = [longer, shared, mixed, f"{mixed}. {sentence(1, 50)}. {longer}", sentence(1, 50)]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contaminated(documents(spark, texts), items).collect()}
    assert sorted(found) == [0, 1, 3]
    assert [found[i].changed for i in (0, 1)] == [0, 2] and found[0].slots == 6


def test_short_questions_are_found_whole(spark):
    questions = ["What is 7 times 8 minus 3?", "Who wrote Hamlet?", "Name three old rivers", "Why?", "Apples cost 3 dollars", None, "list four big lakes"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = [
        f"{sentence(1, 50)}. What is 7 times 8 minus 3? {sentence(2, 50)}",
        "what is 21 times 9 minus 9",
        "What is 7 times 8 plus 3? Why?",
        "He asked who wrote hamlet",
        "Who wrote Faust?",
        "name three old rivers",
        "Name three very old rivers",
        "Here the apples cost 3 dollars, and pears cost 4 dollars.",
        "What is 5 times 5 minus 2? What is 7 times 8 minus 3?",
        "List four big lakes.",
        "Draw four big lakes.",
        *ODD,
    ]
    found = decontamination.contaminated(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 0, 0), (1, 0, 3), (3, 1, 0), (5, 2, 0), (7, 4, 0), (8, 0, 0), (9, 6, 0)]
    assert decontamination.contaminated(documents(spark, texts).limit(0), items).count() == 0


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_agree_with_all_pairs(spark):
    random = np.random.default_rng(5)
    texts = []
    for group in range(12):
        words = sentence(group, 120).split()
        for copy in range(8):
            edited = list(words)
            for place in random.choice(120, copy, replace=False):
                edited[place] = "edited"
            texts.append(" ".join(edited))
    texts += ["one", "one", "two", None, None, ""]
    near = [(i, j) for (i, a), (j, b) in combinations(enumerate(map(bag, texts)), 2) if a and b and (a & b).total() >= 0.8 * (a | b).total()]
    least = list(range(len(texts)))
    for _ in texts:
        for i, j in near:
            least[i] = least[j] = min(least[i], least[j])
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(documents(spark, texts)).collect()}
    assert found == dict(enumerate(least))
    assert near_duplicates.classes(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("edits", [5, 4, 3])
def test_links_within_a_family_of_less_similar_texts_are_kept(spark, monkeypatch, edits):
    # Texts alike at about 0.6, 0.7 and 0.75, each with a copy that is 0.8 alike or a little more.
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 200_000)
    random, base, texts = np.random.default_rng(edits), [f"w{i}" for i in range(200)], []
    for n in range(150):
        words = list(base)
        for turn, changes in enumerate((edits, 4)):
            for place in random.choice(40, changes, replace=False) * 5:
                words[place] = f"x{n}y{turn}z{place}"
            texts.append(" ".join(words))
    runs = list(map(set, map(bag, texts)))
    least = list(range(len(texts)))
    links = [(i, j) for i, j in combinations(least, 2) if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])]
    for _ in texts:
        before = list(least)
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
        if least == before:
            break
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(documents(spark, texts)).collect()}
    assert found == dict(enumerate(least)) and len(set(least)) > 1


def test_near_duplicates_take_keys_of_any_type(spark):
    rows = [("b", sentence(1, 40)), ("a", sentence(1, 40) + " end"), ("c", sentence(2, 40)), (None, sentence(1, 40)), ("d", None)]
    found = near_duplicates.classes(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {"a": "a", "b": "a", "c": "c", None: None, "d": "d"}


def test_texts_under_a_repeated_or_missing_id_are_judged_on_their_own(spark, tmp_path):
    a, b, c, d = (sentence(i, 40) for i in range(4))
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (None, a), (None, d), (None, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert Counter(kept) == Counter([(1, a), (2, b), (3, c), (None, d), (None, None), (4, None)])
    spark.createDataFrame([(1, a), (2, d)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()]
    assert Counter(clean) == Counter([(2, b), (2, b), (3, c), (None, None), (4, None)])


def test_all_stages_in_a_row(spark, tmp_path):
    texts = [sentence(i, 60) for i in range(40)]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate([*texts, texts[3], texts[5] + " end", "12 34", None, f"{sentence(90, 30)} password: qZ7pXk83hd1w"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {*range(40), 44} - {7}
    decoded = segmentation.decode(spark.createDataFrame([(r.doc_id, r.ids) for r in found if r.doc_id == 44], "doc_id long, ids array<int>"), segmentation.load())
    assert {r.text for r in decoded.collect()} == {f"{sentence(90, 30)} password: [SECRET]"}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(20)] + [(50, i) for i in range(51, 60)] + [(70, 70), (None, 71)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys(range(50, 60), 50)


@pytest.mark.parametrize("model", [quality, toxicity])
def test_classifiers_learn_a_telling_word(model):
    # "vexing" stands for what the label marks.
    texts = [sentence(i, 70) + (" vexing " + sentence(i + 1, 9)) * 3 * (i % 2) for i in range(400)]
    learned = model.fit(pa.array(texts[:300]), [i % 2 for i in range(300)])
    scores = model.scores(learned, pa.array(texts[300:]))
    assert min(scores[1::2]) > max(scores[::2])
    assert np.isfinite(model.scores(learned, pa.array(ODD))).all()


def test_secrets_are_found_and_masked():
    # All values are made up for this test.
    text = 'é password: "abcd1234" token=short AKIAABCDEFGHIJKL passphrase = "x9!kQz#7Lw" ' + "0a" * 16
    found = [(credentials.KINDS[s.kind], text[s.value : s.end]) for s in credentials.find(text)]
    assert found == [("assign", "abcd1234"), ("access", "AKIAABCDEFGHIJKL"), ("guess", "x9!kQz#7Lw"), ("hex", "0a" * 16)]
    assert credentials.masked(text) == 'é password: "[SECRET]" token=short [SECRET] passphrase = "[SECRET]" [SECRET]'
    assert credentials.guess_cost("password2019") < credentials.guess_cost("qzpxkv83hd1w") and credentials.guess_cost("") == 0
    assert [credentials.find(x) for x in ODD] == [[]] * len(ODD) and credentials.masked(None) is None


@pytest.mark.parametrize("unit", ["a", "ab", "x9!kQz#7", ")", "pass1234"])
def test_long_values_are_judged_whole_and_soon(unit):
    # Made-up values of 200,000 characters.
    value = unit * (200_000 // len(unit))
    begin = time.time()
    credentials.find(f"pwd={value} end")
    assert time.time() - begin < 20
    # A repeated part takes no more than guessing it once, symbol by symbol, and the number of repeats.
    assert credentials.guess_cost(unit * 40) <= sum(map(credentials._random_cost, unit)) + np.log10(40) + 1e-9


def test_named_values_are_found_whole():
    # All values are made up for this test.
    def values(text):
        return [text[s.value : s.end] for s in credentials.find(text) if s.kind == 3]

    assert values('password: "Tr0ub4d$r&3x9QzL"') == ["Tr0ub4d$r&3x9QzL"]
    assert values("pwd=kJhGtRwQzXcVbNmP, pwd=83920174650918") == ["kJhGtRwQzXcVbNmP", "83920174650918"]
    assert values("{'pwd': 'k7<Jh{Gt} Rw\"9Qz'}") == ["k7<Jh{Gt} Rw\"9Qz"]
    assert values('<a href="/?auth=kJh7GtRwQz9XcV">open the page</a>') == ["kJh7GtRwQz9XcV"]
    assert credentials.masked("password=abcdefgh12$tail99XyZ next") == "password=[SECRET] next"
    for text in ("pwd=${DATABASE_PWD_7x9Q}", "pwd: <your-own-7x9Qz-here>", "auth: authentication", '{"pwd":"short","user":"k7JhGtRw9Qz"}', 'f("Pwd: ", k7JhGtRw9Qz, "x")'):
        assert values(text) == []


def test_segmentations_are_distinct_and_decode_exactly(spark):
    pieces = segmentation.load()
    texts = ["the cat sat", " two  spaces\n\tx", "日本語 ▁ é𝄞", *ODD]
    encoded = segmentation.encode(documents(spark, texts), pieces, samples=3)
    decoded = segmentation.decode(encoded, pieces).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in decoded) and {r.doc_id for r in decoded} == set(range(len(texts)))
    ids = [(r.doc_id, tuple(r.ids)) for r in encoded.collect()]
    assert len(ids) == len(set(ids))


def test_document_segmentations_decode_to_their_text(spark, tmp_path):
    texts = ["the cat sat", *ODD]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = segmentation.document_segmentations(spark, str(tmp_path)).collect()
    hashes = {r.doc_id: r.hash for r in documents(spark, texts).selectExpr("doc_id", "xxhash64(coalesce(text, '')) as hash").collect()}
    assert {r.doc_id for r in found} == set(hashes) and all(r.text_hash == hashes[r.doc_id] for r in found)


def test_lattice_holds_all_segmentations_of_long_runs():
    pieces = segmentation.load()
    weight = dict(zip(pieces.ids.tolist(), np.log(pieces.weights).tolist(), strict=True))
    known = {pieces.surfaces[i]: weight[i] for i in weight}
    spaces = max((x for x in known if not x.strip(b" ")), key=len)
    for text in ("the" * 30, "0123456789abcdef" * 40, max(known, key=len).decode().strip() + "a", f"a{spaces.decode()}b"):
        data = f" {text}".encode()
        total = [-np.inf] * len(data) + [0.0]
        for i in reversed(range(len(data))):
            total[i] = np.logaddexp.reduce([known[data[i:j]] + total[j] for j in range(i + 1, len(data) + 1) if data[i:j] in known])
        (_, _, ids, log, _), _ = segmentation.sample(pieces, pa.array([text]), np.ones(1, np.uint64), 1)
        assert log[0] == pytest.approx(sum(weight[i] for i in ids.tolist()) - total[0])


def test_samples_follow_their_chances():
    count = 20_000
    first, second, _ = segmentation.sample(segmentation.load(), pa.array(["then"] * count), np.arange(count, dtype=np.uint64), 2)
    ways = [[tuple(ids[first[i] : first[i + 1]]) for i in range(count)] for _, first, ids, _, _ in (first, second)]
    chance = dict(zip(ways[0], np.exp(first[3]), strict=True)) | dict(zip(ways[1], np.exp(second[3]), strict=True))
    assert sum(chance.values()) == pytest.approx(1, abs=1e-4)
    assert not any(a == b for a, b in zip(*ways, strict=True))
    for way, own in chance.items():
        later = sum(p * own / (1 - p) for other, p in chance.items() if other != way)
        assert ways[0].count(way) / count == pytest.approx(own, abs=0.015)
        assert ways[1].count(way) / count == pytest.approx(later, abs=0.015)
