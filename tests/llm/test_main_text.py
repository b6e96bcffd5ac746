"""The leaves of odd markup, the network's slopes, and the main text of pages it has not seen."""

import time

import numpy as np
import pytest

from spendlens.llm import main_text as M


def texts(page):
    return [text for _, text, _ in M.leaves(page, M.Paths())]


def test_leaves_of_odd_markup():
    assert texts("<p>One <b>two</b>\n\t three<br>four&nbsp;&amp; &eacute;&#233;<p>five</p>six") == ["One two three four & éé", "five", "six"]
    assert texts("a < b<!-- no <p> --><script>if (a</b) '</p>'</script><STYLE>p{}</STYLE><div title='x>y'>c</div>") == ["a < b", "c"]
    assert texts("<ul><li>1<li>2</ul><hr>3</nothing>4<td>5<!DOCTYPE x>6<textarea>7") == ["1", "2", "3", "4", "567"]
    assert texts("") == texts("<p> </p><p>&nbsp;</p>") == texts("<!-- open <p>x</p>") == texts("<script>open <p>x</p>") == []
    (_, _, linked), (path, _, _) = M.leaves('<p><a href="/">menu</a></p><DIV Class="sideBar-left main"><p>x', paths := M.Paths())
    assert linked == 1 and paths.tags(path) == {"div", "p"} and set(paths.names[paths.parent[path]]) == {"<div>", "side", "bar", "left", "main"}


@pytest.mark.parametrize("part", ["<!--", "<script>", "<svg>", "<a b='", '<p class="', "</", "<", "<div>", "</div>", "<p>x", "&amp"])
def test_time_grows_with_the_page_alone(part):
    begin = time.time()
    list(M.leaves(part * (300_000 // len(part)), M.Paths()))
    assert time.time() - begin < 5


def test_slopes_agree_with_small_changes(monkeypatch):
    monkeypatch.setattr(M, "STATE", 3)
    random = np.random.default_rng(0)
    x, first, label = random.standard_normal((9, 4)), np.array([0, 2, 2, 7, 9]), random.integers(0, 2, 9)
    w = {"out": random.standard_normal(6), "bias": np.zeros(1)}
    for side in "fb":
        w |= {"x" + side: random.standard_normal((4, 12)), "h" + side: random.standard_normal((3, 12)), "b" + side: random.standard_normal(12)}

    def loss():
        states = np.concatenate([M._read(w, side, x, M._turns(first, side == "b")) for side in "fb"], axis=1)
        chance = M._sigmoid(states @ w["out"] + w["bias"])
        return -np.mean(np.log(np.where(label > 0, chance, 1 - chance)))

    for name, slope in M._slopes(w, x, first, label).items():
        at = tuple(random.integers(n) for n in w[name].shape)
        w[name][at] += 1e-2
        above = loss()
        w[name][at] -= 2e-2
        assert slope[at] == pytest.approx((above - loss()) / 2e-2, abs=2e-3)


def words(random, size):
    return " ".join(random.choice("river stone cloud table window garden paper silver morning engine".split(), size)).capitalize() + "."


def page(random, own):
    blocks = [words(random, 1 + random.integers(40)) for _ in range(6)]
    around = f'<nav><ul><li><a href="/">{words(random, 1)}</a></li></ul></nav><div class="cookie-notice">{words(random, 9)}</div>'
    comments = f'<div id="comments"><div class="comment"><p>{words(random, 30)}</p></div></div><footer>&copy; {words(random, 3)}</footer>'
    return f"<html><body>{around}<{own}>{''.join(f'<p>{x}</p>' for x in blocks)}</{own.split()[0]}>{comments}</body></html>", "\n".join(blocks)


def test_main_text_of_unseen_pages(spark, tmp_path):
    random = np.random.default_rng(4)
    made = [page(random, own) for own in ["article", "main", 'div class="post-content"', 'section class="entry"'] * 30]
    rows = [(i, f"http://h.example/{i}", markup, "clash") for i, (markup, _) in enumerate(made)]
    odd = [(900, None, None, "clash"), (901, "", "", "clash"), (902, "u", "<script>x", "clash"), (None, "u", made[0][0], "clash"), (0, "http://h.example/0", made[0][0], "clash")]
    spark.createDataFrame(rows + odd, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    found = M.page_texts(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + len(odd) and all(r.n_chars == len(r.text) for r in found)
    right = sum(r.text == made[r.page_id][1] for r in found if r.page_id is not None and r.page_id < 900)
    assert right >= 0.95 * len(rows)
    assert all(r.text == "" for r in found if r.page_id in (900, 901, 902))


def test_empty_table(spark):
    rows = spark.createDataFrame([], "page_id long, html string")
    assert M.extract(rows, M.fit(M.sample(rows), composed=20, passes=1)).count() == 0
