import random
import time
from functools import lru_cache

import pytest

from conftest import sentence
from shopgrid.llm.wrappers import PageTree, Shape, main_text, marks_template, match_trees

PAGE = "page_id long, url string, html string, host string, text string, slots int"


def page(title, paragraphs, menu):
    """Made up for the test: a template with a notice that no tag or name marks."""
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (f"<html><head><title>{title}</title><style>p {{}}</style><script>if (a < b) '<p>no</p>'</script></head><body>"
            f"<div><ul><li><a href='/a'>{menu}</a></li><li><a href='/b'>More {menu}</a></li></ul></div><div><p>You read this page for free.</p></div>"
            f"<div><h1>{title}</h1>{body}</div><div class='comments'><p>{menu} said a reader</p></div><footer>Since 1999</footer></body></html>")


def test_varying_slots_are_the_content(spark):
    rng = random.Random(7)
    rows, want = [], {}
    for i in range(12):
        title, paragraphs = sentence(rng, 3), [sentence(rng, rng.randint(4, 30)) for _ in range(rng.randint(1, 5))]
        rows.append((i, f"https://News.example.org/{i}", page(title, [f"  {p}\n <b>&amp; caf&eacute;</b>" for p in paragraphs], sentence(rng, 2)), None, None, 1))
        want[i] = " ".join([title, *(f"{p} & café" for p in paragraphs)])
    found = {r.page_id: (r.text, r.n_chars) for r in main_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert found == {i: (t, len(t)) for i, t in want.items()}


def test_long_notices_on_short_pages_are_template(spark):
    rng = random.Random(8)
    notice, texts = sentence(rng, 60), [sentence(rng, 12) for _ in range(12)]
    rows = [(i, f"https://short.example.org/{i}", f"<div><p>{notice}</p></div><div><h1>{t}</h1></div>", None, None, 1) for i, t in enumerate(texts)]
    # most pages of another host are copies of one article, which is no template
    article = sentence(rng, 40)
    rows += [(20 + i, f"https://copies.example.org/{i}", f"<div><h1>{article if i < 8 else texts[i]}</h1></div>", None, None, 1) for i in range(12)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert found == dict(enumerate(texts)) | {20 + i: article if i < 8 else texts[i] for i in range(12)}


def test_odd_rows(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    htmls = [(1, None), (2, ""), (3, "no markup at all"), (4, "<p>open <p>twice"), (4, "<p>open <p>twice"), (None, "<article>one</article>"), (5, deep), (6, "<script>only()</script>"), (7, "<p>" + "long " * 200_000 + "</p>"), (8, "<!-- <p>a</p> --><p>b<![CDATA[c]]></p></div></p>")]
    rows = [(i, None if k % 2 else "not a url", h, None, None, None) for k, (i, h) in enumerate(htmls)]
    found = sorted(((r.page_id, r.text) for r in main_text(spark.createDataFrame(rows, PAGE)).collect()), key=str)
    want = [(1, ""), (2, ""), (3, "no markup at all"), (4, "open twice"), (4, "open twice"), (None, "one"), (5, "deep"), (6, ""), (7, ("long " * 200_000).strip()), (8, "b")]
    assert found == sorted(want, key=str)
    assert main_text(spark.createDataFrame([], PAGE)).count() == 0


@pytest.mark.parametrize("article", [
    "<article><div class='entry-header'><h1>{}</h1></div><p>{}</p></article>",
    "<article><h1>{}</h1><section id='social-security'><p>{}</p></section></article>",
    "<article class='post share-price'><h1>{}</h1><p>{}</p></article>"])
def test_names_of_content_do_not_hide_it(spark, article):
    rng = random.Random(9)
    texts = [(sentence(rng, 4), sentence(rng, 30)) for _ in range(12)]
    rows = [(i, f"https://named.example.org/{i}", f"<nav><a href='/'>Home</a></nav>{article.format(*t)}<div class='cookie-banner'>We use {t[0]}</div>", None, None, 1) for i, t in enumerate(texts)]
    assert {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGE)).collect()} == {i: " ".join(t) for i, t in enumerate(texts)}


def test_names_that_mark_template():
    assert all(marks_template("div", name) for name in ("ad", "x comments", "site-footer", "mainNav", "COOKIE_banner", "share-buttons"))
    assert not any(marks_template("div", name) for name in ("", "entry-header", "social-security", "share-price", "adult", "notice-of-meeting", "main content"))


def test_marks_count_at_any_depth():
    tree = PageTree("<div>" * 200 + "<p>text</p><nav><div><p>menu</p></div>more</nav>rest" + "</div>" * 200)
    assert [(text, node.label.endswith("!")) for node, text, _ in tree.found] == [("text", False), ("menu", True), ("more", True), ("rest", False)]


def most_in_common(a, b):
    """The best match by trying all choices."""
    @lru_cache(None)
    def trees(i, j):
        return 1 + lists(tuple(a.children[i]), tuple(b.children[j])) if a.labels[i] == b.labels[j] else 0

    @lru_cache(None)
    def lists(x, y):
        if not x or not y:
            return 0
        here = trees(x[0], y[0])
        return max(lists(x[1:], y), lists(x, y[1:]), here + lists(x[1:], y[1:]) if here else 0)

    return trees(0, 0)


def test_alignment_equals_a_search_through_all_matches():
    rng = random.Random(6)

    def tree(depth):
        return rng.choice("ab") + "(" + ",".join(tree(depth - 1) for _ in range(rng.randint(0, 4) if depth else 0)) + ")"

    for _ in range(300):
        page, wrapper = (Shape("r(" + ",".join(tree(2) for _ in range(rng.randint(0, 5))) + ")") for _ in range(2))
        slots = match_trees(page, wrapper)
        used = [(i, j) for i, j in enumerate(slots) if j >= 0]
        assert len(used) == most_in_common(page, wrapper)
        assert sorted(j for _, j in used) == [j for _, j in used] and all(page.labels[i] == wrapper.labels[j] for i, j in used)
        assert all(slots[parent] == other for parent, children in enumerate(page.children) for c in children if slots[c] >= 0
                   for other in [next(k for k, own in enumerate(wrapper.children) if slots[c] in own)])


def test_long_lists_are_aligned_far_from_their_diagonal():
    shared = [f"c{i}()" for i in range(300)]
    page, wrapper = Shape("r(" + ",".join(["a()", "b()"] * 200 + shared) + ")"), Shape("r(" + ",".join(shared + ["x()", "y()"] * 200) + ")")
    assert match_trees(page, wrapper) == [0] + [-1] * 400 + list(range(1, 301))


def test_long_lists_are_aligned_in_time_that_follows_their_length():
    rng = random.Random(7)
    lists = lambda n: Shape("r(" + ",".join(rng.choice(("h2()", "p()", "p(b())", "ul(li())")) for _ in range(n)) + ")")
    page, wrapper = lists(6000), lists(5000)
    start = time.process_time()
    slots = match_trees(page, wrapper)
    assert time.process_time() - start < 20
    assert sum(slot >= 0 for slot in slots) > 4000
