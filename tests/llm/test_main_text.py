import pytest

from procurelens.llm import main_text as mt
from procurelens.llm.page_blocks import blocks, labelled_pages

STORY = ["A new bridge", "It spans the bay & opens in May.", "Tolls stay low.", "Work took four years, two more than planned."]


def page(before, after, wrap=("<article>", "</article>")):
    inner = f"<h1>{STORY[0]}</h1><p>It  spans\nthe <i>bay</i> &amp; opens&#32;in May.<p>{STORY[2]}</p><div>{STORY[3]}</div>"
    return f"<!DOCTYPE html><html><head><title>x</title></head><body>{before}{wrap[0]}{inner}{wrap[1]}{after}</body></html>"


@pytest.mark.parametrize("before, after, wrap", [
    ("<nav><a href='/'>Start</a></nav>", "<footer>Imprint of the Bay Times.</footer>", ("<article>", "</article>")),
    ("<div class='main-menu'><a>Start</a></div>", "<div class=comments><p>Nice bridge, well done all!</p></div>", ("<div class=content>", "</div>")),
    ("<script>if (a<b) 'text';</script><style>p{}</style>", "<aside><p>Ten other bridges you should see.</p></aside>", ("<main>", "</main>")),
    ("<div class='cookie-banner'><p>We value your privacy.</p></div>", "<form><label>Your name</label></form>", ("<main><article>", "</article></main>")),
    ("<!-- <p>old text</p> --><div class=ad>Cheap paint for bridges, today only.</div>", "", ("<article>", "")),
])
def test_layouts_that_were_not_learned(before, after, wrap):
    assert mt.main_text(page(before, after, wrap), mt.default_field()) == "\n".join(STORY)


@pytest.mark.parametrize("attributes, hidden", [
    ('style="overflow:hidden"', False), ("class='overflow-hidden'", False), ('title="The hidden valley"', False), ("data-hidden=no", False),
    ('aria-hidden="false"', False), ('title="display: none"', False), ("hidden", True), ('class=a HIDDEN=""', True), ("aria-hidden=true", True),
    ('style="color:red; display : none !important"', True),
])
def test_only_real_attributes_hide_an_element(attributes, hidden):
    assert [b.text for b in blocks(f"<div {attributes}><p>Text</p></div>")] == ([] if hidden else ["Text"])


@pytest.mark.parametrize("markup", [
    "<head><title>x</title><body><p>Text</p>", "<head><meta charset=utf-8><style>p{}</style><title>x</title><p>Text</p>", "<title>x</title><p>Text",
    "<head><title>x</title>\n<link href=a></head><body>Text", "<head><title>x</title>Text", '<svg class="icon" /><p>Text</p>',
    "<p><svg/>Text</p><svg><text>x</text></svg>", "<svg viewBox='0 0 1 1'><path d='M0' /><text>x</text></svg>Text", "<svg-icon></svg-icon><p>Text</p>",
])
def test_skipped_elements_end_where_browsers_end_them(markup):
    assert [b.text for b in blocks(markup)] == ["Text"]


def test_learned_pages_are_decoded_without_mistakes():
    for markup in labelled_pages():
        chain = blocks(markup)
        assert mt.default_field().decode(chain) == [b.labelled for b in chain]


def test_viterbi_finds_the_best_of_all_labellings():
    field = mt.default_field()
    chain = blocks(labelled_pages()[4])[:9]
    scores = field.scores(chain)

    def total(labels):
        return sum(s[x] for s, x in zip(scores, labels)) + sum(field.move[a, b] for a, b in zip(labels, labels[1:]))

    best = max((tuple(n >> i & 1 for i in range(len(chain))) for n in range(2 ** len(chain))), key=total)
    assert tuple(map(int, field.decode(chain))) == best


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, page("", ""), "x"), (4, page("", ""), "x"), (None, "<article><p>Only &eacute; text.", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in mt.extract(pages).collect()}
    assert found == {1: "", 2: "", 3: "", 4: "\n".join(STORY), None: "Only é text."}
    assert mt.extract(pages.limit(0)).count() == 0
    long_page = "<article>" + "<p>A sentence of some length.</p>" * 100_000
    assert mt.main_text(long_page, mt.default_field()).count("\n") == 99_999


def test_quotes_outside_values_are_ordinary_characters():
    page = """<p title=Don't>one</p><p class="a"">two</p><p title=5">three</p><p title = 'a>b' x>four</p><p title="it's>">five</p>"""
    assert [b.text for b in blocks(page)] == ["one", "two", "three", "four", "five"]


def test_deep_and_long_pages_take_linear_time():
    deep = "<div class=x>" * 100_000 + "inside" + "</div>" * 50_000 + "after"
    assert [b.text for b in blocks(deep)] == ["inside", "after"]
    assert len(blocks("<div><i>" * 20_000 + "<p>x</p>" * 20_000)) == 20_000
    assert blocks("<a b=" * 100_000) == []
