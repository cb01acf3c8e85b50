"""The article's exact text out of pages in many layouts."""

from __future__ import annotations

import pytest

from gridforce.llm.html_text import TreeModel, labelled_pages

#: Made-up prose: a title and paragraphs of 12 to 60 words.
BLOCKS = ["A title of some words", *(" ".join(["several", "plain", "words"] * n) for n in (10, 20, 4, 15, 6))]
TITLE, *PARAGRAPHS = (f"<p>{x}</p>" if k else f"<h1>{x}</h1>" for k, x in enumerate(BLOCKS))
ARTICLE = TITLE + "".join(PARAGRAPHS)
MENU = "<nav><ul><li><a href=x>Home</a></li><li><a href=x>News</a></li></ul></nav>"
LINKS = "<a href=x>Home</a><br><a href=x>News</a>"
END = "<footer>All rights reserved</footer>"

LAYOUTS = {
    "named after a sidebar": f'<body>{MENU}<article class="has-sidebar">{ARTICLE}</article>{END}',
    "named like a sidebar": f'<body>{MENU}<article class="sidebar-right">{ARTICLE}</article>{END}',
    "div without a name": f"<body>{MENU}<div>{ARTICLE}</div>{END}",
    "only a div": f"<body><div>{ARTICLE}</div></body>",
    "directly in the body": f"<body>{MENU}{ARTICLE}{END}</body>",
    "nothing but the article": f"<html><head><title>t</title></head><body>{ARTICLE}</body></html>",
    "no body": ARTICLE,
    "open head": f"<head><title>t</title><body>{MENU}<main>{ARTICLE}</main>{END}",
    "page in a form": f"<body><form><input type=hidden>{MENU}<article>{ARTICLE}</article>{END}</form>",
    "body in a form": f"<body><form><input type=hidden>{ARTICLE}</form>",
    "small forms": f"<body><form><input><button>Go</button> Search here</form><article>{ARTICLE}</article><form><p>Get our letter</p><input></form>",
    "table": f"<body><table><tr><td colspan=2>Name of the site</td></tr><tr><td>{LINKS}</td><td>{ARTICLE}</td></tr></table>",
    "nested boxes": f"<body><div><div>{MENU}</div><div><div>{ARTICLE}</div></div><div>{LINKS}</div></div>{END}",
    "a box for each paragraph": f"<body>{MENU}<div class=wrap>{TITLE}{''.join(f'<div>{x}</div>' for x in PARAGRAPHS)}</div>{END}",
    "sections": f"<body>{MENU}<article>{TITLE}{''.join(f'<section>{x}</section>' for x in PARAGRAPHS)}</article>{END}",
    "reader comments": f"<body>{MENU}<article>{ARTICLE}</article><div class=comments><div class=comment>{PARAGRAPHS[1]}</div></div>{END}",
}


@pytest.fixture(scope="module")
def model():
    return TreeModel(labelled_pages())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_found_whole_in_every_layout(model, layout):
    assert model.text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)


def test_formulas_and_hidden_elements_do_not_split_a_paragraph(model):
    formula = "<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>"
    page = f"<article>{TITLE}<p>Let {formula} be <svg><g><path/></g><text>no</text></svg>the <script>1</script>number of things that we count.</p></article>"
    assert model.text(page).split("\n\n")[1:] == ["Let x=1 be the number of things that we count."]


def test_tables_of_figures_stay_in_the_article(model):
    rows = "<tr><td>Rome</td><td><a href=x>rome</a></td></tr>" * 3
    page = f"<body>{MENU}<article>{ARTICLE}<table>{rows}</table></article>{END}"
    assert model.text(page).split("\n\n")[len(BLOCKS):] == ["Rome", "rome"] * 3
