"""Labelled web pages to train the main-text model on, composed by rule.

The pages are made up: common layouts with words of no meaning, and the class
names that sites give to the parts of a page.  ``data-main-text`` labels an
element and all it holds.
"""

from __future__ import annotations

import random

MAIN_NAMES = ("article content post entry story main body text article-body post-content entry-content story-text "
              "main-content page-content article__text blog-post prose").split()
OTHER_NAMES = ("ad ads advert advertisement banner sponsored promo sidebar widget menu nav navbar breadcrumb header "
               "masthead footer copyright legal notice cookie consent alert popup modal newsletter subscribe signup form "
               "login search share social related recommended trending tags comments comment replies reply discussion "
               "disqus reader-comments user-comment pagination skip-link author-box").split()
SYLLABLES = "ka lo mi ren tu sa vel dor in pe".split()


def labelled_pages(n: int = 1500, seed: int = 7) -> list[str]:
    r = random.Random(seed)

    def words(a: int, b: int) -> str:
        return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(r.randint(a, b)))

    def name(names: list[str]) -> str:
        return f' {r.choice(["class", "class", "id"])}="{r.choice(names)}"'

    def paragraph() -> str:
        inner = r.choice(["{}", "{}", "{}", "<b>{}</b>", "{} <a href='#'>link</a> more"]).format(words(1, 60) + ".")
        return r.choice(["<p>{}</p>"] * 6 + ["<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>",
                                            "<table><tr><td>{}</td></tr></table>", "<h2>{}</h2>", "<h3>{}</h3>",
                                            "<div>{}</div>", "<section><p>{}</p></section>",
                                            "<figure><figcaption>{}</figcaption></figure>"]).format(inner)

    def links() -> str:
        return "<ul>" + "".join(f"<li><a href='#'>{words(1, 2)}</a></li>" for _ in range(r.randint(2, 7))) + "</ul>"

    def other() -> str:
        """A part that is no main text; some look like text."""
        tag = r.choice(["nav", "header", "footer", "aside", "form", "div", "div", "div", "div", "section"])
        names = name(OTHER_NAMES) if tag in ("div", "section") or r.random() < 0.3 else ""
        inner = r.choice([links, lambda: words(2, 30), lambda: f"<p>{words(2, 40)}.</p>",
                          lambda: f"<h3>{words(1, 3)}</h3><p>{words(5, 40)}.</p>", lambda: f"<div>{words(3, 30)}.</div>",
                          lambda: f"<article><p>{words(5, 30)}.</p></article>" if "comment" in names else words(1, 9)])()
        return f'<{tag}{names} data-main-text="0">{inner}</{tag}>'

    pages = []
    for _ in range(n):
        tag = r.choice(["article"] * 3 + ["main", "div", "section"])
        names = name(MAIN_NAMES) if tag in ("div", "section") or r.random() < 0.4 else ""
        parts = [f"<h1>{words(2, 9)}</h1>"] * (r.random() < 0.8) + [paragraph() for _ in range(r.randint(1, 9))]
        for _ in range(r.choice([0, 0, 1, 2])):
            parts.insert(r.randint(1, len(parts)), other())
        if r.random() < 0.15:  # no element around the main text
            tag, names, parts = "", "", [p.replace("<h1", '<h1 data-main-text="1"').replace("<p", '<p data-main-text="1"')
                                         for p in parts if p.startswith(("<h1", "<p>"))]
        main = "".join(parts) if not tag else f'<{tag}{names} data-main-text="1">{"".join(parts)}</{tag}>'
        around = [other() for _ in range(r.randint(1, 5))]
        around.insert(r.randint(0, len(around)), main)
        body = "".join(around)
        if r.random() < 0.4:
            body = f'<div{r.choice(["", " class=container", " id=wrapper", " id=page"])} data-main-text="0">{body}</div>'
        pages.append(f'<html data-main-text="0"><body>{body}</body></html>')
    return pages
