"""Made-up web pages whose blocks are marked as main content or not.

They cover common layouts: semantic elements or plain ones with telling class
names, several kinds of boilerplate before, inside and after the article.
"""

from __future__ import annotations

import random

#: The attribute that holds a block's label; blocks inside it share the label.
LABEL = "data-content"

WORDS = "the of a report village river harvest winter road market and to in with local new plan water people story about garden light early train".split()
#: Opening tags around the main text. Often they do not tell what is inside, or there are none.
PLAIN = ["", "", "", "<div>", "<div>", "<section>", "<td>"]
CONTAINERS = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">', '<div class="post-content">', '<div class="entry-content">', '<div class="article-body">',
              '<div class="story text">', '<section class="article">', '<div class="main">', "<div>", '<div class="page"><article>', '<td class="content">', '<div class="post">', '<article class="post">']
#: Kinds of boilerplate: opening tag, and whether it holds links, sentences or a form.
ASIDES = [("<nav>", "links"), ("<header>", "links"), ("<header>", "short"), ("<footer>", "short"), ("<footer>", "links"), ("<aside>", "links"), ("<aside>", "sentences"), ("<form>", "form"),
          *[(f'<div class="{name}">', kind) for kind, names in {
              "links": "menu navbar navigation nav breadcrumb breadcrumbs sidebar related tags social share footer header links pagination pager topbar widget recommended toc",
              "sentences": "ad ads advert advertisement sponsored promo banner sidebar comment comments notice cookie consent newsletter disclaimer popup modal alert widget related author-bio",
              "short": "ad ads cookie-notice footer header copyright banner login subscribe notice alert legal meta byline share",
              "form": "search login newsletter subscribe comment-form contact signup"}.items() for name in names.split()],
          *[(f'<{tag} id="{name}">', "sentences") for tag, name in (("div", "comments"), ("section", "comments"), ("div", "disqus-thread"), ("div", "sidebar"), ("div", "cookie-banner"), ("ul", "comments"), ("ol", "comment-list"))],
          *[(f'<section class="{name}">', "sentences") for name in ("comments", "reader-comments", "related", "newsletter", "responses", "replies", "discussion")]]
ROLES = [('<div role="navigation">', "links"), ('<div role="banner">', "short"), ('<div role="complementary">', "sentences"), ('<div role="contentinfo">', "short"), ('<div role="dialog">', "sentences")]


def _close(opening: str) -> str:
    return "".join(f"</{tag.split()[0].rstrip('>')}>" for tag in reversed(opening.split("<")[1:]))


def _mark(opening: str, label: int) -> str:
    return opening.replace(">", f' {LABEL}="{label}">', 1)


def labelled_pages(count: int = 200, seed: int = 3) -> list[str]:
    """Compose ``count`` pages; the same seed gives the same pages."""
    rng = random.Random(seed)
    kinds = ASIDES + ROLES

    def sentence(low: int = 4, high: int = 22) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(low, high))).capitalize() + "."

    def paragraph() -> str:
        text = " ".join(sentence() for _ in range(rng.choice((1, 1, 2, 4))))
        return f'{text} <a href="/x">{rng.choice(WORDS)}</a> {sentence()}' if rng.random() < 0.15 else text

    def aside(opening: str, kind: str) -> str:
        links = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in rng.choices(WORDS, k=rng.randint(3, 9)))
        body = {"links": lambda: f"<ul>{links}</ul>", "short": lambda: f"&copy; {sentence(2, 9)}", "form": lambda: f"<label>{rng.choice(WORDS)}</label><input><p>{sentence(2, 6)}</p>",
                "sentences": lambda: rng.choice((sentence(), "".join(f"<p>{paragraph()}</p>" for _ in range(rng.randint(1, 4))), "".join(f"<div><b>{rng.choice(WORDS)}</b><p>{paragraph()}</p></div>" for _ in range(3))))}[kind]()
        return f"{_mark(opening, 0)}{body}{_close(opening)}"

    def article(opening: str) -> str:
        parts = [f"<h1>{sentence(2, 9)}</h1>"] * (rng.random() < 0.8)
        for _ in range(rng.randint(1, 9)):
            item = rng.random()
            parts.append(f"<p>{paragraph()}</p>" if item < 0.7 else f"<h2>{sentence(1, 5)}</h2>" if item < 0.78 else f"<blockquote><p>{paragraph()}</p></blockquote>" if item < 0.84
                         else f"<ul>{''.join(f'<li>{sentence(2, 9)}</li>' for _ in range(3))}</ul>" if item < 0.9 else f"<div>{paragraph()}</div>" if item < 0.95
                         else f"<table><tr><td>{sentence(1, 4)}</td><td>{sentence(1, 4)}</td></tr></table>" if item < 0.97 else f"<pre>{sentence()}</pre>")
        if rng.random() < 0.35:
            parts.insert(rng.randint(1, len(parts)), aside(*rng.choice(kinds)))
        return f"{_mark(opening, 1)}{''.join(parts)}{_close(opening)}"

    pages = []
    for _ in range(count):
        if rng.random() < 0.06:
            # Now and then a page is nothing but its text.
            pages.append(f'<body {LABEL}="1">{paragraph()}</body>')
            continue
        before, after = ([aside(*rng.choice(kinds)) for _ in range(rng.randint(1, 4))] for _ in range(2))
        opening = rng.choice(PLAIN if rng.random() < 0.5 else CONTAINERS)
        # Without an element of its own, the text belongs to whatever holds the whole page.
        holder = int(not opening)
        body = "".join([*before, article(opening), *after])
        if rng.random() < 0.3:
            body = f'<div class="{rng.choice(("wrapper", "container", "page", "site"))}" {LABEL}="{holder}">{body}</div>'
        pages.append(f'<html><body {LABEL}="{holder}">{body}</body></html>')
    return pages
