"""Labelled pages in many layouts, to train the extraction of main text on.

The pages are made up: invented words stand in the places where sites put
their articles, menus, notices, adverts, forms and reader comments, so a model
learns from the markup and the look of blocks, not from a language.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

#: Names that sites give, as classes or ids, to the elements around and inside an article.
MENUS = "nav menu navbar navigation breadcrumb breadcrumbs pagination toc links tabs".split()
HEADERS = "header masthead topbar banner logo branding toolbar".split()
FOOTERS = "footer bottom copyright legal colophon imprint".split()
SIDEBARS = "sidebar aside widget related recommended trending popular archive tags share social author".split()
NOTICES = "cookie cookies consent gdpr notice alert popup modal overlay paywall newsletter subscribe".split()
ADVERTS = "ad ads advert advertisement sponsor sponsored promo promotion adsbygoogle outbrain taboola".split()
COMMENTS = "comment comments reply replies disqus respond discussion feedback".split()
ARTICLES = "content article post entry main story body text page".split()


class _Writer:
    def __init__(self, seed: int):
        self.pick = random.Random(seed)
        self.main: set[str] = set()

    def words(self, least: int, most: int) -> str:
        return " ".join("".join(self.pick.choice("aeiou") + self.pick.choice("bdklmnrst") for _ in range(
            self.pick.randint(1, 4))) for _ in range(self.pick.randint(least, most)))

    def sentence(self, least: int = 3, most: int = 60) -> str:
        return self.words(least, most).capitalize() + self.pick.choice(["."] * 8 + ["!", "?", ""])

    def kept(self, text: str) -> str:
        self.main.add(text)
        return text

    def named(self, tag: str, names: list[str], inner: str, plain: float = 0.0) -> str:
        if self.pick.random() < plain:
            return f"<{tag}>{inner}</{tag}>"
        name = self.pick.choice(names)
        if self.pick.random() < 0.3:
            name += self.pick.choice(["-box", "-wrap", " container", "-item", "_list"])
        return f'<{tag} {self.pick.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>'

    def links(self) -> str:
        items = [f'<a href="/{k}">{self.words(1, 3)}</a>' for k in range(self.pick.randint(2, 7))]
        return self.pick.choice(["<ul><li>" + "</li><li>".join(items) + "</li></ul>", " ".join(items)])

    def prose(self, least: int = 1, most: int = 2) -> str:
        texts = [self.sentence() for _ in range(self.pick.randint(least, most))]
        return self.pick.choice([" ".join(texts), "".join(f"<p>{t}</p>" for t in texts)])

    def form(self) -> str:
        return (f"<form><label>{self.words(1, 3)}</label><input name=q><p>{self.sentence(2, 12)}</p>"
                f"<button>{self.words(1, 2)}</button></form>")

    def extra(self) -> str:
        """Something that is not main text, as it also stands between the paragraphs of an article."""
        kinds: list[Callable[[], str]] = [
            lambda: self.named(self.pick.choice(["div", "aside", "section"]), ADVERTS, self.prose()),
            lambda: self.named(self.pick.choice(["div", "aside"]), SIDEBARS,
                               self.pick.choice([self.links, self.prose])(), 0.0),
            lambda: f"<aside>{self.pick.choice([self.links, self.prose])()}</aside>",
            lambda: self.named(self.pick.choice(["div", "section", "p"]), NOTICES, self.sentence()),
            lambda: self.named("nav", MENUS, self.links(), 0.5),
            lambda: self.named(self.pick.choice(["div", "ul"]), MENUS, self.links()),
            self.form,
            lambda: f"<button>{self.words(1, 3)}</button>",
        ]
        return self.pick.choice(kinds)()

    def comments(self) -> str:
        entries = "".join(self.named(self.pick.choice(["div", "li", "article"]), COMMENTS, self.prose())
                          for _ in range(self.pick.randint(1, 4)))
        heading = f"<h3>{self.words(1, 3)}</h3>" if self.pick.random() < 0.5 else ""
        return self.named(self.pick.choice(["div", "section", "ol"]), COMMENTS, heading + entries)

    def article(self) -> str:
        parts = [f"<h1>{self.kept(self.sentence(1, 14))}</h1>"] if self.pick.random() < 0.9 else []
        for _ in range(self.pick.randint(1, 9)):
            kind, text = self.pick.random(), self.kept(self.sentence(1, 80))
            if kind < 0.75:
                parts.append(f"<p>{text}" + self.pick.choice(["</p>", "</p>", "</p>", ""]))
            elif kind < 0.80:
                parts.append(f"<p><b>{text}<br>")
            elif kind < 0.85:
                parts.append(f"<h2>{text}</h2>")
            elif kind < 0.90:
                parts.append(f"<ul><li>{text}</li><li>{self.kept(self.sentence(1, 20))}</li></ul>")
            elif kind < 0.95:
                parts.append(f"<blockquote>{text}</blockquote>")
            else:
                parts.append(f"<table><tr><td>{text}</td><td>{self.kept(self.words(1, 4))}</td></tr></table>")
            if self.pick.random() < 0.08:
                parts.append(self.extra())
        if self.pick.random() < 0.15:
            parts.append(self.comments())
        inner = "".join(parts)
        shape = self.pick.random()
        if shape < 0.5:
            return f"<article>{inner}</article>"
        if shape < 0.65:
            return f"<main>{inner}</main>"
        if shape < 0.75:
            return f"<main><article>{inner}</article></main>"
        return self.named("div", ARTICLES, inner, 0.1)

    def page(self) -> str:
        before = [lambda: f"<header>{self.prose(1, 1)}{self.links()}</header>",
                  lambda: self.named("div", HEADERS, self.pick.choice([self.links, self.prose])()),
                  lambda: f"<nav>{self.links()}</nav>", self.extra]
        after = [self.comments, self.extra, lambda: f"<footer>{self.sentence()}</footer>",
                 lambda: f"<footer>{self.links()}{self.prose()}</footer>",
                 lambda: self.named("div", FOOTERS, self.pick.choice([self.links, self.sentence])())]
        body = [f() for f in self.pick.sample(before, self.pick.randint(0, 4))] + [self.article()]
        body += [f() for f in self.pick.sample(after, self.pick.randint(0, 4))]
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{''.join(body)}</body></html>"


def labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, set[str]]]:
    """``count`` pages, each with the texts of the blocks that are its main text."""
    for k in range(count):
        writer = _Writer(seed * 1_000_003 + k)
        yield writer.page(), writer.main
