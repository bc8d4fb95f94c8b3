"""Web page layouts with known main text, made up to train the page extractor.

Real pages come without labels.  These pages are put together from the parts
that sites use, under the names that sites give them, with random words as
text.  Main text is made of words that start with ``MAIN``.
"""

from __future__ import annotations

import random

MAIN = "Q"

PARTS = {
    "menu": (["nav", "div", "ul"], ["nav", "navbar", "menu", "main-menu", "navigation", "breadcrumbs", "top-nav", "toc", "pagination"]),
    "header": (["header", "div"], ["header", "site-header", "masthead", "topbar", "branding", "page-header"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "bottom", "colophon", "legal"]),
    "side": (["aside", "div", "section"], ["sidebar", "widget", "related", "right-rail", "recommended", "popular-posts", "side"]),
    "notice": (["div", "section", "p"], ["cookie-notice", "cookie-banner", "notice", "alert", "consent", "gdpr", "newsletter", "subscribe", "modal", "popup"]),
    "advert": (["div", "aside", "section", "p"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner-ad", "ad-slot"]),
    "form": (["form"], ["search", "login", "signup", "contact-form", ""]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "respond", "discussion", "replies", "reader-comments"]),
    "share": (["div", "ul"], ["share", "social", "share-buttons", "follow-us", "tags"]),
}
ARTICLES = [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "post-content"),
            ("div", "article-body"), ("div", "entry-content"), ("section", "story"), ("div", "main-text"), ("div", "text"), ("div", "")]
WRAPPERS = ["container", "wrapper", "page", "layout", "row", "site", ""]


class Layouts:
    """Makes one labelled page after another; equal seeds make equal pages."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int, mark: str = "") -> str:
        r = self.random
        out = []
        for _ in range(r.randint(low, high)):
            out.append(mark + "".join(r.choices("etaoinshrdlu", k=r.randint(1, 8))) + r.choice(["", "", "", "", "", ",", "."]))
        return " ".join(out)

    def element(self, tag: str, name: str, inner: str) -> str:
        key = self.random.choice(["class", "class", "id"])
        return f'<{tag} {key}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def part(self, kind: str) -> str:
        r = self.random
        tags, names = PARTS[kind]
        tag, name = r.choice(tags), r.choice([*names, ""] if kind in ("menu", "header", "footer", "side") else names)
        if tag in ("div", "p", "section", "ul", "ol") and not name:
            name = r.choice([n for n in names if n])
        if kind in ("menu", "share"):
            items = [f'<a href="#">{self.words(1, 3)}</a>' for _ in range(r.randint(2, 9))]
            listed = "".join(f"<li>{i}</li>" for i in items)
            return self.element(tag, name, listed if tag in ("ul", "ol") else f"<ul>{listed}</ul>" if r.random() < .7 else " ".join(items))
        if kind == "comments":
            inner = "".join(f"<{'li' if tag == 'ol' else 'div'}><p>{self.words(3, 60)}</p></{'li' if tag == 'ol' else 'div'}>"
                            for _ in range(r.randint(1, 6)))
            return self.element(tag, name, ("<h3>" + self.words(1, 3) + "</h3>" if tag != "ol" else "") + inner)
        if kind == "form":
            return self.element(tag, name, f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>")
        inner = self.words(2, 40)
        if kind == "header" and r.random() < .5:
            inner = f"<h1>{self.words(1, 4)}</h1>" + (self.part("menu") if r.random() < .5 else "")
        if kind == "footer":
            inner = "&copy; " + inner
        if tag != "p" and r.random() < .4:
            inner = f"<h3>{self.words(1, 4)}</h3><p>{inner}</p>"
        return self.element(tag, name, inner)

    def article(self) -> str:
        r = self.random
        heading = f"<h1>{self.words(2, 12, MAIN)}</h1>"
        if r.random() < .25:
            heading = f"<header>{heading}<p>{self.words(2, 8, MAIN)}</p></header>"
        parts = [heading] if r.random() < .85 else []
        for _ in range(r.choice([1, 1, 2, 3, 5, 8, 14])):
            text, kind = self.words(1, r.choice([6, 30, 120]), MAIN), r.random()
            if kind < .75:
                parts.append(f"<p>{text}</p>")
            elif kind < .83:
                parts.append(f"<h2>{self.words(1, 6, MAIN)}</h2><p><b>{text}</b>")
            elif kind < .9:
                parts.append("<ul>" + "".join(f"<li>{self.words(1, 12, MAIN)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < .95:
                parts.append(f"<blockquote><p>{text}</p></blockquote>")
            else:
                parts.append(f"<table><tr><td>{self.words(1, 5, MAIN)}</td><td>{self.words(1, 5, MAIN)}</td></tr></table>")
            if r.random() < .1:  # text directly in the article's container
                parts.append(f"{self.words(3, 40, MAIN)}<br><br>")
            if r.random() < .06:
                parts.append(f'<p>{self.words(3, 30, MAIN)} <span class="{r.choice(["ad", "sponsored", "share", "cookie-notice"])}">{self.words(1, 6)}</span></p>')
            if r.random() < .08:
                parts.append(self.part(r.choice(["advert", "share", "side", "notice", "form"])))
        if r.random() < .12:
            parts.append(self.part("comments"))
        tag, name = r.choice(ARTICLES)
        return self.element(tag, name, "".join(parts))

    def loose(self, kind: str) -> str:
        """A menu, an advert's heading or a copyright line that stands directly in the page."""
        if kind == "menu":
            return self.random.choice([" | ", " ", " - "]).join(f'<a href="#">{self.words(1, 2)}</a>' for _ in range(self.random.randint(2, 8)))
        return "&copy; " + self.words(2, 12) if kind == "footer" else self.words(1, 4)

    def page(self) -> str:
        r = self.random
        if r.random() < .03:  # nothing but text
            body = "".join(f"<{t}>{self.words(1, 30, MAIN)}</{t}>" for t in r.choices(["p", "p", "p", "div", "h1"], k=r.randint(1, 4)))
            return body if r.random() < .5 else f"<html><body>{body}</body></html>"
        before = [self.part(k) for k in ("header", "menu", "notice", "advert", "form") if r.random() < .5]
        after = [self.part(k) for k in ("share", "advert", "comments", "side", "form", "footer") if r.random() < .5]
        before += [self.loose(k) for k in ("menu", "advert") if r.random() < .2]
        after += [self.loose(k) for k in ("advert", "footer", "menu") if r.random() < .15]
        r.shuffle(before)
        middle = self.article() if r.random() < .97 else ""
        if r.random() < .3:
            middle = self.element(r.choice(["div", "main", "section"]), r.choice(WRAPPERS), middle + self.part("side"))
        body = "".join([*before, middle, *after])
        if r.random() < .4:
            body = self.element("div", r.choice(WRAPPERS), body)
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{body}</body></html>"
