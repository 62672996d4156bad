"""Made-up web pages with known main text, to train the extractor on.

Each page is put together at random from the usual parts: menus, headers, notices,
adverts, sidebars, forms, footers, reader comments, and an article in one of many
layouts. Some pages are bare: their classes have no meaning or are missing, and only tags,
links and the lengths of texts tell the parts apart. The attribute ``data-part="other"`` marks what isn't main text; the extractor
takes its labels from it and never uses it as a feature.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "an ber co da el fi gra ho in ja ka lo mi nu or pre qui ro sa te um ve wo za".split()
NAMES = {
    "menu": "nav menu navbar navigation main-menu breadcrumb breadcrumbs topnav",
    "header": "header masthead site-header top-bar branding page-header",
    "notice": "cookie-notice notice banner alert consent gdpr popup newsletter subscribe message",
    "advert": "ad ads advert advertisement sponsored promo ad-slot banner-ad",
    "sidebar": "sidebar side widget related recommended more-stories popular trending rail",
    "form": "search login contact-form signup search-box",
    "footer": "footer site-footer bottom copyright colophon",
    "comments": "comments comment-list replies discussion responses reader-comments disqus",
    "share": "share social tags pagination follow",
    "article": "article post content entry-content story main-content article-body post-body text",
    "wrapper": "page wrapper container site layout row col",
}
TAGS = {
    "menu": ["nav", "div", "ul"],
    "header": ["header", "header", "div"],
    "notice": ["div", "section", "p", "aside"],
    "advert": ["div", "div", "aside", "section", "p"],
    "sidebar": ["aside", "div", "section"],
    "form": ["form", "form", "div"],
    "footer": ["footer", "footer", "div"],
    "comments": ["section", "div", "ol", "ul"],
    "share": ["div", "ul"],
}


class PageMaker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.bare = False

    def words(self, low: int, high: int) -> str:
        pick = self.random
        count = int(low * (high / low) ** pick.random())
        found = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(count)]
        return (" ".join(w + pick.choice(["", "", "", "", "", ",", "."]) for w in found)).capitalize() + pick.choice([".", ".", ""])

    def named(self, kind: str) -> str:
        if self.bare:
            return self.random.choice(["", f' class="{self.random.choice(SYLLABLES)}{self.random.randrange(100)}"'])
        name = self.random.choice(NAMES[kind].split())
        return self.random.choice([f' class="{name}"'] * 3 + [f' id="{name}"', f' class="block {name}"', ""])

    def links(self, count: int) -> str:
        return "".join(f'<li><a href="/x">{self.words(1, 4)}</a></li>' for _ in range(count))

    def other(self, kind: str) -> str:
        """A part that isn't main text."""
        pick = self.random
        tag = pick.choice(TAGS[kind])
        name = self.named(kind)
        if not (name or self.bare) and tag in ("div", "section", "ul", "ol", "p"):
            name = f' class="{NAMES[kind].split()[0]}"'
        links = self.links(pick.randint(2, 9))
        link_list = links if tag in ("ul", "ol") else f"<ul>{links}</ul>"
        text = self.words(2, 60)
        inner = {
            "menu": link_list,
            "header": pick.choice([f"<h1>{self.words(1, 5)}</h1>", f"<div>{self.words(1, 5)}</div>", f"<p>{text}</p>"]) + pick.choice(["", link_list]),
            "notice": pick.choice([text, f"<p>{text}</p>", f"<p>{text}</p><button>{self.words(1, 2)}</button>"]),
            "advert": pick.choice([text, text, f"<p>{text}</p>", f'<a href="/x">{text}</a>', f"<h3>{self.words(2, 6)}</h3><p>{text}</p>"]),
            "sidebar": f"<h3>{self.words(1, 4)}</h3>" + pick.choice([link_list, f"<p>{text}</p>", f"<p>{text}</p>" + link_list]),
            "form": f"<label>{self.words(1, 4)}</label><input name=q>" + pick.choice(["", f"<p>{text}</p>"]) + "<button>Go</button>",
            "footer": pick.choice([f"&copy; {text}", f"&copy; {self.words(1, 3)} &middot; {text}", f"<p>&copy; {text}</p>", link_list + f"<p>{text}</p>"]),
            "comments": f"<h3>{self.words(1, 3)}</h3>" + "".join(self.comment(tag) for _ in range(pick.randint(1, 6))),
            "share": pick.choice([link_list, self.words(1, 6)]),
        }[kind]
        return f'<{tag}{name} data-part="other">{inner}</{tag}>'

    def comment(self, parent: str) -> str:
        pick = self.random
        tag = "li" if parent in ("ol", "ul") else pick.choice(["div", "article", "p"])
        text = self.words(3, 120)
        body = text if tag == "p" else pick.choice([f"<p>{text}</p>", f"<b>{self.words(1, 2)}</b><p>{text}</p>", text])
        return f'<{tag}{pick.choice([" class=comment", " class=reply", ""])}>{body}</{tag}>'

    def article(self) -> str:
        pick = self.random
        longest = pick.choice([12, 80, 250])
        paragraph = pick.choice(["p", "p", f"div{self.named('article')}"]) if self.bare else "p"
        parts = [pick.choice([f"<h1>{self.words(2, 12)}</h1>"] * 3 + [f"<header><h1>{self.words(2, 12)}</h1></header>", ""])]
        for _ in range(int(15 ** pick.random())):
            text = self.words(1, longest)
            parts.append(
                pick.choice(
                    [f"<{paragraph}>{text}</{paragraph.split()[0]}>"] * 10
                    + [
                        f"<p>{text}",
                        f"<p><b>{text}<br>",
                        f"<h2>{self.words(1, 8)}</h2>",
                        f'<p>{text} <a href="/x">{self.words(1, 4)}</a> {self.words(1, 20)}</p>',
                        "<ul>" + "".join(f"<li>{self.words(1, 25)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>",
                        f"<blockquote><p>{text}</p></blockquote>",
                        f"<div>{text}</div>",
                        f"<section><h2>{self.words(1, 8)}</h2><p>{text}</p></section>",
                        f"<table><tr><td>{self.words(1, 5)}</td><td>{self.words(1, 5)}</td></tr></table>",
                        f"<pre>{text}</pre>",
                        f"{text}<br>",
                    ]
                )
            )
            if pick.random() < 0.12 and not self.bare:
                parts.append(self.other(pick.choice(["advert", "share", "sidebar", "notice", "form"])))
        body = "".join(parts)
        tag = pick.choice(["article", "article", "main", "div", "section", ""])
        if tag:
            name = self.named("article") or (' class="content"' if not self.bare and tag in ("div", "section") and pick.random() < 0.7 else "")
            body = f"<{tag}{name}>{body}</{tag}>"
        return f"<main>{body}</main>" if tag != "main" and pick.random() < 0.2 else body

    def page(self) -> str:
        pick = self.random
        self.bare = pick.random() < 0.25
        # Without names, notices and comments look like any other text.
        known = ("menu", "header", "sidebar", "share", "footer") if self.bare else NAMES
        maybe = lambda kind, chance: self.other(kind) if pick.random() < chance and kind in known else ""
        before = [maybe("header", 0.5), maybe("menu", 0.7), maybe("notice", 0.3), maybe("advert", 0.4), maybe("form", 0.2), maybe("sidebar", 0.2)]
        after = [maybe("share", 0.2), maybe("comments", 0.4), maybe("sidebar", 0.4), maybe("advert", 0.2), maybe("form", 0.2), maybe("notice", 0.2)]
        pick.shuffle(before), pick.shuffle(after)
        middle = "".join(before) + self.article() + "".join(after)
        for _ in range(pick.choice([0, 0, 1, 3]) if self.bare else pick.random() < 0.4):
            middle = f"<div{self.named('wrapper')}>{middle}</div>"
        return f"<html><head><title>{self.words(1, 8)}</title></head><body>{middle}{maybe('footer', 0.8)}</body></html>"


def sample_pages(count: int, seed: int = 1) -> Iterator[str]:
    maker = PageMaker(seed)
    return (maker.page() for _ in range(count))
