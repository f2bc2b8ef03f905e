"""Generate synthetic pages with known main text to train the extractor on layouts the corpus has no labels for.

The features depend on text length rather than wording, so every word is the same placeholder. Elements that
directly contain main text are marked with ``CONTENT_ATTRIBUTE``, which no feature reads.
"""

from __future__ import annotations

from random import Random

from riskloom.llm.dom import CONTENT_KEYWORDS, BOILERPLATE_KEYWORDS

CONTENT_ATTRIBUTE = "data-main-text"

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_BLOCK_WEIGHTS = {
    "p": 14,
    "div": 2,
    "h2": 2,
    "pre": 1,
    "ul": 1,
    "table": 1,
    "blockquote": 1,
    "section": 1,
}


def compose_page(seed: int) -> str:
    """Generate a page in one of three markup styles: semantic tags, descriptive class names or generic containers."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._manner = self._random.choices(["semantic", "classed", "mute"], [2, 2, 1])[
            0
        ]

    def page(self) -> str:
        columns = [
            self._article() + self._some(0.4, "comments", "sidebar"),
            self._some(0.4, "sidebar"),
        ]
        self._random.shuffle(columns)
        body = "".join(columns)
        if self._manner != "semantic" and self._chance(0.15):
            body = _wrap_in_tag(
                "table",
                _wrap_in_tag(
                    "tr", "".join(_wrap_in_tag("td", column) for column in columns)
                ),
            )
        elif self._chance(0.5):
            body = _wrap_in_tag("main" if self._manner == "semantic" else "div", body)
        header = self._some(0.6, "notice", "header", "menu", "advert")
        page = header + body + self._some(0.5, "form", "footer", "notice")
        for _ in range(self._random.randrange(3)):
            page = _wrap_in_tag(
                "div",
                page,
                self._random.choice(["page", "wrap", "site-content", "with-sidebar"]),
            )
        return page

    def _article(self) -> str:
        blocks = [
            self._block() for _ in range(self._random.choice([0, 1, 2, 4, 8, 16]))
        ]
        blocks.insert(0, self._main("p", self._prose()))
        if self._chance(0.1):
            blocks = [self._main("div", "<br><br>".join(self._prose() for _ in blocks))]
        if self._manner != "mute":
            for kind in ("advert", "sidebar", "form"):
                blocks.insert(
                    self._random.randint(0, len(blocks)),
                    self._some(0.2, kind, nameless=0),
                )
            blocks.append(self._some(0.15, "footer", "comments", nameless=0))
        body = "".join(blocks)
        while self._chance(0.45):
            body = _wrap_in_tag(
                "div", body, self._name((*CONTENT_KEYWORDS, "", "inner", "column"))
            )
        title = self._main("h1", self._words(2, 14)) if self._chance(0.9) else ""
        if self._manner == "semantic":
            return _wrap_in_tag(
                "article",
                (_wrap_in_tag("header", title) if self._chance(0.3) else title) + body,
            )
        return _wrap_in_tag("div", title + body, self._name(CONTENT_KEYWORDS))

    def _block(self) -> str:
        tag = self._random.choices(list(_BLOCK_WEIGHTS), list(_BLOCK_WEIGHTS.values()))[
            0
        ]
        child_range = range(self._random.randint(2, 4))
        if tag == "ul":
            return _wrap_in_tag(
                tag, "".join(self._main("li", self._words(1, 25)) for _ in child_range)
            )
        if tag == "table":
            return _wrap_in_tag(
                tag,
                "".join(
                    _wrap_in_tag("tr", self._main("td", self._words(1, 8)) * 2)
                    for _ in child_range
                ),
            )
        if tag in ("blockquote", "section"):
            return _wrap_in_tag(
                tag, "".join(self._main("p", self._prose()) for _ in child_range[1:])
            )
        return self._main(tag, self._words(1, 9) if tag == "h2" else self._prose())

    def _some(self, probability: float, *kinds: str, nameless: float = 0.2) -> str:
        """Generate each kind of boilerplate with the given ``probability``.

        ``nameless`` is the fraction rendered as plain divs, to simulate class names missing from the keyword lists.
        """
        return "".join(
            self._furniture(kind, self._chance(nameless))
            for kind in kinds
            if self._chance(probability)
        )

    def _furniture(self, kind: str, nameless: bool) -> str:
        text = (
            _wrap_in_tag("p", self._words(3, 45))
            if self._chance(0.6)
            else self._words(2, 30)
        )
        heading = _wrap_in_tag("h3", self._words(1, 4)) if self._chance(0.5) else ""
        if kind == "menu":
            inner = self._links(2)
        elif kind == "header":
            logo = _wrap_in_tag(
                self._random.choice(["div", "p", "h1"]),
                _wrap_in_tag("a", self._words(1, 3)),
            )
            inner = (
                logo
                + self._some(0.5, "menu")
                + (_wrap_in_tag("p", self._words(2, 12)) if self._chance(0.4) else "")
            )
        elif kind in ("sidebar", "footer"):
            inner = heading + self._random.choice(
                [self._links(9), text, text + self._links(9)]
            )
        elif kind == "comments":
            inner = heading + "".join(
                self._comment() for _ in range(self._random.choice([1, 1, 2, 5]))
            )
        else:
            inner = text + self._random.choice(
                [
                    "",
                    _wrap_in_tag("a", self._words(1, 4)),
                    _wrap_in_tag("button", self._words(1, 2)),
                ]
            )
        if nameless:
            return _wrap_in_tag("div", inner)
        if self._manner == "semantic" and kind in _SEMANTIC_TAGS and self._chance(0.8):
            return _wrap_in_tag(_SEMANTIC_TAGS[kind], inner)
        class_names = (
            ("header",)
            if kind == "header" and self._chance(0.5)
            else BOILERPLATE_KEYWORDS[kind]
        )
        is_plain_text = kind in ("advert", "notice") and "<" not in inner
        return _wrap_in_tag(
            self._random.choice(["div", "p" if is_plain_text else "section"]),
            inner,
            self._name(class_names),
        )

    def _comment(self) -> str:
        author = _wrap_in_tag(
            "div", _wrap_in_tag(self._random.choice(["a", "b"]), self._words(1, 3))
        ) * self._chance(0.7)
        tag = "article" if self._manner == "semantic" and self._chance(0.3) else "div"
        return _wrap_in_tag(
            tag,
            author + _wrap_in_tag("p", self._prose()),
            self._name(("comment", "item", "text")),
        )

    def _links(self, max_words: int) -> str:
        links = [
            _wrap_in_tag("a", self._words(1, max_words))
            for _ in range(self._random.randint(1, 7))
        ]
        return (
            _wrap_in_tag("ul", "".join(_wrap_in_tag("li", link) for link in links))
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _prose(self) -> str:
        link = _wrap_in_tag("a", self._words(1, 5)) if self._chance(0.2) else ""
        return (
            self._words(*self._random.choice([(1, 12), (10, 60), (30, 120), (60, 400)]))
            + link
        )

    def _name(self, class_names: tuple[str, ...]) -> str:
        return "" if self._manner == "mute" else self._random.choice(class_names)

    def _words(self, min_words: int, max_words: int) -> str:
        return "lorem " * self._random.randint(min_words, max_words)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _main(tag: str, text: str) -> str:
        return f"<{tag} {CONTENT_ATTRIBUTE}>{text}</{tag}>"


def _wrap_in_tag(tag: str, inner: str, class_name: str = "") -> str:
    return f'<{tag} class="{class_name}">{inner}</{tag}>'
