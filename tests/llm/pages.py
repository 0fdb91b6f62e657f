"""Synthetic web pages in varied layouts, each paired with its expected article text."""

import random

from tests.llm.corpus import generate_text

# Maps each page section to its semantic HTML tag and CSS class name.
_SECTION_MARKUP = {
    "menu": ("nav", "main-menu"),
    "header": ("header", "siteHeader"),
    "notice": ("dialog", "cookie-notice"),
    "article": ("article", "post"),
    "advert": ("aside", "ad"),
    "thread": ("aside", "comments"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
}
MARKUP_STYLES = ("elements", "classes", "meaningless classes", "bare divisions")


class PageGenerator:
    """Generates a random page whose sections use one of the ``MARKUP_STYLES``."""

    def __init__(self, seed: int, style: str):
        self._rng = random.Random(seed)
        self._style = style

    def page(self) -> tuple[str, list[str]]:
        """Return the page HTML and the expected text blocks of its article."""
        rng = self._rng
        blocks = [self._text(4, 9), self._text(25, 90)]
        body = [self._paragraph(blocks[1])]
        for _ in range(rng.randint(1, 12)):
            body.append(self._more(blocks))
        headline = f"<h1>{blocks[0]}</h1>"
        body = "".join(body)
        article = self._part(
            "article", headline + rng.choice([body, f"<div>{body}</div>"])
        )

        comments = [
            f'<div class="c"><b>{self._text(1, 2)}</b> today<p>{self._text(5, 70)}</p></div>'
            for _ in range(rng.randint(2, 12))
        ]
        thread = self._sometimes("thread", f"<h3>Comments</h3>{''.join(comments)}")
        sidebar = self._sometimes(
            "sidebar", f"<p>{self._text(10, 50)}</p>{self._links()}"
        )
        columns = rng.choice(
            [
                f"{article}{thread}{sidebar}",
                f"<div>{sidebar}<div>{article}{thread}</div></div>",
                f"<table><tr><td>{sidebar}<td>{article}{thread}</table>",
            ]
        )
        sections = [
            f"<title>{blocks[0]} | Site</title><script>a = '<p>{self._text(30, 40)}'</script>",
            self._sometimes("notice", f"{self._text(15, 45)} <button>Fine</button>"),
            self._part("header", f'<a href="/">Site</a> {self._text(3, 8)}'),
            self._part("menu", self._links()),
            columns,
            f"<form><p>{self._text(8, 30)}</p><input></form>",
            self._part("footer", f"<p>{self._text(8, 50)}</p>"),
        ]
        return rng.choice(["", "\n"]).join(sections), blocks

    def _more(self, blocks: list[str]) -> str:
        """Return HTML for a random body element, appending any article text to ``blocks``."""
        kind = self._rng.choice(
            ["p"] * 6 + ["h2", "blockquote", "list", "table", "advert"]
        )
        if kind == "advert":
            return self._part("advert", f'<a href="/buy">{self._text(3, 9)}</a>')
        if kind in ("list", "table"):
            items = [self._text(1, 12) for _ in range(3)]
            blocks += items
            outer, inner = ("ul", "<li>") if kind == "list" else ("table", "<tr><td>")
            return f"<{outer}>{''.join(inner + item for item in items)}</{outer}>"
        blocks.append(
            self._text(1, 6 if kind == "h2" else self._rng.choice([6, 40, 150]))
        )
        return (
            self._paragraph(blocks[-1])
            if kind == "p"
            else f"<{kind}>{blocks[-1]}</{kind}>"
        )

    def _paragraph(self, text: str) -> str:
        templates = ["{}"] * 20 + ["<em>{}</em>", '<a href="/x">{}</a>']
        return f"<p>{' '.join(self._rng.choice(templates).format(word) for word in text.split())}</p>"

    def _text(self, min_words: int, max_words: int) -> str:
        return generate_text(
            self._rng.getrandbits(32), self._rng.randint(min_words, max_words)
        )

    def _links(self) -> str:
        items = [f'<li><a href="/{n}">{self._text(1, 7)}</a></li>' for n in range(6)]
        return f"<ul>{''.join(items)}</ul>"

    def _sometimes(self, section: str, content: str) -> str:
        return self._part(section, content) if self._rng.random() < 0.7 else ""

    def _part(self, section: str, content: str) -> str:
        element, class_name = _SECTION_MARKUP[section]
        opening_tag = {
            "elements": element,
            "classes": f'div class="{class_name}"',
            "meaningless classes": f'div class="x{self._rng.randrange(5)}"',
            "bare divisions": "div",
        }[self._style]
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"
