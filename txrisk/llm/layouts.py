"""Generate labelled synthetic pages so the extractor generalises beyond one site's markup.

The extractor's features cover lengths, links and punctuation, but not the words themselves. The
text is therefore filler that encodes its label: one letter for the article, another for the rest.
"""

from random import Random

from txrisk.llm.dom import BOILERPLATE_TOKENS, CONTENT_TOKENS

ARTICLE_LETTER, OTHER_LETTER = "a", "b"
# Markup styles for page sections: semantic HTML5 tags, descriptive class names, or neither.
STYLES = ("tags", "tags", "names", "names", "plain")


class LayoutGenerator:
    """Generates a random HTML page from a seed."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = self._random.choice(STYLES)

    def html(self) -> str:
        """Return a page with an article surrounded by randomly chosen boilerplate sections."""
        before = self._some(
            self._masthead, self._menu, self._notice, self._advert, self._sidebar
        )
        after = self._some(
            self._comments, self._advert, self._sidebar, self._form, self._links
        )
        content = self._article()
        if self._chance(0.5):
            wrapper = self._random.choice(["div", "div", self._tag_or_div("main")])
            class_name = self._random.choice(["wrap", "page", "has-sidebar", "content"])
            class_name = "wrap" if self._style == "plain" else class_name
            inner = (
                self._some(self._links)
                + content
                + self._some(self._comments, self._sidebar)
            )
            content = f'<{wrapper} class="{class_name}">{inner}</{wrapper}>'
        page = (
            before
            + content
            + after
            + self._some(self._footer, self._footer, self._notice)
        )
        wrapper = self._random.choice(["body"] * 6 + ["div"] * 3 + ["form"])
        return f"<{wrapper}>{page}</{wrapper}>"

    def _article(self) -> str:
        n_blocks = self._random.choice([1, 2, 3, 5, 8, 14]) + 3 * (
            self._style == "plain"
        )
        blocks = [self._article_block() for _ in range(n_blocks)]
        for make_section in (
            self._advert,
            self._links,
            self._form,
            self._sidebar,
            self._comments,
        ):
            if self._style != "plain" and self._chance(0.15):
                blocks.insert(self._random.randint(1, len(blocks)), make_section())
        title = f"<h1>{self._prose(1, 14, ARTICLE_LETTER)}</h1>" * self._chance(0.85)
        if self._style == "tags" and self._chance(0.25):
            title = f"<header>{title}</header>"
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._random.choice(
                ["<div>{}</div>", "<section>{}</section>"]
            ).format(body)
        if self._style == "tags":
            tag = self._random.choice(["article", "article", "main"])
            return f"<{tag}{self._name(CONTENT_TOKENS) * self._chance(0.3)}>{title}{body}</{tag}>"
        if self._chance(0.2):
            return title + body
        return (
            f"<div{self._name(CONTENT_TOKENS) * self._chance(0.7)}>{title}{body}</div>"
        )

    def _article_block(self) -> str:
        def make_text(max_words: int) -> str:
            return self._prose(1, max_words, ARTICLE_LETTER)

        def make_items(tag: str) -> str:
            return "".join(
                f"<{tag}>{make_text(12)}</{tag}>"
                for _ in range(self._random.randint(2, 4))
            )

        if self._chance(0.65):
            return f"<p>{make_text(self._random.choice([4, 40, 80, 200]))}</p>"
        return self._random.choice(
            [
                f"<p>{make_text(60)} <a>{make_text(6)}</a> <em>{make_text(30)}</em></p>",
                f"<h2>{make_text(8)}</h2>",
                f"<div>{make_text(150)}</div>",
                f"{make_text(150)}<hr>",
                f"<blockquote><p>{make_text(50)}</p></blockquote>",
                f"<ul>{make_items('li')}</ul>",
                f"<table><tr>{make_items('td')}</tr></table>",
            ]
        )

    def _masthead(self) -> str:
        tag = self._random.choice(["h1", "div", "p", "a"])
        return self._part(
            "header", f"<{tag}>{self._prose(1, 5)}</{tag}>{self._some(self._menu)}"
        )

    def _menu(self) -> str:
        return self._part("nav", self._link_list(2))

    def _links(self) -> str:
        heading = f"<h3>{self._prose(1, 3)}</h3>" * self._chance(0.5)
        return self._part("div", heading + self._link_list(9))

    def _notice(self) -> str:
        return self._part(
            "div", f"<p>{self._aside_prose(50)} <a>{self._prose(1, 3)}</a></p>"
        )

    def _advert(self) -> str:
        return self._part("div", self._aside_prose(40))

    def _sidebar(self) -> str:
        teaser = f"<p>{self._aside_prose(90)}</p>" * self._chance(0.6)
        return self._part(
            "aside", teaser + self._link_list(9) * (not teaser or self._chance(0.6))
        )

    def _form(self) -> str:
        return f"<form><p>{self._prose(1, 20)}</p><input></form>"

    def _footer(self) -> str:
        return self._part("footer", self._aside_prose(40) + self._some(self._menu))

    def _comments(self) -> str:
        tag = self._random.choice(["div", "li", self._tag_or_div("article")])
        comments = (
            f"<{tag}><a>{self._prose(1, 2)}</a><p>{self._aside_prose(120)}</p></{tag}>"
            for _ in range(self._random.randint(1, 4))
        )
        return self._part("div", f"<h3>{self._prose(1, 2)}</h3>{''.join(comments)}")

    def _link_list(self, max_words: int) -> str:
        links = [
            f"<a>{self._prose(1, max_words)}</a>"
            for _ in range(self._random.randint(1, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _part(self, tag: str, content: str) -> str:
        if self._style == "tags" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        return (
            f"<div{self._name(BOILERPLATE_TOKENS) * self._chance(0.9)}>{content}</div>"
        )

    def _tag_or_div(self, tag: str) -> str:
        return tag if self._style == "tags" else "div"

    def _name(self, tokens: frozenset[str]) -> str:
        return f' class="{self._random.choice(sorted(tokens))}"' * (
            self._style != "plain"
        )

    def _aside_prose(self, max_words: int) -> str:
        return self._prose(1, 25 if self._style == "plain" else max_words)

    def _prose(self, min_words: int, max_words: int, letter: str = OTHER_LETTER) -> str:
        punctuation = self._random.choice([" ", "       .,", "           .,", "   ."])
        return " ".join(
            letter * self._random.randint(2, 9)
            + self._random.choice(punctuation).strip()
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(0.45))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
